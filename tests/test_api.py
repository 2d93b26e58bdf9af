"""Tests for individual read API requests."""

import json

import pytest

from cinefold.plans.api import pages
from cinefold.plans.api.jobs import api_movie_detail, api_movie_list, api_movie_pages
from tests.tables import film, write_tables

RECORD_KEYS = (
    "id title description creation_date rating type genres actors directors writers"
)


@pytest.fixture(scope="module")
def films_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("films"),
        film_work=[{"id": film(n)} for n in range(120, 0, -1)],
    )


@pytest.mark.parametrize(
    ("asked", "neighbours", "films"),
    [
        (None, (None, 2), range(1, 51)),
        ("2", (1, 3), range(51, 101)),
        ("last", (2, None), range(101, 121)),
    ],
)
def test_page_has_results_and_pagination_metadata(
    spark, films_dir, asked, neighbours, films
):
    [page] = api_movie_list(spark, films_dir, asked).collect()
    assert (page["count"], page.total_pages, (page.prev, page.next)) == (
        120,
        3,
        neighbours,
    )
    assert [record.id for record in page.results] == list(map(film, films))


def test_deep_pagination_matches_top_k_result(spark, films_dir, monkeypatch):
    expected = api_movie_list(spark, films_dir, "2").collect()
    monkeypatch.setattr(pages, "_TOP_K_REACH", 50)
    assert api_movie_list(spark, films_dir, "2").collect() == expected


@pytest.mark.parametrize("asked", ["0", "4", "abc"])
def test_invalid_page_returns_no_rows(spark, films_dir, asked):
    assert api_movie_list(spark, films_dir, asked).collect() == []


def test_empty_catalog_has_only_an_empty_first_page(spark, empty_dir):
    assert [tuple(page) for page in api_movie_list(spark, empty_dir).collect()] == [
        (1, 0, 1, None, None, [])
    ]
    assert api_movie_list(spark, empty_dir, "2").collect() == []


def test_detail_keeps_duplicate_names_and_nulls_zero_rating(spark, small_dir):
    [first] = api_movie_detail(spark, small_dir, film(1)).collect()
    assert (first.actors, first.directors, first.writers) == (
        ["Ann", "Ann", "Ann", "Bob"],
        ["Ann", "Cy"],
        ["Cy"],
    )
    [second] = api_movie_detail(spark, small_dir, film(2)).collect()
    assert (second.rating, second.directors) == (None, [])


@pytest.mark.parametrize("film_id", ["0000", film(99), film(1).upper()])
def test_unknown_film_returns_no_rows(spark, small_dir, film_id):
    assert api_movie_detail(spark, small_dir, film_id).collect() == []


def test_published_json_keeps_null_fields(spark, small_dir, tmp_path):
    api_movie_pages(spark, small_dir, str(tmp_path / "pages"))
    lines = [
        line
        for file in (tmp_path / "pages").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    [page] = map(json.loads, lines)
    assert (page["prev"], page["next"]) == (None, None)
    assert [" ".join(record) for record in page["results"]] == [RECORD_KEYS] * 4
