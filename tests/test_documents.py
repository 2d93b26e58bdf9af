"""Tests for building documents from a small, hand-verifiable catalog and exporting them."""

import json
from collections import Counter

import pytest

from cinefold import read_catalog
from cinefold.plans.documents import jobs
from cinefold.plans.documents.collections import GENRES, MOVIES
from cinefold.plans.documents.movies import build_movie_documents
from cinefold.plans.documents.raw import parse_documents
from cinefold.storage.store import open_store
from tests.compare import assert_same_rows
from tests.tables import film, genre, person


def collect_by_id(df) -> dict:
    return {row.id: row for row in df.collect()}


def test_movie_documents(spark, small_dir):
    documents = collect_by_id(jobs.movie_documents(spark, small_dir))
    actual = {
        film_id: (d.actors_names, d.director, d.writers_names, d.genre, d.imdb_rating)
        for film_id, d in documents.items()
    }
    assert actual == {
        film(1): (["Ann", "Bob", "Ann"], "Cy", ["Bob"], ["Drama"], 7.9),
        film(2): (["Ann"], "", [], ["Drama", "Short"], 0.0),
        film(3): ([], "", [], [], None),
        film(4): (["Cy"], "", [], ["Drama"], 100.0),
    }


def test_includes_scenarists_and_null_genres_when_enabled(spark, small_dir):
    catalog = read_catalog(spark, small_dir)
    documents = collect_by_id(
        build_movie_documents(catalog, ("writer", "scenarist"), keep_null_genre=True)
    )
    assert documents[film(1)].writers_names == ["Bob", "Cy"]
    assert (documents[film(1)].genre, documents[film(3)].genre) == (["Drama"], [None])


def test_person_without_credits_is_quarantined_with_errors(spark, small_dir, tmp_path):
    documents = {
        (d.id, d.role): d.film_ids
        for d in jobs.person_documents(spark, small_dir, str(tmp_path)).collect()
    }
    assert len(documents) == 9
    assert documents[person(1), "actor"] == [film(1), film(2)]
    store = open_store(spark, str(tmp_path))
    assert [(d.id, d.errors) for d in store.read("person_quarantine").collect()] == [
        (person(5), ["role"])
    ]
    assert store.read("person").count() == 8


@pytest.mark.parametrize(
    ("session", "few_bytes", "people"),
    [("shuffling", 2**20, 1), ("shuffling", 0, 5), ("spark", 2**20, 5)],
)
def test_filtered_catalog_builds_complete_documents(
    request, small_dir, monkeypatch, session, few_bytes, people
):
    monkeypatch.setattr("cinefold.catalog._FEW_CREDITS_BYTES", few_bytes)
    catalog = read_catalog(request.getfixturevalue(session), small_dir)
    filtered_catalog = catalog.around_films(catalog.film_work.filter("title = 'Delta'"))
    assert filtered_catalog.person.count() == people
    assert_same_rows(
        build_movie_documents(filtered_catalog),
        build_movie_documents(catalog).filter("title = 'Delta'"),
    )


def test_parts_reassemble_into_full_documents(strained, awkward_dir):
    expected = {
        (d.id, d.role): d.film_ids
        for d in jobs.person_documents(strained, awkward_dir).collect()
    }
    reassembled = {}
    for part in (
        jobs.person_document_parts(strained, awkward_dir, films_per_part=2)
        .orderBy("part")
        .collect()
    ):
        assert len(part.film_ids) <= 2 and (part.film_ids or part.part == 1)
        reassembled.setdefault((part.id, part.role), []).extend(part.film_ids)
    assert reassembled == expected


def test_bulk_files_have_at_most_200_complete_action_body_pairs(
    spark, sample_dir, tmp_path
):
    exported_df = jobs.bulk_export(spark, sample_dir, str(tmp_path / "out"))
    doc_counts = Counter()
    for file in (tmp_path / "out").glob("*/part-*"):
        *lines, last_line = file.read_text(encoding="utf-8").split("\n")
        assert last_line == "" and 0 < len(lines) <= 400
        for action, body in zip(
            map(json.loads, lines[::2]), map(json.loads, lines[1::2]), strict=True
        ):
            index_name = file.parent.name.removeprefix("index_name=")
            assert action == {"index": {"_index": index_name, "_id": body["id"]}}
            doc_counts[index_name] += 1
    assert doc_counts == dict(exported_df.groupBy("index_name").count().collect())


def parse_document(spark, collection, body: str):
    writes_df = spark.createDataFrame(
        [(1, collection.name, body)], "write_id long, index_name string, body string"
    )
    return parse_documents(writes_df, collection).first()


def test_raw_documents_are_coerced_to_schema_types(spark):
    empty_arrays = dict.fromkeys(["actors_names", "writers", "writers_names"], [])
    body = {
        "id": film(1).upper(),
        "title": 1984,
        "director": True,
        "imdb_rating": "7.5",
        "genre": ["Drama", 7],
    }
    document = parse_document(
        spark,
        MOVIES,
        json.dumps(body | empty_arrays | {"actors": [{"name": "Ann", "id": "1"}]}),
    )
    assert (document.id, document.title, document.director) == (film(1), "1984", "true")
    assert (
        document.imdb_rating,
        document.genre,
        document.actors[0].name,
    ) == (7.5, ["Drama", "7"], "Ann")
    assert (document.errors, document.body) == ([], None)


# Synthetic bodies, most of them deliberately malformed.
@pytest.mark.parametrize(
    ("template", "errors"),
    [
        ('\n {"id": "ID", "name": null, "name": "last counts"} ', []),
        ('{"id": "ID", "name": "x"} trailing', ["body"]),
        ('{"id": "ID", "name": NaN}', ["body"]),
        ('{"id": "ID", "name": "x",}', ["body"]),
        ('[{"id": "ID", "name": "x"}]', ["body"]),
        ('{"Id": "ID", "name": {}}', ["id", "name"]),
    ],
)
def test_body_must_be_a_single_strict_json_object(spark, template, errors):
    assert (
        parse_document(spark, GENRES, template.replace("ID", genre(1))).errors == errors
    )
