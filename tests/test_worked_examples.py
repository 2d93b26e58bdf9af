"""Tests against hand-computed results for four films, independent of the jobs' SQL specs."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from cinefold import read_catalog
from cinefold.job import discover_jobs
from cinefold.plans.admin.browse import ListRequest, get_list_page, get_film_links
from cinefold.snapshot import LAST_SYNC
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    AFTER_SYNC,
    make_edit,
    film,
    make_four_film_catalog,
    genre,
    minute,
    person,
    view,
    write_tables,
)

JOBS = discover_jobs()


def request(
    request_id: int, path: str = "", method: str = "GET", page: str | None = None
) -> dict:
    overrides = {
        "url_path": f"/api/v1/movies/{path}",
        "http_method": method,
        "page": page,
    }
    return view(request_id, "", 0) | overrides


def make_saved_view(search_id: int, entity: str = "film_work", **search_params) -> dict:
    return {
        "search_id": search_id,
        "entity": entity,
        "asked_on": date(2024, 6, 20),
        **search_params,
    }


def make_credit_edit(
    edit_id: int, at_minute: float, film_id: str, target_id: str, role: str | None
) -> dict:
    link_fields = {"film_id": film_id, "target_id": target_id, "role": role}
    return make_edit(
        edit_id,
        at_minute,
        link_table="person_film_work",
        link_id="c000009",
        **link_fields,
    )


def make_example_tables() -> dict[str, list[dict]]:
    tables = make_four_film_catalog()
    creation_dates = [date(2024, 6, 13), date(2024, 6, 12), None, date(2024, 1, 1)]
    for row, creation_date in zip(tables["film_work"], creation_dates):
        row["creation_date"] = creation_date
    tables["film_work"][3]["title"] = " ALPHA"
    tables["person_film_work"][9]["created"] = AFTER_SYNC
    return tables | {
        "api_requests": [
            request(1),
            request(1),
            request(2, page="last"),
            request(3, page="2"),
            request(4, method="POST"),
            request(5, "0000/"),
            request(6, f"{film(9)}/"),
            request(7, f"{film(1)}/", "PUT"),
            request(8, "a/b/"),
            view(10, film(1), 0, client_id=7),
            view(11, film(2), 30, client_id=7),
            view(12, film(1), 61, client_id=7),
            view(13, film(1), 0.5, client_id=6),
        ],
        "admin_searches": [
            make_saved_view(1, q="alpha", sort_key="-rating"),
            make_saved_view(2, date_filter="past_7_days"),
            make_saved_view(3, date_filter="this_month", page=2),
            make_saved_view(4, "person", name_filter="Ann"),
            make_saved_view(5, "genre", sort_key="-name"),
        ],
        "film_edits": [
            make_edit(1, 10, "delete", film_id=film(4)),
            make_edit(
                2,
                5,
                film_id=film(3),
                title="Ёлка",
                type="tv_show",
                committed_at=minute(11),
            ),
        ],
        "name_edits": [
            make_edit(1, 20, entity="person", entity_id=person(1), name="Ann"),
            make_edit(2, 21, entity="genre", entity_id=genre(2), name=""),
        ],
        "link_edits": [
            make_credit_edit(1, 9, film(4), person(3), None),
            make_credit_edit(2, 10, film(4), person(9), "writer"),
        ],
    }


def bm25(term_freq: int, doc_length: int, doc_freq: int) -> float:
    idf = math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / (5 / 4)))
    )


# Job name -> (columns to select, filter condition, expected rows).
EXAMPLES = {
    "api_list_requests": (
        "request_id status page_number count total_pages prev next films last_id",
        "true",
        [(n, 200, 1, 4, 1, None, None, 4, film(4)) for n in (1, 2)]
        + [(3, 404, *[None] * 7), (4, 405, *[None] * 7)],
    ),
    "api_detail_requests": (
        "request_id status rating genres actors writers",
        "request_id < 12",
        [(n, status, *[None] * 4) for n, status in ((5, 404), (6, 404), (7, 405))]
        + [(10, 200, 7.9, ["Drama"], ["Ann", "Ann", "Ann", "Bob"], ["Cy"])]
        + [(11, 200, None, ["Drama", "Short"], ["Ann"], [])],
    ),
    "api_schema_check": (
        "id errors",
        "true",
        [(film(2), ["rating"]), (film(3), ["rating"])],
    ),
    "api_traffic_report": (
        "hour endpoint requests anonymous clients peak_minute_requests top_client_id",
        "status = 200 OR status IS NULL",
        [
            (minute(0), "list", 2, 2, 0, 2, None),
            (minute(0), "other", 1, 1, 0, 1, None),
            (minute(0), "detail", 3, 0, 2, 2, 7),
            (minute(60), "detail", 1, 0, 1, 1, 7),
        ],
    ),
    "films_viewed_next": (
        "film_id next_film_id rank steps",
        "true",
        [(film(1), film(2), 1, 1)],
    ),
    "admin_film_list": (
        "search_id position total id",
        "true",
        [(1, 1, 2, film(4)), (1, 2, 2, film(1)), (2, 1, 1, film(1))],
    ),
    "admin_name_lists": (
        "search_id position id",
        "true",
        [(4, 1, person(4)), (4, 2, person(1))]
        + [(5, 1, genre(2)), (5, 2, genre(3)), (5, 3, genre(1))],
    ),
    "date_filtered_lists": (
        "search_id id",
        "true",
        [(2, film(1)), (3, film(1)), (3, film(2))],
    ),
    "name_filter_values": (
        "position name entries",
        "entity = 'person'",
        [(1, "Ann", 2), (2, "Bob", 1), (3, "Cy", 1), (4, "Eve", 1)],
    ),
    "film_inline_links": (
        "link_id position label role",
        f"film_id = '{film(2)}'",
        [("c000008", 1, "Ann", "actor")]
        + [("l000001", 1, "Drama", None), ("l000002", 2, "Short", None)],
    ),
    "search_ranked_films": (
        "search_id rank film_id score",
        "true",
        [(1, 1, film(1), bm25(1, 1, 2)), (1, 2, film(4), bm25(1, 1, 2))],
    ),
    "search_term_index": (
        "field term film_id positions films",
        "term IN ('ann', '100', 'ёлка')",
        [
            ("actors_names", "ann", film(1), [1, 3], 2),
            ("actors_names", "ann", film(2), [1], 2),
            ("title", "100", film(2), [2], 1),
            ("title", "ёлка", film(3), [1], 1),
        ],
    ),
    "genre_facet_cube": (
        "grouped_by genre_id films rated mean_rating",
        "grouped_by IN ('', 'genre')",
        [
            ("", None, 4, 2, 53.95),
            ("genre", genre(1), 3, 2, 53.95),
            ("genre", genre(2), 1, 0, None),
            ("genre", None, 1, 0, None),
        ],
    ),
    "top_films_per_genre": (
        "genre_name rank film_id directors",
        "true",
        [("Drama", 1, film(4), []), ("Drama", 2, film(1), ["Ann", "Cy"])],
    ),
    "person_filmography": (
        "full_name films acted directed wrote first_date mean_rating main_genre_id",
        f"id IN ('{person(1)}', '{person(3)}', '{person(5)}')",
        [
            ("Ann", 2, 2, 1, 0, date(2024, 6, 12), 7.9, genre(1)),
            ("Cy", 2, 1, 1, 1, date(2024, 1, 1), 53.95, genre(1)),
            ("Eve", 0, 0, 0, 0, None, None, None),
        ],
    ),
    "duplicate_films": (
        "id clean_title copies people keep_id",
        "true",
        [(film(1), "alpha", 2, 4, film(1)), (film(4), "alpha", 2, 1, film(1))],
    ),
    "late_edit_audit": (
        "source edit_id watermark behind_micros",
        "true",
        [("film_edits", 2, minute(10), 300_000_000)],
    ),
    "unsynced_link_audit": (
        "index_name doc_id new_links",
        "true",
        [("movies", film(4), 1), ("person", person(3), 1)],
    ),
    "rename_fanout": (
        "entity_id films only_cause",
        "true",
        [(person(1), 2, 1), (genre(2), 1, 0)],
    ),
    "sync_restart_after_failure": (
        "run succeeded due stored watermark",
        "index_name <> 'genre'",
        [
            (1, False, 3, 3, LAST_SYNC),
            (2, True, 3, 3, AFTER_SYNC),
            (3, True, 0, 3, AFTER_SYNC),
        ]
        + [
            (1, False, 1, 0, LAST_SYNC),
            (2, True, 1, 1, AFTER_SYNC),
            (3, True, 0, 1, AFTER_SYNC),
        ],
    ),
    "screen_edit_logs": (
        "source edit_id errors",
        "NOT accepted",
        [
            (
                "film_edits",
                2,
                ["certificate", "creation_date", "description", "rating"],
            ),
            ("name_edits", 2, ["description", "name"]),
            ("link_edits", 2, ["film_id", "role", "target_id"]),
        ],
    ),
    "edit_audit_trail": (
        "source edit_id effect fields",
        "true",
        [
            ("film_work", 1, "deleted", []),
            ("film_work", 2, "changed", ["type"]),
            ("person", 1, "none", []),
            ("genre", 2, "changed", ["name"]),
            ("person_film_work", 1, "none", []),
            ("person_film_work", 2, "changed", ["person_id", "role"]),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), **make_example_tables())


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(name: str) -> list[dict]:
        columns, condition, _ = EXAMPLES[name]
        return collect_rows(
            JOBS[name](spark, data_dir).filter(condition).select(columns.split())
        )

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, results):
    columns, _, rows = EXAMPLES[name]
    expected = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert_same_rows(results[name].result(), expected)


def test_ad_hoc_admin_queries(spark, data_dir):
    assert [
        row.id for row in JOBS["search_films"](spark, data_dir, "100%").collect()
    ] == [film(2)]
    film_list_df = JOBS["admin_film_list"](
        spark, data_dir, date_filter="today", today=date(2024, 1, 1)
    )
    assert [row.id for row in film_list_df.collect()] == [film(4)]
    assert JOBS["film_inline_links"](spark, data_dir, film(4)).count() == 2

    catalog = read_catalog(spark, data_dir)
    people = get_list_page(
        catalog, ListRequest("person", q="n", sort_key="name")
    ).collect()
    assert {row[1:5] for row in people} == {
        (1, 2, person(4), "Ann"),
        (2, 2, person(1), "Ann"),
    }
    links = get_film_links(catalog, film(2)).collect()
    assert {row.label: row.total for row in links} == {"Ann": 1, "Drama": 2, "Short": 2}
    assert get_film_links(catalog, "0000").collect() == []
