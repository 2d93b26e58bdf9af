"""Tests for sync resumability, idempotency and failure handling."""

import json

import pytest
from pyspark.sql import functions as F

from cinefold import read_catalog
from cinefold.plans.documents.collections import valid_entries
from cinefold.plans.documents.jobs import bulk_export
from cinefold.plans.sync import jobs
from cinefold.plans.sync.audits import detect_index_drift
from cinefold.plans.sync.state import SyncState, uniform_watermarks
from cinefold.plans.upkeep.jobs import apply_all_edits
from cinefold.snapshot import LAST_SYNC
from cinefold.specs import load_spec
from cinefold.storage.location import Location
from tests.compare import assert_same_rows, query_rows
from tests.tables import (
    AFTER_SYNC,
    film,
    make_four_film_catalog,
    genre,
    person,
    write_tables,
)


@pytest.fixture
def state(spark, tmp_path):
    return SyncState(Location(spark, tmp_path / "state"))


@pytest.fixture
def catalog(spark, small_dir):
    return read_catalog(spark, small_dir)


def ids(documents_df) -> list[str]:
    return sorted(row.doc_id for row in documents_df.collect())


# Deliberately corrupt state file contents.
@pytest.mark.parametrize(
    "content", [b"", b"\xff{", b"[]", b"{}", b'{"film_work": "soon"}']
)
@pytest.mark.parametrize("file", ["0000000001.json", "0000000002.json"])
def test_corrupt_state_triggers_full_load_and_is_replaced_on_save(
    state, tmp_path, content, file
):
    state.start_at(LAST_SYNC)
    (tmp_path / "state" / file).write_bytes(content)
    assert state.load() == uniform_watermarks(None)
    state.save(uniform_watermarks(AFTER_SYNC))
    assert state.position() == AFTER_SYNC


def test_full_load_is_idempotent(spark, small_dir, tmp_path):
    first_run_df = jobs.sync_full_load(spark, small_dir, index_dir=str(tmp_path))
    assert_same_rows(
        jobs.sync_full_load(spark, small_dir, index_dir=str(tmp_path)), first_run_df
    )


def test_index_upsert_handles_out_of_order_and_replayed_writes(
    spark, awkward_dir, tmp_path
):
    expected_df = jobs.index_upsert(spark, awkward_dir, batches=1)
    jobs.index_upsert(spark, awkward_dir, str(tmp_path), batches=3)
    assert_same_rows(
        jobs.index_upsert(spark, awkward_dir, str(tmp_path), batches=2), expected_df
    )


def test_changed_members_only(spark, small_dir):
    [by_person] = jobs.changed_films_by_person(
        spark, small_dir, changed_members_only=True
    ).collect()
    assert (by_person.id, by_person.actors_names, by_person.director) == (
        film(1),
        ["Bob"],
        "",
    )
    [by_genre] = jobs.changed_films_by_genre(
        spark, small_dir, changed_members_only=True
    ).collect()
    assert (by_genre.id, by_genre.genre) == (film(2), ["Short"])


def test_edits_apply_to_tables_too_large_to_broadcast(shuffling, sample_dir):
    expected = query_rows(sample_dir, load_spec("movie_index_delta"))
    assert_same_rows(jobs.movie_index_delta(shuffling, sample_dir), expected)


def test_drift_detection_compares_parsed_json_values(spark, catalog):
    expected = {
        row.doc_id: json.loads(row.body) for row in valid_entries(catalog).collect()
    }
    reordered = [dict(reversed(actor.items())) for actor in expected[film(4)]["actors"]]
    stored = {
        film(1): expected[film(1)]
        | {
            "imdb_rating": "7.9",
            "actors": expected[film(1)]["actors"][::-1],
        },
        film(2): expected[film(2)] | {"imdb_rating": False},
        film(3): {
            key: value for key, value in expected[film(3)].items() if value is not None
        },
        film(4): expected[film(4)]
        | {"imdb_rating": 100, "actors": reordered, "extra": 1},
    }
    documents_df = spark.createDataFrame(
        [(doc_id, json.dumps(body, indent=2)) for doc_id, body in stored.items()],
        ["doc_id", "body"],
    )
    drift_df = detect_index_drift(
        catalog, documents_df.withColumn("index_name", F.lit("movies"))
    )
    assert {row.id: (row.state, row.fields) for row in drift_df.collect()} == {
        film(1): ("outdated", ["actors", "imdb_rating"]),
        film(2): ("outdated", ["imdb_rating"]),
        film(3): ("current", []),
        film(4): ("current", []),
    }


def test_full_load_without_state_overwrites_collections(spark, small_dir, tmp_path):
    index_dir = str(tmp_path / "index")
    tables = make_four_film_catalog()
    jobs.sync_full_load(spark, small_dir, index_dir)
    tables["film_work"][0]["title"] = None
    del tables["film_work"][1], tables["person"][4], tables["genre"][:]
    changed_dir = write_tables(tmp_path / "changed", **tables)
    assert_same_rows(
        jobs.sync_full_load(spark, changed_dir, index_dir),
        jobs.sync_full_load(spark, changed_dir),
    )


def test_exported_person_parts_reassemble_into_full_documents(strained, awkward_dir):
    exported = bulk_export(strained, awkward_dir, films_per_part=3).collect()
    parts = [
        json.loads(row.body) for row in exported if row.index_name == "person_parts"
    ]
    reassembled = {}
    for part in sorted(parts, key=lambda part: part["part"]):
        assert len(part["film_ids"]) <= 3
        reassembled.setdefault((part["id"], part["role"]), []).extend(part["film_ids"])
    expected = [
        row
        for row in query_rows(awkward_dir, load_spec("person_documents"))
        if row["valid"]
    ]
    assert reassembled == {
        (row["id"], row["role"]): row["film_ids"] for row in expected
    }
