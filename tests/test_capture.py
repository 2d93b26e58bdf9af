"""Tests for change data capture: replaying a snapshot diff must reproduce the new snapshot."""

from datetime import date

import pytest

from cinefold import read_catalog
from cinefold.model import CATALOG_SCHEMAS
from cinefold.plans.upkeep.capture import capture_changes
from cinefold.plans.upkeep.changes import CatalogChanges, edited_columns
from cinefold.plans.upkeep.jobs import apply_all_edits
from cinefold.sources.tables import read_edit_logs
from cinefold.storage.store import open_store
from tests.compare import assert_same_rows
from tests.tables import minute, write_tables

NAN = float("nan")
LONG = "a long description " * 9

OLD_SNAPSHOT = {
    "film_work": [
        {"id": "same", "rating": NAN, "description": LONG, "modified": minute(1)},
        {"id": "edited", "title": "Fir", "description": f"{LONG}a", "type": "tv"},
        {"id": "gone", "title": "Gone"},
    ],
    "person": [{"id": "same", "full_name": "Ann"}],
    "person_film_work": [
        {"id": "c", "film_work_id": "gone", "person_id": "p", "role": "actor"}
    ],
}
NEW_SNAPSHOT = {
    "film_work": [
        {"id": "same", "rating": NAN, "description": LONG, "modified": minute(2)},
        {
            "id": "edited",
            "title": "fir",
            "description": f"{LONG}b",
            "type": "tv",
            "file_path": "",
        },
        {"id": "new", "creation_date": date(2024, 7, 1)},
    ],
    "person": [{"id": "same", "full_name": "Ann "}],
    "genre": [{"id": "same"}],
}


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    data_dirs = (
        write_tables(tmp_path_factory.mktemp("copy"), **tables)
        for tables in (OLD_SNAPSHOT, NEW_SNAPSHOT)
    )
    return [read_catalog(spark, data_dir) for data_dir in data_dirs]


def test_diff_is_empty_for_equal_snapshots_and_inverted_when_swapped(spark, snapshots):
    older, newer = snapshots
    assert capture_changes(older, older, minute(9), open_store(spark)).isEmpty()
    forward_df = capture_changes(older, newer, minute(9), open_store(spark))
    reverse_df = capture_changes(newer, older, minute(9), open_store(spark))
    assert_same_rows(
        reverse_df,
        forward_df.replace({"insert": "delete", "delete": "insert"}, subset="op"),
    )


def test_replaying_logs_reproduces_newer_snapshot(strained, awkward_dir, tmp_path):
    apply_all_edits(strained, awkward_dir, f"{tmp_path}/newer")
    older = read_catalog(strained, awkward_dir)
    newer = read_catalog(strained, f"{tmp_path}/newer")
    capture_changes(older, newer, minute(9), open_store(strained, f"{tmp_path}/logs"))
    logs = read_edit_logs(strained, f"{tmp_path}/logs")
    rebuilt = CatalogChanges.from_logs(logs).laid_over(older)
    for table in CATALOG_SCHEMAS:
        assert_same_rows(rebuilt[table], newer[table].select(edited_columns(table)))
