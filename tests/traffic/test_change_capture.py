"""Shuffle tests for snapshot-based change data capture."""

from cinefold import read_catalog
from cinefold.plans.upkeep.capture import capture_changes
from cinefold.storage.store import open_store
from tests.tables import AFTER_SYNC
from tests.traffic.conftest import filter_large_shuffles


def test_each_snapshot_is_shuffled_once(sieving, quiet_dir, shuffles):
    new_snapshot = read_catalog(sieving, quiet_dir)
    store = open_store(sieving)
    old_snapshot = new_snapshot.with_tables(
        person_film_work=new_snapshot.person_film_work.filter("id != 'c000007'")
    )
    capture_changes(old_snapshot, new_snapshot, AFTER_SYNC, store)
    [link_edit] = store.read("link_edits").collect()
    assert (link_edit.link_id, link_edit.op, link_edit.role) == (
        "c000007",
        "insert",
        "actor",
    )
    assert len(filter_large_shuffles(shuffles)) == 2
