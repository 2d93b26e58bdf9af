"""Shuffle tests for incremental sync."""

from cinefold.plans.sync.jobs import sync_incremental
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.traffic.conftest import filter_large_shuffles


def test_incremental_sync_shuffles_only_pending_credits(sieving, quiet_dir, shuffles):
    result_df = sync_incremental(sieving, quiet_dir)
    assert_same_rows(result_df, query_rows(quiet_dir, load_spec("sync_incremental")))
    assert not filter_large_shuffles(shuffles)
