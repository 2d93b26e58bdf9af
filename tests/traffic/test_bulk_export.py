"""Shuffle tests for incremental bulk export."""

from cinefold.plans.sync.steps import incremental_bulk_export
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.traffic.conftest import filter_large_shuffles


def test_export_shuffles_only_credits_pending_sync(sieving, quiet_dir, shuffles):
    result_df = incremental_bulk_export(sieving, quiet_dir)
    assert_same_rows(
        result_df, query_rows(quiet_dir, load_spec("incremental_bulk_export"))
    )
    assert not filter_large_shuffles(shuffles)
