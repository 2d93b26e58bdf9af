"""Shuffle tests for merging edit logs."""

from cinefold.plans.upkeep.jobs import apply_all_edits
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.traffic.conftest import filter_large_shuffles


def test_merging_edits_does_not_shuffle_unchanged_credits(sieving, quiet_dir, shuffles):
    result_df = apply_all_edits(sieving, quiet_dir)
    assert_same_rows(result_df, query_rows(quiet_dir, load_spec("apply_all_edits")))
    assert not filter_large_shuffles(shuffles)
