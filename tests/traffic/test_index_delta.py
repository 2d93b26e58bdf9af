"""Shuffle tests for converting edits into index actions."""

from cinefold.plans.sync.jobs import movie_index_delta
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.traffic.conftest import filter_large_shuffles


def test_index_delta_shuffles_only_credits_of_affected_films(
    sieving, quiet_dir, shuffles
):
    result_df = movie_index_delta(sieving, quiet_dir)
    assert_same_rows(result_df, query_rows(quiet_dir, load_spec("movie_index_delta")))
    assert not filter_large_shuffles(shuffles)
