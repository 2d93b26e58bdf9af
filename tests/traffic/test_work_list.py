"""Shuffle tests for listing the films pending sync."""

from cinefold.plans.sync.jobs import change_feed_union
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.plans import collect_shuffles
from tests.traffic.conftest import filter_large_shuffles


def test_change_feed_shuffles_only_credits_of_changed_people(sieving, quiet_dir):
    pending_films_df = change_feed_union(sieving, quiet_dir)
    assert_same_rows(
        pending_films_df, query_rows(quiet_dir, load_spec("change_feed_union"))
    )
    assert not filter_large_shuffles(collect_shuffles(pending_films_df))
