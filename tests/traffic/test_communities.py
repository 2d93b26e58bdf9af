"""Shuffle tests for community detection."""

from cinefold.plans.network.jobs import collaboration_communities
from tests.traffic.conftest import PEOPLE, filter_large_shuffles


def test_label_propagation_shuffles_numeric_ids(sieving, quiet_dir, shuffles):
    assert collaboration_communities(sieving, quiet_dir, iterations=1).count() == PEOPLE
    assert (
        sum(
            "string" in shuffle.columns.values()
            for shuffle in filter_large_shuffles(shuffles)
        )
        == 2
    )
