"""Shuffle tests for film recommendations."""

from cinefold.plans.learning.jobs import recommend_films
from cinefold.storage.scratch import materialize
from tests.traffic.conftest import filter_large_shuffles


def test_string_ids_are_not_shuffled_after_integer_encoding(
    sieving, quiet_dir, shuffles
):
    assert materialize(recommend_films(sieving, quiet_dir, best=2)).count() == 200
    assert (
        sum(
            "string" in shuffle.columns.values()
            for shuffle in filter_large_shuffles(shuffles)
        )
        == 2
    )
