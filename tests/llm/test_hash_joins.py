"""Test that shuffled hash joins are preferred over sort-merge joins when one side is small."""

from cinefold.llm.corpus import prefer_hash_joins
from cinefold.operators.joins import lookup_join
from tests.plans import explain_plan


def test_small_joins_use_shuffled_hash_join_only_inside_context(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def uses_shuffled_hash_join() -> bool:
        joined_df = lookup_join(session.range(100), session.range(10), "id")
        assert len(joined_df.collect()) == 10
        return "ShuffledHashJoin" in explain_plan(joined_df)

    with prefer_hash_joins(session):
        assert uses_shuffled_hash_join()
    assert not uses_shuffled_hash_join()
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    with prefer_hash_joins(session):
        assert not uses_shuffled_hash_join()
