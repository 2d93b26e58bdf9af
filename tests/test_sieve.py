"""Check that Bloom filtering changes only which rows are shuffled, never the join results."""

import pytest

from cinefold.operators import sieve
from cinefold.operators.joins import lookup_join
from tests.compare import assert_same_rows


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_joins_are_exact_with_null_keys_duplicates_and_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    df = session.range(1000).selectExpr("id", "string(nullif(id % 500, 0)) AS key")
    keys_df = df.filter("id % 10 = 0").select("key")
    unmatched_df = sieve.apply_to_candidates(
        df,
        lambda candidates_df: lookup_join(candidates_df, keys_df, "key", "left_anti"),
        keys_df,
    )
    assert_same_rows(sieve.matching(df, keys_df), df.filter("id % 10 = 0"))
    assert_same_rows(unmatched_df, df.filter("id % 10 != 0"))
    assert (sieve.bloom_filter_rows(df, keys_df).count() > 110) == (words == 1)
