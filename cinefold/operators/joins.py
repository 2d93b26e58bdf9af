"""Joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Null-safe join of `df`, which may have hot keys, to a `lookup` table with few rows per key.

    Spark broadcasts `lookup` if its runtime size allows, and otherwise shuffles both sides and
    splits the skewed partitions of `df`. This AQE skew join applies only when both sides come
    directly from a shuffle, which is not the case for a table just grouped or joined on the same
    key. Null-safe equality uses its own partitioning expressions, so both sides get that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    keys_equal = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    condition = keys_equal if also is None else keys_equal & also
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_matches(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean `flag_col`: whether the row's key is in `keys`, which must be unique."""
    join_keys = [on] if isinstance(on, str) else list(on)
    joined = lookup_join(
        df, keys.select(*join_keys, F.lit(True).alias(flag_col)), join_keys, "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def join_child_tables(
    parents: DataFrame, on: str, *child_tables: DataFrame
) -> DataFrame:
    """Left-join tables with many rows per key to `parents`, which has one row per key.

    Spark never splits skewed partitions on the right side of a left join, so a parent with very
    many children would overload one task. Adding an all-null placeholder child for each childless
    parent turns the joins into inner joins, where either side can be split.
    """
    joined = parents
    for children in child_tables:
        childless = parents.select(on).join(
            children.select(on).distinct(), on, "left_anti"
        )
        joined = lookup_join(joined, union_all([children, childless]), on)
    return joined
