"""Merge a change log of upserts and deletes into a keyed table.

A change is a row with the table's `id`, the columns to upsert, and `CHANGE_COLUMNS`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.operators.sieve import prefilter_for_join, apply_to_candidates

CHANGE_COLUMNS = ("edit_id", "edited_at", "deleted", "first_saved")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by `order_by`, plus named aggregates over all its rows.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [
        f"`{name}`"
        for name in rows.columns
        if name not in keys and name not in aggregates
    ]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.expr(f"struct({', '.join(value_cols)})"), F.struct(*order_by)).alias(
            "_winner"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "_winner.*", *aggregates)


def compact_changes(
    changes: DataFrame, keys: Sequence[str] = ("id",), **aggregates: Column
) -> DataFrame:
    """Compact the changes to one net change per key, plus any named aggregates.

    The result can be compacted again with further changes, in any order and with duplicates. This
    makes the streaming jobs independent of arrival order and batch boundaries.
    """
    order_by = ["edited_at", "edit_id"]
    return latest_per_key(
        changes, keys, order_by, first_saved=F.min("first_saved"), **aggregates
    )


def build_upsert_rows(table: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Build the rows to upsert from compacted changes, with the table's columns.

    Existing rows keep their `created` timestamp; new rows take it from `first_saved`.
    """
    ids = net_changes.select("id")
    existing = prefilter_for_join(table, ids).join(ids, "id", "left_semi")
    existing = existing.select("id", "created", F.lit(True).alias("_known"))
    timestamps = {
        "created": F.when(F.col("_known"), F.col("created")).otherwise(
            F.col("first_saved")
        ),
        "modified": F.col("edited_at"),
    }
    upserts = net_changes.filter(~F.col("deleted")).join(existing, "id", "left")
    return upserts.withColumns(timestamps).select(*table.columns)


def exclude_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `id` is not in `ids`. Most rows bypass the shuffle."""
    return apply_to_candidates(
        table, lambda rows: rows.join(ids, "id", "left_anti"), ids
    )


def apply_changes(table: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply compacted changes to the table, without shuffling it if their keys can be broadcast."""
    return exclude_ids(table, net_changes.select("id")).unionByName(
        build_upsert_rows(table, net_changes)
    )
