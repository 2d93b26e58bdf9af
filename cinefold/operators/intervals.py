"""Time interval operations implemented with sorting instead of range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.dates import add_duration
from cinefold.operators.joins import union_all
from cinefold.operators.ordering import transform_groups


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that overlap or lie at most `gap` apart, summing other columns.

    All intervals of a key share one window partition, so pre-aggregate raw events to one row per
    period first.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = prev_max_end.isNull() | (
        F.col(start_col) > add_duration(prev_max_end, gap)
    )
    flagged = df.withColumn("_opened_at", F.when(is_new_interval, F.col(start_col)))
    with_merged_start = flagged.withColumn(start_col, F.max("_opened_at").over(window))
    sums = (
        F.sum(column).alias(column)
        for column in df.columns
        if column not in (*keys, start_col, end_col)
    )
    return with_merged_start.groupBy(*keys, start_col).agg(
        F.max(end_col).alias(end_col), *sums
    )


def count_events_before(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the number of events with the row's keys and a strictly earlier time."""
    event_counts = events.groupBy(*keys, time_col).agg(F.count("*").alias("_events"))
    timeline = union_all([df.withColumn("_events", F.lit(0)), event_counts])
    order_by = [
        time_col,
        "_events",
        *(column for column in df.columns if column not in (*keys, time_col)),
    ]
    running_counts = transform_groups(
        timeline,
        keys,
        lambda rows, groups: groups.running_sum(rows, order_by, "_events", output_col),
        sized_like=union_all([df, events]),
    )
    return running_counts.filter(F.col("_events") == 0).drop("_events")
