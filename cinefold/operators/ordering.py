"""Order-dependent operations (row number, lag, running sum, top-k) that avoid straggler tasks.

A window function sends a whole group to one task. Here a large group is instead range-partitioned
and sorted across the cluster. Each partition is processed independently and then adjusted by a
one-row summary of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinefold.functions.arrays import array_literal
from cinefold.operators.joins import lookup_join
from cinefold.operators.skew import HotKeys, estimated_bytes, hot_key_condition
from cinefold.storage.scratch import materialize

Order = Sequence[Column | str]

# Spark prunes a ranking window before its shuffle only for limits up to this value.
MAX_TOP_K = 1000
_SINGLE_STAGE_MAX_K = 100
_ONE_STEP_BYTES = 64 * 2**20
_TOP_K_SALT_BUCKETS = 256

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _range_partition_and_sort(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID (`_slice`) and row ID (`_row`).

    `_row` increases with the sort order and is consecutive within a partition.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    return materialized.withColumn(
        "_slice", F.shiftright("_row", _ROW_BITS).cast("int")
    )


def add_global_row_number(
    rows: DataFrame, order: Order, name: str = "position"
) -> tuple[DataFrame, int]:
    """Add a 1-based row number over the whole table in `order`, and also return the row count.

    Requires one shuffle. Only one row count per shuffle partition is collected to the driver.
    """
    partitioned = _range_partition_and_sort(rows, order)
    counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=1)
    )
    offset = F.get(array_literal(offsets, "array<bigint>"), F.col("_slice"))
    numbered = partitioned.withColumn(name, offset + F.col("_row") % (1 << _ROW_BITS))
    return numbered.drop("_row", "_slice"), sum(counts.values())


def add_preceding_max(
    rows: DataFrame, order: Order, value_col: str, name: str
) -> DataFrame:
    """Add the maximum of the non-null integer `value_col` over all preceding rows of the table.

    Only one maximum per shuffle partition is collected to the driver.
    """
    partitioned = _range_partition_and_sort(rows, order)
    maxima = dict(partitioned.groupBy("_slice").agg(F.max(value_col)).collect())
    prefix_maxima: list[int | None] = [None]
    for partition_id in range(max(maxima, default=0)):
        prefix_maxima.append(
            max({prefix_maxima[-1], maxima.get(partition_id)} - {None}, default=None)
        )
    prefix_max = F.get(array_literal(prefix_maxima, "array<bigint>"), F.col("_slice"))
    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.withColumn(
        name, F.greatest(prefix_max, F.max(value_col).over(preceding_window))
    ).drop("_row", "_slice")


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group in `order`, ranked from 1.

    Each input partition keeps only its local top `k` per group before the shuffle, so group size
    does not matter. A large `k` is merged in two stages, because `k` rows from each of many
    partitions would still overload a single task.
    """
    if k > MAX_TOP_K:
        return add_group_row_number(rows, keys, order, name).filter(F.col(name) <= k)

    def keep_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(name, rank).filter(F.col(name) <= k)

    if k > _SINGLE_STAGE_MAX_K:
        salted = rows.withColumn("_lane", F.spark_partition_id() % _TOP_K_SALT_BUCKETS)
        rows = keep_top_k(salted, *keys, "_lane").drop("_lane", name)
    return keep_top_k(rows, *keys)


def top_k_with_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Compute `top_k` (`k` up to `MAX_TOP_K`) and each group's `total` row count in one pass.

    Each input partition numbers its sorted rows before pruning them. The gap between one retained
    row and the next is then the number of rows it represents, and a sentinel row closes the last
    gap. These partial counts are stored in the rows, so unlike accumulators they stay correct when
    a task is retried. For a large table, the retained rows are merged in two stages.
    """

    def keep_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(name, rank).filter(F.col(name) <= k)

    def merge_partials(
        candidates: DataFrame, count: Column, *partition_cols: str
    ) -> DataFrame:
        total = F.sum(count).over(Window.partitionBy(*partition_cols))
        return keep_top_k(candidates.withColumn("total", total), *partition_cols)

    is_first = F.col("_row") % (1 << _ROW_BITS) == 0
    sentinel_flags = F.explode(
        F.when(is_first, F.lit([False, True])).otherwise(F.lit([False]))
    )
    flagged = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_end", sentinel_flags
    )
    flagged = flagged.withColumns(
        {key: F.when(~F.col("_end"), F.col(key)) for key in keys}
        | {"_slice": F.shiftright("_row", _ROW_BITS)}
    )
    local_keys = ["_slice", "_end", *keys]
    sorted_df = flagged.drop("_row").sortWithinPartitions(*local_keys, *order)
    local_top_k = keep_top_k(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), *local_keys
    )
    next_row_id = F.lead("_row").over(Window.partitionBy("_slice").orderBy("_row"))
    candidates = local_top_k.withColumn("total", next_row_id - F.col("_row")).filter(
        ~F.col("_end")
    )
    partial_count = F.col("total")
    if estimated_bytes(rows) > _ONE_STEP_BYTES:
        salted = candidates.withColumn("_lane", F.col("_slice") % _TOP_K_SALT_BUCKETS)
        candidates = merge_partials(salted, partial_count, *keys, "_lane")
        partial_count = F.when(F.col(name) == 1, F.col("total"))
    return merge_partials(candidates, partial_count, *keys).select(
        *rows.columns, name, "total"
    )


class WindowGroupOps:
    """Ordered operations for groups that fit in one task, using plain windows and aggregates."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def number(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return rows.withColumn(
            name, F.row_number().over(self._window(order)).cast("long")
        )

    def previous(
        self, rows: DataFrame, order: Order, value_col: str, name: str
    ) -> DataFrame:
        """Add the previous row's `value_col`, or null for the first row of a group."""
        return rows.withColumn(name, F.lag(value_col).over(self._window(order)))

    def running_sum(
        self, rows: DataFrame, order: Order, value_col: str, name: str
    ) -> DataFrame:
        """Add the sum of the non-null `value_col` up to and including each row."""
        return rows.withColumn(
            name, F.sum(value_col).over(_cumulative_window(self._window(order)))
        )

    def sorted_list(self, rows: DataFrame, value_col: str, distinct: bool) -> DataFrame:
        """Return one row per group, with `value_col` as an ascending array of non-null values."""
        collect = F.collect_set if distinct else F.collect_list
        return rows.groupBy(*self.keys).agg(
            F.sort_array(collect(value_col)).alias(value_col)
        )

    def _window(self, order: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)


class RangePartitionedGroupOps:
    """The operations of `WindowGroupOps` for a bounded number of arbitrarily large groups.

    The broadcast summaries have at most one row per group plus one per shuffle partition.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)
        self._piece = [*self.keys, "_slice"]
        self._across_slices = Window.partitionBy(*self.keys).orderBy("_slice")
        self._within_slice = Window.partitionBy(*self._piece).orderBy("_row")

    def number(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        partitioned = self._with_carry(
            rows, order, F.count("*"), self._sum_of_earlier_slices()
        )
        return self._finish(
            partitioned, name, F.col("_carry") + F.col("_row") - F.col("_first") + 1
        )

    def previous(
        self, rows: DataFrame, order: Order, value_col: str, name: str
    ) -> DataFrame:
        prev_partition_last = F.lag("_summary").over(self._across_slices)
        partitioned = self._with_carry(
            rows, order, F.max_by(value_col, "_row"), prev_partition_last
        )
        boundary_value = F.when(F.col("_row") == F.col("_first"), F.col("_carry"))
        return self._finish(
            partitioned,
            name,
            boundary_value.otherwise(F.lag(value_col).over(self._within_slice)),
        )

    def running_sum(
        self, rows: DataFrame, order: Order, value_col: str, name: str
    ) -> DataFrame:
        partitioned = self._with_carry(
            rows, order, F.sum(value_col), self._sum_of_earlier_slices()
        )
        local_sum = F.sum(value_col).over(_cumulative_window(self._within_slice))
        return self._finish(partitioned, name, F.col("_carry") + local_sum)

    def sorted_list(self, rows: DataFrame, value_col: str, distinct: bool) -> DataFrame:
        """Deduplicate and sort in parallel, so one task only concatenates the partial arrays."""
        values = rows.select(*self.keys, value_col)
        partitioned = _range_partition_and_sort(
            values.distinct() if distinct else values, [*self.keys, value_col]
        )
        partials = WindowGroupOps(self._piece).sorted_list(
            partitioned, value_col, distinct=False
        )
        sorted_partials = F.sort_array(F.collect_list(F.struct("_slice", value_col)))
        return partials.groupBy(*self.keys).agg(
            F.flatten(sorted_partials[value_col]).alias(value_col)
        )

    def _sum_of_earlier_slices(self) -> Column:
        return F.sum("_summary").over(_cumulative_window(self._across_slices)) - F.col(
            "_summary"
        )

    def _with_carry(
        self, rows: DataFrame, order: Order, summary: Column, carry: Column
    ) -> DataFrame:
        partitioned = _range_partition_and_sort(rows, [*self.keys, *order])
        summaries = partitioned.groupBy(*self._piece).agg(
            F.min("_row").alias("_first"), summary.alias("_summary")
        )
        carry_df = summaries.select(*self._piece, "_first", carry.alias("_carry"))
        return lookup_join(partitioned, F.broadcast(carry_df), self._piece)

    @staticmethod
    def _finish(partitioned: DataFrame, name: str, value: Column) -> DataFrame:
        return partitioned.withColumn(name, value).drop(
            "_row", "_slice", "_first", "_carry"
        )


GroupOps = WindowGroupOps | RangePartitionedGroupOps


def transform_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOps], DataFrame],
    sized_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Apply `transform` using plain windows for normal groups and range partitions for hot keys.

    `sized_like` is either precomputed `HotKeys` or a cheaper DataFrame with the same keys and
    similar group sizes, such as `rows` before a join. It is only used to identify hot keys.
    """
    if isinstance(sized_like, HotKeys):
        is_hot = sized_like.test(keys)
    else:
        is_hot = hot_key_condition(rows if sized_like is None else sized_like, keys)
    if is_hot is None:
        return transform(rows, WindowGroupOps(keys))
    non_skewed = transform(rows.filter(~is_hot), WindowGroupOps(keys))
    return non_skewed.unionByName(
        transform(rows.filter(is_hot), RangePartitionedGroupOps(keys))
    )


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    sized_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Add a `row_number` within each group, for any number and size of groups."""
    return transform_groups(
        rows, keys, lambda df, ops: ops.number(df, order, name), sized_like
    )


def collect_sorted_list(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    distinct: bool = True,
    sized_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Return one row per group, with its non-null values as an ascending array in `name`."""
    values = rows.select(*keys, value.alias(name))
    return transform_groups(
        values, keys, lambda df, ops: ops.sorted_list(df, name, distinct), sized_like
    )
