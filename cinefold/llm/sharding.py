"""Partition a corpus into shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups are ordered by hash, which also randomises
the corpus order, and then partitioned into contiguous shards. The minimum feasible shard capacity
is found by binary search, testing each candidate by filling shards greedily.

The search does not collect the groups to the driver. It works on a bounded list of key ranges and
their sizes, and uses Spark to refine only the ranges around a shard boundary. The result is exact.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import array_literal
from cinefold.llm.corpus import (
    document_id,
    materialize_with_shuffle_cleanup,
    text_or_empty,
)
from cinefold.operators.ordering import RangePartitionedGroupOps

RECORD_HEADER_BYTES = 8

# Boundaries shift slightly as the capacity grows, so neighbouring key ranges are split as well.
_NEIGHBOURS = 4


class KeyRange(NamedTuple):
    """The groups with keys from `low` to `high` inclusive; a single group if `low == high`."""

    low: int
    high: int
    size: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    isolate_oversized: bool = True,
    payload: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `text`, `size`, and the 0-based `shard` and `slot` within it for each row.

    `size` is the text's length in UTF-8 bytes plus a record header. If given, `payload` (such as a
    checksum) replaces the text column. With `isolate_oversized`, groups larger than an even share
    are ordered first and each get a dedicated shard. The largest shard is still minimal for that
    order, and the other shards are not filled up to the size of an oversized group.

    Shards are empty only if there are too few groups. Null and empty texts form one group. Every
    row gets a unique slot, including duplicates and rows with a null id. Within a group, slots are
    ordered by id.
    """
    keyed_df = docs.select(
        document_id(),
        F.col("text").cast("string") if payload is None else payload,
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), 1).alias("key"),
    )
    groups_df = materialize_with_shuffle_cleanup(
        keyed_df.groupBy("key").agg(F.sum("size").alias("size"))
    )
    oversized_keys = (
        _find_oversized_keys(groups_df, num_shards) if isolate_oversized else []
    )
    boundaries = find_minimax_boundaries(
        groups_df.filter(~F.col("key").isin(oversized_keys)),
        num_shards - len(oversized_keys),
    )
    dedicated_shard = (
        F.array_position(array_literal(oversized_keys, "array<bigint>"), F.col("key"))
        - 1
    )
    shard = F.when(dedicated_shard >= 0, dedicated_shard).otherwise(
        len(oversized_keys) + _shard_index(boundaries)
    )
    # Break ties by source partition id so the sort can split a hot key with identical text and id.
    sharded_df = keyed_df.withColumns(
        {"shard": shard.cast("int"), "origin": F.spark_partition_id()}
    )
    numbered_df = RangePartitionedGroupOps(["shard"]).number(
        sharded_df, ["key", "doc_id", "origin"], "slot"
    )
    return numbered_df.withColumn("slot", F.col("slot") - 1).drop("key", "origin")


def find_minimax_boundaries(
    groups_df: DataFrame, num_shards: int, stretches_per_pass: int = 2**14
) -> list[int]:
    """Return the first key of each shard after the first.

    `groups_df` must have a non-negative `key` and a `size`. Capacities are tested as if multi-group
    key ranges could be split anywhere, which gives a lower bound on the optimum. The bound is exact
    once no boundary falls inside a range. Each pass collects about `stretches_per_pass` rows.
    """
    key_ranges = _summarize_key_ranges(groups_df, F.lit(0))
    while key_ranges:
        offsets = list(
            accumulate((key_range.size for key_range in key_ranges), initial=0)
        )
        capacity = bisect_left(
            range(offsets[-1] + 1),
            True,
            key=lambda size: _fill_shards_greedily(
                key_ranges, offsets, size, num_shards
            )[-1]
            == offsets[-1],
        )
        shard_ends = _split_largest_shards(
            _fill_shards_greedily(key_ranges, offsets, capacity, num_shards),
            key_ranges,
            offsets,
        )
        range_indices = [bisect_right(offsets, end) - 1 for end in shard_ends[:-1]]
        if all(offsets[index] == end for index, end in zip(range_indices, shard_ends)):
            return [key_ranges[index].low for index in range_indices]
        windows = (
            key_ranges[max(i - _NEIGHBOURS, 0) : i + _NEIGHBOURS + 1]
            for i in range_indices
        )
        coarse_ranges = {
            key_range
            for window in windows
            for key_range in window
            if key_range.low < key_range.high
        }
        key_ranges = sorted(
            {*key_ranges} - coarse_ranges
            | {*_split_key_ranges(groups_df, coarse_ranges, stretches_per_pass)}
        )
    return []


def _find_oversized_keys(groups_df: DataFrame, num_shards: int) -> list[int]:
    """Return the keys of groups that exceed an even share once larger groups are excluded."""
    remaining_size = groups_df.select(F.sum("size")).first()[0]
    oversized_keys = []
    for key, size in (
        groups_df.orderBy(F.desc("size"), "key").limit(num_shards - 1).collect()
    ):
        if size * (num_shards - len(oversized_keys)) <= remaining_size:
            break
        oversized_keys.append(key)
        remaining_size -= size
    return oversized_keys


def _last_valid_boundary(
    key_ranges: list[KeyRange], offsets: list[int], limit: int
) -> int:
    """Return the largest offset up to `limit` that is not known to fall inside a group."""
    index = bisect_right(offsets, limit) - 1
    is_indivisible = (
        index == len(key_ranges) or key_ranges[index].low == key_ranges[index].high
    )
    return offsets[index] if is_indivisible else limit


def _fill_shards_greedily(
    key_ranges: list[KeyRange], offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Return the end offset of each shard when shards are filled greedily up to `capacity`."""
    shard_ends = [0]
    for _ in range(num_shards):
        shard_ends.append(
            _last_valid_boundary(key_ranges, offsets, shard_ends[-1] + capacity)
        )
    return shard_ends[1:]


def _split_largest_shards(
    shard_ends: list[int], key_ranges: list[KeyRange], offsets: list[int]
) -> list[int]:
    """Split the largest shards roughly in half to populate those left empty by greedy filling."""
    boundaries = sorted({0, *shard_ends})
    while len(boundaries) <= len(shard_ends):
        candidates = []
        for start, end in pairwise(boundaries):
            midpoint = (start + end) // 2
            split_points = (
                _last_valid_boundary(key_ranges, offsets, midpoint),
                offsets[bisect_right(offsets, midpoint)],
            )
            candidates += [
                (start - end, abs(point - midpoint), point)
                for point in split_points
                if start < point < end
            ]
        if not candidates:
            break
        boundaries = sorted([*boundaries, min(candidates)[-1]])
    return boundaries[1:]


def _summarize_key_ranges(groups_df: DataFrame, range_id: Column) -> list[KeyRange]:
    grouped = groups_df.withColumn("stretch", range_id).dropna().groupBy("stretch")
    summary_df = grouped.agg(F.min("key"), F.max("key"), F.sum("size"))
    return [KeyRange(*row[1:]) for row in summary_df.collect()]


def _split_key_ranges(
    groups_df: DataFrame, coarse_ranges: set[KeyRange], target_count: int
) -> list[KeyRange]:
    """Split each key range on the bits that follow the common prefix of its keys."""
    split_bits = max((target_count // len(coarse_ranges)).bit_length() - 1, 1)
    prefixes_by_suffix_bits = defaultdict(list)
    for key_range in coarse_ranges:
        suffix_bits = (key_range.low ^ key_range.high).bit_length()
        prefixes_by_suffix_bits[suffix_bits].append(key_range.low >> suffix_bits)
    subrange_ids = (
        F.when(
            F.shiftright("key", suffix_bits).isin(prefixes),
            F.col("key").bitwiseAND(-1 << max(suffix_bits - split_bits, 0)),
        )
        for suffix_bits, prefixes in prefixes_by_suffix_bits.items()
    )
    return _summarize_key_ranges(groups_df, F.coalesce(*subrange_ids))


def _shard_index(boundaries: list[int]) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `key`, using binary search."""
    boundary_keys = array_literal(boundaries, "array<bigint>")
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(boundary_keys, next_index - 1) <= F.col("key"), next_index
        ).otherwise(index)

    return F.aggregate(array_literal(strides, "array<int>"), F.lit(0), advance)
