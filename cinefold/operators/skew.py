"""Utilities for detecting and mitigating data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_LIMIT_SETTING = "spark.cinefold.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a group exactly at the limit.
_SAMPLE_HITS = 64

# Lower bound on the on-disk size of a row with a random ID, even when compressed.
_MIN_ROW_BYTES = 16

_REPARTITION_BELOW_BYTES = 64 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the file-based size estimate that Spark uses to plan broadcasts. Triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast `rows` automatically."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows)


def group_limit(rows: DataFrame) -> int:
    """Return the row count above which a group is considered oversized in this session."""
    return int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )


@dataclass(frozen=True)
class HotKeys:
    """Key hashes of oversized groups."""

    digests: tuple[int, ...] = ()

    def test(self, keys: Sequence[str]) -> Column | None:
        """Return a condition that is true where `keys` form a hot key, or None if none is hot."""
        return F.xxhash64(*keys).isin(*self.digests) if self.digests else None


def find_hot_keys(rows: DataFrame, *groupings: Sequence[str]) -> list[HotKeys]:
    """Find the hot keys for each grouping in a single pass over the key columns.

    This only affects how a group is processed, never the result. Tiny tables are not scanned;
    otherwise only a small sample is shuffled. At most `MAX_HOT_KEYS` hashes per grouping are
    collected, largest group first, so any omitted group holds less than 1/10,000 of the
    rows.
    """
    limit = group_limit(rows)
    if all(
        estimated_bytes(rows.select(*keys)) < limit * _MIN_ROW_BYTES
        for keys in groupings
    ):
        return [HotKeys()] * len(groupings)
    fraction = min(1.0, _SAMPLE_HITS / limit)
    key_hashes = F.posexplode(F.array(*(F.xxhash64(*keys) for keys in groupings)))
    sample = rows.select(*sorted({key for keys in groupings for key in keys})).sample(
        fraction, 0
    )
    sample = sample.select(key_hashes.alias("grouping", "digest"))
    counts = sample.groupBy(*sample.columns).count()
    oversized = counts.filter(F.col("count") > limit * fraction).orderBy(
        F.desc("count")
    )
    hot_keys = oversized.limit(MAX_HOT_KEYS * len(groupings)).collect()
    return [
        HotKeys(tuple(row.digest for row in hot_keys if row.grouping == index))
        for index in range(len(groupings))
    ]


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition that is true for rows with a hot key, or None if there are none."""
    return find_hot_keys(rows, keys)[0].test(keys)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A large table is already read in many partitions, so it is not shuffled.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_partitions, key)
        if estimated_bytes(df) < _REPARTITION_BELOW_BYTES
        else df
    )
