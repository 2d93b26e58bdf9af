"""Spark settings that the jobs rely on, and a session builder for the command line."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied to any session that runs a job.
RUNTIME_DEFAULTS = {
    # Split a skewed join partition once it is twice the median size, even if the next operator
    # then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Spark 4.1 assumes a union preserves the partitioning of its inputs, which no longer holds once
    # adaptive execution coalesces or splits their partitions differently.
    "spark.sql.unionOutputPartitioning": "false",
    # Sketches are aggregated per genre and decade. A few hundred groups need no sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Let a task write valid and quarantined rows through concurrent writers, avoiding a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # JSON with duplicate keys is still well formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied by `build_session`. Set them explicitly if you build the session yourself.
STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2000 shuffle partitions Spark records only average block sizes, which would hide skewed
    # partitions from skew join optimization. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site per column expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans. Cache their generated code, including
    # across the sessions that a streaming query clones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def tune_session(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the runtime defaults and `extra_settings` without overriding values already set."""
    for key, value in {**RUNTIME_DEFAULTS, **(extra_settings or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("cinefold")
    builder = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())
