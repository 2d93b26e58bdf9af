"""Bucketed reads and writes for plain folders.

Spark supports bucketing only through its catalog, so each folder is registered as an external
table for the duration of the call. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinefold.operators.skew import estimated_bytes
from cinefold.storage.location import Location
from cinefold.storage.scratch import HIGH_COMPRESSION_CODEC

BUCKET_BYTES_SETTING = "spark.cinefold.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**16

# Spark's estimate for a source of unknown size, such as a database, exceeds this value.
_UNKNOWN_BYTES = 2**56


def buckets_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return a power-of-two bucket count, so that similarly sized tables get the same count."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    is_size_known = size_bytes < _UNKNOWN_BYTES
    target_count = (
        -(-size_bytes // bucket_bytes)
        if is_size_known
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(1 << max(target_count - 1, 0).bit_length(), MAX_BUCKETS)


def buckets_for_tables(*tables: DataFrame) -> int:
    """Return the bucket count for the combined estimated size of the tables."""
    return buckets_for_bytes(tables[0].sparkSession, sum(map(estimated_bytes, tables)))


def write_bucketed(
    df: DataFrame,
    folder: Location,
    num_buckets: int,
    key: Sequence[str],
    partition_by: list[str],
) -> None:
    """Write one sorted file per non-empty bucket in each partition."""
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    writer = writer.option("compression", HIGH_COMPRESSION_CODEC)
    with _temporary_table(df.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", partitionBy=partition_by, path=folder.qualified()
        )


def read_bucketed(
    root: Location,
    folders: Sequence[str],
    schema: StructType,
    num_buckets: int,
    key: Sequence[str],
) -> DataFrame:
    """Read folders under `root` as one bucketed table that joins on `key` without a shuffle."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    path_glob = root.qualified() + "/{" + ",".join(folders) + "}"
    path_glob = path_glob.replace("\\", "\\\\").replace("'", r"\'")
    with _temporary_table(root.spark) as name:
        root.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{path_glob}'"
        )
        return root.spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"cinefold_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
