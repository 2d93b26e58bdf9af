"""Parquet readers for the catalogue and its logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import EDIT_LOGS, SCHEMAS
from cinefold.storage.location import Location
from cinefold.storage.store import TableStore


def _read(store: TableStore, name: str) -> DataFrame:
    if name in store:
        return store.read(name)
    return store.spark.read.schema(SCHEMAS[name]).parquet(
        (store.folder / f"{name}.parquet").uri
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalogue from a folder.

    Each table is read from `<data_dir>/<name>.parquet` (a file or a folder) unless a job has
    published a newer version to `data_dir`. This allows jobs to be chained in place.
    """
    return Catalog(partial(_read, TableStore(Location(spark, data_dir))))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a catalogue table or log with its declared schema, resolved as in `read_catalog`."""
    return _read(TableStore(Location(spark, data_dir)), name)


def read_in_parts(
    spark: SparkSession, data_dir: str, name: str, num_parts: int
) -> DataFrame:
    """Read a log and add a zero-based `part` column that splits each file into contiguous ranges.

    Logs are stored in arrival order, so the parts replay that order, including late-arriving rows.
    """
    log = read_table(spark, data_dir, name)
    row_index = F.col("_metadata.row_index")
    max_file_rows = (log.select(F.max(row_index)).first()[0] or 0) + 1
    return log.withColumn(
        "part", F.call_function("div", row_index * num_parts, F.lit(max_file_rows))
    )


def read_edit_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three edit logs, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in EDIT_LOGS}
