"""Helpers for running NumPy code on Arrow batches in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.llm.corpus import tune_for_corpus, text_or_empty
from cinefold.storage.location import TemporaryFolder
from cinefold.storage.scratch import shared_folder

# Maps column names to equal-length lists, NumPy arrays or Arrow arrays.
ColumnBatch = Mapping[str, Iterable]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows with the given schema."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Map each Arrow batch to any number of rows with the given schema."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], ColumnBatch], schema: str
) -> Column:
    """Compute a struct from each row's text with an Arrow UDF. No other column leaves the JVM."""
    arrow_schema = _prepare_arrow_schema(spark, schema)

    def run(texts: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(func(texts), arrow_schema).to_struct_array()

    return F.arrow_udf(run, schema)(sanitized_text())


def sanitized_text() -> Column:
    """Sanitize `text` for Arrow: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_library(tune_for_corpus(spark))
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        temp_dir = TemporaryFolder(shared_folder(spark))
        zip_file = temp_dir / f"{package.name}-sources.zip"
        zip_file.create(buffer.getvalue())
        temp_dir.remove_on_exit()
        sc.addPyFile(zip_file.uri)
        _shipped_app_ids.add(sc.applicationId)
