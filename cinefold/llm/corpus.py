"""Corpus table readers, document keys and session settings for text processing."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.operators.skew import repartition_if_small
from cinefold.session import tune_session
from cinefold.storage.scratch import LoopState, materialize

# Ids may be null or duplicated, so documents use a composite key: the id's sort key (`place`) and
# a hash of the text (`content`).
DOCUMENT_KEY = ["place", "content"]
_NULL_ID_SORT_KEY = 2**63 - 1

CORPUS_DEFAULTS = {
    # Text lengths vary too much for a row limit to bound a Python worker's memory use.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def tune_for_corpus(spark: SparkSession) -> SparkSession:
    """Apply the text processing defaults without overriding explicitly configured settings."""
    return tune_session(spark, CORPUS_DEFAULTS)


def materialize_with_shuffle_cleanup(
    df: DataFrame, state: LoopState | None = None
) -> DataFrame:
    """Materialize `df`, or advance `state` with it, and clean up its shuffle files immediately.

    The files are no longer needed once the table is written. Cleanup is enabled only temporarily,
    because it would force other queries in the session to recompute their shuffles.
    """
    with _temporary_conf_default(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return state.advance(df) if state else materialize(df)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins to sort-merge if one side has only small partitions."""
    return _temporary_conf_default(
        spark, _HASH_JOIN_SETTING, spark.conf.get(_PARTITION_SIZE_SETTING)
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Tune the session for text processing and read `<data_dir>/<name>.parquet`."""
    return tune_for_corpus(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is small."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, both of which are non-null."""
    sort_key = F.coalesce(document_id(), F.lit(_NULL_ID_SORT_KEY))
    return [sort_key.alias("place"), F.xxhash64(text_or_empty()).alias("content")]


def id_from_key() -> Column:
    """Recover the nullable `doc_id` from the document key."""
    return F.nullif("place", F.lit(_NULL_ID_SORT_KEY)).alias("doc_id")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text."""
    return docs.select(*document_key(), text_or_empty())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in `row` to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
