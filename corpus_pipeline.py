"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet in shared storage, so losing an
executor only recomputes part of one stage. All stages but the last preserve their input columns.
Edge-case rows are handled as documented by each operator, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.alignment import MATCH
from cinefold.llm.corpus import (
    read_corpus_table,
    read_documents,
    materialize_with_shuffle_cleanup,
    tune_for_corpus,
)
from cinefold.llm.decontamination import LeakThresholds, drop_contaminated
from cinefold.llm.language import drop_unidentified, train_language_tagger
from cinefold.llm.lines import drop_duplicate_lines
from cinefold.llm.queries import packing_plan
from cinefold.llm.simhash import drop_near_duplicates
from cinefold.storage.scratch import LoopState

MIN_ORIGINAL_CONTENT_RATIO = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering half its words.

    The language tagger is trained on rows with a non-null `lang`. If there are none, every document
    that contains a letter is kept.
    """
    tune_for_corpus(spark)
    return drop_unidentified(docs, train_language_tagger(docs))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`.

    A document is dropped if less than 20% of it remains. It is a near duplicate of earlier text,
    but the next stage could not detect that once the shared lines are removed.
    """
    tune_for_corpus(spark)
    deduplicated_df = drop_duplicate_lines(
        docs, min_kept_share=MIN_ORIGINAL_CONTENT_RATIO
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates."""
    tune_for_corpus(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Line deduplication can leave only a fragment of a leaked item, so eight consecutive matching
    words count as a leak here.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, LeakThresholds(min_score=8 * MATCH))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    tune_for_corpus(spark)
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is deleted from disk as soon as the next stage's output is written.
    """
    docs = read_documents(spark, sf_dir)
    loop_state = LoopState()
    for _, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), loop_state)
    return docs
