"""Word-level language tagging and document-level language identification.

A single task trains a conditional random field (CRF) on a bounded sample. The model is broadcast
and applied to full texts in the tasks that read them. Only the sample is shuffled.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.batches import (
    ColumnBatch,
    map_partitions,
    apply_text_udf,
    sanitized_text,
)
from cinefold.llm.corpus import document_id
from cinefold.llm.crf import WordTagger
from cinefold.llm.words import Words

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start int, end int>>"


def train_language_tagger(
    docs: DataFrame, max_documents: int = 4000, max_languages: int = 256
) -> WordTagger | None:
    """Train a tagger on a sample of the documents' `text` and non-null `lang` labels.

    Returns None if no sampled text contains a letter. The sample is hash-based, stratified equally
    by language, and holds at most `max_documents` full texts. Model size is linear in the number of
    languages and tagging cost is quadratic, so more than `max_languages` distinct labels raise
    `ValueError`.
    """
    labelled = docs.select(
        document_id(), F.col("lang").cast("string"), sanitized_text()
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"`lang` has more than {max_languages} different values")
    if not lang_counts:
        return None
    count_by_lang = F.create_map(
        *(F.lit(value) for entry in lang_counts.items() for value in entry)
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), count_by_lang[F.col("lang")])
    sample = (
        labelled.filter(hash_bucket < max_documents / len(lang_counts))
        .select("lang", "text")
        .distinct()
        .withColumn("turn", F.xxhash64("text", "lang"))
        .orderBy("turn")
        .limit(max_documents)
    )
    model_rows = map_partitions(
        sample.coalesce(1), _train_partition, "tagger binary"
    ).collect()
    return pickle.loads(model_rows[0].tagger) if model_rows else None


def _train_partition(sample: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    valid_batches = [
        batch.filter(pc.match_substring_regex(batch["text"], _LETTER_PATTERN))
        for batch in sample
    ]
    if any(map(len, valid_batches)):
        rows = pa.concat_batches(valid_batches).sort_by("turn")
        yield {
            "tagger": [
                pickle.dumps(WordTagger.train(rows["text"], rows["lang"].to_pylist()))
            ]
        }


def identify_languages(docs: DataFrame, tagger: WordTagger | None) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred`, `score` and language `spans`.

    The score is the expected fraction of the text's words in the predicted language. Spans are runs
    of words with the same most likely language, with offsets in code points. Predictions depend
    only on the text, so ids may be null or duplicated. Ties go to the language that sorts first.
    Null texts, texts without letters, and all texts when `tagger` is None are labelled `und` with
    score 0 and no spans.
    """
    predictions = docs.select(
        document_id(), _predict_language(docs.sparkSession, tagger).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, tagger: WordTagger | None, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose top language reaches `min_score`, or, without a tagger, rows with a letter."""
    if tagger is None:
        return docs.filter(sanitized_text().rlike(_LETTER_PATTERN))
    return docs.filter(
        _predict_language(docs.sparkSession, tagger)["score"] >= min_score
    )


def tag_texts(texts: pa.Array, tagger: WordTagger) -> ColumnBatch:
    """Compute the prediction columns of `identify_languages` for a batch of texts."""
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
    words = Words.of_letters(pc.if_else(has_letter, texts, pa.scalar("", texts.type)))
    probs = tagger.chances(words.strings(), words.counts)
    expected_counts = np.column_stack(
        [np.bincount(words.owners, lang_probs, len(texts)) for lang_probs in probs.T]
    )
    lang_names = pa.array([*tagger.languages, UNDETERMINED])
    return {
        "lang_pred": lang_names.take(
            np.where(words.counts, expected_counts.argmax(axis=1), len(lang_names) - 1)
        ),
        "score": np.minimum(
            expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1
        ).round(4),
        "spans": _build_language_spans(words, probs.argmax(axis=1), lang_names),
    }


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_names: pa.Array
) -> pa.Array:
    span_keys = words.owners.astype(np.int64) * len(lang_names) + labels
    first_indices = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(span_keys, append=-1))
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.offsets[words.owners[first_indices]])
    starts, ends = (
        to_code_point_offsets(offsets) - text_starts
        for offsets in (words.starts[first_indices], words.ends[last_indices])
    )
    spans = pa.StructArray.from_arrays(
        [lang_names.take(labels[first_indices]), starts, ends], ["lang", "start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_indices, words.bounds), spans)


def _predict_language(spark: SparkSession, tagger: WordTagger | None) -> Column:
    if tagger is None:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    broadcast_tagger = spark.sparkContext.broadcast(tagger)
    return apply_text_udf(
        spark,
        lambda texts: tag_texts(texts, broadcast_tagger.value),
        _PREDICTION_SCHEMA,
    )
