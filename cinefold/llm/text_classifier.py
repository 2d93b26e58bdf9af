"""A binary text quality classifier based on hashed words and surface features.

Each word hash bucket has a weight: the log-odds that its presence adds, estimated from counts that
Spark aggregates over the labelled texts. A text's mean, minimum and maximum word weight, along with
byte, length and repetition statistics, are the features of a logistic regression. Training uses
leave-one-out word counts, so a text's own label does not leak into its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, map_batches, apply_text_udf
from cinefold.llm.corpus import document_id, materialize_with_shuffle_cleanup
from cinefold.llm.words import Words, ngram_hashes

# Each of these features measures the fraction of a text's bytes in a character class.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"!#$%&*+<=>@[\\]^_`{|}~",
    "stops": b".,;:?",
    "line_ends": b"\n",
}
SURFACE_FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "words",
)
WORD_FEATURES = ("mean_weight", "least_weight", "greatest_weight")
FEATURES = SURFACE_FEATURES + WORD_FEATURES

_BUCKET_BITS = 18

# Additive smoothing: shrink a word's weight as if it also occurred in this many average texts.
_PRIOR_PSEUDOCOUNT = 20.0
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class WordCounts:
    """Text counts (`texts`) and bucket document frequencies (`holders`) per class: bad, good."""

    texts: np.ndarray
    holders: np.ndarray

    def features(
        self, buckets: pa.ListArray, train_labels: np.ndarray | None = None
    ) -> ColumnBatch:
        """Compute `WORD_FEATURES`. For training texts, pass labels to use leave-one-out counts."""
        doc_indices = pc.list_parent_indices(buckets).to_numpy()
        class_counts = self.texts[None]
        doc_freqs = self.holders[buckets.flatten().to_numpy()]
        if train_labels is not None:
            one_hot_labels = np.eye(2)[train_labels.astype(int)[doc_indices]]
            class_counts = class_counts - one_hot_labels
            doc_freqs = doc_freqs - one_hot_labels
        class_priors = (class_counts + 1) / (class_counts.sum(1, keepdims=True) + 2)
        bad_freqs, good_freqs = (doc_freqs / class_priors + _PRIOR_PSEUDOCOUNT).T
        weights = np.log(good_freqs / bad_freqs)
        min_weight, max_weight = np.zeros((2, len(buckets)))
        np.minimum.at(min_weight, doc_indices, weights)
        np.maximum.at(max_weight, doc_indices, weights)
        bucket_counts = np.maximum(buckets.value_lengths().to_numpy(), 1)
        mean_weight = np.bincount(doc_indices, weights, len(buckets)) / bucket_counts
        return dict(zip(WORD_FEATURES, (mean_weight, min_weight, max_weight)))


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over `FEATURES` for the log-odds of a good text, with the training prior."""

    words: WordCounts
    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls, word_counts: WordCounts, features: np.ndarray, labels: np.ndarray
    ) -> TextClassifier:
        """Fit ridge logistic regression. If either class is absent, the model is just the prior."""
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        if labels.all() or not labels.any():
            return cls(
                word_counts, np.zeros(len(FEATURES)), base_log_odds, base_log_odds
            )
        mean = features.mean(0)
        std = features.std(0) + 1e-3
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(coefs)
            )
            coefs += np.linalg.solve(
                hessian, design.T @ (labels - probs) - _L2_PENALTY * coefs
            )
        weights = coefs[:-1] / std
        return cls(
            word_counts, weights, float(coefs[-1] - weights @ mean), base_log_odds
        )

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the predicted log-odds for each full text, or null if it has no words."""
        features = _extract_surface_features(texts) | self.words.features(
            _hash_word_buckets(texts)
        )
        terms = (
            features[name] * weight for name, weight in zip(FEATURES, self.weights)
        )
        return pa.array(sum(terms, self.intercept), mask=features["words"] == 0)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> TextClassifier:
    """Train on the full texts of at most `max_rows` labelled ids, sampled by hash."""
    spark = docs.sparkSession
    doc_labels = (
        labels.groupBy(document_id()).agg((F.min("quality") > 0).alias("good")).dropna()
    )
    # Downsample before the limit, so that no task holds more than its share of the sample.
    num_labels = max(labels.count(), 1)
    sampled_labels = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(num_labels)) < max_rows
    )
    sampled_labels = F.broadcast(
        sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )

    def extract_features(texts: pa.Array) -> ColumnBatch:
        return _extract_surface_features(texts) | {"buckets": _hash_word_buckets(texts)}

    features_col = apply_text_udf(
        spark,
        extract_features,
        f"{_double_columns_ddl(SURFACE_FEATURES)}, buckets array<int>",
    )
    labelled_docs = docs.select(document_id(), "text").join(sampled_labels, "doc_id")
    labelled_docs = labelled_docs.select("doc_id", "good", features_col.alias("text"))
    deduped_docs = labelled_docs.groupBy("doc_id", "good").agg(
        F.max("text").alias("text")
    )
    examples = materialize_with_shuffle_cleanup(
        deduped_docs.select("good", "text.*").filter(F.col("words") > 0)
    )

    class_counts = dict(examples.groupBy("good").count().collect())
    doc_freqs = np.zeros((2**_BUCKET_BITS, 2))
    bucket_labels = examples.select(F.explode("buckets"), F.col("good").cast("int"))
    buckets, classes, counts = (
        bucket_labels.groupBy(bucket_labels.columns).count().toArrow().columns
    )
    doc_freqs[buckets.to_numpy(), classes.to_numpy()] = counts.to_numpy()
    word_counts = WordCounts(
        np.array([class_counts.get(False, 0), class_counts.get(True, 0)]), doc_freqs
    )
    broadcast_counts = spark.sparkContext.broadcast(word_counts)

    def add_leave_one_out_features(batch: pa.RecordBatch) -> ColumnBatch:
        passthrough = {name: batch[name] for name in ("good", *SURFACE_FEATURES)}
        return passthrough | broadcast_counts.value.features(
            batch["buckets"], batch["good"].to_numpy(False)
        )

    train_table = map_batches(
        examples,
        add_leave_one_out_features,
        f"good boolean, {_double_columns_ddl(FEATURES)}",
    ).toArrow()
    features = np.column_stack([train_table[name].to_numpy() for name in FEATURES])
    return TextClassifier.fit(word_counts, features, train_table["good"].to_numpy())


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _hash_word_buckets(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash buckets of each text's lowercased words (runs of letters)."""
    words = Words.of_letters(pc.utf8_lower(texts))
    buckets = (words.hashes() >> (64 - _BUCKET_BITS)).view(np.int64)
    packed_keys = np.sort(words.owners.astype(np.int64) << _BUCKET_BITS | buckets)
    doc_indices, buckets = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], 2**_BUCKET_BITS
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int32))


def _extract_surface_features(texts: pa.Array) -> ColumnBatch:
    """Compute language-independent surface features. Square roots spread out small ratios."""
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    text_lengths = np.diff(words.offsets)

    def mean_per_word(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    def byte_class_ratio(byte_class: bytes) -> np.ndarray:
        mask = words.data.translate(bytes(byte in byte_class for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, words.offsets)) / text_lengths

    def duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
        starts = words.gram_starts(ngram_size)
        doc_indices = words.owners[starts].astype(np.uint64)
        packed_keys = np.sort(
            doc_indices << 40 | ngram_hashes(hashes, ngram_size)[starts] >> 24
        )
        return mean_per_word(
            (packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 40).view(np.int64)
        )

    bigram_starts = words.gram_starts(2)
    ratios = {
        name: byte_class_ratio(byte_class) for name, byte_class in _BYTE_CLASSES.items()
    } | {
        "short_words": mean_per_word(words.owners[word_lengths <= 3]),
        "doubled_words": mean_per_word(
            words.owners[
                bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
            ]
        ),
        "repeated_words": duplicate_ngram_ratio(1),
        "repeated_phrases": duplicate_ngram_ratio(3),
    }
    return {name: np.sqrt(ratio) for name, ratio in ratios.items()} | {
        "word_length": np.log1p(mean_per_word(words.owners, word_lengths)),
        "words": np.log1p(words.counts),
    }
