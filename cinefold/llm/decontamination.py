"""Detect training documents that contain verbatim, edited or partial copies of benchmark items.

Texts are tokenized into lowercase alphanumeric runs, or into single characters for scripts without
spaces. Passages around candidate seeds (rare n-grams of the items) are extracted from the
documents and joined to the items on the seed. Each pair is scored by Smith-Waterman alignment.

Text shared by many items, such as a template or a reading passage, is called their skeleton. A
passage is aligned once per skeleton rather than once per item, and the result applies to all of
those items. Item-specific seeds still match the whole item. Full texts are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.llm.alignment import MATCH, align_all
from cinefold.llm.batches import ColumnBatch, map_batches, sanitized_text
from cinefold.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    id_from_key,
    select_keyed_rows,
    materialize_with_shuffle_cleanup,
)
from cinefold.llm.seeds import (
    MASKED_WORD,
    WINDOW_FACTOR,
    Grams,
    SeedFilter,
    extract_candidate_passages,
    tokenize_words,
    lookup_surprisal,
    estimate_word_surprisal,
)
from cinefold.operators.joins import lookup_join

_TOKENIZED_ITEMS_SCHEMA = (
    "item long, item_id long, words array<long>, grams array<long>"
)
_TARGET_TYPE = "struct<words: array<int>, seeds: array<long>>"
_SEEDED_ITEMS_SCHEMA = (
    f"item_id long, size int, needed int, whole {_TARGET_TYPE}, skeleton {_TARGET_TYPE}"
)
_ALIGNMENTS_SCHEMA = (
    "place long, content long, target long, score int, start_word int, end_word int"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying an alignment as a leak.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a
    leak if it reaches either `min_similarity` times the score of a full verbatim copy, or
    `min_score` (by default, the score of 13 consecutive matches). At least `seed_words` words must
    match; shorter items must match in full.

    An n-gram is a seed if its surprisal reaches `rare_bits` or it is in the rarer half of its item.
    Every span long enough to count as a leak has a seed, however common its words are. N-grams
    that occur in more than `template_items` items form skeletons; none are dropped.
    """

    seed_words: int = 3
    rare_bits: float = 30.0
    min_similarity: float = 0.5
    min_score: int = 13 * MATCH
    template_items: int = 8

    def needed(self, num_words: int) -> int:
        """Return the minimum score at which an item of `num_words` words counts as leaked."""
        threshold = min(
            math.ceil(self.min_similarity * MATCH * num_words), self.min_score
        )
        return max(threshold, MATCH * min(num_words, self.seed_words))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return one row per document and leaked item. `benchmark` must have `item_id` and `text`.

    The output has `doc_id`, `item_id`, `score`, `similarity` (0 to 1), and the matched word range
    [`start_word`, `end_word`) in the document. Null, empty and duplicate items are allowed. A shared
    template produces one row per item that uses it; `flag_contaminated` only counts those items.
    """
    scores, items = align_with_items(docs, benchmark, thresholds)
    leaks = lookup_join(scores, _explode_targets(items), "target").filter(
        F.col("score") >= F.col("needed")
    )
    best_leak = F.max(_leak_struct(F.col("size"), F.col("item_id"))).alias("leak")
    output_fields = ("item_id", "score", "similarity", "start_word", "end_word")
    per_item = leaks.groupBy(*DOCUMENT_KEY, "item_id").agg(best_leak)
    return per_item.select(id_from_key(), *(f"leak.{name}" for name in output_fields))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leak count `n_items`, and strongest leak.

    Ties are broken by the highest `item_id`. Clean rows, including those with null or empty text,
    have a score and similarity of 0 and a null `item_id`. See the package documentation for other
    edge cases.
    """
    scores, items = align_with_items(docs, benchmark, thresholds)
    leaks = _find_skeleton_leaks(scores, items).unionByName(
        _find_whole_item_leaks(scores, items)
    )
    per_doc = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.sum("n_items").alias("n_items"), F.max("leak").alias("leak")
    )
    flagged = lookup_join(
        docs.select(*document_key(), document_id()), per_doc, DOCUMENT_KEY, "left"
    )
    return flagged.select(
        "doc_id", F.col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
    ).fillna(0, ["n_items", "similarity", "score"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the rows of `docs` that contain no leaked benchmark items."""
    scores, items = align_with_items(docs, benchmark, thresholds)
    min_scores = (
        _explode_targets(items).groupBy("target").agg(F.min("needed").alias("needed"))
    )
    leaks = lookup_join(scores, min_scores, "target").filter(
        F.col("score") >= F.col("needed")
    )
    contaminated_keys = materialize_with_shuffle_cleanup(
        leaks.select(*DOCUMENT_KEY).distinct()
    )
    return lookup_join(
        select_keyed_rows(docs), contaminated_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def align_with_items(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> tuple[DataFrame, DataFrame]:
    """Return the best alignment for each document and `target` that share a seed, and the items.

    Each item has a `size`, a minimum score `needed`, and nullable target IDs `whole` and `skeleton`.
    """
    items = materialize_with_shuffle_cleanup(
        _build_seeded_items(benchmark, estimate_word_surprisal(docs), thresholds)
    )
    seeded_targets = items.select(F.inline(F.array("whole", "skeleton"))).dropna()
    seeded_targets = seeded_targets.withColumns(
        {"target": F.xxhash64("words"), "size": F.size("words")}
    )
    targets = seeded_targets.select(
        "target", F.col("words").alias("item_words")
    ).distinct()
    seeds = materialize_with_shuffle_cleanup(
        seeded_targets.select(
            "target", "size", F.explode("seeds").alias("seed")
        ).distinct()
    )
    passages = materialize_with_shuffle_cleanup(
        extract_candidate_passages(docs, SeedFilter(seeds, thresholds.seed_words))
    )

    hits = passages.select(
        "passage", F.inline(F.arrays_zip("seeds", "at")).alias("seed", "at")
    )
    position = F.col("at")
    radius = WINDOW_FACTOR * F.col("size")
    candidate_windows = (
        lookup_join(hits, seeds, "seed")
        .groupBy("passage", "target")
        .agg(
            F.greatest(F.min(position - radius), F.lit(0)).alias("low"),
            F.max(position + radius).alias("high"),
        )
    )
    trimmed = lookup_join(
        candidate_windows, passages.drop("seeds", "at"), "passage"
    ).select(
        *DOCUMENT_KEY,
        "target",
        (F.col("first_word") + F.col("low")).alias("first_word"),
        F.slice("words", F.col("low") + 1, F.col("high") - F.col("low")).alias("words"),
    )
    aligned = map_batches(
        lookup_join(trimmed, targets, "target").hint("rebalance"),
        _align_batch,
        _ALIGNMENTS_SCHEMA,
    )
    best_alignment = F.max(F.struct("score", "start_word", "end_word")).alias("best")
    scores = aligned.groupBy(*DOCUMENT_KEY, "target").agg(best_alignment)
    target_id_cols = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(f"{name}.words"))
        for name in ("whole", "skeleton")
    }
    return materialize_with_shuffle_cleanup(
        scores.select(*DOCUMENT_KEY, "target", "best.*")
    ), items.withColumns(target_id_cols)


def _build_seeded_items(
    benchmark: DataFrame, surprisal: np.ndarray, thresholds: LeakThresholds
) -> DataFrame:
    """Return each distinct item that contains words, with the words and seeds of its two targets."""
    surprisal_broadcast = benchmark.sparkSession.sparkContext.broadcast(surprisal)

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        words = tokenize_words(batch["text"])
        non_empty = batch.filter(words.counts > 0)
        items = [
            hashes
            for hashes in np.split(words.hashes(), words.bounds[1:-1])
            if len(hashes)
        ]
        return {
            "item": non_empty["item"],
            "item_id": non_empty["item_id"],
            "words": [hashes.view(np.int64) for hashes in items],
            "grams": [
                np.unique(Grams.of(item, thresholds.seed_words).hashes)
                for item in items
            ],
        }

    def build_batch_targets(batch: pa.RecordBatch) -> ColumnBatch:
        items = [words.values.to_numpy().view(np.uint64) for words in batch["words"]]
        shared_ngrams = (ngrams.values.to_numpy() for ngrams in batch["shared"])
        targets = [
            _build_targets(*item, surprisal_broadcast.value, thresholds)
            for item in zip(items, shared_ngrams)
        ]
        return {
            "item_id": batch["item_id"],
            "size": list(map(len, items)),
            "needed": [thresholds.needed(len(item)) for item in items],
            "whole": [whole for whole, _ in targets],
            "skeleton": [skeleton for _, skeleton in targets],
        }

    texts = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    items = materialize_with_shuffle_cleanup(
        map_batches(
            texts.withColumn("item", F.xxhash64("*")),
            tokenize_batch,
            _TOKENIZED_ITEMS_SCHEMA,
        )
    )
    ngrams = items.select("item", F.explode("grams").alias("gram"))
    frequent_ngrams = (
        ngrams.groupBy("gram")
        .count()
        .filter(F.col("count") > thresholds.template_items)
    )
    shared_ngrams = lookup_join(ngrams, frequent_ngrams, "gram").groupBy("item")
    shared_ngrams = shared_ngrams.agg(F.collect_list("gram").alias("shared"))
    items_with_shared = items.drop("grams").join(shared_ngrams, "item", "left")
    return map_batches(
        items_with_shared.withColumn("shared", coalesce_to_empty_array("shared")),
        build_batch_targets,
        _SEEDED_ITEMS_SCHEMA,
    )


def _build_targets(
    item: np.ndarray,
    shared_ngrams: np.ndarray,
    surprisal: np.ndarray,
    thresholds: LeakThresholds,
) -> tuple[dict | None, dict | None]:
    """Return the whole-item target (own seeds) and skeleton target (shared seeds); one may be None."""
    ngrams = Grams.of(item, thresholds.seed_words)
    words = item.astype(np.int32)
    is_shared = np.isin(ngrams.hashes, shared_ngrams)
    min_leak_words = math.ceil(thresholds.needed(len(item)) / MATCH)
    is_seed = ngrams.seeds(
        lookup_surprisal(item, surprisal),
        is_shared,
        thresholds.rare_bits,
        min_leak_words,
    )
    skeleton_indices = ngrams.covered(is_shared, is_seed)
    if len(skeleton_indices) == len(item):
        return None, {"words": words, "seeds": ngrams.hashes[is_seed]}
    whole = {"words": words, "seeds": ngrams.hashes[is_seed & ~is_shared]}
    if not len(skeleton_indices):
        return whole, None
    skeleton = np.full(
        skeleton_indices[-1] - skeleton_indices[0] + 1, MASKED_WORD, np.int32
    )
    skeleton[skeleton_indices - skeleton_indices[0]] = words[skeleton_indices]
    return whole, {"words": skeleton, "seeds": ngrams.hashes[is_seed & is_shared]}


def _align_batch(batch: pa.RecordBatch) -> ColumnBatch:
    sequences = zip(batch["item_words"], batch["words"])
    alignments = align_all(
        (a.values.to_numpy(), b.values.to_numpy()) for a, b in sequences
    )
    scores, starts, ends = np.array(alignments).T
    return {name: batch[name] for name in [*DOCUMENT_KEY, "target"]} | {
        "score": scores,
        "start_word": batch["first_word"].to_numpy() + starts,
        "end_word": batch["first_word"].to_numpy() + ends,
    }


def _explode_targets(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "target", F.explode(F.array_compact(F.array("whole", "skeleton")))
    )


def _leak_struct(size: Column, item_id: Column) -> Column:
    """Build a leak struct from an alignment, with fields ordered so stronger leaks sort higher."""
    similarity = (F.col("score") / (MATCH * size)).alias("similarity")
    return F.struct(
        similarity, "score", item_id.alias("item_id"), "start_word", "end_word"
    )


def _find_skeleton_leaks(scores: DataFrame, items: DataFrame) -> DataFrame:
    """Return the leaked item count `n_items` and the strongest leak per document and skeleton."""
    by_size = items.dropna(subset="skeleton").groupBy("skeleton", "size", "needed")
    by_size = by_size.agg(
        F.count("*").alias("items"), F.max("item_id").alias("item_id")
    )
    tiers = F.sort_array(F.collect_list(F.struct("size", "needed", "items", "item_id")))
    skeleton_tiers = by_size.groupBy(F.col("skeleton").alias("target")).agg(
        tiers.alias("tiers")
    )
    leaked_tiers = F.filter("tiers", lambda tier: tier.needed <= F.col("score"))
    n_items = F.aggregate(
        leaked_tiers, F.lit(0).cast("long"), lambda acc, tier: acc + tier.items
    )
    shortest_tier = F.col("tiers")[0]
    return lookup_join(
        scores, skeleton_tiers, "target", also=shortest_tier.needed <= F.col("score")
    ).select(
        *DOCUMENT_KEY,
        n_items.alias("n_items"),
        _leak_struct(shortest_tier["size"], shortest_tier.item_id).alias("leak"),
    )


def _find_whole_item_leaks(scores: DataFrame, items: DataFrame) -> DataFrame:
    """Return whole-item leaks. `n_items` is 0 for items already counted through their skeleton."""
    whole_items = items.dropna(subset="whole").withColumnRenamed("whole", "target")
    leaks = lookup_join(scores, whole_items, "target").filter(
        F.col("score") >= F.col("needed")
    )
    skeleton_scores = scores.selectExpr(
        *DOCUMENT_KEY, "target AS skeleton", "score AS part"
    )
    return lookup_join(
        leaks, skeleton_scores, [*DOCUMENT_KEY, "skeleton"], "left"
    ).select(
        *DOCUMENT_KEY,
        F.when(F.col("part") >= F.col("needed"), 0).otherwise(1).alias("n_items"),
        _leak_struct(F.col("size"), F.col("item_id")).alias("leak"),
    )
