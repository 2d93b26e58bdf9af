"""Select seeds from benchmark items and extract the document passages around seed matches.

A seed is a short n-gram or skip-gram, with at most one word skipped between adjacent terms, so it
tolerates word substitutions, insertions and deletions. Only two bounded tables are broadcast: the
surprisal of hashed words (1 MB) and a Bloom filter of the seeds (at most 16 MB).
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import (
    ColumnBatch,
    map_batches,
    map_partitions,
    sanitized_text,
)
from cinefold.llm.corpus import DOCUMENT_KEY, document_key
from cinefold.llm.words import (
    Words,
    ngram_hashes,
    mix64,
    concat_ranges,
    skipgram_hashes,
)

# Maximum extent of an alignment on either side of a seed, as a multiple of the item's length.
WINDOW_FACTOR = 2

# Sentinel for a word that never matches.
MASKED_WORD = 0

# Scripts written without spaces, where each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_WORD_BUCKET_BITS = 18
_SCALE_SALT = 0x0123456789ABCDEF
_PASSAGES_SCHEMA = "place long, content long, first_word int, words array<int>, seeds array<long>, at array<int>"


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words."""
    spaced_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return Words.of_letters(spaced_texts, digits=True)


def estimate_word_surprisal(docs: DataFrame) -> np.ndarray:
    """Estimate the surprisal of each word hash bucket as -log2 of its share of all contexts.

    Only distinct trigram contexts are counted, using one Flajolet-Martin bitmap per bucket, so
    duplicating a text does not make its words appear more common.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        bitmaps = np.zeros(2**_WORD_BUCKET_BITS, np.int64)
        for batch in batches:
            words = tokenize_words(batch["text"])
            hashes = words.hashes()
            starts = words.gram_starts(3)
            contexts = mix64(ngram_hashes(hashes, 3)[starts]).view(np.int64)
            np.bitwise_or.at(
                bitmaps, _hashes_to_buckets(hashes[starts + 1]), contexts & -contexts
            )
        yield {"bucket": np.flatnonzero(bitmaps), "bitmap": bitmaps[bitmaps != 0]}

    sketches_df = map_partitions(
        docs.select(sanitized_text()), sketch_partition, "bucket int, bitmap long"
    )
    bit_counts = (
        sketches_df.groupBy("bucket")
        .agg(F.bit_count(F.bit_or("bitmap")).alias("bits"))
        .toArrow()
    )
    counts = np.full(2**_WORD_BUCKET_BITS, 0.5)
    counts[bit_counts["bucket"].to_numpy()] = np.exp2(bit_counts["bits"].to_numpy()) - 1
    return np.log2(counts.sum() / counts).astype(np.float32)


class Grams(NamedTuple):
    """Hashes and word positions of an item's candidate seeds, with contiguous n-grams first."""

    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, size: int) -> "Grams":
        """Build grams from one or more word hashes. An item shorter than `size` yields one gram."""
        shapes = _seed_shapes([min(size, len(words))])
        hashes = [skipgram_hashes(words, shape).view(np.int64) for shape in shapes]
        positions = [
            np.add.outer(np.arange(len(shape_hashes)), shape)
            for shape_hashes, shape in zip(hashes, shapes)
        ]
        return cls(np.concatenate(hashes), np.concatenate(positions))

    def seeds(
        self,
        word_surprisal: np.ndarray,
        is_shared: np.ndarray,
        surprisal_threshold: float,
        min_match_words: int,
    ) -> np.ndarray:
        """Return a boolean mask of the grams selected as seeds.

        A gram is selected if its surprisal reaches `surprisal_threshold` or the item's median, or
        if it is the rarest contiguous gram in a window of `min_match_words` words (winnowing).
        Winnowing prefers grams unique to the item over those flagged in `is_shared`.
        """
        gram_surprisal = word_surprisal[self.places].sum(1)
        size = self.places.shape[1]
        is_seed = gram_surprisal >= min(surprisal_threshold, np.median(gram_surprisal))
        ngram_scores = (gram_surprisal + ~is_shared * gram_surprisal.max())[
            : len(word_surprisal) - size + 1
        ]
        windows = sliding_window_view(
            ngram_scores, np.clip(min_match_words - size + 1, 1, len(ngram_scores))
        )
        is_seed[windows.argmax(1) + np.arange(len(windows))] = True
        return is_seed

    def covered(self, selected: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the word positions of `selected` grams in spans that contain a selected seed."""
        positions = np.unique(
            concat_ranges(self.places[selected, 0], self.places[selected, -1] + 1)
        )
        span_ids = positions - np.arange(len(positions))
        seeded_span_ids = span_ids[
            np.searchsorted(positions, self.places[selected & seeds, 0])
        ]
        return np.intersect1d(
            positions[np.isin(span_ids, seeded_span_ids)], self.places[selected]
        )


def lookup_surprisal(words: np.ndarray, surprisal_table: np.ndarray) -> np.ndarray:
    """Look up word hashes in the table returned by `estimate_word_surprisal`."""
    return surprisal_table[_hashes_to_buckets(words)]


class SeedFilter:
    """Bloom filter holding each `seed`, both alone and salted with the log2 of its item's `size`.

    False positives are dropped by the downstream join.
    """

    _SHIFTS = (37, 18, 0)
    _SPARE_BITS, _MAX_BITS = 9, 27

    def __init__(self, seeds: DataFrame, seed_words: int):
        scaled_df = seeds.withColumn("scale", F.ceil(F.log2(F.col("size") + 1)))
        seed_counts = (
            scaled_df.groupBy("scale", F.least("size", F.lit(seed_words)))
            .count()
            .collect()
        )
        self.shapes = _seed_shapes({row[1] for row in seed_counts})
        self._scales = sorted({row.scale for row in seed_counts})
        index_bits = (
            sum(row["count"] for row in seed_counts).bit_length() + self._SPARE_BITS
        )
        self._mask = 2 ** min(index_bits, self._MAX_BITS) - 1
        key_exprs = ("seed", f"(seed ^ scale * {_SCALE_SALT})")
        bit_exprs = (
            f"{key} >>> {shift} & {self._mask}"
            for key, shift in product(key_exprs, self._SHIFTS)
        )
        bitset_words = (
            scaled_df.select(F.explode(F.array(*map(F.expr, bit_exprs))).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("index"))
            .agg(F.expr("bit_or(1L << int(bit & 63)) AS bits"))
            .toArrow()
        )
        self._words = np.zeros(self._mask // 64 + 1, np.int64)
        self._words[bitset_words["index"].to_numpy()] = bitset_words["bits"].to_numpy()

    def hits(self, gram_hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be seeds."""
        indices = np.arange(len(gram_hashes))
        for shift in self._SHIFTS:
            bits = (gram_hashes >> shift & self._mask).view(np.int64)
            matches = np.flatnonzero(self._words[bits >> 6] >> (bits & 63) & 1)
            indices = indices[matches]
            gram_hashes = gram_hashes[matches]
        return indices

    def reach(self, seeds: np.ndarray) -> np.ndarray:
        """Return each seed's alignment window radius, based on the longest item containing it."""
        radii = np.zeros(len(seeds), np.int64)
        for scale in self._scales:
            radii[self.hits(seeds ^ scale * _SCALE_SALT)] = WINDOW_FACTOR << scale
        return radii


def extract_candidate_passages(docs: DataFrame, seeds: SeedFilter) -> DataFrame:
    """Return one row per `passage` around possible seed matches, merging overlapping windows."""
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(seeds)

    def extract_passages(batch: pa.RecordBatch) -> ColumnBatch:
        words = tokenize_words(batch["text"])
        hashes = words.hashes()
        hit_positions, hit_hashes = np.zeros(0, np.int64), hashes[:0]
        for shape in filter_broadcast.value.shapes:
            gram_hashes = skipgram_hashes(hashes, shape)
            hits = filter_broadcast.value.hits(gram_hashes)
            hits = hits[words.owners[hits] == words.owners[hits + shape[-1]]]
            hit_positions, hit_hashes = np.append(hit_positions, hits), np.append(
                hit_hashes, gram_hashes[hits]
            )
        radii, doc_indices = (
            filter_broadcast.value.reach(hit_hashes),
            words.owners[hit_positions],
        )
        window_starts = np.maximum(hit_positions - radii, words.bounds[doc_indices])
        order = np.argsort(window_starts)
        max_ends = np.maximum.accumulate(
            np.minimum(hit_positions + radii + 1, words.bounds[doc_indices + 1])[order]
        )
        cluster_offsets = np.flatnonzero(
            window_starts[order] >= np.append(0, max_ends)[:-1]
        )
        clusters = np.split(order, cluster_offsets)[1:]
        starts = window_starts[order[cluster_offsets]]
        ends = max_ends[np.roll(cluster_offsets, -1) - 1]
        doc_indices = doc_indices[order[cluster_offsets]]
        return {key: batch[key].take(doc_indices) for key in DOCUMENT_KEY} | {
            "first_word": starts - words.bounds[doc_indices],
            "words": [
                hashes[start:end].astype(np.int32) for start, end in zip(starts, ends)
            ],
            "seeds": [hit_hashes[hits].view(np.int64) for hits in clusters],
            "at": [
                (hit_positions[hits] - start).astype(np.int32)
                for hits, start in zip(clusters, starts)
            ],
        }

    passages_df = map_batches(
        docs.select(*document_key(), sanitized_text()),
        extract_passages,
        _PASSAGES_SCHEMA,
    )
    return passages_df.withColumn("passage", F.monotonically_increasing_id())


def _seed_shapes(sizes: Iterable[int]) -> list[tuple[int, ...]]:
    step_patterns = (
        steps for size in sizes for steps in product((1, 2), repeat=size - 1)
    )
    return [tuple(accumulate(steps, initial=0)) for steps in step_patterns]


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _WORD_BUCKET_BITS)).view(np.int64)
