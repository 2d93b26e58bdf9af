"""Deduplicate long substrings across documents using relative Lempel-Ziv parsing.

Each document is factorized against the text of the documents with smaller ids. An index identifies
the blocks of that text that can yield a long factor, so only those are joined to the document.

The index uses minimizers: the anchor of each window of `min_words` words is its short n-gram with
the smallest hash. Consecutive windows usually share an anchor and are merged into one block. Equal
windows have equal anchors, so every block that a window can match is indexed under that window's
anchor. This takes about one entry per 18 words. Hashes only select candidate references; removed
text is always verified word by word.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once
from cinefold.llm.batches import ColumnBatch, map_batches, sanitized_text
from cinefold.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    id_from_key,
    materialize_with_shuffle_cleanup,
)
from cinefold.llm.lempel_ziv import find_long_factors
from cinefold.llm.words import Words, ngram_hashes, mix64, range_hashes
from cinefold.operators.joins import lookup_join, union_all

MIN_WORDS = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEGMENT_KEY = [*DOCUMENT_KEY, "start", "end"]
_PAGE_WORDS = 256

_BLOCKS_SCHEMA = (
    "place long, content long, start int, end int, anchor long, digest long"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "spans array<struct<start int, end int, source_id long, source_start int>>"
)


def dedupe_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, max_blocks_per_anchor: int = 8
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly. Runs are matched against the
    original input, not the deduplicated text. Returns each row's `doc_id`, `n_words`, `n_removed`,
    the remaining words joined by single spaces as `text`, and the removed word `spans`, each with
    a source location that it duplicates. A document is never matched against itself or others with
    the same id. See the package documentation for other edge cases.

    `max_blocks_per_anchor` affects only the query plan: when more blocks share an anchor, they are
    indexed by each of their windows instead, so no block is paired with more than that many others.
    """
    texts = docs.select(*document_key(), sanitized_text())
    source_segments = _find_source_segments(texts, min_words, max_blocks_per_anchor)
    with_references = lookup_join(
        texts,
        _fetch_reference_texts(source_segments, texts, min_words),
        DOCUMENT_KEY,
        "left",
    )

    def dedupe_batch(batch: pa.RecordBatch) -> ColumnBatch:
        documents = zip(
            batch["text"].cast(pa.large_binary()), batch["references"].to_pylist()
        )
        results = [
            _remove_duplicate_spans(text.as_py(), segments or [], min_words)
            for text, segments in documents
        ]
        columns = dict(zip(("n_words", "n_removed", "text", "spans"), zip(*results)))
        return {"doc_id": batch["doc_id"]} | columns

    return map_batches(
        with_references.select(id_from_key(), "text", "references"),
        dedupe_batch,
        _RESULT_SCHEMA,
    )


def _blocks(batch: pa.RecordBatch, window_size: int) -> ColumnBatch:
    """Build the index entries for a batch, deduplicating blocks within each document."""
    words = Words.between_spaces(batch["text"])
    hashes = words.hashes()
    window_starts = words.gram_starts(window_size)
    ngram_size = max(window_size // 3, 1)
    mixed_hashes = mix64(ngram_hashes(hashes, ngram_size))
    anchors = _minimizer_positions(mixed_hashes, window_size - ngram_size + 1)[
        window_starts
    ]
    first_windows = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts = window_starts[first_windows]
    ends = starts + np.diff(first_windows, append=len(window_starts)) + window_size - 1
    digests = range_hashes(hashes, starts, ends)
    doc_indices = words.owners[starts]
    _, unique_indices = np.unique(
        digests + doc_indices.astype(np.uint64), return_index=True
    )
    unique_indices.sort()
    return {
        key: batch[key].take(doc_indices[unique_indices]) for key in DOCUMENT_KEY
    } | {
        "start": (starts - words.bounds[doc_indices])[unique_indices],
        "end": (ends - words.bounds[doc_indices])[unique_indices],
        "anchor": mixed_hashes[anchors[first_windows[unique_indices]]].view(np.int64),
        "digest": digests[unique_indices].view(np.int64),
    }


def _minimizer_positions(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's first minimum, comparing the upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _with_earliest_source(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Add a `source` column holding the earliest segment with the same `keys`."""
    earliest = segments.groupBy(*keys).agg(
        F.min(F.struct(*_SEGMENT_KEY)).alias("source")
    )
    return lookup_join(segments, earliest, keys)


def _find_source_segments(
    texts: DataFrame, window_size: int, max_blocks_per_anchor: int
) -> DataFrame:
    """Pair each document key with every `source` segment that it must be parsed against."""
    blocks = materialize_with_shuffle_cleanup(
        map_batches(texts, lambda batch: _blocks(batch, window_size), _BLOCKS_SCHEMA)
    )
    anchors = blocks.groupBy("anchor").agg(
        (F.min("place") < F.max("place")).alias("shared")
    )
    shared_blocks = materialize_with_shuffle_cleanup(
        lookup_join(blocks, anchors.filter("shared").select("anchor"), "anchor")
    )
    shared_blocks = materialize_with_shuffle_cleanup(
        _with_earliest_source(shared_blocks, ["anchor", "digest"]).drop("digest")
    )
    has_earlier_source = F.col("source.place") < F.col("place")

    # An exact duplicate of an earlier document's block needs no other source. A new block may
    # still match partially.
    new_blocks = shared_blocks.filter(~has_earlier_source).drop("source")
    anchor_counts = new_blocks.groupBy("anchor").count().filter(F.col("count") > 1)
    new_blocks = materialize_with_shuffle_cleanup(
        lookup_join(new_blocks, anchor_counts, "anchor")
    )
    unskewed_blocks = new_blocks.filter(F.col("count") <= max_blocks_per_anchor)
    block_pairs = unskewed_blocks.join(
        unskewed_blocks.select("anchor", F.struct(*_SEGMENT_KEY).alias("source")),
        "anchor",
    )
    windows = _expand_to_windows(
        new_blocks.filter(F.col("count") > max_blocks_per_anchor), texts, window_size
    )
    candidate_dfs = (
        shared_blocks,
        block_pairs,
        _with_earliest_source(windows, ["digest"]),
    )
    return union_all(
        df.filter(has_earlier_source).select(*DOCUMENT_KEY, "source")
        for df in candidate_dfs
    )


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _expand_to_windows(
    blocks: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Explode blocks into one segment per window, each with the `digest` of its words."""
    starts = F.flatten(F.collect_set(F.sequence("start", F.col("end") - window_size)))
    starts_by_doc = blocks.groupBy(*DOCUMENT_KEY).agg(
        F.array_distinct(starts).alias("start")
    )

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            "start",
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, window_size)),
        )

    digests_by_doc = lookup_join(texts, starts_by_doc, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        "start",
        bind_once(
            F.transform(_words(), lambda word: F.xxhash64(word)), hash_windows
        ).alias("digest"),
    )
    windows = digests_by_doc.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("start", "digest"))
    )
    return windows.withColumn("end", F.col("start") + window_size)


def _fetch_reference_texts(
    source_segments: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Return each document key with the text of its source segments, sorted by source location.

    Each requested page of a source's words is extracted once, however many documents reference it.
    """
    source = F.col("source")
    page = F.struct(
        source["place"], source["content"], F.floor(source["start"] / _PAGE_WORDS)
    )
    page = page.cast("struct<place: long, content: long, number: int>")
    page_requests = source_segments.groupBy(*DOCUMENT_KEY, page.alias("page")).agg(
        F.min(source["start"]).alias("start"), F.max(source["end"]).alias("end")
    )
    pages_by_source = page_requests.groupBy("page.place", "page.content").agg(
        F.collect_set("page.number").alias("numbers")
    )

    def extract_pages(words: Column) -> Column:
        def extract_page(page_number: Column) -> Column:
            page_words = F.slice(
                words, page_number * _PAGE_WORDS + 1, _PAGE_WORDS + 2 * window_size
            )
            page_key = F.struct(*DOCUMENT_KEY, page_number.alias("number"))
            return F.struct(
                page_key.alias("page"), F.array_join(page_words, " ").alias("words")
            )

        return F.transform("numbers", extract_page)

    pages = (
        lookup_join(texts, pages_by_source, DOCUMENT_KEY)
        .select(F.inline(bind_once(_words(), extract_pages)))
        .distinct()
    )
    prefix_sql = f"substring_index(words, ' ', end - page.number * {_PAGE_WORDS})"
    segment_text = (
        F.expr(f"substring_index({prefix_sql}, ' ', start - end)")
        .cast("binary")
        .alias("words")
    )
    reference = F.struct("page.place", "page.content", "start", segment_text)
    grouped_by_doc = lookup_join(page_requests, pages, "page").groupBy(*DOCUMENT_KEY)
    return grouped_by_doc.agg(
        F.sort_array(F.collect_list(reference)).alias("references")
    )


def _remove_duplicate_spans(
    text: bytes, segments: list[dict], min_words: int
) -> tuple[int, int, bytes, list]:
    """Return a document's word count, removed word count, remaining text and removed spans."""
    words = text.split()
    source_locations, references = _merge_overlapping_segments(segments)
    kept_words, spans, cursor = [], [], 0
    for factor in find_long_factors(words, references, min_words):
        source_id, source_start = source_locations[factor.reference]
        spans.append(
            (factor.start, factor.end, source_id, source_start + factor.offset)
        )
        kept_words += words[cursor : factor.start]
        cursor = factor.end
    kept_words += words[cursor:]
    return len(words), len(words) - len(kept_words), b" ".join(kept_words), spans


def _merge_overlapping_segments(
    segments: list[dict],
) -> tuple[list[tuple[int, int]], list[list[bytes]]]:
    """Merge each source's overlapping segments. Return their start locations and their words."""
    source_locations, references = [], []
    for (source_id, _), source_segments in groupby(
        segments, lambda segment: (segment["place"], segment["content"])
    ):
        end = -1
        for segment in source_segments:
            if segment["start"] > end:
                end = segment["start"]
                source_locations.append((source_id, end))
                references.append([])
            new_words = segment["words"].split()[end - segment["start"] :]
            references[-1] += new_words
            end += len(new_words)
    return source_locations, references
