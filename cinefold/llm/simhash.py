"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints are indexed in one hash table per bit segment. By the pigeonhole principle, two close
fingerprints differ in very few bits within at least one segment. Each fingerprint therefore probes
a small Hamming ball around each of its segments, and candidates are verified on all 64 bits. Exact
duplicates share a fingerprint and are searched only once.
"""

from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import apply_text_udf
from cinefold.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    select_keyed_rows,
    materialize_with_shuffle_cleanup,
)
from cinefold.llm.hamming import (
    ALL_BITS_MASK,
    FINGERPRINT_BITS,
    hamming_ball,
    hamming_distance,
    explode_masks,
    segment_masks,
    signed,
)
from cinefold.llm.words import Words, lengths_to_offsets
from cinefold.operators.graph import connected_components
from cinefold.operators.joins import lookup_join, union_all

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bit_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are connected components, so matches are transitive. Null, empty and blank texts have
    fingerprint 0 and are matched like any other text. `component_id` is null only if every id in
    the group is null. See the package documentation for other edge cases.
    """
    grouped_df = _with_duplicate_groups(docs, shingle_words, max_bit_distance)
    min_ids_df = grouped_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped_df, min_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bit_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group: the one with the smallest id.

    Ties on that id, including exact duplicate rows, are broken by a hash of the row's values.
    """
    grouped_df = _with_duplicate_groups(docs, shingle_words, max_bit_distance)
    doc_key = F.struct(*DOCUMENT_KEY)
    key_counts_df = grouped_df.groupBy("group", *DOCUMENT_KEY).count()
    min_keys_df = key_counts_df.groupBy("group").agg(F.min(doc_key).alias("keeper"))
    flagged_df = lookup_join(key_counts_df, min_keys_df, "group").withColumn(
        "stays", doc_key == F.col("keeper")
    )
    flagged_df = materialize_with_shuffle_cleanup(
        flagged_df.filter("NOT stays OR count > 1").select(*DOCUMENT_KEY, "stays")
    )
    keyed_df = select_keyed_rows(docs)
    tied_keys_df = flagged_df.filter("stays")
    deduped_df = lookup_join(keyed_df, flagged_df, DOCUMENT_KEY, "left_anti")
    if not tied_keys_df.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        tied_rows_df = lookup_join(keyed_df, tied_keys_df, DOCUMENT_KEY, "left_semi")
        deduped_df = deduped_df.union(
            tied_rows_df.groupBy(*DOCUMENT_KEY).agg(min_hash_row)
        )
    return deduped_df.select("row.*")


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its shingles.

    Repeated shingles count every time. Words are split on ASCII whitespace, ASCII-lowercased, and
    joined by single spaces to form shingles. A text shorter than a shingle is used as one shingle.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    text_bytes, offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    word_starts = (
        np.arange(len(text_indices))
        + (words.bounds - lengths_to_offsets(shingle_counts))[text_indices]
    )
    starts = offsets[word_starts]
    ends = (
        offsets[np.minimum(word_starts + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(text_bytes[start:end], _SEED)
                for start, end in spans
            ],
            "<u8",
        )
        _accumulate_bit_counts(hashes, text_indices[batch], bit_counts)
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return majority_bits.view("<i8").ravel()


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_bit_distance: int,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return each pair (`a`, `b`) of distinct fingerprints within the distance, at least once.

    Buckets with more than `max_bucket_size` entries are never scanned. Their fingerprints instead
    probe their full Hamming ball in an index with one entry per key. The default threshold is the
    point at which this becomes cheaper, so the work per fingerprint stays bounded no matter how
    many near duplicates a text has.
    """
    if max_bucket_size is None:
        max_bucket_size = sum(
            comb(FINGERPRINT_BITS, flips) for flips in range(max_bit_distance + 1)
        )
    masks = segment_masks(num_segments)
    # If every segment differed by more than its radius, the total would exceed the max distance.
    radius, remainder = divmod(max_bit_distance, num_segments)
    probes_df = union_all(
        _build_probes(fingerprints_df, mask, radius - (index > remainder))
        for index, mask in enumerate(masks)
    )
    # Matches are symmetric, so only probe from the side with the greater key.
    probes_df = probes_df.filter(F.expr("key <= a & mask"))
    index_df = _table(fingerprints_df, masks)
    hot_buckets_df = (
        index_df.groupBy("mask", "key")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .drop("count")
    )
    if not hot_buckets_df.isEmpty():
        hot_fingerprints_df = lookup_join(
            index_df, hot_buckets_df, ["mask", "key"]
        ).select(F.col("b").alias("fingerprint"))
        probes_df = probes_df.union(
            _build_probes(
                hot_fingerprints_df.distinct(), ALL_BITS_MASK, max_bit_distance
            )
        )
        index_df = lookup_join(index_df, hot_buckets_df, ["mask", "key"], "left_anti")
        index_df = index_df.union(_table(fingerprints_df, [ALL_BITS_MASK]))
    candidates_df = probes_df.join(index_df, ["mask", "key"])
    return candidates_df.filter(
        hamming_distance("a", "b").between(1, max_bit_distance)
    ).select("a", "b")


def _accumulate_bit_counts(
    hashes: np.ndarray, text_indices: np.ndarray, bit_counts: np.ndarray
) -> None:
    """Add each hash's set bits to its row of `bit_counts`. `text_indices` must be ascending."""
    start, end = text_indices[0], text_indices[-1] + 1
    bin_offsets = (text_indices - start) * 256
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + byte_values, minlength=(end - start) * 256
        ).reshape(-1, 256)
        bit_counts[start:end, 8 * byte_index : 8 * byte_index + 8] += (
            histogram @ _BYTE_TO_BITS
        )


def _table(fingerprints_df: DataFrame, masks: list[int]) -> DataFrame:
    entries_df = fingerprints_df.select(
        F.col("fingerprint").alias("b"), explode_masks(masks)
    )
    return entries_df.withColumn("key", F.expr("b & mask"))


def _build_probes(fingerprints_df: DataFrame, mask: int, radius: int) -> DataFrame:
    flips_df = fingerprints_df.select(
        F.col("fingerprint").alias("a"),
        F.lit(signed(mask)).cast("long").alias("mask"),
        explode_masks(hamming_ball(mask, radius), "flips"),
    )
    return flips_df.select("a", "mask", F.expr("(a & mask) ^ flips").alias("key"))


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bit_distance: int
) -> DataFrame:
    """Return each row's key, id and `fingerprint`, with its connected component as `group`."""
    simhash = apply_text_udf(
        docs.sparkSession,
        lambda texts: {"bits": compute_simhashes(texts, shingle_words)},
        "bits long",
    )
    hashed_df = materialize_with_shuffle_cleanup(
        docs.select(
            *document_key(), document_id(), simhash["bits"].alias("fingerprint")
        )
    )
    fingerprints_df = materialize_with_shuffle_cleanup(
        hashed_df.select("fingerprint").distinct()
    )
    components_df = connected_components(
        find_close_pairs(fingerprints_df, max_bit_distance)
    )
    grouped_df = lookup_join(
        hashed_df, components_df.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return grouped_df.withColumn("group", F.coalesce("group", "fingerprint"))
