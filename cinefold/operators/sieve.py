"""Bloom filter pruning that keeps non-matching rows out of a join's shuffle.

Once the join keys are too large to broadcast, Spark shuffles the whole table to find the few
matching rows. A Bloom filter of the keys has a bounded size and can still be broadcast. It has no
false negatives; the fuller it gets, the more false positives reach the exact join.

Keys are passed as a DataFrame whose column names match the join columns. Matching is null-safe.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.skew import (
    get_broadcast_threshold,
    estimated_bytes,
    fits_broadcast,
)

# A filter is a table of at most this many 64-bit words. Each key sets four bits in one word.
MAX_WORDS = 2**19
_MIN_WORDS = 2**12
_KEY_BYTES_PER_WORD = 32

# Types for which equal values are guaranteed to have equal hashes.
_HASHED_TYPES = ("string", "bigint", "int")


def bloom_filter_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching `keys`, plus some or all of the rest, without shuffling `rows`."""
    return (
        _bloom_filter_join(rows, keys, "left_semi")
        if _can_use_bloom_filter(rows, keys)
        else rows
    )


def prefilter_for_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `bloom_filter_rows` before a join to `keys`, unless that join will broadcast them."""
    return rows if fits_broadcast(keys) else bloom_filter_rows(rows, keys)


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match `keys`, using a prefiltered semi join."""
    return lookup_join(prefilter_for_join(rows, keys), keys, keys.columns, "left_semi")


def apply_to_candidates(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], *key_sets: DataFrame
) -> DataFrame:
    """Compute `transform(rows)`, letting most rows that match no key bypass the transform.

    For such rows, `transform` must do nothing but add null columns.
    """
    if all(map(fits_broadcast, key_sets)) or not all(
        _can_use_bloom_filter(rows, keys) for keys in key_sets
    ):
        return transform(rows)
    candidates = []
    for keys in key_sets:
        candidates.append(_bloom_filter_join(rows, keys, "left_semi"))
        rows = _bloom_filter_join(rows, keys, "left_anti")
    return union_all([transform(union_all(candidates)), rows])


def _can_use_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    """Check that key types hash safely, broadcasts are enabled and `rows` exceeds the threshold."""
    hashable_cols = {
        (name, dtype) for name, dtype in rows.dtypes if dtype in _HASHED_TYPES
    }
    return hashable_cols.issuperset(keys.dtypes) and 0 < get_broadcast_threshold(
        rows
    ) < estimated_bytes(rows)


def _bloom_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join `rows` to a broadcast Bloom filter of `keys`.

    Must be a semi or anti join, because Catalyst would push the exact join below any other type.
    """
    num_words = min(
        max(estimated_bytes(keys) // _KEY_BYTES_PER_WORD, _MIN_WORDS), MAX_WORDS
    )
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = f"({key_hash} >>> 24) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in range(0, 24, 6)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (({bit_mask}) & ~_bits) = 0"),
        how,
    )
