"""Bit masks and Hamming distance for 64-bit fingerprints."""

from collections.abc import Iterable
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.arrays import array_literal

FINGERPRINT_BITS = 64
ALL_BITS_MASK = 2**FINGERPRINT_BITS - 1


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long."""
    return bits - 2**FINGERPRINT_BITS if bits >> (FINGERPRINT_BITS - 1) else bits


def segment_masks(num_segments: int) -> list[int]:
    """Return masks that split a fingerprint into contiguous segments of nearly equal size."""
    boundaries = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    return [2**high - 2**low for low, high in pairwise(boundaries)]


def hamming_ball(mask: int, radius: int) -> list[int]:
    """Return all XOR masks that flip up to `radius` of the bits set in `mask`."""
    bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    return [
        sum(flipped)
        for num_flips in range(radius + 1)
        for flipped in combinations(bits, num_flips)
    ]


def explode_masks(masks: Iterable[int], name: str = "mask") -> Column:
    """Explode each row into one row per mask."""
    return F.explode(
        array_literal([signed(mask) for mask in masks], "array<bigint>")
    ).alias(name)


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two long columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
