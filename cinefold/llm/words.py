"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Lookup tables of word bytes. Non-ASCII separators are replaced with spaces beforehand.
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_TABLE = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and its offsets. The inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to their n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


class Words:
    """The words of a batch of texts, as byte ranges [`starts`, `ends`) in the buffer `data`.

    The words of text t have the indices [`bounds[t]`, `bounds[t + 1]`).
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes):
        empty, newline = (pa.scalar(value, texts.type) for value in ("", "\n"))
        self.data, self.offsets = flatten(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self._inside = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        return cls(texts, _NON_SPACE_TABLE)

    @classmethod
    def of_letters(cls, texts: pa.Array, digits: bool = False) -> Words:
        """Split texts into runs of Unicode letters, combining marks and, optionally, digits."""
        separator_pattern = (
            r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
        )
        cleaned = pc.replace_substring_regex(texts, separator_pattern, " ")
        return cls(cleaned, _ALPHANUMERIC_TABLE if digits else _LETTER_TABLE)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        return unflatten(word_bytes, lengths_to_offsets(self.ends - self.starts)).view(
            pa.large_string()
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their n + 1 offsets."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two integers."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * _HASH_BASE)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ windows[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        )
        hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
        return hashes

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the n-grams of `size` words that lie within a single text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` consecutive values starting at each position."""
    return skipgram_hashes(hashes, range(size))


def skipgram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at the given `offsets` from each position. Offsets must ascend from 0."""
    count = max(len(hashes) - offsets[-1], 0)
    gram_hashes = hashes[:count].copy()
    for offset in offsets[1:]:
        gram_hashes *= _HASH_BASE
        gram_hashes += hashes[offset : offset + count]
    return gram_hashes


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range, in time independent of the range lengths."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
