"""Smith-Waterman local alignment of word sequences."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each matrix cell packs the alignment's start offset into this many low bits, with the score above.
_START_BITS = 32


class Alignment(NamedTuple):
    """The best alignment score and its word range `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment between `query` and `passage`.

    The scoring matrix is filled one row at a time. With a linear gap penalty, the gaps within a
    row can be computed as a cumulative maximum.
    """
    match, mismatch, gap = (value << _START_BITS for value in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_penalties = initial_row * gap
    row, best = initial_row, initial_row.copy()
    for word in query.tolist():
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row = np.maximum(row + gap, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> _START_BITS).argmax())
    return Alignment(*divmod(int(best[end]), 2**_START_BITS), end)


def align_all(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[Alignment]:
    """Align each (query, passage) pair, caching results by trimmed query and passage.

    Leading and trailing query words that are absent from the passage can only lower the score, so
    they are trimmed. Queries that differ only in those words share one cached alignment.
    """
    cache: dict[tuple[bytes, bytes], Alignment] = {}
    alignments = []
    for query, passage in pairs:
        match_indices = np.flatnonzero(np.isin(query, passage))
        trimmed = (
            query[match_indices[0] : match_indices[-1] + 1]
            if len(match_indices)
            else query[:0]
        )
        key = trimmed.tobytes(), passage.tobytes()
        if key not in cache:
            cache[key] = align(trimmed, passage)
        alignments.append(cache[key])
    return alignments
