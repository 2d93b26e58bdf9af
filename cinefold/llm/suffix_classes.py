"""Find the runs (maximal repetitions) of a sequence using union-find over its suffix array.

Adjacent suffixes in the suffix array form the edges of a tree, weighted by their longest common
prefix (LCP). Kruskal's algorithm processes the edges by descending weight, so two suffixes join the
same component at exactly their LCP. Each component keeps its positions sorted. If two positions
become adjacent in a component at a distance of at most that LCP, the distance is the smallest
period of the substring from the first position to the end of the common prefix: a smaller period
would imply another position between them.
"""

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np

_BLOCK_SIZE = 512
_COMPARISON_BATCH_SIZE = 2**22


def find_maximal_repetitions(symbols: np.ndarray, min_lcp: int) -> np.ndarray:
    """Return sorted `(start, length, period)` rows for all runs with `length - period >= min_lcp`.

    A run is at least twice as long as its smallest period and cannot be extended. The last symbol
    must be a unique sentinel.
    """
    candidates = np.fromiter(
        _iter_newly_adjacent_pairs(*_build_suffix_edges(symbols, min_lcp)),
        (np.int64, 3),
    )
    first, second, lcp = candidates[
        symbols[candidates[:, 0] - 1] != symbols[candidates[:, 1] - 1]
    ].T
    runs = np.column_stack([first, second - first + lcp, second - first])
    return runs[np.lexsort((second, first))]


def _build_suffix_edges(symbols: np.ndarray, min_lcp: int) -> tuple[np.ndarray, ...]:
    """Return both positions and the LCP of adjacent sorted suffixes with an LCP >= `min_lcp`.

    Suffixes are sorted by prefix doubling; each is skipped as soon as its rank is final.
    """
    num_symbols = len(symbols)
    suffix_array = np.arange(num_symbols)
    ranks = np.empty(num_symbols, np.int64)
    active_slots = np.arange(num_symbols)
    keys = symbols
    prefix_length = 1
    while len(active_slots):
        key_order = np.argsort(keys)
        suffix_array[active_slots] = suffixes = suffix_array[active_slots][key_order]
        is_group_start = np.append(True, np.diff(keys[key_order]) != 0)
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, active_slots, 0)
        )
        if prefix_length <= min_lcp:
            edge_slots = active_slots[~is_group_start]
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active_slots = active_slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * num_symbols + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    edge_slots = edge_slots[np.argsort(suffix_array[edge_slots])]
    first = suffix_array[edge_slots]
    second = suffix_array[edge_slots - 1]
    lcp = _compute_lcp(symbols, first, second)
    edge_order = np.argsort(-lcp, kind="stable")[: np.count_nonzero(lcp >= min_lcp)]
    return first[edge_order], second[edge_order], lcp[edge_order]


def _compute_lcp(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute the LCP of suffix pairs that share their first symbol. `first` must be ascending.

    The LCP of `(i, j)` is one more than that of `(i + 1, j + 1)`, so only the last pair in each
    chain of consecutive pairs is compared.
    """
    continues_chain = (np.diff(first, append=-1) == 1) & (
        np.diff(second, append=-1) == 1
    )
    chain_tails = np.flatnonzero(~continues_chain)
    match_ends = first[chain_tails]
    offsets = second[chain_tails] - first[chain_tails]
    active_rows = np.arange(len(chain_tails))
    width = 1
    while len(active_rows):
        width = max(min(4 * width, _COMPARISON_BATCH_SIZE // len(active_rows)), 1)
        first_indices = match_ends[active_rows, None] + np.arange(width)
        second_indices = first_indices + offsets[active_rows, None]
        mismatches = symbols.take(first_indices, mode="clip") != symbols.take(
            second_indices, mode="clip"
        )
        has_mismatch = mismatches.any(1)
        match_ends[active_rows] += np.where(has_mismatch, mismatches.argmax(1), width)
        active_rows = active_rows[~has_mismatch]
    return np.repeat(match_ends, np.diff(chain_tails, prepend=-1)) - first


class _SortedPositionSet:
    """A sorted set, stored in blocks so that insertion stays cheap as the set grows."""

    __slots__ = ("_blocks", "_borders", "size")

    def __init__(self, position: int):
        self._blocks = [[position]]
        self._borders = []
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._blocks)

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor."""
        block_index = bisect(self._borders, position)
        block = self._blocks[block_index]
        offset = bisect(block, position)
        predecessor = block[offset - 1] if offset else None
        [successor] = (
            block[offset : offset + 1]
            or self._borders[block_index : block_index + 1]
            or [None]
        )
        block.insert(offset, position)
        self.size += 1
        if len(block) == 2 * _BLOCK_SIZE:
            self._blocks[block_index : block_index + 1] = (
                block[:_BLOCK_SIZE],
                block[_BLOCK_SIZE:],
            )
            insort(self._borders, block[_BLOCK_SIZE])
        return predecessor, successor


def _iter_newly_adjacent_pairs(
    first_positions: np.ndarray, second_positions: np.ndarray, lcps: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge components along the edges, yielding newly adjacent positions and their LCP.

    Only pairs at most their LCP apart are yielded. Union by size merges the smaller component into
    the larger, so each position moves O(log n) times and finding its component is a single lookup.
    """
    components: dict[int, _SortedPositionSet] = {}
    for first, second, lcp in zip(
        first_positions.tolist(), second_positions.tolist(), lcps.tolist()
    ):
        smaller = components.get(first) or _SortedPositionSet(first)
        larger = components.get(second) or _SortedPositionSet(second)
        if smaller.size > larger.size:
            smaller, larger = larger, smaller
        components[first] = components[second] = larger
        padded = [None, *smaller, None]
        for prev_position, position, next_position in zip(
            padded, padded[1:], padded[2:]
        ):
            components[position] = larger
            predecessor, successor = larger.add(position)
            if predecessor != prev_position and position - predecessor <= lcp:
                yield predecessor, position, lcp
            if (
                successor is not None
                and successor - position <= lcp
                and (not next_position or successor < next_position)
            ):
                yield position, successor, lcp
