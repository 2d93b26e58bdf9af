"""Run a deterministic transducer over a long input, processing its chunks in parallel.

Each chunk is summarized by a state map from each possible entry state to the exit state and the
sum of the outputs. State maps compose, so a prefix scan yields the actual entry state and the
running total of every chunk in a logarithmic number of steps (Mytkowicz et al.,
"Data-parallel finite-state machines", 2014).

There may be millions of states, so the maps are sparse. Each is seeded with a state speculated
from the few symbols before its chunk, and grows until it covers all exit states of the previous
map.
"""

from collections.abc import Callable, Hashable, Iterator

import numpy as np

from cinefold.llm.words import concat_ranges

_SYMBOL_BITS = 10
_STATE_BITS = 21
_OUTPUT_BITS = 11
_OUTPUT_BIAS = 1 << (_OUTPUT_BITS - 1)
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15

# Padding for the last chunk. It leaves the state unchanged and outputs zero.
_IDLE_SYMBOL = (1 << _SYMBOL_BITS) - 1


class Transducer:
    """A finite-state transducer whose transition table is compiled lazily from `step`.

    `step(state, symbol)` returns the next state and a small integer output; symbols must be below
    1023. Memory is bounded: the table has a fixed number of slots, evicted transitions are
    recompiled, and the state cache is cleared between slabs (batches of chunks) once it exceeds
    `max_states`.
    """

    def __init__(
        self,
        start: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        slot_bits: int = 22,
        max_states: int = 150_000,
        chunk: int = 128,
        chunks_per_slab: int = 4096,
    ):
        self._start, self._step = start, step
        self._slot_bits = slot_bits
        self._max_states = max_states
        self._chunk = chunk
        self._slab = chunk * chunks_per_slab
        self._forget()

    def outputs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output for each input symbol."""
        slab_outputs = (outputs.T.ravel() for outputs, _ in self._slabs(symbols))
        return np.concatenate([np.zeros(0, np.int16), *slab_outputs])[: len(symbols)]

    def totals(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the sum of the outputs before each of `positions`, which must be ascending."""
        totals = np.zeros(len(positions), np.int64)
        running_total = 0
        for slab_index, (outputs, prefix_sums) in enumerate(self._slabs(symbols)):
            slab_start = slab_index * self._slab
            in_slab = slice(
                *np.searchsorted(
                    positions, [slab_start, slab_start + self._slab], "right"
                )
            )
            chunk_ids, last_offsets = np.divmod(
                positions[in_slab] - slab_start - 1, self._chunk
            )
            mask = np.arange(self._chunk)[:, None] <= last_offsets
            totals[in_slab] = (
                running_total
                + prefix_sums[chunk_ids]
                + outputs[:, chunk_ids].sum(0, where=mask)
            )
            running_total += prefix_sums[-1] + outputs[:, -1].sum()
        return totals

    def _slabs(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each slab's outputs, one column per chunk, and their sum before each chunk."""
        state = self._start
        for slab_start in range(0, len(symbols), self._slab):
            if len(self._states) > self._max_states:
                self._forget()
            slab = symbols[slab_start : slab_start + self._slab].astype(np.int16)
            slab = np.pad(
                slab, (0, -len(slab) % self._chunk), constant_values=_IDLE_SYMBOL
            )
            chunks = slab.reshape(-1, self._chunk).T.copy()
            lanes, exit_states, outputs = self._state_maps(chunks, self._number(state))
            path, prefix_sums = _prefix_scan(
                lanes, exit_states, outputs.sum(0), chunks.shape[1]
            )
            state = self._states[exit_states[path[-1]]]
            yield outputs.take(path, axis=1), prefix_sums

    def _state_maps(
        self, chunks: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, ...]:
        """Return the lanes (packed chunk index and entry state), their exit states and outputs.

        An exit state seen after one chunk is tried after all chunks with the same suffix, so a
        long periodic input needs only as many passes as it has phases.
        """
        num_chunks = chunks.shape[1]
        suffixes = chunks[-max(self._chunk // 8, 1) :, :-1]
        speculated_states, _ = self._walk(
            suffixes, np.full(num_chunks - 1, self._number(self._start))
        )
        suffix_hashes = np.cumprod(np.full(len(suffixes), _HASH_MULTIPLIER)) @ suffixes
        hash_order = np.argsort(suffix_hashes)
        new_lanes = np.arange(num_chunks) << _STATE_BITS | np.append(
            initial_state, speculated_states
        )
        lanes = new_lanes[:0]
        exit_states = []
        outputs = []
        while len(new_lanes):
            chunk_ids, entry_states = np.divmod(new_lanes, 1 << _STATE_BITS)
            new_exits, new_outputs = self._walk(
                chunks.take(chunk_ids, axis=1), entry_states
            )
            lanes = np.append(lanes, new_lanes)
            exit_states.append(new_exits)
            outputs.append(new_outputs)
            uncovered = (chunk_ids + 1 < num_chunks) & ~np.isin(
                _next_lanes(new_lanes, new_exits), lanes
            )
            hashes, states = np.unique(
                [suffix_hashes[chunk_ids[uncovered]], new_exits[uncovered]], axis=1
            )
            low, high = (
                np.searchsorted(suffix_hashes, hashes, side, hash_order)
                for side in ("left", "right")
            )
            candidates = (
                hash_order[concat_ranges(low, high)] + 1
            ) << _STATE_BITS | np.repeat(states, high - low)
            new_lanes = np.setdiff1d(candidates, lanes)
        return lanes, np.concatenate(exit_states), np.hstack(outputs)

    def _walk(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of `symbols` from its state. Return the final states and all outputs."""
        outputs = np.empty(symbols.shape, np.int16)
        for position, row in enumerate(symbols):
            keys = states << _SYMBOL_BITS | row
            slots = (keys * _HASH_MULTIPLIER) >> (64 - self._slot_bits)
            entries = self._table[slots]
            misses = np.flatnonzero(entries >> (_STATE_BITS + _OUTPUT_BITS) != keys)
            if len(misses):
                missing_keys = keys[misses].tolist()
                compiled = {key: self._compile(key) for key in set(missing_keys)}
                self._table[slots[misses]] = entries[misses] = [
                    compiled[key] for key in missing_keys
                ]
            states = entries >> _OUTPUT_BITS & ((1 << _STATE_BITS) - 1)
            outputs[position] = entries & ((1 << _OUTPUT_BITS) - 1)
        return states, outputs - _OUTPUT_BIAS

    def _compile(self, key: int) -> int:
        """Pack the (state, symbol) key, the next state and the output into one table entry."""
        state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        state = self._states[state_id]
        next_state, output = (
            (state, 0) if symbol == _IDLE_SYMBOL else self._step(state, symbol)
        )
        state_id = self._number(next_state)
        if state_id >> _STATE_BITS or abs(output) >= _OUTPUT_BIAS:
            raise OverflowError("the transition does not fit a table entry")
        return (key << _STATE_BITS | state_id) << _OUTPUT_BITS | output + _OUTPUT_BIAS

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._table = np.full(1 << self._slot_bits, -1, np.int64)
        self._states: list[Hashable] = []
        self._numbers: dict[Hashable, int] = {}


def _next_lanes(lanes: np.ndarray, exit_states: np.ndarray) -> np.ndarray:
    return ((lanes >> _STATE_BITS) + 1) << _STATE_BITS | exit_states


def _prefix_scan(
    lanes: np.ndarray, exit_states: np.ndarray, output_sums: np.ndarray, num_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each chunk, the lane reached from the first lane and the sum of prior outputs.

    Each step composes every state map with its successor, doubling the resolved prefix.
    """
    order = np.argsort(lanes)
    successors = order.take(
        np.searchsorted(lanes, _next_lanes(lanes, exit_states), sorter=order),
        mode="clip",
    )
    path = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    while len(path) < num_chunks:
        path, prefix_sums = np.append(path, successors[path]), np.append(
            prefix_sums, prefix_sums + output_sums[path]
        )
        successors, output_sums = (
            successors[successors],
            output_sums + output_sums[successors],
        )
    return path[:num_chunks], prefix_sums[:num_chunks]
