"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to a bin index, with bins numbered contiguously. Genes
are whole bins rather than individual items.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_WELL_FILLED_RATIO = 0.99
_INJECTED_BINS = 4
_MUTATED_BINS = 24

# Relative noise applied to item sizes when sorting them for every initial packing but the first.
_ORDER_NOISE = 0.02


class Island:
    """Evolves a population of packings for one list of item sizes. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self.sizes = sizes
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-sizes.sum() // capacity), np.sum(2 * sizes > capacity)
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with perturbed item order."""
        noise = self._random.normal(1, _ORDER_NOISE, (population_size, len(self.sizes)))
        noise[0] = 1
        return [
            self._best_fit(np.full(len(order), _UNASSIGNED, np.int32), order)
            for order in np.argsort(-self.sizes * noise, kind="stable")
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation and return the top `population_size` packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= self._fewest_bins:
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(costs), size=3)
            child = self.crossover(
                packings_by_cost[costs[min(rank_a, rank_b)]],
                packings_by_cost[costs[donor_rank]],
            )
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, as light bins are easier to empty."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins of `donor` into `parent`, and repair the result.

        Parent bins that contain an injected item are removed, along with a few underfilled bins as
        a mutation. Their remaining items are reinserted using best fit.
        """
        free_space = self.capacity - self._loads(parent)
        is_well_filled = self._loads(donor) >= _WELL_FILLED_RATIO * self.capacity
        injection_weights = np.bincount(donor, free_space[parent]) * is_well_filled
        is_injected = self._draw(injection_weights, _INJECTED_BINS)[donor]
        is_bin_removed = self._draw(free_space, _MUTATED_BINS)
        is_bin_removed[parent[is_injected]] = True
        child = np.where(is_bin_removed[parent], _UNASSIGNED, parent)
        child[is_injected] = donor[is_injected] + len(free_space)
        new_bin_ids = np.cumsum(self._loads(child) > 0, dtype=np.int32) - 1
        child = np.append(new_bin_ids, np.int32(_UNASSIGNED))[child]
        self._trade_up(child)
        return self._best_fit(child, self._displaced(child))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNASSIGNED)
        return items[np.argsort(-self.sizes[items], kind="stable")]

    def _draw(self, weights: np.ndarray, num_samples: int) -> np.ndarray:
        """Return a mask of up to `num_samples` indices, drawn by weighted sampling with replacement."""
        cumulative_weights = np.cumsum(weights)
        is_sampled = np.zeros(len(weights) + 1, bool)
        is_sampled[
            np.searchsorted(
                cumulative_weights,
                self._random.random(num_samples) * cumulative_weights[-1],
                "right",
            )
        ] = True
        return is_sampled[:-1]

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items in place with smaller packed items, which are easier to reinsert."""
        free_space = np.append(self.capacity - self._loads(packing), 0)
        candidates = np.flatnonzero(free_space[packing])
        if not len(candidates):
            return
        bins = packing[candidates]
        sizes = self.sizes[candidates]
        for item in self._displaced(packing):
            gains = self.sizes[item] - sizes
            gains[gains > free_space[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                free_space[bins[best]] -= gains[best]
                candidates[best], sizes[best] = item, self.sizes[item]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin with enough free space, opening a new bin if needed."""
        free_space = self.capacity - self._loads(packing)
        num_bins, stride = len(free_space), len(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[items].min(initial=self.capacity)
        )
        # Encode each bin's free space and index as a single sortable integer.
        open_bins = np.sort(free_space[usable_bins] * stride + usable_bins).tolist()
        assignments = []
        for size in self.sizes[items].tolist():
            position = bisect_left(open_bins, size * stride)
            if position < len(open_bins):
                bin_key = open_bins.pop(position) - size * stride
            else:
                bin_key = (self.capacity - size) * stride + num_bins
                num_bins = num_bins + 1
            if bin_key >= stride:
                insort(open_bins, bin_key)
            assignments.append(bin_key % stride)
        packing[items] = assignments
        return packing
