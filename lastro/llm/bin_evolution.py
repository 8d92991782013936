"""A grouping genetic algorithm for bin packing, run on a single island (subpopulation).

A packing maps each item to a bin index. As in Falkenauer, "A hybrid grouping genetic algorithm for
bin packing" (1996), genes are whole bins. Fitness favours fewer bins, then breaks ties in favour of
uneven loads, where some bins are nearly full and others nearly empty.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1
_INJECTED_BINS = 8
_DISSOLVED_BINS = 12


class Island:
    """Evolves a population of packings. Item lengths must be between 1 and ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.rng = rng

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, so fewer bins always cost less."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, and the rest from ``fill_tightly``.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        empty_packing = np.full(len(self.lengths), UNASSIGNED)
        return [
            self.best_fit(empty_packing),
            *(self.fill_tightly(empty_packing) for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the ``population_size`` fittest packings, best first.

        Each generation applies one crossover and one mutation. Stops early if the bin count reaches its lower bound.
        """
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            costs = sorted(by_cost)[:population_size]
            if costs[0] < min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            receiver, donor = (
                by_cost[costs[rank]]
                for rank in np.sort(self.rng.integers(len(costs), size=2))
            )
            for child in (self.crossover(receiver, donor), self.mutate(receiver)):
                by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop overlapping receiver bins, and reinsert displaced items by best fit.

        A donor bin is a candidate if it is fuller than the receiver's bin for at least one of its items.
        """
        donor_loads = self.loads(donor)
        candidates = self.rng.permutation(
            np.unique(donor[donor_loads[donor] > self.loads(receiver)[receiver]])
        )
        fullest_bins = candidates[
            np.argsort(-donor_loads[candidates], kind="stable")[
                : self.rng.integers(_INJECTED_BINS) + 1
            ]
        ]
        is_injected = np.isin(donor, fullest_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.best_fit(_renumber_bins(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove random bins, some weighted by free space and some drawn uniformly, and repack their items."""
        free_space = self.capacity - self.loads(packing)
        underfilled_bins = np.argsort(
            -free_space * self.rng.exponential(size=len(free_space))
        )[:_DISSOLVED_BINS]
        removed_bins = np.append(
            underfilled_bins, self.rng.integers(len(free_space), size=_DISSOLVED_BINS)
        )
        return self.fill_tightly(
            _renumber_bins(
                np.where(np.isin(packing, removed_bins), UNASSIGNED, packing)
            )
        )

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Pack unassigned items by best-fit decreasing: longest first, into the bin with the tightest fit."""
        packing, residuals = packing.copy(), self.capacity - self.loads(packing)
        open_bins = sorted(
            zip(residuals[residuals > 0].tolist(), np.flatnonzero(residuals).tolist())
        )
        next_bin = len(residuals)
        items = np.flatnonzero(packing == UNASSIGNED)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            index = bisect_left(open_bins, (length, 0))
            free_space, target_bin = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, next_bin)
            )
            packing[item], next_bin = target_bin, max(next_bin, target_bin + 1)
            if free_space > length:
                insort(open_bins, (free_space - length, target_bin))
        return packing

    def fill_tightly(self, packing: np.ndarray) -> np.ndarray:
        """Pack unassigned items into new bins, preferring exact fits.

        Each bin starts with the longest remaining item. If one or two items fill it exactly, they are
        added. Otherwise the longest item that fits is added and the search repeats.
        """
        packing, items_by_length = packing.copy(), {}
        for item in self.rng.permutation(
            np.flatnonzero(packing == UNASSIGNED)
        ).tolist():
            items_by_length.setdefault(int(self.lengths[item]), []).append(item)
        length_counts = np.bincount(
            self.lengths[packing == UNASSIGNED], minlength=self.capacity + 1
        )
        current_bin = packing.max() + 1
        free_space = self.capacity
        num_remaining = length_counts.sum()
        while num_remaining:
            fitting_lengths = np.flatnonzero(length_counts[: free_space + 1])
            if not len(fitting_lengths):
                current_bin = current_bin + 1
                free_space = self.capacity
                continue
            selected_lengths = [fitting_lengths[-1]]
            if fitting_lengths[-1] < free_space < self.capacity:
                pair_lengths = fitting_lengths[
                    length_counts[free_space - fitting_lengths]
                    > (2 * fitting_lengths == free_space)
                ]
                if len(pair_lengths):
                    first_length = pair_lengths[
                        self.rng.binomial(len(pair_lengths) - 1, 0.5)
                    ]
                    selected_lengths = [first_length, free_space - first_length]
            for length in selected_lengths:
                packing[items_by_length[length].pop()] = current_bin
                length_counts[length] -= 1
                free_space = free_space - length
                num_remaining = num_remaining - 1
        return packing


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Return the packing with its bins numbered consecutively from zero."""
    is_used = np.bincount(packing + 1) > 0
    is_used[0] = True
    return np.cumsum(is_used)[packing + 1] - 2
