"""A grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* maps each item to a bin id, with ids contiguous from 0. Genes are whole bins, because
a well-filled bin is worth inheriting while an item's bin id is arbitrary.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
# Maximum number of bins injected per crossover and dissolved per mutation.
INJECTED_BINS = 3
DISSOLVED_BINS = 3

_BIN_ID_BITS = 32


@dataclass(frozen=True)
class GeneticPacker:
    """Packs items into bins. The item ``lengths`` must be sorted in descending order."""

    lengths: np.ndarray
    capacity: int
    rng: np.random.Generator

    @property
    def fewest_bins(self) -> int:
        """A lower bound on the number of bins in any packing."""
        n_over_half = np.count_nonzero(2 * self.lengths > self.capacity)
        return max(-(-self.lengths.sum() // self.capacity), n_over_half)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, as near-empty bins are easier to remove."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, n_packings: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasingly noisy orderings."""
        empty = np.full(len(self.lengths), UNASSIGNED)
        noise_scales = np.linspace(0, 0.6, n_packings)[:, None]
        noisy_lengths = self.lengths * (
            1 + noise_scales * self.rng.uniform(-1, 1, (n_packings, len(empty)))
        )
        return [
            self.best_fit(empty, order)
            for order in np.argsort(-noisy_lengths, kind="stable")
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Breed up to ``n_children`` and return the top ``size`` distinct-cost packings, sorted."""
        population = {self.cost(packing): packing for packing in packings}
        ranked, lower_bound = sorted(population)[:size], self.fewest_bins
        for _ in range(n_children):
            if ranked[0][0] == lower_bound:
                break
            donor, *tournament = self.rng.integers(len(ranked), size=4)
            child = self.breed(
                population[ranked[min(tournament)]], population[ranked[donor]]
            )
            population = {cost: population[cost] for cost in ranked} | {
                self.cost(child): child
            }
            ranked = sorted(population)[:size]
        return [population[cost] for cost in ranked]

    def breed(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over by injecting fuller donor bins that share items with underfilled receiver bins.

        Mutation dissolves additional underfilled bins.
        """
        loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        slack = self.capacity - loads
        gains = np.maximum(donor_loads[donor] - loads[receiver], 0)
        injected = donor[self._draw(gains, INJECTED_BINS)]
        return self.inject(receiver, donor, injected, self._draw(slack, DISSOLVED_BINS))

    def inject(
        self,
        receiver: np.ndarray,
        donor: np.ndarray,
        injected: np.ndarray,
        dissolved: np.ndarray,
    ) -> np.ndarray:
        """Return a copy of the receiver with the donor's ``injected`` bins added intact.

        Receiver bins that would duplicate an item are removed, as are the ``dissolved`` bins.
        Displaced items are reinserted by best-fit decreasing.
        """
        is_injected = np.isin(donor, injected)
        is_removed = np.zeros(receiver.max() + 1, bool)
        is_removed[receiver[is_injected]] = is_removed[dissolved] = True
        child = np.where(
            is_removed[receiver], UNASSIGNED, (np.cumsum(~is_removed) - 1)[receiver]
        )
        bin_offsets = np.searchsorted(np.unique(injected), donor[is_injected])
        child[is_injected] = np.count_nonzero(~is_removed) + bin_offsets
        return self.best_fit(child, np.flatnonzero(child == UNASSIGNED))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Put each of the unassigned ``items`` in the fullest bin that fits it, or in a new bin."""
        lengths = self.lengths[items]
        slack = self.capacity - self.loads(packing)
        min_length = int(lengths.min(initial=self.capacity))
        n_bins = len(slack)
        usable_bins = np.flatnonzero(slack >= min_length)
        # Encode each bin as one sortable integer: free space in the high bits, bin id in the low.
        open_bins = np.sort(slack[usable_bins] << _BIN_ID_BITS | usable_bins).tolist()
        chosen_bins = []
        for required_space in (lengths << _BIN_ID_BITS).tolist():
            index = bisect_left(open_bins, required_space)
            if index == len(open_bins):
                open_bins.append(self.capacity << _BIN_ID_BITS | n_bins)
                n_bins += 1
            chosen_bins.append(updated_bin := open_bins.pop(index) - required_space)
            if updated_bin >> _BIN_ID_BITS >= min_length:
                insort(open_bins, updated_bin)
        packing = packing.copy()
        packing[items] = np.array(chosen_bins, np.int64) % (1 << _BIN_ID_BITS)
        return packing

    def _draw(self, weights: np.ndarray, max_draws: int) -> np.ndarray:
        """Sample up to ``max_draws`` indexes with replacement, in proportion to ``weights``."""
        cum_weights = weights.cumsum()
        n_draws = self.rng.integers(max_draws + 1) if cum_weights[-1] else 0
        return np.searchsorted(
            cum_weights, self.rng.random(n_draws) * cum_weights[-1], "right"
        )
