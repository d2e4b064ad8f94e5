"""Histogram-based sequence packing (Krell et al., 2021).

Lengths are bucketed into classes, and non-negative least squares (NNLS) solves for the repeat count
of each depth-limited combination of classes that fills the context window. The rounded counts are
filled with actual lengths, and the remaining pieces are packed greedily. The cost depends on the
window size, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

N_CLASSES = 128
MAX_PACKING_DEPTH = 4


class Layout(NamedTuple):
    """A packing pattern for ``repeats`` sequences with ``lengths[n]`` pieces of length ``n`` each."""

    lengths: Counter[int]
    repeats: int
    is_residual: bool


def plan_layouts(
    histogram: Mapping[int, int], window: int, max_depth: int = MAX_PACKING_DEPTH
) -> list[Layout]:
    """Return layouts that together pack exactly ``histogram[n]`` pieces of each length ``n``."""
    n_classes = min(N_CLASSES, window)
    combinations = np.array(list(_integer_partitions(n_classes, max_depth, n_classes)))
    length_classes = [round(length * n_classes / window) for length in histogram]
    class_counts = np.bincount(
        np.array(length_classes, int), list(histogram.values()), n_classes + 1
    )
    # Weight errors by token count, since a long leftover piece costs more than a short one.
    packing_matrix = np.zeros((n_classes + 1, len(combinations)))
    np.add.at(
        packing_matrix,
        (combinations, np.arange(len(combinations))[:, None]),
        combinations,
    )
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix, class_counts * np.arange(n_classes + 1)
        )
    )

    inventory = _PieceInventory(histogram, window)
    layouts = []
    for idx in np.flatnonzero(repeats):
        max_lengths = [
            (size + 0.5) * window / n_classes for size in combinations[idx] if size
        ]
        remaining_repeats = int(repeats[idx])
        # Let the last piece use all remaining capacity to offset the rounding into length classes.
        while remaining_repeats and (
            layout := inventory.draw(max_lengths[:-1], remaining_repeats)
        ):
            layouts.append(layout)
            remaining_repeats -= layout.repeats
    while layout := inventory.draw():
        layouts.append(layout)
    return layouts


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to ``x >= 0`` (Lawson-Hanson algorithm)."""
    solution = np.zeros(matrix.shape[1])
    residual = target
    while True:
        candidate, is_free = solution.copy(), solution > 0
        is_free[np.where(is_free, -np.inf, residual @ matrix).argmax()] = True
        while (coeffs := np.linalg.lstsq(matrix[:, is_free], target)[0]).min(
            initial=0
        ) < 0:
            # Step towards the unconstrained solution until a variable hits zero, then fix it there.
            current = candidate[is_free]
            negative_idx = np.flatnonzero(coeffs < 0)
            step_sizes = current[negative_idx] / (current - coeffs)[negative_idx]
            candidate[is_free] = current + step_sizes.min() * (coeffs - current)
            candidate[np.flatnonzero(is_free)[negative_idx[step_sizes.argmin()]]] = 0
            is_free = candidate > 0
        candidate[is_free], candidate[~is_free] = coeffs, 0
        new_residual = target - matrix[:, is_free] @ coeffs
        if new_residual @ new_residual >= (1 - 1e-12) * (residual @ residual):
            return solution
        solution, residual = candidate, new_residual


def _integer_partitions(
    total: int, n_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into ``n_parts`` non-increasing parts in ``[0, max_part]``."""
    if n_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), (total - 1) // n_parts, -1):
        for rest in _integer_partitions(total - first, n_parts - 1, first):
            yield (first, *rest)


class _PieceInventory:
    """Tracks the pieces not yet assigned to a layout."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self._counts = +Counter(histogram)
        self._window = window
        self._lengths = sorted(self._counts)

    def draw(
        self, max_lengths: Sequence[float] = (), max_repeats: int | None = None
    ) -> Layout | None:
        """Build a layout greedily and remove its pieces from the inventory.

        Selects the longest piece within each of ``max_lengths``, then fills the remaining capacity
        longest first. The layout repeats as often as the inventory allows, up to ``max_repeats``.
        Returns ``None`` and removes nothing if the inventory is empty or a limit excludes every
        piece that would still fit.
        """
        selected = Counter()
        capacity = self._window
        max_lengths = iter(max_lengths)
        while length := self._longest(
            min(capacity, next(max_lengths, capacity)), selected
        ):
            selected[length] += 1
            capacity -= length
        if not selected or self._longest(capacity, selected):
            return None
        available_repeats = min(
            self._counts[length] // n for length, n in selected.items()
        )
        repeats = min(available_repeats, max_repeats or available_repeats)
        for length, n in selected.items():
            self._counts[length] -= n * repeats
            if not self._counts[length]:
                self._lengths.remove(length)
        return Layout(selected, repeats, is_residual=max_repeats is None)

    def _longest(self, max_length: float, selected: Counter[int]) -> int:
        """Return the longest length up to ``max_length`` not exhausted by ``selected``, or 0."""
        for idx in reversed(range(bisect_right(self._lengths, max_length))):
            length = self._lengths[idx]
            if selected[length] < self._counts[length]:
                return length
        return 0
