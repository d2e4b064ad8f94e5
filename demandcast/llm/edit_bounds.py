"""Edit-distance bounds for repeated passages, and vectorized candidate filters based on them."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np

# Padding sentinels for the target (repeating) and source contexts. Neither is a valid word.
NO_WORD, NO_SOURCE_WORD = 0, 1
MAX_SEED_WORDS = 16

_EPSILON = 1e-6


@dataclass(frozen=True)
class EditBounds:
    """Bounds for passages of at least ``min_words`` that start and end with two matching words."""

    min_words: int
    min_identity: float

    @property
    def seed_words(self) -> int:
        """Number of consecutive words guaranteed to match in a passage, wherever its edits fall."""
        max_edits = (1 - self.min_identity) * self.min_words
        return min(int(self.min_words / (max_edits + 1)), MAX_SEED_WORDS) or 1

    @property
    def fewest_seeds(self) -> int:
        """Minimum number of intact seeds in a passage, assuming worst-case edit positions."""
        min_density = 1 - self.seed_words * (1 - self.min_identity)
        return ceil(min_density * self.min_words - self.seed_words + 1 - _EPSILON)

    @property
    def flank(self) -> int:
        """Context length in words. Any longer passage contains a shorter valid passage."""
        return 2 * self.min_words

    @property
    def drift(self) -> int:
        """Maximum alignment shift that insertions and deletions can cause within a flank."""
        return ceil(self.flank * (1 / self.min_identity - 1) - _EPSILON)

    def telling(
        self, positions: np.ndarray, counts: np.ndarray, n_words: int, min_span: int = 0
    ) -> np.ndarray:
        """Return a mask of the shared ``n_words``-grams that could be the rarest in a passage.

        ``positions`` must be ascending. N-grams are selected rarest first, for as long as the
        remaining ones could form a passage on their own. A frequent line that is too short to be
        a passage therefore generates no candidates.
        """
        remaining = np.arange(len(positions))
        is_selected = np.zeros(len(positions), bool)
        max_count = 0
        while len(
            remaining := remaining[
                self.suffice(positions[remaining], n_words, min_span)
            ]
        ):
            max_count = max(max_count, counts[remaining].min())
            is_selected[remaining[counts[remaining] <= max_count]] = True
            remaining = remaining[counts[remaining] > max_count]
            max_count = 2 * int(max_count)
        return is_selected

    def suffice(
        self, positions: np.ndarray, n_words: int, min_span: int = 0
    ) -> np.ndarray:
        """Return a mask of n-grams in spans dense enough to be a passage under worst-case edits."""
        min_density = 1 - n_words * (1 - self.min_identity)
        indices = np.arange(len(positions))
        surplus = indices - min_density * positions
        threshold = surplus + n_words * (1 - min_density) + _EPSILON
        starts = np.searchsorted(-np.minimum.accumulate(surplus), -threshold)
        has_enough = (
            indices - starts + n_words + _EPSILON >= min_density * self.min_words
        )
        starts[~has_enough | (positions - positions[starts] < min_span)] = len(
            positions
        )
        return np.minimum.accumulate(starts[::-1])[::-1] <= indices

    def extents(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a passage's earliest start if each seed is its first, and latest end if its last."""
        min_density = 1 - self.seed_words * (1 - self.min_identity)
        n_other_seeds = self.fewest_seeds - 1
        surplus = np.arange(len(positions)) - min_density * positions
        suffix_max = np.maximum.accumulate(
            np.append(surplus, [-np.inf] * n_other_seeds)[::-1]
        )[::-1][n_other_seeds:]
        prefix_min = np.minimum.accumulate(
            np.append([np.inf] * n_other_seeds, surplus)
        )[: len(surplus)]
        slack = np.stack(
            [suffix_max - surplus, surplus - prefix_min]
        ) + self.seed_words * (1 - min_density)
        before, after = (
            np.ceil(slack / min_density)
            .clip(0, self.flank + self.drift)
            .astype(np.int64)
        )
        return positions - before, positions + self.seed_words + after

    def make_passages(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return whether each pair of rows has a passage through the seed at its middle word.

        Rows extend ``flank + drift`` words on either side of that word.
        """
        middle = self.flank + self.drift
        left_slack = self._spare_edits(
            targets[:, :middle][:, ::-1], sources[:, :middle][:, ::-1]
        )
        right_slack = self._spare_edits(targets[:, middle:], sources[:, middle:])
        best_right_slack = np.maximum.accumulate(right_slack[::-1])[::-1]
        min_right_words = np.maximum(self.min_words - np.arange(len(left_slack)), 0)
        return (left_slack + best_right_slack[min_right_words] >= -_EPSILON).any(0)

    def _spare_edits(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return allowed minus required edits, by length and pair, to end in two matching words.

        Uses banded edit-distance dynamic programming, vectorized across all pairs.
        """
        drift, cutoff = self.drift, self.drift + 1
        targets = np.ascontiguousarray(targets.T)
        sources = np.ascontiguousarray(sources.T)
        sources = np.pad(sources, [(drift, 0), (0, 0)], constant_values=NO_SOURCE_WORD)
        shifts = np.arange(-drift, drift + 1)[:, None].repeat(targets.shape[1], 1)
        edits = np.where(shifts < 0, cutoff, shifts).astype(
            np.min_scalar_type(2 * cutoff + 1)
        )
        required = np.full((self.flank + 1, targets.shape[1]), cutoff, edits.dtype)
        required[0], prev_mismatch, cutoffs = (
            0,
            shifts != 0,
            np.full_like(edits, cutoff),
        )
        for position in range(self.flank):
            mismatch = sources[position : position + len(edits)] != targets[position]
            next_edits = edits + mismatch.view(np.uint8)
            required[position + 1] = (
                next_edits + (mismatch | prev_mismatch).view(np.uint8) * cutoffs
            ).min(0)
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            edits = np.minimum(next_edits, cutoffs)
            prev_mismatch = mismatch
            for step in (1 << bit for bit in range(drift.bit_length())):
                np.minimum(edits[step:], edits[:-step] + step, out=edits[step:])
            if edits.min() == cutoff:
                break
        allowed = (1 - self.min_identity) * np.arange(len(required))[:, None]
        return np.where(required < cutoff, allowed - required, -np.inf)
