"""Chain and extend seed matches between two texts into aligned passages.

Positions are word offsets: ``x`` in the text containing the duplicate, and ``y`` in its source.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import cycle, pairwise, product
from math import ceil
from operator import ne
from typing import NamedTuple

import numpy as np

# Chain penalty per word skipped in either text; a matched word scores 1.
GAP_COST = 0.05
# Bit-vector memory is quadratic in the gap length, so longer gaps use banded alignment.
MAX_BIT_VECTOR_LENGTH = 5_000
# An extension stops once its score drops below its best by the cost of this many edits.
X_DROP_EDITS = 4

# (words consumed from the text, words consumed from the source, number of edits)
Extension = tuple[int, int, int]


class DiagonalRun(NamedTuple):
    """Seed matches on one diagonal, from ``(x, y)`` to ``(x + length, y + length)``."""

    x: int
    y: int
    length: int


class Passage(NamedTuple):
    x: int
    x_end: int
    y: int
    y_end: int
    n_edits: int

    @property
    def identity(self) -> float:
        return 1 - self.n_edits / max(self.x_end - self.x, self.y_end - self.y, 1)

    def widened(self, backward: Extension, forward: Extension) -> Passage:
        x, x_end, y, y_end, n_edits = self
        n_edits += backward[2] + forward[2]
        return Passage(
            x - backward[0],
            x_end + forward[0],
            y - backward[1],
            y_end + forward[1],
            n_edits,
        )


class FenwickMax:
    """Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._tree = [min_value] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def below(self, index: int) -> tuple:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def merge_diagonal_runs(
    x: np.ndarray, y: np.ndarray, max_gap: int
) -> list[DiagonalRun]:
    """Merge consecutive matches on the same diagonal that are at most ``max_gap`` words apart."""
    order = np.lexsort([x, x - y])
    x, y = x[order], y[order]
    starts = np.flatnonzero(
        np.append(True, (np.diff(x - y) != 0) | (np.diff(x) > max_gap))
    )
    lengths = np.maximum.reduceat(x, starts) - x[starts]
    return sorted(
        map(DiagonalRun, x[starts].tolist(), y[starts].tolist(), lengths.tolist())
    )


def find_collinear_chains(
    runs: Sequence[DiagonalRun], seed_words: int
) -> Iterator[tuple[float, list[DiagonalRun]]]:
    """Yield disjoint chains of collinear runs with their scores, starting with the best chain.

    The gap cost is linear, so it separates into one term for each end of a link. A sweep over
    ``x`` then finds each run's best predecessor as a prefix maximum over ``y``.
    """
    y_ends = sorted({run.y + run.length for run in runs})
    tree = FenwickMax(len(y_ends), (-np.inf, -1))
    scores = [0.0] * len(runs)
    predecessors = [-1] * len(runs)
    start_events = [(run.x, False, i) for i, run in enumerate(runs)]
    end_events = [(run.x + run.length, True, i) for i, run in enumerate(runs)]
    for x, is_end, i in sorted(start_events + end_events):
        y = runs[i].y + is_end * runs[i].length
        if is_end:
            tree.store(bisect_left(y_ends, y), (scores[i] + GAP_COST * (x + y), i))
        else:
            prefix_max, predecessor = tree.below(bisect_left(y_ends, y))
            gain = prefix_max - GAP_COST * (x + y)
            predecessors[i] = predecessor if gain > 0 else -1
            scores[i] = runs[i].length + seed_words + max(gain, 0)

    unused = set(range(len(runs)))
    for last in sorted(unused, key=lambda i: -scores[i]):
        chain, i = [], last
        while i in unused:
            unused.remove(i)
            chain.append(runs[i])
            i = predecessors[i]
        if chain:
            yield scores[last] - (scores[i] if i >= 0 else 0), chain[::-1]


def align_chain(
    text: list[int],
    source: list[int],
    chain: Sequence[DiagonalRun],
    min_identity: float,
    target_words: int = 0,
) -> Iterator[Passage]:
    """Yield the aligned passages along a chain, each extended at both ends.

    The chain is split where the running score is negative and past the X-drop threshold. Each
    passage ends at its peak score, so all satisfy ``min_identity``. A passage shorter than
    ``target_words`` is extended to that length if it can still satisfy ``min_identity``.
    """
    edit_cost = 1 / max(1 - min_identity, 1e-9)
    endpoints = [
        (run.x + offset, run.y + offset) for run in chain for offset in (0, run.length)
    ]
    segments = []
    count_gap_edits = partial(
        _count_gap_edits, budget=int(max(len(text), len(source)) / edit_cost) + 1
    )
    # Segments alternate between runs, which stay on their diagonal, and the gaps between them.
    for count_edits, (start, end) in zip(
        cycle([_count_substitutions, count_gap_edits]), pairwise(endpoints)
    ):
        left = text[start[0] : end[0]]
        right = source[start[1] : end[1]]
        n_edits = count_edits(left, right)
        segments.append((n_edits, max(len(left), len(right)) - edit_cost * n_edits))

    first = prev_x_end = 0
    while first < len(endpoints):
        last, score, best_score = first, 0.0, 0.0
        for i in range(first, len(segments)):
            score += segments[i][1]
            if score >= best_score:
                last, best_score = i + 1, score
            elif score < min(0, best_score - X_DROP_EDITS * edit_cost):
                break
        (x, y), (x_end, y_end) = endpoints[first], endpoints[last]
        if x_end >= prev_x_end:
            backward = _extend_alignment(
                text[prev_x_end:x][::-1], source[:y][::-1], edit_cost
            )
            forward = _extend_alignment(text[x_end:], source[y_end:], edit_cost)
            core = Passage(
                x, x_end, y, y_end, sum(segment[0] for segment in segments[first:last])
            )
            passage = core.widened(backward, forward)
            prev_x_end = passage.x_end
            if passage.x_end - passage.x < target_words:
                passage = (
                    _stretch(text, source, x, y, target_words, min_identity) or passage
                )
            yield passage
        first = last + 1


def _stretch(
    text: list[int],
    source: list[int],
    x: int,
    y: int,
    min_words: int,
    min_identity: float,
) -> Passage | None:
    """Return the best passage through ``(x, y)`` that meets both thresholds, or ``None``."""
    max_edits = ceil(2 * min_words * (1 / min_identity - 1))
    backward = _ends(text[:x][::-1], source[:y][::-1], max_edits)
    forward = _ends(text[x:], source[y:], max_edits)
    candidates = (
        Passage(x, x, y, y, 0).widened(*extensions)
        for extensions in product(backward, forward)
    )
    valid_passages = [
        p
        for p in candidates
        if p.x_end - p.x >= min_words and p.identity >= min_identity
    ]
    return max(
        valid_passages, key=lambda p: p.x_end - p.x - 2 * p.n_edits, default=None
    )


def _ends(left: list[int], right: list[int], max_edits: int) -> Iterator[Extension]:
    """For each edit count, yield the longest prefix alignment that ends in two matching words."""
    wavefront = {0: 0}
    for n_edits in range(max_edits + 1):
        next_wavefront: dict[int, int] = {}
        extensions = []
        for diagonal, x in wavefront.items():
            y = x - diagonal
            if x > len(left) or y > len(right):
                continue
            while x < len(left) and y < len(right) and left[x] == right[y]:
                x, y = x + 1, y + 1
            if not n_edits or (x > 1 and y > 1 and left[x - 2 : x] == right[y - 2 : y]):
                extensions.append((x, y, n_edits))
            for shift, dx in ((0, 1), (1, 1), (-1, 0)):
                next_wavefront[diagonal + shift] = max(
                    next_wavefront.get(diagonal + shift, 0), x + dx
                )
        if extensions:
            yield max(extensions)
        wavefront = next_wavefront


def _count_substitutions(left: list[int], right: list[int]) -> int:
    return 0 if left == right else sum(map(ne, left, right))


def _count_gap_edits(left: list[int], right: list[int], budget: int) -> int:
    """Return the edit distance, which may be overestimated if it exceeds ``budget``."""
    if max(len(left), len(right)) <= MAX_BIT_VECTOR_LENGTH:
        return edit_distance(left, right)
    return banded_distance(left, right, budget)


def banded_distance(left: Sequence[int], right: Sequence[int], budget: int) -> int:
    """Return the Levenshtein distance if within ``budget``, else the longer length (Ukkonen, 1985).

    Each edit widens the band by one diagonal per side, and each diagonal advances until a mismatch.
    """
    n_left, n_right = len(left), len(right)
    left = np.append(left, -1)
    right = np.append(right, -2)
    wavefront = np.zeros(1, np.int64)
    for n_edits in range(budget + 1):
        diagonals = np.arange(-n_edits, n_edits + 1)
        wavefront = np.minimum(wavefront, np.minimum(n_left, n_right + diagonals))
        active = np.flatnonzero(wavefront >= np.maximum(diagonals, 0))
        while len(active):
            active = active[
                left[wavefront[active]] == right[wavefront[active] - diagonals[active]]
            ]
            wavefront[active] += 1
        if (
            abs(n_left - n_right) <= n_edits
            and wavefront[n_left - n_right + n_edits] == n_left
        ):
            return n_edits
        padded = np.pad(wavefront, 2, constant_values=-2)
        wavefront = np.maximum(np.maximum(padded[:-2], padded[1:-1]) + 1, padded[2:])
    return max(n_left, n_right)


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the Levenshtein distance using the bit-parallel algorithm (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    v_pos, v_neg = column_mask, 0
    for word in right:
        matches = match_masks.get(word, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & column_mask
        v_neg = diag_zero & h_pos & column_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _extend_alignment(
    left: list[int], right: list[int], edit_cost: float
) -> tuple[int, int, int]:
    """Return the words consumed from each side and the edit count of the best prefix alignment.

    Each iteration allows one more edit and advances every diagonal until a mismatch.
    """
    best, best_score = (0, 0, 0), 0.0
    wavefront, n_edits = {0: 0}, 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, x in wavefront.items():
            y = x - diagonal
            while x < len(left) and y < len(right) and left[x] == right[y]:
                x, y = x + 1, y + 1
            score = min(x, y) - edit_cost * n_edits
            if (
                x > len(left)
                or y > len(right)
                or score < best_score - X_DROP_EDITS * edit_cost
            ):
                continue
            if score > best_score:
                best, best_score = (x, y, n_edits), score
            for shift, dx in ((0, 1), (1, 1), (-1, 0)):
                next_wavefront[diagonal + shift] = max(
                    next_wavefront.get(diagonal + shift, 0), x + dx
                )
        wavefront, n_edits = next_wavefront, n_edits + 1
    return best
