"""Cover trees for nearest-centre assignment of integer points, with subtree-level pruning.

A node is a contiguous range of points within ``radius`` of its first point. Its children cover it
with balls that are smaller by a factor of ``BASE``, and the first child shares that first point.
If a node's point is at distance ``d`` from its nearest centre, the triangle inequality prunes every
centre beyond ``d + 2 * radius`` for the whole range (Lang and Schubert, 2023).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from demandcast.llm.words import concat_ranges

BASE = 1.3
LEAF_POINTS = 16
# Points still uncovered after this many children are too scattered to prune and form a final leaf.
MAX_CHILDREN = 64

# Square roots have rounding error, so avoid pruning a centre that lies exactly on the bound.
_ROUNDING_TOLERANCE = 1 + 1e-9


class AssignmentRanges(NamedTuple):
    """Cluster assignments: tree points ``firsts[i]:ends[i]`` belong to centre ``nearest[i]``."""

    firsts: np.ndarray
    ends: np.ndarray
    nearest: np.ndarray


class CoverTree(NamedTuple):
    """An array-backed cover tree whose root is node 0.

    Node ``i`` holds ``points[firsts[i]:ends[i]]`` and has the child nodes
    ``children[i]:children[i + 1]``. ``rows`` maps each point to its index in the input.
    """

    points: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(*np.load(io.BytesIO(data)).values())

    def assign(self, centres: np.ndarray) -> AssignmentRanges:
        """Return sorted assignment ranges covering all points. Ties go to the first centre."""
        dtype = _select_exact_dtype(self.points, centres)
        points = self.points.astype(dtype)
        centres = centres.astype(dtype)
        assignments = []
        stack = [(np.array([0]), np.arange(len(centres)))]
        while stack:
            nodes, candidates = stack.pop()
            starts = self.firsts[nodes]
            ends = self.ends[nodes]
            radii = self.radii[nodes]
            sq_distances = _squared_distances(points[starts], centres[candidates])
            distances = np.sqrt(sq_distances.astype(np.float64))
            in_bound = (
                distances
                <= (distances.min(1) + 2 * radii)[:, None] * _ROUNDING_TOLERANCE
            )
            is_resolved = (in_bound.sum(1) == 1) | (radii == 0)
            assignments.append(
                np.stack([starts, ends, candidates[sq_distances.argmin(1)]])[
                    :, is_resolved
                ]
            )

            is_leaf = self.children[nodes] == self.children[nodes + 1]
            for node, mask in zip(
                nodes[~is_resolved & ~is_leaf], in_bound[~is_resolved & ~is_leaf]
            ):
                stack.append(
                    (np.arange(*self.children[node : node + 2]), candidates[mask])
                )
            if (ambiguous := ~is_resolved & is_leaf).any():
                point_indices = concat_ranges(
                    starts[ambiguous], (ends - starts)[ambiguous]
                )
                remaining = candidates[in_bound[ambiguous].any(0)]
                nearest = _squared_distances(
                    points[point_indices], centres[remaining]
                ).argmin(1)
                assignments.append(
                    (point_indices, point_indices + 1, remaining[nearest])
                )
        ranges = np.concatenate(assignments, axis=1)
        return AssignmentRanges(*ranges[:, ranges[0].argsort()])

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return one row per centre: the sum of its assigned points, followed by their count."""
        augmented = np.pad(self.points, [(0, 0), (0, 1)], constant_values=1)
        prefix_sums = np.pad(augmented.cumsum(0), [(1, 0), (0, 0)])
        ranges = self.assign(centres)
        totals = np.zeros((len(centres), augmented.shape[1]), np.int64)
        np.add.at(
            totals,
            ranges.nearest,
            prefix_sums[ranges.ends] - prefix_sums[ranges.firsts],
        )
        return totals

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre and squared distance (Python int), in input order."""
        ranges = self.assign(centres)
        input_order = self.rows.argsort()
        nearest = ranges.nearest.repeat(ranges.ends - ranges.firsts)
        residuals = self.points - centres[nearest]
        if _select_exact_dtype(self.points, centres) is object:
            residuals = residuals.astype(object)
        return nearest[input_order], (residuals**2).sum(1).astype(object)[input_order]


def build_tree(points: np.ndarray) -> CoverTree:
    """Build a cover tree breadth-first from a non-empty array of points."""
    coordinates = points.astype(np.float64)
    rows = np.arange(len(points))

    def distances_from_first(indices: np.ndarray) -> np.ndarray:
        offsets = coordinates[indices] - coordinates[indices[0]]
        return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

    nodes = [(0, len(points), distances_from_first(rows).max(), True)]
    children = []
    for start, end, radius, can_split in nodes:
        children.append(len(nodes))
        if not can_split or end - start <= LEAF_POINTS or not radius:
            continue
        uncovered = rows[start:end].copy()
        while len(uncovered):
            is_last = len(nodes) - children[-1] == MAX_CHILDREN
            distances = distances_from_first(uncovered)
            is_covered = is_last | (distances <= radius / BASE)
            covered = uncovered[is_covered]
            uncovered = uncovered[~is_covered]
            rows[start : start + len(covered)] = covered
            nodes.append(
                (start, start + len(covered), distances[is_covered].max(), not is_last)
            )
            start += len(covered)
    starts, ends, radii, _ = map(np.array, zip(*nodes))
    return CoverTree(
        points[rows], rows, starts, ends, radii, np.array([*children, len(nodes)])
    )


def _select_exact_dtype(points: np.ndarray, centres: np.ndarray) -> type:
    """Return the fastest dtype that represents every squared distance exactly."""
    upper_bound = (
        points.shape[1] * (2 * int(max(abs(points).max(), abs(centres).max()))) ** 2
    )
    return (
        np.float64
        if upper_bound < 2**53
        else np.int64 if upper_bound < 2**63 else object
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
