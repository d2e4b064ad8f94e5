"""Nearest-neighbour search graph for one shard of vectors (Vamana: Subramanya et al., 2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each point, robust
pruning selects a diverse subset, and reverse edges are added. Every step is vectorised per batch.

Similarity is the inner product. Since that is not a metric, pruning measures diversity by the
distance between normalised vectors. The two agree when all vectors have the same norm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

N_ENTRY_POINTS = 32
BATCH_SIZE = 256
# Number of beam nodes expanded per search step.
STRIDE = 4
NO_EDGE = -1


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into float32 range by their max absolute value, globally or along ``axis``."""
    max_abs = np.abs(vectors).max(axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


@dataclass(frozen=True)
class Graph:
    """Search graph over ``points``, with a row of outgoing ``edges`` each and the entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return each query's ``width`` nearest nodes and search path."""
        n_queries = len(queries)
        n_points = len(self.points)
        visited = np.zeros(n_queries * n_points, bool)
        beam = np.full((n_queries, width), NO_EDGE)
        beam_scores = np.full(beam.shape, -np.inf, np.float32)
        unexpanded = np.zeros(beam.shape, bool)
        frontier = (np.arange(n_queries)[:, None] * n_points + self.entries).ravel()
        path = []
        while True:
            visited[frontier] = True
            rows, nodes = np.divmod(frontier, n_points)
            scores = np.einsum(
                "ij,ij->i", self.points.take(nodes, 0), queries.take(rows, 0)
            )
            is_better = scores > beam_scores[rows, -1]
            nodes = _to_padded_matrix(
                rows[is_better], nodes[is_better], n_queries, NO_EDGE
            )
            scores = np.hstack(
                [
                    beam_scores,
                    _to_padded_matrix(
                        rows[is_better], scores[is_better], n_queries, -np.inf
                    ),
                ]
            )
            top_idx = np.argsort(-scores, 1, kind="stable")[:, :width]
            top_idx += np.arange(n_queries)[:, None] * scores.shape[1]
            beam = np.hstack([beam, nodes]).take(top_idx)
            beam_scores = scores.take(top_idx)
            unexpanded = np.hstack([unexpanded, nodes != NO_EDGE]).take(top_idx)
            path.append(beam[:, 0])

            rows, cols = np.nonzero(unexpanded & (unexpanded.cumsum(1) <= STRIDE))
            if not len(rows):
                return beam, np.column_stack(path)
            unexpanded[rows, cols] = False
            neighbours = self.edges[beam[rows, cols]]
            frontier = (rows[:, None] * n_points + neighbours)[neighbours != NO_EDGE]
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]

    def reachable(self) -> np.ndarray:
        visited = np.zeros(len(self.points), bool)
        frontier = self.entries
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[(neighbours != NO_EDGE) & ~visited[neighbours]]
        return visited


@dataclass(frozen=True)
class Pruner:
    """Robust pruning: select at most ``degree`` diverse neighbours from a node's candidates.

    A candidate is dropped if a selected neighbour is more than ``alpha`` times closer to it than
    the node is. Candidates with no closer selected neighbour at all take priority, nearest first.
    """

    points: np.ndarray
    degree: int
    alpha: float

    @cached_property
    def directions(self) -> np.ndarray:
        scaled = scale_to_float32(self.points, axis=1)
        return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)

    def prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return one row of neighbours per node, padded with ``NO_EDGE``."""
        splits = range(BATCH_SIZE, len(nodes), BATCH_SIZE)
        return np.vstack(
            list(
                map(self._prune, np.split(nodes, splits), np.split(candidates, splits))
            )
        )

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        candidates = np.sort(candidates, 1)
        is_duplicate = np.diff(candidates, axis=1, prepend=NO_EDGE) == 0
        candidates[is_duplicate | (candidates == nodes[:, None])] = NO_EDGE
        similarity = np.einsum(
            "ijk,ik->ij", self.points[candidates], self.points[nodes]
        )
        candidates = np.take_along_axis(candidates, np.argsort(-similarity, 1), 1)

        # All distances are squared. ``min_dist`` is the distance to the closest selected neighbour.
        unit_vectors = self.directions[candidates]
        node_dist = np.maximum(
            2 - 2 * np.einsum("ijk,ik->ij", unit_vectors, self.directions[nodes]), 0
        )
        pairwise_dist = np.maximum(
            2 - 2 * unit_vectors @ unit_vectors.transpose(0, 2, 1), 0
        )
        min_dist = np.where(candidates == NO_EDGE, np.float32(-1), np.inf)
        selected = np.full((len(nodes), self.degree), NO_EDGE)
        rows = np.arange(len(nodes))
        for slot in range(self.degree):
            priority = (min_dist >= node_dist).view(np.int8) + (
                self.alpha**2 * min_dist >= node_dist
            )
            best = priority.argmax(1)
            selected[:, slot] = np.where(
                priority[rows, best] > 0, candidates[rows, best], NO_EDGE
            )
            np.minimum(min_dist, pairwise_dist[rows, best], out=min_dist)
            min_dist[rows, best] = -1
        return selected


def build_graph(points: np.ndarray, degree: int, width: int, alpha: float) -> Graph:
    """Build a graph with out-degree at most ``degree`` in which every node is reachable."""
    # Reserve one edge per node for ``_connect_unreachable_nodes``.
    pruner = Pruner(points, degree - 1, alpha)
    order = _insertion_order(points)
    # Over-allocate rows so that a node is not re-pruned for every reverse edge.
    edges = np.full((len(points), degree + degree // 2), NO_EDGE)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = order[n_inserted : n_inserted + min(1 + n_inserted // 4, BATCH_SIZE)]
        partial_graph = Graph(points, edges, order[: min(n_inserted, N_ENTRY_POINTS)])
        _set_pruned_edges(
            edges, pruner, nodes, np.hstack(partial_graph.search(points[nodes], width))
        )
        _add_reverse_edges(edges, pruner, nodes)
        n_inserted += len(nodes)
    overfull_nodes = np.flatnonzero(edges[:, pruner.degree] != NO_EDGE)
    _set_pruned_edges(edges, pruner, overfull_nodes, edges[overfull_nodes])
    graph = Graph(points, edges[:, :degree], order[:N_ENTRY_POINTS])
    _connect_unreachable_nodes(graph, pruner.directions)
    return graph


def _insertion_order(points: np.ndarray) -> np.ndarray:
    """Order the most central point first, then a few with the largest norm, then the rest randomly."""
    priority = np.random.default_rng(0).random(len(points))
    priority[np.argsort(-np.linalg.norm(points, axis=1))[: N_ENTRY_POINTS // 4]] -= 1
    priority[(points @ points.mean(0)).argmax()] = -2
    return np.argsort(priority)


def _set_pruned_edges(
    edges: np.ndarray, pruner: Pruner, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    edges[nodes, : pruner.degree] = pruner.prune(nodes, candidates)
    edges[nodes, pruner.degree :] = NO_EDGE


def _add_reverse_edges(edges: np.ndarray, pruner: Pruner, nodes: np.ndarray) -> None:
    sources, slots = np.nonzero(edges[nodes] != NO_EDGE)
    targets, rows = np.unique(edges[nodes[sources], slots], return_inverse=True)
    row_order = np.argsort(rows, kind="stable")
    incoming = _to_padded_matrix(
        rows[row_order], nodes[sources][row_order], len(targets), NO_EDGE
    )
    merged = -np.sort(-np.hstack([edges[targets], incoming]), 1)
    edges[targets] = merged[:, : edges.shape[1]]
    has_overflow = merged[:, edges.shape[1]] != NO_EDGE
    _set_pruned_edges(edges, pruner, targets[has_overflow], merged[has_overflow])


def _connect_unreachable_nodes(graph: Graph, directions: np.ndarray) -> None:
    """Reconnect each node that pruning left unreachable via a nearby reachable node's spare edge."""
    has_spare_edge = graph.reachable()
    unreachable = np.flatnonzero(~has_spare_edge)
    for nodes in np.split(unreachable, range(BATCH_SIZE, len(unreachable), BATCH_SIZE)):
        for node, similarity in zip(nodes, directions[nodes] @ directions.T):
            parent = np.where(has_spare_edge, similarity, -np.inf).argmax()
            graph.edges[parent, -1] = node
            has_spare_edge[[parent, node]] = False, True


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, n_rows: int, padding: float
) -> np.ndarray:
    """Group ``values`` by row index into a padded matrix. ``rows`` must be sorted."""
    counts = np.bincount(rows, minlength=n_rows)
    matrix = np.full((n_rows, counts.max()), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return matrix
