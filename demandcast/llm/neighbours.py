"""Approximate nearest neighbours by inner product, over sharded search graphs.

Vectors are hash-partitioned by id into shards of bounded size, so a dense cluster of vectors cannot
skew a shard. Each shard has its own graph. Every block of queries runs a beam search in every
shard, and the per-shard top results are merged.

A vector table has an integer ``vec_id`` and an array ``embedding``; other columns are ignored.
Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain a null or
non-finite component. Duplicate ids keep the greatest vector. Shorter vectors are treated as
zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    try_divide,
)

from demandcast.functions.keys import hash_bucket
from demandcast.llm.corpus import to_list_array, checkpoint
from demandcast.llm.pruned_graph import (
    BATCH_SIZE,
    NO_EDGE,
    Graph,
    scale_to_float32,
    build_graph,
)
from demandcast.llm.words import lengths_to_bounds, concat_ranges
from demandcast.operators.ranking import top_per_group

QUERIES_PER_BLOCK = 20_000

_INDEX_SCHEMA = (
    "shard int, node long, vec_ids array<long>, embedding array<double>, edges array<long>,"
    " is_entry boolean"
)


def build_index(
    vectors: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 40,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index with one row per distinct vector per shard, which can be stored and reused.

    Each row has the ``vec_ids`` that share the vector, at most ``degree`` outgoing ``edges``, and
    whether it is a search entry point. A larger ``alpha`` prunes fewer edges.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        distinct, nodes = np.unique(
            _as_matrix(rows["embedding"], 0), axis=0, return_inverse=True
        )
        graph = build_graph(scale_to_float32(distinct), degree, beam_width, alpha)
        indices = np.arange(len(distinct) + 1)
        is_edge = graph.edges != NO_EDGE
        return pa.table(
            {
                "shard": rows["shard"][: len(distinct)],
                "node": indices[:-1],
                "vec_ids": to_list_array(
                    ids[np.lexsort([ids, nodes])], lengths_to_bounds(np.bincount(nodes))
                ),
                "embedding": to_list_array(
                    distinct.ravel(), indices * distinct.shape[1]
                ),
                "edges": to_list_array(
                    graph.edges[is_edge], lengths_to_bounds(is_edge.sum(1))
                ),
                "is_entry": np.isin(indices[:-1], graph.entries),
            }
        )

    partitioned, n_shards = _partition_vectors(vectors, "shard", shard_rows)
    shards = partitioned.repartitionById(n_shards, "shard").groupBy("shard")
    return checkpoint(shards.applyInArrow(build_shard, _INDEX_SCHEMA), "vector-index")


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 128
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the exact inner product in double precision; ties go to the smaller ``vec_id``.
    The row with the query's own id is excluded, and all others are returned if there are at most
    ``k``. An empty index or query set gives an empty result. A wider beam trades speed for recall.
    """
    width = max(beam_width, k + 1)
    return _search_shards(
        index, queries, k, lambda shard, batch: shard.walk(batch, width)
    )


def exact_neighbours(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` by blockwise brute force, as ground truth for ``search_index``."""
    return _search_shards(
        index, queries, k, lambda shard, batch: shard.scan(batch, 2 * k + 1)
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``found``, or 1 if ``exact`` is empty."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(try_divide(count("hit"), count("*")), lit(1))).first()[0]


def _partition_vectors(
    vectors: DataFrame, part: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with a hash partition id in ``part``, and the partition count."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).dropna()
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(is_finite & exists("embedding", lambda value: value != 0))
    deduplicated = checkpoint(
        valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), part
    )
    n_partitions = max(1, math.ceil(deduplicated.count() / rows_per_partition))
    return (
        deduplicated.withColumn(
            part, hash_bucket(["vec_id"], n_partitions).cast("int")
        ),
        n_partitions,
    )


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    find_candidates: Callable[[_Shard, np.ndarray], np.ndarray],
) -> DataFrame:
    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(nodes) and len(query_block):
            shard = _Shard(nodes)
            for start in range(0, len(query_block), BATCH_SIZE):
                batch = query_block.slice(start, BATCH_SIZE)
                vectors = _as_matrix(batch["embedding"], 0, shard.vectors.shape[1])
                candidates = find_candidates(shard, vectors)
                results.append(
                    shard.best(batch["vec_id"].to_numpy(), vectors, candidates, k)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    query_blocks, n_blocks = _partition_vectors(queries, "block", QUERIES_PER_BLOCK)
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    n_tasks = n_shards * n_blocks
    first_task = col("block") * n_shards
    shard_side, query_side = (
        side.withColumn("task", explode(task_ids))
        .repartitionById(n_tasks, "task")
        .groupBy("task")
        for side, task_ids in [
            (index, sequence("shard", lit(n_tasks - 1), lit(n_shards))),
            (query_blocks, sequence(first_task, first_task + n_shards - 1)),
        ]
    )
    shard_results = shard_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_per_group(shard_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class _Shard:
    def __init__(self, nodes: pa.Table) -> None:
        self._nodes = nodes.sort_by("node")
        self.vectors = _as_matrix(self._nodes["embedding"], 0)
        ids = self._nodes["vec_ids"].combine_chunks()
        self._ids = ids.flatten().to_numpy()
        self._n_ids = ids.value_lengths().to_numpy()

    @cached_property
    def _graph(self) -> Graph:
        entry_points = np.flatnonzero(self._nodes["is_entry"].to_numpy())
        return Graph(
            scale_to_float32(self.vectors),
            _as_matrix(self._nodes["edges"], NO_EDGE),
            entry_points,
        )

    def walk(self, queries: np.ndarray, width: int) -> np.ndarray:
        return self._graph.search(scale_to_float32(queries, axis=1), width)[0]

    def scan(self, queries: np.ndarray, width: int) -> np.ndarray:
        id_order = np.argsort(self._ids[lengths_to_bounds(self._n_ids)[:-1]])
        return id_order[
            np.argsort(-queries @ self.vectors[id_order].T, 1, kind="stable")[:, :width]
        ]

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rerank candidate nodes exactly; return the top ``k`` query ids, vector ids and scores."""
        rows, cols = np.nonzero(candidates != NO_EDGE)
        nodes = candidates[rows, cols]
        # Sum left to right so that identical vectors get identical scores in every shard.
        scores = (queries[rows] * self.vectors[nodes]).cumsum(1)[:, -1]
        n_ids = np.minimum(self._n_ids[nodes], k + 1)
        ids = self._ids[concat_ranges(lengths_to_bounds(self._n_ids)[nodes], n_ids)]
        rows = rows.repeat(n_ids)
        scores = scores.repeat(n_ids)
        order = np.lexsort([ids, -scores, rows])
        order = order[ids[order] != query_ids[rows[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return query_ids[rows[order]], ids[order], scores[order]


def _as_matrix(
    lists: pa.ChunkedArray, fill_value: int, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, padded or truncated to ``width`` (default: the longest)."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.full(
        (len(lists), max(lengths.max(), width or 0)), fill_value, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
