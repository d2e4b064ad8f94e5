"""Near-duplicate detection with HyperMinHash LSH, verified by exact Jaccard similarity.

1. Each text is converted to a set of word shingles and a sketch. Identical sets are linked
   immediately and deduplicated to one representative.
2. Sketches that match on a band of registers share a bucket. Overlapping buckets are merged into
   *candidate groups* (the ``meeting`` column), so that a set is shuffled about once rather than
   once per band.
3. Within a candidate group, the similarity of pairs that share a bucket is estimated from the
   registers. Pairs that may reach the threshold are verified on their shingles.
4. The resulting edges are clustered into connected components.

Pairs are never materialized: a task returns one edge per document. An oversized candidate group is
split into blocks. Every block is first compared with block 0, the *reference block*, which resolves
a large cluster of near duplicates in linear time. Only documents that remain outside the reference
block's largest cluster, and that share enough shingles to have a match at all, are then compared
with the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from demandcast.functions.keys import hash_bucket
from demandcast.functions.values import with_exchange_reuse
from demandcast.llm import hyperminhash
from demandcast.llm.components import connected_components
from demandcast.llm.corpus import (
    to_binary_array,
    to_list_array,
    pack_rows,
    checkpoint,
    map_texts,
    select_texts,
    deduplicate_by_doc_id,
)
from demandcast.llm.words import (
    lengths_to_bounds,
    combine_hashes,
    concat_ranges,
    split_whitespace_words,
)
from demandcast.operators.joins import join_group_values

# Target block size and fixed per-document overhead, both measured in shingles.
BLOCK_SHINGLES = 600_000
DOCUMENT_SHINGLES = 2_000
# Probability that a pair exactly at the threshold shares no band; it drops steeply above that.
MISS_PROBABILITY = 1e-5
# A pair is pruned only if its estimate is this many standard errors below the threshold.
STANDARD_ERRORS = 5.5

_SKETCH_COLUMNS = {
    "n_shingles": pa.int64(),
    "buckets": pa.list_(pa.int64()),
    "set_key": pa.binary(),
    "registers": pa.binary(),
    "shingles": pa.list_(pa.int64()),
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the Jaccard threshold in ``percent`` at which documents match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent must be from 10 to 100"
            )

    @property
    def band_width(self) -> int:
        """The largest band width within ``MISS_PROBABILITY``, which minimizes false positives."""
        threshold = self.percent / 100
        n_registers = hyperminhash.N_REGISTERS
        return max(
            w
            for w in range(1, 33)
            if (1 - threshold**w) ** (n_registers // w) <= MISS_PROBABILITY
        )

    def reached(self, n_common, n_total):
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * n_common >= self.percent * (n_total - n_common)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component; only that document is ``kept``.
    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    counts as one shingle; a null or blank text has none and matches nothing. The threshold is
    inclusive. Rows with a null id are dropped, duplicate ids keep the greatest text, and empty
    input gives an empty result.
    ``block_shingles`` bounds the memory of a task and does not affect the result.
    """
    return _cluster_documents(
        select_texts(deduplicate_by_doc_id(docs)), config, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row for each document that ``find_near_duplicate_groups`` keeps."""
    unique_docs = deduplicate_by_doc_id(docs)
    duplicates = _cluster_documents(
        select_texts(unique_docs), config, BLOCK_SHINGLES
    ).filter("NOT kept")
    return (
        pack_rows(unique_docs).join(duplicates, "doc_id", "left_anti").select("row.*")
    )


def _cluster_documents(
    texts: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    sketches = checkpoint(_describe(texts, config, "set_key"), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    representatives = checkpoint(
        non_empty.groupBy("set_key").agg(
            F.min("doc_id").alias("original"),
            F.count("*").alias("n_copies"),
            first("buckets").alias("buckets"),
        ),
        "originals",
    )
    duplicated_sets = (
        representatives.filter("n_copies > 1")
        .select("set_key", "original")
        .hint("merge")
    )
    exact_matches = join_group_values(
        non_empty.select("set_key", "doc_id"), duplicated_sets, ["set_key"], ["doc_id"]
    )

    memberships = _build_candidate_groups(
        representatives.select(col("original").alias("doc_id"), "buckets")
    )
    # Use a shuffle hash join so the texts are streamed without being sorted.
    candidate_texts = texts.join(memberships.hint("shuffle_hash"), "doc_id")
    candidates = _describe(candidate_texts, config, "registers", "shingles")
    edges = _find_verified_edges(
        checkpoint(candidates, "shingles"), config, block_shingles
    )
    roots = connected_components(
        exact_matches.select("doc_id", "original").union(edges)
    )
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    words = split_whitespace_words(texts)
    shingles = words.grams(range(shingle_words))
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= shingle_words:
            hashes = np.sort(shingles[start : start + count - shingle_words + 1])
            shingle_sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            hashes = words.hashes[start : start + count]
            shingle_sets.append(combine_hashes(hashes[:, None]) if count else hashes)
    return shingle_sets


def _describe(
    texts: DataFrame, config: SimilarityConfig, *extra_cols: str
) -> DataFrame:
    """Replace each text with ``n_shingles``, ``buckets`` and any requested ``_SKETCH_COLUMNS``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], config.shingle_words)
        shingles = np.concatenate(shingle_sets)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        registers = hyperminhash.build_sketches(shingles, sizes)
        buckets = hyperminhash.band_keys(registers, config.band_width)
        row_bounds = np.arange(len(shingle_sets) + 1)
        return {
            "n_shingles": sizes,
            "buckets": to_list_array(buckets.ravel(), row_bounds * buckets.shape[1]),
            "set_key": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "registers": to_binary_array(registers, row_bounds * registers.shape[1]),
            "shingles": to_list_array(
                shingles.view(np.int64), lengths_to_bounds(sizes)
            ),
        }

    output_cols = ("n_shingles", "buckets", *extra_cols)
    return map_texts(
        texts, sketch_batch, **{name: _SKETCH_COLUMNS[name] for name in output_cols}
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (``meeting``, ``doc_id``) rows such that a bucket's members all share one group."""
    banded = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    min_neighbour_id = F.min("first").over(Window.partitionBy("doc_id"))
    collisions = _join_buckets(banded, bucket_stats.filter("size > 1").drop("size"))
    members = checkpoint(collisions.withColumn("first", min_neighbour_id), "members")
    bucket_groups = members.groupBy("bucket").agg(F.min("first").alias("meeting"))
    return _join_buckets(members, bucket_groups).select("meeting", "doc_id").distinct()


def _join_buckets(rows: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Join ``rows`` to a per-bucket aggregate.

    ``with_exchange_reuse`` makes the aggregate shuffle again, so Spark can split a skewed bucket.
    """
    return rows.join(with_exchange_reuse(aggregated).hint("merge"), "bucket")


def _find_verified_edges(
    candidates: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return enough edges to connect all matching documents within each candidate group."""
    weight = (col("n_shingles") + DOCUMENT_SHINGLES) / block_shingles
    group_sizes = candidates.groupBy("meeting").agg(
        ceil(F.sum(weight)).alias("n_blocks"), F.min("n_shingles").alias("smallest")
    )
    oversized_groups = checkpoint(group_sizes.filter("n_blocks > 1"), "crowded")
    n_blocks = coalesce("n_blocks", lit(1))
    blocked = candidates.join(oversized_groups, "meeting", "left").withColumn(
        "block", hash_bucket(["doc_id"], n_blocks)
    )
    is_reference = col("block") == 0
    other_blocks = sequence(least(lit(1), n_blocks - 1), n_blocks - 1)
    tile_ids = when(is_reference, other_blocks).otherwise(array("block"))
    reference_tiles = blocked.withColumn("host", is_reference).withColumn(
        "tile", explode(tile_ids)
    )
    first_pass = _compare_in_tiles(reference_tiles, _compare_all_pairs, config)
    if oversized_groups.isEmpty():
        return first_pass.select("doc_id", "root")

    first_pass = checkpoint(first_pass, "verdicts")
    remaining = blocked.filter(isnotnull("n_blocks") & ~is_reference).drop("block")
    settled_flags = first_pass.drop("root").hint("merge")
    viable_candidates = _prune_candidates(remaining, config).join(
        settled_flags, ["meeting", "doc_id"]
    )
    cross_tiles = _build_cross_tiles(checkpoint(viable_candidates, "hopeful"), weight)
    second_pass = _compare_in_tiles(cross_tiles, _compare_probes_to_candidates, config)
    return first_pass.union(second_pass).select("doc_id", "root")


def _prune_candidates(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop documents with too many exclusive shingles to match any other in their group.

    This removes documents that collide in the same buckets only because of a common passage.
    """
    owners = candidates.select("meeting", "n_blocks", "doc_id", "shingles").mapInArrow(
        _partition_shingles,
        "meeting long, part long, owned array<struct<shingle long, owner long>>",
    )
    exclusive_counts = (
        owners.groupBy("meeting", "part")
        .applyInArrow(
            _count_exclusive_shingles, "meeting long, doc_id long, n_private long"
        )
        .groupBy("meeting", "doc_id")
        .agg(F.sum("n_private").alias("n_private"))
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    with_counts = candidates.join(exclusive_counts, ["meeting", "doc_id"], "left")
    # Upper bound: the best match has all the shared shingles and is as small as any in the group.
    n_total = col("n_shingles") + greatest(n_shared, "smallest")
    return with_counts.filter(config.reached(n_shared, n_total)).drop("n_private")


def _partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash-partition each candidate group's shingles into as many partitions as it has blocks.

    Shingles are deduplicated per group within a batch, so frequent ones are cheap to shuffle.
    ``owner`` is set only if the shingle occurs in a single document.
    """
    for batch in batches:
        sorted_batch = batch.sort_by("meeting")
        group_ids, n_rows = sorted_batch["meeting"].value_counts().flatten()
        for group_id, (start, end) in zip(
            group_ids, pairwise(lengths_to_bounds(n_rows))
        ):
            group = sorted_batch[start:end]
            owners = group["doc_id"].take(group["shingles"].value_parent_indices())
            shingle_owners = _unique_shingle_owners(group["shingles"].flatten(), owners)
            partition_ids = (
                shingle_owners.field("shingle").to_numpy()
                % group["n_blocks"][0].as_py()
            )
            partitions, sizes = np.unique(partition_ids, return_counts=True)
            partitioned = to_list_array(
                shingle_owners.take(partition_ids.argsort()), lengths_to_bounds(sizes)
            )
            columns = [
                pa.repeat(group_id, len(partitions)),
                pa.array(partitions),
                partitioned,
            ]
            yield pa.record_batch(columns, ["meeting", "part", "owned"])


def _count_exclusive_shingles(rows: pa.Table) -> pa.Table:
    owners = _unique_shingle_owners(
        *rows["owned"].combine_chunks().flatten().flatten()
    ).field("owner")
    doc_ids, counts = owners.drop_null().value_counts().flatten()
    group_ids = pa.repeat(rows["meeting"][0], len(doc_ids))
    return pa.table([group_ids, doc_ids, counts], ["meeting", "doc_id", "n_private"])


def _unique_shingle_owners(shingles: pa.Array, owners: pa.Array) -> pa.StructArray:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    exclusive_owners = owners.take(pa.array(first_indices, mask=counts > 1))
    return pa.StructArray.from_arrays(
        [distinct, exclusive_owners], ["shingle", "owner"]
    )


def _build_cross_tiles(candidates: DataFrame, weight: Column) -> DataFrame:
    """Build a tile for each pair of a probe block and a candidate block.

    Probes are the documents that are not ``settled``; candidates (``host``) are all documents.
    """
    block_counts = candidates.groupBy("meeting").agg(
        ceil(F.sum(weight)).alias("n_host_blocks"),
        ceil(F.sum(when(~col("settled"), weight))).alias("n_guest_blocks"),
    )
    with_counts = candidates.join(with_exchange_reuse(block_counts.dropna()), "meeting")
    n_cols = col("n_host_blocks")
    n_rows = col("n_guest_blocks")
    col_index = hash_bucket(["doc_id"], n_cols)
    row_start = hash_bucket(["doc_id"], n_rows) * n_cols
    candidate_side = with_counts.withColumn(
        "tile", explode(sequence(col_index, n_cols * n_rows - 1, n_cols))
    )
    probe_side = with_counts.filter("NOT settled").withColumn(
        "tile", explode(sequence(row_start, row_start + n_cols - 1))
    )
    return candidate_side.withColumn("host", lit(True)).union(
        probe_side.withColumn("host", lit(False))
    )


def _compare_in_tiles(
    tiled_docs: DataFrame,
    compare: Callable[[_Tile], pa.Table],
    config: SimilarityConfig,
) -> DataFrame:
    # Repartition explicitly: after a join on `meeting` alone, a group's tiles would share one task.
    tiles = tiled_docs.repartition("meeting", "tile").groupBy("meeting", "tile")
    return tiles.applyInArrow(
        lambda rows: compare(_Tile(rows, config)),
        "meeting long, doc_id long, root long, settled boolean",
    )


class _Tile:
    """The documents compared in one task, ``host`` rows first, and their cluster assignments."""

    def __init__(self, rows: pa.Table, config: SimilarityConfig) -> None:
        sort_keys = [("host", "descending"), ("doc_id", "ascending")]
        self.rows = rows = rows.sort_by(sort_keys).combine_chunks().to_batches()[0]
        self.n_hosts = rows["host"].true_count
        self.groups = np.arange(len(rows))
        self._likeness = config
        self._sizes = rows["n_shingles"].to_numpy()
        self._bounds = lengths_to_bounds(self._sizes)
        self._buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16)
        self._registers = registers.reshape(len(rows), -1)
        self._shingles = np.unique(
            rows["shingles"].flatten().to_numpy(), return_inverse=True
        )[1]

    def link(self, row: int, n_candidates: int) -> None:
        """Merge the clusters of ``row`` and its matches among the first ``n_candidates`` rows."""
        shares_bucket = (self._buckets[:n_candidates] == self._buckets[row]).any(1)
        candidates = np.flatnonzero(
            shares_bucket & (self.groups[:n_candidates] != self.groups[row])
        )
        for predicate in (self._is_plausible, self._is_confirmed):
            if not len(candidates):
                return
            candidates = candidates[predicate(row, candidates)]
        self.groups[np.isin(self.groups, self.groups[candidates])] = self.groups[row]

    def result(self, settled: np.ndarray) -> pa.Table:
        doc_ids = self.rows["doc_id"]
        columns = [self.rows["meeting"], doc_ids, doc_ids.take(self.groups), settled]
        return pa.table(columns, ["meeting", "doc_id", "root", "settled"])

    def _is_plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        estimate, n_registers = hyperminhash.estimate_jaccard(
            self._registers[row],
            self._sizes[row],
            self._registers[candidates],
            self._sizes[candidates],
        )
        threshold = self._likeness.percent / 100
        std_error = np.sqrt(threshold * (1 - threshold) / n_registers)
        return estimate >= threshold - STANDARD_ERRORS * std_error - 1 / n_registers

    def _is_confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_mask = np.zeros(len(self._shingles), bool)
        shingle_mask[self._shingles[self._bounds[row] : self._bounds[row + 1]]] = True
        sizes = self._sizes[candidates]
        is_common = shingle_mask[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        n_common = np.add.reduceat(
            is_common, lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return self._likeness.reached(n_common, sizes + self._sizes[row])


def _compare_all_pairs(tile: _Tile) -> pa.Table:
    """Compare all documents and mark the reference block's largest cluster as ``settled``.

    That cluster is the same in every tile of a candidate group.
    """
    for row in range(1, tile.n_hosts):
        tile.link(row, row)
    largest_cluster_root = np.bincount(
        tile.groups[: tile.n_hosts], minlength=1
    ).argmax()
    for row in range(tile.n_hosts, len(tile.rows)):
        tile.link(row, row)
    return tile.result(
        (tile.groups == tile.groups[largest_cluster_root]) & (tile.n_hosts > 0)
    )


def _compare_probes_to_candidates(tile: _Tile) -> pa.Table:
    """Compare each probe with all candidates; ``settled`` ones are known to form one cluster."""
    settled = tile.rows["settled"].to_numpy(zero_copy_only=False)
    tile.groups[settled] = settled.argmax()
    for row in range(tile.n_hosts, len(tile.rows)):
        tile.link(row, tile.n_hosts)
    return tile.result(settled)
