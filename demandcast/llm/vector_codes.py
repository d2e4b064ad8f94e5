"""Product quantization: compress vectors to one byte per subvector.

Codebooks are trained with Lloyd's algorithm (k-means) on cover trees. Each partition builds the
trees over its own subvectors once. Each iteration sends the codebooks to the trees and aggregates a
sum and a count per centroid, so vectors are never shuffled. All arithmetic is on integers, so the
result does not depend on partitioning.

The input has a ``vec_id`` and an ``embedding`` array. Vectors that are null or contain a null or
non-finite component are dropped. Every other row is used, even if its id is null or duplicated.
Vectors are zero-padded to a common length divisible by the number of subvectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    greatest,
    isnotnull,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from demandcast.llm.corpus import to_binary_array, to_list_array, checkpoint
from demandcast.llm.cover_tree import CoverTree, build_tree

TREE_ROWS = 10_000
# Sums of scaled components must fit in 64 bits.
MAX_COMPONENT = 2**40


@dataclass(frozen=True)
class Codebooks:
    """``entries[subspace, index]`` is a fixed-point centroid, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Checksum of the comma-separated decimal components, by subspace, index and position."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()


def compress_vectors(
    vectors_df: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: int = 1024,
    tree_rows: int = TREE_ROWS,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors and return the ``encode_vectors`` output and the codebooks.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialised from the
    subvectors of the ``n_entries`` vectors with the smallest ids, with null ids last and ties
    broken by embedding. Each iteration moves a centroid to the floored mean of its assigned
    subvectors; the centroid of an empty cluster is unchanged. Empty input gives no codes and empty
    codebooks. ``tree_rows`` limits memory use per task and does not affect the result.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError(
            "a code has one byte for each part, so there can be 1 to 256 entries"
        )
    valid_df = _usable(vectors_df)
    subvector_dim = max(math.ceil(_infer_dimension(valid_df, scale) / n_parts), 1)
    initial_df = valid_df.orderBy(asc_nulls_last("row.vec_id"), "embedding").limit(
        n_entries
    )
    initial_vectors = pa.array(
        [row.embedding for row in initial_df.collect()], pa.list_(pa.float64())
    )
    codebooks = Codebooks(
        _to_subvectors(initial_vectors, n_parts, subvector_dim, scale), scale
    )
    trees_df = checkpoint(
        _build_cover_trees(valid_df, codebooks, tree_rows), "cover-trees"
    )
    for _ in range(n_rounds):
        codebooks = _update_centroids(trees_df, codebooks)
    return _assign_codes(trees_df, codebooks), codebooks


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace the ``embedding`` of each valid row with a ``code`` and a quantization ``error``.

    The code has one byte per subvector: the index of the nearest centroid, or the lowest index on a
    tie. The error is the sum of squared distances to those centroids, or null if it overflows a
    long. Other columns pass through, but existing ``code`` and ``error`` columns are overwritten.
    """
    valid_df, (n_parts, n_entries, subvector_dim) = (
        _usable(vectors_df),
        codebooks.entries.shape,
    )
    if (
        not n_entries
        or _infer_dimension(valid_df, codebooks.scale) > n_parts * subvector_dim
    ):
        raise ValueError("the codebooks are empty, or are for shorter vectors")
    return _assign_codes(_build_cover_trees(valid_df, codebooks, TREE_ROWS), codebooks)


def decode_vectors(codes_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct each row's ``embedding`` from its ``code``. A null code gives a null embedding."""
    n_parts, _, subvector_dim = codebooks.entries.shape

    @arrow_udf(ArrayType(DoubleType()))
    def decode(codes: pa.Array) -> pa.Array:
        packed = b"".join(codes.fill_null(bytes(n_parts)).to_pylist())
        indices = np.frombuffer(packed, np.uint8).reshape(-1, n_parts)
        components = (
            codebooks.entries[np.arange(n_parts), indices].ravel() / codebooks.scale
        )
        return to_list_array(
            components, n_parts * subvector_dim * np.arange(len(codes) + 1)
        )

    return codes_df.withColumn("embedding", when(isnotnull("code"), decode("code")))


def _usable(vectors_df: DataFrame) -> DataFrame:
    """Keep valid embeddings, nesting the other columns in a ``row`` struct to avoid name clashes."""
    row = struct("*").dropFields("embedding", "code", "error").alias("row")
    typed_df = vectors_df.select(row, col("embedding").cast("array<double>"))
    return typed_df.filter(forall("embedding", lambda value: F.abs(value) < math.inf))


def _infer_dimension(valid_df: DataFrame, scale: int) -> int:
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_dim, max_magnitude = valid_df.agg(
        F.max(size("embedding")), F.max(magnitude)
    ).first()
    if (max_magnitude or 0) * scale > MAX_COMPONENT:
        raise ValueError(
            f"a component of {max_magnitude} is too large for the scale {scale}"
        )
    return max_dim or 0


def _to_subvectors(
    vectors: pa.ListArray, n_parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Return zero-padded integer subvectors with shape ``(n_parts, n_vectors, subvector_dim)``."""
    matrix = np.zeros((len(vectors), n_parts * subvector_dim), np.int64)
    has_value = (
        np.arange(n_parts * subvector_dim) < vectors.value_lengths().to_numpy()[:, None]
    )
    matrix[has_value] = np.floor(vectors.flatten().to_numpy() * scale)
    return matrix.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)


def _build_cover_trees(
    valid_df: DataFrame, codebooks: Codebooks, tree_rows: int
) -> DataFrame:
    """Return one row per block of a partition's vectors: its ``rows`` and per-subspace ``trees``."""
    (n_parts, _, subvector_dim), scale = codebooks.entries.shape, codebooks.scale

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), tree_rows):
                block = batch.slice(start, tree_rows)
                subvectors = _to_subvectors(
                    block["embedding"], n_parts, subvector_dim, scale
                )
                trees = pa.array(
                    [[build_tree(points).to_bytes() for points in subvectors]]
                )
                rows = pa.ListArray.from_arrays([0, len(block)], block["row"])
                yield pa.record_batch({"rows": rows, "trees": trees})

    schema = StructType().add("rows", ArrayType(valid_df.schema["row"].dataType))
    return valid_df.mapInArrow(
        build_partition_trees, schema.add("trees", ArrayType(BinaryType()))
    )


def _deserialise_trees(serialised_trees: pa.ListScalar) -> Iterator[CoverTree]:
    return map(CoverTree.from_bytes, serialised_trees.as_py())


def _update_centroids(trees_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration. Only codebook-sized aggregates are collected to the driver."""
    centroids = codebooks.entries

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialised_trees in batch["trees"]:
                totals = np.ravel(
                    list(
                        map(
                            CoverTree.totals,
                            _deserialise_trees(serialised_trees),
                            centroids,
                        )
                    )
                )
                flat_indices = np.flatnonzero(totals)
                yield pa.record_batch(
                    {"cell": flat_indices, "total": totals[flat_indices]}
                )

    partial_sums_df = trees_df.select("trees").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    flat_indices, sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("total")).toArrow().columns
    )
    totals = np.zeros(np.add(centroids.shape, [0, 0, 1]), np.int64)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    counts = totals[..., -1:]
    means = totals[..., :-1] // np.maximum(counts, 1)
    return replace(codebooks, entries=np.where(counts > 0, means, centroids))


def _assign_codes(trees_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    centroids = codebooks.entries

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, serialised_trees in zip(batch["rows"], batch["trees"]):
                indices, sq_distances = zip(
                    *map(
                        CoverTree.nearest,
                        _deserialise_trees(serialised_trees),
                        centroids,
                    )
                )
                bounds = len(centroids) * np.arange(len(rows) + 1)
                code = to_binary_array(np.stack(indices, 1).astype(np.uint8), bounds)
                error = pa.array(
                    [n if n < 2**63 else None for n in sum(sq_distances)], pa.int64()
                )
                yield pa.record_batch(
                    {"row": rows.values, "code": code, "error": error}
                )

    schema = StructType().add("row", trees_df.schema["rows"].dataType.elementType)
    codes_df = trees_df.mapInArrow(
        encode, schema.add("code", "binary").add("error", "long")
    )
    return codes_df.select("row.*", "code", "error")
