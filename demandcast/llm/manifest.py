"""A Merkle manifest of a table: one root hash over all rows, and an inclusion proof for each row.

Rows are the leaves of one tree per group, and the roots of these trees (*subroots*) are the leaves
of a top-level tree, stored as ``crown``. A tree is stored in *tiers* of aligned *blocks*. A block
is one row that holds a few levels, each as a single string of hex digests. A parent is then the
hash of a fixed-width substring of the level below, and a node's siblings are the substrings on
either side of it. The root digests of one tier's blocks are the input nodes of the next tier.

Only digests are shuffled, and no task holds more than one block of a tree, whatever the group size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from demandcast.llm.corpus import checkpoint, eager_shuffle_cleanup
from demandcast.operators.ranking import add_group_row_number, add_global_row_number
from demandcast.sources.filesystem import FileSystem

DIGEST_CHARS = 64
SUMMARY_FILE = "manifest.json"

_ENTRY_SCHEMA = "doc_id long, tree string, position long, n_nodes long, digest string"
_SUBROOT_SCHEMA = "tree string, position long, digest string"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The ``fields`` hashed into each leaf, the ``group`` column, and the ``fan_out`` of a node.

    ``block_levels`` sets the size of a block, and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs two children or more, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    @property
    def levels(self) -> list[str]:
        return [f"level_{height}" for height in range(self.block_levels)]

    def n_tiers(self, n_leaves: int) -> int:
        return next(n for n in range(1, 65) if self.block_nodes**n >= n_leaves)

    def leaf(self) -> Column:
        """Hash a row's fields, each encoded as ``<number of bytes>:<text>``, or ``-`` if null."""
        texts = [col(f"`{name}`").cast("string") for name in self.fields]
        encoded = [
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        ]
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)

    def block(self) -> Column:
        return expr(f"position DIV {self.block_nodes}")


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in ``folder`` by ``write_manifest``. An empty one has ``root=None``."""

    spark: SparkSession
    folder: str
    shape: MerkleTreeConfig
    root: str | None
    n_trees: int
    largest_tree: int

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all rows, or only for ``doc_ids``.

        The columns are ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof has one
        step per level from the leaf to the root, with the ``left`` and ``right`` siblings. Pass it
        to ``compute_root_from_proof`` to check, without the manifest, that a row belongs to the
        table with this root.
        """
        entries = self._table("entries", _ENTRY_SCHEMA)
        if doc_ids is not None:
            entries = entries.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        return self._proven(
            entries.selectExpr("doc_id", "digest AS leaf", "tree", "position")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the table against the manifest, returning the ``proofs`` and results.

        ``folded_root`` is recomputed from the copy's row and the stored siblings, and ``verified``
        says whether it equals the root. ``status`` is ``intact``, ``altered``, ``missing`` from
        the copy, or ``unlisted`` in the manifest; the last two have no ``folded_root``. Rows with
        a duplicate or null id are matched in leaf hash order, so that lost or added duplicates
        are detected.
        """
        actual_leaves = docs.select(
            col("doc_id").cast("long"), self.shape.leaf().alias("digest")
        )
        combined = self._table("entries", _ENTRY_SCHEMA).unionByName(
            checkpoint(actual_leaves, "leaves"), allowMissingColumns=True
        )
        is_listed = col("is_listed")
        flagged = combined.withColumn("is_listed", isnotnull("position"))
        paired = (
            add_group_row_number(
                flagged, ["doc_id", "is_listed"], ["digest", "position"]
            )
            .groupBy("doc_id", "row_no")
            .agg(
                F.max(when(is_listed, col("digest"))).alias("leaf"),
                F.max(when(~is_listed, col("digest"))).alias("shown"),
                *(F.max(name).alias(name) for name in ("tree", "position")),
            )
        )
        status = expr(
            "CASE WHEN leaf IS NULL THEN 'unlisted' WHEN shown IS NULL THEN 'missing'"
            " WHEN verified THEN 'intact' ELSE 'altered' END"
        )
        return (
            self._proven(paired)
            .withColumn("folded_root", compute_root_from_proof("shown", "proof"))
            .withColumn("verified", expr("coalesce(folded_root = root, false)"))
            .withColumn("status", status)
            .drop("shown")
        )

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Attach proofs, built top-down so that full-length leaf proofs are never shuffled."""
        top_tiers = self._tiers("crown", self.n_trees)
        group_tiers = self._tiers("trees", self.largest_tree)
        empty_proof = array().cast("array<struct<left string, right string>>")
        root_proof = top_tiers[-1].select("tree", empty_proof.alias("proof"))
        subroots = self._table("subroots", _SUBROOT_SCHEMA).selectExpr(
            "'' AS tree", "position", "tree AS own_tree", "digest AS subroot"
        )
        subroot_proofs = _extend_proofs(root_proof, top_tiers, subroots, self.shape)
        subroot_proofs = subroot_proofs.selectExpr(
            "own_tree AS tree", "subroot", "proof"
        )
        leaf_proofs = _extend_proofs(
            subroot_proofs, group_tiers, leaves, self.shape
        ).drop("tree", "position")
        return leaf_proofs.withColumn("root", lit(self.root).cast("string"))

    def _tiers(self, name: str, n_leaves: int) -> list[DataFrame]:
        level_fields = ", ".join(f"{level} string" for level in self.shape.levels)
        schema = f"tree string, block long, n_nodes long, {level_fields}"
        return [
            self._table(f"{name}/{n}", schema)
            for n in range(self.shape.n_tiers(n_leaves))
        ]

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def write_manifest(
    docs: DataFrame, folder: str, config: MerkleTreeConfig = MerkleTreeConfig()
) -> Manifest:
    """Hash every row without truncation and write the Merkle trees to a new ``folder``.

    A tree's leaves are sorted by ``doc_id``, nulls first and ties broken by leaf hash; duplicate
    rows each get a leaf. Each run of ``fan_out`` nodes (the last may be shorter) is hashed into a
    parent until one node remains. Subroots, sorted by group with nulls first, are combined into
    the root in the same way. Null and empty fields hash differently, and other columns are ignored.
    The summary is written last as a commit marker: a folder without it is not a valid manifest.
    """
    spark = docs.sparkSession
    tree_key = concat(lit("="), col(f"`{config.group}`").cast("string"))
    leaves = docs.select(
        col("doc_id").cast("long"),
        coalesce(tree_key, lit("")).alias("tree"),
        config.leaf().alias("digest"),
        lit(1).alias("size"),
    )
    numbered = add_group_row_number(
        checkpoint(leaves, "leaves"), ["tree"], ["doc_id", "digest"], ["size"]
    )
    columns = (
        "doc_id",
        "tree",
        "row_no - 1 AS position",
        "group_size AS n_nodes",
        "digest",
    )
    entries = _write_and_reload(numbered.selectExpr(*columns), f"{folder}/entries")
    n_trees, max_leaves = entries.selectExpr(
        "count_if(position = 0)", "nvl(max(n_nodes), 0)"
    ).first()

    tree_roots = _build_tiers(
        entries, config.n_tiers(max_leaves), config, f"{folder}/trees"
    ).select("tree", "digest")
    numbered_roots = add_global_row_number(tree_roots, ["tree"]).selectExpr(
        "tree", "row_no - 1 AS position", "digest"
    )
    subroots = _write_and_reload(numbered_roots, f"{folder}/subroots")
    top_leaves = subroots.withColumns(
        {"tree": lit(""), "n_nodes": lit(n_trees).cast("long")}
    )
    root_rows = _build_tiers(
        top_leaves, config.n_tiers(n_trees), config, f"{folder}/crown"
    ).collect()

    root = root_rows[0].digest if root_rows else None
    summary = {
        "shape": asdict(config),
        "root": root,
        "n_trees": n_trees,
        "largest_tree": max_leaves,
    }
    FileSystem(spark, folder).create_text(
        f"{folder}/{SUMMARY_FILE}", json.dumps(summary)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    summary = json.loads(
        FileSystem(spark, folder).read_text(f"{folder}/{SUMMARY_FILE}")
    )
    return Manifest(spark, folder, MerkleTreeConfig(**summary.pop("shape")), **summary)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash a proof's siblings, ordered from leaf to root and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_tiers(
    nodes: DataFrame, n_tiers: int, config: MerkleTreeConfig, folder: str
) -> DataFrame:
    """Build and write the tiers above ``nodes``, and return the root node of each tree.

    Each node has a ``tree``, a ``position`` among that tree's ``n_nodes``, and a ``digest``.
    """
    sorted_nodes = array_sort(collect_list(struct("position", "digest")))
    for tier in range(n_tiers):
        blocks = nodes.groupBy("tree", config.block().alias("block"), "n_nodes").agg(
            array_join(sorted_nodes["digest"], "").alias(config.levels[0])
        )
        for height, (level, parent_level) in enumerate(
            zip(config.levels, [*config.levels[1:], "digest"])
        ):
            hashed = when(
                _has_parents(height, config), _hash_parent_level(col(level), config)
            )
            blocks = blocks.withColumn(parent_level, coalesce(hashed, level))
        n_blocks = f"(n_nodes - 1) DIV {config.block_nodes} + 1"
        nodes = _write_and_reload(blocks, f"{folder}/{tier}").selectExpr(
            "tree", "block AS position", f"{n_blocks} AS n_nodes", "digest"
        )
    return nodes


def _has_parents(height: int, config: MerkleTreeConfig) -> Column:
    """Return whether the whole tree has more than one node at this level of a block."""
    return col("n_nodes") > config.fan_out**height


def _hash_parent_level(level: Column, config: MerkleTreeConfig) -> Column:
    width = lit(config.fan_out * DIGEST_CHARS)
    starts = sequence(lit(1), octet_length(level), width)
    return array_join(
        transform(starts, lambda start: sha2(substr(level, start, width), 256)), ""
    )


def _extend_proofs(
    roots: DataFrame,
    tiers: list[DataFrame],
    leaves: DataFrame,
    config: MerkleTreeConfig,
) -> DataFrame:
    """Add each tree root's columns to its ``leaves``, prepending each leaf's steps to the proof."""
    parent_proofs = roots.withColumn("block", lit(0).cast("long"))
    passthrough_cols = [name for name in roots.columns if name not in ("tree", "proof")]
    tier_inputs = [
        leaves,
        *(tier.selectExpr("tree", "block AS position") for tier in tiers[:-1]),
    ]
    proof = concat(_proof_steps(config), "proof").alias("proof")
    # Cast to binary: on a string, Spark scans from the start to locate each substring.
    binary_levels = {level: col(level).cast("binary") for level in config.levels}
    for tier, nodes in zip(reversed(tiers), reversed(tier_inputs)):
        blocks = tier.join(parent_proofs.hint("merge"), ["tree", "block"]).withColumns(
            binary_levels
        )
        keyed_nodes = nodes.withColumn("block", config.block())
        joined = keyed_nodes.join(blocks.hint("merge"), ["tree", "block"], "left")
        node_proofs = joined.select(*nodes.columns, *passthrough_cols, proof)
        parent_proofs = node_proofs.withColumnRenamed("position", "block")
    return node_proofs


def _proof_steps(config: MerkleTreeConfig) -> Column:
    """Return a node's siblings at each level of its block that has parents."""
    steps = []
    for height, level in enumerate(config.levels):
        index = f"int(position % {config.block_nodes} DIV {config.fan_out**height})"
        n_left = f"{index} % {config.fan_out}"
        sibling_ranges = {
            "left": (f"{index} - {n_left}", n_left),
            "right": (f"{index} + 1", f"{config.fan_out - 1} - {n_left}"),
        }
        sibling_exprs = [
            f"string(substr({level}, ({start}) * {DIGEST_CHARS} + 1, ({n}) * {DIGEST_CHARS}))"
            f" AS `{side}`"
            for side, (start, n) in sibling_ranges.items()
        ]
        steps.append(
            when(_has_parents(height, config), struct(*map(expr, sibling_exprs)))
        )
    return array_compact(array(*steps))
