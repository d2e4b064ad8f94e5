"""Bin-pack document pieces into sequences, without splitting, using a genetic algorithm.

A piece that fills the window gets its own sequence. The rest are sorted by length and distributed
round-robin into *shards* of bounded size, so each shard is representative of the whole input. Each
shard's packings evolve on several *islands*, one Spark group each, to minimize the sequence count.
After every epoch, each island's best packings migrate to the next island in a ring. The best
packing across all islands is used at the end.

Random numbers are seeded per shard, island and epoch, so task retries are deterministic.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from demandcast.llm.bin_evolution import GeneticPacker
from demandcast.llm.corpus import checkpoint
from demandcast.llm.words import lengths_to_bounds
from demandcast.operators.ranking import add_global_row_number

_ISLAND_SCHEMA = "shard long, island long, lengths array<long>, packings array<binary>"
_BIN_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class EvolutionConfig:
    """Each island keeps ``population`` packings and generates ``n_children`` offspring per epoch."""

    shard_pieces: int = 8_192
    n_islands: int = 4
    population: int = 6
    n_epochs: int = 3
    n_children: int = 80
    n_migrants: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("all settings of an evolution must be positive")


def pack_by_evolution(
    pieces: DataFrame, window: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns are passed through,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten. No shard uses more
    sequences than best-fit decreasing would. Pieces of equal length are distributed in id order,
    null ids and duplicate rows are all packed, and empty input gives an empty result. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``window``.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    keyed_pieces = checkpoint(
        row_structs.withColumn("key", monotonically_increasing_id()), "pieces"
    )
    sizes = keyed_pieces.select("key", "row.doc_id", "row.start", "row.length")
    length = col("length")
    count_aggs = (
        count("*"),
        count_if(length == window),
        count_if(length.between(1, window - 1)),
    )
    n_pieces, n_full, n_short = sizes.agg(*count_aggs).first()
    if n_pieces > n_full + n_short:
        raise ValueError(
            f"{n_pieces - n_full - n_short} pieces have no length from 1 to {window}"
        )

    # Short pieces are ranked from 0; full-window pieces get negative ranks.
    ranked = add_global_row_number(
        sizes, [length.desc(), "doc_id", "start", "key"]
    ).select("key", length.cast("long"), (col("row_no") - 1 - n_full).alias("rank"))
    n_shards = max(-(-n_short // config.shard_pieces), 1)
    placements = _places(ranked.filter("rank >= 0"), n_shards, window, config)
    assignments = ranked.join(placements, "rank", "left").select(
        "key",
        (coalesce("bin", "rank") + n_full).alias("sequence_id"),
        zeroifnull("offset").alias("offset"),
    )
    return keyed_pieces.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def _places(
    short_pieces: DataFrame, n_shards: int, window: int, config: EvolutionConfig
) -> DataFrame:
    """Compute the ``bin`` and ``offset`` for each ``rank``."""

    def select_best_packing(group: pa.Table) -> pa.Table:
        shard, (packer, packings) = group["shard"][0].as_py(), _unpacked(
            group, window, seed=[0]
        )
        best = min(packings, key=packer.cost)
        order = best.argsort(kind="stable")
        global_offsets = lengths_to_bounds(packer.lengths[order])[:-1]
        offsets = global_offsets - lengths_to_bounds(packer.loads(best))[best[order]]
        columns = [order * n_shards + shard, best[order] * n_shards + shard, offsets]
        return pa.table(columns, ["rank", "bin", "offset"])

    islands = (
        short_pieces.groupBy((col("rank") % n_shards).alias("shard"))
        .agg(sort_array(collect_list("length"), asc=False).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.n_islands - 1))))
        .withColumn("packings", array().cast("array<binary>"))
    )
    # Islands are small but CPU-heavy, so prevent Spark from coalescing their partitions by size.
    max_partitions = int(
        short_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(n_shards * config.n_islands, max_partitions)
    for epoch in range(config.n_epochs):
        repartitioned = islands.repartition(n_partitions, "shard", "island")
        islands = run_epoch(repartitioned, epoch, window, config)
    placements = islands.groupBy("shard").applyInArrow(
        select_best_packing, "rank long, bin long, offset long"
    )
    # Force a sort-merge join: Spark would size this from the few island rows and broadcast it.
    return placements.hint("merge")


def run_epoch(
    islands: DataFrame, epoch: int, window: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island's local and migrant packings, and send its best to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island = group["island"][0].as_py()
        packer, packings = _unpacked(group, window, [config.seed, shard, island, epoch])
        parents = packings or packer.founders(config.population)
        survivors = packer.evolve(parents, config.population, config.n_children)
        serialized = [packing.astype(_BIN_DTYPE).tobytes() for packing in survivors]
        return pa.table(
            {
                "shard": [shard, shard],
                "island": [island, (island + 1) % config.n_islands],
                "lengths": [packer.lengths] * 2,
                "packings": [serialized, serialized[: config.n_migrants]],
            }
        )

    return islands.groupBy("shard", "island").applyInArrow(
        evolve_island, _ISLAND_SCHEMA
    )


def _unpacked(
    group: pa.Table, window: int, seed: list[int]
) -> tuple[GeneticPacker, list[np.ndarray]]:
    """Return a packer and the deserialized packings, sorted as row order is nondeterministic."""
    packer = GeneticPacker(
        group["lengths"][0].values.to_numpy(), window, np.random.default_rng(seed)
    )
    serialized = sorted(
        packing
        for row_packings in group["packings"].to_pylist()
        for packing in row_packings
    )
    return packer, [
        np.frombuffer(packing, _BIN_DTYPE).astype(np.int64) for packing in serialized
    ]
