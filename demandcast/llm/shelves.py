"""Store a corpus as word hashes in bounded-size shards and find each seed's first occurrence.

The words are shuffled once and then cached in place. Each step of a job processes every shard,
cogrouped with the rows routed to it by the ``shelf`` column, which holds the shard number.

Seeds are aggregated in two stages. Each shard merges its own occurrences of a seed into one record,
then a hash bucket merges the records from all shards. This avoids skew: a line that appears in
every document is counted locally, and its bucket receives one record per shard. Records are
shuffled as compressed columns, since one row per word would be many times the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.functions.keys import hash_bucket
from demandcast.llm.corpus import to_binary_array, map_texts
from demandcast.llm.words import (
    WordHashes,
    lengths_to_bounds,
    repeats,
    split_whitespace_words,
    unpack_hashes,
)
from demandcast.session import cached

SHARD_BYTES = 4 * 1024**2
# With fewer buckets, a shard sends more records to each one, which improves compression.
SHARDS_PER_BUCKET = 5
# Shuffles below this size run in a single pass, however small the corpus is.
SINGLE_PASS_BYTES = 256 * 1024**2

# Aggregate over a seed's occurrences: the first occurrence, the total count and the open count.
_RECORD_DTYPE = np.dtype(
    [
        ("seed", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<i4"),
        ("is_open", "u1"),
        ("count", "<u4"),
        ("n_open", "u1"),
    ]
)
RECORD_BYTES = _RECORD_DTYPE.itemsize
_SHUFFLE_SCHEMA = pa.schema(
    {"shelf": pa.int64(), "bucket": pa.int64(), "records": pa.binary()}
)


class Seeds(NamedTuple):
    """Seed hashes at the word offsets ``index`` of a shard.

    ``is_open`` marks the seeds that need a lookup for an earlier occurrence.
    """

    index: np.ndarray
    hashes: np.ndarray
    is_open: np.ndarray | bool = True


@dataclass(frozen=True)
class DocumentShard(WordHashes):
    """Word hashes for the documents in one shard, sorted by document id."""

    doc_ids: np.ndarray
    number: int
    n_shelves: int

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document id and the position within that document of each word."""
        rows = self.rows[word_indices]
        return self.doc_ids[rows], word_indices - self.bounds[rows]

    def extent(self, doc_ids: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word offsets of the given documents within the shard."""
        rows = np.searchsorted(self.doc_ids, doc_ids)
        return self.bounds[rows], self.bounds[rows + 1]

    def excerpt(self, doc_id: int, first: int, end: int) -> bytes:
        return self.hashes[slice(*self.extent(doc_id))][first:end].tobytes()

    def holders(
        self, hashes: np.ndarray, lookup_results: pa.Table, column: str = "records"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in the ``first_holders`` output, and their records.

        Each record has the ``doc_id`` and ``place`` of the first occurrence and the ``count``.
        Only the fields that were requested are populated.
        """
        records, buckets = _unpack_records(
            *lookup_results.select([column, "bucket"]).drop_null().columns
        )
        keys = _assign_buckets(hashes, self.n_shelves) << 32 | hashes.astype(np.uint32)
        matches = pc.index_in(keys, pa.array(buckets << 32 | records["seed"]))
        return np.flatnonzero(matches.is_valid()), records.take(matches.drop_null())


ShardFunction = Callable[[DocumentShard, pa.Table], pa.Table]


@dataclass(frozen=True)
class ShardedCorpus:
    texts: DataFrame
    n_shelves: int
    n_bytes: int

    def passes_for(self, shuffle_bytes: int) -> int:
        """Return how many passes keep each shuffle within the size of the sharded corpus."""
        return 1 + shuffle_bytes // max(self.n_bytes, SINGLE_PASS_BYTES)

    def addressed(self, rows: DataFrame, doc_id: str = "doc_id") -> DataFrame:
        """Add a ``shelf`` column with the shard number of the document each row references."""
        return rows.withColumn("shelf", hash_bucket([doc_id], self.n_shelves))

    def visit(
        self, shard_fn: ShardFunction, routed_df: DataFrame | None, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard, cogrouped with ``routed_df`` on ``shelf`` if given."""
        n_shards = self.n_shelves
        shards = self.texts.groupBy("shelf")

        def process_shard(texts: pa.Table, routed_rows: pa.Table | None) -> pa.Table:
            texts = texts.sort_by("doc_id")
            words = unpack_hashes(texts["words"])
            shard_id = texts["shelf"][0].as_py()
            shard = DocumentShard(
                words.hashes,
                words.bounds,
                texts["doc_id"].to_numpy(),
                shard_id,
                n_shards,
            )
            return shard_fn(shard, routed_rows)

        if routed_df is None:
            return shards.applyInArrow(
                lambda texts: process_shard(texts, None), from_arrow_schema(schema)
            )
        return shards.cogroup(routed_df.groupBy("shelf")).applyInArrow(
            process_shard, from_arrow_schema(schema)
        )

    def first_holders(
        self,
        extract_seeds: Callable[[DocumentShard, pa.Table], Iterable[Seeds]],
        routed_df: DataFrame | None = None,
        asked: Sequence[str] = ("doc_id", "place", "count"),
    ) -> DataFrame:
        """Look up the first occurrence of each seed that has a later open occurrence.

        Read the results with ``DocumentShard.holders``. Fields not listed in ``asked`` are zeroed,
        so they compress to almost nothing.
        """

        def aggregate_shard(shelf: DocumentShard, routed_rows: pa.Table) -> pa.Table:
            tables = (
                build_seed_records(shelf, seeds)
                for seeds in extract_seeds(shelf, routed_rows)
            )
            return pa.concat_tables([_SHUFFLE_SCHEMA.empty_table(), *tables])

        by_bucket = self.visit(aggregate_shard, routed_df, _SHUFFLE_SCHEMA).groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(
            lambda rows: _resolve_seed_lookups(rows, asked),
            from_arrow_schema(_SHUFFLE_SCHEMA),
        )


@contextmanager
def shelved(
    texts: DataFrame, shelf_bytes: int = SHARD_BYTES
) -> Iterator[ShardedCorpus]:
    """Shard and cache ``texts`` for the duration of the block. Document ids must be unique."""

    def hash_words(batch: pa.RecordBatch) -> dict:
        words = split_whitespace_words(batch["text"])
        return {"words": to_binary_array(words.hashes.astype(np.uint32), words.bounds)}

    n_shards = (
        1 + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // shelf_bytes
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words_df = map_texts(texts, hash_words, words=pa.binary())
    sharded_df = words_df.withColumn("shelf", hash_bucket(["doc_id"], n_shards))
    with cached(
        sharded_df.repartition(n_partitions, "shelf").sortWithinPartitions("shelf")
    ) as cached_df:
        # Spark only knows the partitioning of a cached DataFrame once it has been materialised.
        n_bytes = cached_df.agg(F.sum(octet_length("words"))).first()[0] or 0
        yield ShardedCorpus(cached_df, n_shards, n_bytes)


def build_seed_records(shelf: DocumentShard, seeds: Seeds) -> pa.Table:
    """Build one record per distinct seed in a shard, partitioned by bucket."""
    records = np.empty(len(seeds.index), _RECORD_DTYPE)
    records["doc_id"], records["place"] = shelf.locate(seeds.index)
    records["seed"], records["count"] = seeds.hashes, 1
    records["is_open"] = records["n_open"] = seeds.is_open
    order, group_starts = repeats(seeds.hashes)
    records.put(order[group_starts], _merge_records(records.take(order), group_starts))
    unique_indices = np.delete(np.arange(len(records)), np.delete(order, group_starts))
    buckets, packed = _pack_records_by_target(
        records,
        unique_indices,
        _assign_buckets(seeds.hashes[unique_indices], shelf.n_shelves),
    )
    return pa.table(
        [np.full(len(buckets), shelf.number), buckets, packed], _SHUFFLE_SCHEMA
    )


def _resolve_seed_lookups(bucket_rows: pa.Table, asked: Sequence[str]) -> pa.Table:
    records, shard_ids = _unpack_records(bucket_rows["records"], bucket_rows["shelf"])
    order, group_starts = repeats(records["seed"].astype(np.uint64) << 32)
    merged = _merge_records(records.take(order), group_starts)
    records.put(order, merged.repeat(np.diff(group_starts, append=len(order))))
    result_indices = np.flatnonzero(records["n_open"] > records["is_open"])
    for name in set(_RECORD_DTYPE.names) - {"seed", *asked}:
        records[name][result_indices] = 0
    shard_ids, packed = _pack_records_by_target(
        records, result_indices, shard_ids[result_indices]
    )
    return pa.table(
        [shard_ids, pa.repeat(bucket_rows["bucket"][0], len(shard_ids)), packed],
        _SHUFFLE_SCHEMA,
    )


def _merge_records(records: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Merge each contiguous group into one record. Sums saturate at their dtype's maximum."""
    group_ids = group_starts.repeat(np.diff(group_starts, append=len(records)))
    merged = records.take(
        np.lexsort([records["place"], records["doc_id"], group_ids])[group_starts]
    )
    for name in ("count", "n_open"):
        total = np.add.reduceat(records[name], group_starts, dtype=np.int64)
        merged[name] = np.minimum(total, np.iinfo(_RECORD_DTYPE[name]).max)
    return merged


def _assign_buckets(hashes: np.ndarray, n_shelves: int) -> np.ndarray:
    n_buckets = np.uint64(-(-n_shelves // SHARDS_PER_BUCKET))
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _pack_records_by_target(
    records: np.ndarray, indices: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the distinct targets and each target's records, byte-transposed and compressed."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    targets, data = targets[order], records.take(indices[order]).view(np.uint8)
    data, compressor = data.reshape(
        -1, _RECORD_DTYPE.itemsize
    ), zstandard.ZstdCompressor(1)
    group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    spans = pairwise([*group_starts, len(targets)])
    return targets[group_starts], [
        compressor.compress(data[start:end].T.copy()) for start, end in spans
    ]


def _unpack_records(
    payloads: pa.Array, source_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the payloads and return all records with the source id of each."""
    frames = payloads.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    sizes = (
        np.array(list(map(zstandard.frame_content_size, frames)), np.int64)
        // _RECORD_DTYPE.itemsize
    )
    data = np.empty((sum(sizes), _RECORD_DTYPE.itemsize), np.uint8)
    for frame, (start, end) in zip(frames, pairwise(lengths_to_bounds(sizes))):
        data[start:end] = (
            np.frombuffer(decompress(frame), np.uint8).reshape(-1, end - start).T
        )
    return data.ravel().view(_RECORD_DTYPE), source_ids.to_numpy().repeat(sizes)
