"""Find a passage's source among all earlier occurrences of a seed, not only the first.

Anchors are grouped by block (see ``anchors``). An anchor's *context* is its words at the block's
position plus the flanking words. Each *open* context, one that still needs a source, is compared
with all earlier contexts in its group.

Large groups are partitioned into tiles of bounded cost. Within a tile, candidate pairs come from
each context's rarest bigrams, so contexts that share only a frequent line are never compared.
Tile volume grows faster than the corpus, so tiles are built and searched in bounded passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.functions.keys import hash_bucket
from demandcast.llm.anchors import BLOCK_WORDS, ANCHOR_POSITION_COLUMNS, find_anchors
from demandcast.llm.corpus import to_binary_array, checkpoint, union_sequentially
from demandcast.llm.edit_bounds import NO_SOURCE_WORD, NO_WORD, EditBounds
from demandcast.llm.shelves import DocumentShard, ShardedCorpus
from demandcast.llm.words import lengths_to_bounds, mix64, concat_ranges, repeats
from demandcast.session import interim_folder

# Groups are split into partitions of about this weight, and a tile covers one or two partitions.
# A context's weight grows with its number of shared seeds, since it needs more alignments.
PART_WEIGHT = 80_000
LIGHTEST, HEAVIEST = 7, 40

# Batch sizes that limit the size of intermediate arrays within a task.
CONTEXT_BATCH_SIZE = 2_048
POSTING_BATCH_SIZE = 500_000
ALIGNMENT_BATCH_SIZE = 1_024

_CONTEXT_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*ANCHOR_POSITION_COLUMNS, "part", "n_partners"), pa.int64()),
        "context": pa.binary(),
    }
)
_MATCH_COLUMNS = ("source_doc_id", "place", "source_place")
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "anchor", "open_first", *_MATCH_COLUMNS), pa.int64())
)


def find_missed_sources(
    corpus: ShardedCorpus, passages: DataFrame, bounds: EditBounds
) -> DataFrame:
    """Match seeds outside ``passages`` to an earlier occurrence that extends into a passage.

    Returns the columns ``doc_id``, ``source_doc_id``, ``place`` and ``source_place``.
    """

    def search_pass(tiles: DataFrame) -> DataFrame:
        buckets = tiles.groupBy("bucket")
        schema = from_arrow_schema(_MATCH_SCHEMA)
        return _get_earliest_matches(
            buckets.applyInArrow(lambda rows: _search_tiles(rows, bounds), schema)
        )

    with interim_folder(passages.sparkSession) as scratch_dir:
        partitions, n_buckets = assign_context_partitions(
            find_anchors(corpus, passages, bounds, scratch_dir), scratch_dir
        )
        passes = tile_passes(
            corpus, checkpoint(partitions, "parts", scratch_dir), n_buckets, bounds
        )
        matches = union_sequentially(map(search_pass, passes), "matches")
    return _get_earliest_matches(matches).select("doc_id", *_MATCH_COLUMNS)


def tile_passes(
    corpus: ShardedCorpus, partitions: DataFrame, n_buckets: int, bounds: EditBounds
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, with a row per context and ``tile``. Buckets are never split."""

    def tile_id(partner: Column | str) -> Column:
        return xxhash64("block", least("part", partner), greatest("part", partner))

    def bucket_id(partner: Column | str) -> Column:
        return pmod(tile_id(partner), lit(n_buckets))

    def partners_in_pass(pass_index: int) -> Column:
        partners = expr("sequence(0, n_partners - 1)")
        return F.filter(
            partners, lambda partner: bucket_id(partner) % n_passes == pass_index
        )

    row_bytes = 2 * (BLOCK_WORDS + 2 * bounds.flank) + 8 * len(_CONTEXT_SCHEMA)
    n_passes = corpus.passes_for(
        row_bytes * (partitions.agg(F.sum("n_partners")).first()[0] or 0)
    )
    n_passes = min(n_passes, n_buckets)
    for pass_index in range(n_passes):
        # Always extract multi-partition groups in full, as deduplication spans their partitions.
        pass_anchors = partitions.filter(
            (col("n_parts") > 1) | (bucket_id("part") % n_passes == pass_index)
        )
        yield (
            corpus.visit(
                partial(_extract_contexts, bounds=bounds),
                corpus.addressed(pass_anchors),
                _CONTEXT_SCHEMA,
            )
            .withColumn("partner", explode(partners_in_pass(pass_index)))
            .withColumns({"tile": tile_id("partner"), "bucket": bucket_id("partner")})
            .drop("block", "n_partners", "first", "end")
        )


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    """Return the match with the earliest source for each open context."""
    context_key = "doc_id", "anchor", "open_first"
    earliest = matches.groupBy(*context_key).agg(
        F.min(struct(*_MATCH_COLUMNS)).alias("first")
    )
    return earliest.select(*context_key, "first.*")


def assign_context_partitions(
    anchors: DataFrame, within: str | None = None
) -> tuple[DataFrame, int]:
    """Assign each context a partition (``part``) and return the result with the bucket count.

    Each partition is compared with the first ``n_partners`` partitions of its group. In a large
    group, open contexts fill the first partitions, and only those are compared with all others.
    """
    is_open = col("open_end") > 0
    position = struct("doc_id", "anchor")
    raw_weight_sql = f"n_seeds * n_seeds DIV {HEAVIEST}"
    context_weight = expr(f"least(greatest({raw_weight_sql}, {LIGHTEST}), {HEAVIEST})")
    weight = F.sum(context_weight)
    open_weight = F.sum(when(is_open, context_weight))
    n_open_parts = ceil(open_weight / PART_WEIGHT)
    n_parts = n_open_parts + ceil((weight - open_weight) / PART_WEIGHT)
    groups = anchors.groupBy("block").agg(
        (F.max(when(is_open, position)) > F.min(position)).alias("has_pairs"),
        F.max(when(is_open, col("doc_id"))).alias("last_open"),
        bit_or(when(is_open, col("grounds"))).alias("sought"),
        (weight * n_open_parts + open_weight * (n_parts - n_open_parts)).alias("dealt"),
        n_open_parts.alias("n_open_parts"),
        when(weight > PART_WEIGHT, n_parts).otherwise(1).alias("n_parts"),
    )
    groups = checkpoint(groups.filter("has_pairs"), "groups", within)

    n_open_parts = col("n_open_parts")
    n_parts = col("n_parts")
    anchor_key = ["doc_id", "anchor"]
    partition_id = (
        when(n_parts == 1, 0)
        .when(is_open, hash_bucket(anchor_key, n_open_parts))
        .otherwise(n_open_parts + hash_bucket(anchor_key, n_parts - n_open_parts))
    )
    n_partners = when(is_open, n_parts).otherwise(n_open_parts).alias("n_partners")
    candidates = anchors.join(groups, "block").filter(
        "doc_id <= last_open AND (grounds & sought) != 0"
    )
    partitions = candidates.select(
        *ANCHOR_POSITION_COLUMNS, partition_id.alias("part"), n_partners, n_parts
    )
    return partitions, 1 + (groups.agg(F.sum("dealt")).first()[0] or 0) // PART_WEIGHT


def _extract_contexts(
    shelf: DocumentShard, anchors: pa.Table, bounds: EditBounds
) -> pa.Table:
    """Add each anchor's context as 16-bit word hashes, masking unused words to shrink the shuffle.

    Closed contexts that duplicate an earlier one are dropped.
    """
    anchors = anchors.sort_by([(name, "ascending") for name in ANCHOR_POSITION_COLUMNS])
    width = BLOCK_WORDS + 2 * bounds.flank
    seen = {}
    tables = [_CONTEXT_SCHEMA.empty_table()]
    words = np.maximum(shelf.hashes.astype(np.uint16), NO_SOURCE_WORD + 1)
    windows = sliding_window_view(np.pad(words, width), width)
    for offset in range(0, len(anchors), CONTEXT_BATCH_SIZE):
        batch = anchors.slice(offset, CONTEXT_BATCH_SIZE).select(
            _CONTEXT_SCHEMA.names[:-1]
        )
        doc_ranges = np.stack(shelf.extent(batch["doc_id"].to_numpy()))
        starts = doc_ranges[0] + batch["anchor"].to_numpy() - bounds.flank
        valid_ranges = (doc_ranges - starts).clip(
            batch["first"].to_numpy(), batch["end"].to_numpy()
        )
        contexts = _mask_outside_range(
            windows[starts + width], *valid_ranges, NO_SOURCE_WORD
        )
        dedup_keys = zip(
            batch["block"].to_pylist(), map(xxhash.xxh3_64_intdigest, contexts)
        )
        is_new = [
            seen.setdefault(key, row) == row
            for row, key in enumerate(dedup_keys, offset)
        ]
        packed = to_binary_array(contexts, width * np.arange(len(batch) + 1))
        is_open = batch["open_end"].to_numpy() > 0
        tables.append(
            pa.table([*batch.columns, packed], _CONTEXT_SCHEMA).filter(is_new | is_open)
        )
    return pa.concat_tables(tables)


def _mask_outside_range(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, blank: int
) -> np.ndarray:
    positions = np.arange(words.shape[1])
    return np.where(
        (starts[:, None] <= positions) & (positions < ends[:, None]),
        words,
        np.uint16(blank),
    )


def _search_tiles(tiles: pa.Table, bounds: EditBounds) -> pa.Table:
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("tile", *_MATCH_SCHEMA.names[:3])]
    )
    starts = np.unique(tiles["tile"].to_numpy(), return_index=True)[1]
    starts = starts[np.unique(starts // CONTEXT_BATCH_SIZE, return_index=True)[1]]
    matches = [np.empty((len(_MATCH_SCHEMA), 0), np.int64)]
    for start, end in pairwise([*starts.tolist(), len(tiles)]):
        matches += _Tiles(tiles[start:end], bounds).matches()
    return pa.table(list(np.concatenate(matches, axis=1)), _MATCH_SCHEMA)


class _Tiles:
    """The contexts of a batch of complete tiles, sorted earliest first within each tile."""

    def __init__(self, rows: pa.Table, bounds: EditBounds) -> None:
        metadata = rows.drop_columns("context")
        self._rows = {name: metadata[name].to_numpy() for name in metadata.column_names}
        self._bounds = bounds
        words = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint16)
        self._words = words.reshape(len(rows), -1)

    def matches(self) -> Iterator[np.ndarray]:
        """Yield matches, trying sources earliest first in growing batches so common passages exit early."""
        open_ranges = self._rows["open_first"], self._rows["open_end"]
        index = _BigramIndex(
            self._words, self._rows["tile"], *open_ranges, self._bounds
        )
        probes, n_tried = index.probes, 0
        is_matched = np.zeros(len(self._words), bool)
        doc_ids = self._rows["doc_id"]
        anchors = self._rows["anchor"]
        while len(probes):
            posting_range = range(n_tried, n_tried := 4 * n_tried + 1)
            for candidates in index.holders(probes, posting_range):
                rows, source_rows, seeds = self._confirmed(*candidates)
                is_matched[rows] = True
                context_key = doc_ids[rows], anchors[rows], open_ranges[0][rows]
                yield np.stack(
                    [
                        *context_key,
                        doc_ids[source_rows],
                        anchors[rows] + seeds,
                        anchors[source_rows] + seeds,
                    ]
                )
            probes = probes[
                (index.n_earlier[probes] > n_tried) & ~is_matched[index.rows[probes]]
            ]

    def _confirmed(self, rows: np.ndarray, source_rows: np.ndarray) -> np.ndarray:
        """Verify candidate pairs; return each matched row, its first source and the seed offset."""
        doc_ids = self._rows["doc_id"]
        lags = self._rows["anchor"][rows] - self._rows["anchor"][source_rows]
        is_eligible = (doc_ids[source_rows] < doc_ids[rows]) | (
            lags >= self._bounds.min_words
        )
        is_eligible &= self._rows["part"][source_rows] == self._rows["partner"][rows]
        pairs = np.stack([rows, source_rows])[:, is_eligible]
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, pairs.shape[1], ALIGNMENT_BATCH_SIZE):
            matches.append(
                self._passage_seeds(*pairs[:, start : start + ALIGNMENT_BATCH_SIZE])
            )
        matches = np.concatenate(matches, axis=1)
        return matches[:, np.unique(matches[0], return_index=True)[1]]

    def _passage_seeds(self, rows: np.ndarray, source_rows: np.ndarray) -> np.ndarray:
        bounds = self._bounds
        source_words = self._words[source_rows]
        open_ranges = self._rows["open_first"][rows], self._rows["open_end"][rows]
        query_words = _mask_outside_range(self._words[rows], *open_ranges, NO_WORD)
        is_equal = (query_words == source_words)[:, bounds.flank :]
        is_seed = np.all(
            [is_equal[:, i : i + BLOCK_WORDS] for i in range(bounds.seed_words)], axis=0
        )
        pairs, seeds = np.nonzero(is_seed & np.diff(is_seed, prepend=False))
        if len(pairs):
            radius, windows = bounds.flank + bounds.drift, []
            for words, blank in (
                (query_words, NO_WORD),
                (source_words, NO_SOURCE_WORD),
            ):
                padded = np.pad(
                    words, [(0, 0), (bounds.drift,) * 2], constant_values=blank
                )
                windows.append(
                    sliding_window_view(padded, 2 * radius, axis=1)[pairs, seeds]
                )
            is_passage = bounds.make_passages(*windows)
            pairs = pairs[is_passage]
            seeds = seeds[is_passage]
        return np.stack([rows[pairs], source_rows[pairs], seeds])


class _BigramIndex:
    """Inverted index with one posting per context and bigram, for bigrams repeated within a tile.

    A bigram's postings are contiguous, and ``n_earlier`` counts those that precede each one.
    ``probes`` are postings of open contexts, sorted by row; any source must share at least one.
    """

    def __init__(
        self,
        words: np.ndarray,
        tiles: np.ndarray,
        open_starts: np.ndarray,
        open_ends: np.ndarray,
        bounds: EditBounds,
    ) -> None:
        width = words.shape[1] - 1
        is_word = words > NO_SOURCE_WORD
        flat_indices = np.flatnonzero(is_word[:, :-1] & is_word[:, 1:]).astype(np.int32)
        bigrams = words[:, :-1].astype(np.uint32) << 16 | words[:, 1:]
        order, group_starts = repeats(
            mix64((bigrams + tiles.view(np.uint64)[:, None]).ravel()[flat_indices])
        )
        rows, offsets = np.divmod(flat_indices[order], width)
        is_new_posting = np.diff(rows, prepend=-1) != 0
        is_new_posting[group_starts] = True
        posting_starts = np.flatnonzero(is_new_posting)
        posting_ids = np.cumsum(is_new_posting) - 1
        n_earlier = posting_ids - posting_ids[group_starts].repeat(
            np.diff(group_starts, append=len(order))
        )

        is_open = (open_starts[rows] <= offsets) & (offsets + 1 < open_ends[rows])
        shared = np.flatnonzero(is_open & (n_earlier > 0))
        shared = shared[order[shared].argsort()]
        # Space the rows apart so that one row's bigrams don't count towards a passage in the next.
        positions = rows[shared].astype(np.int64) * 4 * width + offsets[shared]
        is_probe = bounds.telling(positions, n_earlier[shared], 2, bounds.min_words - 2)
        probes = np.unique(posting_ids[shared[is_probe]])

        self.rows = rows[posting_starts].astype(np.int64)
        self.n_earlier = n_earlier[posting_starts]
        self.probes = probes[self.rows[probes].argsort()]
        self._lowest = offsets[posting_starts]
        self._highest = np.maximum.reduceat(offsets, posting_starts)
        self._drift = bounds.drift

    def holders(
        self, probes: np.ndarray, posting_range: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each probe's row with the rows in ``posting_range`` that have its bigram nearby."""
        sizes = (
            np.minimum(self.n_earlier[probes], posting_range.stop) - posting_range.start
        )
        batch_starts = np.unique(
            lengths_to_bounds(sizes)[:-1] // POSTING_BATCH_SIZE, return_index=True
        )[1]
        for batch, n_postings in zip(
            np.split(probes, batch_starts[1:]), np.split(sizes, batch_starts[1:])
        ):
            queries = batch.repeat(n_postings)
            candidates = concat_ranges(
                batch - self.n_earlier[batch] + posting_range.start, n_postings
            )
            is_near = self._lowest[candidates] - self._highest[queries] <= self._drift
            is_near &= self._lowest[queries] - self._highest[candidates] <= self._drift
            pairs = np.unique(
                self.rows[queries[is_near]] << 32 | self.rows[candidates[is_near]]
            )
            yield np.divmod(pairs, 1 << 32)
