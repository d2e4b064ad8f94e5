"""Candidate generation for duplicate passages missed by sparse seeds and first-occurrence lookups.

A seed (word n-gram) is generated at every word, short enough that the allowed edits cannot break
them all. All occurrences of a seed share the same first occurrence, so the *block* of words that
contains it serves as their grouping key. An *anchor* is the position at which a block would start
in a document that contains some of its seeds.

Most shared seeds are common phrases. Two corpus-wide counts filter them out without comparing any
documents: a duplicate passage preserves several seeds close together, and unless they all belong
to one block, its source contains the same pair of blocks close together as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.corpus import checkpoint, union_sequentially
from demandcast.llm.edit_bounds import MAX_SEED_WORDS, EditBounds
from demandcast.llm.shelves import RECORD_BYTES, Seeds, DocumentShard, ShardedCorpus
from demandcast.llm.words import combine_hashes, mix64, concat_ranges
from demandcast.session import interim_folder

BLOCK_WORDS = 32
ANCHOR_BATCH_SIZE = 16_000

ANCHOR_POSITION_COLUMNS = (
    "block",
    "doc_id",
    "anchor",
    "open_first",
    "open_end",
    "first",
    "end",
)
_ANCHOR_SCHEMA = pa.schema(
    dict.fromkeys((*ANCHOR_POSITION_COLUMNS, "n_seeds", "grounds"), pa.int64())
)
_PAIR_COUNT_SCHEMA = pa.schema({"n_pairs": pa.int64()})


def find_anchors(
    corpus: ShardedCorpus,
    passages: DataFrame,
    bounds: EditBounds,
    within: str | None = None,
) -> DataFrame:
    """Return each ``anchor`` with its ``block``, ``doc_id`` and nearby shared seed count ``n_seeds``.

    Any passage through an anchor lies between ``first`` and ``end``, which are offsets from one
    flank before the anchor. An *open* anchor still needs a source for the part of that range not
    covered by ``passages``, from ``open_first`` to ``open_end``. Both are 0 for other anchors.
    Any passage in an uncovered range has an open anchor whose block also has an anchor in the
    source. The two anchors share a bit in the ``grounds`` bitmask: the lowest bit means that there
    are enough seeds from the block alone, and the other bits encode the blocks it is paired with.
    The result is checkpointed under the folder ``within``.
    """

    def extract_seeds(
        hash_half: int, shelf: DocumentShard, shard_messages: pa.Table
    ) -> Iterator[Seeds]:
        seeds = _Segments(shelf, shard_messages, bounds).seeds()
        selected = np.flatnonzero(seeds.hashes >> 63 == hash_half)
        yield Seeds(*(column[selected] for column in seeds))

    def extract_anchors(shelf: DocumentShard, shard_messages: pa.Table) -> pa.Table:
        return _SharedSeeds(shelf, shard_messages, bounds).anchors(shard_messages)

    messages = corpus.addressed(
        passages.select("doc_id", "first_word", "end_word", "n_edits")
    )
    # Count the two halves of the hash space sequentially, so that only one is on disk at a time.
    halves = [
        corpus.first_holders(partial(extract_seeds, hash_half), messages)
        for hash_half in (0, 1)
    ]
    with interim_folder(passages.sparkSession) as temp_dir:
        messages = messages.unionByName(
            union_sequentially(halves, "shared-seeds", temp_dir),
            allowMissingColumns=True,
        )
        shared_pairs = union_sequentially(
            pair_passes(corpus, messages, bounds), "shared-pairs", temp_dir
        )
        messages = messages.unionByName(shared_pairs, allowMissingColumns=True)
        return checkpoint(
            corpus.visit(extract_anchors, messages, _ANCHOR_SCHEMA), "anchors", within
        )


def pair_passes(
    corpus: ShardedCorpus, messages: DataFrame, bounds: EditBounds
) -> Iterator[DataFrame]:
    """Yield shard messages listing recurring block ``pairs``, in one pass per hash bucket.

    A larger corpus has a higher share of repeated seeds, so the pair count grows superlinearly.
    """

    def count_pairs(shelf: DocumentShard, shard_messages: pa.Table) -> pa.Table:
        return pa.table(
            [[_SharedSeeds(shelf, shard_messages, bounds).n_partners().sum()]],
            _PAIR_COUNT_SCHEMA,
        )

    def extract_pairs(
        bucket: int, n_passes: int, shelf: DocumentShard, shard_messages: pa.Table
    ) -> Iterator[Seeds]:
        for seeds, _ in _SharedSeeds(shelf, shard_messages, bounds).pairs():
            selected = np.flatnonzero(
                seeds.hashes.astype(np.uint32) % n_passes == bucket
            )
            yield Seeds(*(column[selected] for column in seeds))

    with interim_folder(messages.sparkSession) as temp_dir:
        counts = checkpoint(
            corpus.visit(count_pairs, messages, _PAIR_COUNT_SCHEMA),
            "pair-counts",
            temp_dir,
        )
        n_passes = corpus.passes_for(
            RECORD_BYTES * (counts.groupBy().sum().first()[0] or 0)
        )
    for bucket in range(n_passes):
        matches = corpus.first_holders(
            partial(extract_pairs, bucket, n_passes), messages, asked=()
        )
        yield matches.withColumnRenamed("records", "pairs")


class _Segments:
    """A shard split at document and known-passage boundaries. Long uncovered segments are open."""

    def __init__(
        self, shelf: DocumentShard, messages: pa.Table, bounds: EditBounds
    ) -> None:
        passages = messages.filter(messages["doc_id"].is_valid())
        doc_starts, doc_ends = shelf.extent(passages["doc_id"].to_numpy())
        starts, ends = (
            doc_starts + passages[name].to_numpy()
            for name in ("first_word", "end_word")
        )
        is_covered = _coverage_mask(starts, ends, len(shelf.hashes))
        self.edges = np.union1d(shelf.bounds, 1 + np.flatnonzero(np.diff(is_covered)))
        self.is_open = ~is_covered[self.edges[:-1]] & (
            np.diff(self.edges) >= bounds.min_words
        )
        # Skip the interior of exact duplicates, since any match there is also found in the original.
        margin = bounds.flank + bounds.drift
        is_exact = passages["n_edits"].to_numpy() == 0
        starts = starts + margin * (starts > doc_starts)
        ends = ends - margin * (ends < doc_ends)
        self._is_copy = _coverage_mask(
            starts[is_exact], ends[is_exact], len(shelf.hashes)
        )
        self._shelf = shelf
        self._seed_words = bounds.seed_words

    def seeds(self) -> Seeds:
        index = self._shelf.fit(np.flatnonzero(~self._is_copy), self._seed_words)
        hashes = self._shelf.grams(range(self._seed_words))
        return Seeds(
            index, hashes[index], self.is_open.repeat(np.diff(self.edges))[index]
        )


class _SharedSeeds:
    """A shard's recurring seeds that are dense enough to be part of a duplicate passage."""

    def __init__(
        self, shelf: DocumentShard, messages: pa.Table, bounds: EditBounds
    ) -> None:
        self._shelf = shelf
        self._bounds = bounds
        self._stretches = _Segments(shelf, messages, bounds)
        seeds = self._stretches.seeds()
        matched, first_occurrences = shelf.holders(seeds.hashes, messages)
        is_dense = bounds.suffice(seeds.index[matched], bounds.seed_words)
        matched = matched[is_dense]
        first_occurrences = first_occurrences[is_dense]

        self._index = seeds.index[matched]
        offsets = first_occurrences["place"] % BLOCK_WORDS
        self._counts, self._starts = (
            first_occurrences["count"].astype(np.int64),
            self._index - offsets,
        )
        self._blocks = _keys(
            first_occurrences["doc_id"], first_occurrences["place"] - offsets
        )
        self._stretch = np.searchsorted(self._stretches.edges, self._index, "right") - 1
        anchors = np.unique_all(_keys(self._blocks, self._starts, self._stretch))
        # Each anchor is identified by the index of its first seed.
        self._anchor_of = anchors.indices[anchors.inverse_indices]
        is_inner_repeat = _is_tandem_repeat(self._index, seeds.hashes[matched])
        self._anchors = np.unique(self._anchor_of[~is_inner_repeat])

    def n_partners(self) -> np.ndarray:
        """Count, for each anchor, the later anchors that could be in the same passage."""
        max_positions = np.zeros_like(self._index)
        np.maximum.at(
            max_positions,
            self._anchor_of,
            self._index + self._bounds.flank + self._bounds.drift,
        )
        ends = np.searchsorted(
            self._index[self._anchors], max_positions[self._anchors], "right"
        )
        return ends - np.arange(len(ends)) - 1

    def pairs(self) -> Iterator[tuple[Seeds, np.ndarray]]:
        """Yield batches of anchor pairs that could be in the same passage.

        Each batch holds one seed per pair, hashed from its two blocks, and the pairs' anchor indices.
        """
        counts = self.n_partners()
        for batch_start in range(0, len(counts), ANCHOR_BATCH_SIZE):
            batch = np.arange(
                batch_start, min(batch_start + ANCHOR_BATCH_SIZE, len(counts))
            )
            n_partners = counts[batch]
            left, right = anchor_pairs = self._anchors[
                [batch.repeat(n_partners), concat_ranges(batch + 1, n_partners)]
            ]
            hashes = mix64((self._blocks[left] + self._blocks[right]).view(np.uint64))
            yield Seeds(
                self._index[left], hashes, self._stretches.is_open[self._stretch[left]]
            ), anchor_pairs

    def anchors(self, messages: pa.Table) -> pa.Table:
        """Return every anchor that may be in a passage. All can be sources, but only some are open.

        Open anchors are those with enough seeds on their own, plus the rarest of the seed sets that
        are sufficient without them. Common phrases around a frequent line therefore open no anchors.
        """
        shelf = self._shelf
        bounds = self._bounds
        segments = self._stretches
        doc_blocks = np.unique_all(_keys(self._blocks, shelf.rows[self._index]))
        has_min_seeds = (
            doc_blocks.counts[doc_blocks.inverse_indices] >= bounds.fewest_seeds
        )
        match_flags = np.ones(len(self._index), np.int64)
        match_flags[self._anchors] = has_min_seeds[self._anchors]
        for seeds, anchor_pairs in self.pairs():
            shared = shelf.holders(seeds.hashes, messages, "pairs")[0]
            for side in anchor_pairs[:, shared]:
                np.bitwise_or.at(
                    match_flags, side, 2 << (seeds.hashes[shared] % 62).astype(np.int64)
                )
        candidates = np.flatnonzero(match_flags[self._anchor_of])
        candidates = candidates[
            bounds.suffice(self._index[candidates], bounds.seed_words)
        ]
        index = self._index[candidates]
        ranks = np.where(has_min_seeds, 0, self._counts)[candidates]
        selective_anchors = self._anchor_of[
            candidates[bounds.telling(index, ranks, bounds.seed_words)]
        ]

        retained = np.intersect1d(self._anchors, self._anchor_of[candidates])
        starts = self._starts[retained]
        segment_ids = self._stretch[retained]
        extent = self._extent(index, starts)
        open_range = (
            segments.edges[[segment_ids, segment_ids + 1]] - starts + bounds.flank
        ).clip(*extent)
        open_range *= (
            np.isin(retained, selective_anchors) & segments.is_open[segment_ids]
        )
        seed_window = np.searchsorted(
            index, self._index[retained] + [[-BLOCK_WORDS], [BLOCK_WORDS]]
        )
        doc_ids, word_offsets = shelf.locate(self._index[retained])
        position_cols = (
            self._blocks[retained],
            doc_ids,
            word_offsets - self._index[retained] + starts,
        )
        return pa.table(
            [
                *position_cols,
                *open_range,
                *extent,
                np.ptp(seed_window, 0),
                match_flags[retained],
            ],
            _ANCHOR_SCHEMA,
        )

    def _extent(self, seeds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the word range around each anchor that a passage with only ``seeds`` can span."""
        flank = self._bounds.flank
        ends = starts + BLOCK_WORDS

        def reduce_ranges(
            ufunc: np.ufunc, values: np.ndarray, *limits: np.ndarray
        ) -> np.ndarray:
            spans = np.searchsorted(seeds, np.stack(limits, 1).ravel())
            return ufunc.reduceat(np.append(values, 0), spans)[::2]

        earliest, latest = self._bounds.extents(seeds)
        first = reduce_ranges(
            np.minimum, earliest, starts - flank - self._bounds.drift, ends
        )
        end = reduce_ranges(
            np.maximum, latest, starts, ends + flank + self._bounds.drift
        )
        return (np.stack([first, end]) - starts + flank).clip(
            0, BLOCK_WORDS + 2 * flank
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for start, end in zip(starts.tolist(), np.maximum(ends, 0).tolist()):
        is_covered[start:end] = True
    return is_covered


def _keys(*columns: np.ndarray) -> np.ndarray:
    return combine_hashes([mix64(column.astype(np.uint64)) for column in columns]).view(
        np.int64
    )


def _is_tandem_repeat(positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag seeds inside a short-period tandem repeat. Only the first and last repeats are needed."""
    is_interior = np.zeros(len(positions), bool)
    for period in range(1, MAX_SEED_WORDS):
        is_repeat = positions[period:] - positions[:-period] == period
        is_repeat &= hashes[period:] == hashes[:-period]
        is_interior[period:-period] |= is_repeat[period:] & is_repeat[:-period]
    return is_interior
