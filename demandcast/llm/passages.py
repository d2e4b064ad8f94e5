"""Detect exact and near-duplicate passages that repeat earlier text.

1. Each text is reduced to *seeds*: word n-gram hashes, sampled by keeping the minimum in every
   window (minimizers), so identical passages yield identical seeds. Short seeds tolerate edits,
   while long seeds skip earlier documents that contain only fragments of a passage.
2. Each seed is matched to its first occurrence in the corpus, or to an earlier occurrence in the
   same text. A passage in a million documents thus yields a million matches rather than all pairs.
3. The matches between two texts are chained, and the chains are aligned at word level.
4. A heavily edited duplicate may have lost all its seeds, or their first occurrences may mask its
   source. Text that is still unmatched is therefore compared with all earlier occurrences of much
   shorter seeds (see ``anchors`` and ``contexts``), and step 3 is rerun on those that qualify.

Steps 1 to 3 find most duplicates in linear time, which leaves little to compare in step 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, desc
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.llm.chaining import (
    DiagonalRun,
    align_chain,
    find_collinear_chains,
    merge_diagonal_runs,
)
from demandcast.llm.contexts import find_missed_sources
from demandcast.llm.corpus import (
    checkpoint,
    map_texts,
    select_texts,
    deduplicate_by_doc_id,
)
from demandcast.llm.edit_bounds import EditBounds
from demandcast.llm.shelves import (
    SHARD_BYTES,
    Seeds,
    DocumentShard,
    ShardedCorpus,
    shelved,
)
from demandcast.llm.words import (
    WordHashes,
    mix64,
    concat_ranges,
    repeats,
    split_whitespace_words,
)
from demandcast.session import interim_folder

_PAIR_FIELDS = {"doc_id": pa.int64(), "source_doc_id": pa.int64()}
_SOURCE_FIELDS = dict.fromkeys(("source_doc_id", "y_first", "y_end"), pa.int64())
_EXCERPT_SCHEMA = pa.schema({**_SOURCE_FIELDS, "y_words": pa.binary()})
_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(DiagonalRun._fields, pa.int32())))
_CHAIN_SCHEMA = pa.schema(
    {
        **_PAIR_FIELDS,
        **_SOURCE_FIELDS,
        "runs": _RUNS_TYPE,
        "x_first": pa.int64(),
        "x_words": pa.binary(),
    }
)
_SPAN_COLUMNS = (
    "first_word",
    "end_word",
    "source_first_word",
    "source_end_word",
    "n_edits",
)
_PASSAGE_SCHEMA = pa.schema(
    {
        **_PAIR_FIELDS,
        **dict.fromkeys(_SPAN_COLUMNS, pa.int32()),
        "identity": pa.float64(),
    }
)


@dataclass(frozen=True)
class RepetitionRule:
    """Duplicate thresholds: at least ``min_words`` words, a ``min_identity`` fraction unedited."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    window: int = 10

    def __post_init__(self) -> None:
        if self.min_reach < 0 or not 0.5 < self.min_identity <= 1:
            raise ValueError(
                "passages need room for a seed and three windows, and over half equal"
            )

    @property
    def max_step(self) -> int:
        """Maximum gap between matches in a run: one window, plus another for a missing seed."""
        return 2 * self.window

    @property
    def min_reach(self) -> int:
        """Minimum distance between a passage's outermost seeds, even if an edit removed one."""
        return self.min_words - self.seed_words - 3 * (self.window - 1)

    @property
    def n_links(self) -> int:
        """Number of consecutive short seeds in a long seed, about three quarters of a passage."""
        return max(3 * self.min_words // (4 * self.seed_words), 1)

    @property
    def bounds(self) -> EditBounds:
        return EditBounds(self.min_words, self.min_identity)


def find_repeated_passages(
    docs: DataFrame,
    rule: RepetitionRule = RepetitionRule(),
    shelf_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id or the same document.

    Each row has ``doc_id``, ``source_doc_id``, the zero-based word spans in both documents (from
    ``first_word`` to ``end_word``, exclusive), ``n_edits`` and ``identity``. Every exact duplicate
    of ``min_words`` overlaps a reported passage. Near-duplicates are searched for regardless of
    where the edits fall, and start and end with two matching words, because a single word often
    matches by chance. Within a document, the source must be at least ``min_words`` earlier;
    periodic text is reported as one passage that follows its source at that offset.

    The full text is split on ASCII whitespace, with A-Z lowercased. Null and short texts have no
    passages. Ties between sources go to the smallest id. Rows with a null id are dropped, duplicate
    ids keep the greatest text, and empty input gives an empty result. ``shelf_bytes`` limits how
    much text a task holds in memory at once.
    """

    def build_missed_chains(shelf: DocumentShard, match_table: pa.Table) -> pa.Table:
        matches = np.stack(
            [match_table[name] for name in (*_PAIR_FIELDS, "place", "source_place")]
        )
        return _build_chains(
            shelf, matches, rule, seed_worth=rule.min_words, min_reach=0
        )

    with shelved(select_texts(deduplicate_by_doc_id(docs)), shelf_bytes) as corpus:
        first_occurrences = corpus.first_holders(
            lambda shelf, _: [_select_sparse_seeds(shelf, rule)[0]],
            asked=("doc_id", "place"),
        )
        chains = corpus.visit(
            partial(_build_initial_chains, rule=rule), first_occurrences, _CHAIN_SCHEMA
        )
        with interim_folder(docs.sparkSession) as folder:
            initial_passages = checkpoint(
                _align_chains(corpus, chains, rule, folder).distinct(), "passages"
            )
        missed_matches = corpus.addressed(
            find_missed_sources(corpus, initial_passages, rule.bounds)
        )
        chains = corpus.visit(build_missed_chains, missed_matches, _CHAIN_SCHEMA)
        with interim_folder(docs.sparkSession) as folder:
            missed_passages = _align_chains(
                corpus, chains, rule, folder, rule.min_words
            )
            return initial_passages.union(
                checkpoint(_drop_nested_passages(missed_passages), "passages")
            )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with ``passages`` removed. Source occurrences are preserved.

    Passages may overlap or be listed twice. Null text becomes an empty string. Rows with a null id
    are dropped, duplicate ids keep the greatest text, and empty input gives an empty result.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict:
        words = split_whitespace_words(batch["text"])
        texts = batch["text"].to_pylist()
        for row, spans in enumerate(batch["spans"].to_pylist()):
            segments, cursor = [], 0
            for first, end in sorted(spans or []):
                starts, ends = words.characters(
                    words.bounds[row] + np.array([first, end - 1])
                )
                segments.append(texts[row][cursor : starts[0]])
                cursor = max(cursor, ends[1])
            texts[row] = "".join([*segments, texts[row][cursor:]])
        return {"text": texts}

    spans = collect_list(array("first_word", "end_word")).alias("spans")
    spans_by_doc = passages.groupBy("doc_id").agg(spans)
    texts = select_texts(deduplicate_by_doc_id(docs)).join(
        spans_by_doc, "doc_id", "left"
    )
    return map_texts(texts, remove_spans, consumed=["text", "spans"], text=pa.string())


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Return the min or max over a forward sliding window, truncated at the end of the array."""
    values, covered = values.copy(), 1
    while covered < window:
        step = min(covered, window - covered)
        values[:-step] = ufunc(values[:-step], values[step:])
        covered += step
    return values


def _minimizers(
    shelf: DocumentShard, seeds: np.ndarray, seed_words: int, window: int
) -> np.ndarray:
    """Return the word indices whose seed is the minimum of a window contained in one text."""
    full_windows = shelf.fit(np.arange(len(seeds)), seed_words + window - 1)
    ranks = seeds.astype(np.uint32) | 1
    window_min = np.zeros_like(ranks)
    window_min[full_windows] = _sliding_extreme(np.minimum, ranks, window)[full_windows]
    return np.flatnonzero(
        ranks == _sliding_extreme(np.maximum, window_min[::-1], window)[::-1]
    )


def _select_sparse_seeds(
    shelf: DocumentShard, rule: RepetitionRule
) -> tuple[Seeds, np.ndarray]:
    """Return the short and long seeds, and the number of short seeds that each one spans."""
    short_hashes = shelf.grams(range(rule.seed_words))
    long_words = rule.n_links * rule.seed_words
    long_hashes = WordHashes(short_hashes, shelf.bounds).grams(
        range(0, long_words, rule.seed_words)
    )
    short_idx = _minimizers(shelf, short_hashes, rule.seed_words, rule.window)
    long_idx = _minimizers(
        shelf, long_hashes, long_words, rule.min_words - long_words + 1
    )
    # Minimizer hashes skew small, so rehash them to avoid frequent collisions.
    seeds = Seeds(
        np.append(short_idx, long_idx),
        mix64(np.append(short_hashes[short_idx], long_hashes[long_idx])),
    )
    return seeds, np.repeat([1, rule.n_links], [len(short_idx), len(long_idx)])


def _build_initial_chains(
    shelf: DocumentShard, answers: pa.Table, rule: RepetitionRule
) -> pa.Table:
    """Build chains from seed matches.

    A seed's first occurrence in a text is matched against the corpus, and later occurrences are
    matched within that text.
    """
    seeds, n_links = _select_sparse_seeds(shelf, rule)
    matched_seeds, first_occurrences = shelf.holders(seeds.hashes, answers)
    (doc_ids, positions), n_links = (
        shelf.locate(seeds.index[matched_seeds]),
        n_links[matched_seeds],
    )
    matches = np.stack(
        [doc_ids, first_occurrences["doc_id"], positions, first_occurrences["place"]]
    )
    is_match = doc_ids != first_occurrences["doc_id"]

    order, group_starts = repeats(
        mix64(seeds.hashes[matched_seeds] + doc_ids.astype(np.uint64))
    )
    starts = group_starts.repeat(np.diff(group_starts, append=len(order)))
    sort_keys = starts << 32 | positions[order]
    # Use the latest occurrence that is far enough back, so periodic text stays on one diagonal.
    earlier = np.searchsorted(sort_keys, sort_keys - rule.min_words, "right") - 1
    intra_doc = order[earlier >= starts]
    sources = order[earlier[earlier >= starts]]
    is_match[np.delete(order, group_starts)] = False
    is_match[intra_doc], matches[1, intra_doc], matches[3, intra_doc] = (
        True,
        doc_ids[intra_doc],
        positions[sources],
    )

    matches = matches[:, is_match].repeat(n_links[is_match], 1)
    n_links = n_links[is_match]
    matches[2:] += rule.seed_words * concat_ranges(np.zeros_like(n_links), n_links)
    return _build_chains(shelf, matches, rule, rule.seed_words, rule.min_reach)


def _build_chains(
    shelf: DocumentShard,
    matches: np.ndarray,
    rule: RepetitionRule,
    seed_worth: int,
    min_reach: int,
) -> pa.Table:
    """Return chains spanning at least ``min_reach``, except those fully covered by better chains.

    The rows of ``matches`` are document ids, source ids, document positions and source positions.
    """
    doc_ids, source_ids, x, y = matches = matches[:, np.lexsort(matches[1::-1])]
    pair_starts = np.flatnonzero(np.diff(matches[:2], prepend=~matches[:2, :1]).any(0))
    span_lengths = np.maximum.reduceat([x, y], pair_starts, 1) - np.minimum.reduceat(
        [x, y], pair_starts, 1
    )
    pairs = np.stack([pair_starts, np.append(pair_starts, len(x))[1:]], 1)[
        span_lengths.min(0) >= min_reach
    ]

    rows = []
    for doc_id, doc_pairs in groupby(
        pairs.tolist(), lambda pair: int(doc_ids[pair[0]])
    ):
        candidates = [
            (-score, int(source_ids[first]), runs)
            for first, end in doc_pairs
            for score, runs in find_collinear_chains(
                merge_diagonal_runs(x[first:end], y[first:end], rule.max_step),
                seed_worth,
            )
        ]
        covered = np.zeros(np.ptp(shelf.extent(doc_id)), bool)
        for _, source_id, runs in sorted(candidates):
            first, last = runs[0].x, runs[-1].x + runs[-1].length
            if last - first >= min_reach and not covered[first : last + 1].all():
                covered[first : last + 1] = True
                rows.append(
                    _build_chain_row(shelf, doc_id, source_id, runs, rule.bounds)
                )
    return pa.Table.from_pylist(rows, _CHAIN_SCHEMA)


def _build_chain_row(
    shelf: DocumentShard, doc_id: int, source_id: int, runs: list, bounds: EditBounds
) -> dict:
    """Build a chain row with its context. The source range is rounded so chains can share it."""
    margin, (x, y, _), last = bounds.flank + bounds.drift, runs[0], runs[-1]
    x_first = max(x - margin, 0)
    return {
        "doc_id": doc_id,
        "source_doc_id": source_id,
        "runs": runs,
        "x_first": x_first,
        "x_words": shelf.excerpt(doc_id, x_first, last.x + last.length + margin),
        "y_first": max(y // margin - 1, 0) * margin,
        "y_end": ((last.y + last.length) // margin + 2) * margin,
    }


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the one with fewest edits."""
    order = (
        "first_word",
        desc("end_word"),
        "n_edits",
        "source_doc_id",
        "source_first_word",
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", F.max("end_word").over(preceding_rows)
    )
    return with_max_end.filter("reached IS NULL OR reached < end_word").drop("reached")


def _align_chains(
    corpus: ShardedCorpus,
    chains: DataFrame,
    rule: RepetitionRule,
    checkpoint_dir: str,
    extend_to: int = 0,
) -> DataFrame:
    """Align chains into passages, shuffling only the source words around each chain."""

    def extract_excerpts(shelf: DocumentShard, source_ranges: pa.Table) -> pa.Table:
        source_ranges = source_ranges.select(list(_SOURCE_FIELDS))
        excerpts = list(map(shelf.excerpt, *source_ranges.to_pydict().values()))
        return pa.table([*source_ranges.columns, excerpts], _EXCERPT_SCHEMA)

    def iter_passages(chain: dict) -> Iterator[dict]:
        x, y = chain["x_first"], chain["y_first"]
        text, source = (
            np.frombuffer(chain[f"{side}_words"], np.uint32).tolist() for side in "xy"
        )
        runs = [
            DiagonalRun(run["x"] - x, run["y"] - y, run["length"])
            for run in chain["runs"]
        ]
        for passage in align_chain(text, source, runs, rule.min_identity, extend_to):
            is_later = (chain["doc_id"], x + passage.x) > (
                chain["source_doc_id"],
                y + passage.y,
            )
            if is_later and passage.x_end - passage.x >= rule.min_words:
                spans = dict(zip(_SPAN_COLUMNS, np.add(passage, (x, x, y, y, 0))))
                yield {
                    **{key: chain[key] for key in _PAIR_FIELDS},
                    **spans,
                    "identity": passage.identity,
                }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                row for chain in batch.to_pylist() for row in iter_passages(chain)
            ]
            yield pa.RecordBatch.from_pylist(passages, _PASSAGE_SCHEMA)

    # Many chains can share a source, so extract each distinct excerpt once and join it back.
    chains = checkpoint(chains, "chains", checkpoint_dir)
    source_ranges = corpus.addressed(
        chains.select(*_SOURCE_FIELDS).distinct(), "source_doc_id"
    )
    joined = chains.join(
        corpus.visit(extract_excerpts, source_ranges, _EXCERPT_SCHEMA).hint("merge"),
        list(_SOURCE_FIELDS),
    )
    if extend_to:
        # Extension is CPU-heavy on little data, so Spark must not coalesce these partitions by size.
        joined = joined.repartition(1 + corpus.n_shelves // 8, "doc_id")
    return joined.mapInArrow(align_batches, from_arrow_schema(_PASSAGE_SCHEMA))
