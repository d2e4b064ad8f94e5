"""Finding benchmark items in training documents, even with some of their words replaced.

A *spaced seed* hashes the words under a fixed mask and ignores those in its gaps. The masks are
chosen so that, wherever the tolerated substitutions fall in a window, some mask misses them all.
The seeds of documents are joined to those of the benchmark, and the words around each hit are
compared one by one.

A corpus has several seeds for every word, far too many to shuffle. So each task first tests its
seeds against a Bloom filter of the benchmark's, and passes on only the *regions* around those
that may hit. The filter's size is bounded: a huge benchmark lets more through, and loses nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from demandcast.llm.corpus import (
    ROW_KEY,
    to_list_array,
    pack_rows,
    checkpoint,
    clean_text,
    map_texts,
    text_hash,
    select_texts,
)
from demandcast.llm.words import (
    Words,
    lengths_to_bounds,
    concat_ranges,
    split_words_by_script,
)
from demandcast.operators.joins import join_group_values, join_null_safe

MAX_BROADCAST_SEEDS = 1_000_000
FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 1 << 29
# A region answers for the hits in this many words, or in as many as the longest item has.
REGION_WORDS = 1_000
# An item that must occur word for word is sought by at most so many of its first words.
CONTIGUOUS_SEED_WORDS = 6
# A seed's places in the filter are its own bits from these positions on.
_BLOOM_PROBE_SHIFTS = (0, 11, 22, 33)


@dataclass(frozen=True)
class MatchTolerance:
    """An overlap is ``window`` consecutive words of an item with at most ``substitutions``.

    A shorter item must occur whole. One word other than its first and last may be replaced if
    ``min_equal`` remain, as fewer often agree by chance. So does an item of under ``min_words``,
    which therefore counts only as a document's whole text.

    In scripts without spaces each character is a word. For an item in such a script, ``window``,
    ``substitutions`` and ``min_equal`` are multiplied by the characters that make a real word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")
    min_equal: int = 9
    min_words: int = 4

    def __post_init__(self) -> None:
        if self.min_equal < max(self.min_words, 2) or self.window < self.min_words:
            raise ValueError(
                "min_equal must be 2 or more, and min_words within it and the window"
            )
        placed = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placed):
                raise ValueError(f"no mask fits around substitutions at {changed}")

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """The masks of an item. Those of a short one are laid on its first word only."""
        if n_words >= self.window:
            return self.masks
        if n_words > self.min_equal and self.substitutions:
            # Each leaves out every third word, so one of them misses any substitution.
            return tuple(
                ("110" * n_words)[n : n + self.min_equal + 1] for n in range(3)
            )
        return ("1" * min(n_words, CONTIGUOUS_SEED_WORDS),) if n_words else ()

    def demands(self, n_words: np.ndarray, scales: np.ndarray) -> dict[str, np.ndarray]:
        """For each item, how many words are ``needed`` to be equal within what ``window``."""
        window = self.window * scales
        spared = min(self.substitutions, 1) * (n_words > self.min_equal * scales)
        needed = np.where(
            n_words < window, n_words - spared, window - self.substitutions * scales
        )
        return {"window": window, "needed": needed}


def _hash_seeds(words: Words, mask: str) -> np.ndarray:
    return words.grams(_mask_offsets(mask)) + np.uint64(zlib.crc32(mask.encode()))


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """A row for each place where a document overlaps an item (``item_id``, ``text``).

    It has ``doc_id``, ``item_id``, the span from ``start_char`` up to ``end_char`` (counted from
    0), the item's ``first_word`` in it, ``n_words`` and ``n_substituted``. Whole texts are
    searched, without regard to case and punctuation. Null and empty texts overlap nothing. Null
    ids are reported as they are, repeated rows once, and an empty table gives an empty result.
    """
    return _find_overlaps(docs, benchmark, tolerance).drop("text_hash").distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """The rows without an overlap, with all their columns. Each is judged by its own text."""
    found = _find_overlaps(docs, benchmark, tolerance).select(*ROW_KEY).distinct()
    clean = join_null_safe(
        pack_rows(docs), checkpoint(found, "contaminated"), ROW_KEY, "left_anti"
    )
    return clean.select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, tolerance)
    item_seeds = items.select("item", inline("seeds")).toDF(
        "item", "item_place", "seed"
    )
    sizes = F.sum(F.size("seeds")), F.max(F.size("words")), F.max("window")
    kinds = collect_set(least(F.size("words"), lit(tolerance.window)))
    n_seeds, longest_item, reach, lengths = items.agg(
        *map(zeroifnull, sizes), kinds
    ).first()

    def join_benchmark(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
        if n_seeds <= MAX_BROADCAST_SEEDS:
            return rows.join(broadcast(side), key)
        return join_group_values(rows, side.hint("merge"), [key], ["region"])

    bits = _build_bloom_filter(item_seeds, n_seeds)
    regions = _find_candidate_regions(
        select_texts(docs, text_hash()), bits, tolerance, lengths, reach, longest_item
    )
    hits = join_benchmark(regions.select("region", inline("seeds")), item_seeds, "seed")
    alignments = hits.selectExpr(
        "region", "item", "place - item_place AS shift"
    ).distinct()
    wanted = (
        items.filter("size(seeds) > 0")
        .drop("seeds")
        .withColumnRenamed("words", "item_words")
    )
    aligned = join_benchmark(alignments, wanted, "item")
    return _verify_alignments(aligned.join(regions.drop("seeds"), "region"))


_INT_LIST_TYPE = pa.list_(pa.int64())
_SEED_LIST_TYPE = pa.list_(pa.struct({"place": pa.int64(), "seed": pa.int64()}))


def _group_seeds_by_span(
    found: list[tuple[np.ndarray, np.ndarray]], firsts: np.ndarray, origins: np.ndarray
) -> pa.ListArray:
    """Deal (word, seed) pairs out to the stretches from ``firsts``, counting from ``origins``."""
    places, seeds = map(np.concatenate, zip(*found))
    order = np.argsort(places, kind="stable")
    bounds = np.append(np.searchsorted(places[order], firsts), len(places))
    within = places[order] - np.repeat(origins, np.diff(bounds))
    fields = [within, seeds[order].view(np.int64)]
    return to_list_array(pa.StructArray.from_arrays(fields, ["place", "seed"]), bounds)


def _prepare_benchmark_items(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict:
        words, scales = split_words_by_script(batch["text"])
        lengths = np.minimum(words.counts, tolerance.window)
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for length in np.unique(lengths).tolist():
            is_long = length == tolerance.window
            own = lengths == length
            starts = (
                np.flatnonzero(own[words.rows]) if is_long else words.bounds[:-1][own]
            )
            for mask in tolerance.masks_for(length):
                places = words.fit(starts, len(mask))
                found.append((places, _hash_seeds(words, mask)[places]))
        means = np.bincount(words.rows, scales, len(lengths)) / np.maximum(
            words.counts, 1
        )
        return {
            "words": to_list_array(words.hashes.view(np.int64), words.bounds),
            "seeds": _group_seeds_by_span(found, words.bounds[:-1], words.bounds[:-1]),
            **tolerance.demands(words.counts, np.rint(means).astype(np.int64)),
        }

    texts = benchmark.select("item_id", clean_text().alias("text")).distinct()
    demands = dict.fromkeys(("window", "needed"), pa.int32())
    items = map_texts(
        texts, work, words=_INT_LIST_TYPE, seeds=_SEED_LIST_TYPE, **demands
    )
    return checkpoint(items.withColumn("item", monotonically_increasing_id()), "items")


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    wanted = FILTER_BITS_PER_SEED * (n_seeds + 1)
    n_bits = min(1 << wanted.bit_length(), MAX_FILTER_BITS)
    probes = [
        shiftrightunsigned("seed", start).bitwiseAND(n_bits - 1)
        for start in _BLOOM_PROBE_SHIFTS
    ]
    cells = (
        item_seeds.select(explode(array(probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits


def _probe_bloom_filter(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The places of the seeds that pass the filter."""
    places = np.arange(len(seeds))
    seeds = seeds.view(np.int64)
    for start in _BLOOM_PROBE_SHIFTS:
        bit = seeds >> start & 64 * len(bits) - 1
        passed = np.flatnonzero(bits[bit >> 6] >> (bit & 63) & 1)
        places, seeds = places[passed], seeds[passed]
    return places


def split_into_regions(
    firsts: np.ndarray, ends: np.ndarray, margin: int
) -> tuple[np.ndarray, ...]:
    """Cut stretches of words into cores: each core's first, and its span with ``margin`` added.

    A region travels with each of its alignments, so a text that quotes a whole benchmark must not
    be one region. With the longest item as margin, any item that hits a core is seen whole.
    """
    size = max(REGION_WORDS, margin)
    n_cores = -(-(ends - firsts) // size)
    firsts = firsts.repeat(n_cores)
    ends = ends.repeat(n_cores)
    cores = firsts + size * concat_ranges(np.zeros_like(n_cores), n_cores)
    return (
        cores,
        np.maximum(cores - margin, firsts),
        np.minimum(cores + size + margin, ends),
    )


def _find_candidate_regions(
    texts: DataFrame,
    bits: np.ndarray,
    tolerance: MatchTolerance,
    lengths: Collection[int],
    reach: int,
    margin: int,
) -> DataFrame:
    """The words within ``reach`` of seeds that may hit. Only masks that some item has are laid."""
    shared_bits = texts.sparkSession.sparkContext.broadcast(bits)
    masks = {
        (mask, length if length < tolerance.min_words else 0)
        for length in lengths
        for mask in tolerance.masks_for(length)
    }

    def work(batch: pa.RecordBatch) -> dict:
        words, _ = split_words_by_script(batch["text"])
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for mask, whole_text in sorted(masks):
            seeds = _hash_seeds(words, mask)
            places = words.fit(_probe_bloom_filter(shared_bits.value, seeds), len(mask))
            if whole_text:
                places = places[words.counts[words.rows[places]] == whole_text]
            found.append((places, seeds[places]))
        hits = np.unique(np.concatenate([places for places, _ in found]))
        stretches = words.around(hits, reach, reach)
        cores, firsts, ends = split_into_regions(*stretches, margin)
        inside = concat_ranges(firsts, ends - firsts)
        bounds = lengths_to_bounds(ends - firsts)
        start_chars, end_chars = words.characters(inside)
        return {
            "row": words.rows[firsts],
            "words": to_list_array(words.hashes[inside].view(np.int64), bounds),
            "start_chars": to_list_array(start_chars, bounds),
            "end_chars": to_list_array(end_chars, bounds),
            "seeds": _group_seeds_by_span(found, cores, firsts),
        }

    lists = dict.fromkeys(("words", "start_chars", "end_chars"), _INT_LIST_TYPE)
    regions = map_texts(texts, work, **lists, seeds=_SEED_LIST_TYPE)
    stored = checkpoint(
        regions.withColumn("region", monotonically_increasing_id()), "regions"
    )
    shared_bits.destroy()
    return stored


def _verify_alignments(aligned: DataFrame) -> DataFrame:
    """Keep alignments with a window of enough equal words, and span all such windows.

    Word ``i`` of the item lies against word ``i + shift`` of the region.
    """
    n_words = F.size("item_words")
    shift = col("shift")
    window, needed = col("window"), col("needed")
    equal = F.filter(
        sequence(lit(0), n_words - 1),
        lambda i: get("item_words", i) == get("words", i + shift),
    )
    opening = F.filter("equal", lambda i, n: get("equal", n + needed - 1) - i < window)
    closing = F.filter("equal", lambda i, n: i - get("equal", n - needed + 1) < window)
    first = col("first_word")
    last = col("last_word")
    n_equal = F.size(F.filter("equal", lambda i: i.between(first, last)))
    return (
        # As a generator's output, the array is computed once and not again wherever it is used.
        aligned.withColumn("equal", explode(array(equal)))
        .withColumns(
            {"first_word": array_min(opening), "last_word": array_max(closing)}
        )
        .filter(
            first.isNotNull() & ((n_words >= window) | (last - first + 1 == n_words))
        )
        .select(
            *ROW_KEY,
            "item_id",
            get("start_chars", first + shift).alias("start_char"),
            get("end_chars", last + shift).alias("end_char"),
            first,
            (last - first + 1).alias("n_words"),
            (last - first + 1 - n_equal).alias("n_substituted"),
        )
    )
