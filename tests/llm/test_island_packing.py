import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandcast.llm import jobs
from demandcast.llm.bin_evolution import GeneticPacker
from demandcast.llm.byte_tokens import ByteEncoder, tokenize_to_pieces
from demandcast.llm.island_packing import EvolutionConfig, pack_by_evolution, run_epoch
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    load_sample_texts,
    with_colliding_columns,
)
from tests.support import make_df

# Fragments that affect where a byte-level tokenizer splits: whitespace, quotes, its special token.
TEXT_FRAGMENTS = [*" \n\t\x1c\x85\xa0  　a'sé7.漢🙂", " ", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return ByteEncoder(tokenizer_file.read_text("utf-8"))


def reference_chunks(ids: list[int], window: int) -> list[tuple]:
    ends = range(len(ids), 0, -window)[::-1]
    spans = enumerate((max(end - window, 0), end) for end in ends)
    return [
        (i, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for i, (start, end) in spans
    ]


def reference_best_fit(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Return lengths whose triplets exactly fill `n_bins` bins of 100, a hard case for best fit."""
    rng = random.Random(0)
    pairs = [(rng.randint(38, 48), rng.randint(26, 27)) for _ in range(n_bins)]
    return sorted((n for pair in pairs for n in (*pair, 100 - sum(pair))), reverse=True)


def make_breeder(lengths, capacity: int) -> GeneticPacker:
    return GeneticPacker(
        np.array(sorted(lengths, reverse=True)), capacity, np.random.default_rng(0)
    )


def make_chunks_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "doc_id long, size long", rows)
    ).selectExpr("* EXCEPT (start, length)", "0 AS start", "size AS length")


def count_valid_sequences(pieces, window: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(["not this one", *texts])[1:])
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_splits_only_long_documents_with_remainder_in_first_piece(
    spark, tokenizer_file, plain_ids
):
    rows = [*EDGE_CASE_ROWS, *((n, " a" * n) for n in (62, 63, 64, 127))]
    actual = tokenize_to_pieces(
        make_documents_df(spark, rows), tokenizer_file, end_id=2, window=64
    ).collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_chunks([*plain_ids(text), 2], 64)
    ]
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_to_pieces(
            make_documents_df(spark, rows),
            tokenizer_file.with_name(jobs.TOKENIZER_FILE),
            2,
            64,
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_evolution_starts_from_best_fit_and_keeps_packings_valid(lengths):
    packer = make_breeder(lengths, 30)
    initial_population = packer.founders(3)
    assert sorted(packer.loads(initial_population[0])) == reference_best_fit(
        lengths, 30
    )
    evolved = packer.evolve(initial_population, size=3, n_children=10)
    assert packer.cost(evolved[0]) <= packer.cost(initial_population[0])
    for packing in (
        *evolved,
        packer.breed(initial_population[2], initial_population[0]),
    ):
        loads = packer.loads(packing)
        assert loads.sum() == sum(lengths) and 0 < loads.min() <= loads.max() <= 30


def test_crossover_injects_whole_bin_and_reinserts_displaced_items():
    packer = make_breeder([9, 5, 4, 4, 3, 2, 2], 10)
    receiver = np.array([0, 1, 1, 2, 2, 2, 3])
    donor = np.array([0, 1, 2, 3, 1, 3, 1])
    child = packer.inject(
        receiver, donor, injected=np.array([1]), dissolved=np.array([], int)
    )
    assert child.tolist() == [0, 1, 2, 2, 1, 2, 1]


def test_elite_migrates_to_next_island_in_ring(spark):
    optimal_packing = np.array([0, 1, 1, 0, 0, 1], "<i4").tobytes()
    rows = [
        (0, island, [5, 4, 4, 3, 2, 2], [optimal_packing] * (island == 2))
        for island in range(3)
    ]
    schema = "shard long, island long, lengths array<long>, packings array<binary>"
    islands_df = make_df(spark, schema, rows)
    actual = run_epoch(
        islands_df, 0, 10, EvolutionConfig(n_islands=3, population=1, n_children=1)
    ).collect()
    assert {row.island for row in actual if optimal_packing in row.packings} == {2, 0}


def test_evolution_is_near_optimal_where_best_fit_is_not(spark):
    lengths = make_triplet_lengths(40)
    packed_df = pack_by_evolution(
        make_chunks_df(spark, enumerate(lengths)), 100, EvolutionConfig(n_children=300)
    )
    assert len(reference_best_fit(lengths, 100)) == 47
    assert count_valid_sequences(packed_df.collect(), 100) <= 42


def test_edge_case_pieces_are_packed_exactly_once_across_shards(spark):
    rows = [(i % 7 or None, 1 + i * 5 % 16) for i in range(300)] + [(1, 8)] * 150
    pieces_df = make_chunks_df(spark, rows)
    packed_df = pack_by_evolution(
        pieces_df, 16, EvolutionConfig(shard_pieces=100, n_epochs=2, n_children=10)
    )
    added_columns = ["sequence_id", "offset"]
    assert packed_df.columns == pieces_df.drop(*added_columns).columns + added_columns
    actual = packed_df.collect()
    assert sort_rows((row.doc_id, row.length) for row in actual) == sort_rows(rows)
    assert (
        count_valid_sequences(actual, 16)
        <= len(reference_best_fit([length for _, length in rows], 16)) + 5
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, tokenizer_file):
    empty_df = tokenize_to_pieces(
        make_documents_df(spark, []), tokenizer_file, end_id=2, window=16
    )
    assert pack_by_evolution(empty_df, 16).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_by_evolution(make_chunks_df(spark, enumerate([None, 0, 16, 17])), 16)


def test_job_packs_all_sample_tokens_no_worse_than_best_fit(
    spark, sample_data, plain_ids
):
    expected = [
        (doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc_id, text in load_sample_texts(spark, sample_data).items()
        for piece in reference_chunks([*plain_ids(text), 2], 1024)
    ]
    actual = jobs.best_fit_pieces(spark, sample_data).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    n_best_fit_bins = len(reference_best_fit([row.length for row in actual], 1024))
    assert count_valid_sequences(actual, 1024) <= n_best_fit_bins
