import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandcast.llm import jobs
from demandcast.llm.layouts import non_negative_least_squares, plan_layouts
from demandcast.llm.packing import assemble_sequences, pack_pieces
from demandcast.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    text_of,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    path = Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    return Encoder.from_file(path, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_packed(rows, window: int, most_padding: float) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    assert (
        1 - sum(sequence_lengths.values()) / (len(sequence_lengths) * window)
        <= most_padding
    )


@pytest.mark.parametrize("seed", range(20))
def test_nnls_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((8, rng.integers(1, 40)))
    target = rng.normal(1, 1, 8)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and neg_gradient.max() < 1e-6
    assert np.allclose(neg_gradient[solution > 0], 0, atol=1e-6)


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**10)))
def test_layouts_cover_length_histogram_exactly(histogram):
    packed_counts = Counter()
    for layout in plan_layouts(histogram, 24):
        assert sum(layout.lengths.elements()) <= 24
        packed_counts.update(
            {length: n * layout.repeats for length, n in layout.lengths.items()}
        )
    assert packed_counts == histogram


def test_nnls_layouts_fill_windows_where_greedy_packing_would_not():
    layouts = plan_layouts({4: 1_000, 3: 2_000}, window=10)
    assert layouts == [(Counter({4: 1, 3: 2}), 1_000, False)]


def test_small_inputs_pack_within_one_sequence_of_optimum():
    def count_optimal_bins(lengths: list[int], loads: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(loads)
        feasible_bins = [i for i, load in enumerate(loads) if load + lengths[0] <= 24]
        next_loads = [
            (*loads[:i], loads[i] + lengths[0], *loads[i + 1 :]) for i in feasible_bins
        ]
        return min(
            count_optimal_bins(lengths[1:], candidate)
            for candidate in (*next_loads, (*loads, lengths[0]))
        )

    optimality_gaps = [
        sum(layout.repeats for layout in plan_layouts(Counter(lengths), 24))
        - count_optimal_bins(lengths)
        for lengths in np.random.default_rng(0).integers(3, 20, (100, 8)).tolist()
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 10


def test_large_corpus_is_mostly_packed_by_nnls_layouts():
    lengths = np.random.default_rng(0).lognormal(6.8, 1, 10**6).astype(int) % 4096 + 1
    layouts = plan_layouts(Counter(lengths.tolist()), 4096)
    n_sequences = sum(layout.repeats for layout in layouts)
    assert lengths.sum() / (n_sequences * 4096) > 0.995
    assert (
        sum(layout.repeats for layout in layouts if layout.is_residual)
        < 0.1 * n_sequences
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aA's \n\x1c\xa0́Σ7.^漢") | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    texts = [*texts, "a<|endoftext|> b"]
    ids, counts = encoder.encode(pa.array(texts), {})
    assert [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, counts = Encoder.from_file(path, end_id=7).encode(
        pa.array(["Hello world", ""]), {}
    )
    assert (ids.tolist(), counts.tolist()) == ([15496, 995, 7, 7], [3, 1])


def test_sequences_contain_each_token_of_edge_case_rows_exactly_once(
    spark, encoder, ids_of
):
    rows = [
        *((n, text_of(generate_words(n, n))) for n in range(90)),
        (90, "a " * 127),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), encoder, 128), 128
    )
    assert_packed(packed_df.collect(), 128, most_padding=0.001)

    actual = []
    for sequence in assemble_sequences(packed_df, 128, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [70_000] * (128 - sequence.n_tokens)
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + 128])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    ("pad", "lengths"), [(True, [8, 8, 8, 8]), (False, [1, 8, 4, 8])]
)
def test_padding_is_optional_for_power_of_two_lengths(spark, pad, lengths):
    schema = "sequence_id long, offset long, doc_id long, start long, length long, ids binary"
    sizes = (1, 3, 4, 8)
    pieces_df = make_df(
        spark, schema, [(n, 0, n, 0, n, np.ones(n, ID_TYPE).tobytes()) for n in sizes]
    )
    sequences = sorted(
        assemble_sequences(pieces_df, 8, pad_id=9, pad_powers_of_two=pad).collect()
    )
    expected = [[1] * n + [9] * (length - n) for n, length in zip(sizes, lengths)]
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark, encoder):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), encoder, 16), 16
    )
    assert packed_df.count() == assemble_sequences(packed_df, 16, pad_id=0).count() == 0
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        pack_pieces(
            make_df(spark, "doc_id long, start long, length long", [(1, 0, 17)]), 16
        )


def test_job_packs_sample_data_with_little_padding(spark, sample_data, ids_of):
    actual = jobs.packed_pieces(spark, sample_data).collect()
    expected = []
    for doc in jobs.read_table(spark, sample_data, "documents").collect():
        ids = np.array(ids_of(doc.text), ID_TYPE)
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert_packed(actual, 4096, most_padding=0.01)


def test_training_sequences_round_trip_every_document(spark, small_data, ids_of):
    pieces = []
    for sequence in jobs.training_sequences(spark, small_data).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, ID_TYPE).tolist(), sequence.n_tokens
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 4096)
        pieces += [
            (p.doc_id, p.start, ids[p.offset :][: p.length]) for p in sequence.pieces
        ]
    restored = defaultdict(list)
    for doc_id, _, ids in sorted(pieces):
        restored[doc_id] += ids
    docs = jobs.read_table(spark, small_data, "documents").collect()
    assert restored == {doc.doc_id: ids_of(doc.text) for doc in docs}
