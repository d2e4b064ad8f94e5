import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm import corpus
from demandcast.llm.words import (
    split_alphanumeric_words,
    split_words_by_script,
    split_whitespace_words,
)
from tests.llm.made_up import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    collect_sorted_tuples,
)

WORD_PARTS = st.sampled_from(
    [*"aAbÉéß漢𠮷ก한7.-’\0 \t\n\x0b\x1c\xa0", "abcdefgh", "x" * 60]
)
TEXTS = st.lists(st.lists(WORD_PARTS, max_size=30).map("".join), max_size=5)


def assert_same_words(words, texts, pattern, normalize):
    matches = [list(pattern.finditer(text)) for text in texts]
    assert words.counts.tolist() == [len(text_matches) for text_matches in matches]
    all_matches = [match for text_matches in matches for match in text_matches]
    assert list(zip(*words.characters(np.arange(len(all_matches))))) == [
        match.span() for match in all_matches
    ]
    tokens = [normalize(match[0]) for match in all_matches]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@given(TEXTS)
def test_whitespace_tokenizer_splits_on_ascii_whitespace_and_lowercases_only_ascii(
    texts,
):
    words = split_whitespace_words(pa.array(texts, pa.string()))
    assert_same_words(
        words, texts, re.compile(r"[^\x20\x09-\x0d]+"), lambda w: w.encode().lower()
    )


@given(TEXTS)
def test_alphanumeric_tokenizer_extracts_lowercased_unicode_letters_and_digits(texts):
    words = split_alphanumeric_words(pa.array(texts, pa.string()))
    assert_same_words(words, texts, regex.compile(r"[\p{L}\p{M}\p{N}]+"), str.lower)


@given(TEXTS)
def test_script_tokenizer_splits_unspaced_scripts_by_character(texts):
    words, scales = split_words_by_script(pa.array(texts, pa.string()))
    pattern = regex.compile(
        r"(?V1)[\p{Han}\p{Thai}]|[\p{L}\p{M}\p{N}--[\p{Han}\p{Thai}]]+"
    )
    assert_same_words(words, texts, pattern, str.lower)
    tokens = pattern.findall(" ".join(texts))
    assert scales.tolist() == [
        {"漢": 2, "𠮷": 2, "ก": 4}.get(token, 1) for token in tokens
    ]


def test_spans_merge_within_but_not_across_texts():
    words = split_alphanumeric_words(pa.array(["a b c d e f g h i j", "", "k l m"]))
    starts, ends = words.around(np.array([0, 2, 9, 10]), before=1, span=2)
    assert list(zip(starts, ends)) == [(0, 4), (8, 10), (10, 12)]


def test_slices_cover_every_text_once():
    texts = pa.array(
        ["", "a" * 3 * corpus.SLICE_BYTES, "", "b", "c" * corpus.SLICE_BYTES, "d"]
    )
    assert [(rows.start, rows.stop) for rows in corpus.iter_text_slices(texts)] == [
        (0, 2),
        (2, 5),
        (5, 6),
    ]
    assert not list(corpus.iter_text_slices(texts[:0]))


def test_deduplication_keeps_max_text_per_doc_id(spark):
    deduplicated_df = corpus.deduplicate_by_doc_id(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    expected = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id}
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        expected.items()
    )


def test_invalid_utf8_bytes_decode_to_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert corpus.select_texts(docs).first().text == "a�b"
