"""Tests for the corpus pipeline. The insults and the token are synthetic test data."""

import pytest

import corpus_pipeline
from demandcast.llm import jobs
from demandcast.llm.corpus import checkpoint
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_words,
    load_sample_texts,
    replace_words,
    text_of,
    collect_sorted_tuples,
    with_colliding_columns,
)
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return with_colliding_columns(make_df(spark, DOCUMENT_SCHEMA, full_rows))


def test_each_stage_removes_its_target_and_preserves_edge_case_rows(spark, sample_data):
    benchmark_text = jobs.read_table(spark, sample_data, "benchmark").first().text
    original = generate_words(300, 2)
    format_secret = 'set token = "{}" first'.format
    rows = [
        (1, text_of(generate_words(40, 1), "you stupid worthless idiot".split())),
        (2, text_of(original)),
        (3, text_of(replace_words(original, [100, 200]))),
        (4, f"{text_of(generate_words(40, 4))} {benchmark_text}"),
        (5, format_secret("9f2c41d07be6a3558c1e0d4b7a69f3e2815cd0ab")),
        *EDGE_CASE_ROWS,
    ]
    deduplicated = {doc_id: text for doc_id, text in rows if doc_id not in (None, 1, 3)}
    clean = {doc_id: text for doc_id, text in deduplicated.items() if doc_id != 4}
    expected_by_stage = [
        rows[1:],
        deduplicated.items(),
        clean.items(),
        (clean | {5: format_secret("[REDACTED]")}).items(),
    ]

    docs = make_documents_df(spark, rows)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs = checkpoint(stage(spark, docs, sample_data), name)
        expected_df = make_documents_df(spark, expected)
        assert (docs.dtypes, collect_sorted_tuples(docs)) == (
            expected_df.dtypes,
            collect_sorted_tuples(expected_df),
        )
    packed_df = corpus_pipeline.pack(spark, docs, sample_data)
    assert collect_sorted_tuples(packed_df.filter("start = 0"), "doc_id") == sort_rows(
        zip(clean)
    )


@pytest.mark.parametrize("name", ["decontamination", "secrets", "packing"])
def test_downstream_stages_preserve_null_and_duplicate_ids(spark, small_data, name):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_data)
    if name == "packing":
        result = result.filter("start = 0").select("doc_id")
        docs = docs.select("doc_id")
    assert collect_sorted_tuples(result) == collect_sorted_tuples(docs)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, small_data, name, stage):
    assert (
        checkpoint(stage(spark, make_documents_df(spark, []), small_data), name).count()
        == 0
    )


def test_packed_sample_corpus_excludes_benchmark_leaks_and_duplicates(
    spark, small_data
):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, small_data).collect()
    }
    texts = load_sample_texts(spark, small_data)
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
    contaminated_ids = {
        row.doc_id for row in jobs.benchmark_leaks(spark, small_data).collect()
    }
    assert contaminated_ids and packed_ids.isdisjoint(contaminated_ids)
