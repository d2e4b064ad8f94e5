import random
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import anchors, contexts, jobs, shelves
from demandcast.llm.chaining import (
    GAP_COST,
    DiagonalRun,
    align_chain,
    banded_distance,
    find_collinear_chains,
    edit_distance,
)
from demandcast.llm.contexts import assign_context_partitions
from demandcast.llm.passages import remove_passages, find_repeated_passages
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    load_sample_texts,
    replace_words,
    text_of,
    collect_sorted_tuples,
)

SPAN_COLUMNS = (
    "doc_id",
    "first_word",
    "end_word",
    "source_doc_id",
    "source_first_word",
    "n_edits",
)
WORDS = st.lists(st.integers(0, 3), max_size=12)
RUNS = st.builds(
    DiagonalRun, st.integers(0, 200), st.integers(0, 200), st.integers(0, 20)
)


def assert_sound_and_complete(passages, texts: dict[int, str]) -> None:
    """Assert that reported similarities hold and that every exact repeat overlaps a passage."""
    words = {
        doc_id: text.encode().lower().split() for doc_id, text in sorted(texts.items())
    }
    covered = {doc_id: set() for doc_id in words}
    for row in passages:
        passage = words[row.doc_id][row.first_word : row.end_word]
        source = words[row.source_doc_id][row.source_first_word : row.source_end_word]
        assert (row.source_doc_id, row.source_first_word) < (row.doc_id, row.first_word)
        assert len(passage) >= 50
        assert edit_distance(passage, source) <= row.n_edits and row.identity >= 0.8
        covered[row.doc_id].update(range(row.first_word, row.end_word))
    first_seen = {}
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            first = first_seen.setdefault(
                hash(tuple(doc_words[start : start + 50])), (doc_id, start)
            )
            if first <= (doc_id, start - 50):
                assert not covered[doc_id].isdisjoint(range(start, start + 50))


def brute_force_passages(text: list[str], source: list[str]) -> set[tuple[int, int]]:
    """Return all spans of ``text`` matching ``source``, by full alignment from each shared bigram."""
    word_matches = np.equal.outer(text, source)
    spans = set()
    bigram_matches = word_matches[:-1, :-1] & word_matches[1:, 1:]
    for x, y in zip(*np.nonzero(bigram_matches[: max(len(text) - 49, 0)])):
        row = offsets = np.arange(len(source) - y + 1)
        for n, matches in enumerate(word_matches[x:, y:], 1):
            row = np.append(n, np.minimum(row[:-1] + ~matches, row[1:] + 1))
            row = np.minimum.accumulate(row - offsets) + offsets
            if n >= 50 and (5 * row[2:][bigram_matches[x + n - 2, y:]] <= n).any():
                spans.add((x, x + n))
    return spans


@given(WORDS, WORDS)
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for n, a in enumerate(left, 1):
        prev_row, row = row, [n]
        for m, b in enumerate(right):
            row.append(min(prev_row[m] + (a != b), prev_row[m + 1] + 1, row[m] + 1))
    assert (
        edit_distance(left, right)
        == banded_distance(left, right, budget=row[-1])
        == row[-1]
    )
    assert banded_distance(left, right, budget=row[-1] - 1) == max(
        len(left), len(right)
    )


def test_aligns_long_gap_without_seeds():
    source = list(range(12_000))
    text = [word + 20_000 * (word % 6 == 3) for word in source]
    del text[7_000]
    [passage] = align_chain(
        text, source, [DiagonalRun(0, 0, 0), DiagonalRun(11_997, 11_998, 0)], 0.8
    )
    assert passage == (0, 11_999, 0, 12_000, 2_001)


def test_shard_emits_one_record_for_seed_shared_by_all_documents():
    n_texts = 50_000
    words = np.full(2 * n_texts, 7, np.uint32)
    bounds = 2 * np.arange(n_texts + 1)
    shard = shelves.DocumentShard(
        words, bounds, 5 + np.arange(n_texts), number=3, n_shelves=9
    )
    index = bounds[:-1] + 1
    seed_records = shelves.build_seed_records(
        shard, shelves.Seeds(index, shard.grams([0])[index])
    )
    query_indices, postings = shard.holders(shard.grams([0])[:1], seed_records)
    assert seed_records.nbytes < 100 and query_indices.tolist() == [0]
    assert postings[["doc_id", "place", "count"]].tolist() == [(5, 1, n_texts)]


def test_skewed_group_is_split_and_only_open_partition_is_paired_with_all(spark):
    constant_cols = [
        f"0 AS `{name}`" for name in ("block", "anchor", "open_first", "first", "end")
    ]
    doc_cols = (
        "id AS doc_id",
        "40 AS n_seeds",
        "1 AS grounds",
        "if(id % 100 = 99, 9, 0) AS open_end",
    )
    partitioned_df, n_tasks = assign_context_partitions(
        spark.range(40_000).selectExpr(*constant_cols, *doc_cols)
    )
    open_partition, *closed_partitions = sorted(
        partitioned_df.groupBy("part", "n_partners").count().collect()
    )
    assert open_partition == (0, 21, 400) and len(closed_partitions) == 20 <= n_tasks
    assert all(
        n_partners == 1 and size < 2_200 for _, n_partners, size in closed_partitions
    )


@settings(deadline=None)
@given(st.lists(RUNS, min_size=1, max_size=8).map(sorted))
def test_first_chain_has_optimal_score(runs):
    def score(chain) -> float:
        gaps = [
            (b.x - a.x - a.length, b.y - a.y - a.length) for a, b in pairwise(chain)
        ]
        if any(min(gap) <= 0 for gap in gaps):
            return 0
        return sum(run.length + 6 for run in chain) - GAP_COST * sum(map(sum, gaps))

    best_score = max(
        score(chain) for n in range(len(runs)) for chain in combinations(runs, n + 1)
    )
    chains = list(find_collinear_chains(runs, seed_words=6))
    assert (chains[0][0], score(chains[0][1])) == pytest.approx(
        (best_score, best_score)
    )
    assert sorted(run for _, chain in chains for run in chain) == runs


def test_finds_spans_of_exact_edited_and_reordered_passages(spark):
    shared = generate_words(120, 1)
    other = generate_words(70, 2)
    edited = replace_words(shared, [20, 21, 95])
    rows = [
        (1, text_of(generate_words(10, 3), shared, other)),
        (2, text_of(generate_words(7, 4), shared[:50], generate_words(9, 5))),
        (3, text_of(generate_words(7, 6), shared[:49], generate_words(9, 7))),
        (4, text_of(edited[:45], ["two", "more"], edited[45:70], edited[71:])),
        (5, text_of(other, shared).replace("a", "A").replace(" ", "\n")),
        (6, text_of(shared[:55], generate_words(80, 8), other[15:])),
    ]
    assert collect_sorted_tuples(
        find_repeated_passages(make_documents_df(spark, rows)), *SPAN_COLUMNS
    ) == [
        (2, 7, 57, 1, 10, 0),
        (4, 0, 121, 1, 10, 6),
        (5, 0, 70, 1, 130, 0),
        (5, 70, 190, 1, 10, 0),
        (6, 0, 55, 1, 10, 0),
        (6, 135, 190, 1, 145, 0),
    ]


def test_earlier_fragments_and_periodic_text_do_not_mask_repeats(spark):
    rng = random.Random(0)
    shared = generate_words(60, 1)
    lines = [generate_words(rng.randint(5, 30), 50 + n) for n in range(4)] + [
        ["la"] * 30,
        ["a", "b"] * 9,
    ]
    texts = [
        *(text_of(shared[start : start + 30]) for start in (0, 15, 30)),
        *(
            text_of(generate_words(5, n), shared, generate_words(5, -n))
            for n in range(10, 40)
        ),
        *(text_of(*rng.choices(lines, k=6)) for _ in range(60)),
        text_of(replace_words(shared, [30])),
    ]
    passages = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert_sound_and_complete(passages, dict(enumerate(texts)))
    exact_matches = sorted(
        (row.doc_id, row.source_doc_id, *row[2:4])
        for row in passages
        if row.doc_id < 33
    )
    assert exact_matches == [(n, 3, 5, 65) for n in range(4, 33)]
    edited_matches = [
        tuple(row[name] for name in SPAN_COLUMNS)
        for row in passages
        if row.doc_id == 93
    ]
    assert edited_matches == [(93, 0, 60, 3, 5, 1)]


def test_finds_source_when_many_earlier_documents_share_its_lines(spark, monkeypatch):
    monkeypatch.setattr("demandcast.llm.contexts.PART_WEIGHT", 1_000)
    lines = [generate_words(20, n) for n in range(15)]
    shared = [word for line in lines for word in line]
    # Synthetic data: the lines reversed and separated by filler, then in order, then with edits.
    texts = [
        *(
            text_of(*(line + [f"gap{n}"] * 30 for line in lines[::-1]))
            for n in range(90)
        ),
        *[text_of(shared)] * 2,
        text_of(replace_words(shared, range(30, 300, 30))),
    ]
    passages_df = find_repeated_passages(
        make_documents_df(spark, enumerate(texts)), shelf_bytes=50_000
    )
    assert collect_sorted_tuples(passages_df, *SPAN_COLUMNS) == [
        (91, 0, 300, 90, 0, 0),
        (92, 0, 300, 90, 0, 9),
    ]


def test_oversized_steps_run_in_multiple_passes_with_same_result(spark, monkeypatch):
    def record_pass_sizes(module, name: str, size_expr: str) -> list[int]:
        sizes, original_fn = [], getattr(module, name)

        def spy(*args):
            for pass_df in original_fn(*args):
                sizes.append(pass_df.selectExpr(size_expr).first()[0] or 0)
                yield pass_df

        monkeypatch.setattr(module, name, spy)
        return sizes

    # Synthetic data: sources with a line in common, and copies that keep only short seeds.
    line = generate_words(40, 999)
    sources = [generate_words(200, n) for n in range(40)]
    texts = [text_of(source, line) for source in sources]
    texts += [
        text_of(replace_words(words, range(2, 200, 5), n))
        for n, words in enumerate(sources)
    ]
    # Each fragment forms its own block, so the texts that concatenate them produce many pairs.
    fragments = [generate_words(4, 100 + n) for n in range(100)]
    texts += [*map(text_of, fragments), text_of(*fragments), text_of(*fragments[::-1])]
    docs = make_documents_df(spark, enumerate(texts))
    monkeypatch.setattr(contexts, "PART_WEIGHT", 500)
    single_pass_spans = collect_sorted_tuples(
        find_repeated_passages(docs, shelf_bytes=50_000), *SPAN_COLUMNS
    )
    assert {(row[0], row[3]) for row in single_pass_spans} == {
        (40 + n, n) for n in range(40)
    }

    monkeypatch.setattr(shelves, "SINGLE_PASS_BYTES", 1)
    pair_bytes = record_pass_sizes(anchors, "pair_passes", "sum(length(pairs))")
    tile_rows = record_pass_sizes(contexts, "tile_passes", "count(*)")
    assert (
        collect_sorted_tuples(
            find_repeated_passages(docs, shelf_bytes=50_000), *SPAN_COLUMNS
        )
        == single_pass_spans
    )
    assert 0 < max(pair_bytes) < 0.6 * sum(pair_bytes) and 0 < max(
        tile_rows
    ) < 0.3 * sum(tile_rows)


def test_cleanup_removes_only_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    text = text_of(generate_words(80, 1))
    docs = make_documents_df(spark, [(1, text), (2, text)])
    before = set(checkpoint_dir.iterdir())
    passages_df = find_repeated_passages(docs)
    after = set(checkpoint_dir.iterdir())
    remaining = {path.name.rpartition("-")[0] for path in after - before}
    assert before <= after and remaining == {"repeated-ids", "matches", "passages"}
    assert collect_sorted_tuples(passages_df, *SPAN_COLUMNS) == [(2, 0, 80, 1, 0, 0)]


def test_finds_short_passages_within_edit_limit_regardless_of_edit_positions(spark):
    rng = random.Random(0)
    cases = [
        (50, range(2, 50, 5)),
        (50, range(20, 30)),
        (60, range(2, 14)),
        (99, range(4, 99, 5)),
    ]
    cases += [(n, rng.sample(range(2, n - 2), n // 5)) for n in range(50, 101)]
    over_limit_case = (50, range(4, 48, 4))
    rows = []
    # The copies are deliberately corrupted.
    for n, (length, edit_positions) in enumerate([*cases, over_limit_case]):
        shared = generate_words(length, n)
        rows.append(
            (
                n,
                text_of(
                    generate_words(n, 100 + n), shared, generate_words(20, 200 + n)
                ),
            )
        )
        rows.append(
            (
                100 + n,
                text_of(
                    generate_words(30, 300 + n),
                    replace_words(shared, edit_positions, n),
                ),
            )
        )
    passages = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert_sound_and_complete(passages, dict(rows))
    assert sorted(row[:2] for row in passages) == [
        (100 + n, n) for n in range(len(cases))
    ]


def test_edited_passages_overlap_all_brute_force_spans(spark):
    rng, rows, expected = random.Random(1), [], {}
    # Corrupt copies to around the edit limit. Every third follows its source in the same document.
    for n in range(0, 180, 2):
        source = generate_words(rng.randint(50, 85), n)
        copy = list(source)
        edit_positions = rng.sample(
            range(len(copy)), len(copy) // 5 + rng.randint(-2, 3)
        )
        for pos in sorted(edit_positions, reverse=True):
            copy[pos : pos + 1] = rng.choice([[], [f"new{n}"], [f"new{n}", copy[pos]]])
        prefix = (
            generate_words(20, -n - 5) if n % 3 else source + generate_words(20, -n - 5)
        )
        rows += [(n, text_of(source) if n % 3 else ""), (n + 1, text_of(prefix, copy))]
        if spans := brute_force_passages(copy, source):
            expected[n + 1] = [
                (len(prefix) + start, len(prefix) + end) for start, end in spans
            ]
    passages = find_repeated_passages(
        make_documents_df(spark, rows), shelf_bytes=30_000
    ).collect()
    assert_sound_and_complete(passages, dict(rows))
    assert 20 < len(expected) < 80
    for doc_id, spans in expected.items():
        doc_passages = [row for row in passages if row.doc_id == doc_id]
        for start, end in spans:
            assert any(
                row.first_word < end and start < row.end_word for row in doc_passages
            )


def test_detection_and_removal_handle_edge_cases_and_intra_document_repeats(spark):
    suffix = text_of(LONG_TEXT.split()[-60:])
    repeated = text_of(generate_words(60, 7))
    line = generate_words(7, 8)
    rows = [*EDGE_CASE_ROWS, *[(1_000, f"Él dijo:  {suffix}\nFin")] * 2, (None, suffix)]
    rows += [
        (1_001, f"{repeated} and {repeated}"),
        (1_002, text_of(line * 900)),
        (1_003, "la " * 99),
    ]
    docs = make_documents_df(spark, rows)
    passages_df = find_repeated_passages(docs)
    assert collect_sorted_tuples(passages_df, *SPAN_COLUMNS) == [
        (1_000, 2, 62, 904, 119_940, 0),
        (1_001, 61, 121, 1_001, 0, 0),
        (1_002, 56, 6_300, 1_002, 0, 0),
    ]
    trimmed = {
        1_000: "Él dijo:  \nFin",
        1_001: f"{repeated} and ",
        1_002: text_of(line * 8) + " ",
    }
    expected = {doc_id: text or "" for doc_id, text in rows if doc_id} | trimmed
    assert (
        dict(remove_passages(docs, passages_df.union(passages_df)).collect())
        == expected
    )


def test_empty_input_returns_no_passages(spark):
    docs = make_documents_df(spark, [])
    passages_df = find_repeated_passages(docs)
    assert passages_df.count() == remove_passages(docs, passages_df).count() == 0


def test_job_finds_all_exact_repeats_in_sample_data(spark, sample_data):
    texts = load_sample_texts(spark, sample_data)
    passages = jobs.repeated_passages(spark, sample_data).collect()
    assert any(row.n_edits for row in passages)
    assert_sound_and_complete(passages, texts)
