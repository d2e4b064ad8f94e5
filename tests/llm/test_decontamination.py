import random
import re
from itertools import combinations

import numpy as np
import pytest

from demandcast.llm import decontamination, jobs
from demandcast.llm.decontamination import (
    MatchTolerance,
    find_benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    replace_words,
    text_of,
    collect_sorted_tuples,
    with_colliding_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = generate_words(30, seed=1)


def make_benchmark_df(spark, rows):
    return with_colliding_columns(make_df(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_matches_windows_with_at_most_two_substitutions(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    rows = [
        (
            n,
            text_of(
                generate_words(n % 20, 10 + n),
                replace_words(BENCHMARK_ITEM[9:22], positions),
                generate_words(n % 3, -n - 9),
            ),
        )
        for n, positions in enumerate(edits)
    ]
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, text_of(BENCHMARK_ITEM))]),
    )
    expected = []
    for n, positions in enumerate(edits):
        first, *_, last = unchanged = sorted(set(range(13)) - set(positions))
        if len(positions) <= 2:
            expected.append(
                (n, 9 + first, last - first + 1, last - first + 1 - len(unchanged))
            )
    assert collect_sorted_tuples(
        overlaps, "doc_id", "first_word", "n_words", "n_substituted"
    ) == sort_rows(expected)


def overlaps_brute_force(item: list[str], text: list[str]) -> bool:
    """Return whether the item overlaps the text, checking every alignment."""
    if len(item) < 4:
        return item == text
    for offset in range(-len(item), len(text)):
        matches = [
            0 <= n < len(text) and text[n] == word
            for n, word in enumerate(item, offset)
        ]
        if len(item) >= 13:
            if any(sum(matches[n : n + 13]) >= 11 for n in range(len(item))):
                return True
        elif all(matches) or (
            sum(matches) == len(item) - 1 >= 9 and matches[0] and matches[-1]
        ):
            return True
    return False


def test_overlaps_match_brute_force_across_item_lengths(spark):
    rng = random.Random(0)
    items = {size: generate_words(size, size) for size in range(1, 19)}
    cases = [
        (n, positions)
        for n in range(1, 13)
        for k in range(3)
        for positions in combinations(range(n), k)
    ]
    cases += [
        (n, rng.sample(range(n), rng.randint(2, 5))) for n in [*range(13, 19)] * 15
    ]
    texts = [
        generate_words(n % 5, 20 + n)
        + replace_words(items[size], positions)[n % 7 == 6 :]
        + generate_words(n % 3, -n - 9)
        for n, (size, positions) in enumerate(cases)
    ]
    benchmark = make_benchmark_df(
        spark, [(size, text_of(item)) for size, item in items.items()]
    )
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, enumerate(map(text_of, texts))), benchmark
    )
    expected = [
        (n, i)
        for n, words in enumerate(texts)
        for i in items
        if overlaps_brute_force(items[i], words)
    ]
    assert len(expected) > 50 and collect_sorted_tuples(
        overlaps, "doc_id", "item_id"
    ) == sort_rows(expected)


def test_matches_short_and_unsegmented_items_but_not_near_misses(spark):
    chinese = "小明有五个苹果他给了小红两个然后又买了三个请问他现在有几个"
    items = [
        "What is the capital of France?",
        "One of the best friends",
        "Name four noble gases",
    ]
    items += [chinese, "法国的首都是哪里？", "เมืองหลวงของฝรั่งเศสคืออะไร", "Yes"]
    expected_item_by_text = {
        "So what is the capital of Peru?": None,
        "She is one of my best friends.": None,
        "First, name four noble gases!": 2,
        f"练习题如下{chinese}请写出过程": 3,
        f"题目：{chinese.replace('五', '八').replace('苹果', '橘子')}？": 3,
        f"故事里{chinese[:15]}就回家了": None,
        "quiz1法国的首都是哪里呢": 4,
        "秘鲁的首都是哪里？": None,
        "คำถามเมืองหลวงของฝรั่งเศสคืออะไรครับ": 5,
        "เมืองหลวงของเปรูคืออะไร": None,
        "yes.": 6,
        "Yes, it rains.": None,
    }
    docs = make_documents_df(spark, enumerate(expected_item_by_text))
    benchmark = make_benchmark_df(spark, enumerate(items))
    overlaps = sorted(find_benchmark_overlaps(docs, benchmark).collect())
    assert [row[:2] for row in overlaps] == [
        pair for pair in enumerate(expected_item_by_text.values()) if pair[1]
    ]
    assert (
        list(expected_item_by_text)[3][overlaps[1].start_char : overlaps[1].end_char]
        == chinese
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        MatchTolerance(masks=("1111111",))


def test_handles_edge_case_documents_and_items(spark):
    short_item = generate_words(7, 2)
    tiny_item = generate_words(3, 3)
    reformatted = "”, “".join(BENCHMARK_ITEM).replace("é", "É")
    items = [
        (1, text_of(BENCHMARK_ITEM)),
        (1, text_of(BENCHMARK_ITEM)),
        (None, text_of(short_item)),
        (3, text_of(tiny_item)),
    ]
    items += [(4, None), (5, "")]
    contaminated = [
        (1, f"{LONG_TEXT} “{reformatted}” end"),
        *[(2, text_of(short_item))] * 2,
        (3, text_of(tiny_item)),
        (908, text_of(BENCHMARK_ITEM, BENCHMARK_ITEM)),
        (None, text_of(BENCHMARK_ITEM[:11])),
    ]
    clean = [
        (7, text_of(tiny_item, ["more"])),
        (4, text_of(short_item[1:])),
        (5, text_of(BENCHMARK_ITEM[:10])),
    ]
    clean += [(6, text_of(BENCHMARK_ITEM[10:20])), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, contaminated + clean)
    benchmark = make_benchmark_df(spark, items)

    overlaps = find_benchmark_overlaps(docs, benchmark).collect()
    matched_spans = [
        (doc_id, item_id, dict(contaminated)[doc_id][start:end])
        for doc_id, item_id, start, end, *_ in overlaps
    ]
    assert sort_rows(matched_spans) == [
        (1, 1, reformatted),
        (2, None, text_of(short_item)),
        (3, 3, text_of(tiny_item)),
        *[(908, 1, text_of(BENCHMARK_ITEM))] * 2,
        (None, 1, text_of(BENCHMARK_ITEM[:11])),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert collect_sorted_tuples(decontaminated, "doc_id", "text") == sort_rows(clean)


def test_region_length_is_bounded_for_long_hit_spans():
    core_starts, starts, ends = decontamination.split_into_regions(
        np.array([5, 90]), np.array([60, 10**6]), 40
    )
    assert (core_starts[0], starts[0], ends[0], ends[-1]) == (5, 5, 60, 10**6)
    assert (ends - starts).max() == decontamination.REGION_WORDS + 2 * 40


def test_benchmark_dump_matches_each_item_once_in_full(spark):
    items = [(n, text_of(generate_words(13 + n % 60, 100 + n))) for n in range(2_000)]
    dump = "\n".join(text for _, text in items)
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, [(1, dump)]), make_benchmark_df(spark, items)
    ).collect()
    assert (
        sorted((row.item_id, dump[row.start_char : row.end_char]) for row in overlaps)
        == items
    )


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, text_of(BENCHMARK_ITEM))]
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_job_finds_benchmark_items_in_sample_documents(spark, sample_data):
    def load_normalised_texts(table: str) -> list[tuple[int, str]]:
        rows = jobs.read_table(spark, sample_data, table).collect()
        return [
            (row[0], " ".join(["", *re.findall(r"\w+", row.text.lower()), ""]))
            for row in rows
        ]

    items = load_normalised_texts("benchmark")
    expected = {
        (d, i)
        for d, text in load_normalised_texts("documents")
        for i, item in items
        if item in text
    }
    actual = {row[:2] for row in jobs.benchmark_leaks(spark, sample_data).collect()}
    assert expected and actual == expected
