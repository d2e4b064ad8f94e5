import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandcast.llm import hyperminhash, jobs
from demandcast.llm.components import connected_components
from demandcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    load_sample_texts,
    replace_words,
    text_of,
    collect_sorted_tuples,
)
from tests.support import make_df


def brute_force_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    groups = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
        shingle_sets[doc_id], groups[doc_id] = shingles, {doc_id}
        for other_id, overlap in Counter(
            i for shingle in shingles for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sort_rows(
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i in texts
    )


def sketches(*hash_sets: np.ndarray) -> np.ndarray:
    sizes = np.array([len(hashes) for hashes in hash_sets])
    return hyperminhash.build_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]), sizes
    )


def random_hashes(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int(("00000011" + "0001" + "1010101010").ljust(64, "1"), 2)
    registers = sketches(np.array([min_hash, min_hash + 2**54], np.uint64))[0]
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(int(registers[3]), 1024) == (4, 0b1010101010)


@pytest.mark.parametrize("size", [45, 900, 90_000])
def test_jaccard_estimate_is_close_to_true_similarity(size):
    hashes = random_hashes(size + size // 9)
    registers = sketches(hashes[:size], hashes[-size:])
    estimate, _ = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.array([size])
    )
    assert estimate[0] == pytest.approx(0.8, abs=0.075)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    registers = sketches(*random_hashes(300, 3_000))
    collision_counts = [(registers[:i] == registers[i]).sum(1) for i in range(300)]
    expected = hyperminhash.expected_collisions(3_000, np.array([3_000]))[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.1)


def test_small_disjoint_sets_share_no_band_keys():
    keys = hyperminhash.band_keys(sketches(*random_hashes(200, 3)), 6)
    assert len(np.unique(keys)) == keys.size


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((2_000, node) for node in range(1_000, 1_500)),
        (7_000, 7_000),
    ]
    roots = dict(
        connected_components(make_df(spark, "a long, b long", edges)).collect()
    )
    star_nodes = [2_000, *range(1_001, 1_500)]
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(star_nodes, 1_000)


def test_large_clusters_split_into_blocks_match_brute_force(spark):
    rng = random.Random(1)
    base_words = generate_words(120, 1)
    shared_prefix = generate_words(60, 2)
    sliding_source = generate_words(300, 3)
    variants = [
        replace_words(base_words, rng.sample(range(120), rng.randint(0, 9)), i)
        for i in range(150)
    ]
    texts = [
        *map(text_of, variants),
        *(text_of(replace_words(words, [50], "again")) for words in variants[:60]),
        *(
            text_of(shared_prefix, generate_words(rng.randint(3, 40), 100 + i))
            for i in range(100)
        ),
        *(text_of(sliding_source[start : start + 100]) for start in range(0, 200, 8)),
        *[text_of(base_words).upper()] * 100,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), block_shingles=40_000
    )
    assert collect_sorted_tuples(groups_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 5
    )


def test_handles_edge_case_rows_short_texts_and_similarity_at_threshold(spark):
    short_words = generate_words(14, 1)
    long_words = generate_words(104, 2)
    texts = [
        text_of(short_words),
        text_of(short_words[:12]),
        text_of(long_words),
        text_of(long_words[:83]),
    ]
    rows = [*enumerate([*texts, "A b", "a\tB ", "b a", "É", "é", ""]), *EDGE_CASE_ROWS]
    texts_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    docs_df = make_documents_df(spark, rows)
    actual = collect_sorted_tuples(find_near_duplicate_groups(docs_df))
    assert actual == brute_force_duplicate_groups(texts_by_id, 5)
    assert [(row[0], row[2]) for row in actual if not row[3]] == [(1, 0), (5, 4)]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    del texts_by_id[1], texts_by_id[5]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        texts_by_id.items()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_lower_thresholds_use_narrower_bands():
    assert [
        SimilarityConfig(5, threshold_pct).band_width for threshold_pct in (50, 80, 100)
    ] == [2, 6, 32]
    with pytest.raises(ValueError):
        SimilarityConfig(5, 0)


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    texts = load_sample_texts(spark, sample_data)
    assert collect_sorted_tuples(
        jobs.near_duplicates(spark, sample_data)
    ) == brute_force_duplicate_groups(texts, 4)
