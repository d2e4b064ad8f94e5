import math

import numpy as np
import pytest

from demandcast.llm import jobs, neighbours
from demandcast.llm.neighbours import (
    build_index,
    exact_neighbours,
    recall,
    search_index,
)
from demandcast.llm.pruned_graph import NO_EDGE, Pruner, scale_to_float32, build_graph
from tests.llm.made_up import with_colliding_columns
from tests.support import make_df


def make_vectors_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: math.sumprod(vectors[query_id], v)
            for i, v in vectors.items()
            if i != query_id
        }
        nearest_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(nearest_ids, 1)
        ]
    return results


def generate_vectors(kind: str, n: int = 1500) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n, 32))
    return {
        "even": noise,
        "uneven lengths": noise * rng.lognormal(0, 1, (n, 1)),
        "clusters": noise[rng.integers(20, size=n)] + 0.05 * noise,
        "a third in one spot": np.where(
            np.arange(n)[:, None] % 3, noise, noise[0] + 0.01 * noise
        ),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["even", "uneven lengths", "clusters", "a third in one spot"]
)
def test_graph_is_fully_reachable_with_at_least_90_percent_recall(kind):
    points = scale_to_float32(generate_vectors(kind))
    graph = build_graph(points, degree=32, width=48, alpha=1.2)
    assert graph.reachable().all() and graph.edges.shape[1] == 32
    beams, _ = graph.search(points[::10], 64)
    nearest_ids = np.argsort(-points[::10] @ points.T, 1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, beam).mean()
                for expected, beam in zip(nearest_ids, beams)
            ]
        )
        >= 0.9
    )


def test_pruning_drops_occluded_candidate_unless_alpha_is_relaxed():
    angles = np.array([0, 0.1, 0.5, -0.6])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[3, 2, 1, 1, 0, NO_EDGE]])
    assert Pruner(points, 3, 1.2).prune(node, candidates).tolist() == [[1, 3, NO_EDGE]]
    assert Pruner(points, 3, 1.3).prune(node, candidates).tolist() == [[1, 3, 2]]


def test_finds_nearest_neighbours_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 30)
    vectors_by_id = dict(enumerate(generate_vectors("even").tolist()))
    vectors_df = make_vectors_df(spark, vectors_by_id.items())
    index_df = build_index(vectors_df, shard_rows=600)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert sorted(i for row in index_df.collect() for i in row.vec_ids) == list(
        vectors_by_id
    )

    exact_df = exact_neighbours(index_df, queries_df, 10)
    expected = brute_force_neighbours(vectors_by_id, range(0, 1500, 20), 10)
    assert np.allclose(sorted(exact_df.collect()), expected, rtol=1e-12)
    assert recall(search_index(index_df, queries_df, 10), exact_df) >= 0.9
    assert recall(exact_df.filter("rank <= 4"), exact_df) == pytest.approx(0.4)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        0: [1, 2, 0],
        5: [3, 1, 0],
        4: [3, 1, 0],
        3: [1, 2, 9],
        6: [-1, 0, 0],
        7: [0, 2, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
        [-math.inf, 1, 1],
    ]
    rows = [
        *(valid_vectors | {6: [-1]}).items(),
        (7, [0, 1, 0]),
        (0, [1, 2, 0]),
        (None, [9, 9, 9]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = search_index(build_index(vectors_df, shard_rows=2), vectors_df, 20)
    assert sorted(result_df.collect()) == brute_force_neighbours(
        valid_vectors, sorted(valid_vectors), 20
    )


def test_duplicate_vectors_return_smallest_ids_excluding_query(spark):
    vectors_df = make_vectors_df(spark, [(i, [0.1, 0.7]) for i in range(500)])
    result_df = search_index(
        build_index(vectors_df, shard_rows=200), vectors_df.filter("vec_id = 1"), 3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    index_df = build_index(empty_df)
    assert search_index(index_df, make_vectors_df(spark, [(0, [1.0])]), 3).count() == 0
    assert search_index(index_df, empty_df, 3).count() == 0


def test_job_has_at_least_90_percent_recall_on_sample_data(spark, large_data):
    embeddings_df = jobs.read_table(spark, large_data, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors_by_id = dict(embeddings_df.collect())
    expected = brute_force_neighbours(
        vectors_by_id, [i for i in vectors_by_id if i % 20 == 0], 20
    )
    actual = jobs.nearest_neighbours(spark, large_data).collect()
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.sumprod(vectors_by_id[query_id], vectors_by_id[vec_id]), rel=1e-12
        )
