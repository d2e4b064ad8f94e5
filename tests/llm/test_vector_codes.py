import hashlib
import math

import numpy as np
import pytest

from demandcast.llm import cover_tree
from demandcast.llm.cover_tree import BASE, CoverTree, build_tree
from demandcast.llm.vector_codes import compress_vectors, decode_vectors, encode_vectors
from tests.llm.made_up import sort_rows, collect_sorted_tuples, with_colliding_columns
from tests.support import make_df


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows).coalesce(2)
    return with_colliding_columns(df).selectExpr(
        "*", "'clash' AS code", "'clash' AS trees"
    )


def generate_clustered_points(
    n_points: int, spread: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-1000, 1000, (20, 6))
    noise = rng.integers(-spread, spread + 1, (n_points, 6))
    return centroids[rng.integers(20, size=n_points)] + noise, centroids


def reference_nearest_centroid(point, centroids) -> tuple[int, int]:
    sq_distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return sq_distances.index(min(sq_distances)), min(sq_distances)


def reference_kmeans(rows, n_parts: int, width: int, n_entries: int, n_rounds: int):
    """Compute codes, errors and codebooks by brute-force k-means per subspace, in Python integers."""
    padded = [
        [math.floor(1024 * x) for x in vector] + [0] * n_parts * width
        for _, vector in rows
    ]
    codebooks, subspace_results = [], []
    for subspace in range(n_parts):
        points = [
            vector[subspace * width : (subspace + 1) * width] for vector in padded
        ]
        codebook = points[:n_entries]
        for _ in range(n_rounds):
            labels = [
                reference_nearest_centroid(point, codebook)[0] for point in points
            ]
            for index in set(labels):
                cluster_points = [
                    point for point, label in zip(points, labels) if label == index
                ]
                codebook[index] = [
                    sum(values) // len(cluster_points)
                    for values in zip(*cluster_points)
                ]
        codebooks.append(codebook)
        subspace_results.append(
            [reference_nearest_centroid(point, codebook) for point in points]
        )
    encodings = [
        list(zip(*vector_results)) for vector_results in zip(*subspace_results)
    ]
    return [
        (row[0], bytes(code), sum(errors))
        for row, (code, errors) in zip(rows, encodings)
    ], codebooks


def test_child_nodes_partition_parent_with_smaller_radii():
    points, _ = generate_clustered_points(2_000, spread=60)
    tree = CoverTree.from_bytes(build_tree(points).to_bytes())
    assert (points[tree.rows] == tree.points).all() and len(set(tree.rows)) == len(
        points
    )
    for node, (start, end) in enumerate(zip(tree.firsts, tree.ends)):
        distances = np.linalg.norm(tree.points[start:end] - tree.points[start], axis=1)
        assert distances.max() == pytest.approx(tree.radii[node])
        if len(children := np.arange(*tree.children[node : node + 2])):
            assert [start, *tree.ends[children]] == [*tree.firsts[children], end]
            assert tree.radii[children].max() <= tree.radii[node] / BASE


def test_assigns_unambiguous_subtrees_without_per_point_comparisons(monkeypatch):
    (points, centroids), comparison_counts = (
        generate_clustered_points(5_000, spread=5),
        [],
    )
    original_fn = cover_tree._squared_distances

    def spy(left, right):
        comparison_counts.append(len(left) * len(right))
        return original_fn(left, right)

    monkeypatch.setattr(cover_tree, "_squared_distances", spy)
    assert len(build_tree(points).assign(centroids).firsts) < 100
    assert sum(comparison_counts) < 0.02 * len(points) * len(centroids)


@pytest.mark.parametrize(
    ("largest", "width"), [(2, 3), (300, 40), (2**27, 3), (2**39, 3)]
)
def test_cover_tree_matches_brute_force_on_ties_and_large_values(largest, width):
    points = np.random.default_rng(1).integers(-largest, largest, (400, width))
    centroids = np.concatenate([points[:12], points[:3]])
    expected = [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]
    tree = build_tree(points)
    assert list(zip(*tree.nearest(centroids))) == expected
    for index, total in enumerate(tree.totals(centroids)):
        cluster_points = points[[nearest == index for nearest, _ in expected]]
        assert total.tolist() == [*cluster_points.sum(0), len(cluster_points)]


def test_codes_match_reference_kmeans_on_edge_case_rows(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (0, [-0.0004] * 5),
        (0, [0.25] * 5),
        (1, []),
        (2, [0.5]),
        *[(3, [0.25] * 5)] * 40,
    ]
    valid_rows += [(n, rng.normal(0, 0.3, 5).tolist()) for n in range(4, 200)] + [
        (None, [0.1] * 5)
    ]
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [math.nan] * 9),
        (-4, [-math.inf]),
    ]
    vectors = make_vectors_df(spark, invalid_rows + valid_rows[::-1])
    codes, codebooks = compress_vectors(
        vectors, n_parts=2, n_entries=50, n_rounds=2, tree_rows=70
    )

    expected, expected_codebooks = reference_kmeans(
        valid_rows, n_parts=2, width=3, n_entries=50, n_rounds=2
    )
    assert codes.columns == [
        *vectors.drop("embedding", "code").columns,
        "code",
        "error",
    ]
    assert collect_sorted_tuples(codes, "vec_id", "code", "error") == sort_rows(
        expected
    )
    serialized = ",".join(
        str(value)
        for codebook in expected_codebooks
        for centroid in codebook
        for value in centroid
    )
    assert codebooks.sha256 == hashlib.sha256(serialized.encode()).hexdigest()

    reencoded = encode_vectors(decode_vectors(codes, codebooks), codebooks)
    assert collect_sorted_tuples(reencoded, "error") == [(0,)] * len(valid_rows)


def test_null_vectors_return_no_codes_and_overflow_raises(spark):
    codes, codebooks = compress_vectors(make_vectors_df(spark, [(1, None)]), n_rounds=1)
    assert codes.collect() == [] and codebooks.sha256 == hashlib.sha256().hexdigest()
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_vectors_df(spark, [(1, [-3e38])]))
