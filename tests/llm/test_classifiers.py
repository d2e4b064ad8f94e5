import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import jobs, quality, toxicity
from demandcast.llm.learning import (
    Examples,
    make_minibatches,
    sigmoid,
    sample_training_data,
)
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    load_sample_texts,
    text_of,
    collect_sorted_tuples,
    with_colliding_columns,
)
from tests.support import make_df

CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality, 0.5),
    "toxicity": (toxicity.fit_toxicity, toxicity.score_toxicity, toxicity.PRIOR),
}


def make_labels_df(spark, rows):
    return with_colliding_columns(make_df(spark, "doc_id long, mark int", rows))


def assert_gradients_match(model, weights, gradients, texts, labels):
    def log_loss() -> float:
        scores = model.probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, gradient in zip(weights, gradients, strict=True):
        steepest_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss_before = log_loss()
        param[steepest_index] += 1e-4
        assert (log_loss() - loss_before) / 1e-4 == pytest.approx(
            gradient[steepest_index], rel=0.05
        )


def test_chunks_cover_every_byte_window():
    texts = [
        text_of(generate_words(99, 1))[:length]
        for length in (4, 90, 99, 100, 195, 196, 700)
    ]
    chunks, bounds = quality.split_into_chunks(pa.array(texts))

    def extract_windows(data: bytes) -> set[bytes]:
        return {data[n : n + 4] for n in range(len(data) - 3)}

    for text, text_chunks in zip(texts, np.split(chunks, bounds[1:-1])):
        chunk_windows = (
            extract_windows(bytes(chunk).rstrip(quality.PADDING))
            for chunk in text_chunks
        )
        assert set().union(*chunk_windows) == extract_windows(text.encode())


def test_network_matches_naive_convolution(spark):
    rng = np.random.default_rng(0)
    network = quality.ByteNetwork.untrained(5, 4, -0.2, rng)
    network.output[:] = rng.normal(size=8)

    def reference_score(text: str) -> float:
        data = text.encode().ljust(99, quality.PADDING)
        chunk_features = []
        for start in [*range(0, len(data) - 99, 96), len(data) - 99]:
            windows = [data[offset : offset + 4] for offset in range(start, start + 96)]
            activations = [
                sum(network.filters[n, byte] for n, byte in enumerate(w))
                for w in windows
            ]
            hidden = np.max(activations, axis=0) @ network.hidden + network.hidden_bias
            chunk_features.append(np.maximum(hidden, 0))
        pooled = np.append(
            np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)
        )
        return 1 / (1 + np.exp(0.2 - pooled @ network.output))

    texts = [text_of(generate_words(n, n)) for n in (0, 1, 12, 13, 30, 900)]
    actual = sorted(
        quality.score_quality(
            make_documents_df(spark, enumerate(texts)), network
        ).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_toxicity_job_matches_explicit_pairwise_scores(spark, small_data):
    model = jobs.toxicity_model(spark, small_data)
    texts = load_sample_texts(spark, small_data)
    for row in jobs.toxicity_scores(spark, small_data).collect():
        terms = toxicity.hash_terms(pa.array([texts[row.doc_id]]))
        _, vocab_indices, term_indices = np.intersect1d(
            model.vocabulary, terms.ids, return_indices=True
        )
        values = terms.values[term_indices]
        scaled = model.factors[:, vocab_indices] * values / np.linalg.norm(values)
        interactions = np.triu(scaled.T @ scaled, 1).sum()
        expected = sigmoid(
            model.bias[0] + model.weights[vocab_indices] @ values + interactions
        )
        assert row.score == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("n_steps", [1, 200])
def test_minibatches_sample_rows_equally_regardless_of_length(n_steps):
    lengths = np.array([330_000] * 10 + [5_000_000] + [100] * 500)
    examples = Examples(pa.array(["x" * n for n in lengths]), np.zeros(len(lengths)))
    batches = make_minibatches(examples, 24, n_steps, np.random.default_rng(0))
    sample_counts = np.bincount(np.concatenate(batches), minlength=len(lengths))
    assert 1 <= sample_counts.min() == sample_counts.max()
    assert max(len(batch) for batch in batches) <= 24
    assert max(lengths[batch[:-1]].sum() for batch in batches) < 800_000


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = quality.ByteNetwork.untrained(5, 4, 0.0, rng)
    network.output[:] = rng.normal(size=8)
    texts = pa.array([text_of(generate_words(n, n)) for n in (0, 9, 60)])
    labels = np.array([0, 1, 0])
    gradients = network.gradients(texts, labels)
    assert_gradients_match(network, network.weights, gradients, texts, labels)


def test_factorization_machine_sums_all_pairs_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["a b b c d"])
    labels = np.array([1])
    terms = toxicity.hash_terms(texts)
    weights = [np.array([-1.0]), rng.normal(size=4), rng.normal(size=(3, 4))]
    model = toxicity.FactorizationMachine(terms.ids, *weights)
    scaled = model.factors * terms.values / np.linalg.norm(terms.values)
    interactions = sum(left @ right for left, right in combinations(scaled.T, 2))
    expected = sigmoid(-1 + model.weights @ terms.values + interactions)
    assert model.probabilities(texts)[0] == pytest.approx(expected, rel=1e-5)
    gradients = model.gradients(terms._replace(ids=np.arange(4)), labels)
    assert_gradients_match(model, weights, gradients, texts, labels)


def test_factors_learn_interaction_that_linear_weights_cannot():
    # Synthetic XOR data: each word is toxic for one fictional group but not the other.
    rng = random.Random(0)
    filler = generate_words(300, 1)
    texts = []
    labels = []
    for _ in range(1600):
        word, group = rng.randrange(2), rng.randrange(2)
        pair = [("slimy", "dusty")[word], ("martians", "venusians")[group]]
        texts.append(text_of(rng.sample(filler, 20), pair))
        labels.append(word == group)
    train_examples = Examples(pa.array(texts[:1200]), np.array(labels[:1200], float))

    def accuracy(n_factors: int) -> float:
        scores = toxicity.train_machine(train_examples, n_factors).probabilities(
            pa.array(texts[1200:])
        )
        return np.mean((scores >= 0.5) == labels[1200:])

    assert accuracy(0) < 0.6 and accuracy(4) > 0.97


def test_sample_respects_limits_and_excludes_invalid_labels(spark):
    docs = make_documents_df(spark, [(n, f"text {n:5}") for n in (*range(50), 0)])
    invalid_labels = [(1, 1), (2, None), (None, 1), (40, 7), (41, None), (99, 1)]
    labels = make_labels_df(spark, [*((n, 0) for n in range(40)), *invalid_labels])

    def sample_texts(df, max_rows: int, max_bytes: int) -> list[str]:
        rows = sample_training_data(df, labels, "mark", max_rows, max_bytes).collect()
        return [row.text for row in sorted(rows, key=lambda row: row.place)]

    full_sample = sample_texts(docs, 100, 10_000)
    assert sorted(full_sample) == [f"text {n:5}" for n in range(40) if n != 1]
    assert sample_texts(docs.repartition(5), 7, 10_000) == full_sample[:7]
    assert sample_texts(docs, 100, 35) == full_sample[:3]


def test_sample_plan_scans_text_once_and_excludes_it_from_top_k(
    spark, small_data, capsys
):
    docs, labels = (
        jobs.read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    sample = sample_training_data(docs, labels, "toxic", 1_000, 50_000)
    assert 0 < sum(len(row.text.encode()) for row in sample.collect()) <= 50_000
    sample.explain()
    plan_nodes = capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()
    text_nodes = "\n".join(node for node in plan_nodes if "text#" in node)
    assert "TakeOrdered" not in text_nodes and text_nodes.count("FileScan") == 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_edge_case_rows_are_scored_on_full_text(spark, name):
    fit, score, _ = CLASSIFIERS[name]
    positive_marker = " ".join(["#### zorblat"] * 12)
    train_rows = [
        (n, f"{text_of(generate_words(20, n))} {positive_marker * (n % 2)}")
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        *((n, 0) for n in range(901, 909)),
        (None, 1),
    ]
    model = fit(
        make_documents_df(spark, train_rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
        "mark",
    )

    rows = [
        (1, f"{LONG_TEXT} {positive_marker}"),
        (2, positive_marker),
        *EDGE_CASE_ROWS,
    ]
    unbatched_scores = [
        (i, float(model.probabilities(pa.array([text or ""]))[0])) for i, text in rows
    ]
    scores = dict(unbatched_scores)
    assert (
        scores[2] > 0.9 and scores[1] > scores[904] and scores[901] == scores[902] < 0.3
    )
    actual = score(make_documents_df(spark, rows), model, threshold=scores[2])
    assert collect_sorted_tuples(actual) == sort_rows(
        (i, s, int(s >= scores[2])) for i, s in unbatched_scores
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_default_to_prior_without_labels(spark, name):
    fit, score, prior = CLASSIFIERS[name]
    model = fit(make_documents_df(spark, []), make_labels_df(spark, []), "mark")
    assert score(
        make_documents_df(spark, [(1, "any text")]), model
    ).first().score == pytest.approx(prior)
    assert score(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 4, 2)],
)
def test_classifies_held_out_documents_of_both_classes(
    spark, large_data, job, label, n_folds, fold
):
    scores = job(spark, large_data).toPandas().set_index("doc_id")
    assert len(scores) == jobs.read_table(spark, large_data, "documents").count()
    folds = [zlib.crc32(b"%d" % doc_id) % n_folds for doc_id in scores.index]
    assert scores.held_out.tolist() == [doc_fold == fold for doc_fold in folds]
    labels = (
        jobs.read_table(spark, large_data, "labels")
        .toPandas()
        .join(scores, on="doc_id")
    )
    positive_rate = labels[labels.held_out].groupby(label).predicted.mean()
    assert positive_rate[0] < 0.04 and positive_rate[1] > 0.9


@pytest.mark.parametrize(
    ("job", "label", "held_out"),
    [
        (jobs.quality_scores, "quality", "% 3 = 1"),
        (jobs.toxicity_scores, "toxic", "% 4 = 2"),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, small_data, tmp_path, job, label, held_out
):
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    flip_expr = f"IF(crc32(string(doc_id)) {held_out}, 1 - {label}, {label}) AS {label}"
    labels = jobs.read_table(spark, small_data, "labels").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_tuples(job(spark, str(tmp_path))) == collect_sorted_tuples(
        job(spark, small_data)
    )
