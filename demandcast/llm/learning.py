"""Shared text classifier utilities: fold assignment, size-capped sampling and optimisers."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from dataclasses import astuple
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    octet_length,
    xxhash64,
)

from demandcast.functions.values import with_exchange_reuse
from demandcast.llm.corpus import ROW_KEY, text_hash, select_texts
from demandcast.llm.words import lengths_to_bounds

BYTES_PER_BATCH_SLOT = 32 * 1024


class Examples(NamedTuple):
    texts: pa.Array
    labels: np.ndarray

    def log_odds(self, prior: float) -> float:
        """Return the log-odds of label 1, with ``prior`` as one pseudo-example to keep it finite."""
        positive_rate = (self.labels.sum() + prior) / (len(self.labels) + 1)
        return float(np.log(positive_rate / (1 - positive_rate)))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of stringified ``doc_id`` mod ``n_folds`` is ``fold``; false for nulls."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_training_data(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample labelled, untruncated texts, capped at ``max_rows`` rows and ``max_bytes`` in total.

    Rows are selected in ``doc_id`` hash order, recorded in ``place``, so the sample does not depend
    on input partitioning or row order. Labels other than 0 and 1 are ignored, as are documents with
    conflicting labels.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("double").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    labelled_df = select_texts(docs_df).join(broadcast(sampled_labels_df), "doc_id")
    eligible_df = labelled_df.filter(octet_length("text") <= max_bytes).distinct()
    candidates_df = with_exchange_reuse(eligible_df.select("*", text_hash()))
    # Apply the caps using only keys and sizes: ``max_rows`` long texts could overload a single task.
    cumulative_window = Window.orderBy(*sort_keys, "text_hash").rowsBetween(
        Window.unboundedPreceding, 0
    )
    selected_keys_df = (
        candidates_df.select(*ROW_KEY, octet_length("text").alias("n_bytes"))
        .orderBy(*sort_keys, "text_hash")
        .limit(max_rows)
        .withColumns(
            {
                "place": count("*").over(cumulative_window),
                "total": F.sum("n_bytes").over(cumulative_window),
            }
        )
        .filter(col("total") <= max_bytes)
    )
    sample_df = candidates_df.join(broadcast(selected_keys_df), list(ROW_KEY))
    return sample_df.select("doc_id", "text", "label", "place")


def fit_on_executor[Model](
    sample_df: DataFrame, train_fn: Callable[[Examples], Model], model_cls: type[Model]
) -> Model:
    """Train on ``sample_training_data`` output on an executor, collecting only the model arrays."""

    def fit_and_serialize(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("place")
        model = train_fn(
            Examples(
                sorted_table["text"].combine_chunks(), sorted_table["label"].to_numpy()
            )
        )
        buffer = io.BytesIO()
        np.savez(buffer, *astuple(model))
        return pa.table({"arrays": [buffer.getvalue()]})

    model_rows = (
        sample_df.groupBy().applyInArrow(fit_and_serialize, "arrays binary").collect()
    )
    if not model_rows:
        return train_fn(Examples(pa.array([], pa.string()), np.empty(0)))
    return model_cls(*np.load(io.BytesIO(model_rows[0].arrays)).values())


def predict_documents(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) per row."""
    scored_df = docs_df.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(logits, np.float64)))


def make_minibatches(
    examples: Examples, batch_size: int, n_steps: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return row indices for about ``n_steps`` batches, in whole epochs so rows are used equally.

    A batch has about ``batch_size`` slots. Each text occupies one slot, plus one per full
    ``BYTES_PER_BATCH_SLOT`` bytes. A very long text therefore counts as many steps and reduces the
    number of epochs, down to a minimum of one.
    """
    slot_counts = (
        1 + pc.binary_length(examples.texts).to_numpy() // BYTES_PER_BATCH_SLOT
    )
    if not len(slot_counts):
        return []
    steps_per_epoch = -(-slot_counts.sum() // batch_size)
    batches = []
    for _ in range(max(round(n_steps / steps_per_epoch), 1)):
        shuffled_idx = rng.permutation(len(slot_counts))
        batch_ids = (
            lengths_to_bounds(slot_counts[shuffled_idx])[:-1]
            * steps_per_epoch
            // slot_counts.sum()
        )
        batches += np.split(shuffled_idx, 1 + np.flatnonzero(np.diff(batch_ids)))
    return batches


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``n_steps``."""

    def __init__(
        self, weights: Sequence[np.ndarray], rate: float, n_steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rate = rate
        self._n_steps = n_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        rate = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


class Adagrad:
    """In-place Adagrad optimiser. ``damping`` limits the step size for sparse, small gradients."""

    def __init__(
        self, weights: Sequence[np.ndarray], rate: float, damping: float
    ) -> None:
        self._state = [(param, np.zeros_like(param)) for param in weights]
        self._rate, self._damping = rate, damping

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        for (param, sum_squares), gradient in zip(self._state, gradients, strict=True):
            sum_squares += gradient * gradient
            param -= self._rate * gradient / (np.sqrt(sum_squares) + self._damping)
