"""Classify toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors. Every pair of terms in a text
adds the inner product of their vectors to the log odds. This lets the model learn interactions that
a linear model cannot, such as a word that is harmless alone but abusive alongside a group's name.
The pairwise sum is computed in linear time as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.corpus import score_texts, iter_text_slices
from demandcast.llm.learning import (
    Adagrad,
    Examples,
    fit_on_executor,
    make_minibatches,
    predict_documents,
    sigmoid,
    sample_training_data,
)
from demandcast.llm.words import (
    lengths_to_bounds,
    split_alphanumeric_words,
    concat_ranges,
)

TERM_BITS = 22
# The prefix of a longer word is also a term, so the model generalises to the word's other forms.
STEM_BYTES = 5
# Length normalisation pivot: in a text of this many words, a single occurrence has the value 0.5.
PIVOT_WORDS = 300
# Additive smoothing: the pseudo-count added to each class when estimating a term's log-count ratio.
SMOOTHING = 16
PRIOR = 0.05
THRESHOLD = 0.3


class TermMatrix(NamedTuple):
    """Sparse document-term matrix: row ``i`` has the next ``counts[i]`` ``ids`` and ``values``."""

    counts: np.ndarray
    ids: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, rows: np.ndarray) -> TermMatrix:
        entries = concat_ranges(lengths_to_bounds(self.counts)[rows], self.counts[rows])
        return TermMatrix(self.counts[rows], self.ids[entries], self.values[entries])

    def renumbered(self, vocab_index: np.ndarray) -> TermMatrix:
        """Remap each id to ``vocab_index[id]``, dropping terms that map to a negative index."""
        ids = vocab_index[self.ids]
        in_vocab = ids >= 0
        counts = np.bincount(self.rows[in_vocab], minlength=len(self.counts))
        return TermMatrix(counts, ids[in_vocab], self.values[in_vocab])


def hash_terms(texts: pa.Array) -> TermMatrix:
    """Hash each text's words and stems, with BM25-style saturation and length normalisation."""
    words = split_alphanumeric_words(texts)
    long_words, stems = words.stems(STEM_BYTES)
    ids = (np.concatenate([words.hashes, stems]) >> 64 - TERM_BITS).view(np.int64)
    rows = np.concatenate([words.rows, words.rows[long_words]])
    entries, term_freqs = np.unique(rows << TERM_BITS | ids, return_counts=True)
    rows = entries >> TERM_BITS
    ids = entries & (1 << TERM_BITS) - 1
    values = term_freqs / (term_freqs + 0.25 + 0.75 * words.counts[rows] / PIVOT_WORDS)
    counts = np.bincount(rows, minlength=len(texts))
    return TermMatrix(counts, ids.astype(np.int32), values.astype(np.float32))


@dataclass(frozen=True)
class FactorizationMachine:
    """``weights`` and each row of ``factors`` have one entry per term of the ``vocabulary``."""

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self._forward(hash_terms(texts).renumbered(self._places))[0])

    def gradients(self, terms: TermMatrix, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors.

        The ids in ``terms`` must be vocabulary indices.
        """
        log_odds, unit_values, factor_sums = self._forward(terms)
        error = (sigmoid(log_odds) - labels) / len(labels)
        rows, n_terms = terms.rows, len(self.vocabulary)
        factor_grad = np.empty_like(self.factors)
        for gradient, factor, factor_sum in zip(factor_grad, self.factors, factor_sums):
            other_terms_sum = factor_sum[rows] - factor[terms.ids] * unit_values
            gradient[:] = np.bincount(
                terms.ids, error[rows] * unit_values * other_terms_sum, n_terms
            )
        weight_grad = np.bincount(terms.ids, error[rows] * terms.values, n_terms)
        return [error.sum()[None], weight_grad, factor_grad]

    @cached_property
    def _places(self) -> np.ndarray:
        return _build_vocabulary_index(self.vocabulary)

    def _forward(
        self, terms: TermMatrix
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the log odds, the L2-normalised term values and each factor's sum per text."""
        rows = terms.rows
        sum_per_text = partial(np.bincount, rows, minlength=len(terms.counts))
        # Normalise to unit length so that the many spurious pairs in a long text do not dominate.
        unit_values = terms.values / np.sqrt(sum_per_text(terms.values**2))[rows]
        log_odds = self.bias + sum_per_text(self.weights[terms.ids] * terms.values)
        factor_sums = []
        for factor in self.factors:
            contributions = factor[terms.ids] * unit_values
            factor_sums.append(sum_per_text(contributions))
            log_odds += (factor_sums[-1] ** 2 - sum_per_text(contributions**2)) / 2
        return log_odds, unit_values, factor_sums


def _build_vocabulary_index(vocabulary: np.ndarray) -> np.ndarray:
    vocab_index = np.full(1 << TERM_BITS, -1, np.int32)
    vocab_index[vocabulary] = np.arange(len(vocabulary))
    return vocab_index


def _build_training_terms(texts: pa.Array) -> tuple[np.ndarray, TermMatrix]:
    """Return the vocabulary of terms found in at least two texts, and the term matrix over it."""
    chunks = [hash_terms(texts[rows]) for rows in iter_text_slices(texts)] or [
        hash_terms(texts)
    ]
    doc_freqs = np.zeros(1 << TERM_BITS, np.int32)
    for chunk in chunks:
        np.add.at(doc_freqs, chunk.ids, np.int32(1))
    vocabulary = np.flatnonzero(doc_freqs > 1).astype(np.int32)
    vocab_index = _build_vocabulary_index(vocabulary)
    for i, chunk in enumerate(chunks):
        chunks[i] = chunk.renumbered(vocab_index)
    return vocabulary, TermMatrix(*map(np.concatenate, zip(*chunks)))


def _weight_prior_scales(
    terms: TermMatrix, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each weight's prior scale: large for terms over-represented in toxic texts, else small.

    Toxicity usually comes from a few words among hundreds of irrelevant ones.
    """
    class_counts = np.zeros((2, n_terms), np.float32)
    np.add.at(
        class_counts,
        (np.repeat(labels.astype(np.int8), terms.counts), terms.ids),
        terms.values,
    )
    clean, toxic = (
        counts * class_counts.sum() / max(counts.sum(), 1) + SMOOTHING
        for counts in class_counts
    )
    return 0.02 + np.maximum(np.log(toxic / clean), 0) ** 2


def train_machine(
    examples: Examples,
    n_factors: int = 4,
    weight_penalty: float = 0.03,
    factor_penalty: float = 0.5,
    n_steps: int = 250,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the summed log loss with L2 regularisation. ``n_factors=0`` gives a linear model."""
    rng = np.random.default_rng(seed)
    labels = examples.labels
    vocabulary, terms = _build_training_terms(examples.texts)
    prior_scales = _weight_prior_scales(terms, labels, len(vocabulary))
    unscaled_weights = np.zeros(len(vocabulary))
    factors = rng.normal(0, 0.01, (n_factors, len(vocabulary))).astype(np.float32)
    machine = FactorizationMachine(
        vocabulary,
        np.array([examples.log_odds(PRIOR)]),
        unscaled_weights.copy(),
        factors,
    )
    optimiser = Adagrad([machine.bias, unscaled_weights, factors], rate=2, damping=3)
    for rows in make_minibatches(examples, 256, n_steps, rng):
        mean_grads = machine.gradients(terms.take(rows), labels[rows])
        bias_grad, weight_grad, factor_grad = (grad * len(rows) for grad in mean_grads)
        batch_fraction = len(rows) / len(labels)
        unscaled_grad = (
            weight_grad * prior_scales
            + batch_fraction * weight_penalty * unscaled_weights
        )
        optimiser.step(
            [
                bias_grad,
                unscaled_grad,
                factor_grad + batch_fraction * factor_penalty * factors,
            ]
        )
        machine.weights[:] = unscaled_weights * prior_scales
    return machine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 16_000,
    max_bytes: int = 48 * 1024**2,
) -> FactorizationMachine:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` must have ``doc_id`` and the 0/1 column named by ``label``. Null and conflicting
    labels are ignored. If none remain, the model scores every text as ``PRIOR`` and rejects nothing.
    """
    sample = sample_training_data(docs, labels, label, max_rows, max_bytes)
    return fit_on_executor(sample, train_machine, FactorizationMachine)


def score_toxicity(
    docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` per row, in a single pass with no shuffle.

    Each score depends only on the row's text, which is never truncated. Null and empty texts have
    no terms and are scored from the bias alone. Rows with a null or duplicate id are scored
    normally, a score equal to ``threshold`` predicts 1, and empty input gives an empty result.
    """
    return predict_documents(
        docs, score_texts(machine.probabilities, "text"), threshold
    )


def drop_toxic(
    docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_toxicity`` predicts 0, keeping all columns."""
    return docs.filter(score_texts(machine.probabilities, "text") < threshold)
