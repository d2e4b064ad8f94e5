"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over
each chunk and max-pooled, and a hidden layer maps the result to a chunk embedding. The embeddings
are mean- and max-pooled over the document to produce one probability. Byte input needs no
tokenizer, is language-agnostic, and keeps the markup, all-caps text and repetition that word
tokens hide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from demandcast.llm.corpus import score_texts
from demandcast.llm.learning import (
    Adam,
    Examples,
    fit_on_executor,
    make_minibatches,
    predict_documents,
    sigmoid,
    sample_training_data,
)
from demandcast.llm.words import lengths_to_bounds

FILTER_BYTES = 4
# Chunks overlap just enough for every ``FILTER_BYTES`` window to fit entirely within one chunk.
CHUNK_STRIDE = 96
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1
CHUNKS_PER_BATCH = 64
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts as rows of bytes, and the row offsets of each text.

    The last chunk is aligned to the end of the text. Only texts shorter than a chunk are padded.
    """
    padded = [
        text.ljust(CHUNK_BYTES, PADDING)
        for text in texts.cast("large_binary").to_pylist()
    ]
    lengths = np.array([len(text) for text in padded])
    counts = 1 + -(-(lengths - CHUNK_BYTES) // CHUNK_STRIDE)
    bounds = lengths_to_bounds(counts)
    text_idx = np.repeat(np.arange(len(padded)), counts)
    chunk_offsets = (np.arange(len(text_idx)) - bounds[text_idx]) * CHUNK_STRIDE
    starts = lengths_to_bounds(lengths)[text_idx] + np.minimum(
        chunk_offsets, lengths[text_idx] - CHUNK_BYTES
    )
    data = np.frombuffer(b"".join(padded), np.uint8)
    return sliding_window_view(data, CHUNK_BYTES)[starts], bounds


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. ``filters[i, b]`` holds each filter's weight for byte ``b`` at offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_filters: int, n_hidden: int, log_odds: float, rng: np.random.Generator
    ) -> ByteNetwork:
        """Initialise a network that predicts the same ``log_odds`` for every text."""
        return cls(
            rng.normal(0, 0.1, (FILTER_BYTES, 256, n_filters)).astype(np.float32),
            rng.normal(0, n_filters**-0.5, (n_filters, n_hidden)),
            np.full(n_hidden, 0.3),
            np.zeros(2 * n_hidden),
            np.array([log_odds]),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, bounds = split_into_chunks(texts)
        maxima = np.concatenate(
            [self._convolve(batch).max(0) for batch in _split_into_batches(chunks)]
        )
        return self._decide(_mean_max_pool(self._describe(maxima), bounds))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the same order as ``weights``."""
        chunks, bounds = split_into_chunks(texts)
        batch_results = [
            _max_and_argmax(self._convolve(batch))
            for batch in _split_into_batches(chunks)
        ]
        maxima, max_positions = (
            np.concatenate(arrays) for arrays in zip(*batch_results)
        )
        embeddings = self._describe(maxima)
        pooled = _mean_max_pool(embeddings, bounds)
        error = (self._decide(pooled) - labels) / len(labels)

        counts = np.diff(bounds)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        grad_mean, grad_max = np.hsplit(np.outer(error, self.output), 2)
        is_max = embeddings == np.hsplit(pooled, 2)[1][text_idx]
        n_ties = np.add.reduceat(is_max, bounds[:-1], dtype=np.int64)
        grad_hidden = (grad_mean / counts[:, None])[text_idx] + (grad_max / n_ties)[
            text_idx
        ] * is_max
        grad_hidden *= embeddings > 0
        grad_maxima = grad_hidden @ self.hidden.T

        grad_filters = np.zeros_like(self.filters)
        for offset, grad in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, 1)
            np.add.at(
                grad,
                (input_bytes, np.arange(maxima.shape[1])),
                grad_maxima.astype(grad.dtype),
            )
        return [
            grad_filters,
            maxima.T @ grad_hidden,
            grad_hidden.sum(0),
            error @ pooled,
            error.sum()[None],
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter activations with shape (position, chunk, filter)."""
        by_position = chunks.T.astype(np.intp, order="C")
        activations = self.filters[0].take(by_position[:CHUNK_STRIDE], 0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                by_position[offset : offset + CHUNK_STRIDE], 0
            )
        return activations

    def _describe(self, maxima: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.einsum("cf,fh->ch", maxima, self.hidden) + self.hidden_bias, 0
        )

    def _decide(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid((pooled * self.output).sum(1) + self.output_bias)


def _split_into_batches(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH))


def _max_and_argmax(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    maxima = activations.max(0)
    positions = np.arange(CHUNK_STRIDE, dtype=np.uint8)[:, None, None]
    return maxima, ((activations == maxima) * positions).max(0)


def _mean_max_pool(embeddings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    means = np.add.reduceat(embeddings, bounds[:-1]) / np.diff(bounds)[:, None]
    return np.hstack([means, np.maximum.reduceat(embeddings, bounds[:-1])])


def train_network(
    examples: Examples,
    n_filters: int = 24,
    n_hidden: int = 16,
    n_steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(n_filters, n_hidden, examples.log_odds(0.5), rng)
    batches = make_minibatches(examples, 24, n_steps, rng)
    optimiser = Adam(network.weights, 0.02, len(batches))
    for rows in batches:
        optimiser.step(
            network.gradients(examples.texts.take(rows), examples.labels[rows])
        )
    return network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 8_000,
    max_bytes: int = 48 * 1024**2,
) -> ByteNetwork:
    """Train on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and the binary column named by ``label``. Null and conflicting labels
    are ignored; if none remain, the network predicts 0.5 for every text.
    """
    sample = sample_training_data(docs, labels, label, max_rows, max_bytes)
    return fit_on_executor(sample, train_network, ByteNetwork)


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, in one pass without a shuffle.

    Each score depends only on the row's text, which is never truncated. Null and empty texts are
    scored as one chunk of padding. Rows with a null or duplicate id are scored like any other, a
    score equal to ``threshold`` predicts 1, and empty input gives an empty result.
    """
    return predict_documents(
        docs, score_texts(network.probabilities, "text"), threshold
    )
