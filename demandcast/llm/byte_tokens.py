"""Byte-level BPE tokenization of documents, splitting only those that exceed the context window.

A byte-level tokenizer starts a new token at every space followed by a letter. The *words* between
these boundaries always map to the same ids, so a worker only needs to encode each one once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from demandcast.llm.corpus import to_binary_array, iter_text_slices, select_texts
from demandcast.llm.tokens import (
    ID_TYPE,
    MAX_CACHED_WORD_LENGTH,
    MAX_CACHED_WORDS,
    WORDS_PER_CALL,
)
from demandcast.llm.words import lengths_to_bounds, concat_ranges

# The cached words are rehashed for every slice, so slices must be large relative to the cache.
SLICE_BYTES = 8 * 1024**2

_SPACE = ord(" ")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class ByteEncoder:
    """Batch encoder that produces the same ids as the tokenizer, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, so a thread pool would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_letter = np.array(
            [byte > 127 or chr(byte).isalpha() for byte in range(256)]
        )
        self._is_letter[list(_WHITESPACE_LEAD_BYTES)] = False
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_bounds = _flatten_blobs(texts)
        word_starts = self._word_starts(data)
        insert_positions = np.searchsorted(word_starts, text_bounds)
        words = to_binary_array(
            data, np.insert(word_starts, insert_positions, text_bounds)
        )

        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        # Frequent words appear early, so evicting from a full cache would gain little.
        if n_cached < MAX_CACHED_WORDS:
            is_short = (
                pc.binary_length(dict_array.dictionary).to_numpy()
                <= MAX_CACHED_WORD_LENGTH
            )
            cache_indices = np.flatnonzero(is_short)[:MAX_CACHED_WORDS]
            self._words, self._ids = dict_array.dictionary.take(
                cache_indices
            ), ids.take(cache_indices)
        packed, bounds = _flatten_blobs(ids.take(dict_array.indices[n_cached:]))
        return (
            packed.view(ID_TYPE),
            bounds[insert_positions + np.arange(len(insert_positions))]
            // ID_TYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == _SPACE)
        return spaces[self._is_letter[data[1:][spaces]]]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches. Tokens are lossless, so their byte lengths locate word ends."""
        data, bounds = _flatten_blobs(words)
        can_concat = np.isin(bounds, self._word_starts(data), kind="table")
        can_concat[::WORDS_PER_CALL] = False
        id_chunks = [np.empty(0, ID_TYPE)]
        for start, end in pairwise(bounds[~can_concat].tolist()):
            text = data[start:end].tobytes().decode()
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        return to_binary_array(
            ids, np.searchsorted(self._n_bytes[ids].cumsum(), bounds, "right")
        )


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into window-sized pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed ``ID_TYPE`` values).
    A document that fits the window is one piece. Any longer one is split into pieces of ``window``
    tokens, of which the first may be shorter. Null or empty text yields only ``end_id``. Rows with
    a null or duplicate id are processed like any other, and empty input gives an empty result.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level(json.loads(definition))
    # Each worker keeps its own copy of a broadcast value across tasks, so it can cache the encoder.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        for batch in batches:
            if "encoder" not in worker_state:
                worker_state["encoder"] = ByteEncoder(worker_state["definition"])
            for rows in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, bounds = worker_state["encoder"].encode(batch["text"][rows])
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][rows], terminated_ids, np.diff(bounds) + 1, window
                )

    return select_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // window)
    rows = np.arange(len(doc_lengths)).repeat(n_pieces)
    pieces = concat_ranges(np.zeros_like(doc_lengths), n_pieces)
    ends = doc_lengths[rows] - (n_pieces[rows] - 1 - pieces) * window
    lengths = np.minimum(ends, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": pieces.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
        }
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    are_tags = all(
        token.isascii() and token[0] in "<[" and " " not in token
        for token in added_tokens
    )
    if (
        config["normalizer"]
        or not expected.items() <= pre_tokenizer.items()
        or not are_tags
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level one, which changes no text"
        )


def _flatten_blobs(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets delimiting each value."""
    _, offsets, data = blobs.cast(pa.binary()).buffers()
    bounds = np.frombuffer(offsets, np.int32)[blobs.offset :][: len(blobs) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
