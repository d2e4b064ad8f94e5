"""Tokenize documents and split the token ids into chunks that fit a context window."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from demandcast.llm.corpus import to_binary_array, map_texts, select_texts
from demandcast.llm.words import lengths_to_bounds, concat_ranges

# Token ids are packed as little-endian unsigned 32-bit integers so they can be memory-mapped.
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 24
WORDS_PER_CALL = 200

_WORD_SEPARATOR = "^"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer from the ``tokenizers`` library and its end-of-document token id.

    Set ``by_word`` only for tokenizers that split on whitespace and discard it. These encode a word
    the same way in any context, so each worker can encode it once and cache the result.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Encoder:
        return cls(Path(path).read_text("utf-8"), end_id, by_word)

    def encode(
        self, texts: pa.Array, word_cache: dict[str, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts.

        With ``by_word``, word encodings are read from and added to ``word_cache``.
        """
        ids, bounds = (
            self._encode_by_word(texts, word_cache)
            if self.by_word
            else self._encode(texts)
        )
        return np.insert(ids, bounds[1:], self.end_id), np.diff(bounds) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a thread pool would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_bounds([len(ids) for ids in encoded])

    def _encode_by_word(
        self, texts: pa.Array, word_cache: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed = list(map(word_cache.get, distinct_words))
        cache_misses = (index for index, ids in enumerate(packed) if ids is None)
        for indices in batched(cache_misses, WORDS_PER_CALL):
            new_words = [distinct_words[index] for index in indices]
            for index, word, ids in zip(
                indices, new_words, self._encode_words(new_words)
            ):
                packed[index] = ids
                # Frequent words appear early, so evicting from a full cache would gain little.
                if (
                    len(word_cache) < MAX_CACHED_WORDS
                    and len(word) <= MAX_CACHED_WORD_LENGTH
                ):
                    word_cache[word] = ids
        _, offsets, data = pa.array(packed, pa.binary()).take(words.indices).buffers()
        bounds = (
            np.frombuffer(offsets, np.int32)[word_lists.offsets.to_numpy()]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(data, ID_TYPE, bounds[-1]), bounds.astype(np.int64)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode all words in one tokenizer call, with a separator after each.

        Falls back to one call per word if a word contains the separator token or the separator is
        not a single token.
        """
        ids = self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""]))
        ends = np.flatnonzero(ids == ids[-1]) * ID_TYPE.itemsize
        if len(ends) != len(words) or len(self._ids(_WORD_SEPARATOR)) != 1:
            return [self._ids(word).tobytes() for word in words]
        packed, id_size = ids.tobytes(), ID_TYPE.itemsize
        return [
            packed[prev_end + id_size : end]
            for prev_end, end in pairwise([-id_size, *ends.tolist()])
        ]

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, window_size: int
) -> DataFrame:
    """Tokenize each document and return one row per chunk of at most ``window_size`` tokens.

    The output has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds packed
    ``ID_TYPE`` values. Documents of any length are split only at multiples of ``window_size``. A
    null or empty text yields just the end id. Rows with a null or duplicate id are processed
    normally, and empty input gives an empty result.
    """
    # Each worker keeps its own copy of a broadcast value across tasks, so it can act as a cache.
    word_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, token_counts = encoder.encode(batch["text"], word_cache.value)
        n_chunks = -(-token_counts // window_size)
        rows = np.repeat(np.arange(len(token_counts)), n_chunks)
        starts = concat_ranges(np.zeros_like(token_counts), n_chunks) * window_size
        lengths = np.minimum(token_counts[rows] - starts, window_size)
        return {
            "row": rows,
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[rows],
            "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
        }

    int_fields = dict.fromkeys(("start", "length", "doc_tokens"), pa.int64())
    return map_texts(select_texts(docs), tokenize_batch, **int_fields, ids=pa.binary())
