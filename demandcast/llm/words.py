"""Vectorised tokenisation of text batches into flat arrays of 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Each vectorised pass hashes eight bytes, so the rare longer words are hashed individually.
_LONG_WORD_BYTES = 64

# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITESPACE_TABLE = bytes(32 if bytes([b]).isspace() else b for b in range(256)).lower()
_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()

# Unicode ranges of scripts written without spaces, with their approximate characters per word:
# Thai and Lao, Myanmar, Khmer, kana, and three Han ranges.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF, 4),
    (0x1000, 0x109F, 4),
    (0x1780, 0x17FF, 4),
    (0x3040, 0x30FF, 2),
    (0x3400, 0x9FFF, 2),
    (0xF900, 0xFAFF, 2),
    (0x20000, 0x323AF, 2),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine columns of the same shape into one hash per row. Column order matters."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= _ODD_MULTIPLIER
        combined += column
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate hashes, grouped by hash, and each group's start offset.

    Indices are ascending within each group. Only the high bits of each hash are compared: packing
    the index into the low bits lets a plain sort replace a much slower argsort.
    """
    n_bits = len(hashes).bit_length()
    keys = np.sort(hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64))
    is_group_start = np.concatenate(
        [[True], (keys[1:] ^ keys[:-1]) >> n_bits != 0, [True]]
    )
    duplicates = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
    return (keys[duplicates] & (1 << n_bits) - 1).view(np.int64), np.flatnonzero(
        is_group_start[duplicates]
    )


@dataclass(frozen=True)
class WordHashes:
    """Ordered word hashes for a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, offsets: Sequence[int]) -> np.ndarray:
        """Hash the n-gram at the given offsets from each word. See ``fit`` for bounds checks."""
        padded = np.concatenate([self.hashes, np.zeros(max(offsets), np.uint64)])
        return combine_hashes(
            [padded[offset : offset + len(self.hashes)] for offset in offsets]
        )

    def fit(self, indices: np.ndarray, span: int) -> np.ndarray:
        """Filter ``indices`` to those where a window of ``span`` words stays within one text."""
        return indices[indices + span <= self.bounds[self.rows[indices] + 1]]

    def around(
        self, indices: np.ndarray, before: int, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the windows ``[i - before, i + span)`` around each index.

        ``indices`` must be sorted. Windows are clipped to their text and merged where they overlap.
        """
        starts = np.maximum(indices - before, self.bounds[self.rows[indices]])
        ends = np.minimum(indices + span, self.bounds[self.rows[indices] + 1])
        is_disjoint = np.append(starts, len(self.hashes)) >= np.append(0, ends)
        return starts[is_disjoint[:-1]], ends[is_disjoint[1:]]


@dataclass(frozen=True)
class Words(WordHashes):
    """Word hashes together with their offsets in the source texts."""

    _buffer: bytes
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of words longer than ``n_bytes`` and hashes of their first ``n_bytes``."""
        long_indices = np.flatnonzero(self._ends - self._starts > n_bytes)
        starts = self._starts[long_indices]
        return long_indices, _hash_words(self._buffer, starts, starts + n_bytes)

    def spelling(self, start: int, end: int) -> tuple[str, ...]:
        """Return the words ``start:end`` in the normalised form used for hashing."""
        words = self._buffer[self._starts[start] : self._ends[end - 1]].split()
        return tuple(word.decode() for word in words)

    def characters(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's zero-based start and end character offsets in its text."""
        text_offsets = self._characters_before(self._text_starts[self.rows[indices]])
        starts, ends = (
            self._characters_before(offsets[indices])
            for offsets in (self._starts, self._ends)
        )
        return starts - text_offsets, ends - text_offsets

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._buffer, np.uint8) >> 6 == 2)

    def _characters_before(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - np.searchsorted(self._continuation_bytes, offsets)


def split_whitespace_words(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, lowercasing A-Z and preserving punctuation."""
    return _split_words(texts, _WHITESPACE_TABLE)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase runs of Unicode letters and digits, splitting on punctuation."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return _split_words(pc.utf8_lower(cleaned), _ALPHANUMERIC_TABLE)


def split_words_by_script(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenise like ``split_alphanumeric_words``, but split unspaced scripts into characters.

    Also returns a scale for each token: the approximate number of tokens per word in its script.
    """
    words = split_alphanumeric_words(texts)
    buffer = words._buffer
    data = np.frombuffer(words._buffer, np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xE0)
    # UTF-8 preserves code point order, so a Unicode range maps to a range of four-byte prefixes.
    prefixes = np.ndarray(len(data) - 3, ">u4", buffer, strides=1)[lead_offsets]
    scales = np.ones_like(lead_offsets)
    for first, last, scale in _UNSPACED_SCRIPT_RANGES:
        low, high = (
            int.from_bytes(chr(n).encode().ljust(4, b"\0")) for n in (first, last + 1)
        )
        scales[(low <= prefixes) & (prefixes < high)] = scale
    lead_offsets = lead_offsets[scales > 1]
    scales = scales[scales > 1]
    if len(lead_offsets):
        edges = (
            words._starts,
            words._ends,
            lead_offsets,
            lead_offsets + 3 + (data[lead_offsets] >= 0xF0),
        )
        boundaries = np.unique(np.concatenate(edges))
        is_word = data[boundaries[:-1]] != 32
        words = _build_words(
            buffer,
            words._text_starts,
            boundaries[:-1][is_word],
            boundaries[1:][is_word],
        )
    word_scales = np.ones(len(words.hashes), np.int64)
    word_scales[np.searchsorted(words._starts, lead_offsets)] = scales
    return words, word_scales


def unpack_hashes(blobs: pa.Array) -> WordHashes:
    """Deserialise texts stored as packed 32-bit word hashes."""
    packed = blobs.to_pylist()
    hashes = np.frombuffer(b"".join(packed), np.uint32)
    return WordHashes(
        hashes, lengths_to_bounds([len(blob) // hashes.itemsize for blob in packed])
    )


def _split_words(texts: pa.Array, table: bytes) -> Words:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_starts = 1 + lengths_to_bounds(np.array([len(text) + 1 for text in encoded]))
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(table)
    in_word = np.frombuffer(buffer, np.uint8) != 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return _build_words(buffer, text_starts, edges[::2] + 1, edges[1::2] + 1)


def _build_words(
    buffer: bytes, text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Words:
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        _hash_words(buffer, starts, ends), bounds, buffer, text_starts, starts, ends
    )


def _hash_words(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes([hashes[pending], chunk])
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : ends[i]])
    return hashes + lengths.view(np.uint64)
