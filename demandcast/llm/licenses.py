"""Detect licence statements using conditional compression.

A *cue* is a word trigram that occurs in a template, and a candidate *block* is a span of text
around cues. Each block is compressed with every template as a raw zstandard dictionary: the more a
template overlaps the block, the more bytes it saves. Templates are then diffed against the block
word by word, in descending order of bytes saved, to confirm a match and extract the exact
differences. These and the surrounding clauses determine whether the statement grants the licence.

A block covers the widest span that an edited statement containing one of its cues could occupy.
Unmatched regions are retried with a narrow window around each run of cues, because a nearby
fragment of a long licence can push a short notice's template out of the top candidates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import cached_property, lru_cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from demandcast.llm.corpus import map_texts, select_texts
from demandcast.llm.license_clauses import (
    NEIGHBOUR_CHARS,
    is_disclaimer,
    is_benign_difference,
    qualifiers,
)
from demandcast.llm.license_texts import Template, standard_templates
from demandcast.llm.words import Words, split_alphanumeric_words

CUE_WORDS = 3
MARGIN_WORDS = 4
MIN_SIMILARITY = 0.75

_DIFFERENCE_TYPE = pa.struct({"expected": pa.string(), "found": pa.string()})
_OUTPUT_COLUMNS = {
    "start_char": pa.int64(),
    "end_char": pa.int64(),
    "license_id": pa.string(),
    "closest_id": pa.string(),
    "verdict": pa.string(),
    "bytes_saved": pa.int64(),
    "similarity": pa.float64(),
    "differences": pa.list_(_DIFFERENCE_TYPE),
    "qualifiers": pa.list_(pa.string()),
}

WordSequence = tuple[str, ...]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] | None = None,
    top_k: int | None = None,
) -> DataFrame:
    """Return one row per licence statement per document, in a single pass with no shuffle.

    Each row has ``doc_id``, the zero-based span ``[start_char, end_char)``, the best template's
    ``closest_id``, ``bytes_saved``, ``similarity``, ``differences`` (ignoring case and punctuation)
    and ``qualifiers`` (nearby clauses that negate or limit the grant). The ``verdict`` is
    ``exact``, ``reworded`` if all differences are known to be benign, ``altered`` if any is not,
    or ``qualified``. For the last two, ``license_id`` is null because the statement needs manual
    review. ``top_k`` limits the diff to the templates that save the most bytes; by default, every
    template that could still beat the current best match is compared.

    Texts are scanned in full. Null and empty texts produce no rows. Rows with a null or duplicate
    id are scanned normally, ties go to the earlier template, and empty input gives an empty result.
    """
    scanner = LicenseScanner(
        standard_templates() if templates is None else templates, top_k
    )
    return map_texts(select_texts(docs_df), scanner.scan, **_OUTPUT_COLUMNS)


class LicenseStatement(NamedTuple):
    """The result of diffing the word span ``first:end`` of a block against a template."""

    first: int
    end: int
    template: int
    bytes_saved: int
    n_equal: int
    differences: list[tuple[WordSequence, WordSequence]]

    @property
    def n_different(self) -> int:
        return sum(max(map(len, difference)) for difference in self.differences)

    @property
    def score(self) -> int:
        return self.n_equal - self.n_different

    @property
    def similarity(self) -> float:
        return self.n_equal / (self.n_equal + self.n_different)


class LicenseScanner:
    def __init__(self, templates: Sequence[Template], top_k: int | None = None) -> None:
        self._templates = templates
        self._n_winners = top_k
        self._wordings = [_tokenize(template.text) for template in templates]
        if min(map(len, self._wordings), default=0) < CUE_WORDS:
            raise ValueError(
                f"there must be templates, of {CUE_WORDS} words or more each"
            )
        self._reach = 2 * max(map(len, self._wordings))
        self._lengths = np.array(list(map(len, self._wordings)))
        self._word_counts = {
            word: np.array([tokens.count(word) for tokens in self._wordings])
            for word in set().union(*self._wordings)
        }
        words = split_alphanumeric_words(
            pa.array([template.text for template in templates])
        )
        cue_starts = words.fit(np.arange(len(words.hashes)), CUE_WORDS)
        cue_hashes, cue_ids = np.unique(
            words.grams(range(CUE_WORDS))[cue_starts], return_inverse=True
        )
        self._cues = pa.array(cue_hashes)
        # A cue's window must cover the rest of its template plus the maximum number of insertions.
        rows = words.rows[cue_starts]
        max_insertions = np.ceil(words.counts[rows] * (1 / MIN_SIMILARITY - 1)).astype(
            int
        )
        self._before, self._after = np.zeros((2, len(cue_hashes)), int)
        np.maximum.at(
            self._before,
            cue_ids,
            cue_starts - words.bounds[rows] + max_insertions + MARGIN_WORDS,
        )
        np.maximum.at(
            self._after,
            cue_ids,
            words.bounds[rows + 1] - cue_starts + max_insertions + MARGIN_WORDS,
        )

    def scan(self, batch: pa.RecordBatch) -> dict:
        words = split_alphanumeric_words(batch["text"])
        ngrams = words.grams(range(CUE_WORDS))
        cue_starts = words.fit(np.flatnonzero(pc.is_in(ngrams, self._cues)), CUE_WORDS)
        cue_ids = np.searchsorted(self._cues.to_numpy(), ngrams[cue_starts])
        wide_blocks = _merge_cue_windows(
            words, cue_starts, self._before[cue_ids], self._after[cue_ids]
        )
        narrow_blocks = words.around(cue_starts, MARGIN_WORDS, CUE_WORDS + MARGIN_WORDS)
        matches = []
        is_unmatched = np.ones(len(ngrams), bool)
        for block in (*zip(*wide_blocks), *zip(*narrow_blocks)):
            span_bounds = np.flatnonzero(
                np.diff(is_unmatched[slice(*block)], prepend=False, append=False)
            )
            for start, end in block[0] + span_bounds.reshape(-1, 2):
                if np.searchsorted(cue_starts, start) >= np.searchsorted(
                    cue_starts, end - CUE_WORDS, "right"
                ):
                    continue
                for offset, statement in self._read(words.spelling(start, end)):
                    endpoints = (
                        start + offset + np.array([statement.first, statement.end - 1])
                    )
                    is_unmatched[endpoints[0] : endpoints[1] + 1] = False
                    char_starts, char_ends = words.characters(endpoints)
                    matches.append(
                        (words.rows[start], char_starts[0], char_ends[1], statement)
                    )
        records = [
            (row, *record)
            for row, row_matches in groupby(sorted(matches), lambda match: match[0])
            for record in self._reports(
                batch["text"][row].as_py(), [match[1:] for match in row_matches]
            )
        ]
        return {
            name: [record[i] for record in records]
            for i, name in enumerate(("row", *_OUTPUT_COLUMNS))
        }

    def savings(self, block: WordSequence) -> np.ndarray:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        data = _encode_words(block)
        baseline_size, *sizes = (
            len(compressor.compress(data)) for compressor in self._compressors
        )
        return baseline_size - np.array(sizes)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            _build_compressor(_encode_words(tokens)) for tokens in ((), *self._wordings)
        ]

    @cached_property
    def _statements(self) -> Callable[[WordSequence], list[LicenseStatement]]:
        return lru_cache(4096)(lambda block: list(self._explain(block, 0)))

    def _read(self, block: WordSequence) -> Iterator[tuple[int, LicenseStatement]]:
        """Yield ``(window offset, statement)`` pairs, using a sliding window to keep cost linear."""
        offset = 0
        while offset < len(block):
            window = block[offset : offset + 2 * self._reach]
            stride = self._reach if offset + len(window) < len(block) else len(window)
            for statement in self._statements(window):
                if statement.first < stride:
                    stride = max(stride, statement.end)
                    yield offset, statement
            offset += stride

    def _explain(self, block: WordSequence, offset: int) -> Iterator[LicenseStatement]:
        """Yield statements in order by finding the best match and recursing on both sides of it."""
        if len(block) < CUE_WORDS or not (best := self._best(block)):
            return
        # Rematch this span in isolation: other statements may have pushed its best template out of
        # the top candidates.
        start = max(best.first - MARGIN_WORDS, 0)
        sub_block = block[start : best.end + MARGIN_WORDS]
        if (
            sub_block != block
            and (refined := self._best(sub_block))
            and refined.score >= best.score
        ):
            best = refined._replace(
                first=start + refined.first, end=start + refined.end
            )
        yield from self._explain(block[: best.first], offset)
        if not is_disclaimer(block[best.first : best.end]):
            yield best._replace(first=offset + best.first, end=offset + best.end)
        yield from self._explain(block[best.end :], offset + best.end)

    def _best(self, block: WordSequence) -> LicenseStatement | None:
        # Bag-of-words overlap is an upper bound on the number of words a template can match.
        counts = (
            (self._word_counts.get(word), n) for word, n in Counter(block).items()
        )
        overlap = sum(
            np.minimum(template_counts, n)
            for template_counts, n in counts
            if template_counts is not None
        )
        if not (is_candidate := overlap >= MIN_SIMILARITY * self._lengths).any():
            return None
        bytes_saved = self.savings(block)
        best = None
        best_key = (0, 0)
        top_idx = np.argsort(-bytes_saved, kind="stable")[: self._n_winners]
        for idx in top_idx[is_candidate[top_idx] & (bytes_saved[top_idx] > 0)]:
            if (2 * overlap[idx] - self._lengths[idx], -idx) > best_key:
                candidate = self._compare(idx, bytes_saved[idx], block)
                if (
                    candidate.similarity >= MIN_SIMILARITY
                    and (candidate.score, -idx) > best_key
                ):
                    best = candidate
                    best_key = (candidate.score, -idx)
        return best

    def _compare(
        self, template_idx: int, bytes_saved: int, block: WordSequence
    ) -> LicenseStatement:
        expected = self._wordings[template_idx]
        runs = SequenceMatcher(
            None, expected, block, autojunk=False
        ).get_matching_blocks()[:-1]
        runs = _trim_outlier_matches(runs) or [Match(0, 0, 0)]
        start = max(runs[0].b - runs[0].a, 0)
        end = min(runs[-1].b - runs[-1].a + len(expected), len(block))
        gaps = [
            (
                expected[left.a + left.size : right.a],
                block[left.b + left.size : right.b],
            )
            for left, right in pairwise(
                [Match(0, start, 0), *runs, Match(len(expected), end, 0)]
            )
        ]
        n_equal = sum(run.size for run in runs)
        return LicenseStatement(
            start, end, template_idx, bytes_saved, n_equal, list(filter(any, gaps))
        )

    def _reports(
        self, text: str, matches: list[tuple[int, int, LicenseStatement]]
    ) -> Iterator[tuple]:
        """Yield an output record per statement, masking other statements when checking its context."""
        span_pairs = pairwise([(0, 0), *matches, (len(text), len(text))])
        masked_text = "".join(
            text[a[1] : b[0]] + "\n" * (b[1] - b[0]) for a, b in span_pairs
        )
        for start, end, statement in matches:
            template, differences = (
                self._templates[statement.template],
                statement.differences,
            )
            text_before = masked_text[max(start - NEIGHBOUR_CHARS, 0) : start]
            text_after = masked_text[end : end + NEIGHBOUR_CHARS]
            qualifying_clauses = (
                qualifiers(text_before, text[start:end], text_after)
                if template.grants
                else []
            )
            is_altered = not all(
                is_benign_difference(*difference, template)
                for difference in differences
            )
            default_verdict = "reworded" if differences else "exact"
            yield (
                start,
                end,
                None if is_altered or qualifying_clauses else template.license_id,
                template.license_id,
                (
                    "altered"
                    if is_altered
                    else "qualified" if qualifying_clauses else default_verdict
                ),
                statement.bytes_saved,
                statement.similarity,
                [tuple(map(" ".join, difference)) for difference in differences],
                qualifying_clauses,
            )


def _merge_cue_windows(
    words: Words, cue_starts: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows like ``Words.around``, but with a separate window size per cue."""
    starts = np.sort(
        np.maximum(cue_starts - n_before, words.bounds[words.rows[cue_starts]])
    )
    ends = np.sort(
        np.minimum(cue_starts + n_after, words.bounds[words.rows[cue_starts] + 1])
    )
    is_boundary = np.append(starts, len(words.hashes)) >= np.append(0, ends)
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _trim_outlier_matches(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximise matched words minus words inserted between them."""
    best, current, score, best_score = [], [], 0, 0
    for run in runs:
        if current:
            score -= max((run.b - run.a) - (current[-1].b - current[-1].a), 0)
        if score < 0:
            current, score = [], 0
        current, score = [*current, run], score + run.size
        if score >= best_score:
            best, best_score = current, score
    return best


def _tokenize(text: str) -> WordSequence:
    words = split_alphanumeric_words(pa.array([text]))
    return words.spelling(0, len(words.hashes)) if len(words.hashes) else ()


def _encode_words(tokens: WordSequence) -> bytes:
    # Pad both ends, since the compressor misses matches at the edges of its input and dictionary.
    return f"........ {' '.join(tokens)} ........".encode()


def _build_compressor(template_bytes: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        template_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    # Lower levels miss short matches. Keep the match tables small, since each template has its own.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        12, source_size=2048, dict_size=len(template_bytes)
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
