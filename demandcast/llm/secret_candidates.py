"""Find candidate credentials and extract features that separate them from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 80
MIN_CLUE_COUNT = 10

# Substrings of the variable and key names that credentials are assigned to.
_SECRET_NAME_REGEX = "(?i:pass|pw|secret|token|key|credential|auth)"
_UNQUOTED_VALUE_REGEX = r"""([^\s"'`,;<]+)"""
_QUOTED_VALUE_REGEX = (
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|`([^`\n]++)`)"""
)

# Deliberately permissive patterns whose last group captures the value. Earlier patterns win on
# overlap. Named or quoted values may have any length; filtering them is left to the forest model.
SHAPE_REGEXES = {
    "private_key": r"PRIVATE KEY(?: BLOCK)?-----\s*+((?:\s*+(?!-----)\S)++)\s*-----END",
    "url_password": r"://[^\s:/@]*+:([^\s/]+)@",
    "login_option": r"""\s(?:-u|--user)[ =]["']?[^\s:]++:([^\s"']+)""",
    "authorization": r"(?i:bearer|authorization\W++(?:basic|token)) +([\w.~+/-]+=*)",
    "quoted_value": rf"(?:[=:]>?|{_SECRET_NAME_REGEX}\w{{0,32}}+(?:\(| is | )|(?i:identified by))[ \t]*+"
    + _QUOTED_VALUE_REGEX,
    "named_value": rf"""{_SECRET_NAME_REGEX}\w{{0,32}}+["']?(?:[ \t]*+(?::=|=>?|:)|>| is\b:?)[ \t]*+{_UNQUOTED_VALUE_REGEX}""",
    "spaced_value": r"(?i:passw(?:or)?d|requirepass|-(?:secret|token|key))[ \t]++(?![=:]|is\b)"
    + _UNQUOTED_VALUE_REGEX,
    "long_token": r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))"
    r"(?:(?<=:)//)?([\w+/-]+(?:\.[\w+/-]{8,})*={0,2})",
}
# Every match of the patterns above contains one of these, so texts without any can be skipped.
PREFILTER_REGEX = rf"[0-9=:]|[a-z][A-Z]|{_SECRET_NAME_REGEX}|(?i:bearer|identified by)"

_PATTERNS = {shape: re.compile(pattern) for shape, pattern in SHAPE_REGEXES.items()}
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[^\W\d_][^\W\dA-Z_]*")


class Finding(NamedTuple):
    """A candidate ``value`` in the file at ``path``, with its surrounding context."""

    path: str
    before: str
    value: str
    after: str

    @classmethod
    def at(cls, path: str, text: str, start: int, end: int) -> Finding:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        return cls(path, before, text[start:end], text[end : end + CONTEXT_CHARS])

    def clues(self) -> dict[str, list[str]]:
        """Return tokens grouped by role: the value's name, nearby words, file path and content."""
        before = _words(self.before.rpartition("\n")[2] or self.before)
        return {
            "name": before[-1:],
            "qualifier": before[-2:-1],
            "neighbour": before[-5:-2] + _words(self.after.partition("\n")[0])[:2],
            "path": _words(self.path),
            "prefix": [self.value[:3]],
            "content": [word for word in _words(self.value) if len(word) > 2],
        }


def find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the pattern name, start and end of each candidate. Spans never overlap."""
    covered = bytearray(len(text))
    for shape, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex)
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                yield shape, start, end


def fit_clue_log_odds(
    findings: Sequence[Finding], labels: Sequence[int]
) -> dict[tuple, float]:
    """Return how much each sufficiently frequent clue shifts the log odds of a real secret."""
    total_counts = Counter()
    positive_counts = Counter()
    for finding, label in zip(findings, labels):
        clues = {
            (role, word) for role, words in finding.clues().items() for word in words
        }
        total_counts.update(clues)
        positive_counts.update(clues if label else ())

    def log_odds(n_positive: int, n_total: int) -> float:
        return math.log((n_positive + 1) / (n_total - n_positive + 1))

    prior = log_odds(sum(labels), len(labels))
    return {
        clue: log_odds(positive_counts[clue], n) - prior
        for clue, n in total_counts.items()
        if n >= MIN_CLUE_COUNT
    }


def extract_features(
    finding: Finding, dictionary: Collection[str], clue_log_odds: Mapping[tuple, float]
) -> list[float]:
    """Return length, character class, transition, dictionary, entropy and context features."""
    value = finding.value
    char_classes = list(map(_char_class, value))
    class_counts = Counter(char_classes)
    transitions = Counter(map("".join, pairwise(char_classes)))
    codepoint_deltas = Counter(
        ord(right) - ord(left) for left, right in pairwise(value)
    )
    char_features = [
        *(class_counts[char_class] for char_class in "aA0-"),
        transitions["aA"] + transitions["Aa"],
        transitions["a0"] + transitions["0a"] + transitions["A0"] + transitions["0A"],
        codepoint_deltas[0],
        codepoint_deltas[1],
        _count_dictionary_chars(value.lower(), dictionary),
        -sum(n * math.log2(n / len(value)) for n in Counter(value).values()),
    ]
    context_features = [
        bool(re.search(r"""[=:]>? *["']?$""", finding.before)),
        finding.before.endswith(":") and finding.after.startswith("@"),
        finding.before.endswith(tuple("\"'`")),
        value.count(" "),
        bool(re.search(r"[(\[{<>]|^\$[A-Z]", value)),
    ]
    for role, words in finding.clues().items():
        scores = [0.0, *(clue_log_odds.get((role, word), 0.0) for word in words)]
        context_features += [max(scores), min(scores)]
    return [
        float(len(value)),
        *(n / len(value) for n in char_features),
        *map(float, context_features),
    ]


def _char_class(char: str) -> str:
    return (
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "-"
    )


def _count_dictionary_chars(value: str, dictionary: Collection[str]) -> int:
    """Count the characters covered by dictionary words of four to twelve letters."""
    total = covered_end = 0
    for letters in re.finditer(r"[a-z]{4,}", value):
        for start in range(letters.start(), letters.end() - 3):
            for end in range(
                min(start + 12, letters.end()), max(start + 3, covered_end), -1
            ):
                if value[start:end] in dictionary:
                    total = total + end - max(start, covered_end)
                    covered_end = end
                    break
    return total


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]
