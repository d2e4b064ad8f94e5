"""Check whether a statement still grants its licence, given its edits and surrounding clauses.

Wrongly approving a text costs more than flagging it for manual review, so any change within the
statement's sentence is flagged unless it is known to be benign. Neighbouring sentences may be
unrelated, and are flagged only if they restrict something that licences cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice

from demandcast.llm.license_texts import DISCLAIMERS, Template

# Maximum context checked on each side of a statement: clauses (excluding disclaimers), characters.
N_NEIGHBOURS = 2
NEIGHBOUR_CHARS = 2_000

# Words that can be added, removed or interchanged without changing a licence's meaning.
FILLER_WORDS = frozenset("a an hereby licence license the v version".split())
SYNONYMS = (
    "licensed available distributed licenced provided published released",
    "person individual",
    "program file library package project",
)
LIST_MARKERS = frozenset("1 2 3 4 b c d i ii iii iv".split())
# Words that can introduce a statement, and words that only refer to the full licence text.
CONNECTIVE_WORDS = frozenset(
    "and are hereby is license made".split() + SYNONYMS[0].split()
)
REFERENCE_WORDS = FILLER_WORDS.union(
    """accompanying at be can copying details directory file for found full in information
    international md more of project root see source text that this tree txt universal unported
    """.split()
)
# Words that signal a restriction or negation, and words for the things a licence can restrict.
RESTRICTION_WORDS = frozenset(
    """cannot except excluded excluding exclusively forbidden formerly must neither never no non
    noncommercial nor not only parts portions previously prohibited requires restricted revoked
    shall solely t unless void without""".split()
)
SUBJECT_WORDS = frozenset(
    """academic code commercial commercially copied copy copying derivative distribute distributed
    distribution grant granted licence license licensed modification modified modify noncommercial
    permission permitted personal purposes redistribute redistributed redistribution resale research
    rights sale sell software sold train training usage use used work""".split()
)

_CANONICAL_SYNONYM = {
    word: group.split()[0] for group in SYNONYMS for word in group.split()
}
# A newline ends a clause only before a capital letter or blank line; otherwise it is a line wrap.
_CLAUSE_END = re.compile(r"(?<=[.!?])\s|\n(?=[^\w\n]*[A-Z\n])")
_URL = re.compile(r"(?:https?://|www\.)\S+")
_WORD = re.compile(r"[^\W_]+|\+")


def _words(clause: str) -> list[str]:
    return _WORD.findall(_URL.sub("", clause.lower()))


def _trigrams(words: Sequence[str]) -> Iterator[tuple[str, ...]]:
    return zip(words, words[1:], words[2:])


_DISCLAIMER_TRIGRAMS = frozenset(
    chain.from_iterable(_trigrams(_words(text)) for text in DISCLAIMERS)
)


def is_disclaimer(words: Sequence[str]) -> bool:
    """Return whether an apparent licence notice is only a fragment of a standard disclaimer."""
    return _DISCLAIMER_TRIGRAMS.issuperset(_trigrams(words))


def is_benign_difference(
    expected: Sequence[str], actual: Sequence[str], template: Template
) -> bool:
    """Return whether replacing ``expected`` with ``actual`` preserves the template's meaning."""
    expected, actual = (
        [
            _CANONICAL_SYNONYM.get(word, word)
            for word in words
            if word not in FILLER_WORDS
        ]
        for words in (expected, actual)
    )
    if not expected:
        has_digits = any(map(str.isdigit, template.text))
        return not actual or (
            len(actual) == 1 and actual[0] in LIST_MARKERS and not has_digits
        )
    is_placeholder = set(expected) <= set(template.names.split())
    return expected == actual or (
        is_placeholder and RESTRICTION_WORDS.isdisjoint(actual)
    )


def qualifiers(text_before: str, statement: str, text_after: str) -> list[str]:
    """Return the surrounding clauses that negate, limit or extend a statement's grant, in order."""
    *preceding_clauses, prefix = _CLAUSE_END.split(text_before + statement[0])
    prefix = prefix[:-1]
    following_clauses = _CLAUSE_END.split(text_after)
    prefix_words = _words(prefix)
    has_valid_start = (
        not prefix_words
        or prefix_words[-1] in CONNECTIVE_WORDS
        or statement[0].isupper()
    )
    [(suffix, suffix_words)] = _strip_disclaimers(
        [following_clauses[0].partition("\n")[0]]
    )

    flagged_clauses = list(
        _find_restrictive_clauses(_strip_disclaimers(preceding_clauses)[::-1])
    )[::-1]
    if not has_valid_start or not RESTRICTION_WORDS.isdisjoint(prefix_words):
        flagged_clauses.append(prefix)
    if not REFERENCE_WORDS.issuperset(suffix_words):
        flagged_clauses.append(suffix)
    flagged_clauses += _find_restrictive_clauses(_strip_disclaimers(following_clauses))
    return list(dict.fromkeys(" ".join(clause.split()) for clause in flagged_clauses))


def _strip_disclaimers(clauses: list[str]) -> list[tuple[str, list[str]]]:
    """Pair each clause with its words, excluding those that belong to a standard disclaimer."""
    clause_words = list(map(_words, clauses))
    trigrams = enumerate(_trigrams(list(chain.from_iterable(clause_words))))
    disclaimer_idx = {
        start + n
        for start, trigram in trigrams
        if trigram in _DISCLAIMER_TRIGRAMS
        for n in range(3)
    }
    word_idx = iter(range(sum(map(len, clause_words))))
    return [
        (c, [w for w in words if next(word_idx) not in disclaimer_idx])
        for c, words in zip(clauses, clause_words)
    ]


def _find_restrictive_clauses(clauses: list[tuple[str, list[str]]]) -> Iterator[str]:
    for clause, words in islice((pair for pair in clauses if pair[1]), N_NEIGHBOURS):
        if not RESTRICTION_WORDS.isdisjoint(words) and not SUBJECT_WORDS.isdisjoint(
            _words(clause)
        ):
            yield clause
