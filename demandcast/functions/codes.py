"""Predicates and mappings for coded values. Values are not trimmed, and nulls never match."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, upper, when

from demandcast.functions.periods import timestamp_ntz_literal

_MAX_CASE_VARIANT_LETTERS = 3


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true."""
    result = None
    for condition, value in cases:
        result = (
            when(condition, value) if result is None else result.when(condition, value)
        )
    return lit(default) if result is None else result.otherwise(default)


def first_failed_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first rule that is false or null, or ``default`` if all pass."""
    return first_match(
        ((~rule.eqNullSafe(True), name) for name, rule in rules.items()), default
    )


def is_code(column: str, code: str, ignore_case: bool = False) -> Column:
    """Return whether ``column`` equals ``code``.

    With ``ignore_case``, a code with few letters is matched against a list of its case variants.
    That predicate can be pushed down to the Parquet scan, whereas case folding runs on every row.
    """
    if not ignore_case:
        return col(column) == code
    if not code.isascii() or sum(map(str.isalpha, code)) > _MAX_CASE_VARIANT_LETTERS:
        return upper(column) == code.upper()
    case_variants = product(*(sorted({char.upper(), char.lower()}) for char in code))
    return col(column).isin(["".join(variant) for variant in case_variants])


def map_codes(
    column: str, mapping: Mapping[str, str], ignore_case: bool = False
) -> Column:
    """Look up the code in ``column`` in ``mapping``; unmapped codes become null."""
    return first_match(
        (is_code(column, code, ignore_case), name) for code, name in mapping.items()
    )


def classify_binary(column: str, match: str, label: str, default: str) -> Column:
    """Return ``label`` where ``column`` equals ``match``, else ``default``, including for nulls."""
    return when(col(column) == match, label).otherwise(default)


def passes_deny_list(
    column: str, codes: Collection[str], keep_null: bool = False
) -> Column:
    """Return whether ``column`` is not in the deny list. Nulls pass only with ``keep_null``."""
    code = col(column)
    allowed = ~code.isin(list(codes))
    return allowed | code.isNull() if keep_null else allowed & code.isNotNull()


def in_feed_window(column: str, start=None, end=None, *, after=None) -> Column:
    """Return whether a row falls within its feed's validity period.

    ``start`` and ``end`` are inclusive; ``after`` is exclusive. The raw string, date or timestamp
    column is compared directly to allow predicate pushdown.
    """

    def to_literal(value: object) -> Column:
        return (
            timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)
        )

    value = col(column)
    conditions = [value.isNotNull()]
    if start is not None:
        conditions.append(value >= to_literal(start))
    if after is not None:
        conditions.append(value > to_literal(after))
    if end is not None:
        conditions.append(value <= to_literal(end))
    return all_of(conditions)
