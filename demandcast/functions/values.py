"""Small numeric and evaluation helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, struct

TRUNCATION_TOLERANCE_FACTOR = 1 + 1e-12


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a forecast to a bigint, returning null on overflow.

    The tolerance factor prevents floating-point error from truncating an exact 7 to 6.
    """
    return (value * TRUNCATION_TOLERANCE_FACTOR).try_cast("bigint")


def widen_to_decimal(column: str) -> Column:
    """Cast a bigint to decimal so that multiplying it by another is exact and cannot overflow."""
    return col(column).cast("decimal(19, 0)")


def array_literal(value: object, data_type: str) -> Column:
    """Build one literal from a possibly nested list, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row. Use at most once per ``select``.

    Spark inlines a column's expression into every filter that references it, which multiplies
    the cost of parsing. Generator output is not inlined.
    """
    return explode(array(value))


def with_exchange_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Let several branches of a query share one scan and shuffle of an aggregate's input.

    Filters and projections are not pushed down through a generator, so every branch keeps the same
    subplan below it and Spark reuses the exchange.
    """
    return aggregated_df.select(inline(array(struct("*"))))
