"""Validate the monthly admission counts (returns) submitted by other providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from demandcast.config import MonthSpan
from demandcast.functions.codes import all_of, first_failed_rule
from demandcast.functions.periods import parse_month
from demandcast.functions.values import evaluate_once

SERIES_KEYS = ("provider_id", "specialty", "stay_class")
POOL_KEYS = ("provider_id", "stay_class")


def _validation_rules() -> dict[str, Column]:
    return {
        **{f"no_{key}": isnotnull(key) for key in SERIES_KEYS},
        "bad_month": isnotnull("month_start"),
        "bad_count": col("admissions") > 0,
    }


def _with_month_start(returns_df: DataFrame) -> DataFrame:
    return returns_df.withColumn(
        "month_start", evaluate_once(parse_month(col("month_text")))
    )


def filter_valid_returns(returns_df: DataFrame) -> DataFrame:
    """Keep returns with non-null keys, a valid month and a positive count, as monthly counts.

    Adds ``month_start`` and renames ``admissions`` to ``actual``.
    """
    valid_df = _with_month_start(returns_df).filter(
        all_of(_validation_rules().values())
    )
    return valid_df.withColumnRenamed("admissions", "actual")


def filter_returns_by_months(returns_df: DataFrame, months: MonthSpan) -> DataFrame:
    """Keep valid returns within ``months``, filtering on the raw text for predicate pushdown."""
    first_month = months.first.isoformat()
    last_month = months.last.isoformat()
    return filter_valid_returns(
        returns_df.filter(col("month_text").between(first_month, last_month))
    )


def filter_invalid_returns(returns_df: DataFrame) -> DataFrame:
    """Keep returns that fail validation, unchanged except for an added rejection ``reason``."""
    validated_df = _with_month_start(returns_df).withColumn(
        "reason", first_failed_rule(_validation_rules())
    )
    return validated_df.filter(isnotnull("reason")).drop("month_start")
