"""Seasonal profiles: the mean demand of each series by month of year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    isnotnull,
    map_from_entries,
    size,
    struct,
    try_divide,
)

from demandcast.functions.cells import MONTHS_OF_YEAR, map_cells, non_null_months


def seasonal_means() -> Column:
    """Aggregate year rows into the mean for each month of year, ignoring nulls."""
    return map_cells("avg({cell})").alias("seasonal_means")


def month_counts() -> Column:
    """Aggregate year rows into the count of non-null values for each month of year."""
    return map_cells("count({cell})").alias("month_counts")


def attach_profile(monthly_df: DataFrame) -> DataFrame:
    """Add the ``seasonal_mean`` for each row's ``moy``, dropping months with no history."""
    mean = element_at("seasonal_means", col("moy"))
    return monthly_df.withColumn("seasonal_mean", mean).filter(
        isnotnull("seasonal_mean")
    )


def seasonal_ratios(monthly_df: DataFrame) -> DataFrame:
    """Add ``previous_moy`` and ``ratio``, the row's seasonal mean divided by that month's.

    The previous month is the nearest earlier one with a seasonal mean, wrapping from January to
    December. A series' only month is therefore its own predecessor, and its ratios multiply to 1.
    """
    lookback_indices = [f"pmod(moy - {1 + offset}, 12)" for offset in MONTHS_OF_YEAR]
    when_clauses = [
        f"WHEN seasonal_means[{index}] IS NOT NULL THEN {index} + 1"
        for index in lookback_indices
    ]
    previous_mean = element_at("seasonal_means", col("previous_moy"))
    return monthly_df.withColumn(
        "previous_moy", expr(f"CASE {' '.join(when_clauses)} END")
    ).withColumn("ratio", try_divide("seasonal_mean", previous_mean))


def seasonal_profile(year_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the seasonal mean and ratio for each series and observed month of year."""
    series_stats = year_rows.groupBy(*keys).agg(seasonal_means(), month_counts())
    monthly_df = series_stats.withColumn("moy", explode(expr("sequence(1, 12)")))
    return seasonal_ratios(attach_profile(monthly_df)).select(
        *keys,
        "moy",
        element_at("month_counts", col("moy")).alias("n_months"),
        "seasonal_mean",
        "previous_moy",
        "ratio",
    )


def covered_months_of_year(year_rows: DataFrame, scope: str | None = None) -> Column:
    """Return a scalar subquery for the months of year observed in any series.

    If a ``scope`` column is given, coverage is computed separately for each of its values. These
    come from job settings (sections, scenarios, run dates), so the subquery result stays small.
    """
    group_keys = [scope] if scope else []
    coverage = year_rows.groupBy(*group_keys).agg(
        map_cells("max({cell})").alias("cells")
    )
    if scope is None:
        return coverage.select(non_null_months()).scalar()
    entries = collect_list(struct(scope, non_null_months()))
    return coverage.agg(map_from_entries(entries)).scalar()[col(scope)]


def season_coverage(series: DataFrame, covered_months: Column) -> DataFrame:
    """Add ``missing_moys``, the ``covered_months`` absent from a series, and a ``complete`` flag.

    A seasonal mean of 0 also makes a series incomplete, as the next month's ratio is undefined.
    """
    missing_months = array_except(covered_months, non_null_months("seasonal_means"))
    has_no_zero_means = array_position("seasonal_means", 0.0) == 0
    return series.withColumn("missing_moys", missing_months).withColumn(
        "complete", (size("missing_moys") == 0) & has_no_zero_means
    )
