"""Year rows, the model's internal representation of a history.

A year row holds one calendar year of one series: its keys, ``cal_year``, twelve monthly ``cells``,
their ``total``, their non-null count (``n_months``) and ``annual_level``, the total scaled to
twelve months. Levels are derived from ``amount``, the total as a double, to avoid overflow.

A series has at most one row per calendar year, so it is safe to process a whole series in one
task, regardless of how many source events or returns it aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    make_date,
    posexplode,
    when,
    year,
)

from demandcast.config import MonthSpan, ReportingLag, add_months
from demandcast.functions.cells import (
    sum_cells_as_double,
    count_cells,
    sum_cells,
    map_cells,
    non_null_months,
    sum_into_cells,
)
from demandcast.functions.periods import date_parts
from demandcast.functions.values import evaluate_once


def _with_annual_level(year_rows: DataFrame) -> DataFrame:
    # Filtering out empty years also makes every consumer depend on all cells, preventing column
    # pruning. Their plans are then identical up to the shuffle, so Spark reuses the exchange.
    summary_columns = {
        "n_months": count_cells(),
        "total": sum_cells(),
        "amount": sum_cells_as_double(),
    }
    non_empty_years = year_rows.withColumns(summary_columns).filter("n_months > 0")
    return non_empty_years.withColumn("annual_level", expr("amount / n_months * 12"))


def annualise(
    counts: DataFrame, keys: Sequence[str], measure: str = "actual"
) -> DataFrame:
    """Sum monthly counts into year rows. This is the model's only shuffle of input-sized data.

    Partial years are scaled to twelve months without any seasonal correction.
    """
    with_date_parts = counts.select(*keys, *date_parts(), measure).filter(
        isnotnull("cal_year")
    )
    year_rows = with_date_parts.groupBy(*keys, "cal_year").agg(
        sum_into_cells(measure).alias("cells")
    )
    return _with_annual_level(year_rows)


def sum_years(year_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the monthly cells element-wise, grouped by ``keys`` and ``cal_year``."""
    summed = year_rows.groupBy(*keys, "cal_year").agg(
        map_cells("sum({cell})").alias("cells")
    )
    return _with_annual_level(summed)


def month_bit(month: Column | str) -> Column:
    """Encode a date's month as one bit of a 12-bit mask, with January as the lowest bit."""
    return call_function("shiftleft", lit(1), F.month(month) - 1)


def mask_months(year_rows: DataFrame, bitmask: Column) -> DataFrame:
    """Null out the cells whose ``month_bit`` is set in ``bitmask``, and drop all-null years.

    This derives variants of a history, for scenarios or past runs, without another scan.
    """
    masked_cells = map_cells("if(bit_get(_blanked, {moy} - 1) = 1, NULL, {cell})")
    masked = year_rows.withColumn("_blanked", bitmask).withColumn(
        "cells", evaluate_once(masked_cells)
    )
    return _with_annual_level(masked.drop("_blanked"))


def month_bits_from(month: Column) -> Column:
    """Return a bitmask of a year row's months on or after ``month``."""
    years_ahead = col("cal_year") - year(month)
    # In two's complement, negating a single bit sets that bit and all higher ones.
    return (
        when(years_ahead > 0, -1).when(years_ahead == 0, -month_bit(month)).otherwise(0)
    )


def immature_bits(lags: Iterable[ReportingLag]) -> Column:
    """Return a bitmask of a year row's months that are incomplete due to reporting lag."""
    bitmask = lit(0)
    for lag in lags:
        lag_mask = month_bits_from(lit(add_months(lag.anchor_month, 1)))
        bitmask = bitmask.bitwiseOR(when(lag.applies(), lag_mask).otherwise(0))
    return bitmask


def explode_to_months(year_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode non-null cells into rows of ``columns``, ``month_start``, ``moy`` and ``actual``."""
    exploded = year_rows.select(
        *columns, "cal_year", posexplode("cells").alias("_slot", "actual")
    )
    moy = col("_slot") + 1
    month_start = make_date("cal_year", moy, lit(1))
    return exploded.filter(isnotnull("actual")).select(
        *columns, month_start.alias("month_start"), moy.alias("moy"), "actual"
    )


def series_history(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return history partitioned by series, so per-series windows and groupings need no shuffle."""
    return explode_to_months(annualise(counts, keys).repartition(*keys), keys)


def total_within(span: MonthSpan) -> Column:
    """Aggregate year rows into the total for the months in ``span``, treating nulls as 0."""
    terms = [
        f"coalesce(if(cal_year = {month.year}, cells[{month.month - 1}], NULL), 0)"
        for month in span.months
    ]
    return expr(f"sum({' + '.join(terms)})")


def collect_sorted_years() -> Column:
    """Collect a series' year rows into an array of (``cal_year``, ``cells``), sorted by year."""
    return expr("sort_array(collect_list(struct(cal_year, cells)))")


def first_month() -> Column:
    """Aggregate year rows into the earliest month with a non-null value."""
    return F.min(make_date("cal_year", array_min(non_null_months()), lit(1)))


def last_month() -> Column:
    """Aggregate year rows into the latest month with a non-null value."""
    return F.max(make_date("cal_year", array_max(non_null_months()), lit(1)))


def last_observed_month(year_rows: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Return each pool's ``last_month``, the latest month in which any of its series has data."""
    return year_rows.groupBy(*pool_keys).agg(last_month().alias("last_month"))
