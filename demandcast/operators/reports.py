"""Reshape histories and forecasts into report tables for planners."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from demandcast.config import MonthSpan
from demandcast.functions.cells import MONTH_COLUMNS, month_columns, sum_into_cells
from demandcast.functions.codes import first_match
from demandcast.functions.keys import series_label
from demandcast.functions.periods import date_parts
from demandcast.operators.feeds import union_feeds
from demandcast.operators.ranking import add_group_row_number, add_global_row_number
from demandcast.operators.timeline import horizon_cells

ACTUAL = "actual"
FORECAST = "forecast"
HIGHLIGHTED_YEARS = 2


def union_sections(*tables: DataFrame) -> DataFrame:
    """Union the tables of several datasets, adding a 1-based ``section`` number to each."""
    return union_feeds(
        *(
            table.select(lit(n).alias("section"), "*")
            for n, table in enumerate(tables, start=1)
        )
    )


def union_actuals_and_forecasts(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actuals and forecasts, adding a ``kind`` column to distinguish them."""
    return union_feeds(
        actuals.withColumn("kind", lit(ACTUAL)),
        forecasts.withColumn("kind", lit(FORECAST)),
    )


def combine_uplifts(
    uplifts: DataFrame, key_array_col: str, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Unpack ``key_array_col`` into one column per key, null for sections without that key.

    ``keys`` lists the key names of each section, in section order.
    """
    key_names = dict.fromkeys(name for section_keys in keys for name in section_keys)
    key_columns = [
        first_match(
            (col("section") == section, get(key_array_col, section_keys.index(name)))
            for section, section_keys in enumerate(keys, start=1)
            if name in section_keys
        ).alias(name)
        for name in key_names
    ]
    return uplifts.select("section", *key_columns, "cal_year", "growth", "uplift")


def wide_forecast(
    model: DataFrame, keys: Sequence[Column | str], horizon: MonthSpan
) -> DataFrame:
    """Forecast each fitted series with one column per horizon month, named ``yyyy-MM-dd``.

    Values are computed row by row, so no explode, pivot or shuffle is needed.
    """
    forecasts = model.select(*keys, horizon_cells(horizon).alias("_cells"))
    month_exprs = [
        f"_cells[{i}] AS `{month}`" for i, month in enumerate(horizon.months)
    ]
    return forecasts.selectExpr("* EXCEPT (_cells)", *month_exprs)


def long_forecast(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot ``wide_forecast`` output, dropping nulls. All non-key columns must be months."""
    month_names = [name for name in wide_df.columns if name not in keys]
    months = expr(f"array({', '.join(f"DATE '{name}'" for name in month_names)})")
    values = expr(f"array({', '.join(f'`{name}`' for name in month_names)})")
    exploded = wide_df.select(*keys, posexplode(values).alias("_step", "forecast"))
    month_start = months[col("_step")].alias("month_start")
    return exploded.filter(isnotnull("forecast")).select(*keys, month_start, "forecast")


def year_month_matrix(
    counts: DataFrame, forecast: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pivot to one row per series, ``cal_year`` and ``kind``, with columns ``m01`` to ``m12``.

    Both inputs are summed by ``keys``, so coarser keys produce a pool-level matrix.
    """
    actuals = counts.select(*keys, "month_start", col("actual").alias("_demand"))
    forecasts = forecast.select(*keys, "month_start", col("forecast").alias("_demand"))
    demand = union_actuals_and_forecasts(actuals, forecasts).dropna(
        subset=["month_start", "_demand"]
    )
    with_date_parts = demand.select("*", *date_parts())
    year_rows = with_date_parts.groupBy(*keys, "cal_year", "kind").agg(
        sum_into_cells("_demand").alias("cells")
    )
    return year_rows.select(*keys, "cal_year", "kind", month_columns())


def order_report(
    matrix: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, ordered by keys, year and kind, and partitioned by ``within`` if given."""
    sort_keys = [*(key for key in keys if key not in within), "cal_year", "kind"]
    numbered = (
        add_group_row_number(matrix, within, sort_keys)
        if within
        else add_global_row_number(matrix, sort_keys)
    )
    return numbered.select(*keys, "cal_year", "kind", "row_no", *MONTH_COLUMNS)


def yearly_overlay(matrix: DataFrame, keys: Sequence[str], run_date: date) -> DataFrame:
    """Unpivot a matrix into chart data: twelve points per row, keeping nulls as gaps.

    ``band`` distinguishes the years just after the run year from past and later years.
    """
    years_ahead = col("cal_year") - run_date.year
    band = first_match(
        [(years_ahead <= 0, "past"), (years_ahead <= HIGHLIGHTED_YEARS, "next")],
        "later",
    )
    points = matrix.select(
        "*", posexplode(array(*MONTH_COLUMNS)).alias("_slot", "demand")
    )
    return points.select(
        *keys,
        "cal_year",
        "kind",
        (col("_slot") + 1).alias("moy"),
        series_label([key for key in keys if key != "section"]).alias("label"),
        band.alias("band"),
        "demand",
    )


def report_index(matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise a matrix by series, with its label, row count, year range and control totals."""
    row_total = expr(" + ".join(f"coalesce({month}, 0BD)" for month in MONTH_COLUMNS))
    totals = [
        F.sum(when(col("kind") == kind, row_total).otherwise(0))
        .try_cast("bigint")
        .alias(f"{kind}_total")
        for kind in (ACTUAL, FORECAST)
    ]
    label = series_label([key for key in keys if key != "section"]).alias("label")
    return matrix.groupBy(*keys).agg(
        label,
        count("*").alias("report_rows"),
        F.min("cal_year").alias("first_year"),
        F.max("cal_year").alias("last_year"),
        *totals,
    )
