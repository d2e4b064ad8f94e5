"""Estimate mean year-on-year growth per series or pool, and compound it over the horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, sequence, try_divide

from demandcast.config import MonthSpan


def yearly_ratios(yearly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_year`` and the ``ratio`` of each year's monthly mean to the previous year's.

    The previous year is the nearest earlier one in the data, so a multi-year gap is a single step.
    """
    year_window = Window.partitionBy(*keys).orderBy("cal_year")
    monthly_mean = try_divide("amount", "n_months")
    return yearly.withColumns(
        {
            "previous_year": lag("cal_year").over(year_window),
            "ratio": try_divide(monthly_mean, lag(monthly_mean).over(year_window)),
        }
    )


def growth_columns() -> list[Column]:
    """Return aggregates over yearly ratios. With no ratios, growth defaults to 1 and is flagged."""
    return [
        expr("count(ratio) AS n_ratios"),
        expr("coalesce(avg(ratio), 1D) AS growth"),
        expr("count(ratio) = 0 AS growth_defaulted"),
    ]


def mean_growth(yearly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' ``growth`` as the arithmetic mean of its yearly ratios."""
    return yearly_ratios(yearly, keys).groupBy(*keys).agg(*growth_columns())


def aggregate_pool_years(yearly: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Sum ``amount`` and ``n_months`` across all series per pool and year.

    A pool's level is therefore the mean per series-month, so adding a small series lowers it even
    though the pool's total rises.
    """
    return yearly.groupBy(*pool_keys, "cal_year").agg(
        F.sum("amount").alias("amount"), F.sum("n_months").alias("n_months")
    )


def pooled_growth(yearly: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Compute ``growth`` per pool, for series too sparse to estimate individually."""
    return mean_growth(aggregate_pool_years(yearly, pool_keys), pool_keys)


def expand_years(growth_df: DataFrame, horizon: MonthSpan) -> DataFrame:
    """Explode each row into one row per ``cal_year`` that overlaps the horizon."""
    horizon_years = sequence(lit(horizon.first.year), lit(horizon.last.year))
    return growth_df.withColumn("cal_year", explode(horizon_years))


def compound_uplift(year: Column, first_year: Column | int) -> Column:
    """Compound ``growth`` once in the horizon's first calendar year and again each January."""
    return F.pow("growth", year - first_year + 1)


def uplift_table(growth_df: DataFrame, horizon: MonthSpan) -> DataFrame:
    """Expand ``growth_df`` to every ``cal_year`` of the horizon and add that year's ``uplift``."""
    uplift = compound_uplift(col("cal_year"), horizon.first.year)
    return expand_years(growth_df, horizon).withColumn("uplift", uplift)
