"""Clean monthly counts into the training history for a forecast.

*Counts* have key columns, ``month_start`` and ``actual``; rows with the same series and month are
additive. A *history* is counts aggregated to one row per series and month. In both, a month without
events has no row and is never imputed as zero.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_sum, year

from demandcast.config import Closure, ForecastConfig, ReportingLag, add_months
from demandcast.functions.codes import all_of, any_of
from demandcast.operators.years import annualise, explode_to_months
from demandcast.sources.schemas import SchemaError

# Reserved column names: the model adds these and would overwrite a key with the same name.
MODEL_COLUMNS = frozenset("""
    actual amount anchor_actual anchor_mean anchor_month annual_level base cal_year cells complete
    forecast growth growth_defaulted method missing_moys month_start moy n_months n_ratios phase
    previous_moy previous_year ratio seasonal_mean seasonal_means total uplift
    """.split())


def check_counts(counts: DataFrame, keys: Sequence[str]) -> None:
    """Validate the schema and keys of ``counts``, raising ``SchemaError`` before any job runs."""
    dtypes = dict(counts.dtypes)
    errors = [f"{name} is missing" for name in (*keys, "actual") if name not in dtypes]
    errors += [f"the name {key} is reserved" for key in keys if key in MODEL_COLUMNS]
    if dtypes.get("month_start") != "date":
        errors.append("month_start must be a date column")
    if not keys:
        errors.append("a series needs a key, if only a constant one")
    if errors:
        raise SchemaError(f"counts: {'; '.join(errors)}")


def drop_open_month(counts: DataFrame, run_date: date) -> DataFrame:
    """Keep only the months that ended before the run date. Null months are also dropped."""
    return counts.filter(col("month_start") < add_months(run_date, 0))


def exclude_years(counts: DataFrame, years: Collection[int]) -> DataFrame:
    """Drop calendar years with abnormal demand."""
    return counts.filter(~year("month_start").isin(list(years))) if years else counts


def drop_unkeyed(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key, which cannot be assigned to a series."""
    return counts.filter(all_of(isnotnull(key) for key in keys))


def is_immature(month: Column, lags: Iterable[ReportingLag]) -> Column:
    return any_of(
        lag.applies() & (month > lag.anchor_month).eqNullSafe(True) for lag in lags
    )


def drop_immature(counts: DataFrame, lags: Collection[ReportingLag]) -> DataFrame:
    """Drop the months that are still incomplete for series with a reporting lag."""
    return counts.filter(~is_immature(col("month_start"), lags)) if lags else counts


def exclude_closures(counts: DataFrame, closures: Iterable[Closure]) -> DataFrame:
    """Drop the months covered by a short list of closures. For a rules table, see ``outages``."""
    for closure in closures:
        is_closed = (col(closure.column) == closure.value) & closure.months.contains()
        counts = counts.filter(~is_closed.eqNullSafe(True))
    return counts


def usable_counts(
    counts: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Validate ``counts`` and return the rows eligible for training, without aggregating."""
    check_counts(counts, keys)
    completed_months = drop_open_month(drop_unkeyed(counts, keys), config.run_date)
    return exclude_years(completed_months, config.excluded_years)


def aggregate_monthly_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum counts across feeds, wards and incremental loads to one row per series and month."""
    valid_df = drop_unkeyed(counts, [*keys, "month_start"])
    return valid_df.groupBy(*keys, "month_start").agg(F.sum("actual").alias("actual"))


def tidy_history(
    counts: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Return a run's history in long format: keys, ``month_start``, ``moy`` and ``actual``."""
    return explode_to_months(annualise(usable_counts(counts, keys, config), keys), keys)


def distinct_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def select_series(
    df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the series in ``series_df``, which may contain duplicate keys."""
    return df.join(distinct_series(series_df, keys), list(keys), "left_semi")


def roll_up(monthly: DataFrame, pool_keys: Sequence[str], measure: str) -> DataFrame:
    """Aggregate one row per series and month to ``demand`` and ``n_series`` per pool and month."""
    return monthly.groupBy(*pool_keys, "month_start").agg(
        try_sum(measure).alias("demand"), count("*").alias("n_series")
    )
