"""Challenger models, each addressing one weakness of the plan's forecast model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    flatten,
    forall,
    get,
    isnotnull,
    lit,
    ln,
    posexplode,
    regr_sxx,
    regr_sxy,
    struct,
    transform,
    try_divide,
    year,
    zeroifnull,
    zip_with,
)

from demandcast.config import ForecastConfig, MonthSpan
from demandcast.functions.cells import sum_cells, map_cells
from demandcast.functions.periods import to_month_index, month_spine
from demandcast.functions.values import evaluate_once
from demandcast.operators.growth import compound_uplift, growth_columns, yearly_ratios
from demandcast.operators.joins import join_group_values
from demandcast.operators.seasonal import attach_profile, month_counts, seasonal_means
from demandcast.operators.timeline import expand_series
from demandcast.operators.years import collect_sorted_years

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))
ERROR_TOLERANCE = 1e-9


def trend_season_regression(
    history: DataFrame, keys: Sequence[str], horizon: MonthSpan
) -> DataFrame:
    """Forecast by least squares on log demand, with a trend and an intercept per month of year.

    The trend is estimated within each month of year, so partial years cannot bias it. This also
    gives a closed-form solution: co-moments per month of year, summed over the series.
    """
    time_index = to_month_index("month_start") - to_month_index(lit(horizon.first))
    log_demand = ln("actual")
    monthly_stats = history.groupBy(*keys, "moy").agg(
        count("*").alias("n_months"),
        avg(time_index).alias("mean_time"),
        avg(log_demand).alias("mean_log"),
        regr_sxy(log_demand, time_index).alias("covariation"),
        regr_sxx(log_demand, time_index).alias("variation"),
    )
    series_window = Window.partitionBy(*keys)
    slope = try_divide(
        F.sum("covariation").over(series_window), F.sum("variation").over(series_window)
    )
    fitted = monthly_stats.withColumns(
        {"slope": zeroifnull(slope), "n_months": F.sum("n_months").over(series_window)}
    )
    matching_months = F.filter(
        month_spine(horizon.first, horizon.last),
        lambda month: F.month(month) == col("moy"),
    )
    return fitted.withColumn("month_start", explode(matching_months)).select(
        *keys,
        "month_start",
        "n_months",
        exp(col("slope") * 12).alias("yearly_growth"),
        exp(col("mean_log") + col("slope") * (time_index - col("mean_time"))).alias(
            "forecast"
        ),
    )


def _exponential_smoothing(values: Column, alpha: Column) -> Column:
    """Exponentially smooth an array, returning its summed squared ``error`` and final ``level``."""

    def make_state(error: Column, level: Column) -> Column:
        return struct(error.alias("error"), level.alias("level"))

    def update_state(acc: Column, value: Column) -> Column:
        residual = value - acc.level
        return make_state(acc.error + residual * residual, acc.level + alpha * residual)

    return aggregate(values, make_state(lit(0.0), values[0]), update_state)


def smoothed_anchor_forecast(
    years: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Forecast from a smoothed, seasonally adjusted level instead of one noisy anchor month.

    Each series uses the smoothing weight with the lowest in-sample error; ties go to the smallest.
    """
    series = (
        yearly_ratios(years, keys)
        .groupBy(*keys)
        .agg(
            seasonal_means(),
            *growth_columns(),
            flatten(collect_sorted_years().cells).alias("months"),
        )
    )
    adjusted = array_compact(
        transform(
            "months",
            lambda actual, i: try_divide(actual, col("seasonal_means")[i % 12]),
        )
    )
    alphas = lit(list(SMOOTHING_WEIGHTS))
    trials = transform(
        alphas, lambda alpha: _exponential_smoothing(col("adjusted"), alpha)
    )
    error_threshold = array_min("trials.error") + ERROR_TOLERANCE
    is_best = transform("trials.error", lambda error: error <= error_threshold)
    levels = (
        series.withColumn("adjusted", evaluate_once(adjusted))
        .withColumn("trials", evaluate_once(trials))
        .withColumn("best", array_position(is_best, True).cast("int") - 1)
        .withColumns(
            {"alpha": get(alphas, "best"), "final_level": get("trials.level", "best")}
        )
    )
    horizon = config.horizon
    uplift = compound_uplift(year("month_start"), horizon.first.year)
    forecast = col("final_level") * col("seasonal_mean") * uplift
    months = attach_profile(
        expand_series(levels, month_spine(horizon.first, horizon.last))
    )
    return months.select(
        *keys, "month_start", "alpha", "final_level", forecast.alias("forecast")
    )


def seasonal_shapes(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return series with all twelve months and their ``shape`` (seasonal means averaging 1)."""
    means = col("seasonal_means")
    return (
        years.groupBy(*keys)
        .agg(seasonal_means())
        .filter(forall(means, isnotnull))
        .withColumn("mean", evaluate_once(sum_cells("seasonal_means") / 12))
        .withColumn(
            "shape", transform(means, lambda month_mean: try_divide(month_mean, "mean"))
        )
    )


def borrow_seasonal_shape(
    years: DataFrame, keys: Sequence[str], peer_keys: Sequence[str]
) -> DataFrame:
    """Impute a twelve-month base for each series that is missing a month of year.

    Uses the mean shape of the complete series with the same ``peer_keys``, or a flat shape if
    there are none, scaled to match the series' observed total.
    """
    donors = (
        seasonal_shapes(years, keys)
        .groupBy(*peer_keys)
        .agg(
            count("*").alias("n_donors"),
            map_cells("avg({cell})", "shape").alias("indexes"),
        )
    )
    incomplete_series = (
        years.groupBy(*keys)
        .agg(month_counts(), F.sum("total").alias("total"))
        .filter(array_contains("month_counts", 0))
    )
    exposure = aggregate(
        zip_with("month_counts", "indexes", lambda n, index: n * index),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        join_group_values(incomplete_series, donors, peer_keys, keys, "left")
        .withColumn("indexes", coalesce("indexes", array_repeat(lit(1.0), 12)))
        .withColumn("level", try_divide("total", exposure))
        .select("*", posexplode("indexes").alias("slot", "season_index"))
        .select(
            *keys,
            (col("slot") + 1).alias("moy"),
            zeroifnull("n_donors").alias("n_donors"),
            "season_index",
            (col("level") * col("season_index")).alias("base"),
            (get("month_counts", "slot") > 0).alias("observed"),
        )
    )
