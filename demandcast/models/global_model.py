"""A global demand model trained across all series.

The model predicts a month's deviation from the series' seasonal mean, based on recent deviations
from those means. All features are log ratios, so series of any size can share the same few
coefficients. Training examples come from backtesting every earlier year, using only the data
available at the time of each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    exp,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from demandcast.analysis import backtest
from demandcast.config import ForecastConfig
from demandcast.functions.cells import get_cell_for_date, map_cells
from demandcast.functions.periods import (
    month_spine,
    calendar_months_between,
    shift_month,
)
from demandcast.operators.seasonal import month_counts
from demandcast.operators.timeline import expand_series
from demandcast.operators.years import explode_to_months

# Added to both numerator and denominator to shrink ratios of small counts towards 1.
PSEUDO_COUNT = 1.0
# Clip log ratios to this magnitude so closures and outlier months do not dominate the fit.
MAX_LOG_RATIO = 1.0
N_FEATURES = 8


def _clipped_log_ratio(value: Column, baseline: Column) -> Column:
    log_ratio = zeroifnull(ln((value + PSEUDO_COUNT) / (baseline + PSEUDO_COUNT)))
    return greatest(least(log_ratio, lit(MAX_LOG_RATIO)), lit(-MAX_LOG_RATIO))


def _year_before_run(lag_years: int) -> Column:
    """Aggregate year rows into cells for the twelve months ending ``lag_years`` before a run."""
    year_expr = f"year(run_date) - {lag_years} - if({{moy}} < month(run_date), 0, 1)"
    return map_cells(f"max(if(cal_year = {year_expr}, {{cell}}, NULL))")


def _median_log_ratio(cells: Column) -> Column:
    """Return the median log ratio of non-null cells to their seasonal means; 0 if all are null."""
    ratios = zip_with(
        cells,
        "seasonal_means",
        lambda cell, mean: when(cell.isNotNull(), _clipped_log_ratio(cell, mean)),
    )

    def median(sorted_values: Column) -> Column:
        n = size(sorted_values)
        return (
            get(sorted_values, shiftright(n - 1, 1))
            + get(sorted_values, shiftright(n, 1))
        ) / 2

    # Wrap the sorted ratios in a single-element array so they are evaluated only once.
    return zeroifnull(transform(array(sort_array(array_compact(ratios))), median)[0])


def build_demand_examples(
    years: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Build one example per historical month, with features as of the preceding yearly run.

    ``years_back`` identifies that run. ``baseline`` is its seasonal mean, or its overall mean for
    a month of year not yet observed. A series' earliest months, where ``has_past`` is false, use
    their own mean as the baseline and have all-zero features.
    """
    runs = backtest.get_available_runs(years, config) or [1]
    backtest_examples = _backtest_examples(years, keys, config, runs).filter(
        isnotnull("actual")
    )
    months_ago = calendar_months_between("month_start", lit(config.run_month))
    cold_start_examples = (
        explode_to_months(backtest.repartition_by_series(years, keys, len(runs)), keys)
        .withColumn("years_back", ceil(months_ago / 12).cast("int"))
        .withColumn("earliest", F.max("years_back").over(Window.partitionBy(*keys)))
        .filter("years_back = earliest")
        .withColumn("baseline", avg("actual").over(Window.partitionBy(*keys)))
        .withColumns(
            {"signals": array_repeat(lit(0.0), N_FEATURES), "has_past": lit(False)}
        )
    )
    return backtest_examples.union(
        cold_start_examples.select(*backtest_examples.columns)
    )


def _backtest_examples(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    years_back: Sequence[int],
) -> DataFrame:
    extra_aggs = [
        month_counts(),
        (F.sum("amount") / F.sum("n_months")).alias("overall_mean"),
        _year_before_run(0).alias("last_year"),
        _year_before_run(1).alias("year_before"),
    ]
    months_ago = "pmod(month(run_date) - 1 - {moy}, 12)"
    last_quarter = map_cells(f"if({months_ago} < 3, {{cell}}, NULL)", "last_year")
    models = backtest.fit_backtest_models(years, keys, config, years_back, extra_aggs)
    series = backtest.with_observed_history(
        models, years, keys, len(years_back)
    ).withColumns(
        {
            "level": _median_log_ratio(col("last_year")),
            "earlier_level": _median_log_ratio(col("year_before")),
            "latest_level": _median_log_ratio(last_quarter),
        }
    )
    next_year = month_spine(shift_month("run_date"), shift_month("run_date", 11))
    months = expand_series(series, next_year).withColumn(
        "baseline", coalesce(get_cell_for_date("seasonal_means"), "overall_mean")
    )
    baseline = col("baseline")
    seasonal_effect = _clipped_log_ratio(baseline, col("overall_mean"))
    features = array(
        "level",
        "earlier_level",
        "latest_level",
        col("level") * calendar_months_between("run_date", "month_start") / 12,
        _clipped_log_ratio(get_cell_for_date("last_year"), baseline),
        seasonal_effect,
        seasonal_effect / greatest(get_cell_for_date("month_counts"), lit(1)),
        seasonal_effect / sqrt(baseline + PSEUDO_COUNT),
    )
    return months.select(
        *keys,
        "years_back",
        "month_start",
        backtest.observed_actual().alias("actual"),
        "baseline",
        features.alias("signals"),
        lit(True).alias("has_past"),
    )


def train_demand_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a weighted ridge regression in one pass, giving high-volume series more weight.

    One low-weight example with zero features and a zero label is added, so the model falls back
    to the baseline when there is no training history.
    """
    labelled = examples.filter(isnotnull("actual")).select(
        "signals",
        _clipped_log_ratio(col("actual"), col("baseline")).alias("label"),
        sqrt(col("baseline") + PSEUDO_COUNT).alias("weight"),
    )
    pseudo_example = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), N_FEATURES), lit(0.0), lit(1.0)
    )
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3)
    return regression.fit(
        labelled.union(pseudo_example).withColumn(
            "features", array_to_vector("signals")
        )
    )


def predict_demand(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` number of admissions, rounded to three decimal places."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("signals"))
    )
    demand = (col("baseline") + PSEUDO_COUNT) * exp("prediction") - PSEUDO_COUNT
    predicted = F.round(greatest(demand, lit(0.0)), 3)
    return scored.select(*examples.columns, predicted.alias("predicted"))
