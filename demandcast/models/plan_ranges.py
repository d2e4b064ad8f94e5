"""Prediction intervals for a group's yearly totals, bootstrapped from backtest errors.

Errors are correlated across a provider's series, so per-series intervals cannot be summed. The
resampling unit is therefore a whole group-year: the ratio of total actuals to total forecasts.
This includes services that opened or closed, and months with no admissions.

Much of the error is predictable: a plan that differs from the group's latest year, because it
still includes closed services or compounds an extreme growth rate, is off by roughly that *gap*.
Gaps widen as a history ages, so only the residual errors are resampled. Each simulated path starts
from the current gap and samples one first-year error, plus one error increment per later year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    flatten,
    floor,
    lag,
    lit,
    ln,
    month,
    percentile,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from demandcast.analysis.backtest import (
    get_available_runs,
    forecast_backtest_runs,
    fit_backtest_models,
)
from demandcast.config import ForecastConfig
from demandcast.functions.cells import sum_cells, sum_into_cells
from demandcast.functions.keys import hash_bucket
from demandcast.functions.periods import (
    financial_year,
    month_spine,
    calendar_months_between,
)
from demandcast.functions.values import evaluate_once
from demandcast.operators.history import exclude_years
from demandcast.operators.years import first_month, last_month, explode_to_months
from demandcast.session import materialise

# A single group has too few errors to bootstrap from. Its sampling pool combines this many
# quantiles of all groups' errors with OWN_ERROR_WEIGHT copies of each of its own.
SHARED_QUANTILES = 50
OWN_ERROR_WEIGHT = 4
# Historical errors understate future uncertainty. This factor is calibrated so that intervals from
# runs up to 2020 would have covered 80% of the totals up to 2021.
WIDENING_FACTOR = 1.95


def _zero_filled_group_actuals(
    years: DataFrame, group_col: str, config: ForecastConfig
) -> DataFrame:
    """Return each group's actuals, plus a zero row for each non-excluded month in its span."""
    spans = years.groupBy(group_col).agg(
        month_spine(first_month(), last_month()).alias("months")
    )
    zeros = spans.selectExpr(
        f"`{group_col}`", "explode(months) AS month_start", "0L AS actual"
    )
    included_zeros = exclude_years(zeros, config.excluded_years).withColumn(
        "moy", month("month_start")
    )
    return explode_to_months(years, [group_col]).unionByName(included_zeros)


def _yearly_errors(
    years: DataFrame, keys: Sequence[str], group_col: str, config: ForecastConfig
) -> DataFrame:
    """Compute forecast ``total``, log ``gap`` and ``error`` per group, run and financial year."""
    runs = [0, *get_available_runs(years, config)]
    fin_year = financial_year().alias("fin_year")
    planned = (
        forecast_backtest_runs(
            fit_backtest_models(years, keys, config, runs), config, runs
        )
        .withColumn("amount", col("forecast").cast("double"))
        .groupBy(group_col, "years_back", fin_year)
        .agg(
            try_sum("forecast").alias("total"),
            sum_into_cells("amount").alias("planned"),
        )
    )
    months = _zero_filled_group_actuals(years, group_col, config)
    actuals = sum_into_cells("actual")
    next_run = floor(
        calendar_months_between("month_start", lit(config.anchor_month)) / 12
    )
    reported = months.groupBy(group_col, fin_year).agg(actuals.alias("reported"))
    recent = months.groupBy(group_col, next_run.alias("years_back")).agg(
        actuals.alias("recent")
    )
    log_error, gap = (
        ln(try_divide(sum_cells(cells_col, "planned"), sum_cells("planned", cells_col)))
        for cells_col in ("reported", "recent")
    )
    run_window = Window.partitionBy(group_col, "years_back").orderBy("fin_year")
    return (
        planned.join(reported, [group_col, "fin_year"], "left")
        .join(recent, [group_col, "years_back"], "left")
        .withColumn("gap", zeroifnull(gap))
        .withColumn("beyond", log_error - col("gap"))
        .withColumn("lead", row_number().over(run_window))
        .withColumn(
            "error", col("beyond") - lag("beyond", default=0.0).over(run_window)
        )
        .withColumn("is_first", col("lead") == 1)
        .select(
            group_col,
            "years_back",
            "fin_year",
            "total",
            "gap",
            "lead",
            "is_first",
            "error",
        )
    )


def _with_bootstrap_errors(
    plan: DataFrame, errors: DataFrame, group_col: str
) -> DataFrame:
    """Add the error sampling pool (``urn``) and ``n_errors`` to each planned year."""

    def error_quantiles(condition: Column) -> Column:
        # Rounding limits the distinct values that the exact percentile must keep in memory.
        probabilities = [(n + 0.5) / SHARED_QUANTILES for n in range(SHARED_QUANTILES)]
        return coalesce(
            percentile(when(condition, F.round("error", 3)), probabilities), lit([0.0])
        )

    is_first = col("is_first")
    shared_quantiles = errors.agg(
        array(error_quantiles(~is_first), error_quantiles(is_first))
    ).scalar()
    group_errors = errors.groupBy(group_col, "is_first").agg(
        sort_array(collect_list("error")).alias("own")
    )
    error_pool = concat(
        flatten(array_repeat("own", OWN_ERROR_WEIGHT)),
        shared_quantiles[is_first.cast("int")],
    )
    return plan.join(group_errors, [group_col, "is_first"]).withColumns(
        {"urn": error_pool, "n_errors": size("own").cast("bigint")}
    )


def plan_total_ranges(
    years: DataFrame,
    keys: Sequence[str],
    group_col: str,
    config: ForecastConfig,
    coverage_percent: int = 80,
    n_paths: int = 201,
    widening_factor: float = WIDENING_FACTOR,
) -> DataFrame:
    """Return the planned total and prediction interval per ``group_col`` key and financial year.

    Uses every backtest run that the history supports. ``median_total`` is the plan adjusted for
    its gap and the backtest bias. ``n_errors`` counts the group's own past errors in that year's
    sampling pool. Sampling is hash-based, so results are deterministic.
    """

    def sample_error(path_id: Column) -> Column:
        return col("urn")[
            hash_bucket([group_col, "fin_year", path_id], size("urn")).cast("int")
        ]

    def accumulate_errors(acc: Column, draws: Column) -> Column:
        return zip_with(acc, draws, lambda error, increment: error + increment)

    yearly_errors = materialise(
        _yearly_errors(years, keys, group_col, config), "errors"
    )
    # Runs covering the same two years see nearly the same error increment, so count it only once.
    plan = _with_bootstrap_errors(
        yearly_errors.filter("years_back = 0"),
        yearly_errors.filter("lead <= 2"),
        group_col,
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("fin_year")
    draws = transform(sequence(lit(1), lit(n_paths)), sample_error)
    paths = sort_array(
        aggregate("draws", array_repeat(lit(0.0), n_paths), accumulate_errors)
    )
    tail_prob = (100 - coverage_percent) / 200
    low, median, high = (
        col("paths")[round(q * (n_paths - 1))] for q in (tail_prob, 0.5, 1 - tail_prob)
    )
    totals = [
        (
            col("total") * exp(col("gap") + median + widening_factor * (error - median))
        ).alias(name)
        for name, error in (
            ("lower_total", low),
            ("median_total", median),
            ("upper_total", high),
        )
    ]
    # The data is small but each row is compute-heavy, so repartition to use all cores.
    return (
        plan.repartition(years.sparkSession.sparkContext.defaultParallelism, group_col)
        .withColumn("draws", collect_list(draws).over(cumulative_window))
        .withColumn("paths", evaluate_once(paths))
        .select(
            group_col,
            "fin_year",
            col("total").alias("forecast_total"),
            "n_errors",
            *totals,
        )
    )
