"""Backtest the forecast at past run dates and analyse its errors.

All backtest runs share one set of year rows. The data is partitioned by series once, and every run
is then fitted and scored within those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    transform,
    try_divide,
    try_sum,
    when,
    year,
    zeroifnull,
)

from demandcast.config import ForecastConfig
from demandcast.functions.cells import get_cell_for_date, map_cells
from demandcast.functions.codes import first_match
from demandcast.functions.periods import (
    month_spine,
    calendar_months_between,
    shift_month,
)
from demandcast.operators.forecast import Forecast
from demandcast.operators.model import fit_series
from demandcast.operators.ranking import order_statistics
from demandcast.operators.timeline import apply_uplift, base_path
from demandcast.operators.years import (
    month_bits_from,
    mask_months,
    collect_sorted_years,
)
from demandcast.sources.filesystem import estimate_source_bytes

BACKTEST_YEARS_BACK = range(1, 9)

# Target bytes per task, measured as the stored history size times the number of runs.
REPLAYED_BYTES_PER_TASK = 16 * 1024**2


def get_available_runs(years: DataFrame, config: ForecastConfig) -> list[int]:
    """Return the ``years_back`` of every past run in or adjacent to a year with history."""
    year_offsets = (
        years.select(config.run_date.year - col("cal_year")).distinct().collect()
    )
    return sorted(
        {
            offset + step
            for (offset,) in year_offsets
            for step in (-1, 0, 1)
            if offset + step > 0
        }
    )


def _covered_months_of_year(years: DataFrame, run_dates: Column) -> Column:
    """Return the months of the year with data in any series as of each row's ``run_date``."""

    def months_covered_as_of(run_date: Column) -> Column:
        prior_months = F.filter(
            "first_seen", lambda month: month < shift_month(run_date)
        )
        return transform(prior_months, F.month)

    first_seen = map_cells(
        "min(if({cell} IS NULL, NULL, make_date(cal_year, {moy}, 1)))"
    )
    coverage_by_run = map_from_arrays(
        run_dates, transform(run_dates, months_covered_as_of)
    )
    return (
        years.agg(first_seen.alias("first_seen"))
        .select(coverage_by_run)
        .scalar()[col("run_date")]
    )


def _build_runs_array(config: ForecastConfig, years_back: Sequence[int]) -> Column:
    """Build a literal array with a ``(years_back, run_date, starts_from)`` struct per run."""
    run_configs = {offset: config.years_earlier(offset) for offset in years_back}
    struct_exprs = [
        f"struct({offset} AS years_back, DATE '{run.run_date}' AS run_date,"
        f" DATE '{run.anchor_month}' AS starts_from)"
        for offset, run in run_configs.items()
    ]
    return expr(f"array({', '.join(struct_exprs)})")


def repartition_by_series(
    years: DataFrame, keys: Sequence[str], n_runs: int
) -> DataFrame:
    """Repartition by series key, with enough partitions for ``n_runs`` copies of the history.

    Spark would size partitions by input bytes, ignoring that each row is sorted once per run.
    """
    spark = years.sparkSession
    n_bytes = estimate_source_bytes(years)
    if n_bytes is None:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_partitions = 1 + n_bytes * n_runs // REPLAYED_BYTES_PER_TASK
    if n_partitions == 1:
        return years.repartition(*keys)
    return years.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def fit_backtest_models(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    years_back: Sequence[int],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Fit each series for every run in ``years_back``, using only the months before that run.

    Returns one model row per series and run, including the run's ``years_back`` and ``run_date``.
    """
    partitioned = repartition_by_series(years, keys, len(years_back))
    runs = _build_runs_array(config, years_back)
    years_per_run = partitioned.select("*", inline(runs)).filter(
        "cal_year <= year(run_date)"
    )
    return fit_series(
        mask_months(years_per_run, month_bits_from(col("run_date"))),
        [*keys, "years_back", "run_date"],
        col("starts_from"),
        covered=_covered_months_of_year(years, runs.run_date),
        extra=extra,
    )


def with_observed_history(
    models: DataFrame, years: DataFrame, keys: Sequence[str], n_runs: int
) -> DataFrame:
    """Add ``observed``, the series' full history as a map from year to monthly cells, for scoring.

    The history is co-partitioned with the models (same ``n_runs``) to avoid reshuffling them.
    """
    history = map_from_entries(collect_sorted_years()).alias("observed")
    return models.join(
        repartition_by_series(years, keys, n_runs).groupBy(*keys).agg(history),
        list(keys),
    )


def observed_actual() -> Column:
    """Look up the actual for a row's ``month_start`` in ``observed``, or null if it is missing."""
    return get_cell_for_date(col("observed")[year("month_start")])


def forecast_backtest_runs(
    models: DataFrame, config: ForecastConfig, years_back: Sequence[int]
) -> DataFrame:
    """Generate monthly forecasts from backtest models, each over its own run's horizon.

    Past horizons are truncated at the end of the history. The current run (0) is not truncated.
    """

    def horizon_months(offset: int) -> Column:
        horizon = config.years_earlier(offset).horizon
        last_month = min(horizon.last, config.anchor_month) if offset else horizon.last
        return month_spine(horizon.first, last_month)

    run_offset = col("years_back")
    base_forecast = base_path(
        models,
        first_match(
            (run_offset == offset, horizon_months(offset)) for offset in years_back
        ),
    )
    return apply_uplift(base_forecast, config.horizon.first.year - run_offset)


def replay(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    years_back: Sequence[int],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return each run's monthly forecasts with the corresponding ``actual``, where available."""
    models = fit_backtest_models(years, keys, config, years_back, extra)
    models = with_observed_history(models, years, keys, len(years_back))
    return forecast_backtest_runs(models, config, years_back).withColumn(
        "actual", observed_actual()
    )


def join_forecasts_to_actuals(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    years_back: Sequence[int] = BACKTEST_YEARS_BACK,
) -> DataFrame:
    """Return past forecasts that have an actual. Missing months are dropped, not scored as zero."""
    return replay(years, keys, config, years_back).filter(isnotnull("actual"))


def compute_errors_by_lead(scored: DataFrame) -> DataFrame:
    """Compute totals and weighted absolute percentage error (WAPE) per run, method and month."""
    totals = scored.groupBy("run_date", "method", "month_start").agg(
        (calendar_months_between("run_date", "month_start") + 1).alias("lead_months"),
        count("*").alias("n_scored"),
        F.sum("actual").alias("actual_total"),
        try_sum("forecast").alias("forecast_total"),
        try_sum(F.abs(col("forecast") - col("actual"))).alias("abs_error"),
    )
    return totals.withColumn("wape", try_divide("abs_error", "actual_total"))


def compute_error_quantiles(
    scored: DataFrame, group_cols: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute approximate relative error quantiles per group, accurate to 1/accuracy in rank."""
    relative_error = try_divide(F.abs(col("forecast") - col("actual")), "actual")
    quantiles = percentile_approx("error", [0.5, 0.8, 0.95], accuracy)
    return (
        scored.withColumn("error", relative_error)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_scored"),
            F.max("error").alias("max_error"),
            *(
                quantiles[i].alias(f"p{percent}_error")
                for i, percent in enumerate((50, 80, 95))
            ),
        )
    )


def compute_forecast_intervals(
    years: DataFrame, keys: Sequence[str], config: ForecastConfig, percent: int = 80
) -> DataFrame:
    """Return the monthly forecast with prediction intervals covering ``percent`` of past actuals.

    Bounds use exact quantiles of the actual-to-forecast ratio across past forecasts with the same
    method and month of year.
    """

    def make_quantile_rank_fn(half_percent: int):
        return lambda n: call_function("div", n * half_percent + 199, lit(200))

    model = fit_series(years, keys, lit(config.anchor_month))
    forecast = Forecast(model, keys, config.horizon).monthly()
    scored = join_forecasts_to_actuals(years, keys, config)
    ratios = scored.select(
        "method", "moy", try_divide("actual", "forecast").alias("ratio")
    )
    rank_fns = {
        "low": make_quantile_rank_fn(100 - percent),
        "high": make_quantile_rank_fn(100 + percent),
    }
    bounds = order_statistics(ratios, ["method", "moy"], "ratio", rank_fns)
    # Safe to broadcast: bounds has at most 36 rows (three methods by twelve months).
    with_bounds = forecast.withColumn("moy", F.month("month_start")).join(
        broadcast(bounds), ["method", "moy"], "left"
    )
    return with_bounds.select(
        *forecast.columns,
        zeroifnull("n_values").alias("n_errors"),
        (col("forecast") * col("low")).alias("lower_bound"),
        (col("forecast") * col("high")).alias("upper_bound"),
    )


def select_best_method(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    trial_years_back: int = 2,
) -> DataFrame:
    """Forecast each series using the method with the lowest absolute error in a past trial run.

    The candidates are the full model, the latest actual for the same month of year, and that
    month's mean. Ties go to the first method listed, and unscored series use the full model.
    """
    latest_actuals = map_cells(
        "max_by({cell}, if({cell} IS NULL, NULL, cal_year))"
    ).alias("latest")
    candidates = {
        "model": col("forecast"),
        "last_year": get_cell_for_date("latest"),
        "seasonal_mean": floor("seasonal_mean"),
    }
    is_trial_run = col("years_back") == trial_years_back
    errors = {
        f"{name}_error": try_sum(
            when(is_trial_run, F.abs(prediction - col("actual")))
        ).over(Window.partitionBy(*keys))
        for name, prediction in candidates.items()
    }
    best_method_cases = [
        (col(f"{name}_error") == col("trial_error"), name) for name in candidates
    ]
    best_forecast = first_match(
        (col("winner") == name, prediction) for name, prediction in candidates.items()
    )
    return (
        replay(years, keys, config, [trial_years_back, 0], [latest_actuals])
        .withColumns(errors)
        .filter(~is_trial_run)
        .withColumn("trial_error", least(*errors))
        .withColumn("winner", first_match(best_method_cases, "model"))
        .select(
            *keys,
            "month_start",
            "winner",
            "trial_error",
            best_forecast.alias("forecast"),
        )
    )
