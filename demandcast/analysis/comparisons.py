"""Compare forecast versions with each other and with actuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_divide,
    try_sum,
    when,
    zeroifnull,
)

from demandcast.config import ForecastConfig, MonthSpan, ReportingLag
from demandcast.functions.codes import all_of, any_of, first_match
from demandcast.functions.periods import (
    financial_year,
    timestamp_ntz_literal,
    to_month_index,
    month_spine,
)
from demandcast.functions.values import widen_to_decimal
from demandcast.operators.feeds import filter_loaded_between, union_feeds
from demandcast.operators.forecast import Forecast, forecast_as_of, history_years
from demandcast.operators.history import usable_counts
from demandcast.operators.model import fit_series, lagged_anchors
from demandcast.operators.outages import attach_outages
from demandcast.operators.seasonal import covered_months_of_year
from demandcast.operators.years import (
    annualise,
    mask_months,
    immature_bits,
    explode_to_months,
    sum_years,
)


@dataclass(frozen=True)
class Scenario:
    """A set of history exclusion rules. ``labels`` become its identifying columns in the output."""

    labels: Mapping[str, object]
    excluded_years: Sequence[int] = ()
    lags: Sequence[ReportingLag] = ()

    def left_out(self) -> Column:
        """Return a bitmask of the months that this scenario excludes from a year row."""
        is_excluded_year = col("cal_year").isin(list(self.excluded_years))
        return when(is_excluded_year, -1).otherwise(immature_bits(self.lags))


def compare_scenarios(
    counts: DataFrame,
    keys: Sequence[str],
    pool_keys: Sequence[str],
    config: ForecastConfig,
    scenarios: Sequence[Scenario],
) -> DataFrame:
    """Compute pooled forecast totals per scenario, pool and financial year in one input pass.

    ``difference`` is relative to the first scenario.
    """

    def case_by_scenario(value_fn) -> Column:
        return first_match(
            (col("scenario") == i, value_fn(s)) for i, s in enumerate(scenarios)
        )

    all_years = history_years(
        counts, keys, replace(config, excluded_years=())
    ).repartition(*keys)
    years_per_scenario = all_years.withColumn(
        "scenario", explode(lit(list(range(len(scenarios)))))
    )
    years = mask_months(years_per_scenario, case_by_scenario(Scenario.left_out))
    series_cols = [*keys, "scenario"]
    pool_cols = [*pool_keys, "scenario"]
    anchor = case_by_scenario(lambda s: lagged_anchors(config.anchor_month, s.lags))
    covered = covered_months_of_year(years, "scenario")
    model = fit_series(years, series_cols, anchor, pool_keys=pool_cols, covered=covered)
    totals = (
        Forecast(model, series_cols, config.horizon, pool_cols)
        .monthly()
        .groupBy(*pool_cols, financial_year().alias("fin_year"))
        .agg(try_sum("forecast").alias("forecast_total"))
    )
    baseline = F.max(when(col("scenario") == 0, col("forecast_total")))
    difference = col("forecast_total") - baseline.over(
        Window.partitionBy(*pool_keys, "fin_year")
    )
    label_cols = [
        lit([scenario.labels[name] for scenario in scenarios])[col("scenario")].alias(
            name
        )
        for name in scenarios[0].labels
    ]
    return totals.select(
        *label_cols,
        *pool_keys,
        "fin_year",
        "forecast_total",
        difference.alias("difference"),
    )


def _compare_runs(
    years: DataFrame, keys: Sequence[str], runs: Mapping[str, ForecastConfig]
) -> DataFrame:
    """Forecast each run and pivot the results to one row per series.

    The ``side`` column maps each year row to a key of ``runs``. All runs must share a horizon. The
    output has ``<side>_n_months``, ``<side>_method`` and ``<side>_total``, which are null where
    the series is missing from that side.
    """
    side, series_cols = col("side"), [*keys, "side"]
    anchor = first_match((side == name, run.anchor_month) for name, run in runs.items())
    n_months = F.sum("n_months").alias("n_months")
    model = fit_series(
        years,
        series_cols,
        anchor,
        covered=covered_months_of_year(years, "side"),
        extra=[n_months],
    )
    horizon = next(iter(runs.values())).horizon
    pivot_cols = [
        F.max(when(side == name, col(measure))).alias(f"{name}_{measure}")
        for name in runs
        for measure in ("n_months", "method", "total")
    ]
    totals = Forecast(model, series_cols, horizon).totals("n_months", "method")
    return totals.groupBy(*keys).agg(*pivot_cols)


def compute_outage_impact(
    years: DataFrame, rules: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Compare forecast totals with and without closed months for series affected by closures."""
    runs = {"before": config, "after": config}
    with_outages = attach_outages(years, rules, config.anchor_month).repartition(*keys)
    years_per_side = mask_months(
        with_outages.withColumn("side", explode(lit(list(runs)))),
        when(col("side") == "after", col("closed_bits")),
    )
    months_removed = col("before_n_months") - zeroifnull("after_n_months")
    result_cols = [
        col(f"{side}_{measure}").alias(f"{measure}_{side}")
        for side in runs
        for measure in ("method", "total")
    ]
    return (
        _compare_runs(years_per_side, keys, runs)
        .select(*keys, months_removed.alias("months_removed"), *result_cols)
        .filter(col("months_removed") > 0)
    )


def compute_forecast_revision(
    counts: DataFrame, keys: Sequence[str], config: ForecastConfig, months_before: int
) -> DataFrame:
    """Compute the change in each series' forecast total since the run ``months_before`` ago.

    Each run uses only counts whose ``loaded_ts`` precedes its run date.
    """
    old_config = config.months_earlier(months_before)
    loaded_before_old_run = col("loaded_ts") < timestamp_ntz_literal(
        old_config.run_date
    )
    in_old_run = loaded_before_old_run & (col("month_start") < old_config.run_month)
    current_counts = filter_loaded_between(
        usable_counts(counts, keys, config), None, config.run_date
    )
    flagged_years = annualise(
        current_counts.withColumn("known_then", in_old_run), [*keys, "known_then"]
    )
    side_labels = when(col("known_then"), lit(["old", "new"])).otherwise(lit(["new"]))
    exploded = flagged_years.repartition(*keys).withColumn("side", explode(side_labels))
    years_per_side = sum_years(exploded, [*keys, "side"])

    is_unchanged = col("old_total") == col("new_total")
    status = first_match(
        [(isnull("old_method"), "new"), (is_unchanged, "same")], "revised"
    )
    runs = {"old": old_config, "new": config}
    return _compare_runs(years_per_side, keys, runs).select(
        *keys,
        "old_method",
        "new_method",
        "old_total",
        "new_total",
        (zeroifnull("new_total") - zeroifnull("old_total")).alias("revision"),
        status.alias("status"),
    )


def compute_anchor_sensitivity(
    years: DataFrame, keys: Sequence[str], config: ForecastConfig, n_anchors: int
) -> DataFrame:
    """Compute each series' forecast total anchored at each of the last ``n_anchors`` months.

    All anchors use the same history, and ``difference`` is relative to the run's own anchor. If
    the other differences all have the same sign, the plan is anchored on an atypical month.
    """
    anchor_span = MonthSpan.ending(config.anchor_month, n_anchors)
    anchors = explode(month_spine(anchor_span.first, anchor_span.last))
    years_per_anchor = years.repartition(*keys).withColumn("start", anchors)
    series_cols = [*keys, "start"]
    model = fit_series(
        years_per_anchor,
        series_cols,
        col("start"),
        covered=covered_months_of_year(years),
    )
    totals = Forecast(model, series_cols, config.horizon).totals(
        "anchor_month", "method"
    )
    baseline = max_by("total", "start").over(Window.partitionBy(*keys))
    return totals.withColumn("difference", col("total") - baseline).drop("start")


def compare_plan_to_actual(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Compare monthly actuals to date with the plan made one year before this run."""
    plan_config = config.years_earlier(1)
    if config.anchor_month < plan_config.horizon.first:
        raise ValueError(
            f"no month of the plan from {plan_config.horizon.first:%Y-%m} has ended yet"
        )
    elapsed = MonthSpan(
        plan_config.horizon.first, min(config.anchor_month, plan_config.horizon.last)
    )
    plan = replace(forecast_as_of(years, keys, plan_config), horizon=elapsed).monthly()
    actuals = explode_to_months(years, keys).filter(elapsed.contains())
    monthly_variance = (
        plan.unionByName(actuals, allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys, "month_start")
        .agg(F.max("forecast").alias("planned"), F.max("actual").alias("actual"))
        .withColumn("variance", zeroifnull("actual") - zeroifnull("planned"))
    )
    scaled_actual = widen_to_decimal("actual") * 100
    planned = widen_to_decimal("planned")
    status = first_match(
        [
            (isnull("planned"), "unplanned"),
            (isnull("actual"), "unreported"),
            (scaled_actual > planned * (100 + tolerance_percent), "over"),
            (scaled_actual < planned * (100 - tolerance_percent), "under"),
        ],
        "on_plan",
    )
    variance_ytd = try_sum("variance").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    return monthly_variance.withColumns(
        {"variance_ytd": variance_ytd, "status": status}
    )


def compute_share_over_time(
    demand_lines: DataFrame, whole: tuple[str, Column], part: tuple[str, Column]
) -> DataFrame:
    """Compute the monthly and rolling 12-month ratio of ``part`` to ``whole`` demand per ``kind``.

    ``whole`` and ``part`` are each a pair of output column name and row filter condition. The
    rolling share includes only months in which both are present.
    """
    conditions = dict([whole, part])
    monthly_totals = (
        demand_lines.filter(any_of(conditions.values()))
        .groupBy("kind", "month_start")
        .agg(
            *(
                F.sum(when(condition, col("demand"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    window_12m = (
        Window.partitionBy("kind")
        .orderBy(to_month_index("month_start"))
        .rangeBetween(-11, 0)
    )
    has_both = all_of(isnotnull(name) for name in conditions)
    whole_12m, part_12m = (
        try_sum(when(has_both, col(name))).over(window_12m) for name in conditions
    )
    return monthly_totals.withColumns(
        {
            "share": try_divide(part[0], whole[0]),
            "share_12m": try_divide(part_12m, whole_12m),
        }
    )


def compute_run_revisions(runs: Sequence[DataFrame], grain: Sequence[str]) -> DataFrame:
    """Union successive runs and add ``revision``, the ``forecast`` change from the previous run."""
    all_runs = union_feeds(
        *(run.withColumn("_run", lit(i)) for i, run in enumerate(runs))
    )
    run_window = Window.partitionBy(*grain).orderBy("_run")
    previous_forecast = F.max("forecast").over(run_window.rangeBetween(-1, -1))
    return all_runs.withColumn("revision", col("forecast") - previous_forecast).drop(
        "_run"
    )
