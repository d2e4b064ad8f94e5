"""Reporting lag analysis for late-arriving admissions, and nowcasts of recent months."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    last_day,
    lit,
    try_divide,
    when,
)

from demandcast.config import MonthSpan
from demandcast.functions.periods import month_spine, calendar_months_between
from demandcast.operators.feeds import filter_loaded_between, monthly_counts
from demandcast.session import materialise


def build_lag_triangle(admissions: DataFrame) -> DataFrame:
    """Count admissions per stay class, month and load lag, with their cumulative share."""
    lag = greatest(calendar_months_between("month_start", "loaded_ts"), lit(0))
    with_lag = admissions.filter(isnotnull("month_start")).withColumn("lag_months", lag)
    month_window = Window.partitionBy("stay_class", "month_start")
    return (
        monthly_counts(with_lag, ["stay_class", "lag_months"], "admissions")
        .select("stay_class", "month_start", "lag_months", "admissions")
        .withColumn(
            "known", F.sum("admissions").over(month_window.orderBy("lag_months"))
        )
        .withColumn(
            "known_share", col("known") / F.sum("admissions").over(month_window)
        )
    )


def _age_days(run_date: date) -> Column:
    """Return the days from the end of a row's month to the last full day before the run."""
    return datediff(lit(run_date - timedelta(days=1)), last_day("month_start"))


def _count_by_load_delay(admissions: DataFrame, run_date: date) -> DataFrame:
    """Count admissions available as of ``run_date`` by load delay, in days after month end."""
    loaded = filter_loaded_between(admissions, None, run_date).filter(
        isnotnull("specialty")
    )
    with_delay = loaded.withColumn(
        "delay", datediff("loaded_ts", last_day("month_start"))
    )
    return monthly_counts(with_delay, ["specialty", "stay_class", "delay"])


def _estimate_completeness(
    counts: DataFrame, run_date: date, recent: MonthSpan, mature: MonthSpan
) -> DataFrame:
    """Estimate ``recent`` completeness per stay class from ``mature`` months at the same age."""
    loaded_by_age = when(col("delay") <= _age_days(run_date), col("actual")).otherwise(
        0
    )
    return (
        counts.filter(mature.contains())
        .withColumn("month_start", explode(month_spine(recent.first, recent.last)))
        .groupBy("stay_class", "month_start")
        .agg((F.sum(loaded_by_age) / F.sum("actual")).alias("completeness"))
    )


def assess_anchor_readiness(
    admissions: DataFrame,
    run_date: date,
    recent: MonthSpan,
    mature: MonthSpan,
    min_completeness: float,
) -> DataFrame:
    """Estimate each recent month's completeness and recommend an anchor month per stay class.

    ``recommended`` flags the latest month that reaches ``min_completeness``.
    """
    months = _estimate_completeness(
        _count_by_load_delay(admissions, run_date), run_date, recent, mature
    )
    eligible_month = when(col("completeness") >= min_completeness, col("month_start"))
    latest_eligible = F.max(eligible_month).over(Window.partitionBy("stay_class"))
    return months.withColumn(
        "recommended", latest_eligible.eqNullSafe(col("month_start"))
    )


def nowcast(
    admissions: DataFrame, run_date: date, recent: MonthSpan, mature: MonthSpan
) -> DataFrame:
    """Scale up ``recent`` monthly counts by the completeness of ``mature`` months at the same age.

    Completeness is pooled across all specialties of a stay class.
    """
    in_scope = admissions.filter(recent.contains() | mature.contains())
    counts = materialise(_count_by_load_delay(in_scope, run_date), "delays")
    reported = (
        counts.filter(recent.contains())
        .groupBy("specialty", "stay_class", "month_start")
        .agg(F.sum("actual").alias("reported"))
    )
    completeness = _estimate_completeness(counts, run_date, recent, mature)
    return reported.join(completeness, ["stay_class", "month_start"], "left").select(
        *reported.columns,
        _age_days(run_date).alias("age_days"),
        "completeness",
        try_divide("reported", "completeness").alias("estimate"),
    )
