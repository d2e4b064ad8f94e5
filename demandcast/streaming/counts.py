"""Running attendance counts. Their state is a row per period and key, whatever the event volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window

from demandcast.operators.feeds import join_calendar

MONTHLY_KEYS = ("site", "dept_type", "month_start")
ROLLING_KEYS = ("period_start", "dept_type")

# Windows are counted from Thursday 1 January 1970.
_MONDAY_OFFSET = "4 days"


def count_monthly_attendances(events: DataFrame) -> DataFrame:
    """Attendances per site, type and month, and when the latest of them was loaded."""
    return (
        events.dropna(subset=list(MONTHLY_KEYS))
        .groupBy(*MONTHLY_KEYS)
        .agg(
            count("*").alias("attendances"), F.max("loaded_ts").alias("last_loaded_ts")
        )
    )


def count_rolling_attendances(
    feed: DataFrame, calendar: DataFrame, n_weeks: int = 4
) -> DataFrame:
    """Attendances and ambulance arrivals per type, in periods that start every Monday."""
    dated = join_calendar(feed, calendar, "arrival_date").filter(
        isnotnull("month_start")
    )
    arrival = col("arrival_date").cast("timestamp_ntz")
    period = window(arrival, f"{n_weeks} weeks", "1 week", _MONDAY_OFFSET)
    return (
        dated.groupBy(period, "dept_type")
        .agg(
            count("*").alias("attendances"),
            count("ambulance_ts").alias("with_ambulance"),
        )
        .select(
            col("window.start").cast("date").alias("period_start"),
            "dept_type",
            "attendances",
            "with_ambulance",
        )
    )
