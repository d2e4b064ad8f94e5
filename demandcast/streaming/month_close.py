"""Finalize monthly attendance counts at a reporting deadline and store late rows separately.

The current time is derived from ``loaded_ts``, never the wall clock, so replays are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, isnotnull

from demandcast.sources.store import Snapshot, Transaction

MONTH_COUNTS_TABLE = "month_tallies"
CLOSED_TABLE = "closed_months"
LATE_TABLE = "late_rows"

DEADLINE_DAY = 15


def _deadline() -> Column:
    """Return midnight at the start of ``DEADLINE_DAY`` in the month after ``month_start``."""
    return date_add(add_months("month_start", 1), DEADLINE_DAY - 1).cast(
        "timestamp_ntz"
    )


def get_month_status(tables: Snapshot) -> DataFrame:
    """Return on-time and late counts per month and type, and whether the deadline has passed."""
    counts_df = tables.read(MONTH_COUNTS_TABLE)
    max_loaded_ts = counts_df.agg(F.max("last_loaded_ts")).scalar()
    return counts_df.filter(isnotnull("month_start")).select(
        "month_start",
        "dept_type",
        "on_time",
        "late",
        (max_loaded_ts >= _deadline()).alias("closed"),
    )


def close_months(tables: Transaction, attendances: DataFrame) -> None:
    """Merge a batch into the monthly counts, store its late rows and publish the closed months.

    Rows with a null month are aggregated but never reported: their ``loaded_ts`` still advances
    the current time.
    """
    is_late = col("loaded_ts") >= _deadline()
    increments_df = attendances.select(
        "month_start",
        "dept_type",
        (~is_late).cast("bigint").alias("on_time"),
        is_late.cast("bigint").alias("late"),
        col("loaded_ts").alias("last_loaded_ts"),
    )
    counts_df = (
        tables.read(MONTH_COUNTS_TABLE, like=increments_df)
        .unionByName(increments_df)
        .groupBy("month_start", "dept_type")
        .agg(
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            F.max("last_loaded_ts").alias("last_loaded_ts"),
        )
    )
    tables.drop(MONTH_COUNTS_TABLE)
    tables.append_all(
        {MONTH_COUNTS_TABLE: counts_df, LATE_TABLE: attendances.filter(is_late)}
    )
    closed_df = get_month_status(tables).filter("closed")
    tables.overwrite(
        CLOSED_TABLE, closed_df.select("month_start", "dept_type", "on_time")
    )
