"""Patient-level analysis: bed occupancy, readmissions and attendance-to-admission conversion.

A placeholder patient ID can heavily skew a feed. Each patient's rows are therefore pre-aggregated
by day or period before being brought into one partition, so the calendar bounds its size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from demandcast.functions.periods import day_bucket
from demandcast.operators.history import drop_unkeyed
from demandcast.session import materialise

# Column order matters: it is the sort order used to select the latest record of a stay.
STAY_COLUMNS = (
    "loaded_ts",
    "admit_ts",
    "discharge_ts",
    "specialty",
    "patient_id",
    "month_start",
)
CENSUS_COUNTS = ("admitted", "occupied", "unclosed")


def get_latest_stays(admissions: DataFrame) -> DataFrame:
    """Deduplicate by ``spell_id``, keeping the latest event with a non-null month and specialty."""
    latest_record = F.max(struct(*STAY_COLUMNS)).alias("stay")
    valid_admissions = drop_unkeyed(admissions, ["month_start", "specialty"])
    return (
        valid_admissions.groupBy("spell_id")
        .agg(latest_record)
        .select("spell_id", "stay.*")
    )


def compute_bed_census(stays: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count stays ``admitted`` and beds ``occupied`` overnight per specialty and ``census_date``.

    Stays with no discharge are counted separately as ``unclosed``. Each stay emits a delta on its
    admission and discharge dates, so the cost is independent of length of stay.
    """

    def build_delta(day: Column, *counts: Column | int) -> Column:
        fields = (
            lit(n).cast("bigint").alias(name) for name, n in zip(CENSUS_COUNTS, counts)
        )
        return struct(day.alias("census_date"), *fields)

    admit_date = to_date("admit_ts")
    discharge_date = to_date("discharge_ts")
    overnight = when(discharge_date > admit_date, 1).otherwise(0)
    deltas = array(
        build_delta(admit_date, 1, overnight, discharge_date.isNull()),
        build_delta(discharge_date, 0, -overnight, 0),
    )
    date_spine = transform(
        sequence(lit(start_date), lit(end_date)), lambda day: build_delta(day, 0, 0, 0)
    )
    daily_deltas = (
        stays.select("specialty", inline(deltas))
        .union(
            stays.select("specialty").distinct().select("specialty", inline(date_spine))
        )
        .filter(col("census_date") <= end_date)
        .groupBy("specialty", "census_date")
        .agg(*(F.sum(name).alias(name) for name in CENSUS_COUNTS))
    )
    cumulative_window = Window.partitionBy("specialty").orderBy("census_date")
    running_totals = {
        name: F.sum(name).over(cumulative_window) for name in ("occupied", "unclosed")
    }
    return daily_deltas.withColumns(running_totals).filter(
        col("census_date") >= start_date
    )


def readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Count stays starting ``within_days`` of a patient's discharge, per specialty and month.

    Time is bucketed into periods of that length, so each stay is checked against only two
    discharges: the first in its own period and the last in the previous period.
    """
    discharge_period = day_bucket("discharge_ts", within_days)
    is_same_period = col("period") == discharge_period
    discharges = (
        stays.filter("patient_id IS NOT NULL AND discharge_ts >= admit_ts")
        .withColumn("period", explode(array(discharge_period, discharge_period + 1)))
        .groupBy("patient_id", "period")
        .agg(
            F.min(when(is_same_period, col("discharge_ts"))).alias("first_within"),
            F.max(when(~is_same_period, col("discharge_ts"))).alias("last_before"),
        )
    )
    admit_ts = col("admit_ts")
    lookback_start = admit_ts - expr(f"INTERVAL {within_days} DAYS")
    is_readmission = (col("first_within") < admit_ts) | (
        col("last_before") >= lookback_start
    )
    return (
        stays.withColumn("period", day_bucket("admit_ts", within_days))
        # Materialise the discharges so that adaptive query execution can split skewed join keys.
        .join(materialise(discharges, "discharges"), ["patient_id", "period"], "left")
        .groupBy("specialty", "month_start")
        .agg(
            count("*").alias("n_stays"),
            count("patient_id").alias("n_identified"),
            count_if(is_readmission).alias("readmissions"),
        )
        .withColumn("share", try_divide("readmissions", "n_identified"))
    )


def compute_admission_conversion(attendances: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute the share of dated attendances that led to admission, per month and arrival mode.

    A stay is attributed to the patient's latest attendance on the day of admission or the day
    before. Same-day ties are broken by the highest attendance ID.
    """
    attendance_days = (
        drop_unkeyed(attendances, ["patient_id", "month_start"])
        .groupBy(
            "attendance_id",
            "patient_id",
            col("arrival_date").alias("day"),
            "month_start",
        )
        .agg(bool_or(isnotnull("ambulance_ts")).alias("by_ambulance"))
        .groupBy("patient_id", "day", "month_start", "by_ambulance")
        .agg(count("*").alias("attendances"), F.max("attendance_id").alias("last_id"))
    )
    admission_days = stays.select(
        "patient_id", to_date("admit_ts").alias("day")
    ).dropna()
    events = attendance_days.unionByName(
        admission_days.distinct(), allowMissingColumns=True
    )

    patient_window = Window.partitionBy("patient_id").orderBy(
        "day", asc_nulls_last("last_id")
    )
    next_admission = lead(when(isnull("attendances"), col("day"))).over(patient_window)
    return (
        events.withColumn("credited", datediff(next_admission, "day") <= 1)
        .filter(isnotnull("attendances"))
        .groupBy("month_start", "by_ambulance")
        .agg(
            F.sum("attendances").alias("attendances"),
            count_if("credited").alias("admitted"),
        )
        .withColumn("conversion", col("admitted") / col("attendances"))
    )
