"""Alert when a practice's monthly attendances are up more than 25% year on year."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, floor, isnotnull

from demandcast.incremental.merge import upsert
from demandcast.operators.feeds import join_calendar, monthly_counts
from demandcast.operators.history import drop_unkeyed, exclude_years, select_series
from demandcast.operators.ranking import order_statistics
from demandcast.session import cached
from demandcast.sources.store import (
    Transaction,
    repartition_by_label,
    list_partition_labels,
)

THRESHOLDS_TABLE = "thresholds"
LOADS_TABLE = "watched_loads"
ALERTS_TABLE = "alerts"

MIN_BASELINE = 5
SURGE_FACTOR = 1.25

_ALERT_KEYS = ["practice_id", "month_start"]


def select_practice_months(attendances: DataFrame) -> DataFrame:
    """Select the practice, month and load time of attendances that have a practice and a date."""
    with_calendar = join_calendar(attendances, None, "arrival_date")
    return drop_unkeyed(with_calendar, _ALERT_KEYS).select(*_ALERT_KEYS, "loaded_ts")


def set_thresholds(
    tables: Transaction, past: DataFrame, excluded_years: Collection[int]
) -> None:
    """Write the alert threshold for each practice and month, based on the previous year's count.

    A month is not monitored if its baseline is below ``MIN_BASELINE`` or from an excluded year.
    """
    baselines = exclude_years(
        monthly_counts(past, ["practice_id"], "baseline"), excluded_years
    )
    thresholds = baselines.filter(col("baseline") >= MIN_BASELINE).select(
        "practice_id",
        add_months("month_start", 12).alias("month_start"),
        "baseline",
        (floor(col("baseline") * SURGE_FACTOR) + 1).alias("threshold"),
    )
    tables.overwrite(THRESHOLDS_TABLE, thresholds)


def raise_alerts(tables: Transaction, attendances: DataFrame) -> None:
    """Count a ``select_practice_months`` batch and upsert one alert per threshold reached.

    ``alert_ts`` is the load time of the attendance that reached the threshold. Counts are stored
    per load time, so an out-of-order batch corrects the alert instead of adding another.
    """
    year = F.year("month_start")
    load_counts = monthly_counts(attendances, ["practice_id", "loaded_ts"], "n_loaded")
    with cached(
        load_counts.join(tables.read(THRESHOLDS_TABLE), _ALERT_KEYS)
    ) as incoming:
        existing = tables.read(
            LOADS_TABLE, list_partition_labels(incoming, year), like=incoming
        )
        crossings = order_statistics(
            select_series(existing, incoming, _ALERT_KEYS).unionByName(incoming),
            [*_ALERT_KEYS, "baseline", "threshold"],
            "loaded_ts",
            {"alert_ts": lambda _: col("threshold")},
            weight="n_loaded",
        )
        tables.append(LOADS_TABLE, repartition_by_label(incoming, year))
    alerts = crossings.filter(isnotnull("alert_ts")).withColumnRenamed(
        "n_values", "attendances"
    )
    upsert(tables, alerts, ALERTS_TABLE, _ALERT_KEYS, year)
