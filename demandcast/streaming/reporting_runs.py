"""Sessionise returns by provider and specialty to detect services that stop reporting.

Only the sessions are stored. A late return can extend a session or merge two, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from demandcast.functions.keys import hash_bucket
from demandcast.functions.periods import day_bucket
from demandcast.operators.history import drop_unkeyed
from demandcast.session import cached
from demandcast.sources.store import (
    Snapshot,
    Transaction,
    repartition_by_label,
    list_partition_labels,
)

SESSIONS_TABLE = "reporting_runs"

SESSION_GAP_DAYS = 45

_SERVICE_KEYS = ("provider_id", "specialty")


def _session_expiry(timestamp: Column) -> Column:
    return timestamp + expr(f"INTERVAL {SESSION_GAP_DAYS} DAYS")


def _aggregate_sessions(sessions: DataFrame, group_column: str) -> DataFrame:
    aggregated = sessions.groupBy(*_SERVICE_KEYS, group_column).agg(
        F.min("first_loaded_ts").alias("first_loaded_ts"),
        F.max("last_loaded_ts").alias("last_loaded_ts"),
        F.sum("n_rows").alias("n_rows"),
    )
    return aggregated.drop(group_column)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a service's sessions that overlap or are at most ``SESSION_GAP_DAYS`` days apart."""
    window = Window.partitionBy(*_SERVICE_KEYS).orderBy("first_loaded_ts")
    previous_end = F.max("last_loaded_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "restarts", col("first_loaded_ts") > _session_expiry(previous_end)
    )
    return _aggregate_sessions(
        flagged.withColumn("run", count_if("restarts").over(window)), "run"
    )


def extend_runs(tables: Transaction, returns: DataFrame, n_buckets: int) -> None:
    """Merge a batch of returns into the stored sessions of the providers that sent them.

    Returns in the same ``SESSION_GAP_DAYS``-day bucket always share a session, so they are
    aggregated before the shuffle, leaving a few rows per service and year regardless of volume.
    The table keeps the ``n_buckets`` it was first written with.
    """
    n_buckets = tables.note("n_buckets", n_buckets)
    bucket = hash_bucket(["provider_id"], n_buckets)
    events = returns.select(
        *_SERVICE_KEYS,
        day_bucket("loaded_ts", SESSION_GAP_DAYS).alias("stretch"),
        col("loaded_ts").alias("first_loaded_ts"),
        col("loaded_ts").alias("last_loaded_ts"),
        lit(1).alias("n_rows"),
    )
    with cached(_aggregate_sessions(events, "stretch")) as incoming:
        affected_partitions = list_partition_labels(incoming, bucket)
        sessions = _merge_sessions(
            tables.read(SESSIONS_TABLE, affected_partitions, like=incoming).unionByName(
                incoming
            )
        )
        tables.replace(
            SESSIONS_TABLE, repartition_by_label(sessions, bucket), affected_partitions
        )
    tables.set_note("n_buckets", n_buckets)


def get_session_status(tables: Snapshot) -> DataFrame:
    """Return every session with an ``ended`` flag, as of the latest return from any provider.

    Returns without a provider or specialty are excluded, but still advance event time.
    """
    sessions = tables.read(SESSIONS_TABLE)
    latest_loaded_ts = sessions.agg(F.max("last_loaded_ts")).scalar()
    ended = latest_loaded_ts > _session_expiry(col("last_loaded_ts"))
    return drop_unkeyed(sessions, _SERVICE_KEYS).withColumn("ended", ended)
