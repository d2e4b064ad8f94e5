"""Deduplicate deliveries across batches, however late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc, unix_date

from demandcast.operators.joins import join_null_safe
from demandcast.session import cached
from demandcast.sources.store import Transaction, partition_label, repartition_by_label

DELIVERIES_TABLE = "first_deliveries"
DELIVERY_COLUMNS = ("attendance_id", "arrival_date", "dept_type", "ambulance_ts")


def partition_by_arrival_month(
    df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    return repartition_by_label(df, trunc("arrival_date", "month"), among)


def read_rows_for_batch_dates(
    tables: Transaction, table: str, batch: DataFrame
) -> DataFrame:
    """Read rows for the batch's arrival dates from a table partitioned by arrival month.

    Other months are pruned. The date list, bounded by the calendar, is pushed down to the scan.
    """
    arrival_date = col("arrival_date")
    month = partition_label(trunc(arrival_date, "month"))
    month_by_day = dict(
        batch.select(unix_date(arrival_date), month).distinct().collect()
    )
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})"
        for epoch_day in month_by_day
        if epoch_day is not None
    )
    date_filter = expr(
        f"arrival_date IN ({dates_sql or 'NULL'})"
    ) | arrival_date.isNull() & (None in month_by_day)
    return tables.read(table, month_by_day.values(), like=batch).filter(date_filter)


def append_new_rows(tables: Transaction, df: DataFrame, table: str) -> None:
    """Append the distinct rows that are not already in ``table``, using null-safe equality.

    The table is the deduplication state; only rows with the same ``arrival_date`` need checking.
    """
    with cached(df.distinct()) as incoming:
        new_rows = incoming
        if tables.has_table(table):
            existing = read_rows_for_batch_dates(tables, table, incoming)
            new_rows = join_null_safe(incoming, existing, incoming.columns, "left_anti")
        tables.append(table, partition_by_arrival_month(new_rows, among=incoming))


def drop_resends(tables: Transaction, attendances: DataFrame) -> None:
    """Append a batch's new deliveries. A resend with an amended value counts as a new delivery."""
    append_new_rows(tables, attendances.select(*DELIVERY_COLUMNS), DELIVERIES_TABLE)
