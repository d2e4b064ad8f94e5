"""Publish results as dated runs, per-series reports and per-recipient exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandcast.functions.keys import series_folder_name, hash_bucket
from demandcast.operators.feeds import union_feeds
from demandcast.session import run_concurrently
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.store import (
    PARTITION_COLUMN,
    Snapshot,
    TableStore,
    with_partition_label,
    partition_label,
)

_RUN_PREFIX = "run_date="

DataFrameFactory = Callable[[], DataFrame]


class RunArchive:
    """An archive of dated runs under one root directory.

    Each run date has its own store, so a rerun cannot affect other dates, and a run's tables
    become visible atomically once all of them are written.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def store(self, run_date: date) -> TableStore:
        return TableStore(
            self.spark, f"{self.root}/{_RUN_PREFIX}{run_date.isoformat()}"
        )

    def write_run(
        self, run_date: date, tables: Mapping[str, DataFrame | DataFrameFactory]
    ) -> None:
        """Publish ``tables`` under ``run_date``, overwriting their existing data for that date.

        Tables are written concurrently. Those given as factories are also built concurrently.
        """
        with self.store(run_date).transaction() as txn:

            def write_table(name: str, table: DataFrame | DataFrameFactory) -> None:
                txn.overwrite(name, table if isinstance(table, DataFrame) else table())

            run_concurrently(
                self.spark, *(partial(write_table, *table) for table in tables.items())
            )

    def runs(self, table: str) -> dict[date, Snapshot]:
        """Return snapshots of the committed runs that contain ``table``, oldest first."""
        names = FileSystem(self.spark, self.root).names(self.root)
        run_dates = [
            date.fromisoformat(name.removeprefix(_RUN_PREFIX))
            for name in names
            if name.startswith(_RUN_PREFIX)
        ]
        snapshots = {
            run_date: self.store(run_date).snapshot() for run_date in run_dates
        }
        return {
            run_date: run for run_date, run in snapshots.items() if run.has_table(table)
        }

    def read(self, table: str, run_date: date | None = None) -> DataFrame:
        """Read a table from one run, or from all committed runs, adding a ``run_date`` column."""
        runs = (
            {run_date: self.store(run_date).snapshot()}
            if run_date
            else self.runs(table)
        )
        if not runs:
            raise LookupError(f"no finished run in {self.root} has a table {table!r}")
        return union_feeds(
            *(
                run.read(table).withColumn("run_date", lit(day))
                for day, run in runs.items()
            )
        )


def _read_partition_for_keys(
    snapshot: Snapshot,
    table: str,
    key_values: Mapping[str, object],
    partition_expr: Column,
) -> DataFrame:
    """Read only the partition of ``table`` that the given key values map to."""
    empty_df = snapshot.read(table, partitions=[])
    dtypes = dict(empty_df.dtypes)
    key_literals = [
        lit(value).cast(dtypes[key]).alias(key) for key, value in key_values.items()
    ]
    key_df = empty_df.sparkSession.range(1, numPartitions=1).select(*key_literals)
    return snapshot.read(
        table, [key_df.select(partition_label(partition_expr)).first()[0]]
    )


def partition_by_series(matrix_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a matrix to be written as one file per series, sorted by year and kind.

    This suits series that users open individually. For high-cardinality keys, use ``write_export``.
    """
    return (
        with_partition_label(matrix_df, series_folder_name(keys))
        .repartition(PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "cal_year", "kind")
    )


def read_series_report(
    store: TableStore, table: str, series_key: Mapping[str, object]
) -> DataFrame:
    """Read only one series' partition. ``series_key`` must list its keys in the order written."""
    return _read_partition_for_keys(
        store.snapshot(), table, series_key, series_folder_name(list(series_key))
    )


def write_export(
    store: TableStore,
    table: str,
    report_df: DataFrame,
    recipient_col: str,
    n_buckets: int,
) -> None:
    """Overwrite an export, clustering rows by ``recipient_col`` and sorting them by ``row_no``.

    Recipients are hashed into a fixed number of buckets. Files within a bucket are
    range-partitioned, so readers can skip most of them using file statistics and a large
    recipient is written by several tasks.
    """
    sort_cols = [PARTITION_COLUMN, recipient_col, "row_no"]
    bucketed_df = with_partition_label(
        report_df, hash_bucket([recipient_col], n_buckets)
    )
    with store.transaction() as txn:
        txn.overwrite(
            table,
            bucketed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        )
        txn.set_note(table, {"recipient": recipient_col, "n_buckets": n_buckets})


def read_export(store: TableStore, table: str, recipient: object) -> DataFrame:
    """Read one recipient's rows from an export, scanning only that recipient's bucket."""
    snapshot = store.snapshot()
    bucket_spec = snapshot.note(table)
    recipient_col = bucket_spec["recipient"]
    bucket_expr = hash_bucket([recipient_col], bucket_spec["n_buckets"])
    bucket_df = _read_partition_for_keys(
        snapshot, table, {recipient_col: recipient}, bucket_expr
    )
    return bucket_df.filter(col(recipient_col) == recipient)
