"""Incremental processing of a feed in the batches in which the warehouse loaded it.

New data is detected by file, never by timestamp, since a row can arrive with any ``loaded_ts``. The
new files found by a run form a *delivery*. The delivery and its list of pending batches are
committed before any batch is applied, and each batch is removed from that list in its own commit.

Files may therefore be added to a feed and old ones deleted, but no file may be rewritten, whether
under the same name or a new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, trunc

from demandcast.operators.feeds import filter_loaded_between
from demandcast.session import new_scratch_path
from demandcast.sources.store import (
    BatchHandler,
    TableStore,
    Transaction,
    repartition_by_label,
)
from demandcast.sources.warehouse import Warehouse

FILES_TABLE = "delivered_files"

_PENDING_BATCHES_TABLE = "pending_batches"


@dataclass(frozen=True)
class LoadBatch:
    """The rows of one delivery loaded in one ``period``, which is ``None`` for the backlog."""

    delivery: int
    period: date | None
    rows: DataFrame

    @property
    def name(self) -> list:
        return [self.delivery, str(self.period or "backlog")]

    def apply(self, store: TableStore, handler: BatchHandler) -> None:
        """Run ``handler`` on the rows and commit, unless the batch has already been applied."""
        with store.transaction() as tables:
            pending = tables.note(_PENDING_BATCHES_TABLE, [])
            if self.name in pending:
                handler(tables, self.rows)
                tables.set_note(
                    _PENDING_BATCHES_TABLE,
                    [name for name in pending if name != self.name],
                )


def get_pending_batches(
    store: TableStore,
    warehouse: Warehouse,
    feed: str,
    start: date,
    unit: str,
    columns: Sequence[str] = ("*",),
) -> list[LoadBatch]:
    """Return the batches of ``feed`` not yet applied to ``store``, oldest first.

    Each delivery is split into a backlog batch of rows loaded before ``start``, and one batch per
    later month, quarter or year that has rows. Fully processed files are not read again.
    """

    def load_batches(tables: Transaction, delivery: int) -> list[LoadBatch]:
        files = tables.read(FILES_TABLE).filter(col("delivery") == delivery).collect()
        df = warehouse.read_files(feed, [file.name for file in files]).select(*columns)
        return _split_into_batches(df, delivery, files[0].start, files[0].unit)

    with store.transaction() as tables:
        pending = tables.note(_PENDING_BATCHES_TABLE, [])
        batch_groups = (
            load_batches(tables, delivery_id) for delivery_id in sorted(dict(pending))
        )
        batches = [
            batch for group in batch_groups for batch in group if batch.name in pending
        ]
        if delivery := _register_new_files(tables, warehouse.files(feed), start, unit):
            batches += load_batches(tables, delivery)
            tables.set_note(_PENDING_BATCHES_TABLE, [batch.name for batch in batches])
    store.compact_all()
    return batches


def _register_new_files(
    tables: Transaction, files: DataFrame, start: date, unit: str
) -> int:
    """Register new files as a delivery and return its number, or 0 if there are no new files."""
    delivery = tables.note("n_deliveries", 0) + 1
    metadata_cols = {"delivery": lit(delivery), "start": lit(start), "unit": lit(unit)}
    listed_df = files.withColumns(metadata_cols)
    known_df = tables.read(FILES_TABLE, like=listed_df).selectExpr(
        "name", "n_bytes AS bytes_then"
    )
    new_df = listed_df.join(known_df, "name", "left").filter(
        "n_bytes IS DISTINCT FROM bytes_then"
    )
    n_new, modified_file = new_df.agg(count("*"), max_by("name", "bytes_then")).first()
    if modified_file is not None:
        raise ValueError(
            f"the feed's file {modified_file!r} has changed since it was taken in"
        )
    if not n_new:
        return 0
    tables.append(FILES_TABLE, new_df.drop("bytes_then"))
    tables.set_note("n_deliveries", delivery)
    return delivery


def _split_into_batches(
    df: DataFrame, delivery: int, start: date, unit: str
) -> list[LoadBatch]:
    """Split a delivery into batches, staging later rows by period to avoid repeated full scans."""
    spark = df.sparkSession
    recent_df = repartition_by_label(
        filter_loaded_between(df, start, None), trunc("loaded_ts", unit)
    )
    with TableStore(spark, new_scratch_path(spark, "batches")).transaction() as staging:
        staging.append("rows", recent_df)
    return [LoadBatch(delivery, None, filter_loaded_between(df, None, start))] + [
        LoadBatch(delivery, date.fromisoformat(period), staging.read("rows", [period]))
        for period in sorted(staging.folders("rows"))
    ]
