"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandcast.sources.filesystem import FileSystem
from demandcast.sources.store import Snapshot, BatchHandler, TableStore, Transaction


def start_stream(
    stream: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run and commit ``handler`` for each micro-batch of new or, for an aggregation, updated rows.

    If ``every`` gives a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it ends after processing the available data. The checkpoint is kept in the store, so
    a restart resumes the query, and replaying an already committed batch is a no-op. The query
    fails if the checkpoint was lost, replaced or restored separately from its tables.
    """
    checkpoint = f"{store.root}/checkpoint"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = FileSystem(store.spark, checkpoint).read_text(
            f"{checkpoint}/metadata"
        )
        query_id = json.loads(metadata)["id"]
        _validate_batch_sequence(store.snapshot(), query_id, batch_id)

        def apply_and_record_query_id(tables: Transaction, df: DataFrame) -> None:
            handler(tables, df)
            tables.set_note("query_id", query_id)

        if not store.apply_once(batch_id, apply_and_record_query_id, batch):
            # Spark saves an aggregation's state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        store.compact_all()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _validate_batch_sequence(tables: Snapshot, query_id: str, batch_id: int) -> None:
    """Require the same query's last or next batch; otherwise batch IDs cannot identify replays."""
    is_last_or_next = tables.has_applied(batch_id - 1) and not tables.has_applied(
        batch_id + 1
    )
    if tables.note("query_id", query_id) != query_id or not is_last_or_next:
        raise RuntimeError(
            "the checkpoint does not belong to the stored tables: "
            "restore both from one backup, or start again with a new output folder"
        )
