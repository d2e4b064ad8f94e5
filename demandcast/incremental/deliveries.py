"""Compaction of a feed's many small deliveries into an archive partitioned by month.

A *delivery* is a folder of Parquet files under a landing folder, or a file directly in it. Each
delivery is ingested atomically. Ingested files are recorded in the same commit as their rows, so a
run can be interrupted and retried at any point. Rejected deliveries are revalidated on every run
and ingested once they have been fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    substr,
    substring_index,
    trunc,
    when,
)

from demandcast.config import MonthSpan
from demandcast.functions.keys import hash_bucket
from demandcast.session import materialise
from demandcast.sources.filesystem import FileSystem, count_files
from demandcast.sources.footers import inspect_footers
from demandcast.sources.parquet import FILES_PER_TASK, list_files
from demandcast.sources.schemas import Schema, to_ddl
from demandcast.sources.store import (
    Snapshot,
    TableStore,
    Transaction,
    repartition_by_label,
)

ROWS_TABLE = "rows"
INGESTED_FILES_TABLE = "taken_files"
REJECTED_FILES_TABLE = "refused_files"

# Each scan takes an explicit list of paths, so a backlog is read in chunks of about this many files.
FILES_PER_SCAN = 20_000


@dataclass(frozen=True)
class MonthlyArchive:
    """A feed's unmodified rows, partitioned by the ``month_start`` of the ``dated_by`` column.

    A partition is compacted once it has received more than ``max_folders`` writes, so it has at
    most that many more files than its size requires.
    """

    store: TableStore
    schema: Schema
    dated_by: str
    max_folders: int = 2

    def take_in(self, landing_dir: str) -> None:
        """Ingest new, valid deliveries without reopening previously ingested files."""
        with self.store.transaction() as tables:
            files = self._judged_files(tables, landing_dir)
            valid_files = files.filter("reason IS NULL")
            tables.overwrite(
                REJECTED_FILES_TABLE,
                files.dropna(subset="reason").select("name", "reason"),
            )
            n_scans = -(-valid_files.count() // FILES_PER_SCAN)
            for scan in range(n_scans):
                paths = valid_files.filter(
                    hash_bucket(["name"], n_scans) == scan
                ).select("path")
                self._append(tables, [file.path for file in paths.collect()])
            if n_scans:
                tables.append(
                    INGESTED_FILES_TABLE,
                    valid_files.select("name", "n_bytes", "n_rows"),
                )
                self._compact(tables)
        self.store.compact_all()

    def read(self, months: MonthSpan | None = None) -> DataFrame:
        """Read all rows, including undated ones, or only ``months``, pruning other partitions."""
        labels = months and [month.isoformat() for month in months.months]
        empty_df = self.store.spark.createDataFrame(
            [], f"month_start date, {to_ddl(self.schema)}"
        )
        return self.store.snapshot().read(ROWS_TABLE, labels, like=empty_df)

    def refused(self) -> DataFrame:
        """Return the ``name`` and ``reason`` of each file rejected by the latest run."""
        return self.store.read(REJECTED_FILES_TABLE)

    def _judged_files(self, tables: Snapshot, landing_dir: str) -> DataFrame:
        spark = self.store.spark
        root = FileSystem(spark, landing_dir).qualified(landing_dir).rstrip("/")
        listing = list_files(
            spark, [landing_dir], self.schema, recursiveFileLookup="true"
        )
        listed_df = listing.to_inspect().withColumn(
            "name", substr("path", lit(len(root) + 2))
        )
        ingested_df = tables.read(
            INGESTED_FILES_TABLE, like=listed_df.select("name", "n_bytes")
        )
        new_df = (
            listed_df.join(
                ingested_df.selectExpr("name", "n_bytes AS bytes_then"), "name", "left"
            )
            .filter("n_bytes IS DISTINCT FROM bytes_then")
            .withColumn("delivery", substring_index("name", "/", 1))
            .repartition(1 + count_files(listed_df) // FILES_PER_TASK)
        )
        modified_error = when(
            isnotnull("bytes_then"), "it has changed since it was archived"
        )
        inspected_df = inspect_footers(new_df, [self.schema])
        file_error = coalesce(modified_error, "problem")
        files = materialise(
            inspected_df.withColumn("problem", file_error), "landed-files"
        )
        invalid_by_delivery = files.filter("problem IS NOT NULL").groupBy("delivery")
        delivery_error = format_string(
            "its delivery is refused for %s", F.min("name")
        ).alias("blame")
        validated_df = files.join(
            invalid_by_delivery.agg(delivery_error), "delivery", "left"
        )
        return validated_df.withColumn("reason", coalesce("problem", "blame"))

    def _append(self, tables: Transaction, paths: list[str]) -> None:
        df = self.store.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
        dated_df = df.select(
            trunc(self.dated_by, "month").alias("month_start"), *self.schema
        )
        tables.append(ROWS_TABLE, repartition_by_label(dated_df, col("month_start")))

    def _compact(self, tables: Transaction) -> None:
        folders = tables.folders(ROWS_TABLE)
        if fragmented_months := [
            month for month in folders if len(folders[month]) > self.max_folders
        ]:
            df = repartition_by_label(
                tables.read(ROWS_TABLE, fragmented_months), col("month_start")
            )
            tables.replace(ROWS_TABLE, df, fragmented_months)
