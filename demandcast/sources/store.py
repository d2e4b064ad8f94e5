"""A Parquet table store with atomic multi-table commits.

Overwriting Parquet in place is not crash-safe: the old files are deleted before the new ones are
complete. Here Spark writes every change into a new folder, and a small JSON commit then lists
the folders that make up each table::

    <root>/commits/0000000007.json
    <root>/data/<table>-<unique id>/[stored_under=<label>/]*.parquet

Readers use the latest commit, so they never see partial writes. A commit also records the batch
that it applied, which makes redelivery idempotent. Nothing is ever deleted; ``unused_folders``
lists what a retention job may remove. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from demandcast.session import run_concurrently
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.write_tasks import repartition_for_write

PARTITION_COLUMN = "stored_under"
# Jobs that append repeatedly compact a partition once it has more folders than this.
MAX_FOLDERS = 16

# A batch ID is either a name or an increasing number, such as a streaming micro-batch ID.
BatchId = str | int

_DEFAULT_PARTITION = "all"
_EMPTY_COMMIT = json.dumps(
    {"tables": {}, "notes": {}, "batches": [], "last_number": -1}
)


def partition_label(partition_expr: Column) -> Column:
    return coalesce(partition_expr.cast("string"), lit("none"))


def with_partition_label(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add the partition column, derived from ``partition_expr`` (e.g. a month or a bucket)."""
    return df.withColumn(PARTITION_COLUMN, partition_label(partition_expr))


def repartition_by_label(
    df: DataFrame, partition_expr: Column, among: DataFrame | None = None
) -> DataFrame:
    """Apply ``with_partition_label`` and repartition, for rows that are not yet colocated by label.

    Small partitions get one file each and large ones are split across tasks. To estimate their
    sizes, a large ``df`` is scanned eagerly. If ``among``, a superset of ``df``, is given, it is
    scanned instead.
    """
    sizing_df = None if among is None else with_partition_label(among, partition_expr)
    return repartition_for_write(
        with_partition_label(df, partition_expr), PARTITION_COLUMN, sizing_df
    )


def list_partition_labels(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition labels of the rows in ``df``, sorted."""
    return sorted(
        row[0]
        for row in df.select(partition_label(partition_expr)).distinct().collect()
    )


class Snapshot:
    """A read-only view of a store's tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str, commit_json: str) -> None:
        self._spark = spark
        self._root = root
        self._state = json.loads(commit_json)

    def table_names(self) -> list[str]:
        return list(self._state["tables"])

    def has_table(self, table: str) -> bool:
        return table in self._state["tables"]

    def has_applied(self, batch_id: BatchId) -> bool:
        if isinstance(batch_id, int):
            return batch_id <= self._state["last_number"]
        return batch_id in self._state["batches"]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value that a job committed along with its tables."""
        return self._state["notes"].get(name, default)

    def folders(self, table: str) -> dict[str, list[str]]:
        """Return the folders of each partition. They hold plain Parquet that any tool can read."""
        if not self.has_table(table):
            raise LookupError(f"{self._root} has no table {table!r}")
        return {
            label: [f"{self._root}/data/{folder}" for folder in folders]
            for label, folders in self._state["tables"][table]["partitions"].items()
        }

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions.

        If the table does not exist and ``like`` is given, return an empty DataFrame with the
        schema of ``like``.
        """
        if like is not None and not self.has_table(table):
            return self._empty(like.schema)
        folders = self.folders(table)
        labels = folders if partitions is None else set(partitions)
        paths = [path for label in sorted(labels) for path in folders.get(label, [])]
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def used_folders(self) -> set[str]:
        tables = self._state["tables"]
        partitions = (
            paths for table in tables for paths in self.folders(table).values()
        )
        return {path for paths in partitions for path in paths}

    def _empty(self, schema: StructType) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        return self._spark.range(0).selectExpr(*null_exprs).limit(0)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after the commit.

    A DataFrame that has ``PARTITION_COLUMN`` (see ``repartition_by_label``) is partitioned by it.
    """

    def drop(self, *tables: str) -> None:
        """Remove tables from the next commit, if they exist."""
        for table in tables:
            self._state["tables"].pop(table, None)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.drop(table)
        self.append(table, df)

    def replace(self, table: str, df: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite the given partitions with ``df``, leaving all other files untouched."""
        if self.has_table(table):
            for label in partitions:
                self._state["tables"][table]["partitions"].pop(label, None)
        self.append(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        schema = StructType(
            [field for field in df.schema if field.name != PARTITION_COLUMN]
        )
        table_entry = self._state["tables"].setdefault(
            table, {"schema": schema.jsonValue(), "partitions": {}}
        )
        stored_schema = StructType.fromJson(table_entry["schema"])
        if {field.simpleString() for field in stored_schema} != {
            field.simpleString() for field in schema
        }:
            raise ValueError(
                f"{table} is {stored_schema.simpleString()}, not {schema.simpleString()}"
            )
        for label, folder in self._write(f"{table}-{uuid.uuid4().hex}", df).items():
            table_entry["partitions"].setdefault(label, []).append(folder)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self._spark, *(partial(self.append, *table) for table in tables.items())
        )

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        self.drop(*tables)
        self.append_all(tables)

    def set_note(self, name: str, value: Any) -> None:
        self._state["notes"][name] = value

    def mark_applied(self, batch_id: BatchId) -> None:
        if isinstance(batch_id, int):
            self._state["last_number"] = batch_id
        else:
            self._state["batches"].append(batch_id)

    def as_commit(self) -> str:
        return json.dumps(self._state)

    def _write(self, folder: str, df: DataFrame) -> dict[str, str]:
        path = f"{self._root}/data/{folder}"
        if PARTITION_COLUMN not in df.columns:
            df.write.parquet(path)
            return {_DEFAULT_PARTITION: folder}
        df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        prefix = f"{PARTITION_COLUMN}="
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in FileSystem(self._spark, path).names(path)
            if name.startswith(prefix)
        }


BatchHandler = Callable[[Transaction, DataFrame], None]


class TableStore:
    """A transactional store of named tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        names = self._files.names(f"{self.root}/commits")
        commit_files = [name for name in names if name.endswith(".json")]
        self._version = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Reads from it are consistent across tables."""
        return Snapshot(self.spark, self.root, self._newest_commit())

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits normally and aborts otherwise."""
        base_commit = self._newest_commit()
        commit_path = self._commit_path(self._version + 1)
        txn = Transaction(self.spark, self.root, base_commit)
        yield txn
        if txn.as_commit() != base_commit:
            self._files.create_text(commit_path, txn.as_commit())

    def apply_once(
        self, batch_id: BatchId, handler: BatchHandler, batch_df: DataFrame
    ) -> bool:
        """Run ``handler`` on a batch and commit, unless that batch has already been applied.

        Returns whether the handler ran.
        """
        with self.transaction() as txn:
            if txn.has_applied(batch_id):
                return False
            handler(txn, batch_df)
            txn.mark_applied(batch_id)
        return True

    def compact(self, table: str, max_folders: int = 1) -> None:
        """Rewrite the partitions that appends have fragmented into more than ``max_folders``."""
        with self.transaction() as txn:
            for label, folders in txn.folders(table).items():
                if len(folders) > max_folders:
                    compacted_df = repartition_by_label(
                        txn.read(table, [label]), lit(label)
                    )
                    txn.replace(table, compacted_df, [label])

    def compact_all(self) -> None:
        """Compact every partition that exceeds ``MAX_FOLDERS``. This is a no-op if none does."""
        for table in self.snapshot().table_names():
            self.compact(table, MAX_FOLDERS)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete once no job reads or writes them."""
        used = self.snapshot().used_folders()
        unused = []
        for name in self._files.names(f"{self.root}/data"):
            folder = f"{self.root}/data/{name}"
            partition_dirs = [
                child
                for child in self._files.names(folder)
                if child.startswith(f"{PARTITION_COLUMN}=")
            ]
            leaf_paths = [f"{folder}/{child}" for child in partition_dirs] or [folder]
            unused += [path for path in leaf_paths if path not in used]
        return unused

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _newest_commit(self) -> str:
        while self._files.exists(self._commit_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return _EMPTY_COMMIT
        return self._files.read_text(self._commit_path(self._version))
