"""Batch and streaming readers for the Parquet input tables under one root directory."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from demandcast.functions.periods import timestamp_ntz_literal
from demandcast.session import run_concurrently
from demandcast.sources.filesystem import FileSystem
from demandcast.sources.markers import fail_on_sentinels, with_sentinel_defaults
from demandcast.sources.parquet import open_parquet, read_parquet, validate_feed_files
from demandcast.sources.schemas import SCHEMAS

BROADCAST_LIMIT_BYTES = 4 * 1024**2
MICRO_BATCH_BYTES = 256 * 1024**3


class Warehouse:
    """A root directory with one ``<table>.parquet`` file or directory per declared table.

    With ``as_of``, feeds are read as of the start of that day.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: date | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._as_of = as_of
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, validating it against its declared schema.

        Its files are listed once, so all steps of a job see the same rows.
        """
        return self.tables([name])[name]

    def files(self, name: str) -> DataFrame:
        """List a table's files without opening them: root-relative ``name`` and ``n_bytes``."""
        root = FileSystem(self.spark, self.root).qualified(self.root).rstrip("/")
        files_df = self.spark.read.format("binaryFile").load(self.path(name))
        return files_df.selectExpr(
            f"substr(path, {len(root) + 2}) AS name", "length AS n_bytes"
        )

    def read_files(self, name: str, file_names: Collection[str]) -> DataFrame:
        """Read a subset of a table's files, given their names as listed by ``files``."""
        paths = [f"{self.root}/{file_name}" for file_name in file_names]
        options = {} if paths == [self.path(name)] else {"basePath": self.path(name)}
        return read_parquet(self.spark, paths, SCHEMAS[name], **options)

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Read several tables, listing their files concurrently and validating them in one job."""
        if uncached := [name for name in names if name not in self._tables]:
            open_tasks = (
                partial(open_parquet, self.spark, [self.path(n)], SCHEMAS[n])
                for n in uncached
            )
            dfs, listings = zip(*run_concurrently(self.spark, *open_tasks))
            validate_feed_files(dict(zip(uncached, listings)))
            self._tables.update(zip(uncached, map(self._known_rows, dfs)))
        return {name: self._tables[name] for name in names}

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint to avoid a shuffle if its files are small."""
        df = self.table(name)
        n_bytes = FileSystem(self.spark, self.root).size(self.path(name))
        return broadcast(df) if n_bytes <= BROADCAST_LIMIT_BYTES else df

    @cached_property
    def calendar(self) -> DataFrame:
        return self.lookup("calendar_days")

    @cached_property
    def specialties(self) -> DataFrame:
        return self.lookup("specialties")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files using its declared schema.

        A backlog is processed in micro-batches of bounded size, each committed separately.
        """
        self.table(name)
        # By default Spark ignores files over a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        # Use a glob so the path can match a single file; a plain path must be a directory.
        stream_df = reader.schema(with_sentinel_defaults(SCHEMAS[name])).parquet(
            f"{self.root}/{{{name}.parquet}}"
        )
        return fail_on_sentinels(stream_df, SCHEMAS[name], name)

    def _known_rows(self, df: DataFrame) -> DataFrame:
        if self._as_of and "loaded_ts" in df.columns:
            return df.filter(col("loaded_ts") < timestamp_ntz_literal(self._as_of))
        return df
