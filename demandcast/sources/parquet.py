"""Read Parquet with per-file schema validation, failing on missing columns or type mismatches.

Spark infers a directory's schema from one file and reads columns missing from other files as null.
To catch this, the executors first validate every file's footer against the declared schema. The
scan itself is unchanged, so predicate pushdown and column pruning still apply.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from demandcast.sources.filesystem import FileSystem, count_files
from demandcast.sources.footers import footer_bytes_sql, inspect_footers
from demandcast.sources.schemas import Schema, SchemaError, to_ddl

FILES_PER_TASK = 1_000
MAX_REPORTED_ERRORS = 5


@dataclass(frozen=True)
class FileListing:
    """A listing of unopened ``files`` and the schema that each is ``expected`` to match."""

    files: DataFrame
    expected: Schema
    footer: str

    def to_inspect(self, feed: int = 0) -> DataFrame:
        """Return each file's ``path`` and ``n_bytes``, plus the ``inspect_footers`` inputs."""
        columns = (
            "path",
            "length AS n_bytes",
            f"{feed} AS feed",
            f"{self.footer} AS footer",
        )
        return self.files.selectExpr(*columns)


def list_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    partitions: Column | None = None,
    **options: str,
) -> FileListing:
    """List the files under ``paths``, excluding partition columns from their expected schema.

    ``partitions`` is a predicate on partition columns, which come from paths such as ``site=01``.
    """
    reader = spark.read.format("binaryFile").options(**options)
    files_df = reader.load(list(paths))
    partition_schema = {
        name: schema[name] for name in files_df.columns[4:] if name in schema
    }
    if partitions is not None:
        listing_ddl = to_ddl(dict(files_df.dtypes) | partition_schema)
        files_df = reader.schema(listing_ddl).load(list(paths)).filter(partitions)
    data_schema = {
        name: data_type
        for name, data_type in schema.items()
        if name not in partition_schema
    }
    return FileListing(
        files_df,
        data_schema,
        footer_bytes_sql(FileSystem(spark, paths[0]).qualified(paths[0])),
    )


def open_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    partitions: Column | None = None,
    **options: str,
) -> tuple[DataFrame, FileListing]:
    """Return a DataFrame of the declared columns and the listing of files still to be validated."""
    df = spark.read.options(**options).schema(to_ddl(schema)).parquet(*paths)
    # List after creating the DataFrame so a file that lands in between is not read unvalidated.
    listing = list_files(spark, paths, schema, partitions, **options)
    filtered_df = df if partitions is None else df.filter(partitions)
    return (
        filtered_df if df.columns == list(schema) else filtered_df.select(*schema)
    ), listing


def validate_feed_files(feeds: Mapping[str, FileListing]) -> None:
    """Validate all feeds' files together, raising ``SchemaError`` with a sample of the failures."""
    feed_names, listings = list(feeds), feeds.values()
    files_df = reduce(
        DataFrame.union, (listing.to_inspect(i) for i, listing in enumerate(listings))
    )
    n_tasks = 1 + count_files(files_df) // FILES_PER_TASK
    results_df = inspect_footers(
        files_df.coalesce(n_tasks), [listing.expected for listing in listings]
    )
    if invalid_files := results_df.filter("problem IS NOT NULL").take(
        MAX_REPORTED_ERRORS
    ):
        messages = (
            f"{feed_names[file.feed]}: {file.problem} in {file.path}"
            for file in invalid_files
        )
        raise SchemaError("\n".join(messages))


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    partitions: Column | None = None,
    **options: str,
) -> DataFrame:
    """Read the declared columns after validating every file in the selected ``partitions``."""
    df, listing = open_parquet(spark, paths, schema, partitions, **options)
    validate_feed_files({paths[0]: listing})
    return df
