"""Lossless readers and writers for feeds stored as directories of CSV, JSON or Parquet files.

Spark's defaults for text formats trim whitespace, conflate empty strings with null and truncate
timestamps to milliseconds. The options here preserve all of these, as well as quotes and newlines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    collect_set,
    flatten,
    json_object_keys,
    lit,
    size,
)

from demandcast.sources.parquet import read_parquet
from demandcast.sources.schemas import Schema, require_column_names, to_ddl

FILE_FORMATS = ("csv", "json", "parquet")

# Gzip and multiline CSV files are not splittable, so each is read by a single task.
MAX_ROWS_PER_UNSPLITTABLE_FILE = 1_000_000

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": MAX_ROWS_PER_UNSPLITTABLE_FILE,
    },
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": "false"},
    "parquet": {},
}
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": MAX_ROWS_PER_UNSPLITTABLE_FILE,
}
_COMPRESSION_OPTIONS = {
    "csv": _GZIP_OPTIONS,
    "json": _GZIP_OPTIONS,
    "parquet": {"compression": "zstd"},
}


def _check_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format {file_format!r} is not one of {', '.join(FILE_FORMATS)}"
        )


def write_feed(
    df: DataFrame, file_format: str, path: str, compressed: bool = False
) -> None:
    """Write ``df`` to a new directory. In CSV, null is an empty field and an empty string ``""``.

    Uncompressed text is many times larger than the source table. Set ``compressed`` to use gzip
    for CSV and JSON, or zstd for Parquet; ``read_feed`` decompresses both transparently.
    """
    _check_format(file_format)
    options = _WRITE_OPTIONS[file_format] | (
        _COMPRESSION_OPTIONS[file_format] if compressed else {}
    )
    df.write.format(file_format).options(**options).save(path)


def read_feed(
    spark: SparkSession,
    file_format: str,
    path: str,
    schema: Schema,
    partition_filter: Column | None = None,
) -> DataFrame:
    """Read an exported feed, enforcing the declared schema.

    A column missing from any file or a malformed value raises an error, at the latest when the
    data is scanned, instead of producing nulls that would silently lower the counts. For
    partitioned Parquet, only the partitions matching ``partition_filter`` are read.
    """
    _check_format(file_format)
    if file_format == "parquet":
        return read_parquet(spark, [path], schema, partition_filter)
    if partition_filter is not None:
        raise ValueError(f"{file_format} exports are not read by partition")
    return (_read_csv if file_format == "csv" else _read_json)(spark, path, schema)


def _read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    header = spark.read.options(**_CSV_DIALECT).csv(path).columns
    require_column_names(header, schema, path)
    file_schema = {name: schema.get(name, "string") for name in header}
    # An unquoted empty field is null regardless of nullValue. Setting nullValue to a sentinel that
    # no file contains preserves quoted empty fields as empty strings.
    options = {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    reader = spark.read.options(**options, enforceSchema="false", mode="FAILFAST")
    return reader.schema(to_ddl(file_schema)).csv(path).select(*schema)


def _read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    # Some writers omit null fields, so a column is missing only if no record in the file has it.
    present_fields = array_intersect(json_object_keys("value"), lit(list(schema)))
    incomplete_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(collect_set(present_fields).alias("layouts"))
        .filter(size("layouts") > 0)
        .select("file_path", array_distinct(flatten("layouts")).alias("names"))
        .filter(size("names") < len(schema))
        .first()
    )
    if incomplete_file:
        require_column_names(incomplete_file.names, schema, incomplete_file.file_path)
    return spark.read.schema(to_ddl(schema)).option("mode", "FAILFAST").json(path)
