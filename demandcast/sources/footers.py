"""Read and validate Parquet file metadata on the executors, using only the file footers."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from demandcast.sources import schemas

# Fetching a footer takes two small reads, so tasks are I/O-bound.
MAX_PARALLEL_READS = 16

_GLOB_SUFFIX_PATTERN = re.compile(r"/[^/]*[*?{\[].*")
_INSPECTION_SCHEMA = pa.schema({"n_rows": pa.int64(), "problem": pa.string()})

# Pickle the validation code by value so executors do not need this library installed.
for module in (sys.modules[__name__], schemas):
    cloudpickle.register_pickle_by_value(module)


def inspect_footers(
    files_df: DataFrame, expected: Sequence[schemas.Schema]
) -> DataFrame:
    """Add each file's row count (``n_rows``) and validation error (``problem``, null if valid).

    ``files_df`` must have a ``path``, a ``feed`` index into the ``expected`` schemas, and a
    ``footer`` from ``footer_bytes_sql``. ``footer`` is dropped; all other columns pass through.
    """
    passthrough_schema = StructType(
        [field for field in files_df.schema if field.name != "footer"]
    )
    column_names = list(passthrough_schema.names)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(MAX_PARALLEL_READS) as pool:
            for batch in batches:
                paths, feed_indices, footers = (
                    batch.select(["path", "feed", "footer"]).to_pydict().values()
                )
                results = pool.map(
                    _inspect_footer, paths, [expected[i] for i in feed_indices], footers
                )
                result_batch = pa.RecordBatch.from_pylist(
                    list(results), _INSPECTION_SCHEMA
                )
                columns = batch.select(column_names).columns + result_batch.columns
                yield pa.record_batch(columns, column_names + _INSPECTION_SCHEMA.names)

    return files_df.mapInArrow(
        inspect_batches,
        passthrough_schema.add("n_rows", "long").add("problem", "string"),
    )


def footer_bytes_sql(root: str) -> str:
    """Return a SQL expression for the footer bytes of the binary files under ``root``.

    The expression is null if tasks can seek to the footers directly. Some filesystems are only
    accessible through Spark's own readers, which cannot seek. In that case each file is read in
    full and the footer is sliced from its end.
    """
    try:
        filesystem, path = _resolve_filesystem(_GLOB_SUFFIX_PATTERN.sub("/", root))
        if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
            return "binary(NULL)"
    except (OSError, pa.ArrowException):
        pass
    # A Parquet file ends with the little-endian footer length and a four-byte magic number.
    hex_bytes = ", ".join(
        f"hex(substr(content, {-offset}, 1))" for offset in range(5, 9)
    )
    n_bytes = f"try_cast(conv(concat({hex_bytes}), 16, 10) AS BIGINT) + 8"
    return f"substr(content, -int(least({n_bytes}, length)))"


def _resolve_filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _inspect_footer(path: str, expected: schemas.Schema, footer: bytes | None) -> dict:
    if footer is None:
        filesystem, file_path = _resolve_filesystem(path)
        source = filesystem.open_input_file(file_path)
    else:
        source = pa.BufferReader(footer)
    with source:
        try:
            metadata = pq.read_metadata(source)
        except pa.ArrowInvalid:
            return {"problem": "it is cut short or not Parquet"}
    mismatches = schemas.find_schema_mismatches(
        _to_spark_types(metadata.schema), expected
    )
    return {"n_rows": metadata.num_rows, "problem": "; ".join(mismatches) or None}


def _to_spark_types(parquet_schema: pq.ParquetSchema) -> dict[str, str]:
    """Map each column to its Spark type name, or its Arrow type name if Spark has no equivalent."""
    types = {}
    for field in parquet_schema.to_arrow_schema():
        try:
            type_name = from_arrow_type(
                field.type, prefer_timestamp_ntz=True
            ).simpleString()
        except TypeError:
            type_name = str(field.type)
        types[field.name] = (
            str(field.type) if getattr(field.type, "unit", "") == "ns" else type_name
        )
    int96_columns = (
        column.path for column in parquet_schema if column.physical_type == "INT96"
    )
    return types | dict.fromkeys(int96_columns, "timestamp")
