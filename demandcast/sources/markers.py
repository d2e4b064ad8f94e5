"""Detect missing columns in streamed Parquet files using sentinel values.

Files that arrive after a stream starts bypass the initial schema validation. Spark fills a missing
column with its default value, normally null. Here the default is a sentinel that never occurs in
real data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from demandcast.sources.schemas import Schema, to_ddl

# One sentinel per data type, greater than any real value.
_SENTINELS = {
    "int": "2147483629",
    "bigint": "9223372036854775783L",
    "double": "1.797e308",
    "string": "'\U0010ffffmissing'",
    "date": "DATE '+99999-01-01'",
    "timestamp": "TIMESTAMP '+99999-01-01 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
}


def with_sentinel_defaults(schema: Schema) -> StructType:
    """Build a read schema in which a column missing from a file defaults to its sentinel."""
    read_schema = StructType()
    for field in StructType.fromDDL(to_ddl(schema)):
        sentinel = _SENTINELS.get(schema[field.name])
        read_schema.add(
            field.name,
            field.dataType,
            metadata=sentinel and {"EXISTS_DEFAULT": sentinel},
        )
    return read_schema


def fail_on_sentinels(df: DataFrame, schema: Schema, feed: str) -> DataFrame:
    """Select the declared columns, failing the job if it evaluates one that holds a sentinel."""

    def guard_column(name: str) -> Column:
        sentinel = _SENTINELS.get(schema[name])
        is_missing = col(name).eqNullSafe(expr(sentinel)) if sentinel else lit(False)
        error = raise_error(f"{feed}: {name} is missing from a file")
        return when(is_missing, error).otherwise(col(name)).alias(name)

    return df.select(*map(guard_column, schema))
