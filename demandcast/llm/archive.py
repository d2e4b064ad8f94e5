"""A content-addressed archive of WARC records.

The archive is a folder with two Parquet tables. ``payloads`` stores each distinct payload once,
keyed by its SHA-256. ``headers`` stores every record's exact header bytes and payload address,
so records can be queried without reading their content. A join restores them byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
    xxhash64,
)

from demandcast.llm.corpus import eager_shuffle_cleanup
from demandcast.llm.warc import RECORD_PARTS

_HEADER_SCHEMA = "warc_header binary, http_header binary, address binary"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def write_archive(records: DataFrame, path: str) -> None:
    """Write records to a new folder. Headers are written last, so their payloads always exist.

    Null parts are stored as empty bytes, duplicate records are preserved, extra columns are
    ignored, and empty input produces an empty archive. Payloads are deduplicated map-side before
    the shuffle. A second, independent hash guards against address collisions.
    """
    parts = records.select(
        *(coalesce(part, lit(b"")).alias(part) for part in RECORD_PARTS)
    )
    hashed_df = parts.withColumn("address", _content_address())
    checksum = xxhash64("payload")
    payloads = hashed_df.groupBy("address").agg(
        when(F.min(checksum) == F.max(checksum), first("payload"))
        .otherwise(_raise_payload_error("different payloads at"))
        .alias("payload")
    )
    with eager_shuffle_cleanup(records.sparkSession):
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
        hashed_df.drop("payload").write.parquet(f"{path}/headers", compression="zstd")


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")


def read_archive(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read the original records, optionally filtered by the header predicate ``where``.

    Each payload is rehashed, and a missing or altered one fails the read. Both sides of the join
    are plain table scans, so adaptive query execution can split the skew from very common payloads.
    """
    headers = read_headers(spark, path).filter(lit(True) if where is None else where)
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    intact_payload = when(_content_address() == col("address"), col("payload"))
    verified_payload = intact_payload.otherwise(
        _raise_payload_error("missing or altered payload at")
    )
    joined_df = headers.join(payloads, "address", "left")
    return joined_df.withColumn("payload", verified_payload).select(*RECORD_PARTS)


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _raise_payload_error(message: str) -> Column:
    return raise_error(concat_ws(" ", lit(message), F.hex("address")))
