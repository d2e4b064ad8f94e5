"""Build, parse, read and write WARC 1.1 records.

A records DataFrame has three binary columns that concatenate to the full record: ``warc_header``
and ``http_header``, each with its trailing blank line, and ``payload``. The last two may be empty.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    when,
)

from demandcast.llm.corpus import checkpoint, clean_text
from demandcast.operators.joins import join_group_values

RECORD_PARTS = ("warc_header", "http_header", "payload")
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_to_base32(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 to base32 for WARC headers. Every 10 hex digits become 8 characters."""
    groups = (conv(substring(sha1, start, 10), 16, 32) for start in (1, 11, 21, 31))
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)), _DIGITS, _BASE32
    )


def header_field(name: str) -> Column:
    """Extract the named field from ``warc_header``, or null if it is missing."""
    pattern = rf"(?i)\n{name}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(col("warc_header").cast("string"), lit(pattern)), 0)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per row of ``pages`` (``page_id``, ``url``, ``html``), dated in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a ``response`` and the others become ``revisit`` records that refer to it. Rows tied
    for the largest id are all responses, and null ids sort lowest. The id is stored in the
    ``Page-ID`` field. Null html becomes an empty payload, a null URL becomes ``about:blank``, and
    line breaks in URLs are escaped. Other columns are ignored; empty input yields no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = replace(
        clean_text(coalesce("url", lit("about:blank"))), lit("\r"), lit("%0D")
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        replace(url, lit("\n"), lit("%0A")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("sha256"),
    )
    duplicates = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .select("sha256", struct("page_id", "url").alias("page"))
        .groupBy("sha256")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    hashed_pages = hashed_pages.join(
        checkpoint(duplicates, "repeated-payloads"), "sha256", "left"
    )

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    date = lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id", "url", date),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32("sha1")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _record_id("original.page_id", "original.url", date)
            ),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Page-ID": col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length("http_header") + F.length("payload"),
        },
    )
    block_cols = {
        "sha1": F.sha1("payload"),
        "http_header": http_header,
        "payload": when(is_revisit, b"").otherwise(col("payload")),
    }
    return (
        hashed_pages.withColumns(block_cols)
        .withColumn("warc_header", warc_header)
        .select(*RECORD_PARTS)
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header as binary, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id_col: str, url_col: str, date: Column) -> Column:
    """Build a deterministic name-based UUID, so a retried task writes the same record."""
    digest = md5(concat_ws("\n", page_id_col, url_col, date, "sha256"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def serialise_records(records: DataFrame) -> DataFrame:
    """Serialise each record to a binary ``record`` column, without the trailing separator."""
    return records.select(concat(*RECORD_PARTS).alias("record"))


def parse_records(serialised: DataFrame) -> DataFrame:
    """Invert ``serialise_records``. A non-HTTP block is treated entirely as payload."""

    def extract_header(col_name: str) -> Column:
        length = octet_length(
            substring_index(col(col_name).cast("string"), BLANK_LINE, 1)
        )
        return substr(col_name, lit(1), length + len(BLANK_LINE))

    is_http = lower(header_field("Content-Type")).startswith("application/http")
    return (
        serialised.withColumn("warc_header", extract_header("record"))
        .withColumn("block", substr("record", F.length("warc_header") + 1))
        .withColumn(
            "http_header", when(is_http, extract_header("block")).otherwise(b"")
        )
        .withColumn("payload", substr("block", F.length("http_header") + 1))
        .select(*RECORD_PARTS)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``.

    Size and SHA-1 are computed from the payload; a revisit uses that of the referenced response.
    Evaluation fails if the payload is missing or its digest differs from the declared one.
    """
    entries = checkpoint(
        records.select(
            header_field("Page-ID").cast("long").alias("page_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest").alias("declared"),
            coalesce(*map(header_field, ("WARC-Refers-To", "WARC-Record-ID"))).alias(
                "holder"
            ),
            F.length("payload").cast("long").alias("n_bytes"),
            F.sha1("payload").alias("sha1"),
        ),
        "record-entries",
    )
    is_revisit = col("record_type") == "revisit"
    content = struct("page_id", "n_bytes", "sha1")
    responses = entries.filter(~is_revisit).withColumn("content", content)
    content_lookup = responses.select("holder", "content").distinct()
    revisits = join_group_values(
        entries.filter(is_revisit), content_lookup, ["holder"], ["page_id"], "left"
    )

    digest = sha1_to_base32("content.sha1")
    prefixed_digest = concat(lit("sha1:"), digest)
    payload_error = raise_error(
        concat_ws(" ", lit("missing or altered payload of"), "url")
    )
    verified_digest = when(
        coalesce("declared", prefixed_digest) == prefixed_digest, digest
    ).otherwise(payload_error)
    return responses.unionByName(revisits).select(
        "page_id",
        col("content.n_bytes").alias("payload_bytes"),
        verified_digest.alias("payload_digest"),
        "record_type",
        when(is_revisit, col("content.page_id")).alias("refers_to"),
        "url",
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new directory as WARC files with file-level gzip compression."""
    lines = serialise_records(records).select(col("record").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files, uncompressed or gzipped per file or record. Truncated files fail the read.

    Each task holds one file's raw bytes in memory at a time and decompresses it record by record.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in batched(_iter_records(name, content.as_py()), 256):
                    yield pa.record_batch({"record": pa.array(chunk, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return parse_records(files.mapInArrow(split_records, "record binary"))


def _iter_records(name: str, content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.match(rb"(?is)WARC/.*?\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE.encode():
            raise ValueError(
                f"{name}: malformed WARC record before byte {stream.tell()}"
            )
        yield header + block
