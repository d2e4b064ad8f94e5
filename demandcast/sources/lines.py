"""Parse delimited attendance lines into typed rows, rejecting invalid lines with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from demandcast.functions.codes import first_failed_rule
from demandcast.functions.periods import parse_date, parse_timestamp
from demandcast.functions.values import evaluate_once
from demandcast.sources.store import Snapshot, Transaction

FIELDS = (
    "attendance_id",
    "arrival_date",
    "dept_type",
    "site_code",
    "ambulance_ts",
    "note",
)
STATUS_OK = "ok"
TYPED_TABLE = "attendances"
REJECT_TABLE = "rejected_lines"


def _get_field(name: str) -> Column:
    return nullif(get("_fields", FIELDS.index(name)), lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into six typed fields and a ``status`` column.

    Fields are delimited by ``|``, without quoting or trimming. The status is ``ok`` or the name of
    the first failed validation rule, in which case all fields are null. Invalid lines never raise.
    """
    line_text = col("line_text")
    raw_id = _get_field("attendance_id")
    typed_fields = {
        **{name: _get_field(name) for name in FIELDS},
        "attendance_id": when(raw_id.rlike(r"\A[0-9]{1,18}\z"), raw_id.cast("bigint")),
        "arrival_date": parse_date(_get_field("arrival_date")),
        "ambulance_ts": parse_timestamp(_get_field("ambulance_ts")),
    }
    row_struct = struct(*(value.alias(name) for name, value in typed_fields.items()))
    rules = {
        "blank": line_text != "",
        "header": ~line_text.startswith(f"{FIELDS[0]}|"),
        "field_count": size("_fields") == len(FIELDS),
        "bad_id": isnotnull("_row.attendance_id"),
        "bad_date": isnotnull("_row.arrival_date"),
        "bad_timestamp": _get_field("ambulance_ts").isNull()
        | isnotnull("_row.ambulance_ts"),
    }
    validated_df = (
        lines.withColumn("_fields", evaluate_once(split(line_text, r"\|")))
        .withColumn("_row", evaluate_once(row_struct))
        .withColumn("status", first_failed_rule(rules, STATUS_OK))
    )
    valid_row = when(col("status") == STATUS_OK, col("_row"))
    return validated_df.withColumn("_row", valid_row).select(
        *lines.columns, "status", "_row.*"
    )


def land_lines(tables: Transaction, lines: DataFrame) -> None:
    """Append each line to either the typed table or the reject table, within one commit."""
    parsed_df = parse_lines(lines)
    is_valid = col("status") == STATUS_OK
    typed_df = parsed_df.filter(is_valid).select("line_id", "file_name", *FIELDS)
    rejected_df = parsed_df.filter(~is_valid).select(
        "line_id", "file_name", "line_text", "status"
    )
    tables.append_all({TYPED_TABLE: typed_df, REJECT_TABLE: rejected_df})


def read_ingested_lines(tables: Snapshot) -> DataFrame:
    """Return all lines from the typed and reject tables, with their ``status`` and fields."""
    typed_df = tables.read(TYPED_TABLE).withColumn("status", lit(STATUS_OK))
    lines = typed_df.unionByName(tables.read(REJECT_TABLE), allowMissingColumns=True)
    return lines.select("line_id", "file_name", "status", *FIELDS)


def summarize_ingestion(tables: Snapshot) -> DataFrame:
    """Count lines per file and status, for reconciliation against the sender's totals."""
    return (
        read_ingested_lines(tables)
        .groupBy("file_name", "status")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
