"""Declared schemas for all input tables, and schema validation helpers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

_PATIENT_COLUMNS = {"patient_id": "bigint", "practice_id": "bigint"}
_LOAD_COLUMNS = {"loaded_ts": "timestamp_ntz"}
_SATELLITE_SCHEMA = {
    "attendance_id": "bigint",
    "arrival_date": "date",
    "dept_type": "string",
    "site_code": "string",
    **_PATIENT_COLUMNS,
    **_LOAD_COLUMNS,
}

SCHEMAS: Mapping[str, Schema] = {
    "main_current": {
        "attendance_id": "bigint",
        "arrival_date": "date",
        "dept_type": "string",
        "ambulance_ts": "timestamp_ntz",
        **_PATIENT_COLUMNS,
        **_LOAD_COLUMNS,
    },
    "main_legacy": {
        "attendance_id": "bigint",
        "arrival_ts": "timestamp_ntz",
        "year_month": "string",
        "site_code": "string",
        "arrival_mode": "string",
        **_PATIENT_COLUMNS,
        **_LOAD_COLUMNS,
    },
    "urgent_centre": _SATELLITE_SCHEMA,
    "minor_units": _SATELLITE_SCHEMA,
    "satellite_legacy": {
        "attendance_id": "bigint",
        "arrival_date": "date",
        "site_code": "string",
        **_PATIENT_COLUMNS,
        **_LOAD_COLUMNS,
    },
    "episodes": {
        "episode_id": "bigint",
        "spell_id": "bigint",
        "admit_ts": "timestamp_ntz",
        "discharge_ts": "timestamp_ntz",
        "specialty": "string",
        "local_code": "string",
        "stay_days": "string",
        "first_episode": "string",
        "admission_method": "string",
        "patient_class": "string",
        "site_code": "string",
        "spell_type": "string",
        **_PATIENT_COLUMNS,
        "note": "string",
        **_LOAD_COLUMNS,
    },
    "monthly_returns": {
        "return_id": "bigint",
        "provider_id": "bigint",
        "specialty": "string",
        "stay_class": "string",
        "month_text": "string",
        "admissions": "bigint",
        "feed": "string",
        **_LOAD_COLUMNS,
    },
    "service_outages": {
        "outage_id": "bigint",
        "provider_id": "bigint",
        "specialty": "string",
        "first_month": "date",
        "last_month": "date",
        "reason": "string",
    },
    "attendance_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "specialties": {"local_code": "string", "national_code": "string"},
    "calendar_days": {"cal_date": "date", "month_start": "date"},
}

# The ID column and event-time column of each event feed.
EVENT_FEEDS: Mapping[str, tuple[str, str]] = {
    "main_current": ("attendance_id", "arrival_date"),
    "main_legacy": ("attendance_id", "arrival_ts"),
    "urgent_centre": ("attendance_id", "arrival_date"),
    "minor_units": ("attendance_id", "arrival_date"),
    "satellite_legacy": ("attendance_id", "arrival_date"),
    "episodes": ("episode_id", "admit_ts"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_column_names(found: Collection[str], schema: Schema, source: str) -> None:
    missing = [f"{name} is missing" for name in schema if name not in found]
    if missing:
        raise SchemaError(f"{source}: {'; '.join(missing)}")


def find_schema_mismatches(found: Schema, schema: Schema) -> list[str]:
    """Return an error for each declared column that is missing or has the wrong type in ``found``.

    Types are not coerced: a code that arrives as a number has already lost its leading zeros.
    """
    return [
        (
            f"{name} is {found[name]}, not {expected_type}"
            if name in found
            else f"{name} is missing"
        )
        for name, expected_type in schema.items()
        if found.get(name) != expected_type
    ]


def require_columns(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select the declared columns, or fail fast with a ``SchemaError`` listing every mismatch."""
    found = dict(df.dtypes)
    if mismatches := find_schema_mismatches(found, schema):
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df if list(found) == list(schema) else df.select(*schema)
