from datetime import date, datetime
from uuid import uuid4

import pytest

from demandcast.plans import streams
from demandcast.sources.files import FILE_FORMATS, read_feed, write_feed
from demandcast.sources.schemas import SCHEMAS, SchemaError, to_ddl
from demandcast.sources.warehouse import Warehouse
from tests.made_up import EDGE_CASE_NOTES
from tests.support import assert_same_rows, make_df

SCHEMA = {"note": "string", "id": "bigint", "at": "timestamp_ntz", "code": "string"}

# Synthetic strings that CSV and JSON round trips tend to corrupt.
EDGE_CASE_STRINGS = [
    *EDGE_CASE_NOTES,
    '""',
    '"',
    "#1",
    "null",
    "007",
    ",",
    "\r",
    "a\n",
    "\t",
    "\0",
    "x" * 50_000,
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    timestamps = [None, datetime(1900, 1, 1), datetime(2023, 3, 12, 2, 30, 0, 1)]
    rows = [
        (text, n, timestamps[n % 3], text) for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = make_df(spark, to_ddl(SCHEMA), [*rows, (None, None, None, None)])
    write_feed(df, file_format, str(tmp_path / "export"))
    assert_same_rows(
        read_feed(spark, file_format, str(tmp_path / "export"), SCHEMA), df
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_compressed_exports_are_small_lossless_and_schema_validated(
    spark, tmp_path, file_format
):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    export_dir = tmp_path / "export"
    rows = [(text, n, timestamp, text) for n, text in enumerate(EDGE_CASE_STRINGS)]
    df = make_df(spark, to_ddl(SCHEMA), [*rows, (None, None, None, None)]).coalesce(1)
    write_feed(df, file_format, str(export_dir), compressed=True)
    assert sum(file.stat().st_size for file in export_dir.glob("part-*")) < 10_000
    assert_same_rows(read_feed(spark, file_format, str(export_dir), SCHEMA), df)
    with pytest.raises(SchemaError, match="ward is missing"):
        read_feed(spark, file_format, str(export_dir), SCHEMA | {"ward": "string"})


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_rejects_export_missing_required_column(spark, tmp_path, file_format):
    write_feed(
        make_df(spark, "id bigint, note string", [(1, "x")]),
        file_format,
        str(tmp_path / "e"),
    )
    with pytest.raises(SchemaError, match="at is missing; code is missing"):
        read_feed(spark, file_format, str(tmp_path / "e"), SCHEMA)


@pytest.mark.parametrize(
    "lacking", ["attendance_id", "arrival_date", "dept_type", "ambulance_ts"]
)
@pytest.mark.parametrize("reader", [*FILE_FORMATS, "warehouse", "stream"])
def test_rejects_later_file_missing_required_column(spark, tmp_path, reader, lacking):
    schema = SCHEMAS["main_current"]
    feed_dir = tmp_path / "main_current.parquet"
    file_format = reader if reader in FILE_FORMATS else "parquet"
    nulls_df = make_df(spark, to_ddl(schema), [[None] * len(schema)]).coalesce(1)
    feed_dir.mkdir()

    def add_file_and_read(name: str, df) -> list:
        write_feed(df, file_format, str(tmp_path / name))
        (feed_dir / name).hardlink_to(next((tmp_path / name).glob("part-*")))
        if reader == "stream":
            return streams.stream_drop_resends(spark, str(tmp_path)).collect()
        if reader == "warehouse":
            return Warehouse(spark, str(tmp_path)).table("main_current").collect()
        return read_feed(spark, file_format, str(feed_dir), schema).collect()

    assert add_file_and_read("a", nulls_df) and add_file_and_read("b", nulls_df)
    with pytest.raises(Exception, match=f"{lacking} is missing|CSV header"):
        add_file_and_read("c", nulls_df.drop(lacking))


def test_external_exports_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,code,id\nx,01,5\n")
    (tmp_path / "a.json").write_text('{"id": 4}\n{"code": "01", "id": 5}\n')
    schema = {"id": "bigint", "code": "string"}
    assert read_feed(spark, "csv", str(tmp_path / "a.csv"), schema).collect() == [
        (5, "01")
    ]
    assert read_feed(spark, "json", str(tmp_path / "a.json"), schema).tail(1) == [
        (5, "01")
    ]


def test_read_fails_on_malformed_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\nfive\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_feed(spark, "csv", str(tmp_path / "a.csv"), {"id": "bigint"}).collect()


def test_only_small_lookups_are_broadcast(spark, odd_data, monkeypatch, capsys):
    def has_broadcast_hint() -> bool:
        Warehouse(spark, odd_data).calendar.explain(extended=True)
        return "broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr("demandcast.sources.warehouse.BROADCAST_LIMIT_BYTES", 100)
    assert not has_broadcast_hint()
