"""Test Parquet footer validation. All corrupt files used here are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from demandcast.sources import parquet
from demandcast.sources.files import read_feed
from demandcast.sources.footers import inspect_footers
from demandcast.sources.schemas import SchemaError

SCHEMA = {"id": "bigint", "code": "string", "at": "timestamp_ntz"}
NOON = datetime(2024, 5, 1, 12)
VALID_TABLE = pa.table({"id": [1, 2], "code": ["01", None], "at": [NOON, None]})


def write_parquet_file(path: Path, table: pa.Table = VALID_TABLE, **options) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table, path, **options)


def replace_column(name: str, values: pa.Array) -> pa.Table:
    return VALID_TABLE.drop_columns(name).append_column(name, values)


@pytest.fixture(params=["local", "hadoop only"])
def address(request, spark, tmp_path):
    """Return a function mapping a directory to a local path or a ViewFS URI only Spark can open."""
    if request.param == "local":
        return str
    table = tmp_path.name.replace("_", "")
    mount_key = f"fs.viewfs.mounttable.{table}.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return lambda directory: f"viewfs://{table}/in/{directory.name}"


def test_inspect_footers_reports_errors_per_file(spark, tmp_path, address):
    feed_dir = tmp_path / "the 100% é feed"
    write_parquet_file(feed_dir / "sound")
    write_parquet_file(
        feed_dir / "encoded",
        replace_column("code", VALID_TABLE["code"].dictionary_encode()),
    )
    write_parquet_file(
        feed_dir / "wider",
        VALID_TABLE.append_column("extra", pa.array([1, 2], pa.uint64())),
    )
    write_parquet_file(feed_dir / "undated", VALID_TABLE.drop_columns("at"))
    write_parquet_file(
        feed_dir / "numbers", replace_column("code", pa.array([1, 3])).slice(1)
    )
    write_parquet_file(
        feed_dir / "zoned",
        replace_column("at", VALID_TABLE["at"].cast(pa.timestamp("us", "UTC"))),
    )
    write_parquet_file(
        feed_dir / "finer",
        replace_column("at", VALID_TABLE["at"].cast(pa.timestamp("ns"))),
    )
    write_parquet_file(feed_dir / "old", use_deprecated_int96_timestamps=True)
    (feed_dir / "cut").write_bytes((feed_dir / "sound").read_bytes()[:-9])
    (feed_dir / "tiny").write_bytes(b"PA")

    listing = parquet.list_files(spark, [address(feed_dir)], SCHEMA)
    files = inspect_footers(listing.to_inspect(), [SCHEMA]).collect()
    assert {Path(file.path).name: (file.n_rows, file.problem) for file in files} == {
        **dict.fromkeys(["sound", "encoded", "wider"], (2, None)),
        "undated": (2, "at is missing"),
        "numbers": (1, "code is bigint, not string"),
        **dict.fromkeys(["zoned", "old"], (2, "at is timestamp, not timestamp_ntz")),
        "finer": (2, "at is timestamp[ns], not timestamp_ntz"),
        **dict.fromkeys(["cut", "tiny"], (None, "it is cut short or not Parquet")),
    }


@pytest.mark.parametrize("n_files", [1, 2, 30])
def test_schema_error_names_invalid_file_for_any_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(parquet, "FILES_PER_TASK", 16)
    for i in range(n_files):
        write_parquet_file(tmp_path / f"part-{i}")
    assert read_feed(spark, "parquet", str(tmp_path), SCHEMA).count() == 2 * n_files
    write_parquet_file(tmp_path / f"part-{n_files - 1}", VALID_TABLE.drop_columns("at"))
    with pytest.raises(SchemaError, match=f"at is missing in .*/part-{n_files - 1}$"):
        read_feed(spark, "parquet", str(tmp_path), SCHEMA)


def test_schema_validation_reads_only_the_footer(spark, tmp_path):
    write_parquet_file(tmp_path / "part")
    data = (tmp_path / "part").read_bytes()
    footer_size = int.from_bytes(data[-8:-4], "little") + 8
    (tmp_path / "part").write_bytes(
        b"\xff" * (len(data) - footer_size) + data[-footer_size:]
    )
    assert read_feed(spark, "parquet", str(tmp_path), SCHEMA).columns == list(SCHEMA)


def test_schema_validation_skips_pruned_partitions(spark, tmp_path):
    write_parquet_file(tmp_path / "code=01" / "part", VALID_TABLE.drop_columns("code"))
    write_parquet_file(tmp_path / "code=1" / "part", VALID_TABLE.select(["id"]))
    filtered_df = read_feed(
        spark, "parquet", str(tmp_path), SCHEMA, col("code") == "01"
    )
    assert filtered_df.collect() == [(1, "01", NOON), (2, "01", None)]
    with pytest.raises(SchemaError, match="at is missing in .*code=1/part"):
        read_feed(spark, "parquet", str(tmp_path), SCHEMA)
