"""Tests for limiting the number of rows each task sorts in a partitioned write."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from demandcast import MonthSpan, TableStore
from demandcast.incremental.deliveries import MonthlyArchive
from demandcast.sources import write_tasks
from demandcast.sources.store import repartition_by_label

NOTE = "x" * 1_000
ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(write_tasks, "SORTED_BYTES_PER_TASK", ROWS_PER_TASK * len(NOTE))
    monkeypatch.setattr(write_tasks, "SMALL_SOURCE_BYTES", 0)


def get_partition_sizes(df) -> list[int]:
    return list(Counter(df.select(spark_partition_id()).collect()).values())


def test_archive_limits_task_size_for_highly_compressible_month(spark, tmp_path):
    timestamps = (
        [datetime(2024, 1, 5)] * 2_000 + [datetime(2024, 2, 5)] * 300 + [None] * 1_000
    )
    table = pa.table(
        {
            "id": range(len(timestamps)),
            "at": timestamps,
            "note": [NOTE] * len(timestamps),
        }
    )
    (tmp_path / "landing").mkdir()
    pq.write_table(table, tmp_path / "landing" / "week 1")
    schema = {"id": "bigint", "at": "timestamp_ntz", "note": "string"}
    archive = MonthlyArchive(TableStore(spark, str(tmp_path / "archive")), schema, "at")
    archive.take_in(str(tmp_path / "landing"))

    row_counts_by_task = Counter()
    for file in Path(archive.store.root).glob("data/rows-*/*/part-*"):
        row_counts_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(row_counts_by_task.values()) <= ROWS_PER_TASK
    months = [MonthSpan(month, month) for month in (date(2024, 1, 1), date(2024, 2, 1))]
    assert [len(archive.read(month).inputFiles()) for month in months] == [5, 1]
    assert (
        archive.read().drop("month_start").sort("id").toArrow().to_pylist()
        == table.to_pylist()
    )


@pytest.mark.parametrize("n_rows", [2_000, 20_000])
def test_task_size_stays_bounded_as_small_partition_count_grows(spark, n_rows):
    df = spark.range(n_rows).withColumn("note", lit(NOTE))
    repartitioned_df = repartition_by_label(df, floor(col("id") / 100))
    assert max(get_partition_sizes(repartitioned_df)) <= ROWS_PER_TASK
    assert (
        len(
            set(repartitioned_df.select("stored_under", spark_partition_id()).collect())
        )
        == n_rows // 100
    )


def test_duplicate_rows_are_preserved_and_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 4_000, 1, 40).select(lit(NOTE).alias("note"))
    sizes = get_partition_sizes(repartition_by_label(duplicates_df, lit("all")))
    assert sum(sizes) == 4_000 and max(sizes) <= 2 * ROWS_PER_TASK


def test_repartition_preserves_rows_of_any_type_regardless_of_sizing_subset(spark):
    df = spark.range(30).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "map('a', array(id)) AS `odd.name`",
        "X'FF' AS raw",
    )
    for sizing_df in (None, df.filter("key = 1"), df.filter("id < 0")):
        assert (
            sorted(write_tasks.repartition_for_write(df, "key", sizing_df).collect())
            == df.collect()
        )
