import random

import pytest
from pyspark.sql.functions import col, desc, lit, shiftright

from demandcast.operators.ranking import (
    add_group_row_number,
    add_global_row_number,
    order_statistics,
    top_per_group,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def sliced_spark(spark):
    """Return a session with AQE coalescing off, so groups span partitions even on tiny data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    groups = (
        ["hot"] * 400 + [None] * 60 + [f"small {n}" for n in range(40)] * 3 + ["single"]
    )
    return [(group, row_id, rng.randrange(50)) for row_id, group in enumerate(groups)]


@pytest.fixture(scope="module")
def table(sliced_spark, rows):
    return make_df(sliced_spark, "name string, id int, value int", rows)


def filter_by_group(rows, name):
    return [row for row in rows if row[0] == name]


def test_rows_are_numbered_within_groups(table, rows):
    numbered_rows = add_group_row_number(
        table, ["name"], [desc("value"), "id"], ["value"]
    ).collect()
    assert len(numbered_rows) == len(rows)
    for name in {row[0] for row in rows}:
        sorted_rows = sorted(
            filter_by_group(rows, name), key=lambda row: (-row[2], row[1])
        )
        total = sum(row[2] for row in sorted_rows)
        expected = {
            (*row, row_no, total) for row_no, row in enumerate(sorted_rows, start=1)
        }
        assert set(filter_by_group(numbered_rows, name)) == expected


def test_rows_are_numbered_globally(table, rows):
    numbered_rows = add_global_row_number(
        table, ["name", desc("value"), "id"]
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", -row[2], row[1]))
    assert sorted(numbered_rows, key=lambda row: row.row_no) == [
        (*row, row_no) for row_no, row in enumerate(sorted_rows, start=1)
    ]
    assert add_global_row_number(table.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize("weight", [None, "repeats"])
def test_order_statistics_are_exact(table, rows, weight):
    positions = {
        "least": lambda n: lit(1),
        "middle": lambda n: shiftright(n + 1, 1),
        "hundredth": lambda n: lit(100),
    }
    weighted_df = table.withColumn("repeats", col("id") % 3 + 1)
    actual = order_statistics(
        weighted_df, ["name"], "value", positions, weight
    ).collect()
    assert len(actual) == len({row[0] for row in rows})
    for name, *statistics in actual:
        values = sorted(
            value
            for _, row_id, value in filter_by_group(rows, name)
            for _ in range(row_id % 3 + 1 if weight else 1)
        )
        hundredth = values[99] if len(values) >= 100 else None
        assert statistics == [
            len(values),
            values[0],
            values[(len(values) - 1) // 2],
            hundredth,
        ]


def test_top_rows_are_limited_before_the_shuffle(table, capsys):
    top_df = top_per_group(table, ["name"], ["id"], 2)
    assert [row.id for row in filter_by_group(top_df.collect(), "hot")] == [0, 1]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
