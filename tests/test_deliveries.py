from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcast import MonthSpan, TableStore
from demandcast.incremental import deliveries
from demandcast.incremental.deliveries import MonthlyArchive

SCHEMA = {"id": "bigint", "at": "timestamp_ntz", "note": "string"}
TIMESTAMPS = [datetime(2024, 1, 31, 23, 59, 59, 999_999), datetime(1900, 1, 1), None]
JANUARY = MonthSpan(date(2024, 1, 1), date(2024, 1, 1))


@pytest.fixture
def archive(spark, tmp_path):
    return MonthlyArchive(TableStore(spark, str(tmp_path / "archive")), SCHEMA, "at")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def write_delivery(path: Path, record_id: int, without: tuple[str, ...] = ()) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.table(
        {"id": [record_id] * 3, "at": TIMESTAMPS, "note": ["", " é\n", None]}
    )
    pq.write_table(table.drop_columns(list(without)), path)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_invalid_delivery_is_rejected_atomically_and_ingested_once_fixed(
    archive, landing
):
    write_delivery(landing / "week 2" / "a", 2)
    write_delivery(landing / "week 2" / "b", 3, without=("at",))
    archive.take_in(str(landing))
    assert archive.read().collect() == []
    assert dict(archive.refused().collect()) == {
        "week 2/a": "its delivery is refused for week 2/b",
        "week 2/b": "at is missing",
    }
    write_delivery(landing / "week 2" / "b", 3)
    archive.take_in(str(landing))
    assert ids(archive.read(JANUARY)) == [2, 3] and archive.refused().isEmpty()

    write_delivery(landing / "week 2" / "b", 3, without=("note",))
    archive.take_in(str(landing))
    assert archive.refused().collect() == [
        ("week 2/b", "it has changed since it was archived")
    ]
    assert set(archive.read().filter("id = 3").collect()) == {
        (date(2024, 1, 1), 3, TIMESTAMPS[0], ""),
        (date(1900, 1, 1), 3, TIMESTAMPS[1], " é\n"),
        (None, 3, None, None),
    }


def test_interrupted_ingest_resumes_and_compacts_without_duplicates(
    archive, landing, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    for week in range(30):
        write_delivery(landing / f"week {week}", week)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyArchive, "_compact", raise_interrupt)
        archive.take_in(str(landing))
    monkeypatch.setattr(deliveries, "FILES_PER_SCAN", 10)
    for _ in range(2):
        archive.take_in(str(landing))
    assert ids(archive.read(JANUARY)) == list(range(30))
    assert len(archive.read(JANUARY).inputFiles()) == 1
