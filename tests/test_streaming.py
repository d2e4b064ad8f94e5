"""Streams end up where the batch SQL does, whatever the batches, their order and the restarts."""

import os
import shutil
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from demandcast.incremental.merge import upsert
from demandcast.plans import hospital_sql, providers_sql, streams, streams_sql
from demandcast.session import materialise
from demandcast.sources.store import TableStore
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import month_close, overlap, resends
from demandcast.streaming.runner import start_stream
from tests.made_up import write_rows, write_warehouse
from tests.support import assert_same_table, run_sql, running_ahead

# Each job with the SQL for its final table, and the feeds that it follows.
STREAMS = {
    streams.stream_attendance_counts: (
        streams_sql.LIVE_ATTENDANCE_COUNTS,
        ["main_current", "urgent_centre", "minor_units"],
    ),
    streams.stream_admissions_extract: (hospital_sql.ADMISSION_COUNTS, ["episodes"]),
    streams.stream_rolling_demand: (streams_sql.ROLLING_DEMAND, ["main_current"]),
    streams.stream_drop_resends: (
        streams_sql.DEDUPLICATED_ATTENDANCES,
        ["main_current"],
    ),
    streams.stream_month_close: (streams_sql.MONTH_STATUS, ["main_current"]),
    streams.stream_forecast_refresh: (
        providers_sql.OWN_GROWTH_FORECAST,
        ["monthly_returns"],
    ),
    streams.stream_surge_alerts: (streams_sql.SURGE_ALERTS, ["main_current"]),
    streams.stream_reporting_runs: (
        streams_sql.REPORTING_SESSIONS,
        ["monthly_returns"],
    ),
    streams.stream_overlap_match: (
        streams_sql.MATCHED_VISITS,
        ["main_current", "main_legacy"],
    ),
    streams.stream_landing_lines: (streams_sql.LINES_PER_FILE, ["attendance_lines"]),
}
N_BATCHES = 3


@pytest.fixture(scope="module")
def results(request, spark, odd_rows, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(job):
        lookups = {name: odd_rows[name] for name in ("specialties", "calendar_days")}
        data = write_warehouse(root / job.__name__, lookups)
        output = f"{data}/output"
        if job is streams.stream_surge_alerts:
            streams.initialize_surge_thresholds(
                Warehouse(spark, odd_data), TableStore(spark, output)
            )
        for batch in range(N_BATCHES):
            for feed in STREAMS[job][1]:
                write_rows(data, feed, odd_rows[feed][batch::N_BATCHES])
            job(spark, data, output=output)
        return job(spark, data, output=output).toArrow()

    with running_ahead(request, test_shuffled_batches_with_restarts, run) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_with_restarts(results, odd_data, job):
    assert_same_table(results[job,].result(), run_sql(STREAMS[job][0], odd_data))


class FailingStore(TableStore):
    """Stops the job in batch 1, either just before or just after that batch is committed."""

    after_commit = False

    def apply_once(self, batch, step, rows):
        if batch != 1 or self.after_commit:
            applied = super().apply_once(batch, step, rows)
        if batch == 1:
            raise RuntimeError("stopped")
        return applied


@pytest.mark.parametrize("after_commit", [False, True])
def test_a_batch_that_spark_replays_counts_once(spark, tmp_path, after_commit):
    for number in range(3):
        write_rows(tmp_path, "main_current", [{"attendance_id": number}] * 2)
    counts = (
        Warehouse(spark, str(tmp_path))
        .stream("main_current", 1)
        .groupBy("dept_type")
        .count()
    )
    step = partial(upsert, table="counts", keys=["dept_type"])

    stopping = FailingStore(spark, str(tmp_path / "store"))
    stopping.after_commit = after_commit
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_stream(counts, stopping, step).awaitTermination()
    store = TableStore(spark, stopping.root)
    start_stream(counts, store, step).awaitTermination()
    assert store.read("counts").collect() == [(None, 6)]


@pytest.mark.parametrize("checkpoint", ["lost", "older"])
def test_tables_restored_without_their_checkpoint_are_refused(
    spark, tmp_path, checkpoint
):
    live = tmp_path / "live"
    restored = tmp_path / "restored"
    for number in range(1 if checkpoint == "lost" else 3):
        write_rows(tmp_path, "main_current", [{"attendance_id": number}])
        streams.stream_drop_resends(spark, str(tmp_path), str(live))
        if checkpoint == "older" and number == 0:
            shutil.copytree(live / "checkpoint", restored / "checkpoint")
    shutil.copytree(
        live, restored, ignore=shutil.ignore_patterns("checkpoint"), dirs_exist_ok=True
    )
    with pytest.raises(StreamingQueryException, match="does not belong"):
        streams.stream_drop_resends(spark, str(tmp_path), str(restored))


def test_resends_are_looked_up_on_their_own_days_in_few_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("demandcast.sources.store.MAX_FOLDERS", 2)
    days = [date(2024, 4, 30), date(2024, 5, 1), date(2024, 5, 2)]
    for number in range(3):
        visits = [{"attendance_id": number, "arrival_date": day} for day in days]
        write_rows(tmp_path, "main_current", visits)
        delivered = streams.stream_drop_resends(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
    tables = TableStore(spark, f"{tmp_path}/store").snapshot()
    batch = delivered.filter(col("arrival_date") == days[1])
    looked_up = resends.read_rows_for_batch_dates(
        tables, resends.DELIVERIES_TABLE, batch
    )
    assert (delivered.count(), looked_up.count(), len(looked_up.inputFiles())) == (
        9,
        3,
        1,
    )


def test_a_running_stream_takes_in_a_file_however_old_it_is(spark, tmp_path):
    write_rows(tmp_path, "main_current", [{"attendance_id": 1}])
    write_rows(
        tmp_path / "backup",
        "main_current",
        [{"attendance_id": 1}, {"attendance_id": 2}],
    )
    [restored] = (tmp_path / "backup" / "main_current.parquet").iterdir()
    os.utime(restored, (0, 0))

    store = TableStore(spark, str(tmp_path / "store"))
    feed = Warehouse(spark, str(tmp_path)).stream("main_current")
    query = start_stream(feed, store, resends.drop_resends, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "main_current.parquet" / restored.name).hardlink_to(restored)
        # The first wait can end on a listing that began before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row[0] for row in store.read(resends.DELIVERIES_TABLE).collect()) == [
        1,
        2,
    ]


def test_a_month_closes_at_its_deadline_and_later_rows_are_set_aside(
    spark, tmp_path, odd_rows
):
    data = write_warehouse(tmp_path, {"calendar_days": odd_rows["calendar_days"]})
    store = TableStore(spark, f"{data}/output")
    may = date(2024, 5, 1)
    deadline = datetime(2024, 6, 15)

    def deliver(number, arrival, loaded):
        row = {"attendance_id": number, "arrival_date": arrival, "loaded_ts": loaded}
        write_rows(data, "main_current", [row])
        return streams.stream_month_close(spark, data, store.root).collect()

    assert deliver(1, may, deadline - timedelta(microseconds=1)) == [
        (may, None, 1, 0, False)
    ]
    assert store.read(month_close.CLOSED_TABLE).isEmpty()
    assert deliver(2, None, deadline) == [(may, None, 1, 0, True)]
    assert deliver(3, may, deadline) == [(may, None, 1, 1, True)]
    assert store.read(month_close.CLOSED_TABLE).collect() == [(may, None, 1)]
    assert [
        row.attendance_id for row in store.read(month_close.LATE_TABLE).collect()
    ] == [3]


def test_a_late_return_bridges_two_runs(spark, tmp_path):
    start = datetime(2024, 1, 1, 18)

    def deliver(*days):
        service = {"provider_id": 1, "specialty": "Chest"}
        rows = [{**service, "loaded_ts": start + timedelta(day)} for day in days]
        write_rows(tmp_path, "monthly_returns", rows)
        runs = streams.stream_reporting_runs(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [(row.n_rows, row.ended) for row in sorted(runs.collect())]

    assert deliver(0, 90) == [(1, True), (1, False)]
    assert deliver(45, 135.001) == [(3, True), (1, False)]


def test_visits_match_through_any_resend_within_thirty_days(spark, tmp_path):
    start = datetime(2021, 5, 5, 12)
    visit = {
        "patient_id": 1,
        "arrival_ts": start,
        "arrival_date": start.date(),
        "site_code": "MH",
    }
    loads = {
        "main_current": [(1, 0), (1, 100)],
        "main_legacy": [(7, 30), (8, 30.001), (9, 70)],
    }
    tables = {
        feed: [
            {**visit, "attendance_id": n, "loaded_ts": start + timedelta(d)}
            for n, d in rows
        ]
        for feed, rows in loads.items()
    }
    matches = streams.stream_overlap_match(
        spark, write_warehouse(tmp_path, tables)
    ).collect()
    assert sorted((row.current_id, row.legacy_id) for row in matches) == [
        (1, 7),
        (1, 9),
    ]


def make_single_patient_records(spark, n_each: int, days_apart: int):
    records = spark.range(2 * n_each).selectExpr(
        "id % 2 = 0 AS is_current",
        "id AS attendance_id",
        "1L AS patient_id",
        "DATE '2021-05-05' AS arrival_date",
        f"TIMESTAMP_NTZ '2021-05-05' + make_dt_interval(id % 2 * {days_apart}, 0, 0, id) loaded_ts",
    )
    return materialise(overlap.deduplicate_records(records), "records")


@pytest.mark.parametrize("days_apart", [40, 400])
def test_a_crowd_of_records_loaded_far_apart_is_not_compared(spark, days_apart):
    # Comparing these ten billion pairs would take about twenty minutes.
    records = make_single_patient_records(spark, 100_000, days_apart)
    assert overlap.match_records(records, records).count() == 0


def test_a_crowd_of_matching_records_is_paired_in_several_tasks(spark):
    records = make_single_patient_records(spark, 1_500, days_apart=29)
    pairs = overlap.match_records(records, records)
    per_task = [n for _, n in pairs.groupBy(spark_partition_id()).count().collect()]
    assert sum(per_task) == pairs.distinct().count() == 1_500**2
    assert max(per_task) < sum(per_task) / 3
