from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from demandcast.plans import hospital, hospital_sql, providers, providers_sql
from demandcast.plans.delivery import FORECAST_TABLE, UPLIFT_TABLE
from demandcast.plans.model_sql import forecast_sql
from demandcast.plans.settings import AUTUMN_2024
from demandcast.sources.publication import (
    RunArchive,
    partition_by_series,
    read_export,
    read_series_report,
    write_export,
)
from demandcast.sources.store import TableStore
from tests.support import assert_matches_sql, make_df, run_sql

AUGUST = date(2024, 8, 15)
SEPTEMBER = date(2024, 9, 15)


def test_plan_publishes_three_reports_regardless_of_time_zone(
    spark, odd_data, tmp_path
):
    # In this time zone, a daylight saving transition has skipped midnight on the first of a month.
    asuncion_spark = spark.newSession()
    asuncion_spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    published_df = hospital.publish_demand_plan(
        asuncion_spark, odd_data, output=str(tmp_path)
    )

    run_store = RunArchive(spark, str(tmp_path)).store(AUTUMN_2024.run_date)
    assert_matches_sql(published_df, hospital_sql.PUBLISHED_PLAN, odd_data)
    assert_matches_sql(
        run_store.read(hospital.UPLIFT_REPORT), hospital_sql.PLAN_UPLIFTS, odd_data
    )
    assert_matches_sql(
        run_store.read(hospital.MATRIX_REPORT), hospital_sql.PLAN_MATRIX, odd_data
    )

    wide_report = pq.read_table(
        run_store.snapshot().folders(hospital.WIDE_REPORT)["all"][0]
    )
    assert wide_report.column_names[3:] == [
        month.isoformat() for month in AUTUMN_2024.horizon.months
    ]
    sort_keys = [
        (row["section"], row["key_1"], row["key_2"]) for row in wide_report.to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_plan_with_2020_exclusion_and_stay_lag_disabled(spark, odd_data):
    settings = replace(AUTUMN_2024, exclude_2020=False, lag_longer_stays=False)
    admissions_df = hospital.publish_demand_plan(spark, odd_data, settings).filter(
        "section = 4"
    )
    history_sql = f"""
        SELECT specialty AS key_1, stay_class AS key_2, month_start, admissions AS actual
        FROM ({hospital_sql.ADMISSION_COUNTS})
        WHERE month_start < DATE '2024-10-01' AND specialty IS NOT NULL
    """
    pooled_sql = forecast_sql(history_sql, "key_1, key_2", pool="key_2")
    expected_sql = f"SELECT * EXCLUDE (method) FROM ({pooled_sql})"
    assert_matches_sql(
        admissions_df.drop("section", "run_date"), expected_sql, odd_data
    )


def test_forecast_is_published_with_uplifts(spark, odd_data, tmp_path):
    providers.forecast_pooled(spark, odd_data, output=str(tmp_path))
    run_store = RunArchive(spark, str(tmp_path)).store(AUTUMN_2024.run_date)
    assert_matches_sql(
        run_store.read(FORECAST_TABLE), providers_sql.POOLED_FORECAST, odd_data
    )
    assert_matches_sql(
        run_store.read(UPLIFT_TABLE), providers_sql.POOL_UPLIFTS, odd_data
    )


def test_settings_reject_late_run_date():
    with pytest.raises(ValueError, match="before the run month"):
        replace(AUTUMN_2024, run_date=date(2025, 5, 10))


def test_rerun_overwrites_only_its_date_and_aborted_runs_are_not_visible(
    spark, tmp_path
):
    archive = RunArchive(spark, str(tmp_path))
    archive.write_run(AUGUST, {"forecast": spark.range(1)})
    archive.write_run(SEPTEMBER, {"forecast": spark.range(3)})
    archive.write_run(SEPTEMBER, {"forecast": spark.range(7, 8)})
    for run_date in (SEPTEMBER, date(2024, 10, 15)):
        with pytest.raises(KeyboardInterrupt), archive.store(
            run_date
        ).transaction() as txn:
            txn.overwrite("forecast", spark.range(9))
            raise KeyboardInterrupt
    assert sorted(archive.read("forecast").collect()) == [(0, AUGUST), (7, SEPTEMBER)]


def test_each_series_has_one_sorted_report_file_until_removed(spark, tmp_path):
    series = [
        ("01", "a/b"),
        ("1", "a/b"),
        ("", None),
        ("", ""),
        ("x y", "z"),
        ("x", "y z"),
    ]
    report_lines = [(2024, "actual"), (2025, "actual"), (2025, "forecast")]
    keys = ["key_1", "key_2"]
    store = TableStore(spark, str(tmp_path))

    def publish(active_series):
        rows = [
            (*key, *line) for line in reversed(report_lines) for key in active_series
        ]
        matrix_df = make_df(
            spark, "key_1 string, key_2 string, cal_year int, kind string", rows
        )
        with store.transaction() as txn:
            txn.overwrite("reports", partition_by_series(matrix_df, keys))

    publish(series)
    for key in series:
        report_df = read_series_report(store, "reports", dict(zip(keys, key)))
        assert len(report_df.inputFiles()) == 1
        assert report_df.collect() == [(*key, *line) for line in report_lines]

    publish(series[1:])
    assert read_series_report(store, "reports", dict(zip(keys, series[0]))).isEmpty()
    assert len(store.snapshot().folders("reports")) == len(series) - 1


def test_export_is_bucketed_by_recipient_and_sorted(spark, tmp_path):
    rows = [(provider, row_no) for row_no in (3, 1, 2) for provider in range(20)]
    report_df = make_df(spark, "provider_id bigint, row_no bigint", rows)
    store = TableStore(spark, str(tmp_path))
    write_export(store, "export", report_df, "provider_id", n_buckets=7)
    write_export(store, "export", report_df, "provider_id", n_buckets=4)

    recipient_df = read_export(store, "export", 11)
    assert recipient_df.collect() == [(11, 1), (11, 2), (11, 3)]
    assert len(recipient_df.inputFiles()) < len(store.read("export").inputFiles())
    assert store.read("export").count() == len(rows)


def test_every_invalid_return_is_quarantined_with_a_reason(
    spark, odd_data, odd_rows, tmp_path
):
    providers.tidy_history(spark, odd_data, output=str(tmp_path))
    quarantined = (
        TableStore(spark, str(tmp_path)).read(providers.QUARANTINE_TABLE).collect()
    )
    n_valid = len(run_sql(providers_sql.VALID_RETURNS, odd_data))
    assert len(quarantined) + n_valid == len(odd_rows["monthly_returns"])
    expected_reasons = {
        "no_provider_id",
        "no_specialty",
        "no_stay_class",
        "bad_month",
        "bad_count",
    }
    assert {row.reason for row in quarantined} == expected_reasons
