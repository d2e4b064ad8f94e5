from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demandcast import ForecastConfig, MonthSpan, TableStore, forecast_demand
from demandcast.incremental import merge, profiles, restatement, revisions
from demandcast.incremental.batches import get_pending_batches
from demandcast.incremental.refresh import StoredForecast
from demandcast.plans import maintenance, maintenance_sql, providers, streams
from demandcast.plans.hospital import HospitalDatasets
from demandcast.plans.settings import AUTUMN_2024
from demandcast.sources.warehouse import Warehouse
from tests.made_up import make_admission, returns, write_warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_counts_df,
    make_df,
    make_year_counts,
)

CONFIG = ForecastConfig(date(2024, 10, 15), MonthSpan.starting(date(2025, 4, 1)))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def count_rows_written(store) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store.root).rglob("*.parquet")
    )


def test_interrupted_merge_resumes_without_data_loss_or_duplicates(
    spark, odd_data, store
):
    hospital = HospitalDatasets(spark, odd_data, AUTUMN_2024)
    batches = get_pending_batches(
        store, hospital.warehouse, "episodes", date(2024, 7, 1), "month"
    )
    maintenance.merge_admission_batches(hospital, store, batches[:2])

    def merge_then_interrupt(txn, episodes_df):
        merge.merge_admission_counts(
            txn, hospital.admission_extract(episodes_df), batches[2].period
        )
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        batches[2].apply(store, merge_then_interrupt)
    resumed_df = maintenance.merge_late_admissions(spark, odd_data, output=store.root)
    assert_matches_sql(resumed_df, maintenance_sql.MERGED_ADMISSIONS, odd_data)


def test_episode_batches_are_idempotent_and_order_independent(spark, odd_data, store):
    batches = get_pending_batches(
        store, Warehouse(spark, odd_data), "episodes", date(2023, 1, 1), "year"
    )
    for batch in [*reversed(batches), *batches]:
        batch.apply(store, merge.upsert_episodes)
    latest_df = merge.EPISODES.read(store.snapshot())
    assert_matches_sql(latest_df, maintenance_sql.LATEST_EPISODES, odd_data)


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        (maintenance.merge_late_admissions, "admissions"),
        (maintenance.upsert_episode_versions, "n_deliveries"),
        (maintenance.reforecast_changed_series, "forecast"),
    ],
)
def test_rows_are_processed_exactly_once_regardless_of_load_timestamp(
    spark, tmp_path, odd_rows, job, measure
):
    lookups = {name: odd_rows[name] for name in ("specialties", "calendar_days")}
    data_dir = write_warehouse(tmp_path / "the feeds", lookups)
    output_dir = str(tmp_path / "store")
    first_ts = tied_ts = datetime(2024, 10, 12)
    earlier_ts = datetime(2024, 10, 11)
    backlog_ts = datetime(2019, 1, 1)
    for n_loaded, loaded_ts in enumerate(
        [first_ts, tied_ts, earlier_ts, backlog_ts], 1
    ):
        episode = make_admission(
            datetime(2024, 9, 1), episode_id=1, loaded_ts=loaded_ts
        )
        counts = returns({date(2024, 9, 1): 1}, loaded_ts=loaded_ts)
        write_warehouse(data_dir, {"episodes": [episode], "monthly_returns": counts})
        assert {
            row[measure] for row in job(spark, data_dir, output=output_dir).collect()
        } == {n_loaded}
    assert {
        row[measure]
        for row in job(spark, f"file://{data_dir}/", output=output_dir).collect()
    } == {4}


def test_rejects_source_file_modified_after_ingestion(spark, tmp_path, store):
    data_dir = write_warehouse(
        tmp_path / "data", {"episodes": [make_admission(datetime(2024, 9, 1))]}
    )
    maintenance.upsert_episode_versions(spark, data_dir, store.root)
    [file] = Path(data_dir, "episodes.parquet").iterdir()
    pq.write_table(pq.read_table(file).slice(0, 0), file)
    with pytest.raises(ValueError, match="has changed"):
        maintenance.upsert_episode_versions(spark, data_dir, store.root)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_episode_versions,
        maintenance.reforecast_changed_series,
        streams.stream_forecast_refresh,
        streams.stream_drop_resends,
    ],
)
def test_rows_written_are_proportional_to_changed_keys(spark, tmp_path, store, job):
    def run_batch(ids: range, day: date) -> int:
        feeds = {
            "episodes": [
                make_admission(datetime(2015 + i % 9, 1, 1), episode_id=i) for i in ids
            ],
            "monthly_returns": [returns({day: 5}, provider_id=i)[0] for i in ids],
            "main_current": [{"attendance_id": i, "arrival_date": day} for i in ids],
        }
        n_rows_before = count_rows_written(store)
        job(spark, write_warehouse(tmp_path / "data", feeds), output=store.root)
        return count_rows_written(store) - n_rows_before

    n_initial_rows = run_batch(range(2_000), date(2023, 9, 1))
    assert (
        0 < run_batch(range(0, 2_000, 100), date(2024, 9, 1)) <= 0.011 * n_initial_rows
    )


def test_revisions_are_compacted_at_folder_limit(spark, store, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_FOLDERS", 3)
    sums_table = revisions.VersionedTable(
        "sums", ["id"], lambda df: df.groupBy("id").sum("n").toDF("id", "n")
    )
    for ids in ([1, 2, None], [2], [None, 3], [2, 3]):
        with store.transaction() as txn:
            sums_table.revise(
                txn, make_df(spark, "id long, n long", [(i, 1) for i in ids])
            )
    assert dict(sums_table.read(store.snapshot()).collect()) == {
        1: 1,
        2: 3,
        3: 2,
        None: 2,
    }
    assert store.read("sums").count() == 4 and len(store.snapshot().used_folders()) == 1


@pytest.mark.parametrize(
    "job", [maintenance.reforecast_changed_series, streams.stream_forecast_refresh]
)
def test_refresh_for_next_run_month_matches_full_recompute(spark, odd_data, store, job):
    november_settings = replace(
        AUTUMN_2024, run_date=date(2024, 11, 15), exclude_2020=False
    )
    job(spark, odd_data, output=store.root)
    expected_df = providers.forecast_demand(spark, odd_data, november_settings)
    assert_same_rows(
        job(spark, odd_data, november_settings, store.root).drop("refreshed"),
        expected_df,
    )


def test_next_run_ingests_new_rows_from_open_period(spark, tmp_path, store):
    for day in (3, 20):
        episode = {"episode_id": 1, "loaded_ts": datetime(2024, 10, day)}
        data_dir = write_warehouse(tmp_path / "data", {"episodes": [episode]})
        result_df = maintenance.upsert_episode_versions(spark, data_dir, store.root)
    assert result_df.select("loaded_ts", "n_deliveries").collect() == [
        (datetime(2024, 10, 20), 2)
    ]


def test_refresh_updates_only_affected_series_unless_coverage_grows(spark, store):
    forecast = StoredForecast(["name"], CONFIG)
    summer_counts = {
        **make_year_counts(2023, 10, [8, 9]),
        **make_year_counts(2024, 14, [8, 9]),
    }
    batches = [
        {
            "a": summer_counts,
            "b": summer_counts,
            "late": make_year_counts(2023, 5, [8, 9]),
        },
        {"late": {date(2024, 9, 1): 9}, "a": {date(2024, 10, 1): 99}},
        {},
        {"b": {date(2024, 1, 1): 3}},
    ]
    revisions_by_batch = []
    cumulative_df = make_counts_df(spark, {})
    for batch_id, batch in enumerate(batches):
        store.apply_once(batch_id, forecast.refresh, make_counts_df(spark, batch))
        cumulative_df = cumulative_df.union(make_counts_df(spark, batch))
        stored_df = forecast.read(store.snapshot())
        expected_df = forecast_demand(cumulative_df, ["name"], CONFIG).monthly()
        assert_same_rows(stored_df.drop("revision"), expected_df)
        revisions_by_batch.append(
            {row.name: row.revision for row in stored_df.collect()}
        )
    assert revisions_by_batch[1] == revisions_by_batch[2] == {"a": 0, "b": 0, "late": 1}
    assert revisions_by_batch[3] == {"a": 3, "b": 3, "late": 3}

    with pytest.raises(ValueError, match="has keys"), store.transaction() as txn:
        StoredForecast(["other"], CONFIG).bring_up_to_date(txn)


def test_profile_defers_open_months_and_merges_late_rows_into_existing_months(
    spark, store
):
    rows = [
        ("a", date(2023, 9, 1), 10, datetime(2023, 10, 5)),
        ("a", date(2024, 9, 1), 5, datetime(2024, 9, 14)),
        ("a", date(2023, 9, 1), 2, datetime(2024, 9, 15)),
        ("a", date(2024, 9, 1), 13, datetime(2024, 10, 2)),
        ("a", date(2024, 9, 1), 99, datetime(2024, 10, 15)),
    ]
    schema = "name string, month_start date, actual bigint, loaded_ts timestamp_ntz"
    counts_df = make_df(spark, schema, rows)
    september_config = CONFIG.months_earlier(1)
    profiles.update_profile(store, counts_df, ["name"], september_config)
    assert profiles.read_profile(store, ["name"]).collect() == [("a", 9, 1, 10, 10.0)]
    for config in (september_config, CONFIG, CONFIG, september_config):
        profiles.update_profile(
            TableStore(spark, store.root), counts_df, ["name"], config
        )
    assert profiles.read_profile(store, ["name"]).collect() == [("a", 9, 2, 30, 15.0)]


def test_restatement_is_idempotent_and_updates_only_target_months(spark, store):
    months = [date(2023, 3, 1), date(2023, 4, 1), date(2023, 5, 1)]
    rows = [(return_id, "a", month, 5) for month in months for return_id in (1, 1, 2)]
    returns_df = make_df(
        spark, "return_id bigint, name string, month_start date, actual bigint", rows
    )
    with store.transaction() as txn:
        restatement.store_history(txn, returns_df, ["name"])
    original_folders = store.snapshot().folders(restatement.HISTORY_TABLE)["2022"]

    for _ in range(2):
        with store.transaction() as txn:
            deduplicated_df = restatement.deduplicate_returns(returns_df, ["name"])
            restatement.restate_months(
                txn, deduplicated_df, ["name"], MonthSpan(months[1], months[1])
            )
        assert sorted(store.read(restatement.HISTORY_TABLE).collect()) == [
            ("a", months[0], 15, False, 0),
            ("a", months[1], 10, True, 5),
            ("a", months[2], 15, False, 0),
        ]
    assert (
        store.snapshot().folders(restatement.HISTORY_TABLE)["2022"] == original_folders
    )
