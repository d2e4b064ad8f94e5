"""Incremental jobs that update stored tables batch by batch.

When rerun with the same ``output``, each job resumes after its last committed batch and ingests
the files that have arrived since.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.config import MonthSpan
from demandcast.functions.periods import FINANCIAL_YEAR_START
from demandcast.incremental import merge, profiles, restatement
from demandcast.incremental.batches import LoadBatch, get_pending_batches
from demandcast.incremental.deliveries import MonthlyArchive
from demandcast.incremental.refresh import StoredForecast
from demandcast.operators.feeds import filter_loaded_between
from demandcast.operators.history import usable_counts
from demandcast.plans.delivery import open_store
from demandcast.plans.hospital import HospitalDatasets
from demandcast.plans.providers import ProviderDatasets
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import materialise
from demandcast.sources.returns import (
    SERIES_KEYS,
    filter_returns_by_months,
    filter_valid_returns,
)
from demandcast.sources.schemas import SCHEMAS
from demandcast.sources.store import TableStore, Transaction
from demandcast.sources.warehouse import Warehouse


def merge_admission_batches(
    hospital: HospitalDatasets, store: TableStore, batches: Iterable[LoadBatch]
) -> DataFrame:
    """Merge each episode batch's admission counts into the stored table and return the table."""

    def merge_batch(
        txn: Transaction, episodes_df: DataFrame, period: date | None
    ) -> None:
        merge.merge_admission_counts(
            txn, hospital.admission_extract(episodes_df), period
        )

    for batch in batches:
        batch.apply(store, partial(merge_batch, period=batch.period))
    return store.read(merge.ADMISSIONS_TABLE)


def merge_late_admissions(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    backlog_until: date = date(2024, 7, 1),
) -> DataFrame:
    """Update monthly admission counts by merging in each month's newly loaded episodes."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    store = open_store(spark, output)
    batches = get_pending_batches(
        store, hospital.warehouse, "episodes", backlog_until, "month"
    )
    return merge_admission_batches(hospital, store, batches)


def upsert_episode_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backlog_until: date = date(2024, 1, 1),
) -> DataFrame:
    """Upsert each episode's latest version in quarterly batches from a feed that amends rows."""
    warehouse = Warehouse(spark, data_dir)
    store = open_store(spark, output)
    columns = ["episode_id", *merge.VERSION_COLUMNS]
    for batch in get_pending_batches(
        store, warehouse, "episodes", backlog_until, "quarter", columns
    ):
        batch.apply(store, merge.upsert_episodes)
    return merge.EPISODES.read(store.snapshot())


def reforecast_changed_series(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    backlog_until: date = date(2024, 10, 10),
) -> DataFrame:
    """Store a forecast from the backlog of returns, then refresh series affected by later batches.

    A run in a later month first recomputes the forecast for all series from the stored history.
    """
    warehouse = Warehouse(spark, data_dir)
    store = open_store(spark, output)
    stored_forecast = StoredForecast(SERIES_KEYS, settings.config)
    with store.transaction() as txn:
        stored_forecast.bring_up_to_date(txn)
    for batch in get_pending_batches(
        store, warehouse, "monthly_returns", backlog_until, "month"
    ):
        batch.apply(
            store,
            lambda txn, returns_df: stored_forecast.refresh(
                txn, filter_valid_returns(returns_df)
            ),
        )
    forecast_df = stored_forecast.read(store.snapshot())
    return forecast_df.withColumn("refreshed", col("revision") > 0).drop("revision")


def update_profiles_incrementally(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    n_runs: int = 4,
) -> DataFrame:
    """Update the stored seasonal profiles for each monthly run up to the run date."""
    counts_df = ProviderDatasets(spark, data_dir, settings).counts
    store = open_store(spark, output)
    first_config, *later_configs = (
        settings.config.months_earlier(months) for months in reversed(range(n_runs))
    )
    profiles.update_profile(store, counts_df, SERIES_KEYS, first_config)
    recent_df = filter_loaded_between(counts_df, first_config.run_date, None)
    recent_df = materialise(
        recent_df.drop("return_id", "month_text", "feed"), "returns"
    )
    for run_config in later_configs:
        profiles.update_profile(store, recent_df, SERIES_KEYS, run_config)
    return profiles.read_profile(store, SERIES_KEYS)


def restate_history_months(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    fin_year: int = 2023,
) -> DataFrame:
    """Rebuild one financial year of the stored history from deduplicated returns."""
    providers = ProviderDatasets(spark, data_dir, settings)
    store = open_store(spark, output)
    store_history = partial(restatement.store_history, keys=SERIES_KEYS)
    store.apply_once("backlog", store_history, providers.usable_counts())
    months = MonthSpan.starting(date(fin_year, FINANCIAL_YEAR_START, 1))
    counts_df = usable_counts(
        filter_returns_by_months(providers.returns, months),
        SERIES_KEYS,
        settings.config,
    )
    with store.transaction() as txn:
        deduplicated_df = restatement.deduplicate_returns(counts_df, SERIES_KEYS)
        restatement.restate_months(txn, deduplicated_df, SERIES_KEYS, months)
    return store.read(restatement.HISTORY_TABLE)


def compact_episode_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new, valid episode files into an archive organised by admission month.

    The archive keeps all columns and records rejected files in ``refused_files``.
    """
    archive = MonthlyArchive(
        open_store(spark, output), SCHEMAS["episodes"], dated_by="admit_ts"
    )
    archive.take_in(Warehouse(spark, data_dir).path("episodes"))
    return archive.read().select(
        "month_start",
        "episode_id",
        "admit_ts",
        "specialty",
        "stay_days",
        "note",
        "loaded_ts",
    )
