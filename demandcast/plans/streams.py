"""Structured Streaming jobs over the source feeds.

Each job processes the available files and returns its result table. Rerunning with the same
``output`` processes only new files. If ``every`` is set to a trigger interval, such as
``"5 minutes"``, the job runs continuously.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandcast.incremental import merge
from demandcast.incremental.refresh import StoredForecast
from demandcast.operators.extracts import LIVE_FEEDS, attendance_events
from demandcast.operators.feeds import join_calendar
from demandcast.plans.delivery import open_store
from demandcast.plans.hospital import HospitalDatasets
from demandcast.plans.providers import QUARANTINE_TABLE
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import run_concurrently
from demandcast.sources import lines
from demandcast.sources.returns import (
    SERIES_KEYS,
    filter_invalid_returns,
    filter_valid_returns,
)
from demandcast.sources.store import Snapshot, BatchHandler, TableStore, Transaction
from demandcast.sources.warehouse import Warehouse
from demandcast.streaming import (
    counts,
    month_close,
    overlap,
    reporting_runs,
    resends,
    surges,
)
from demandcast.streaming.runner import start_stream

ATTENDANCE_COUNTS_TABLE = "attendance_counts"
ROLLING_DEMAND_TABLE = "rolling_demand"


def _run_stream(
    stream: DataFrame, store: TableStore, handler: BatchHandler, every: str | None
) -> Snapshot:
    start_stream(stream, store, handler, every).awaitTermination()
    return store.snapshot()


def stream_attendance_counts(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert monthly attendance counts per site and department type from the three live feeds."""
    warehouse = Warehouse(spark, data_dir)
    feeds = {name: warehouse.stream(name) for name in LIVE_FEEDS}
    events = attendance_events(
        feeds, warehouse.calendar, settings.attendance_rules, ["loaded_ts"]
    )
    handler = partial(
        merge.upsert, table=ATTENDANCE_COUNTS_TABLE, keys=counts.MONTHLY_KEYS
    )
    snapshot = _run_stream(
        counts.count_monthly_attendances(events),
        open_store(spark, output),
        handler,
        every,
    )
    return snapshot.read(ATTENDANCE_COUNTS_TABLE)


def stream_admissions_extract(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the admissions extract, updating past months as late-coded episodes arrive."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    extract = hospital.admission_extract(hospital.warehouse.stream("episodes"))
    handler = partial(
        merge.upsert, table=merge.ADMISSIONS_TABLE, keys=merge.ADMISSION_GRAIN
    )
    return _run_stream(extract, open_store(spark, output), handler, every).read(
        merge.ADMISSIONS_TABLE
    )


def stream_rolling_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count main-site attendances and ambulance arrivals in four-week windows sliding weekly."""
    warehouse = Warehouse(spark, data_dir)
    rolling_counts = counts.count_rolling_attendances(
        warehouse.stream("main_current"), warehouse.calendar
    )
    handler = partial(
        merge.upsert, table=ROLLING_DEMAND_TABLE, keys=counts.ROLLING_KEYS
    )
    return _run_stream(rolling_counts, open_store(spark, output), handler, every).read(
        ROLLING_DEMAND_TABLE
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate main-site attendances, which the feed may deliver more than once."""
    feed = (
        Warehouse(spark, data_dir)
        .stream("main_current")
        .select(*resends.DELIVERY_COLUMNS)
    )
    snapshot = _run_stream(feed, open_store(spark, output), resends.drop_resends, every)
    return snapshot.read(resends.DELIVERIES_TABLE)


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Finalize each month's main-site attendances at its deadline; track late rows separately."""
    warehouse = Warehouse(spark, data_dir)
    with_month = join_calendar(
        warehouse.stream("main_current"), warehouse.calendar, "arrival_date"
    )
    snapshot = _run_stream(
        with_month, open_store(spark, output), month_close.close_months, every
    )
    return month_close.get_month_status(snapshot)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh each series' forecast as returns arrive, quarantining invalid rows."""
    stored_forecast = StoredForecast(SERIES_KEYS, settings.config)
    store = open_store(spark, output)
    with store.transaction() as txn:
        stored_forecast.bring_up_to_date(txn)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = filter_valid_returns(batch_df)
        invalid_df = filter_invalid_returns(batch_df)
        run_concurrently(
            spark,
            lambda: stored_forecast.refresh(txn, valid_df),
            lambda: txn.append(QUARANTINE_TABLE, invalid_df),
        )

    feed = Warehouse(spark, data_dir).stream("monthly_returns")
    return stored_forecast.read(_run_stream(feed, store, process_batch, every)).drop(
        "revision"
    )


def initialize_surge_thresholds(
    warehouse: Warehouse, store: TableStore, settings: PlanSettings = AUTUMN_2024
) -> None:
    """Initialize the store's alert thresholds from existing attendances, unless already set."""
    handler = partial(
        surges.set_thresholds, excluded_years=settings.config.excluded_years
    )
    store.apply_once(
        "thresholds",
        handler,
        surges.select_practice_months(warehouse.table("main_current")),
    )


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when a practice's monthly attendances are up more than 25% year over year.

    Thresholds are computed once, on the first run, from the attendances stored at that time.
    """
    warehouse = Warehouse(spark, data_dir)
    store = open_store(spark, output)
    initialize_surge_thresholds(warehouse, store, settings)
    feed = surges.select_practice_months(warehouse.stream("main_current"))
    return _run_stream(feed, store, surges.raise_alerts, every).read(
        surges.ALERTS_TABLE
    )


def stream_reporting_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Sessionize each service's returns by load time and flag the sessions that have ended."""
    feed = Warehouse(spark, data_dir).stream("monthly_returns")
    load_events = feed.select("provider_id", "specialty", "loaded_ts")
    handler = partial(reporting_runs.extend_runs, n_buckets=buckets)
    return reporting_runs.get_session_status(
        _run_stream(load_events, open_store(spark, output), handler, every)
    )


def stream_overlap_match(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match current and legacy main-site records of the same visit as they arrive."""
    warehouse = Warehouse(spark, data_dir)
    records = overlap.union_visit_records(
        warehouse.stream("main_current"),
        warehouse.stream("main_legacy"),
        settings.attendance_rules,
    )
    snapshot = _run_stream(
        records, open_store(spark, output), overlap.match_visits, every
    )
    return snapshot.read(overlap.MATCHES_TABLE)


def stream_landing_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route export lines to a typed table or a reject table, and count both per file."""
    feed = Warehouse(spark, data_dir).stream("attendance_lines")
    return lines.summarize_ingestion(
        _run_stream(feed, open_store(spark, output), lines.land_lines, every)
    )
