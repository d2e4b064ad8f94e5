"""Hospital demand plan jobs, which build four forecasts and three reports from six event feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandcast.analysis.comparisons import compute_run_revisions
from demandcast.functions.values import evaluate_once, with_exchange_reuse
from demandcast.operators import extracts, plan_run, reports
from demandcast.operators.extracts import MAIN_SITE_FEEDS, SATELLITE_FEEDS
from demandcast.operators.plan_run import Dataset, PlanRun
from demandcast.plans.delivery import (
    FORECAST_TABLE,
    UPLIFT_TABLE,
    publish_and_return_forecast,
    open_archive,
    open_store,
)
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import run_concurrently
from demandcast.sources.publication import partition_by_series
from demandcast.sources.schemas import EVENT_FEEDS
from demandcast.sources.warehouse import Warehouse

SITE_KEYS = ("dept_type", "site")
ADMISSION_KEYS = ("specialty", "stay_class")
AMBULANCE = "Ambulance"

WIDE_REPORT = "wide_forecast_report"
UPLIFT_REPORT = "uplift_report"
MATRIX_REPORT = "year_month_matrix"

# Maps each monthly run date in 2024 to the latest month treated as complete for longer stays.
LATEST_MATURE_MONTH_BY_RUN = {
    date(2024, 8, 15): date(2024, 5, 1),
    date(2024, 9, 15): date(2024, 7, 1),
    date(2024, 10, 15): date(2024, 9, 1),
}


def _counts(extract_df: DataFrame, measure_col: str) -> DataFrame:
    """Rename an extract's measure column to ``actual``, dropping months with no events."""
    return extract_df.filter(col(measure_col) > 0).withColumnRenamed(
        measure_col, "actual"
    )


class HospitalDatasets:
    """Builds the hospital's datasets by applying a plan's rules to the warehouse feeds.

    Each of the four datasets is built from ``extract_df`` if given, otherwise from its feeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: PlanSettings,
        as_of: date | None = None,
    ) -> None:
        self.warehouse = Warehouse(spark, data_dir, as_of)
        self.settings = settings

    def attendance_events(self, *passthrough_cols: str) -> DataFrame:
        """Return qualifying attendances for all sites, with ``passthrough_cols`` from the feeds."""
        feeds = self._feeds(MAIN_SITE_FEEDS + SATELLITE_FEEDS)
        rules = self.settings.attendance_rules
        return extracts.attendance_events(
            feeds, self.warehouse.calendar, rules, passthrough_cols
        )

    def attendance_extract(self, names: Sequence[str]) -> DataFrame:
        feeds = self._feeds(names)
        rules = self.settings.attendance_rules
        return extracts.extract_attendances(feeds, self.warehouse.calendar, rules)

    def ambulance_extract(self) -> DataFrame:
        feeds = self._feeds(MAIN_SITE_FEEDS)
        rules = self.settings.attendance_rules
        return extracts.extract_flagged_arrivals(feeds, self.warehouse.calendar, rules)

    def admission_events(self, episodes: DataFrame | None = None) -> DataFrame:
        """Return qualifying admissions from ``episodes``, which defaults to the full table."""
        return extracts.admission_events(*self._admission_inputs(episodes))

    def admission_extract(self, episodes: DataFrame | None = None) -> DataFrame:
        return extracts.extract_admissions(*self._admission_inputs(episodes))

    def main_site_demand(self) -> DataFrame:
        """Return attendances and ambulance arrivals in one extract, for jobs that need both."""
        feeds = self._feeds(MAIN_SITE_FEEDS)
        rules = self.settings.attendance_rules
        return with_exchange_reuse(
            extracts.extract_main_site_demand(feeds, self.warehouse.calendar, rules)
        )

    def main_site(self, extract_df: DataFrame | None = None) -> Dataset:
        counts_df = _counts(
            extract_df or self.attendance_extract(MAIN_SITE_FEEDS), "attendances"
        )
        return Dataset(counts_df, SITE_KEYS, closures=self.settings.main_site_closures)

    def satellite_sites(self, extract_df: DataFrame | None = None) -> Dataset:
        counts_df = _counts(
            extract_df or self.attendance_extract(SATELLITE_FEEDS), "attendances"
        )
        return Dataset(counts_df, SITE_KEYS, closures=self.settings.satellite_closures)

    def ambulance_arrivals(self, extract_df: DataFrame | None = None) -> Dataset:
        counts_df = _counts(extract_df or self.ambulance_extract(), "arrivals")
        # Spark would constant-fold a plain literal key, then warn about an unpartitioned window.
        return Dataset(
            counts_df.withColumn("label", evaluate_once(lit(AMBULANCE))), ["label"]
        )

    def admissions(self, extract_df: DataFrame | None = None) -> Dataset:
        """Build the admissions dataset, pooling growth by stay class as specialties are too noisy."""
        counts_df = _counts(extract_df or self.admission_extract(), "admissions")
        return Dataset(
            counts_df, ADMISSION_KEYS, pool_keys=["stay_class"], lags=self.settings.lags
        )

    def datasets(self) -> list[Dataset]:
        """Return the datasets in section order. Validates all feeds first, then scans each once."""
        self.warehouse.tables([*EVENT_FEEDS, "specialties", "calendar_days"])
        main_site_df, satellite_df, admissions_df = run_concurrently(
            self.warehouse.spark,
            self.main_site_demand,
            partial(self.attendance_extract, SATELLITE_FEEDS),
            self.admission_extract,
        )
        return [
            self.main_site(main_site_df),
            self.satellite_sites(satellite_df),
            self.ambulance_arrivals(main_site_df),
            self.admissions(admissions_df),
        ]

    def plan(self) -> PlanRun:
        return plan_run.run_plan(self.datasets(), self.settings.config)

    def _feeds(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load the named tables, validated in one job with the calendar that every extract needs."""
        tables = self.warehouse.tables([*names, "calendar_days"])
        return {name: tables[name] for name in names}

    def _admission_inputs(self, episodes: DataFrame | None) -> tuple:
        warehouse = self.warehouse
        if episodes is None:
            episodes = self._feeds(["episodes", "specialties"])["episodes"]
        return (
            episodes,
            warehouse.specialties,
            warehouse.calendar,
            self.settings.admission_rules,
        )


def publish_demand_plan(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast all four demand types and publish the three reports under the run date.

    Returns the published wide report, unpivoted to one row per series and month.
    """
    plan = HospitalDatasets(spark, data_dir, settings).plan()
    keys = plan.report_keys
    archive = open_archive(spark, output)

    def build_matrix_report() -> DataFrame:
        return partition_by_series(reports.order_report(plan.matrix(), keys), keys)

    tables = {
        MATRIX_REPORT: build_matrix_report,
        WIDE_REPORT: plan.wide,
        UPLIFT_REPORT: plan.uplifts,
    }
    archive.write_run(settings.run_date, tables)
    wide_df = archive.read(WIDE_REPORT, settings.run_date)
    long_df = reports.long_forecast(wide_df, [*keys, "run_date"])
    return long_df.select(*keys, "month_start", "run_date", "forecast")


def publish_plan_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Publish forecasts and uplifts from a snapshot of the feeds as of the start of the run date.

    Rows loaded later are ignored, so a past run can be reproduced at any time.
    """
    plan = (
        HospitalDatasets(spark, data_dir, settings, as_of=settings.run_date)
        .plan()
        .materialised()
    )
    archive = open_archive(spark, output)
    tables = {
        FORECAST_TABLE: plan.monthly("anchor_month"),
        UPLIFT_TABLE: plan.uplifts(),
    }
    archive.write_run(settings.run_date, tables)
    return archive.read(FORECAST_TABLE, settings.run_date)


def replan_as_data_matures(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    runs: Mapping[date, date] = LATEST_MATURE_MONTH_BY_RUN,
) -> DataFrame:
    """Publish the plan as of several run dates and compute revisions between consecutive runs."""
    archive = open_archive(spark, output)
    run_configs = [
        replace(settings, run_date=run_date, trusted_month=runs[run_date])
        for run_date in sorted(runs)
    ]
    publish_tasks = (
        partial(publish_plan_as_of, spark, data_dir, config, archive.root)
        for config in run_configs
    )
    grain = ["section", "key_1", "key_2", "month_start"]
    revisions_df = compute_run_revisions(run_concurrently(spark, *publish_tasks), grain)
    return revisions_df.select(
        "run_date", *grain, "anchor_month", "method", "forecast", "revision"
    )


def extract_main_site(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count monthly attendances at the main site per feed and department type."""
    return HospitalDatasets(spark, data_dir, settings).attendance_extract(
        MAIN_SITE_FEEDS
    )


def extract_satellite_sites(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count monthly attendances at the three satellite sites per feed and department type."""
    return HospitalDatasets(spark, data_dir, settings).attendance_extract(
        SATELLITE_FEEDS
    )


def extract_ambulance_arrivals(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count monthly ambulance arrivals at the main site per feed."""
    return HospitalDatasets(spark, data_dir, settings).ambulance_extract()


def extract_admissions(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count monthly non-elective acute inpatient admissions per specialty and stay class."""
    return HospitalDatasets(spark, data_dir, settings).admission_extract()


def clean_histories(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the plan's four training histories, with unreliable months filtered out."""
    return plan_run.clean_histories(
        HospitalDatasets(spark, data_dir, settings).datasets(), settings.config
    )


def forecast_main_site(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast main-site attendances per department type."""
    dataset = HospitalDatasets(spark, data_dir, settings).main_site()
    return publish_and_return_forecast(
        dataset.forecast(settings.config), settings.run_date, output
    )


def forecast_satellite_sites(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast attendances at the satellite sites per site and department type."""
    dataset = HospitalDatasets(spark, data_dir, settings).satellite_sites()
    return publish_and_return_forecast(
        dataset.forecast(settings.config), settings.run_date, output
    )


def forecast_ambulance_arrivals(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast ambulance arrivals."""
    dataset = HospitalDatasets(spark, data_dir, settings).ambulance_arrivals()
    return publish_and_return_forecast(
        dataset.forecast(settings.config), settings.run_date, output
    )


def forecast_admissions(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast admissions per specialty and stay class, with growth pooled by stay class."""
    dataset = HospitalDatasets(spark, data_dir, settings).admissions()
    return publish_and_return_forecast(
        dataset.forecast(settings.config), settings.run_date, output
    )


def forecast_by_practice(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Forecast attendances per family practice and site."""
    events_df = HospitalDatasets(spark, data_dir, settings).attendance_events(
        "practice_id"
    )
    dataset = Dataset(events_df.withColumn("actual", lit(1)), ["practice_id", "site"])
    return dataset.forecast(settings.config).monthly()


def plan_diagnostics(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Report which series in the hospital plan fall back to seasonal means, and why."""
    return HospitalDatasets(spark, data_dir, settings).plan().diagnostics()


def uplift_report(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Write the growth and yearly uplifts of all four forecasts to one table and return it."""
    store = open_store(spark, output)
    with store.transaction() as txn:
        txn.overwrite(
            UPLIFT_REPORT, HospitalDatasets(spark, data_dir, settings).plan().uplifts()
        )
    return store.read(UPLIFT_REPORT)


def year_month_matrix(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Pivot actuals and forecasts into numbered year-by-month rows, with admissions by stay class."""
    plan = HospitalDatasets(spark, data_dir, settings).plan()
    return reports.order_report(plan.matrix(), plan.report_keys)


def write_series_reports(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Write the year-by-month matrix partitioned by series and return an index of the reports."""
    plan = HospitalDatasets(spark, data_dir, settings).plan()
    keys = plan.report_keys
    store = open_store(spark, output)
    with store.transaction() as txn:
        matrix_df = reports.order_report(plan.matrix(), keys)
        txn.overwrite(MATRIX_REPORT, partition_by_series(matrix_df, keys))
    return reports.report_index(store.read(MATRIX_REPORT), keys)


def yearly_overlay(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the plan's chart data, with one twelve-month line per series and year."""
    plan = HospitalDatasets(spark, data_dir, settings).plan()
    return reports.yearly_overlay(plan.matrix(), plan.report_keys, settings.run_date)
