"""Patient flow jobs: bed census, readmissions, attendance conversion and site diversion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from demandcast.analysis import diversion, stays
from demandcast.functions.codes import is_code
from demandcast.operators.extracts import EMERGENCY_CARE
from demandcast.operators.feeds import join_calendar
from demandcast.operators.plan_run import run_plan
from demandcast.plans.delivery import open_store
from demandcast.plans.hospital import HospitalDatasets
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import materialise

STAYS_TABLE = "stays"


def daily_bed_census(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Store one record per non-elective stay, and count each night's occupied beds by specialty."""
    admissions_df = HospitalDatasets(spark, data_dir, settings).admission_events()
    with open_store(spark, output).transaction() as txn:
        txn.overwrite(STAYS_TABLE, stays.get_latest_stays(admissions_df))
    start_date = settings.admission_rules.admitted_after.date() + timedelta(days=1)
    return stays.compute_bed_census(
        txn.read(STAYS_TABLE), start_date, settings.run_date - timedelta(days=1)
    )


def emergency_readmissions(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each specialty's share of stays that are readmissions within 30 days of discharge."""
    admissions_df = HospitalDatasets(spark, data_dir, settings).admission_events()
    return stays.readmissions(
        materialise(stays.get_latest_stays(admissions_df), "stays")
    )


def attendance_conversion(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the monthly share of emergency attendances that result in an admission."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    warehouse = hospital.warehouse
    emergency_df = warehouse.table("main_current").filter(
        is_code("dept_type", EMERGENCY_CARE)
    )
    attendances_df = join_calendar(emergency_df, warehouse.calendar, "arrival_date")
    return stays.compute_admission_conversion(
        attendances_df, stays.get_latest_stays(hospital.admission_events())
    )


def site_closure_diversion(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Estimate where each satellite site's forecast attendances would be diverted if it closed."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    rules = settings.attendance_rules
    sites = [rules.main_site, *rules.satellite_sites.values()]
    attendances_df = hospital.attendance_events("practice_id")
    recent_df = attendances_df.filter(settings.config.recent_year.contains())
    shares_df = diversion.compute_diversion_shares(
        recent_df, sites, fallback=rules.main_site
    )
    plan = run_plan([hospital.main_site(), hospital.satellite_sites()], settings.config)
    forecast_df = plan.monthly().withColumnRenamed("key_2", "site")
    return diversion.forecast_diverted_demand(
        forecast_df, shares_df, sites, settings.horizon
    )
