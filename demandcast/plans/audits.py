"""Data quality audit jobs for a plan's inputs, and approximate aggregations over the raw events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandcast.analysis import feed_audits, history_audits, maturity, sketches
from demandcast.config import MonthSpan
from demandcast.operators.feeds import union_feeds
from demandcast.plans.delivery import open_store
from demandcast.plans.hospital import HospitalDatasets
from demandcast.plans.providers import ProviderDatasets
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.sources.returns import POOL_KEYS, SERIES_KEYS
from demandcast.sources.schemas import EVENT_FEEDS
from demandcast.sources.warehouse import Warehouse

SAMPLE_TABLE = "sampled_episodes"


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-date, off-calendar, late-arriving and duplicate rows per feed and load month."""
    warehouse = Warehouse(spark, data_dir)
    return feed_audits.profile_feed_quality(
        warehouse.tables(EVENT_FEEDS), warehouse.calendar
    )


def admission_exclusion_funnel(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count episodes by the first rule, if any, that excludes them from the admissions history."""
    warehouse = Warehouse(spark, data_dir)
    return feed_audits.build_exclusion_funnel(
        warehouse.table("episodes"),
        warehouse.specialties,
        warehouse.calendar,
        settings.admission_rules,
        settings.config,
        settings.lags,
    )


def unmapped_codes_audit(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """List the site and specialty codes that drop or duplicate events, with affected row counts."""
    warehouse = Warehouse(spark, data_dir)
    site_coded_feeds = warehouse.tables(["minor_units", "satellite_legacy"])
    return union_feeds(
        feed_audits.find_unmapped_site_codes(
            site_coded_feeds, settings.attendance_rules
        ),
        feed_audits.find_unmapped_specialty_codes(
            warehouse.table("episodes"), warehouse.specialties
        ),
    )


def feed_overlap_audit(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Reconcile the two main-site feeds where they overlap and measure double counting."""
    warehouse = Warehouse(spark, data_dir)
    current_df = warehouse.table("main_current")
    legacy_df = warehouse.table("main_legacy")
    return feed_audits.audit_feed_overlap(
        current_df, legacy_df, warehouse.calendar, settings.attendance_rules
    )


def history_gaps(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Find spans of consecutive missing months in each series, which the model silently skips."""
    history_df = ProviderDatasets(spark, data_dir, settings).history()
    return history_audits.find_history_gaps(history_df, SERIES_KEYS, settings.config)


def low_activity_spans(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Suggest closure rules from spans of very low activity, flagging known outages."""
    providers = ProviderDatasets(spark, data_dir, settings)
    return history_audits.find_low_activity_spans(
        providers.history(), providers.outage_rules(), SERIES_KEYS, settings.config
    )


def abnormal_years(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Flag years that are outliers across a specialty, as candidates for exclusion."""
    years_df = ProviderDatasets(
        spark, data_dir, replace(settings, exclude_2020=False)
    ).years()
    return history_audits.find_abnormal_years(years_df, SERIES_KEYS, "specialty")


def cutover_level_shift(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Measure each series' level shift at a source system cutover, which can look like growth."""
    counts_df = ProviderDatasets(spark, data_dir, settings).counts
    return history_audits.compute_cutover_level_shift(
        counts_df, SERIES_KEYS, settings.config
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Measure how much partial years and service openings or closures distort pooled growth."""
    years_df = ProviderDatasets(spark, data_dir, settings).mature_years()
    return history_audits.compute_like_for_like_growth(years_df, SERIES_KEYS, POOL_KEYS)


def reporting_lag_triangle(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Accumulate each month's admissions by reporting lag, to show when it is a usable anchor."""
    return maturity.build_lag_triangle(
        HospitalDatasets(spark, data_dir, settings).admission_events()
    )


def _recent_and_mature_spans(settings: PlanSettings) -> tuple[MonthSpan, MonthSpan]:
    config = settings.config
    return MonthSpan.ending(config.anchor_month, 6), config.recent_year.shifted(-12)


def nowcast_immature_months(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Estimate final admissions for the last six months using lags from the year before last."""
    admissions_df = HospitalDatasets(spark, data_dir, settings).admission_events()
    return maturity.nowcast(
        admissions_df, settings.run_date, *_recent_and_mature_spans(settings)
    )


def anchor_readiness(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    required: float = 0.95,
) -> DataFrame:
    """Recommend an anchor per stay class: the latest month meeting the completeness threshold."""
    admissions_df = HospitalDatasets(spark, data_dir, settings).admission_events()
    recent_span, mature_span = _recent_and_mature_spans(settings)
    return maturity.assess_anchor_readiness(
        admissions_df, settings.run_date, recent_span, mature_span, required
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Estimate the number of distinct attending patients per site, month and financial year."""
    attendances_df = HospitalDatasets(spark, data_dir, settings).attendance_events(
        "patient_id"
    )
    return sketches.estimate_distinct_patients(attendances_df)


def approx_stay_quantiles(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Estimate length-of-stay quantiles per specialty and year."""
    return sketches.estimate_stay_quantiles(
        HospitalDatasets(spark, data_dir, settings).admission_events()
    )


def approx_busiest_practices(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Find the practices that account for at least 1% of a site's attendances."""
    attendances_df = HospitalDatasets(spark, data_dir, settings).attendance_events(
        "practice_id"
    )
    return sketches.find_busiest_practices(attendances_df)


def sampled_admissions_preview(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    one_in: int = 10,
) -> DataFrame:
    """Write a deterministic sample of spells for testing cohort rules and estimate counts from it."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    store = open_store(spark, output)
    with store.transaction() as txn:
        episodes_df = hospital.warehouse.table("episodes")
        txn.overwrite(SAMPLE_TABLE, sketches.sample_spells(episodes_df, one_in))
    admissions_df = hospital.admission_events(store.read(SAMPLE_TABLE))
    return sketches.estimate_from_sample(admissions_df, one_in)
