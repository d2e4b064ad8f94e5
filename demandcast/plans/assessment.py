"""Jobs that evaluate and break down forecasts: accuracy, sensitivity, totals and allocations."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.analysis import (
    allocation,
    backtest,
    comparisons,
    reconciliation,
    summaries,
)
from demandcast.operators.extracts import EMERGENCY_CARE, LONGER_STAY
from demandcast.operators.forecast import forecast_as_of, forecast_demand
from demandcast.operators.plan_run import run_plan
from demandcast.operators.reports import union_actuals_and_forecasts
from demandcast.plans.hospital import (
    ADMISSION_KEYS,
    AMBULANCE,
    SITE_KEYS,
    HospitalDatasets,
)
from demandcast.plans.providers import ProviderDatasets
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import materialise
from demandcast.sources.returns import POOL_KEYS, SERIES_KEYS

PLAN_LEVELS = {
    "total": (),
    "stay_class": ("stay_class",),
    "specialty": ("specialty",),
    "provider": ("provider_id",),
    "provider_class": POOL_KEYS,
}


def _scored_plan_years(providers: ProviderDatasets) -> DataFrame:
    config = providers.config.for_plan_year()
    return backtest.join_forecasts_to_actuals(providers.years(), SERIES_KEYS, config)


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Backtest the last eight annual runs and compute their errors by method and lead time."""
    return backtest.compute_errors_by_lead(
        _scored_plan_years(ProviderDatasets(spark, data_dir, settings))
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Compute approximate quantiles of relative backtest errors by specialty and method."""
    scored_forecasts = _scored_plan_years(ProviderDatasets(spark, data_dir, settings))
    return backtest.compute_error_quantiles(scored_forecasts, ["specialty", "method"])


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Compute 80% prediction intervals for next year's forecasts from backtest errors."""
    config = settings.config.for_plan_year()
    year_rows = ProviderDatasets(spark, data_dir, settings).stored_years()
    return backtest.compute_forecast_intervals(year_rows, SERIES_KEYS, config)


def best_method_selection(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Forecast next year using each series' best of three methods, scored on a holdout year."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    return backtest.select_best_method(
        year_rows, SERIES_KEYS, settings.config.for_plan_year()
    )


def plan_vs_actual(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Compare this year's actuals with the plan made a year ago, monthly and year to date."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    return comparisons.compare_plan_to_actual(year_rows, SERIES_KEYS, settings.config)


def forecast_revision(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    months_before: int = 3,
) -> DataFrame:
    """Compare next year's totals with a forecast from data as of ``months_before`` months ago."""
    counts = ProviderDatasets(spark, data_dir, settings).counts
    config = settings.config.for_plan_year()
    return comparisons.compute_forecast_revision(
        counts, SERIES_KEYS, config, months_before
    )


def outage_impact(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Measure how excluding notified outages changes next year's total for each affected series."""
    providers = ProviderDatasets(spark, data_dir, settings)
    config = settings.config.for_plan_year()
    outage_rules = providers.outage_rules()
    return comparisons.compute_outage_impact(
        providers.years(), outage_rules, SERIES_KEYS, config
    )


def switch_scenarios(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Compare the pooled plan for all four combinations of two flags against both enabled."""
    scenarios = []
    for exclude_2020, lag_longer_stays in product((True, False), repeat=2):
        flags = {"exclude_2020": exclude_2020, "lag_longer_stays": lag_longer_stays}
        scenario_settings = replace(settings, **flags)
        excluded_years = scenario_settings.config.excluded_years
        scenarios.append(
            comparisons.Scenario(flags, excluded_years, scenario_settings.lags)
        )
    counts = ProviderDatasets(spark, data_dir, settings).counts
    return comparisons.compare_scenarios(
        counts, SERIES_KEYS, POOL_KEYS, settings.config, scenarios
    )


def anchor_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    n_anchors: int = 6,
) -> DataFrame:
    """Measure the sensitivity of each series' total for next year to the choice of anchor month."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    config = settings.config.for_plan_year()
    return comparisons.compute_anchor_sensitivity(
        year_rows, SERIES_KEYS, config, n_anchors
    )


def plan_bridge(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Decompose each pool's planned change into dormant-service, level and growth effects."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    return summaries.build_plan_bridge(
        year_rows, SERIES_KEYS, POOL_KEYS, settings.config
    )


def financial_year_plan(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Roll up the forecast by financial year (April to March) at each level in ``PLAN_LEVELS``."""
    forecast = ProviderDatasets(spark, data_dir, settings).own_growth_forecast()
    return summaries.compute_financial_year_totals(forecast, PLAN_LEVELS)


def top_growth_series(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    limit: int = 10,
) -> DataFrame:
    """Find each specialty's top series by planned increase over their last twelve months."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    return summaries.find_top_growth_series(
        year_rows, SERIES_KEYS, settings.config, "specialty", limit
    )


def top_down_allocation(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Forecast next year by provider and stay class, then allocate it across specialties."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    config = settings.config.for_plan_year()
    return allocation.allocate_top_down(year_rows, SERIES_KEYS, POOL_KEYS, config)


def reconcile_plan_totals(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Reconcile next year's own-growth plan to the pooled plan's provider and specialty totals."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    config = settings.config.for_plan_year()
    own_growth_forecast = forecast_as_of(year_rows, SERIES_KEYS, config)
    pooled_forecast = forecast_as_of(
        year_rows, SERIES_KEYS, config, pool_keys=POOL_KEYS, lags=settings.lags
    )
    margin_keys = "provider_id", "specialty"
    return reconciliation.reconcile(
        reconciliation.build_plan_cells(
            own_growth_forecast, pooled_forecast, *margin_keys
        ),
        *margin_keys,
    )


def ambulance_share(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Track the ambulance share of emergency attendances to check that both forecasts agree."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    demand = hospital.main_site_demand()
    datasets = [hospital.main_site(demand), hospital.ambulance_arrivals(demand)]
    plan = run_plan(datasets, settings.config)
    actuals_and_forecasts = union_actuals_and_forecasts(
        plan.history().withColumnRenamed("actual", "demand"),
        plan.monthly().drop("method").withColumnRenamed("forecast", "demand"),
    )
    return comparisons.compute_share_over_time(
        actuals_and_forecasts,
        whole=("attendances", (col("section") == 1) & (col("key_1") == EMERGENCY_CARE)),
        part=("arrivals", (col("section") == 2) & (col("key_1") == AMBULANCE)),
    )


def daily_phasing(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Allocate each site's monthly attendance forecast to days using recent weekday patterns."""
    hospital = HospitalDatasets(spark, data_dir, settings)
    plan = run_plan([hospital.main_site(), hospital.satellite_sites()], settings.config)
    forecast = plan.monthly().withColumnsRenamed(
        dict(zip(plan.report_keys[1:], SITE_KEYS))
    )
    reference_weeks = allocation.get_full_weeks_before(settings.config.run_month)
    return allocation.allocate_to_days(
        forecast, hospital.attendance_events(), SITE_KEYS, reference_weeks
    )


def bed_demand_forecast(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Convert forecast overnight admissions into occupied beds by specialty and month.

    Lengths of stay come from two years before the plan year, as nearly all those stays have ended.
    """
    admissions = HospitalDatasets(spark, data_dir, settings).admission_events()
    stays = materialise(
        allocation.aggregate_monthly_stays(admissions, ADMISSION_KEYS), "stays"
    )
    forecast = forecast_demand(
        stays,
        ADMISSION_KEYS,
        settings.config,
        pool_keys=["stay_class"],
        lags=settings.lags,
    )
    is_overnight = col("stay_class") == LONGER_STAY
    reference_period = settings.config.plan_year.shifted(-24)
    return allocation.forecast_occupied_beds(
        forecast.monthly().filter(is_overnight),
        stays.filter(is_overnight),
        reference_period,
    )
