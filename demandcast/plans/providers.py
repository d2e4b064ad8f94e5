"""Multi-provider forecasting jobs based on the monthly admission counts that providers submit."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size, try_sum

from demandcast.operators import forecast, growth, history, outages, reports, seasonal
from demandcast.operators.forecast import Forecast
from demandcast.operators.timeline import interim_months
from demandcast.operators.years import explode_to_months, series_history
from demandcast.plans.delivery import (
    FORECAST_TABLE,
    UPLIFT_TABLE,
    publish_and_return_forecast,
    open_archive,
    open_store,
    publish_forecast,
)
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.session import run_concurrently, materialise
from demandcast.sources.publication import write_export
from demandcast.sources.returns import (
    POOL_KEYS,
    SERIES_KEYS,
    filter_invalid_returns,
    filter_valid_returns,
)
from demandcast.sources.warehouse import Warehouse

HISTORY_TABLE = "history"
QUARANTINE_TABLE = "quarantined_returns"
MATRIX_EXPORT = "provider_matrices"


class ProviderDatasets:
    """Datasets built from provider returns. Series are keyed by provider, specialty and stay class."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: PlanSettings
    ) -> None:
        self.warehouse = Warehouse(spark, data_dir)
        self.config = settings.config
        self.lags = settings.lags
        self.returns = self.warehouse.table("monthly_returns")
        self.counts = filter_valid_returns(self.returns)

    def usable_counts(self) -> DataFrame:
        return history.usable_counts(self.counts, SERIES_KEYS, self.config)

    def history(self) -> DataFrame:
        """Return one row per series and month, partitioned by series."""
        return series_history(self.usable_counts(), SERIES_KEYS)

    def years(self) -> DataFrame:
        return forecast.history_years(self.counts, SERIES_KEYS, self.config)

    def stored_years(self) -> DataFrame:
        """Materialise the model's yearly input rows for jobs that read them more than once."""
        return materialise(self.years().drop("total"), "history")

    def mature_years(self) -> DataFrame:
        """Return the yearly rows for pooled forecasts, excluding the under-reported month."""
        return forecast.history_years(self.counts, SERIES_KEYS, self.config, self.lags)

    def outage_rules(self) -> DataFrame:
        return self.warehouse.table("service_outages")

    def own_growth_forecast(self) -> Forecast:
        return forecast.forecast_demand(self.counts, SERIES_KEYS, self.config)

    def pooled_forecast(self) -> Forecast:
        return forecast.forecast_demand(
            self.counts, SERIES_KEYS, self.config, pool_keys=POOL_KEYS, lags=self.lags
        )


def tidy_history(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Store one clean row per series and month, and quarantine invalid returns with a reason."""
    providers = ProviderDatasets(spark, data_dir, settings)
    store = open_store(spark, output)
    with store.transaction() as txn:
        history_df = history.tidy_history(
            providers.counts, SERIES_KEYS, settings.config
        )
        invalid_df = filter_invalid_returns(providers.returns)
        txn.overwrite_all({HISTORY_TABLE: history_df, QUARANTINE_TABLE: invalid_df})
    return store.read(HISTORY_TABLE)


def exclude_outages(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the history excluding months with a reported service or provider outage."""
    providers = ProviderDatasets(spark, data_dir, settings)
    rules_df = providers.outage_rules()
    end_month = settings.config.anchor_month
    filtered_years_df = outages.exclude_outages(providers.years(), rules_df, end_month)
    return explode_to_months(filtered_years_df, SERIES_KEYS).drop("moy")


def seasonal_profile(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each series' mean per month of year and its ratio to the previous month's mean."""
    return seasonal.seasonal_profile(
        ProviderDatasets(spark, data_dir, settings).years(), SERIES_KEYS
    )


def annual_levels(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Annualise each series' yearly totals and compute their year-over-year ratios."""
    ratios_df = growth.yearly_ratios(
        ProviderDatasets(spark, data_dir, settings).years(), SERIES_KEYS
    )
    return ratios_df.select(
        *SERIES_KEYS,
        "cal_year",
        "n_months",
        "total",
        "annual_level",
        "previous_year",
        "ratio",
    )


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast every series using its own seasonal profile and growth rate."""
    fitted = ProviderDatasets(spark, data_dir, settings).own_growth_forecast()
    return publish_and_return_forecast(fitted, settings.run_date, output)


def forecast_pooled(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Forecast with growth pooled by provider and stay class, anchoring longer stays earlier."""
    fitted = ProviderDatasets(spark, data_dir, settings).pooled_forecast()
    return publish_and_return_forecast(fitted, settings.run_date, output)


def growth_uplifts(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each series' growth rate and its compounded uplift for every horizon year."""
    return ProviderDatasets(spark, data_dir, settings).own_growth_forecast().uplifts()


def pooled_uplifts(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the pooled growth rate and yearly uplifts for each provider and stay class."""
    return ProviderDatasets(spark, data_dir, settings).pooled_forecast().uplifts()


def forecast_diagnostics(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each series' data coverage, its forecast method and why that method was chosen."""
    counts_df = ProviderDatasets(spark, data_dir, settings).counts
    return forecast.forecast_diagnostics(counts_df, SERIES_KEYS, settings.config)


def forecast_timeline(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each series' base forecast before growth, from its anchor month to the horizon end."""
    return ProviderDatasets(spark, data_dir, settings).own_growth_forecast().timeline()


def forecast_from_latest_month(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Forecast each pool from its latest reported month, so late reporters still use chaining."""
    counts_df = ProviderDatasets(spark, data_dir, settings).counts
    fitted = forecast.forecast_from_latest_month(
        counts_df, SERIES_KEYS, POOL_KEYS, settings.config, settings.lags
    )
    n_interim_months = size(interim_months("anchor_month", settings.horizon))
    fitted_with_interim = replace(
        fitted, model=fitted.model.withColumn("interim_months", n_interim_months)
    )
    return fitted_with_interim.workings().select(
        *SERIES_KEYS,
        "month_start",
        "anchor_month",
        "interim_months",
        "method",
        "forecast",
    )


def pool_rollup(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Aggregate actuals and pooled forecasts to monthly totals per provider and stay class."""
    providers = ProviderDatasets(spark, data_dir, settings)
    rollup_df = reports.union_actuals_and_forecasts(
        history.roll_up(
            explode_to_months(providers.mature_years(), POOL_KEYS), POOL_KEYS, "actual"
        ),
        history.roll_up(providers.pooled_forecast().monthly(), POOL_KEYS, "forecast"),
    )
    return rollup_df.select(*POOL_KEYS, "kind", "month_start", "demand", "n_series")


def export_provider_matrices(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Export and return year-by-month matrices, bucketed so each provider can fetch its own."""
    providers = ProviderDatasets(spark, data_dir, settings)
    matrix_df = reports.year_month_matrix(
        providers.usable_counts(),
        providers.own_growth_forecast().monthly(),
        SERIES_KEYS,
    )
    store = open_store(spark, output)
    report_df = reports.order_report(matrix_df, SERIES_KEYS, within=["provider_id"])
    write_export(store, MATRIX_EXPORT, report_df, "provider_id", buckets)
    return store.read(MATRIX_EXPORT)


def publish_monthly_runs(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
    n_runs: int = 3,
) -> DataFrame:
    """Publish the latest monthly runs from one scan of the returns, and audit the whole archive.

    Each run overwrites only its own run date, so this also backfills missed or interrupted runs.
    The audit reports the stored row counts and the forecast total per run and provider.
    """
    years_df = ProviderDatasets(spark, data_dir, settings).stored_years()
    archive = open_archive(spark, output)

    def publish(months_back: int) -> None:
        run_config = settings.config.months_earlier(months_back)
        fitted = forecast.forecast_as_of(
            years_df, SERIES_KEYS, run_config
        ).materialised()
        publish_forecast(archive, run_config.run_date, fitted)

    run_concurrently(
        spark, *(partial(publish, months_back) for months_back in range(n_runs))
    )
    group_keys = ["run_date", "provider_id"]
    grouped_forecasts = archive.read(FORECAST_TABLE).groupBy(*group_keys)
    uplift_counts_df = (
        archive.read(UPLIFT_TABLE)
        .groupBy(*group_keys)
        .agg(count("*").alias("uplift_rows"))
    )
    return grouped_forecasts.agg(
        count("*").alias("forecast_rows"), try_sum("forecast").alias("forecast_total")
    ).join(uplift_counts_df, group_keys, "left")
