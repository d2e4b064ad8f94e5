"""Jobs that expose the pipeline's intermediate tables, one per step.

Use them to trace the lineage of a published figure: which rows passed a filter, which value a
series was anchored on, and which factors produced a month's forecast. Feed steps run on the
hospital's feeds and model steps on the providers' returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, size, year

from demandcast.functions import codes, keys, periods
from demandcast.functions.cells import month_columns
from demandcast.operators import (
    extracts,
    feeds,
    forecast,
    growth,
    history,
    reports,
    timeline,
    years,
)
from demandcast.operators.model import CHAIN
from demandcast.plans.delivery import UPLIFT_TABLE, open_archive
from demandcast.plans.hospital import WIDE_REPORT, HospitalDatasets
from demandcast.plans.providers import ProviderDatasets
from demandcast.plans.settings import AUTUMN_2024, PlanSettings
from demandcast.sources.files import read_feed
from demandcast.sources.returns import POOL_KEYS, SERIES_KEYS
from demandcast.sources.schemas import SCHEMAS
from demandcast.sources.warehouse import Warehouse


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current main-site feed with its declared schema."""
    path = Warehouse(spark, data_dir).path("main_current")
    return read_feed(spark, "parquet", path, SCHEMAS["main_current"])


def conformed_legacy_feed(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return all rows of the legacy satellite feed, conformed to the current feeds' schema."""
    feed_name = "satellite_legacy"
    rules = settings.attendance_rules
    return feeds.conform_feed(
        Warehouse(spark, data_dir).table(feed_name),
        {
            "site": rules.site(feed_name),
            "attendance_id": "attendance_id",
            "arrival_date": "arrival_date",
        },
        {"feed": feed_name, "dept_type": rules.satellite_legacy_dept_type},
    )


def site_code_names(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Map each raw site code in the legacy satellite feed to its site, with row counts."""
    site = settings.attendance_rules.site("satellite_legacy").alias("site")
    legacy = Warehouse(spark, data_dir).table("satellite_legacy")
    return legacy.groupBy("site_code", site).agg(count("*").alias("n_rows"))


def stay_day_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recorded length of stay to its stay class, with row counts."""
    episodes = Warehouse(spark, data_dir).table("episodes")
    stay_class = extracts.stay_class().alias("stay_class")
    return episodes.groupBy("stay_days", stay_class).agg(count("*").alias("n_rows"))


def trusted_legacy_rows(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the legacy main-site rows within that feed's validity window."""
    in_window = codes.in_feed_window(
        "year_month", *settings.attendance_rules.legacy_months
    )
    legacy = Warehouse(spark, data_dir).table("main_legacy")
    return legacy.filter(in_window).select(
        "attendance_id", "arrival_ts", "year_month", "site_code"
    )


def admitted_episodes(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the episodes included in the admission counts."""
    cohort = HospitalDatasets(spark, data_dir, settings).admission_events()
    return cohort.select(
        "episode_id", "month_start", "specialty", "stay_class", "national_code"
    )


def allowed_codes(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Count episodes per national code and spell type after applying the deny lists."""
    warehouse = Warehouse(spark, data_dir)
    predicates = settings.admission_rules.cohort()
    with_codes = feeds.join_lookup(
        warehouse.table("episodes"), warehouse.specialties, "local_code"
    )
    allowed = feeds.filter_cohort(
        with_codes, predicates["no_acute_code"], predicates["spell_type"]
    )
    return allowed.groupBy("national_code", "spell_type").agg(
        count("*").alias("n_rows")
    )


def attendances_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy main-site attendance with its calendar month, or null if unmatched."""
    warehouse = Warehouse(spark, data_dir)
    with_month = feeds.join_calendar(
        warehouse.table("main_legacy"), warehouse.calendar, "arrival_ts"
    )
    return with_month.select("attendance_id", "arrival_ts", "month_start")


def episodes_with_national_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode with its national codes from the lookup, or null if unmatched."""
    warehouse = Warehouse(spark, data_dir)
    with_codes = feeds.join_lookup(
        warehouse.table("episodes"), warehouse.specialties, "local_code"
    )
    return with_codes.select("episode_id", "local_code", "national_code")


def live_attendances(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Union the three live feeds, deriving each row's month from its arrival date."""
    live_feeds = Warehouse(spark, data_dir).tables(extracts.LIVE_FEEDS)
    return extracts.attendance_events(
        live_feeds, None, settings.attendance_rules, ["attendance_id"]
    )


def monthly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all episodes per month and specialty, before cohort filtering."""
    with_month = feeds.join_calendar(
        Warehouse(spark, data_dir).table("episodes"), None, "admit_ts"
    )
    return feeds.monthly_counts(with_month, ["specialty"], "n_episodes")


def legacy_month_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy rows whose ``year_month`` differs from their arrival month."""
    legacy = Warehouse(spark, data_dir).table("main_legacy")
    grouped = legacy.groupBy(
        "year_month", periods.shift_month("arrival_ts").alias("month_start")
    )
    adjacent_months = [
        periods.shift_month("month_start", offset, "yyyyMM") for offset in (-1, 1)
    ]
    return (
        grouped.agg(count("*").alias("n_rows"))
        .filter(col("year_month") != periods.shift_month("month_start", fmt="yyyyMM"))
        .withColumn("one_month_off", col("year_month").isin(adjacent_months))
    )


def parsed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct ``month_text`` in the returns; invalid values yield a null month."""
    returns = Warehouse(spark, data_dir).table("monthly_returns")
    month_text_counts = returns.groupBy("month_text").agg(count("*").alias("n_rows"))
    parsed = month_text_counts.withColumn(
        "month_start", periods.parse_month(col("month_text"))
    )
    return parsed.select("*", *periods.date_parts())


def aggregated_returns(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Sum all valid returns per series and month, before any months are filtered out."""
    return history.aggregate_monthly_counts(
        ProviderDatasets(spark, data_dir, settings).counts, SERIES_KEYS
    )


def closed_month_returns(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the aggregated returns for months that ended before the run date."""
    return history.drop_open_month(
        aggregated_returns(spark, data_dir, settings), settings.run_date
    )


def non_excluded_year_returns(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the aggregated returns outside the excluded years."""
    aggregated = aggregated_returns(spark, data_dir, settings)
    return history.exclude_years(aggregated, settings.config.excluded_years)


def mature_returns(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the pooled forecast's input history, which also excludes the under-reported month."""
    usable_counts = ProviderDatasets(spark, data_dir, settings).usable_counts()
    return history.aggregate_monthly_counts(
        history.drop_immature(usable_counts, settings.lags), SERIES_KEYS
    )


def series_list(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the distinct series to forecast."""
    usable_counts = ProviderDatasets(spark, data_dir, settings).usable_counts()
    return history.distinct_series(usable_counts, SERIES_KEYS)


def series_labels(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each series' keys as they appear in a combined report, and its display label."""
    series = series_list(spark, data_dir, settings).withColumn(
        "key", keys.series_key(SERIES_KEYS)
    )
    key_columns = keys.unpack_key("key", ["key_1", "key_2", "key_3"])
    return series.select(*key_columns, keys.series_label(SERIES_KEYS).alias("label"))


def notified_series_history(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the full history of services matching an outage rule, for validating the rule.

    A rule with a null specialty matches all of its provider's services.
    """
    providers = ProviderDatasets(spark, data_dir, settings)
    year_rows = providers.years()
    rules = providers.outage_rules()
    provider_rules = rules.filter(isnull("specialty")).select("provider_id")
    specialty_rules = rules.join(provider_rules, "provider_id", "left_anti")
    matched = feeds.union_feeds(
        history.select_series(year_rows, provider_rules, ["provider_id"]),
        history.select_series(year_rows, specialty_rules, ["provider_id", "specialty"]),
    )
    return years.explode_to_months(matched, SERIES_KEYS)


def provider_calendar(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return every month from a provider's first to its last, with the number of reporting series.

    All valid returns are included. ``excluded`` flags the months not used to fit the forecast.
    """
    provider_keys = ["provider_id"]
    config = settings.config
    year_rows = years.annualise(
        ProviderDatasets(spark, data_dir, settings).counts, SERIES_KEYS
    )
    spine = periods.month_spine(years.first_month(), years.last_month())
    month_ranges = year_rows.groupBy(*provider_keys).agg(spine.alias("months"))
    months = month_ranges.select(*provider_keys, explode("months").alias("month_start"))
    monthly_totals = history.roll_up(
        years.explode_to_months(year_rows, provider_keys), provider_keys, "actual"
    )
    calendar = months.join(
        monthly_totals, [*provider_keys, "month_start"], "left"
    ).fillna(0, ["n_series"])
    in_excluded_year = year("month_start").isin(list(config.excluded_years))
    return calendar.withColumn(
        "excluded", in_excluded_year | (col("month_start") >= config.run_month)
    )


def latest_pool_months(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the latest usable month per provider and stay class."""
    return years.last_observed_month(
        ProviderDatasets(spark, data_dir, settings).mature_years(), POOL_KEYS
    )


def series_years(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the history in the model's layout: one row of twelve months per series and year."""
    year_rows = ProviderDatasets(spark, data_dir, settings).years()
    return year_rows.select(*SERIES_KEYS, "cal_year", month_columns(), "annual_level")


def series_growth(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the mean annual growth per series."""
    return growth.mean_growth(
        ProviderDatasets(spark, data_dir, settings).years(), SERIES_KEYS
    )


def pool_growth(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the mean annual growth per provider and stay class."""
    return growth.pooled_growth(
        ProviderDatasets(spark, data_dir, settings).mature_years(), POOL_KEYS
    )


def series_coverage(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Flag whether each series covers every month of year present in the dataset."""
    model = ProviderDatasets(spark, data_dir, settings).own_growth_forecast().model
    return model.select(
        *SERIES_KEYS, size("missing_moys").alias("n_missing"), "complete"
    )


def _anchors(fitted: forecast.Forecast) -> DataFrame:
    anchored = fitted.model.filter(isnotnull("anchor_actual"))
    return anchored.select(*fitted.keys, "anchor_month", "anchor_actual")


def series_anchors(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the own-growth forecast's anchor month and value for each anchored series."""
    return _anchors(ProviderDatasets(spark, data_dir, settings).own_growth_forecast())


def pooled_anchors(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the pooled forecast's anchor month and value for each anchored series."""
    return _anchors(ProviderDatasets(spark, data_dir, settings).pooled_forecast())


def series_interim_months(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the unpublished months between each anchored series' anchor and the horizon."""
    months = explode(timeline.interim_months("anchor_month", settings.horizon))
    anchored = series_anchors(spark, data_dir, settings)
    return anchored.select(*SERIES_KEYS, months.alias("month_start"))


def pool_interim_months(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the months between each pool's latest reported month and the horizon."""
    months = explode(timeline.interim_months("last_month", settings.horizon))
    return latest_pool_months(spark, data_dir, settings).withColumn(
        "month_start", months
    )


def horizon_grid(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return one row per series and horizon month, including months with no forecast."""
    months = periods.month_spine(settings.horizon.first, settings.horizon.last)
    return timeline.expand_series(series_list(spark, data_dir, settings), months)


def pooled_timeline(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the pooled forecast's timeline before growth; longer stays start a month earlier."""
    return ProviderDatasets(spark, data_dir, settings).pooled_forecast().timeline()


def latest_month_timeline(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the timeline before growth, with each series anchored on its pool's latest month."""
    counts = ProviderDatasets(spark, data_dir, settings).counts
    return forecast.forecast_from_latest_month(
        counts, SERIES_KEYS, POOL_KEYS, settings.config, settings.lags
    ).timeline()


def horizon_base(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the pooled timeline clipped to the horizon, i.e. the base forecast without growth."""
    clipped = timeline.clip_to_horizon(
        pooled_timeline(spark, data_dir, settings), settings.horizon
    )
    return clipped.select(*SERIES_KEYS, "month_start", "base")


def chained_bases(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the anchor value, seasonal mean and base per month for chained series."""
    breakdown = (
        ProviderDatasets(spark, data_dir, settings).own_growth_forecast().workings()
    )
    chained = breakdown.filter(col("method") == CHAIN)
    return chained.select(
        *SERIES_KEYS, "month_start", "anchor_actual", "seasonal_mean", "base"
    )


def fallback_bases(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the monthly base and fallback reason for series that fall back to seasonal means."""
    breakdown = (
        ProviderDatasets(spark, data_dir, settings).own_growth_forecast().workings()
    )
    fallbacks = breakdown.filter(col("method") != CHAIN)
    return fallbacks.select(*SERIES_KEYS, "month_start", "method", "base")


def forecast_workings(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return each pooled forecast with its seasonal mean, base and uplift."""
    breakdown = ProviderDatasets(spark, data_dir, settings).pooled_forecast().workings()
    return breakdown.select(
        *SERIES_KEYS, "month_start", "seasonal_mean", "base", "uplift", "forecast"
    )


def plan_forecasts(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the hospital's four forecasts and their methods as one table, without publishing."""
    return HospitalDatasets(spark, data_dir, settings).plan().monthly()


def wide_provider_forecast(
    spark: SparkSession, data_dir: str, settings: PlanSettings = AUTUMN_2024
) -> DataFrame:
    """Return the providers' own-growth forecast in wide format, with one column per month."""
    fitted = ProviderDatasets(spark, data_dir, settings).own_growth_forecast()
    return reports.wide_forecast(fitted.model, SERIES_KEYS, settings.horizon)


def publish_pooled_run(
    spark: SparkSession,
    data_dir: str,
    settings: PlanSettings = AUTUMN_2024,
    output: str | None = None,
) -> DataFrame:
    """Publish the providers' wide pooled forecast and its uplifts, then read the forecast back."""
    fitted = (
        ProviderDatasets(spark, data_dir, settings).pooled_forecast().materialised()
    )
    wide_df = reports.wide_forecast(fitted.model, SERIES_KEYS, settings.horizon)
    archive = open_archive(spark, output)
    archive.write_run(
        settings.run_date, {WIDE_REPORT: wide_df, UPLIFT_TABLE: fitted.uplifts()}
    )
    return archive.read(WIDE_REPORT, settings.run_date)
