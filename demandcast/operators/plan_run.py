"""Run the plan: forecast several datasets with different keys and build combined reports.

The datasets are unioned under packed composite keys and fitted in a single pass. Each becomes a
``section`` of the reports, and seasonal completeness is evaluated within each section.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, element_at, expr, size

from demandcast.config import Closure, ForecastConfig, ReportingLag
from demandcast.functions.cells import MONTHS_OF_YEAR
from demandcast.functions.keys import series_key, unpack_key
from demandcast.functions.values import array_literal
from demandcast.operators import reports
from demandcast.operators.forecast import Forecast, forecast_demand
from demandcast.operators.growth import pooled_growth, uplift_table
from demandcast.operators.history import (
    aggregate_monthly_counts,
    drop_immature,
    exclude_closures,
    usable_counts,
)
from demandcast.operators.model import fit_series, lagged_anchors
from demandcast.operators.years import annualise, explode_to_months
from demandcast.session import run_concurrently, materialise

_SERIES = ("section", "pool", "series")
_POOL = ("section", "pool")


@dataclass(frozen=True)
class Dataset:
    """Monthly counts for one type of demand, with their keys, closures and reporting lags."""

    counts: DataFrame
    keys: Sequence[str]
    pool_keys: Sequence[str] | None = None
    closures: Sequence[Closure] = ()
    lags: Sequence[ReportingLag] = ()

    def clean_counts(self, config: ForecastConfig) -> DataFrame:
        """Drop the open month, excluded years, closures and under-reported months."""
        usable = usable_counts(self.counts, self.keys, config)
        return drop_immature(exclude_closures(usable, self.closures), self.lags)

    def forecast(self, config: ForecastConfig) -> Forecast:
        """Build a standalone forecast, including uplifts, for this dataset."""
        filtered_counts = exclude_closures(self.counts, self.closures)
        return forecast_demand(
            filtered_counts, self.keys, config, pool_keys=self.pool_keys, lags=self.lags
        )


def _key_columns(datasets: Sequence[Dataset]) -> list[str]:
    return [
        f"key_{i + 1}" for i in range(max(len(dataset.keys) for dataset in datasets))
    ]


def _union_datasets(datasets: Sequence[Dataset], config: ForecastConfig) -> DataFrame:
    """Union the cleaned counts of all datasets under packed keys.

    An unpooled series is treated as a single-series pool, so it gets its own growth.
    """

    def pack_keys(dataset: Dataset) -> DataFrame:
        return dataset.clean_counts(config).select(
            series_key(dataset.pool_keys or dataset.keys).alias("pool"),
            series_key(dataset.keys).alias("series"),
            lagged_anchors(config.anchor_month, dataset.lags).alias("starts_from"),
            "month_start",
            "actual",
        )

    spark = datasets[0].counts.sparkSession
    packed_dfs = run_concurrently(
        spark, *(partial(pack_keys, dataset) for dataset in datasets)
    )
    return reports.union_sections(*packed_dfs)


def clean_histories(datasets: Sequence[Dataset], config: ForecastConfig) -> DataFrame:
    """Return the history of all datasets by ``section``, ``key_1``, ``key_2``, ... and month."""
    history = aggregate_monthly_counts(
        _union_datasets(datasets, config), ["section", "series"]
    )
    keys = unpack_key("series", _key_columns(datasets))
    return history.select("section", *keys, "month_start", "actual")


@dataclass(frozen=True)
class PlanRun:
    """The report tables of a run, keyed by ``report_keys``."""

    datasets: Sequence[Dataset]
    years: DataFrame
    forecast: Forecast

    @property
    def report_keys(self) -> list[str]:
        return ["section", *_key_columns(self.datasets)]

    def materialised(self) -> PlanRun:
        """Materialise the model so that several reports can reuse it."""
        return replace(self, forecast=self.forecast.materialised())

    def history(self) -> DataFrame:
        """Return the actuals per series and month."""
        return self._unpacked(
            explode_to_months(self.years, _SERIES), "series", "actual"
        )

    def monthly(self, *factor_cols: str) -> DataFrame:
        """Return the forecast per series and month, preceded by the requested ``factor_cols``."""
        return self._unpacked(
            self.forecast.workings(), "series", *factor_cols, "method", "forecast"
        )

    def wide(self) -> DataFrame:
        """Return the forecast in wide format: one row per series in key order, a column per month."""
        keys = ["section", *unpack_key("series", _key_columns(self.datasets))]
        sorted_model = self.forecast.model.orderBy("section", "series")
        return reports.wide_forecast(sorted_model, keys, self.forecast.horizon)

    def uplifts(self) -> DataFrame:
        """Return growth and yearly uplift per series or pool, using each dataset's key names."""
        keys = [dataset.pool_keys or dataset.keys for dataset in self.datasets]
        uplifts = uplift_table(pooled_growth(self.years, _POOL), self.forecast.horizon)
        return reports.combine_uplifts(uplifts, "pool", keys)

    def diagnostics(self) -> DataFrame:
        """Return each series' method, with the anchor and missing-month count that determine it."""
        return self.forecast.model.select(
            "section",
            *unpack_key("series", _key_columns(self.datasets)),
            "anchor_month",
            "anchor_actual",
            "method",
            size("missing_moys").alias("n_missing_moys"),
        )

    def matrix(self) -> DataFrame:
        """Return actuals and forecasts by year and month, summing pooled datasets to pool level."""
        actuals = self._unpacked(explode_to_months(self.years, _POOL), "pool", "actual")
        forecasts = self._unpacked(self.forecast.monthly(), "pool", "forecast")
        return reports.year_month_matrix(actuals, forecasts, self.report_keys)

    def _unpacked(
        self, monthly: DataFrame, packed_col: str, *measures: str
    ) -> DataFrame:
        keys = unpack_key(packed_col, _key_columns(self.datasets))
        return monthly.select("section", *keys, "month_start", *measures)


def run_plan(datasets: Sequence[Dataset], config: ForecastConfig) -> PlanRun:
    """Aggregate all datasets to yearly rows in one scan of their events, and fit every series."""
    combined = annualise(_union_datasets(datasets, config), [*_SERIES, "starts_from"])
    # Observe each section's month-of-year coverage during the write to avoid a subquery per fit.
    coverage = Observation()
    sections = range(1, len(datasets) + 1)
    mask_sql = " + ".join(
        f"if(cells[{moy - 1}] IS NULL, 0, {1 << moy})" for moy in MONTHS_OF_YEAR
    )
    metrics = [
        expr(f"bit_or(if(section = {n}, {mask_sql}, 0)) AS `{n}`") for n in sections
    ]
    yearly = materialise(combined.drop("total").observe(coverage, *metrics), "history")
    masks = [coverage.get.get(str(n)) or 0 for n in sections]
    section_moys = [
        [moy for moy in MONTHS_OF_YEAR if mask >> moy & 1] for mask in masks
    ]
    covered = element_at(
        array_literal(section_moys, "array<array<int>>"), col("section")
    )
    model = fit_series(
        yearly, _SERIES, col("starts_from"), pool_keys=_POOL, covered=covered
    )
    return PlanRun(datasets, yearly, Forecast(model, _SERIES, config.horizon, _POOL))
