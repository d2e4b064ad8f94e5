"""Forecast demand by scaling the latest complete month by seasonality and compound annual growth.

For a series with seasonal means ``S``, anchor month ``a`` and growth ``g``::

    base(t)     = actual(a) * S(t) / S(a)    or S(t), if the series cannot be chained
    forecast(t) = base(t) * g ** n           truncated; n is 1 in the horizon's first year

The functions accept any monthly counts: key columns, ``month_start`` and ``actual``. They filter
out the open month, excluded years and null keys, and sum rows with the same series and month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, try_sum

from demandcast.config import ForecastConfig, MonthSpan, ReportingLag
from demandcast.functions.cells import count_cells
from demandcast.operators.growth import uplift_table
from demandcast.operators.history import drop_immature, usable_counts
from demandcast.operators.joins import join_group_values
from demandcast.operators.model import fit_series, lagged_anchors
from demandcast.operators.seasonal import covered_months_of_year
from demandcast.operators.timeline import build_timeline, project
from demandcast.operators.years import (
    annualise,
    month_bits_from,
    mask_months,
    first_month,
    immature_bits,
    last_month,
    last_observed_month,
)
from demandcast.session import materialise


@dataclass(frozen=True)
class Forecast:
    """A fitted model (one row per series) and its derived tables, all lazily evaluated."""

    model: DataFrame
    keys: Sequence[str]
    horizon: MonthSpan
    pool_keys: Sequence[str] | None = None

    def materialised(self) -> Forecast:
        """Materialise the model so that several tables can be derived without rescanning input."""
        return replace(self, model=materialise(self.model, "model"))

    def workings(self) -> DataFrame:
        """Return the monthly forecast with all of its intermediate factors."""
        return project(self.model, self.horizon)

    def monthly(self) -> DataFrame:
        """Return ``method`` and ``forecast`` per series and horizon month.

        Months of year that are absent from a series' history are omitted.
        """
        return self.workings().select(*self.keys, "month_start", "method", "forecast")

    def totals(self, *passthrough_cols: str) -> DataFrame:
        """Return each series' ``total`` over the horizon, with the model's ``passthrough_cols``."""
        grouped = self.workings().groupBy(*self.keys, *passthrough_cols)
        return grouped.agg(try_sum("forecast").alias("total"))

    def timeline(self) -> DataFrame:
        """Return each series' baseline before growth, from its anchor to the end of the horizon."""
        return build_timeline(self.model, self.horizon).select(
            *self.keys,
            "month_start",
            "phase",
            "anchor_actual",
            "seasonal_mean",
            "ratio",
            "base",
        )

    def uplifts(self) -> DataFrame:
        """Return ``growth`` and ``uplift`` per horizon year and series (or pool, if pooled)."""
        if self.pool_keys is None:
            group_keys = self.keys
            count_col = "n_ratios"
            growth_df = self.model
        else:
            group_keys, count_col = self.pool_keys, "n_series"
            growth_df = self.model.groupBy(*group_keys).agg(
                count("*").alias("n_series"),
                F.max("growth").alias("growth"),
                F.max("growth_defaulted").alias("growth_defaulted"),
            )
        return uplift_table(growth_df, self.horizon).select(
            *group_keys, "cal_year", count_col, "growth", "growth_defaulted", "uplift"
        )


def history_years(
    counts: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    lags: Sequence[ReportingLag] = (),
) -> DataFrame:
    """Return the training history of a run, with one row per series and year."""
    return annualise(drop_immature(usable_counts(counts, keys, config), lags), keys)


def _fit_forecast(
    yearly: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    pool_keys: Sequence[str] | None,
    lags: Sequence[ReportingLag],
) -> Forecast:
    model = fit_series(
        yearly, keys, lagged_anchors(config.anchor_month, lags), pool_keys=pool_keys
    )
    return Forecast(model, keys, config.horizon, pool_keys)


def forecast_demand(
    counts: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    *,
    pool_keys: Sequence[str] | None = None,
    lags: Sequence[ReportingLag] = (),
) -> Forecast:
    """Forecast every series in ``counts``.

    Growth is estimated per series, or per pool if ``pool_keys`` is given. ``lags`` identifies the
    series whose latest month is dropped in favour of an earlier anchor.
    """
    return _fit_forecast(
        history_years(counts, keys, config, lags), keys, config, pool_keys, lags
    )


def forecast_as_of(
    yearly: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    *,
    pool_keys: Sequence[str] | None = None,
    lags: Sequence[ReportingLag] = (),
) -> Forecast:
    """Like ``forecast_demand``, but reuse ``history_years`` output to avoid another scan.

    ``yearly`` may come from this run or a later one; months not yet available are masked out.
    """
    unavailable_bits = month_bits_from(lit(config.run_month)).bitwiseOR(
        immature_bits(lags)
    )
    return _fit_forecast(
        mask_months(yearly, unavailable_bits), keys, config, pool_keys, lags
    )


def forecast_from_latest_month(
    counts: DataFrame,
    keys: Sequence[str],
    pool_keys: Sequence[str],
    config: ForecastConfig,
    lags: Sequence[ReportingLag] = (),
) -> Forecast:
    """Build a pooled forecast that anchors each pool on its latest reported month.

    A pool that reports late can then still be chained. With the common anchor, all of its series
    would fall back to their seasonal means.
    """
    yearly = history_years(counts, keys, config, lags)
    anchored = join_group_values(
        yearly, last_observed_month(yearly, pool_keys), pool_keys, keys
    )
    model = fit_series(
        anchored,
        keys,
        col("last_month"),
        pool_keys=pool_keys,
        covered=covered_months_of_year(yearly),
    )
    return Forecast(model, keys, config.horizon, pool_keys)


def forecast_diagnostics(
    counts: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Return one row per series with its history coverage, forecast method and deciding inputs."""
    history_aggs = [
        first_month().alias("first_month"),
        last_month().alias("last_month"),
        F.sum("n_months").alias("n_months"),
        count("*").alias("n_years"),
    ]
    yearly = history_years(counts, keys, config)
    return fit_series(
        yearly, keys, lit(config.anchor_month), extra=history_aggs
    ).select(
        *keys,
        "first_month",
        "last_month",
        "n_months",
        "n_years",
        count_cells("seasonal_means").alias("n_moys"),
        "anchor_actual",
        array_join("missing_moys", ",").alias("missing_moys"),
        "method",
        "growth_defaulted",
    )
