"""Fit the forecast model, producing one row of parameters per series."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, year

from demandcast.config import ReportingLag
from demandcast.functions.cells import get_cell_for_date
from demandcast.functions.codes import first_match
from demandcast.operators.growth import growth_columns, pooled_growth, yearly_ratios
from demandcast.operators.joins import join_group_values
from demandcast.operators.seasonal import (
    covered_months_of_year,
    season_coverage,
    seasonal_means,
)

CHAIN = "chain"
MEAN_NO_ANCHOR = "mean_no_anchor"
MEAN_INCOMPLETE = "mean_incomplete"


def lagged_anchors(anchor_month: date, lags: Iterable[ReportingLag] = ()) -> Column:
    """Return each series' anchor month: ``anchor_month``, or earlier if a reporting lag applies."""
    return first_match(
        ((lag.applies(), lag.anchor_month) for lag in lags), anchor_month
    )


def anchors(anchor: Column) -> list[Column]:
    """Return aggregates over yearly rows for ``anchor_month`` and the actual in that month.

    If the anchor month is missing, ``anchor_actual`` is null; it is not forward-filled.
    """
    actual = when(col("cal_year") == year(anchor), get_cell_for_date("cells", anchor))
    return [F.max(anchor).alias("anchor_month"), F.max(actual).alias("anchor_actual")]


def fit_series(
    yearly: DataFrame,
    keys: Sequence[str],
    anchor: Column,
    *,
    pool_keys: Sequence[str] | None = None,
    covered: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Fit each series' ``seasonal_means``, ``anchor_actual``, ``growth`` and ``method``.

    A series is chained from its anchor if it has an anchor value and data for every ``covered``
    month of year (by default, those present in any series in ``yearly``). Otherwise it falls back
    to its seasonal means. If ``pool_keys``, a subset of ``keys``, is given, growth is estimated per
    pool. ``extra`` lists additional aggregates over the yearly rows.
    """
    aggs = [seasonal_means(), *anchors(anchor), *extra]
    if pool_keys is None:
        series_df = (
            yearly_ratios(yearly, keys).groupBy(*keys).agg(*aggs, *growth_columns())
        )
    elif pool_keys and set(pool_keys) <= set(keys):
        growth_df = pooled_growth(yearly, pool_keys)
        series_df = join_group_values(
            yearly.groupBy(*keys).agg(*aggs), growth_df, pool_keys, keys
        )
    else:
        raise ValueError(
            f"pool keys {list(pool_keys)} must be some of the keys {list(keys)}"
        )

    method = first_match(
        [(isnull("anchor_actual"), MEAN_NO_ANCHOR), (col("complete"), CHAIN)],
        MEAN_INCOMPLETE,
    )
    covered = covered_months_of_year(yearly) if covered is None else covered
    return season_coverage(series_df, covered).withColumns(
        {
            "method": method,
            "anchor_mean": get_cell_for_date("seasonal_means", "anchor_month"),
        }
    )
