"""Project fitted series into future months.

Each fitted row contains its own seasonal means, anchor and growth, so every step here is a narrow
transformation. No join or shuffle is needed, regardless of horizon length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    transform,
    try_divide,
    when,
    year,
)

from demandcast.config import MonthSpan, add_months
from demandcast.functions.cells import get_cell_for_date
from demandcast.functions.codes import first_match
from demandcast.functions.periods import month_spine
from demandcast.functions.values import truncate_to_bigint
from demandcast.operators.growth import compound_uplift
from demandcast.operators.model import CHAIN
from demandcast.operators.seasonal import attach_profile, seasonal_ratios

ANCHOR_PHASE = "Current Position"
INTERIM_PHASE = "Interim Period"
HORIZON_PHASE = "Forecast Period"


def interim_months(anchor: Column | str, horizon: MonthSpan) -> Column:
    """Return a possibly empty array of the months strictly between the anchor and the horizon."""
    return month_spine(F.add_months(anchor, 1), add_months(horizon.first, -1))


def expand_series(series: DataFrame, months: Column) -> DataFrame:
    """Explode the ``months`` array into one row per month, adding ``month_start`` and ``moy``."""
    exploded = series.withColumn("month_start", explode(months))
    return exploded.withColumn("moy", F.month("month_start"))


def chain_forecast(seasonal_mean: Column) -> Column:
    """Scale the anchor actual by the chained seasonal ratios up to the target month.

    The product of the intermediate ratios simplifies to ``seasonal_mean / anchor_mean``.
    """
    return try_divide(col("anchor_actual") * seasonal_mean, "anchor_mean")


def fallback_forecast(seasonal_mean: Column) -> Column:
    """Return the chained forecast for chain-method series, otherwise the seasonal mean."""
    return when(col("method") == CHAIN, chain_forecast(seasonal_mean)).otherwise(
        seasonal_mean
    )


def base_path(model: DataFrame, months: Column) -> DataFrame:
    """Compute ``base``, the demand before growth, for the ``months`` that have a seasonal mean."""
    with_profile = attach_profile(expand_series(model, months))
    return with_profile.withColumn("base", fallback_forecast(col("seasonal_mean")))


def apply_uplift(base_df: DataFrame, first_year: Column | int) -> DataFrame:
    """Add each year's ``uplift`` and ``forecast``, the truncated product of base and uplift."""
    with_uplift = base_df.withColumn(
        "uplift", compound_uplift(year("month_start"), first_year)
    )
    return with_uplift.withColumn(
        "forecast", truncate_to_bigint(col("base") * col("uplift"))
    )


def project(model: DataFrame, horizon: MonthSpan) -> DataFrame:
    """Forecast every series over the horizon, keeping the intermediate factor columns."""
    base_df = base_path(model, month_spine(horizon.first, horizon.last))
    return apply_uplift(base_df, horizon.first.year)


def horizon_cells(horizon: MonthSpan) -> Column:
    """Return an array of forecasts, one per horizon month, null where there is no seasonal mean."""

    def forecast_month(month: Column) -> Column:
        base = fallback_forecast(get_cell_for_date("seasonal_means", month))
        return truncate_to_bigint(
            base * compound_uplift(year(month), horizon.first.year)
        )

    return transform(month_spine(horizon.first, horizon.last), forecast_month)


def build_timeline(model: DataFrame, horizon: MonthSpan) -> DataFrame:
    """Build each series' base forecast from its anchor month to the end of the horizon.

    Rows are labelled by ``phase``. ``anchor_actual`` is set only on the anchor row, which is
    dropped if the series has no actual for that month.
    """
    is_anchor_month = col("month_start") == col("anchor_month")
    phase = first_match(
        [(is_anchor_month, ANCHOR_PHASE), (horizon.contains(), HORIZON_PHASE)],
        INTERIM_PHASE,
    )
    base_df = base_path(model, month_spine(col("anchor_month"), horizon.last))
    return seasonal_ratios(
        base_df.filter(~is_anchor_month | isnotnull("anchor_actual"))
    ).withColumns(
        {"phase": phase, "anchor_actual": when(is_anchor_month, col("anchor_actual"))}
    )


def clip_to_horizon(timeline: DataFrame, horizon: MonthSpan) -> DataFrame:
    """Drop the anchor and interim rows, which are never published."""
    return timeline.filter(horizon.contains())
