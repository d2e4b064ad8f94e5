"""Management summaries of a forecast: multi-level rollups and drivers of demand growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    try_sum,
    when,
)

from demandcast.config import ForecastConfig
from demandcast.functions.cells import map_cells, sum_into_cells
from demandcast.functions.codes import first_match
from demandcast.functions.periods import (
    financial_month,
    financial_year,
    financial_year_start,
)
from demandcast.functions.values import widen_to_decimal
from demandcast.operators.forecast import Forecast
from demandcast.operators.model import CHAIN, fit_series
from demandcast.operators.ranking import top_per_group
from demandcast.operators.years import total_within


def compute_financial_year_totals(
    forecast: Forecast, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the total, series count and peak month per financial year and named grouping set.

    Pre-aggregating to one row per series and year cuts the input to the grouping sets twelvefold.
    """
    keys = list(forecast.keys)
    series_years = (
        forecast.monthly()
        .withColumns({"fin_year": financial_year(), "fin_month": financial_month()})
        .groupBy(*keys, "fin_year")
        .agg(
            sum_into_cells("forecast", "fin_month").alias("cells"),
            try_sum("forecast").alias("total"),
            F.min("fin_month").alias("earliest"),
        )
    )

    def compute_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    level_name = first_match(
        (grouping_id() == compute_grouping_id(level_keys), name)
        for name, level_keys in levels.items()
    )
    overflowed = isnull("total") & isnotnull(array_max("cells"))
    grouping_sets = [["fin_year", *level_keys] for level_keys in levels.values()]
    totals = series_years.groupingSets(grouping_sets, "fin_year", *keys).agg(
        level_name.alias("plan_level"),
        when(~bool_or(overflowed), try_sum("total")).alias("forecast_total"),
        count("*").alias("n_series"),
        map_cells("try_sum({cell})").alias("months"),
        F.min("earliest").alias("earliest"),
    )
    peak = array_max("months")
    months_to_peak = (
        coalesce(array_position("months", peak).cast("int"), "earliest") - 1
    )
    return totals.select(
        "plan_level",
        *keys,
        "fin_year",
        "forecast_total",
        "n_series",
        add_months(financial_year_start("fin_year"), months_to_peak).alias(
            "peak_month"
        ),
        peak.alias("peak_total"),
    )


def find_top_growth_series(
    years: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    group_key: str,
    limit: int,
) -> DataFrame:
    """Return the top series per ``group_key`` by planned increase over the last twelve months.

    Only series using the chain method are ranked, as a fallback does not reflect recent demand.
    """
    recent_total = total_within(config.recent_year).alias("recent_total")
    model = fit_series(years, keys, lit(config.anchor_month), extra=[recent_total])
    chained = Forecast(model.filter(col("method") == CHAIN), keys, config.plan_year)
    increases = chained.totals("recent_total").withColumns(
        {"planned_total": col("total"), "increase": col("total") - col("recent_total")}
    )
    other_keys = [key for key in keys if key != group_key]
    top_series = top_per_group(
        increases, [group_key], [desc("increase"), *other_keys], limit
    )
    return top_series.select(
        group_key, "place", *other_keys, "recent_total", "planned_total", "increase"
    )


def build_plan_bridge(
    years: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    config: ForecastConfig,
) -> DataFrame:
    """Decompose the change from the last twelve months to the plan year's total, per group.

    ``dormant_effect`` is the base of series with no recent demand, which the model still
    forecasts. ``level_effect`` is the base minus recent demand for the remaining series, and
    ``growth_effect`` is the contribution of uplifts and truncation.
    """
    recent_total = total_within(config.recent_year).alias("recent")
    model = fit_series(years, keys, lit(config.anchor_month), extra=[recent_total])
    series_totals = (
        Forecast(model, keys, config.plan_year)
        .workings()
        .groupBy(*keys, "recent")
        .agg(
            F.sum("base").alias("base"),
            F.sum(widen_to_decimal("forecast")).alias("planned"),
        )
    )
    return series_totals.groupBy(*group_keys).agg(
        count_if(col("recent") == 0).alias("n_dormant"),
        F.sum("recent").alias("recent_total"),
        expr("sum(if(recent = 0, base, 0)) AS dormant_effect"),
        expr("sum(if(recent = 0, 0, base - recent)) AS level_effect"),
        expr("sum(planned - base) AS growth_effect"),
        F.sum("planned").try_cast("bigint").alias("planned_total"),
    )
