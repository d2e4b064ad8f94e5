"""Breaking forecasts down into what is planned with: specialties, days and beds.

Totals are shared by the largest-remainder rule, in exact integer arithmetic: everyone gets their
quota rounded down, and the units left over go to the largest remainders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    isnotnull,
    last_day,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from demandcast.config import ForecastConfig, MonthSpan
from demandcast.functions.values import widen_to_decimal
from demandcast.operators.forecast import Forecast
from demandcast.operators.joins import join_group_values
from demandcast.operators.model import fit_series
from demandcast.operators.ranking import add_group_row_number
from demandcast.operators.years import sum_years, total_within


def _with_quotas(shares: DataFrame, total: str) -> DataFrame:
    """Split ``total * weight / weight_sum`` into a whole ``quota`` and a ``remainder``."""
    product = widen_to_decimal(total) * widen_to_decimal("weight")
    divisor = widen_to_decimal("weight_sum")
    return shares.withColumns(
        {
            "quota": call_function("div", product, divisor),
            "remainder": (product % divisor).cast("bigint"),
        }
    )


def _quota_with_extra_unit(rank: Column, left_over: Column) -> Column:
    return col("quota") + (rank <= left_over).cast("bigint")


def allocate_top_down(
    years: DataFrame,
    keys: Sequence[str],
    pool_keys: Sequence[str],
    config: ForecastConfig,
) -> DataFrame:
    """Forecast each pool as one series, and share that out by its members' last twelve months.

    Members without demand in those months get no row. Equal remainders go by key order.
    """
    pools = list(pool_keys)
    recent = total_within(config.recent_year)
    model = fit_series(
        sum_years(years, pools),
        pools,
        lit(config.anchor_month),
        extra=[recent.alias("weight_sum")],
    )
    weights = years.groupBy(*keys).agg(recent.alias("weight")).filter(col("weight") > 0)
    members = Forecast(
        join_group_values(weights, model, pools, keys), keys, config.horizon
    )
    shares = members.workings().select(
        *keys,
        "month_start",
        col("forecast").alias("pool_forecast"),
        "weight",
        "weight_sum",
    )
    quotas = _with_quotas(shares, "pool_forecast")

    order = [desc("remainder"), *(key for key in keys if key not in pools)]
    ranked = add_group_row_number(
        quotas, [*pools, "month_start"], order, summed=["quota"]
    )
    left_over = col("pool_forecast") - col("group_quota")
    allocated = _quota_with_extra_unit(col("row_no"), left_over).alias("allocated")
    return ranked.select(*keys, "month_start", "pool_forecast", "weight", allocated)


def get_full_weeks_before(day: date, n_weeks: int = 52) -> tuple[date, date]:
    """The first Monday and last Sunday of the latest whole weeks that end before ``day``."""
    monday = day - timedelta(days=day.weekday())
    return monday - timedelta(weeks=n_weeks), monday - timedelta(days=1)


def allocate_to_days(
    forecast: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    weeks: tuple[date, date],
) -> DataFrame:
    """Share each monthly forecast among its days by the series' weekday pattern in ``weeks``.

    A day weighs one more than the events on its weekday, so a series without recent events is
    spread evenly. Equal remainders go to the earlier day.
    """
    per_weekday = [
        count_if(F.weekday("arrival_date") == weekday) for weekday in range(7)
    ]
    patterns = (
        events.filter(col("arrival_date").between(*weeks))
        .groupBy(*keys)
        .agg(array(*per_weekday).alias("pattern"))
    )
    month = Window.partitionBy(*keys, "month_start")
    days = (
        forecast.join(patterns, list(keys), "left")
        .withColumn("day", explode(sequence(lit(1), F.day(last_day("month_start")))))
        .withColumn("plan_date", date_add("month_start", col("day") - 1))
        .withColumn("weight", zeroifnull(get("pattern", F.weekday("plan_date"))) + 1)
        .withColumn("weight_sum", F.sum("weight").over(month))
    )
    rank = row_number().over(month.orderBy(desc("remainder"), "plan_date"))
    attendances = _quota_with_extra_unit(
        rank, col("forecast") - F.sum("quota").over(month)
    )
    return _with_quotas(days, "forecast").select(
        *keys, "plan_date", "weight", attendances.alias("attendances")
    )


def aggregate_monthly_stays(admissions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Monthly counts of admissions, along with ``n_stays`` that have ended and their ``nights``."""
    ended = col("discharge_ts") >= col("admit_ts")
    nights = when(ended, datediff("discharge_ts", "admit_ts"))
    return admissions.groupBy("month_start", *keys).agg(
        count("*").alias("actual"),
        count(nights).alias("n_stays"),
        F.sum(nights).alias("nights"),
    )


def forecast_occupied_beds(
    forecast: DataFrame, stays: DataFrame, typical: MonthSpan
) -> DataFrame:
    """Turn each specialty's forecast admissions into the beds that they fill on an average day.

    Lengths of stay are those of the ``typical`` months; a specialty without any takes the mean
    of all specialties.
    """
    lengths = (
        stays.filter(typical.contains() & isnotnull("specialty"))
        .groupBy("specialty")
        .agg(F.sum("n_stays").alias("n_stays"), F.sum("nights").alias("nights"))
    )
    overall = lengths.agg(try_divide(F.sum("nights"), F.sum("n_stays"))).scalar()
    mean_nights = coalesce(try_divide("nights", "n_stays"), overall)
    beds = col("forecast") * col("mean_nights") / F.day(last_day("month_start"))
    return (
        forecast.join(lengths, "specialty", "left")
        .withColumns({"mean_nights": mean_nights, "n_stays": zeroifnull("n_stays")})
        .select("specialty", "month_start", "forecast", "n_stays", "mean_nights")
        .withColumn("beds", beds)
    )
