"""Data quality audits that detect periods of history that would bias the model.

Windows are partitioned by series, so partition size is bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    posexplode,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from demandcast.config import ForecastConfig
from demandcast.functions.periods import (
    to_month_index,
    calendar_months_between,
    from_month_index,
)
from demandcast.functions.values import evaluate_once
from demandcast.operators.growth import aggregate_pool_years, yearly_ratios
from demandcast.operators.history import usable_counts
from demandcast.operators.joins import join_group_values
from demandcast.operators.outages import flag_outages
from demandcast.operators.ranking import order_statistics
from demandcast.operators.years import annualise, first_month, explode_to_months
from demandcast.session import materialise


def find_history_gaps(
    history: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Return each range of missing months between a series' first month and the run month.

    Excluded years do not count as missing and do not split a gap.
    """
    excluded_years = config.excluded_years
    cutoff_month = config.run_month
    if cutoff_month.year in excluded_years:
        cutoff_month = cutoff_month.replace(month=1)
    cutoff_index = to_month_index(lit(cutoff_month), excluded_years)
    indexed = history.withColumn(
        "number", to_month_index("month_start", excluded_years)
    )
    next_index = lead("number").over(Window.partitionBy(*keys).orderBy("number"))
    gaps = indexed.withColumn("next_number", coalesce(next_index, cutoff_index))
    gap_start = col("number") + 1
    gap_end = col("next_number")
    return gaps.filter(gap_end > gap_start).select(
        *keys,
        from_month_index(gap_start, excluded_years).alias("first_month"),
        from_month_index(gap_end - 1, excluded_years).alias("last_month"),
        (gap_end - gap_start).cast("bigint").alias("n_months"),
        (gap_end == cutoff_index).alias("still_open"),
    )


def find_low_activity_spans(
    history: DataFrame,
    rules: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
    *,
    min_median: float = 10,
    low_share: float = 0.25,
    min_months: int = 3,
) -> DataFrame:
    """Find spans of months far below a series' median and flag those matching a closure rule.

    Unlike the model, this zero-fills missing months within a series, because a closed service
    often submits no data. Series with a median below ``min_median`` are skipped as too low-volume.
    """
    excluded_years = config.excluded_years
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("number")
    eligible = (
        history.withColumn("number", to_month_index("month_start", excluded_years))
        .withColumns(
            {
                "until": coalesce(lead("number").over(ordered_window) - 1, "number"),
                "median_actual": median("actual").over(series_window),
            }
        )
        .filter(col("median_actual") >= min_median)
    )
    zero_filled = eligible.select(
        *keys,
        "median_actual",
        "actual",
        posexplode(sequence("number", "until")).alias("months_absent", "number"),
    ).withColumn("actual", when(col("months_absent") == 0, col("actual")).otherwise(0))
    low_months = zero_filled.filter(
        col("actual") < col("median_actual") * low_share
    ).withColumns(
        {
            "span": col("number") - row_number().over(ordered_window),
            "month_start": from_month_index(col("number"), excluded_years),
        }
    )
    return (
        flag_outages(low_months, rules, config.anchor_month)
        .groupBy(*keys, "span")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("n_months"),
            F.sum("actual").alias("actual_total"),
            F.max("median_actual").alias("median_actual"),
            bool_or("closed").alias("on_record"),
        )
        .filter(col("n_months") >= min_months)
        .drop("span")
    )


def find_abnormal_years(
    years: DataFrame, keys: Sequence[str], group_key: str
) -> DataFrame:
    """Compare series totals with the adjacent years, per ``group_key`` value and year.

    A series needs three consecutive complete years. It is low below 80% of the adjacent years'
    mean and high above 125%; a year is abnormal if most series are low, or most are high.
    """
    year_window = Window.partitionBy(*keys).orderBy("cal_year")
    is_consecutive = (
        lead("cal_year").over(year_window) - lag("cal_year").over(year_window) == 2
    )
    adjacent_sum = lag("total").over(year_window) + lead("total").over(year_window)
    group_cols = [group_key, "cal_year"]
    eligible = materialise(
        years.filter(col("n_months") == 12)
        .select(
            *group_cols, "total", when(is_consecutive, adjacent_sum).alias("neighbours")
        )
        .filter(col("neighbours") > 0),
        "judged-years",
    )

    total = col("total")
    adjacent_total = col("neighbours")
    outlier_counts = eligible.groupBy(*group_cols).agg(
        count("*").alias("n_series"),
        count_if(total * 5 < adjacent_total * 2).alias("n_low"),
        count_if(total * 8 > adjacent_total * 5).alias("n_high"),
    )
    median_ranks = {
        "lower": lambda n: shiftright(n + 1, 1),
        "upper": lambda n: shiftright(n, 1) + 1,
    }
    ratios = eligible.withColumn("ratio", total * 2 / adjacent_total)
    medians = order_statistics(ratios, group_cols, "ratio", median_ranks)
    return outlier_counts.join(medians, group_cols).select(
        *outlier_counts.columns,
        ((col("lower") + col("upper")) / 2).alias("median_ratio"),
        (greatest("n_low", "n_high") * 2 > col("n_series")).alias("abnormal"),
    )


def find_cutover_months(years: DataFrame) -> DataFrame:
    """Return the first month of the current feed for each provider present in both feeds."""
    feed = col("feed")
    return (
        years.groupBy("provider_id", "feed")
        .agg(first_month().alias("first_month"))
        .groupBy("provider_id")
        .agg(
            F.min(when(feed == "current", col("first_month"))).alias("cutover_month"),
            bool_or(feed == "legacy").alias("had_legacy"),
        )
        .filter(col("had_legacy") & isnotnull("cutover_month"))
        .drop("had_legacy")
    )


def compute_cutover_level_shift(
    counts: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> DataFrame:
    """Compare the eleven months after a system cutover with the same months a year earlier.

    The cutover month is excluded because both systems report in it. It is detected from all
    counts, but only months in the run's training history are compared.
    """
    years = annualise(counts, [*keys, "feed"])
    with_cutover = join_group_values(
        years, find_cutover_months(years), ["provider_id"], keys
    )
    months = explode_to_months(with_cutover, [*keys, "cutover_month"])
    offset = col("offset")
    pairs = (
        usable_counts(months, keys, config)
        .withColumn(
            "offset",
            evaluate_once(calendar_months_between("cutover_month", "month_start")),
        )
        .filter(F.abs(offset).between(1, 11))
        .groupBy(*keys, "cutover_month", "moy")
        .agg(
            F.sum(when(offset < 0, col("actual"))).alias("before"),
            F.sum(when(offset > 0, col("actual"))).alias("after"),
        )
        .dropna(subset=["before", "after"])
    )
    totals = pairs.groupBy(*keys, "cutover_month").agg(
        count("*").alias("n_pairs"),
        F.sum("before").alias("total_before"),
        F.sum("after").alias("total_after"),
    )
    return totals.withColumn("ratio", try_divide("total_after", "total_before"))


def compute_like_for_like_growth(
    years: DataFrame, keys: Sequence[str], pool_keys: Sequence[str]
) -> DataFrame:
    """Compare each pool's yearly ratio with the ratio over series-months present in both years."""
    year_window = Window.partitionBy(*keys).orderBy("cal_year")
    month_pairs = arrays_zip(col("cells").alias("now"), col("earlier").alias("before"))
    join_keys = [*pool_keys, "cal_year", "previous_year"]
    matched_ratios = (
        years.withColumns(
            {
                "previous_year": lag("cal_year").over(year_window),
                "earlier": lag("cells").over(year_window),
            }
        )
        .select(*join_keys, inline(month_pairs))
        .dropna(subset=["now", "before"])
        .groupBy(*join_keys)
        .agg(
            count("*").alias("n_matched"),
            try_divide(F.sum("now"), F.sum("before")).alias("matched_ratio"),
        )
    )
    pooled_ratios = yearly_ratios(aggregate_pool_years(years, pool_keys), pool_keys)
    return (
        pooled_ratios.filter(isnotnull("previous_year"))
        .join(matched_ratios, join_keys, "left")
        .select(
            *join_keys,
            col("ratio").alias("pooled_ratio"),
            zeroifnull("n_matched").alias("n_matched"),
            "matched_ratio",
        )
    )
