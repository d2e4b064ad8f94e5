"""Estimate how a site's demand would be redistributed if it closed.

Visits to the closed site are split across the other sites in proportion to the visits those sites
receive from the same family practice. The caller supplies a short list of sites, so per-site values
are stored as array elements, and only practices and months are rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from demandcast.config import MonthSpan
from demandcast.functions.periods import month_spine


def compute_diversion_shares(
    visits: DataFrame, sites: Sequence[str], fallback: str
) -> DataFrame:
    """Compute the ``share`` of each ``closed_site``'s visits diverted to each ``receiving_site``.

    ``visits`` must have ``site`` and ``practice_id`` columns. A closure is simulated for every
    site except ``fallback``. The fallback site receives visits whose practice is unknown or uses
    no other site, and gets the full share if the closed site has no visits.
    """
    site_counts = array(*(count_if(col("site") == site) for site in sites)).alias(
        "visits"
    )
    practice_visits = visits.groupBy("practice_id").agg(site_counts)

    def visit_count(site: str) -> Column:
        return col("visits")[sites.index(site)]

    def build_share_struct(closed: str, receiving: str) -> Column:
        other_site_visits = sum(visit_count(site) for site in sites if site != closed)
        practice_share = when(
            isnotnull("practice_id"),
            try_divide(visit_count(receiving), other_site_visits),
        )
        default_share = lit(float(receiving == fallback))
        diverted_visits = F.sum(
            visit_count(closed) * coalesce(practice_share, default_share)
        )
        return struct(
            lit(closed).alias("closed_site"),
            lit(receiving).alias("receiving_site"),
            coalesce(
                try_divide(diverted_visits, F.sum(visit_count(closed))), default_share
            ).alias("share"),
        )

    site_pairs = [
        build_share_struct(closed, receiving)
        for closed in sites
        for receiving in sites
        if closed not in (fallback, receiving)
    ]
    return practice_visits.agg(array(*site_pairs).alias("pairs")).select(
        inline("pairs")
    )


def forecast_diverted_demand(
    forecast: DataFrame, shares: DataFrame, sites: Sequence[str], horizon: MonthSpan
) -> DataFrame:
    """Forecast monthly demand at the receiving site for each site pair in ``shares``.

    ``expected`` is the receiving site's plan (``baseline``) plus its share of the closed site's
    plan (``displaced``). A site's plan is the sum of its ``forecast`` rows for the month, or 0 if
    there are none.
    """
    months = forecast.sparkSession.range(1, numPartitions=1).select(
        explode(month_spine(horizon.first, horizon.last)).alias("month_start")
    )
    site_totals = [
        zeroifnull(F.sum(when(col("site") == s, col("forecast")))) for s in sites
    ]
    plans = (
        forecast.unionByName(months, allowMissingColumns=True)
        .groupBy("month_start")
        .agg(map_from_arrays(lit(list(sites)), array(*site_totals)).alias("plans"))
    )
    site_pairs = shares.agg(collect_list(struct(*shares.columns))).scalar()
    return (
        plans.withColumn("pairs", site_pairs)
        .select("month_start", "plans", inline("pairs"))
        .selectExpr(
            "closed_site",
            "receiving_site",
            "month_start",
            "plans[closed_site] AS displaced",
            "plans[receiving_site] AS baseline",
            "share",
        )
        .withColumn("expected", expr("baseline + displaced * share"))
    )
