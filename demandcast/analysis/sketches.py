"""Approximate aggregations over raw events, using mergeable sketches and sampling.

Each makes a single pass and shuffles a fixed-size summary per task and group, regardless of the
group's row count or cardinality.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from demandcast.functions.periods import financial_year, financial_year_start

ALL_SITES = "All"


def estimate_distinct_patients(
    attendances: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count attendances and approximate distinct patients per site and overall, by month and year.

    HyperLogLog sketches are built from the events at site-month grain and merged for the rollups.
    The standard error is about 0.8% at 14 bits.
    """
    monthly_sketches = (
        attendances.dropna(subset=["site", "month_start", "patient_id"])
        .groupBy("site", "month_start")
        .agg(
            count("*").alias("attendances"),
            hll_sketch_agg("patient_id", precision_bits).alias("sketch"),
        )
    )
    period_by_grain = create_map(
        lit("month"), "month_start", lit("year"), financial_year_start(financial_year())
    )
    return (
        monthly_sketches.withColumn("site", explode(array("site", lit(ALL_SITES))))
        .select("*", explode(period_by_grain).alias("grain", "period_start"))
        .groupBy("site", "grain", "period_start")
        .agg(
            F.sum("attendances").alias("attendances"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
    )


def estimate_stay_quantiles(admissions: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate completed stay length quantiles per specialty and year, to 1/accuracy rank error."""
    stay_minutes = expr("(discharge_ts - admit_ts) DIV INTERVAL 1 MINUTE")
    quantiles = percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        admissions.dropna(subset=["month_start", "specialty"])
        .filter(col("discharge_ts") >= col("admit_ts"))
        .withColumn("minutes", stay_minutes)
        .groupBy("specialty", year("month_start").alias("cal_year"))
        .agg(
            count("*").alias("n_stays"),
            F.max("minutes").alias("max_minutes"),
            *(
                quantiles[i].alias(f"p{percentile}_minutes")
                for i, percentile in enumerate((50, 90, 99))
            ),
        )
    )


def find_busiest_practices(
    attendances: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find practices with at least ``min_share`` of a site's attendances, using a top-k sketch.

    The sketch is sized to keep its error under 5% of that share, and the threshold is set 10%
    below the share to avoid false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(100 / min_share)
    sketch = call_function(
        "approx_top_k", col("practice_id"), lit(top_k), lit(max_tracked)
    )
    return (
        attendances.dropna(subset=["site", "practice_id"])
        .groupBy("site")
        .agg(count("*").alias("site_total"), sketch.alias("busiest"))
        .select(
            "site", "site_total", inline("busiest").alias("practice_id", "attendances")
        )
        .filter(col("attendances") >= col("site_total") * threshold)
        .select("site", "practice_id", "site_total", "attendances")
    )


def sample_spells(
    episodes: DataFrame, sampling_factor: int, seed: int = 0
) -> DataFrame:
    """Sample about one in ``sampling_factor`` spells, keeping all episodes of each.

    Sampling uses a hash of ``spell_id``, so it is deterministic and needs no shuffle.
    """
    uniform_hash = xxhash64("spell_id", lit(seed)) / 2.0**64 + 0.5
    return episodes.filter(uniform_hash <= 1 / sampling_factor)


def estimate_from_sample(admissions: DataFrame, sampling_factor: int) -> DataFrame:
    """Estimate yearly admissions per stay class by scaling up the sample counts."""
    return (
        admissions.filter(isnotnull("month_start"))
        .groupBy("stay_class", year("month_start").alias("cal_year"))
        .agg(
            count("*").alias("sampled"),
            (count("*") * sampling_factor).alias("estimate"),
        )
    )
