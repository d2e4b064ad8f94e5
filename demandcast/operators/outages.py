"""Apply closures from a rules table, which may be as large as the history itself.

A rule has a ``provider_id``, a ``specialty`` (null for the whole provider), a ``first_month`` and
a ``last_month`` (null while still closed). Rules are aggregated to one bitmask of closed months per
service and year and applied with equi-joins, so overlapping rules never cause join fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    date_sub,
    explode,
    isnull,
    least,
    lit,
    year,
    zeroifnull,
)

from demandcast.functions.periods import month_spine, shift_month
from demandcast.operators.years import mask_months, month_bit


def closed_months(rules: DataFrame, until: date) -> DataFrame:
    """Build a ``bits`` mask of closed months up to ``until`` per provider, specialty and year.

    A rule with a null provider or start, or one that ends before it starts, matches nothing.
    """
    start = shift_month(date_sub("first_month", 1), 1)
    end = least("last_month", lit(until))
    return (
        rules.withColumn("month_start", explode(month_spine(start, end)))
        .groupBy("provider_id", "specialty", year("month_start").alias("cal_year"))
        .agg(bit_or(month_bit("month_start")).alias("bits"))
    )


def attach_outages(df: DataFrame, rules: DataFrame, until: date) -> DataFrame:
    """Add ``closed_bits``, the bitmask of closed months for each row's service and ``cal_year``."""
    masks = closed_months(rules, until)
    service_masks = masks.withColumnRenamed("bits", "_service")
    provider_masks = masks.filter(isnull("specialty")).select(
        "provider_id", "cal_year", col("bits").alias("_all")
    )
    closed_bits = zeroifnull("_service").bitwiseOR(zeroifnull("_all"))
    return (
        df.join(service_masks, ["provider_id", "specialty", "cal_year"], "left")
        .join(provider_masks, ["provider_id", "cal_year"], "left")
        .select(*df.columns, closed_bits.alias("closed_bits"))
    )


def flag_outages(monthly: DataFrame, rules: DataFrame, until: date) -> DataFrame:
    """Add a ``closed`` flag, true if any rule matches, to rows for months up to ``until``."""
    joined = attach_outages(
        monthly.withColumn("cal_year", year("month_start")), rules, until
    )
    is_closed = col("closed_bits").bitwiseAND(month_bit("month_start")) != 0
    return joined.select(*monthly.columns, is_closed.alias("closed"))


def exclude_outages(yearly: DataFrame, rules: DataFrame, until: date) -> DataFrame:
    """Mask out closed months from yearly rows. The input must not extend past ``until``."""
    joined = attach_outages(yearly, rules, until)
    return mask_months(joined, col("closed_bits")).drop("closed_bits")
