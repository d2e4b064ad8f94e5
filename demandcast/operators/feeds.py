"""Transform event feeds into monthly counts. Every step also supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, trunc

from demandcast.functions.codes import all_of
from demandcast.functions.periods import timestamp_ntz_literal


def conform_feed(
    feed_df: DataFrame,
    columns: Mapping[str, Column | str],
    constants: Mapping[str, object],
) -> DataFrame:
    """Project a feed to the common schema: literal ``constants``, then aliased ``columns``."""
    aliased = [
        (col(source) if isinstance(source, str) else source).alias(name)
        for name, source in columns.items()
    ]
    return feed_df.select(
        *(lit(value).alias(name) for name, value in constants.items()), *aliased
    )


def filter_cohort(events: DataFrame, *conditions: Column) -> DataFrame:
    """Keep the events that satisfy all conditions. A null condition is treated as false."""
    return events.filter(all_of(conditions))


def filter_loaded_between(
    df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep the rows with ``loaded_ts`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    if start is not None:
        df = df.filter(col("loaded_ts") >= timestamp_ntz_literal(start))
    if end is not None:
        df = df.filter(col("loaded_ts") < timestamp_ntz_literal(end))
    return df


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name without deduplicating, so a visit in two feeds counts twice."""
    return reduce(lambda acc, df: acc.unionByName(df), feeds)


def join_calendar(
    events: DataFrame, calendar: DataFrame | None, date_col: str
) -> DataFrame:
    """Add ``month_start`` by looking up the date of ``date_col`` in ``calendar``.

    Dates missing from the calendar, such as placeholder dates, get a null month. If ``calendar``
    is None, the date is truncated to the start of its month.
    """
    if calendar is None:
        return events.withColumn("month_start", trunc(date_col, "month"))
    dates = calendar.select(col("cal_date").alias("_day"), "month_start")
    return events.join(dates, col(date_col).cast("date") == col("_day"), "left").drop(
        "_day"
    )


def join_lookup(events: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join a lookup table. Unmatched events get nulls; duplicate lookup keys fan out."""
    return events.join(lookup, join_key, "left")


def monthly_counts(
    events: DataFrame, keys: Sequence[str], measure: str = "actual"
) -> DataFrame:
    """Count events by ``month_start`` and ``keys``. Null months and keys form their own groups.

    Partial aggregation runs before the shuffle, so shuffle size does not depend on how many events
    share a key.
    """
    return events.groupBy("month_start", *keys).agg(count("*").alias(measure))
