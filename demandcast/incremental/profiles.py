"""Seasonal profiles that are updated incrementally on each run without rereading the history.

The state per series and month of year is a total and the list of contributing years. This
distinguishes a late-arriving count for a known month, which only adds to the total, from a new
month. An open month is kept in a separate row, marked by ``waiting_for``, until a run after it
has closed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    isnull,
    size,
    when,
    year,
)

from demandcast.config import ForecastConfig
from demandcast.operators.feeds import filter_loaded_between
from demandcast.operators.history import drop_unkeyed, exclude_years
from demandcast.operators.years import series_history
from demandcast.sources.store import TableStore, Transaction

PROFILE_TABLE = "profile"


def _merge_new_counts(
    tables: Transaction,
    new_counts: DataFrame,
    keys: Sequence[str],
    config: ForecastConfig,
) -> None:
    valid_df = exclude_years(drop_unkeyed(new_counts, keys), config.excluded_years)
    updates_df = series_history(valid_df, keys).select(
        *keys,
        "moy",
        col("month_start").alias("waiting_for"),
        array(year("month_start")).alias("years"),
        col("actual").alias("total"),
    )
    open_month = when(col("waiting_for") >= config.run_month, col("waiting_for"))
    profile_df = (
        tables.read(PROFILE_TABLE, like=updates_df)
        .unionByName(updates_df)
        .groupBy(*keys, "moy", open_month.alias("waiting_for"))
        .agg(
            array_distinct(flatten(collect_list("years"))).alias("years"),
            F.sum("total").alias("total"),
        )
    )
    tables.overwrite(PROFILE_TABLE, profile_df)


def update_profile(
    store: TableStore, counts: DataFrame, keys: Sequence[str], config: ForecastConfig
) -> None:
    """Merge the counts loaded since the last completed run and before the current run date.

    This is a no-op if the run date is not later than that of the last completed run.
    """
    with store.transaction() as tables:
        last_run_iso = tables.note("last_run")
        last_run = last_run_iso and date.fromisoformat(last_run_iso)
        if last_run is None or last_run < config.run_date:
            _merge_new_counts(
                tables,
                filter_loaded_between(counts, last_run, config.run_date),
                keys,
                config,
            )
            tables.set_note("last_run", config.run_date.isoformat())


def read_profile(store: TableStore, keys: Sequence[str]) -> DataFrame:
    """Return the seasonal means as of the last completed run."""
    n_months = size("years").cast("bigint")
    closed_df = store.read(PROFILE_TABLE).filter(isnull("waiting_for"))
    return closed_df.select(
        *keys,
        "moy",
        n_months.alias("n_months"),
        "total",
        (col("total") / n_months).alias("seasonal_mean"),
    )
