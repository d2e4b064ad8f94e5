"""Restatement of selected months of a stored history, leaving other months exactly as published.

The history is partitioned by financial year, the unit in which figures are usually restated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from demandcast.config import MonthSpan, add_months
from demandcast.functions.periods import FINANCIAL_YEAR_START, financial_year
from demandcast.operators.history import aggregate_monthly_counts
from demandcast.operators.years import annualise, explode_to_months
from demandcast.sources.store import Transaction, with_partition_label

HISTORY_TABLE = "history"


def store_history(tables: Transaction, counts: DataFrame, keys: Sequence[str]) -> None:
    """Write the history as first published, with ``restated`` false and ``removed`` zero."""
    history_df = explode_to_months(
        annualise(counts, keys).hint("rebalance", "cal_year"), keys
    ).drop("moy")
    original_df = history_df.withColumns(
        {"restated": lit(False), "removed": lit(0).cast("bigint")}
    )
    tables.overwrite(HISTORY_TABLE, with_partition_label(original_df, financial_year()))


def deduplicate_returns(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate returns by id, series, month and count, ignoring when and how they arrived."""
    return returns.select("return_id", *keys, "month_start", "actual").distinct()


def restate_months(
    tables: Transaction, counts: DataFrame, keys: Sequence[str], months: MonthSpan
) -> None:
    """Rebuild ``months`` from corrected counts, setting ``removed`` to original minus corrected.

    The original is the stored actual plus any previously removed amount, so this is idempotent.
    """
    fin_years = {
        str(add_months(month, 1 - FINANCIAL_YEAR_START).year) for month in months.months
    }
    existing_df = tables.read(HISTORY_TABLE, fin_years)
    grain = [*keys, "month_start"]
    original_df = existing_df.select(
        *grain, (col("actual") + col("removed")).alias("original")
    )
    restated_df = (
        aggregate_monthly_counts(counts.filter(months.contains()), keys)
        .join(original_df, grain, "left")
        .select(
            *grain,
            "actual",
            lit(True).alias("restated"),
            (zeroifnull("original") - col("actual")).alias("removed"),
        )
    )
    merged_df = existing_df.filter(~months.contains()).unionByName(restated_df)
    tables.replace(
        HISTORY_TABLE, with_partition_label(merged_df, financial_year()), fin_years
    )
