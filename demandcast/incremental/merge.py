"""Merging batches into stored tables: upserts, additive counts and latest-version deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from demandcast.incremental.revisions import VersionedTable
from demandcast.operators.joins import join_null_safe
from demandcast.session import cached
from demandcast.sources.store import (
    Transaction,
    repartition_by_label,
    list_partition_labels,
)

ADMISSIONS_TABLE = "admission_counts"

ADMISSION_GRAIN = ("month_start", "specialty", "stay_class")

# The columns of an episode version, in the sort order used to pick the latest one.
VERSION_COLUMNS = (
    "loaded_ts",
    "admit_ts",
    "discharge_ts",
    "specialty",
    "stay_days",
    "spell_type",
)


def upsert(
    tables: Transaction,
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    partition: Column | None = None,
) -> None:
    """Upsert ``changes`` into ``table``, replacing rows that match on ``keys``.

    If ``partition`` is given, it must be derived from the keys, and only the affected partitions
    are rewritten.
    """
    with cached(changes):
        affected_partitions = (
            None if partition is None else list_partition_labels(changes, partition)
        )
        existing_df = tables.read(table, affected_partitions, like=changes)
        merged_df = join_null_safe(existing_df, changes, keys, "left_anti").unionByName(
            changes
        )
        if partition is None:
            tables.overwrite(table, merged_df.hint("rebalance"))
        else:
            tables.replace(
                table, repartition_by_label(merged_df, partition), affected_partitions
            )


def merge_admission_counts(
    tables: Transaction, counts: DataFrame, period: date | None
) -> None:
    """Add a batch's admission counts to the stored totals, tracking those loaded after the backlog.

    The table has one row per month, specialty and stay class regardless of the number of episodes,
    so it is overwritten in full.
    """
    batch_df = counts.withColumns(
        {
            "merged_admissions": col("admissions") if period else lit(0).cast("bigint"),
            "last_batch": lit(period).cast("date"),
        }
    )
    totals_df = (
        tables.read(ADMISSIONS_TABLE, like=batch_df)
        .unionByName(batch_df)
        .groupBy(*ADMISSION_GRAIN)
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("merged_admissions").alias("merged_admissions"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    tables.overwrite(ADMISSIONS_TABLE, totals_df)


def _newest(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("episode_id").agg(
        F.max(struct(*VERSION_COLUMNS)).alias("version"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )
    return latest_df.select("episode_id", "version.*", "n_deliveries")


EPISODES = VersionedTable("episode_versions", ["episode_id"], _newest)


def upsert_episodes(tables: Transaction, episodes: DataFrame) -> None:
    """Upsert each episode's latest version and delivery count, to be read with ``EPISODES.read``.

    Batches may arrive in any order. Each appends its own versions without reading stored rows.
    """
    batch_df = episodes.select(
        "episode_id", *VERSION_COLUMNS, lit(1).alias("n_deliveries")
    )
    EPISODES.revise(tables, _newest(batch_df))
