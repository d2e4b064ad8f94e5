"""Match records of the same visit across the current and legacy systems, which run in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from demandcast.functions.keys import hash_bucket
from demandcast.functions.periods import day_bucket
from demandcast.operators.extracts import AttendanceRules
from demandcast.operators.feeds import conform_feed, union_feeds
from demandcast.session import cached, run_concurrently, materialise
from demandcast.sources.store import Transaction
from demandcast.streaming.resends import (
    append_new_rows,
    partition_by_arrival_month,
    read_rows_for_batch_dates,
)

RECORDS_TABLE = "visit_records"
MATCHES_TABLE = "matched_visits"

MAX_DAYS_APART = 30
# Skewed patient/day buckets are joined in blocks of about this many records from each side.
RECORDS_PER_BLOCK = 200

_VISIT_KEYS = ["patient_id", "arrival_date"]
_BUCKET_KEYS = [*_VISIT_KEYS, "stretch"]


def union_visit_records(
    current: DataFrame, legacy: DataFrame, rules: AttendanceRules
) -> DataFrame:
    """Union both systems' main-site records, dropping those with no patient or arrival date."""
    feeds = {
        "main_current": current,
        "main_legacy": legacy.filter(rules.legacy_main_site()),
    }
    passthrough_columns = {
        name: name for name in ("attendance_id", "patient_id", "loaded_ts")
    }
    records = [
        conform_feed(
            feed,
            {**passthrough_columns, "arrival_date": rules.arrival_date(name)},
            {"is_current": name == "main_current"},
        )
        for name, feed in feeds.items()
    ]
    return union_feeds(*records).dropna(subset=_VISIT_KEYS)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per record and ``MAX_DAYS_APART``-day bucket, with its load time range.

    Matching is unaffected: any timestamp in the range is within tolerance of both endpoints.
    """
    time_bucket = day_bucket("loaded_ts", MAX_DAYS_APART).alias("stretch")
    return records.groupBy(
        "is_current", "attendance_id", *_VISIT_KEYS, time_bucket
    ).agg(_time_range(F.min("loaded_ts"), F.max("loaded_ts")).alias("loaded"))


def _time_range(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _overlaps_within_tolerance(left: str, right: str) -> Column:
    tolerance = expr(f"INTERVAL {MAX_DAYS_APART} DAYS")
    left, right = col(left), col(right)
    return (left["first"] <= right["last"] + tolerance) & (
        right["first"] <= left["last"] + tolerance
    )


def _find_skewed_buckets(records: DataFrame) -> DataFrame:
    """Return buckets needing multiple block pairs, with each side's time range and block count."""
    aggregations = []
    for side, is_side in (
        ("current", col("is_current")),
        ("legacy", ~col("is_current")),
    ):
        loaded = when(is_side, col("loaded"))
        aggregations += [
            _time_range(F.min(loaded["first"]), F.max(loaded["last"])).alias(
                f"{side}_loaded"
            ),
            ceil(count_if(is_side) / RECORDS_PER_BLOCK).alias(f"{side}_blocks"),
        ]
    bucket_stats = records.groupBy(*_BUCKET_KEYS).agg(*aggregations)
    return materialise(
        bucket_stats.filter("current_blocks * legacy_blocks > 1"), "crowded"
    )


def _replicate_across_blocks(
    records: DataFrame, skewed_buckets: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Replicate each record per block of the other side, dropping those too far in time to match."""
    n_blocks, n_other_blocks = (
        coalesce(f"{name}_blocks", lit(1)) for name in (side, other_side)
    )
    return (
        records.join(skewed_buckets, _BUCKET_KEYS, "left")
        .filter(
            isnull(f"{other_side}_loaded")
            | _overlaps_within_tolerance("loaded", f"{other_side}_loaded")
        )
        .select(
            *_BUCKET_KEYS,
            col("attendance_id").alias(f"{side}_id"),
            col("loaded").alias(f"{side}_loaded"),
            hash_bucket(["attendance_id"], n_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), n_other_blocks - 1)).alias(f"{other_side}_block"),
        )
    )


def match_records(current_source: DataFrame, legacy_source: DataFrame) -> DataFrame:
    """Match current records in ``current_source`` to legacy records in ``legacy_source``.

    Records are joined on patient, arrival date and time bucket, with legacy records replicated to
    the adjacent time buckets. This avoids comparing records that were loaded far apart.
    """
    adjacent_buckets = explode(sequence(col("stretch") - 1, col("stretch") + 1))
    current = current_source.filter("is_current")
    legacy = legacy_source.filter("NOT is_current").withColumn(
        "stretch", adjacent_buckets
    )
    skewed_buckets = _find_skewed_buckets(current.unionByName(legacy))
    # A block pair has few input rows but many output rows, so AQE must not coalesce the partitions.
    n_partitions = int(current.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*_BUCKET_KEYS, "current_block", "legacy_block"]
    salted_current = _replicate_across_blocks(
        current, skewed_buckets, "current", "legacy"
    ).repartition(n_partitions, *join_keys)
    salted_legacy = _replicate_across_blocks(
        legacy, skewed_buckets, "legacy", "current"
    ).repartition(n_partitions, *join_keys)
    candidate_pairs = salted_current.hint("merge").join(salted_legacy, join_keys)
    matches = candidate_pairs.filter(
        _overlaps_within_tolerance("current_loaded", "legacy_loaded")
    )
    return matches.select("current_id", "legacy_id", *_VISIT_KEYS)


def match_visits(tables: Transaction, records: DataFrame) -> None:
    """Append new matches for a batch from ``union_visit_records``, whichever side arrived first.

    Two records match if they have the same patient and arrival date and were loaded within
    ``MAX_DAYS_APART`` days of each other.
    """
    with cached(deduplicate_records(records)) as incoming:
        if tables.has_table(RECORDS_TABLE):
            existing = read_rows_for_batch_dates(tables, RECORDS_TABLE, incoming)
            all_records = existing.unionByName(incoming)
            matches = union_feeds(
                match_records(incoming, all_records), match_records(existing, incoming)
            )
        else:
            matches = match_records(incoming, incoming)
        run_concurrently(
            records.sparkSession,
            lambda: append_new_rows(tables, matches, MATCHES_TABLE),
            lambda: tables.append(RECORDS_TABLE, partition_by_arrival_month(incoming)),
        )
