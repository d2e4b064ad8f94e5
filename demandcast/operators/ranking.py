"""Exact ranks and quantiles that scale to groups of any size.

A window function sorts each group in a single task, and an exact percentile holds the group in
memory. This module range-partitions the rows into "slices" instead, spreading a large group across
many tasks. The cumulative sum runs only over the slice sizes: one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from demandcast.functions.codes import any_of
from demandcast.functions.values import array_literal
from demandcast.operators.joins import join_null_safe
from demandcast.session import materialise


def _slice(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a row ``_index``.

    ``_index`` is consecutive within each partition. The result is materialised because
    recomputing it could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"_slice": spark_partition_id(), "_index": monotonically_increasing_id()}
    return materialise(sorted_df.withColumns(id_cols), "slices")


def _slice_row_offset(group_keys: Sequence[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(*group_keys).orderBy("_slice")) - col(
        "_size"
    )


def _slice_stats() -> list[Column]:
    return [count("*").alias("_size"), F.min("_index").alias("_first")]


def add_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``row_no``, a 1-based row number across all rows in the given order.

    Slice sizes are collected to the driver and the offsets, one per partition, are embedded in the
    query plan as a literal. Reading the result is then a plain scan with no window or join.
    """
    sliced = _slice(df, order)
    slice_stats = sorted(sliced.groupBy("_slice").agg(*_slice_stats()).collect())
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    n_preceding = 0
    for slice_id, size, first_index in slice_stats:
        offsets[slice_id] = n_preceding - first_index + 1
        n_preceding += size
    offset = array_literal(offsets, "array<bigint>")[col("_slice")]
    return sliced.withColumn("row_no", col("_index") + offset).drop("_slice", "_index")


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_no``, a 1-based row number within each ``keys`` group in the given order.

    For each column in ``summed``, also add its group total as ``group_<column>``.
    """
    sliced = _slice(df, [*keys, *order])
    subtotals = [F.sum(column).alias(column) for column in summed]
    totals = {
        f"group_{name}": F.sum(name).over(Window.partitionBy(*keys)) for name in summed
    }
    slice_stats = (
        sliced.groupBy(*keys, "_slice")
        .agg(*_slice_stats(), *subtotals)
        .withColumns({"_shift": _slice_row_offset(keys) - col("_first") + 1, **totals})
        .drop(*summed)
    )
    row_no = (col("_index") + col("_shift")).alias("row_no")
    return join_null_safe(sliced, slice_stats, [*keys, "_slice"]).select(
        *df.columns, row_no, *totals
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_values`` and the values at the given ascending ranks for each ``keys`` group.

    ``positions`` maps each output column to a function from group size to a 1-based rank; a rank
    past the end yields null. ``weight`` is an optional column of frequency weights. Duplicate
    values are aggregated first, and only slices containing a requested rank are searched.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    value_counts = df.groupBy(*keys, value_col).agg(frequency.alias("_repeats"))
    sliced = _slice(value_counts, [*keys, value_col]).filter(isnotnull(value_col))
    slice_stats = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_repeats").alias("_size"))
        .withColumn("_before", _slice_row_offset(keys))
        .withColumn("n_values", F.sum("_size").over(Window.partitionBy(*keys)))
    )
    ranks = {name: rank_fn(col("n_values")) for name, rank_fn in positions.items()}
    first_rank = col("_before") + 1
    last_rank = col("_before") + col("_size")
    target_slices = slice_stats.filter(
        any_of(
            least(rank, "n_values").between(first_rank, last_rank)
            for rank in ranks.values()
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_index")
    cumulative_count = col("_before") + F.sum("_repeats").over(slice_window)
    value_aggs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_null_safe(sliced, target_slices, [*keys, "_slice"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "n_values")
        .agg(*value_aggs)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each ``keys`` group, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
