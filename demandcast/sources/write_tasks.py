"""Distribute rows across the tasks of a partitioned write, where each task sorts its whole input.

Spark's rebalancing sizes tasks by compressed shuffle bytes. Highly compressible rows need many
times that much memory to sort, so large inputs are repartitioned by in-memory size instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from demandcast.sources.filesystem import estimate_source_bytes

SORTED_BYTES_PER_TASK = 256 * 1024**2
# Sources of this size or less are not worth an extra scan to estimate partition sizes.
SMALL_SOURCE_BYTES = 8 * 1024**2

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 40
_TASK_COLUMN = "_write_task"


def repartition_for_write(
    df: DataFrame, partition_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Repartition so that each value of ``partition_col`` goes to as few tasks as its size allows.

    A large ``df`` is scanned once, eagerly, and the size of each partition is collected to the
    driver. If ``among``, a superset of ``df`` that is cheaper to read, is given, it is scanned
    instead.
    """
    spark = df.sparkSession
    sizing_df = df if among is None else among
    source_bytes = estimate_source_bytes(sizing_df)
    if source_bytes is not None and source_bytes <= SMALL_SOURCE_BYTES:
        return df.hint("rebalance", partition_col)

    grouped = sizing_df.groupBy(col(partition_col).alias("_value"))
    sizes = (
        grouped.agg(F.sum(_estimate_row_bytes(sizing_df)).alias("n_bytes"))
        .toArrow()
        .sort_by("_value")
    )
    task_ranges = _assign_task_ranges(
        sizes["n_bytes"].to_pylist(), spark.sparkContext.defaultParallelism
    )
    if not task_ranges:
        return df
    first_tasks = [tasks.start for tasks in task_ranges]
    task_counts = [len(tasks) for tasks in task_ranges]
    assignments = pa.table(
        {"_value": sizes["_value"], "_first_task": first_tasks, "_n_tasks": task_counts}
    )

    # Unlike a random salt, a hash routes each row the same way when a task is retried. Including
    # the source partition ID spreads duplicate rows across tasks.
    row_hash = xxhash64(
        spark_partition_id(), *_fixed_width_columns(df), *_variable_width_columns(df)
    )
    salt = when(col("_n_tasks") > 1, pmod(row_hash, "_n_tasks")).otherwise(0)
    join_condition = col(partition_col).eqNullSafe(col("_value"))
    return (
        df.join(broadcast(spark.createDataFrame(assignments)), join_condition, "left")
        .withColumn(_TASK_COLUMN, (zeroifnull("_first_task") + salt).cast("int"))
        .drop(*assignments.column_names)
        .repartitionById(task_ranges[-1].stop, _TASK_COLUMN)
        .drop(_TASK_COLUMN)
    )


def _assign_task_ranges(partition_sizes: Sequence[int], n_cores: int) -> list[range]:
    """Assign each partition a task ID range, bin-packing small ones while keeping cores busy."""
    target_bytes = min(SORTED_BYTES_PER_TASK, sum(partition_sizes) // n_cores)
    task_ranges, n_tasks, remaining_bytes = [], 0, 0
    for size in partition_sizes:
        tasks_needed = -(-size // SORTED_BYTES_PER_TASK)
        if size > remaining_bytes:
            n_tasks = n_tasks + tasks_needed
            remaining_bytes = target_bytes
        remaining_bytes -= size
        task_ranges.append(range(n_tasks - tasks_needed, n_tasks))
    return task_ranges


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row during a sort."""
    lengths = (
        zeroifnull(octet_length(column) + _FIELD_BYTES)
        for column in _variable_width_columns(df)
    )
    return sum(
        lengths,
        lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint"),
    )


def _fixed_width_columns(df: DataFrame) -> list[Column]:
    return [
        _quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]


def _variable_width_columns(df: DataFrame) -> list[Column]:
    """Return all variable-width columns, cast to string."""
    fields = (
        field
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return [_quoted_col(field.name).cast("string") for field in fields]


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
