"""Equi-join helpers for nullable and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.functions.codes import all_of
from demandcast.functions.keys import hash_bucket

N_SALTS = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_values(
    df: DataFrame,
    group_values: DataFrame,
    group_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``group_values`` to each row, salting the join to spread large groups across tasks.

    Spark cannot split a skewed join against an aggregate that is already partitioned by the join
    keys. Salting on ``salt_cols`` splits every group and forces a new shuffle on both sides, so
    adaptive query execution can further split any partition that is still too large.
    """
    salted = df.withColumn("_salt", hash_bucket(salt_cols, N_SALTS))
    replicated = group_values.selectExpr(
        "*", f"explode(sequence(0L, {N_SALTS - 1}L)) AS _salt"
    )
    return salted.join(replicated, [*group_keys, "_salt"], how).drop("_salt")
