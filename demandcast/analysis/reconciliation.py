"""Reconcile a detailed plan to two sets of marginal totals by iterative proportional fitting.

The cells are repartitioned once per margin and cached, so iterations shuffle only the scaling
factors. Row factors and column factors are computed from each other in alternation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    try_sum,
)

from demandcast.functions.keys import hash_bucket
from demandcast.operators.forecast import Forecast
from demandcast.operators.joins import join_group_values
from demandcast.session import cached, materialise

# A row or column with more cells than this is salted to spread it over several tasks.
CELLS_PER_PART = 100_000
# Checkpointing the factors keeps query plans short and limits recomputation after executor loss.
ITERATIONS_PER_CHECKPOINT = 4


def build_plan_cells(
    own: Forecast, pooled: Forecast, rows: str, columns: str
) -> DataFrame:
    """Sum both forecasts by the ``rows`` and ``columns`` keys; keep cells positive in both."""
    own_totals, pooled_totals = (
        forecast.monthly().groupBy(rows, columns).agg(try_sum("forecast").alias(name))
        for name, forecast in (("own_total", own), ("pooled_total", pooled))
    )
    cells = own_totals.join(pooled_totals, [rows, columns])
    return cells.filter("own_total > 0 AND pooled_total > 0")


def _with_salt(cells: DataFrame, margin: str, other_margin: str) -> DataFrame:
    """Add the number of salt buckets for each ``margin`` value, and each cell's salt."""
    n_buckets = ceil(count("*") / CELLS_PER_PART).alias(f"{margin}_parts")
    with_counts = join_group_values(
        cells, cells.groupBy(margin).agg(n_buckets), [margin], [other_margin]
    )
    return with_counts.withColumn(
        f"{margin}_part", hash_bucket([other_margin], col(f"{margin}_parts"))
    )


def _part(margin: str) -> list[str]:
    return [margin, f"{margin}_part"]


def _compute_scaling_factors(cells: DataFrame, margin: str) -> DataFrame:
    """Compute the scaling factor for each ``margin`` value, given the other margin's ``factor``.

    Factors are replicated per salt bucket, so the result is co-partitioned with the cells it joins.
    """
    all_salts = explode(sequence(lit(0), col(f"{margin}_parts") - 1))
    replicated = cells.withColumn(f"{margin}_part", all_salts).groupBy(*_part(margin))
    return replicated.agg(
        expr("sum(double(pooled_total)) / sum(own_total * factor) AS factor")
    )


def _join_factors(cells: DataFrame, factors: DataFrame, margin: str) -> DataFrame:
    return cells.join(factors.hint("shuffle_hash"), _part(margin))


def reconcile(
    cells: DataFrame, rows: str, columns: str, n_iterations: int = 20
) -> DataFrame:
    """Add ``reconciled``: ``own_total`` scaled towards both margins of ``pooled_total``.

    Each iteration scales the columns and then the rows, so the final row totals match exactly.
    """
    salted = _with_salt(
        _with_salt(materialise(cells, "cells"), rows, columns), columns, rows
    )
    salted = materialise(salted, "cells")
    by_row, by_column = (
        salted.repartition(*_part(margin)) for margin in (rows, columns)
    )

    def compute_row_factors(column_factors: DataFrame) -> DataFrame:
        return _compute_scaling_factors(
            _join_factors(by_column, column_factors, columns), rows
        )

    factors = _compute_scaling_factors(salted.withColumn("factor", lit(1.0)), columns)
    with cached(by_row), cached(by_column):
        for iteration in range(2, n_iterations + 1):
            factors = _compute_scaling_factors(
                _join_factors(by_row, compute_row_factors(factors), rows), columns
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == n_iterations:
                factors = materialise(factors, "factors")

    scaled = _join_factors(by_column, factors, columns).withColumnRenamed(
        "factor", "by_column"
    )
    reconciled = expr("own_total * by_column * factor AS reconciled")
    return _join_factors(scaled, compute_row_factors(factors), rows).select(
        *cells.columns, reconciled
    )
