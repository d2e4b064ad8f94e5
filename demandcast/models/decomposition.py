"""Seasonal decomposition and outlier trimming for histories with gaps and partial years."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandcast.models.per_series import Months, fit_each_series, group_mean

CONVERGENCE_TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 500
OUTLIER_SIGMAS = 3
OUTLIER_MARGIN = 1e-9


def _solve_level_and_season(months: Months) -> dict[str, np.ndarray]:
    """Fit log seasonal indexes by Newton's method, fixing January's and profiling out the levels.

    Iterative proportional fitting would need millions of iterations when one month dominates.
    With this damping (Bach, 2010), Newton's method converges quickly from any starting point.
    """
    counts = np.zeros((months.year[-1] + 1, 12))
    counts[months.year, months.season % 12] = months.actual
    series_ids = np.zeros(len(counts), dtype=int)
    series_ids[months.year] = months.series
    series_starts = np.flatnonzero(np.diff(series_ids, prepend=-1))
    totals = counts.sum(axis=1, keepdims=True)

    season_index = np.ones((len(series_starts), 12))
    for _ in range(MAX_NEWTON_STEPS):
        share = np.where(counts > 0, season_index[series_ids], 0)
        share = (share / share.sum(axis=1, keepdims=True))[:, 1:]
        fitted = totals * share
        gradient = np.add.reduceat(counts[:, 1:] - fitted, series_starts)
        hessian = np.add.reduceat(
            fitted[:, :, None] * (np.eye(11) - share[:, None]), series_starts
        )
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        step_bound = 2 * np.abs(step).max(axis=1, keepdims=True) + np.finfo(float).tiny
        season_index[:, 1:] *= np.exp(step * (np.log1p(step_bound) / step_bound))
        if step_bound.max() < CONVERGENCE_TOLERANCE:
            break
    else:
        raise ArithmeticError(f"a fit has not converged after {MAX_NEWTON_STEPS} steps")

    season_index = (season_index / season_index.mean(axis=1, keepdims=True)).ravel()[
        months.season
    ]
    level = totals[:, 0] / np.bincount(months.year, season_index)
    return {"year_level": level[months.year], "season_index": season_index}


def fit_level_and_season(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Model each month as ``year_level * season_index``, with indexes that average 1.

    Fitted and actual totals match for every year and every month of year. Counts must be positive.
    Only series with a complete calendar year are fitted, which guarantees a unique solution.
    """
    with_max_months = years.withColumn(
        "fullest", F.max("n_months").over(Window.partitionBy(*keys))
    )
    fits = fit_each_series(
        with_max_months.filter("fullest = 12"),
        keys,
        _solve_level_and_season,
        ["year_level", "season_index"],
    )
    return fits.withColumn("fitted", col("year_level") * col("season_index"))


def _trim_series_outliers(months: Months) -> dict[str, np.ndarray]:
    dropped_round = np.full(len(months.actual), np.nan)
    for iteration in count(1):
        is_inlier = np.isnan(dropped_round)
        mean = group_mean(months.season, months.actual, is_inlier)
        deviation = months.actual / mean - 1
        rms_deviation = np.sqrt(group_mean(months.series, deviation**2, is_inlier))
        is_outlier = is_inlier & (
            np.abs(deviation) > OUTLIER_SIGMAS * rms_deviation + OUTLIER_MARGIN
        )
        if not is_outlier.any():
            return {"dropped_round": dropped_round, "trimmed_mean": mean}
        dropped_round[is_outlier] = iteration


def trim_outliers(years: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Iteratively exclude outlier months from the seasonal means until no outliers remain.

    A month is an outlier if its relative deviation from the seasonal mean exceeds three times the
    series' RMS relative deviation. All rows are returned: ``dropped_round`` is the iteration that
    excluded the row, and ``trimmed_mean`` is the seasonal mean of the remaining rows.
    """
    trimmed = fit_each_series(
        years, keys, _trim_series_outliers, ["dropped_round", "trimmed_mean"]
    )
    return trimmed.withColumn("dropped_round", col("dropped_round").cast("int"))
