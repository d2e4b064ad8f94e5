"""Test the models against brute-force references, known synthetic patterns and holdout data."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import count
from statistics import fmean

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit

from demandcast import MonthSpan
from demandcast.models import decomposition, global_model, plan_ranges, shape_clusters
from demandcast.operators.forecast import history_years
from demandcast.operators.years import annualise
from demandcast.plans import providers_sql
from demandcast.plans.providers import ProviderDatasets
from demandcast.plans.settings import AUTUMN_2024
from demandcast.sources.returns import SERIES_KEYS
from demandcast.sources.warehouse import Warehouse
from tests.support import make_counts_df, run_sql, make_year_counts

KEYS = list(SERIES_KEYS)
TEN_YEAR_MONTHS = MonthSpan(date(2014, 10, 1), date(2024, 9, 1)).months


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def make_annual_df(spark, series):
    return annualise(make_counts_df(spark, series), ["name"])


def load_histories(data: str) -> dict[tuple, dict[date, int]]:
    series = defaultdict(dict)
    for row in run_sql(providers_sql.HISTORY, data).to_pylist():
        series[tuple(row[key] for key in KEYS)][row["month_start"]] = row["actual"]
    return series


def write_modified_warehouse(
    spark, data: str, output_dir, table: str, column_exprs: dict, tables_to_copy=()
) -> str:
    """Write a warehouse with ``table``'s columns modified and rows reordered; return its root."""
    source = Warehouse(spark, data)
    target = Warehouse(spark, str(output_dir))
    source.table(table).withColumns(column_exprs).repartition(3).write.parquet(
        target.path(table)
    )
    for name in tables_to_copy:
        source.table(name).write.parquet(target.path(name))
    return target.root


def test_level_and_season_fit_handles_extreme_outlier_month(spark):
    series = {
        "lone": {date(2022, 12, 1): 10**9, **make_year_counts(2023, 3)},
        "pair": {
            **make_year_counts(2022, 1),
            date(2023, 1, 1): 10**9,
            date(2023, 2, 1): 10**3,
        },
    }
    fitted_df = decomposition.fit_level_and_season(
        make_annual_df(spark, series), ["name"]
    )
    for date_part in (F.year, F.month):
        totals = (
            fitted_df.groupBy("name", date_part("month_start"))
            .sum("fitted", "actual")
            .collect()
        )
        assert all(row[2] == pytest.approx(row[3], rel=1e-6) for row in totals)
    single_outlier_rows = fitted_df.filter("name = 'lone'").collect()
    assert [row.season_index for row in single_outlier_rows] == pytest.approx([1] * 13)


def reference_trim_outliers(monthly_counts: dict[date, int]) -> tuple[dict, dict]:
    inliers = dict(monthly_counts)
    removal_iterations = {}
    for iteration in count(1):
        months_of_year = {month.month for month in inliers}
        means = {
            moy: fmean(v for month, v in inliers.items() if month.month == moy)
            for moy in months_of_year
        }
        deviations = {
            month: actual / means[month.month] - 1 for month, actual in inliers.items()
        }
        threshold = (
            3 * math.sqrt(fmean(deviation**2 for deviation in deviations.values()))
            + 1e-9
        )
        outliers = [
            month
            for month, deviation in deviations.items()
            if abs(deviation) > threshold
        ]
        if not outliers:
            return removal_iterations, means
        for month in outliers:
            removal_iterations[month] = iteration
            del inliers[month]


def generate_noisy_series(
    seed: int, factor, growth: float = 1.03, noise: float = 0.04
) -> dict[date, int]:
    rng = random.Random(seed)
    return {
        month: math.ceil(
            500
            * growth ** (month_index / 12)
            * (1 + 0.2 * math.cos(month.month / 6 * math.pi))
            * factor(month)
            * rng.lognormvariate(0, noise)
        )
        for month_index, month in enumerate(TEN_YEAR_MONTHS)
    }


@pytest.mark.parametrize("run_year", [2021, 2022])
def test_prediction_intervals_cover_80_percent_and_widen_with_horizon(
    spark, large_data, run_year
):
    config = AUTUMN_2024.config.years_earlier(2024 - run_year)
    annual_df = history_years(
        ProviderDatasets(spark, large_data, AUTUMN_2024).counts, KEYS, config
    )
    intervals = (
        plan_ranges.plan_total_ranges(annual_df, KEYS, "provider_id", config)
        .toArrow()
        .to_pandas()
    )
    actuals_sql = f"""
        SELECT provider_id, year(month_start - INTERVAL 3 MONTH) AS fin_year,
               sum(actual)::DOUBLE AS total
        FROM ({providers_sql.HISTORY}) WHERE month_start < '2024-04-01' GROUP BY ALL
    """
    holdout = intervals.merge(run_sql(actuals_sql, large_data).to_pandas())
    assert (
        0.76
        <= holdout.total.between(holdout.lower_total, holdout.upper_total).mean()
        <= 0.86
    )

    assert intervals.median_total.between(
        intervals.lower_total, intervals.upper_total
    ).all()
    widths = (
        (intervals.upper_total / intervals.lower_total)
        .groupby(intervals.fin_year)
        .median()
    )
    assert len(widths) == 6 and widths.is_monotonic_increasing


def test_correlated_errors_give_wider_intervals_than_anticorrelated_errors(spark):
    def make_shocked_series(sign: int) -> dict[date, int]:
        rng = random.Random(0)
        shocks = {year: rng.uniform(-200, 200) for year in range(2014, 2025)}
        return {
            month: round(1000 + sign * shocks[month.year]) for month in TEN_YEAR_MONTHS
        }

    series = {
        "a1": make_shocked_series(1),
        "a2": make_shocked_series(1),
        "b1": make_shocked_series(1),
        "b2": make_shocked_series(-1),
    }
    counts_df = make_counts_df(spark, {**series, "c1": {date(2024, 9, 1): 50}})
    keys = ["provider", "name"]
    annual_df = annualise(counts_df.withColumn("provider", left("name", lit(1))), keys)
    intervals_df = plan_ranges.plan_total_ranges(
        annual_df, keys, "provider", AUTUMN_2024.config
    )
    first_year = {
        row.provider: row for row in intervals_df.filter("fin_year = 2025").collect()
    }
    widths = {
        name: row.upper_total / row.lower_total for name, row in first_year.items()
    }
    assert widths["a"] > widths["b"]
    assert first_year["c"].n_errors == 0 and widths["c"] > 1


def test_long_history_yields_one_training_example_per_month(spark):
    start_months = {
        "old": (2003, 1),
        "from the run month": (2010, 10),
        "new": (2024, 2),
    }
    series = {
        name: dict.fromkeys(MonthSpan(date(*start, 1), date(2024, 9, 1)).months, 5)
        for name, start in start_months.items()
    }
    series["long asleep"] = {date(1990, 11, 1): 5, date(1999, 1, 1): 5}
    examples_df = global_model.build_demand_examples(
        make_annual_df(spark, series), ["name"], AUTUMN_2024.config
    )
    actual = sorted(examples_df.select("name", "month_start").collect())
    assert actual == sorted(
        (name, month) for name, months in series.items() for month in months
    )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(decomposition, "MAX_NEWTON_STEPS", 1)
    annual_df = make_annual_df(
        spark, {"peaked": make_year_counts(2023, lambda moy: moy**4)}
    )
    with pytest.raises(PythonException, match="not converged"):
        decomposition.fit_level_and_season(annual_df, ["name"]).collect()


@pytest.mark.parametrize("n_shapes", [0, 1, 4])
def test_cluster_count_matches_number_of_distinct_shapes(spark, n_shapes):
    def make_peaked_series(peak: int) -> dict[date, int]:
        return make_year_counts(2023, lambda moy: 1000 + (moy == peak) * 10**peak)

    series = {"thin": {date(2023, 1, 1): 4}}
    for peak in range(n_shapes):
        series |= {
            f"{peak} {i}": make_peaked_series(peak) for i in range(1 if peak else 50)
        }
    assignments_df, centroids_df = shape_clusters.cluster_shapes(
        make_annual_df(spark, series), ["name"]
    )
    assert sorted(row.cluster_id for row in centroids_df.collect()) == list(
        range(1, n_shapes + 1)
    )
    assert assignments_df.count() == len(series) - 1
