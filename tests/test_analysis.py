"""Test analysis functions against hand-calculated or brute-force results on small inputs."""

import random
from datetime import date

import numpy as np
import pytest

from demandcast import ForecastConfig, MonthSpan
from demandcast.analysis import (
    allocation,
    backtest,
    comparisons,
    history_audits,
    reconciliation,
    summaries,
)
from demandcast.operators.outages import exclude_outages
from demandcast.operators.years import annualise, explode_to_months
from demandcast.session import materialise
from tests.support import assert_same_rows, make_counts_df, make_df, make_year_counts

CONFIG = ForecastConfig(
    date(2024, 10, 15), MonthSpan.starting(date(2025, 4, 1)), (2020,)
)


@pytest.mark.parametrize(
    "cells_per_part", [2, 100], ids=["split margins", "whole margins"]
)
def test_reconcile_matches_iterative_proportional_fitting(
    spark, monkeypatch, cells_per_part
):
    monkeypatch.setattr(reconciliation, "CELLS_PER_PART", cells_per_part)
    rng = random.Random(3)
    rows = [
        (provider, ward, rng.randint(1, 900), rng.randint(1, 900))
        for provider in range(9)
        for ward in range(5)
        if provider % 5 == ward or rng.random() < 0.4
    ]
    plan, pooled = np.zeros((2, 9, 5))
    for provider, ward, own_total, pooled_total in rows:
        plan[provider, ward], pooled[provider, ward] = own_total, pooled_total
    for axis in (0, 1) * 20:
        plan *= pooled.sum(axis, keepdims=True) / plan.sum(axis, keepdims=True)

    cells_df = make_df(
        spark, "provider int, ward int, own_total bigint, pooled_total bigint", rows
    )
    result = reconciliation.reconcile(cells_df, "provider", "ward").collect()
    assert sorted(result) == [
        (*row, pytest.approx(plan[row[:2]], rel=1e-12)) for row in rows
    ]


def test_top_down_allocation_breaks_remainder_ties_by_key(spark):
    months = CONFIG.recent_year.months
    series = {
        name: {month: 2 for month in months[i::3]}
        for i, name in enumerate(["b", "B", "a"])
    }
    series["idle"] = {date(2023, 1, 1): 2}
    counts_df = make_counts_df(spark, series).selectExpr("*", "1 AS pool")
    keys = ["pool", "name"]
    allocated_df = allocation.allocate_top_down(
        annualise(counts_df, keys), keys, ["pool"], CONFIG
    )
    assert {
        (row.name, row.pool_forecast, row.allocated) for row in allocated_df.collect()
    } == {
        ("B", 2, 1),
        ("a", 2, 1),
        ("b", 2, 0),
    }


def test_daily_allocation_preserves_total_and_follows_weekday_profile(spark):
    february = date(2028, 2, 1)
    schema = "name string, month_start date, forecast bigint"
    forecast_df = make_df(
        spark, schema, [("mondays", february, 65), ("unknown", february, 31)]
    )
    events_df = make_df(
        spark, "name string, arrival_date date", [("mondays", date(2024, 9, 23))] * 9
    )
    weeks = allocation.get_full_weeks_before(CONFIG.run_month)
    assert weeks == (date(2023, 10, 2), date(2024, 9, 29))

    daily_rows = sorted(
        allocation.allocate_to_days(forecast_df, events_df, ["name"], weeks).collect()
    )
    assert [row.attendances for row in daily_rows[:29]] == ([1] * 6 + [10]) * 4 + [1]
    assert [row.attendances for row in daily_rows[29:]] == [2, 2] + [1] * 27


def test_backtest_does_not_leak_future_data(spark):
    past = {date(2022, 4, 1): 10, date(2022, 9, 1): 20}
    future = {date(2022, 10, 1): 500, date(2023, 4, 1): 7, date(2023, 5, 1): 9}
    years_df = annualise(make_counts_df(spark, {"a": {**past, **future}}), ["name"])
    [row] = backtest.join_forecasts_to_actuals(
        years_df, ["name"], CONFIG, years_back=[2]
    ).collect()
    assert (row.run_date, row.method) == (date(2022, 10, 15), "chain")
    assert (row.forecast, row.actual) == (10, 7)


def test_replay_task_count_scales_with_series_and_runs(spark, monkeypatch):
    def materialise_history(n_series: int):
        month_expr = "add_months(DATE '2016-01-01', id % 96) AS month_start"
        columns = "id DIV 96 AS name", month_expr, "pmod(xxhash64(id), 1000) AS actual"
        counts_df = spark.range(96 * n_series).selectExpr(*columns)
        return materialise(annualise(counts_df, ["name"]).coalesce(1), "history")

    def run_replay(years_df, n_runs: int):
        return materialise(
            backtest.replay(years_df, ["name"], CONFIG, range(1, n_runs + 1)), "replay"
        )

    small_df = materialise_history(100)
    large_df = materialise_history(300)
    expected_df = run_replay(small_df, 2)
    bytes_per_task = 20_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        backtest, "REPLAYED_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    replay_dfs = (
        run_replay(small_df, 2),
        run_replay(large_df, 2),
        run_replay(small_df, 6),
    )
    # Each non-empty task writes one file.
    baseline_task_count, *scaled_task_counts = (
        len(df.inputFiles()) for df in replay_dfs
    )
    assert min(scaled_task_counts) > baseline_task_count
    assert_same_rows(replay_dfs[0], expected_df)


@pytest.mark.parametrize(
    ("run_date", "gaps"),
    [
        (
            date(2021, 4, 9),
            [
                (date(2019, 12, 1), date(2021, 1, 1), 2, False),
                (date(2021, 3, 1), date(2021, 3, 1), 1, True),
            ],
        ),
        (date(2020, 6, 9), [(date(2019, 12, 1), date(2019, 12, 1), 1, True)]),
    ],
)
def test_history_gaps_ignore_excluded_years(spark, run_date, gaps):
    months = {
        month: 1 for month in (date(2019, 11, 1), date(2021, 2, 1)) if month < run_date
    }
    config = ForecastConfig(run_date, CONFIG.horizon, (2020,))
    result_df = history_audits.find_history_gaps(
        make_counts_df(spark, {"a": months}), ["name"], config
    )
    assert sorted(row[1:] for row in result_df.collect()) == gaps


def test_exclude_outages_handles_overlapping_open_ended_and_invalid_rules(spark):
    rules = [
        (1, "Chest", date(2023, 2, 1), date(2023, 3, 1)),
        (1, "Chest", date(2023, 3, 1), date(2023, 4, 20)),
        (1, None, date(2023, 10, 2), None),
        (1, "chest", date(2023, 1, 1), None),
        (1, "Chest", None, date(2023, 7, 1)),
        (1, "Chest", date(2023, 8, 1), date(2023, 7, 1)),
        (None, None, date(2023, 1, 1), None),
    ]
    schema = "provider_id int, specialty string, first_month date, last_month date"
    rules_df = make_df(spark, schema, rules)
    keys = ["provider_id", "specialty"]
    counts_df = make_counts_df(spark, {"Chest": make_year_counts(2023, 5)})
    years_df = annualise(
        counts_df.selectExpr("*", "1 AS provider_id", "name AS specialty"), keys
    )
    filtered_df = explode_to_months(
        exclude_outages(years_df, rules_df, CONFIG.anchor_month), keys
    )
    assert sorted(row.moy for row in filtered_df.collect()) == [1, 5, 6, 7, 8, 9, 10]


def test_plan_bridge_reconciles_recent_total_to_planned_total(spark):
    series = {
        "closed": make_year_counts(2019, 10),
        "doubling": {
            **make_year_counts(2023, 10),
            **make_year_counts(2024, 20, range(1, 10)),
        },
    }
    keys = ["pool", "name"]
    years_df = annualise(
        make_counts_df(spark, series).selectExpr("*", "1 AS pool"), keys
    )
    row = summaries.build_plan_bridge(years_df, keys, ["pool"], CONFIG).first()
    assert (row.n_dormant, row.recent_total, row.dormant_effect) == (1, 210, 120)
    total_effect = row.dormant_effect + row.level_effect + row.growth_effect
    assert row.recent_total + total_effect == pytest.approx(row.planned_total)


def test_variance_up_to_ten_percent_is_on_plan(spark):
    actuals = dict(
        zip(MonthSpan.starting(date(2024, 4, 1), 4).months, [110, 111, 90, 89])
    )
    series = {
        "a": {**make_year_counts(2023, 100, range(1, 10)), **actuals},
        "new": {date(2024, 4, 1): 5},
    }
    years_df = annualise(make_counts_df(spark, series), ["name"])
    rows = sorted(
        comparisons.compare_plan_to_actual(years_df, ["name"], CONFIG).collect()
    )
    assert [(row.status, row.variance_ytd) for row in rows] == [
        ("on_plan", 10),
        ("over", 21),
        ("on_plan", 11),
        ("under", 0),
        ("unreported", -100),
        ("unreported", -200),
        ("unplanned", 5),
    ]
    with pytest.raises(ValueError, match="has ended yet"):
        comparisons.compare_plan_to_actual(years_df, ["name"], CONFIG.months_earlier(6))
