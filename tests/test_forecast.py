"""Test the forecast model against hand-calculated examples and general invariants."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import date
from fractions import Fraction
from itertools import pairwise
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast import (
    ForecastConfig,
    MonthSpan,
    ReportingLag,
    forecast_demand,
    forecast_diagnostics,
)
from demandcast.operators.forecast import history_years
from demandcast.operators.reports import year_month_matrix
from demandcast.operators.seasonal import seasonal_profile
from tests.support import assert_same_rows, make_counts_df, make_df, make_year_counts

CONFIG = ForecastConfig(
    date(2024, 10, 15), MonthSpan.starting(date(2025, 4, 1)), (2020,)
)
JAN_TO_SEP = range(1, 10)

SERIES = {
    "seasonal": {
        **make_year_counts(2022, lambda moy: 10 * moy),
        **make_year_counts(2023, lambda moy: 20 * moy),
        **make_year_counts(2024, lambda moy: 30 * moy, JAN_TO_SEP),
    },
    "flat": {
        **make_year_counts(2022, 7),
        **make_year_counts(2023, 7),
        **make_year_counts(2024, 7),
    },
    "closed": {**make_year_counts(2022, 10), **make_year_counts(2023, 15)},
    "sparse": {
        date(2023, 3, 1): 4,
        date(2023, 9, 1): 8,
        date(2024, 3, 1): 6,
        date(2024, 9, 1): 12,
    },
    "gap_year": {
        **make_year_counts(2019, 100),
        **make_year_counts(2020, 1),
        **make_year_counts(2021, 121),
    },
    "new": {date(2024, 9, 1): 7},
}


def group_by_series(monthly_df) -> dict[str, list]:
    rows_by_series = defaultdict(list)
    for row in sorted(monthly_df.collect(), key=lambda row: row.month_start):
        rows_by_series[row.name].append(row)
    return rows_by_series


def run_forecast(spark, series, config=CONFIG):
    return forecast_demand(make_counts_df(spark, series), ["name"], config)


@pytest.fixture(scope="module")
def worked(spark):
    return group_by_series(run_forecast(spark, SERIES).workings())


@pytest.mark.parametrize(
    ("name", "method", "growth", "values"),
    [
        (
            "seasonal",
            "chain",
            41 / 26,
            [189, 236, 283, 331, 378, 425, 354, 390, 425, 74, 149, 223],
        ),
        ("flat", "chain", 1, [7] * 12),
        ("closed", "mean_no_anchor", 1.5, [18] * 9 + [28] * 3),
        ("sparse", "mean_incomplete", 1.5, [15, 11]),
        ("gap_year", "mean_no_anchor", 1.21, [133] * 9 + [161] * 3),
        ("new", "mean_incomplete", 1, [7]),
    ],
)
def test_forecast_matches_hand_calculated_values(worked, name, method, growth, values):
    assert [row.forecast for row in worked[name]] == values
    first_row = worked[name][0]
    assert (first_row.method, first_row.growth) == (method, pytest.approx(growth))
    assert first_row.growth_defaulted == (name == "new")


def test_completeness_is_relative_to_the_other_series(spark):
    rows = group_by_series(run_forecast(spark, {"sparse": SERIES["sparse"]}).monthly())[
        "sparse"
    ]
    assert [(row.method, row.forecast) for row in rows] == [
        ("chain", 18),
        ("chain", 13),
    ]


def test_diagnostics_explain_method_selection(spark):
    diagnostics_df = forecast_diagnostics(
        make_counts_df(spark, SERIES), ["name"], CONFIG
    )
    rows = {row.name: row for row in diagnostics_df.collect()}
    assert rows["sparse"].missing_moys == "1,2,4,5,6,7,8,10,11,12"
    assert (rows["closed"].anchor_actual, rows["closed"].missing_moys) == (None, "")
    assert (rows["gap_year"].n_years, rows["flat"].last_month) == (2, date(2024, 9, 1))


def make_pooled_counts_df(spark, series: dict[tuple[str, str], dict]):
    rows = [
        (*key, *entry) for key, history in series.items() for entry in history.items()
    ]
    return make_df(
        spark, "name string, pool string, month_start date, actual bigint", rows
    )


def test_new_low_volume_series_lowers_pooled_growth(spark):
    series = {
        ("x", "p"): {**make_year_counts(2022, 10), **make_year_counts(2023, 10)},
        ("y", "p"): make_year_counts(2023, 2),
    }
    counts_df = make_pooled_counts_df(spark, series)
    forecast = forecast_demand(counts_df, ["name", "pool"], CONFIG, pool_keys=["pool"])
    uplifts = sorted(
        (row.cal_year, row.n_series, row.uplift) for row in forecast.uplifts().collect()
    )
    assert uplifts == [(2025, 2, pytest.approx(0.6)), (2026, 2, pytest.approx(0.36))]


def test_reporting_lag_excludes_under_reported_month(spark):
    history = {
        **make_year_counts(2023, 10),
        **make_year_counts(2024, 10, range(1, 9)),
        date(2024, 9, 1): 2,
    }
    counts_df = make_pooled_counts_df(
        spark, {("slow", "late"): history, ("quick", "prompt"): history}
    )
    lag = ReportingLag("pool", "late", date(2024, 8, 1))
    timelines = group_by_series(
        forecast_demand(counts_df, ["name", "pool"], CONFIG, lags=[lag]).timeline()
    )
    interim_counts = {
        name: sum(row.phase == "Interim Period" for row in rows)
        for name, rows in timelines.items()
    }
    assert interim_counts == {"slow": 7, "quick": 6}
    assert {row.base for row in timelines["slow"]} == {10}
    assert timelines["quick"][0].anchor_actual == 2


def test_run_in_first_horizon_month_has_no_interim_period(spark):
    config = replace(CONFIG, run_date=date(2025, 4, 10))
    series = {"flat": {**make_year_counts(2024, 7), **make_year_counts(2025, 7)}}
    phases = [
        row.phase
        for row in group_by_series(run_forecast(spark, series, config).timeline())[
            "flat"
        ]
    ]
    assert phases == ["Current Position"] + ["Forecast Period"] * 12


def test_year_month_matrix_has_separate_actual_and_forecast_rows(spark):
    counts_df = make_counts_df(
        spark,
        {"flat": {**make_year_counts(2024, 7), **make_year_counts(2025, 7, [1, 2])}},
    )
    march_config = replace(CONFIG, run_date=date(2025, 3, 10))
    monthly_df = forecast_demand(counts_df, ["name"], march_config).monthly()
    matrix_df = year_month_matrix(counts_df, monthly_df, ["name"]).filter(
        "cal_year = 2025"
    )
    rows = {row.kind: (row.m02, row.m03, row.m04) for row in matrix_df.collect()}
    assert rows == {"actual": (7, None, None), "forecast": (None, None, 7)}


def test_forecast_handles_zeros_nulls_and_overflow(spark):
    series = {
        "zero": {
            **make_year_counts(2023, lambda moy: 0 if moy == 12 else 5),
            date(2024, 9, 1): 5,
        },
        "explosive": {**make_year_counts(2022, 1), **make_year_counts(2023, 10**7)},
        "unknown": {date(2024, 9, 1): None, None: 3},
        None: make_year_counts(2023, 5),
    }
    rows = group_by_series(run_forecast(spark, series).monthly())
    assert set(rows) == {"zero", "explosive"}
    assert {row.method for row in rows["zero"]} == {"mean_incomplete"}
    assert rows["explosive"][0].forecast > 10**13
    assert rows["explosive"][-1].forecast is None


def test_forecast_is_empty_without_history(spark):
    assert run_forecast(spark, {"open": {date(2024, 10, 1): 3}}).monthly().isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"run_date": date(2025, 5, 10)},
        {"horizon": MonthSpan.starting(date(2025, 4, 1), 11)},
    ],
)
def test_rejects_invalid_horizon(change):
    with pytest.raises(ValueError, match="horizon"):
        replace(CONFIG, **change)


@pytest.mark.parametrize(
    ("columns", "keys", "complaint"),
    [
        ("name string, month_start date, actual int", ["ward"], "ward is missing"),
        (
            "method string, month_start date, actual int",
            ["method"],
            "method is reserved",
        ),
        (
            "amount string, month_start date, actual int",
            ["amount"],
            "amount is reserved",
        ),
        ("name string, month_start string, actual int", ["name"], "must be a date"),
        ("month_start date, actual int", [], "needs a key"),
    ],
)
def test_rejects_invalid_input_schema_or_keys(spark, columns, keys, complaint):
    with pytest.raises(ValueError, match=complaint):
        forecast_demand(make_df(spark, columns, []), keys, CONFIG)


def test_pool_keys_must_be_series_keys(spark):
    with pytest.raises(ValueError, match="pool keys"):
        forecast_demand(
            make_counts_df(spark, SERIES), ["name"], CONFIG, pool_keys=["ward"]
        )


def test_forecast_is_invariant_to_row_order_and_split_counts(spark):
    counts_df = make_counts_df(spark, SERIES)
    split_df = counts_df.selectExpr(
        "name",
        "month_start",
        "explode(array(actual DIV 2, actual - actual DIV 2)) AS actual",
    )
    forecast = forecast_demand(split_df.repartition(5), ["name"], CONFIG)
    assert_same_rows(forecast.monthly(), run_forecast(spark, SERIES).monthly())


def reference_forecast(
    history: dict[date, int], covered_moys: set[int], config: ForecastConfig
) -> dict:
    """Compute the expected forecast month by month using exact rational arithmetic."""

    def mean_by(key_fn) -> dict[int, Fraction]:
        groups = sorted({key_fn(month) for month in history})
        return {
            g: mean(Fraction(v) for m, v in history.items() if key_fn(m) == g)
            for g in groups
        }

    seasonal_means = mean_by(lambda month: month.month)
    annual_means = mean_by(lambda month: month.year)
    growth = mean(
        [later / earlier for earlier, later in pairwise(annual_means.values())] or [1]
    )
    use_chain = config.anchor_month in history and set(seasonal_means) == covered_moys
    projection_span = MonthSpan(config.anchor_month, config.horizon.last)
    months = [
        month for month in projection_span.months if month.month in seasonal_means
    ]
    baseline = {month: seasonal_means[month.month] for month in months}
    if use_chain:
        baseline[months[0]] = history[months[0]]
        for previous, month in pairwise(months):
            baseline[month] = (
                baseline[previous]
                * seasonal_means[month.month]
                / seasonal_means[previous.month]
            )
    return {
        month: math.floor(base * growth ** (month.year - config.horizon.first.year + 1))
        for month, base in baseline.items()
        if month >= config.horizon.first
    }


PAST_MONTHS = MonthSpan(date(2021, 1, 1), CONFIG.anchor_month).months
history_strategy = st.one_of(
    st.dictionaries(st.sampled_from(PAST_MONTHS), st.integers(20, 60), min_size=1),
    st.fixed_dictionaries({month: st.integers(20, 60) for month in PAST_MONTHS[-20:]}),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(history_strategy, min_size=4, max_size=8))
def test_forecast_matches_reference_implementation(spark, histories):
    config = replace(CONFIG, horizon=MonthSpan.starting(date(2025, 4, 1), 36))
    series = {str(i): history for i, history in enumerate(histories)}
    covered_moys = {month.month for history in histories for month in history}
    result = group_by_series(run_forecast(spark, series, config).monthly())
    for name, history in series.items():
        expected = reference_forecast(history, covered_moys, config)
        assert {row.month_start: row.forecast for row in result[name]} == expected


def test_seasonal_ratios_multiply_to_one(spark):
    years_df = history_years(make_counts_df(spark, SERIES), ["name"], CONFIG)
    rows = seasonal_profile(years_df, ["name"]).collect()
    for name in SERIES:
        assert math.prod(
            row.ratio for row in rows if row.name == name
        ) == pytest.approx(1)
