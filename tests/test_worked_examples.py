"""End-to-end job tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from demandcast.config import MonthSpan
from demandcast.operators.extracts import LONGER_STAY, ZERO_DAY_STAY
from demandcast.plans import (
    assessment,
    audits,
    hospital,
    patients,
    providers,
    streams,
    traces,
)
from demandcast.sources.schemas import SCHEMAS
from tests.made_up import make_admission, returns, write_warehouse
from tests.support import make_year_counts

JUNE, AUGUST, SEPTEMBER = (date(2024, moy, 1) for moy in (6, 8, 9))
NEXT_SEPTEMBER = date(2025, 9, 1)


@pytest.fixture
def run(spark, tmp_path, odd_rows):
    """Run a job on the given tables. Lookups default to `odd_rows`; other tables default to empty."""

    def run_job(job, *columns: str, where: str = "true", **tables) -> list[tuple]:
        lookups = {name: odd_rows[name] for name in ("specialties", "calendar_days")}
        warehouse = write_warehouse(
            tmp_path, dict.fromkeys(SCHEMAS, []) | lookups | tables
        )
        return sorted(
            job(spark, warehouse).filter(where).select(*columns or "*").collect()
        )

    return run_job


def make_september_counts(*values: int, last_year: int = 2024) -> dict[date, int]:
    return {
        date(last_year - offset, 9, 1): value
        for offset, value in enumerate(reversed(values))
    }


def test_selects_method_with_lowest_backtest_error(run):
    # Given 10 and 20, the methods forecast 40, 20 and 15 for year three (44, 21 and 15 given 10 and 21).
    series = {
        "flat": (7, 7, 7, 7),
        "grows": (10, 20, 40, 80),
        "new": (5,),
        "reverts": (10, 21, 14, 18),
        "settles": (10, 20, 21, 30),
    }
    rows = [
        row
        for name, values in series.items()
        for row in returns(make_september_counts(*values), name)
    ]
    columns = "specialty", "winner", "trial_error", "forecast"
    assert run(assessment.best_method_selection, *columns, monthly_returns=rows) == [
        ("flat", "model", 0, 7),
        ("grows", "model", 0, 160),
        ("new", "model", None, 5),
        ("reverts", "seasonal_mean", 1, 15),
        ("settles", "last_year", 1, 30),
    ]


def test_intervals_scale_forecast_by_past_error_ratios(run):
    # Backtests forecast 10, 40 and 30, giving actual-to-forecast ratios of 2, 0.5 and 1.
    rows = returns(make_september_counts(10, 20, 20, 30)) + returns(
        make_september_counts(8, last_year=2021), "Shut"
    )
    columns = "method", "forecast", "n_errors", "lower_bound", "upper_bound"
    assert run(assessment.forecast_intervals, *columns, monthly_returns=rows) == [
        ("chain", 45, 3, 22.5, 90.0),
        ("mean_no_anchor", 8, 0, None, None),
    ]


def test_revision_runs_use_only_rows_loaded_before_run_date(run):
    rows = [
        *returns({JUNE: 10}, loaded_ts=datetime(2024, 7, 14, 23, 59)),
        *returns({JUNE: 2, SEPTEMBER: 20}, loaded_ts=datetime(2024, 7, 15)),
        *returns({SEPTEMBER: 99}, loaded_ts=datetime(2024, 10, 15)),
        *returns({JUNE: 5}, "Ears", loaded_ts=datetime(2024, 7, 5)),
        *returns({SEPTEMBER: 7}, "Eyes"),
    ]
    assert [
        row[3:] for row in run(assessment.forecast_revision, monthly_returns=rows)
    ] == [
        ("chain", "chain", 10, 32, 22, "revised"),
        ("chain", "mean_no_anchor", 5, 5, 0, "same"),
        (None, "mean_incomplete", None, 7, 7, "new"),
    ]


def test_each_switch_scenario_uses_its_own_history_and_anchor(run):
    monthly_counts = {**make_year_counts(2020, 10, [8, 9]), AUGUST: 20, SEPTEMBER: 10}
    rows = returns(monthly_counts, stay_class=LONGER_STAY)
    result = run(
        assessment.switch_scenarios, where="fin_year = 2025", monthly_returns=rows
    )
    assert [(*row[:2], *row[-2:]) for row in result] == [
        (False, False, 22 + 15, 17),
        (False, True, 40 + 26, 46),
        (True, False, 20 + 10, 10),
        (True, True, 20, 0),
    ]


def test_financial_year_plan_computes_peak_per_aggregation_level(run):
    rows = [
        *returns(make_year_counts(2024, 4, [2, 9])),
        *returns(make_year_counts(2024, 1, [2]), "Eyes", stay_class=LONGER_STAY),
        *returns({SEPTEMBER: 1}, provider_id=2),
    ]
    result = run(
        assessment.financial_year_plan, where="fin_year = 2025", monthly_returns=rows
    )
    september = NEXT_SEPTEMBER
    february = date(2026, 2, 1)
    assert result == [
        ("provider", 1, None, None, 2025, 9, 2, february, 5),
        ("provider", 2, None, None, 2025, 1, 1, september, 1),
        ("provider_class", 1, None, ZERO_DAY_STAY, 2025, 8, 1, september, 4),
        ("provider_class", 1, None, LONGER_STAY, 2025, 1, 1, february, 1),
        ("provider_class", 2, None, ZERO_DAY_STAY, 2025, 1, 1, september, 1),
        ("specialty", None, "Chest", None, 2025, 9, 2, september, 5),
        ("specialty", None, "Eyes", None, 2025, 1, 1, february, 1),
        ("stay_class", None, None, ZERO_DAY_STAY, 2025, 9, 2, september, 5),
        ("stay_class", None, None, LONGER_STAY, 2025, 1, 1, february, 1),
        ("total", None, None, None, 2025, 10, 3, september, 5),
    ]


def test_each_pool_is_anchored_on_its_latest_month(run):
    # The zero-day stay pool's monthly mean doubles from 15 to 30.
    rows = [
        *returns({date(2023, 6, 1): 10, JUNE: 30}),
        *returns({date(2023, 6, 1): 20}, "Eyes"),
        *returns({date(2022, 6, 1): 8, SEPTEMBER: 1}, stay_class=LONGER_STAY),
    ]
    job = providers.forecast_from_latest_month
    first_year_filter = "year(month_start) = 2025"
    assert [
        row[4:] for row in run(job, where=first_year_filter, monthly_returns=rows)
    ] == [
        (JUNE, 9, "chain", 60),
        (date(2022, 6, 1), 33, "chain", 8),
        (JUNE, 9, "mean_no_anchor", 40),
    ]


def test_yearly_overlay_leaves_missing_months_null_and_assigns_bands(run):
    visits = [{"arrival_date": date(2024, 9, 2), "dept_type": "01"}] * 2
    bands = dict(
        enumerate(["past", "next", "next", "later", "later", "later", "later"], 2024)
    )
    assert run(hospital.yearly_overlay, main_current=visits) == [
        (
            1,
            "01",
            "Main Site",
            year,
            kind,
            moy,
            "01 Main Site",
            band,
            2 if moy == 9 else None,
        )
        for year, band in bands.items()
        for kind in ["actual" if year == 2024 else "forecast"]
        for moy in range(1, 13)
    ]


def test_low_activity_span_continues_across_excluded_year(run):
    low_counts = {
        date(2019, 11, 1): 9,
        date(2021, 1, 1): 1,
        **make_year_counts(2021, 1, [6, 7]),
    }
    counts = {
        **make_year_counts(2019, 40, range(1, 11)),
        **make_year_counts(2021, 40),
        date(2021, 2, 1): 10,
        **low_counts,
    }
    capped_counts = {month: min(value, 9) for month, value in counts.items()}
    rows = [
        *returns(counts),
        *returns(counts, provider_id=2),
        *returns(capped_counts, provider_id=3),
    ]
    outage_rules = [
        {"provider_id": 1, "first_month": date(2021, 1, 1)},
        {
            "provider_id": 2,
            "first_month": date(2020, 1, 1),
            "last_month": date(2020, 12, 1),
        },
    ]
    expected_span = (
        "Chest",
        ZERO_DAY_STAY,
        date(2019, 11, 1),
        date(2021, 1, 1),
        3,
        10,
        40.0,
    )
    result = run(
        audits.low_activity_spans, monthly_returns=rows, service_outages=outage_rules
    )
    assert result == [(1, *expected_span, True), (2, *expected_span, False)]


def test_level_shift_compares_eleven_months_after_cutover_with_prior_year(run):
    before = {
        **make_year_counts(2021, 99, [6, 8]),
        date(2021, 7, 1): 10,
        date(2022, 5, 1): 20,
    }
    after = {
        date(2022, 6, 1): 99,
        date(2022, 7, 1): 15,
        date(2023, 5, 1): 45,
        date(2023, 6, 1): 99,
    }
    rows = (
        returns(before, feed="legacy")
        + returns(after)
        + returns(before | after, provider_id=2)
    )
    result = run(audits.cutover_level_shift, monthly_returns=rows)
    assert result == [(1, "Chest", ZERO_DAY_STAY, date(2022, 6, 1), 2, 30, 60, 2.0)]


def test_nowcast_divides_by_completeness_at_same_reporting_lag(run):
    january = datetime(2023, 1, 31)
    august = datetime(2024, 8, 5)
    september = datetime(2024, 9, 5)
    episodes = [
        *(
            make_admission(january, loaded_ts=january + timedelta(days))
            for days in (-1, 14.9, 15, 100)
        ),
        *[make_admission(august), make_admission(september)] * 3,
        make_admission(september, loaded_ts=datetime(2024, 10, 15)),
        make_admission(september, stay_days="0"),
    ]
    assert [
        row[1:] for row in run(audits.nowcast_immature_months, episodes=episodes)
    ] == [
        (ZERO_DAY_STAY, SEPTEMBER, 1, 14, None, None),
        (LONGER_STAY, AUGUST, 3, 44, 0.75, 4.0),
        (LONGER_STAY, SEPTEMBER, 3, 14, 0.5, 6.0),
    ]


def test_surge_alert_requires_more_than_25_percent_above_valid_baseline(run):
    counts = {1: {2022: 8, 2023: 12}, 2: {2022: 8, 2023: 10}, 3: {2022: 4, 2023: 20}}
    visits = [
        {
            "practice_id": practice_id,
            "arrival_date": date(year, 3, 9),
            "loaded_ts": loaded_ts,
        }
        for practice_id, counts_by_year in (counts | {4: {2020: 8, 2021: 20}}).items()
        for year, n_visits in counts_by_year.items()
        for loaded_ts in (datetime(year, 3, 10, hour) for hour in range(n_visits))
    ]
    alerts = run(streams.stream_surge_alerts, main_current=visits)
    assert alerts == [(1, date(2023, 3, 1), 8, 11, 12, datetime(2023, 3, 10, 10))]


def test_provider_calendar_includes_returns_from_excluded_year(run):
    months = MonthSpan(date(2019, 12, 1), date(2020, 2, 1)).months
    rows = returns({months[0]: 3, months[2]: 4}) + returns({months[2]: 5}, "Eyes")
    assert run(traces.provider_calendar, monthly_returns=rows) == [
        (1, months[0], 3, 1, False),
        (1, months[1], None, 0, True),
        (1, months[2], 9, 2, True),
    ]


def test_outage_rule_with_null_specialty_matches_all_provider_services(run):
    services = [
        (provider_id, specialty)
        for provider_id in (1, 2, 3)
        for specialty in ("Chest", "Eyes")
    ]
    rows = [
        row
        for provider_id, specialty in services
        for row in returns({JUNE: 1}, specialty, provider_id=provider_id)
    ]
    rule_keys = [(1, None), (1, "Chest"), (2, "Eyes"), (2, "Eyes"), (None, None)]
    outage_rules = [
        {"provider_id": provider_id, "specialty": specialty}
        for provider_id, specialty in rule_keys
    ]
    result = run(
        traces.notified_series_history,
        monthly_returns=rows,
        service_outages=outage_rules,
    )
    assert [row[:2] for row in result] == [(1, "Chest"), (1, "Eyes"), (2, "Eyes")]


@pytest.mark.parametrize("job", [providers.forecast_demand, providers.forecast_pooled])
def test_forecast_succeeds_when_yearly_total_exceeds_bigint_range(run, job):
    rows = returns(
        make_year_counts(2024, 5 * 10**18, [8, 9]), provider_id=2
    ) + returns({SEPTEMBER: 7})
    result = run(
        job, "forecast", where=f"month_start = '{NEXT_SEPTEMBER}'", monthly_returns=rows
    )
    assert result == [(7,), (pytest.approx(5e18),)]


def test_bed_is_occupied_from_admission_until_discharge_date(run):
    timestamps = [datetime(2024, 10, 11 + n, 12) for n in range(4)]
    episodes = [
        make_admission(timestamps[0], spell_id=1, discharge_ts=None),
        make_admission(timestamps[0], spell_id=1, discharge_ts=timestamps[2]),
        make_admission(
            timestamps[1], spell_id=2, discharge_ts=timestamps[1], local_code="TWICE"
        ),
        make_admission(timestamps[1], spell_id=3, discharge_ts=timestamps[0]),
        make_admission(timestamps[2], spell_id=4, discharge_ts=None),
    ]
    result = run(
        patients.daily_bed_census, where="census_date > '2024-10-09'", episodes=episodes
    )
    assert [row[2:] for row in result] == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 1, 0),
        (1, 0, 1),
        (0, 0, 1),
    ]


def test_readmission_starts_after_discharge_and_within_720_hours(run):
    epsilon = timedelta(microseconds=1)
    max_gap = timedelta(hours=720)
    gaps = {
        "at once": 0 * epsilon,
        "just after": epsilon,
        "just in time": max_gap,
        "late": max_gap + epsilon,
    }
    episodes = []
    for patient_id in (*range(30), None):
        discharge_ts = datetime(2024, 3, 1 + (patient_id or 0), 9)
        episodes.append(
            make_admission(
                discharge_ts, patient_id=patient_id, discharge_ts=discharge_ts
            )
        )
        episodes += [
            make_admission(discharge_ts + gaps[s], patient_id=patient_id, specialty=s)
            for s in gaps
        ]
    episodes = [
        episode | {"spell_id": spell_id} for spell_id, episode in enumerate(episodes)
    ]
    result = run(patients.emergency_readmissions, episodes=episodes)
    totals = {
        s: sum(row.readmissions for row in result if row.specialty == s) for s in gaps
    }
    assert totals == {"at once": 0, "just after": 30, "just in time": 30, "late": 0}
    assert ("just after", date(2024, 3, 1), 31, 30, 30, 1.0) in result


def test_admission_is_attributed_to_latest_attendance_on_same_or_previous_day(run):
    admission_ts = datetime(2024, 9, 10, 1)
    # Patient ID, attendance ID, days before admission, and ambulance arrival flag.
    arrivals = [(1, 9, 1, False), (1, 1, 0, False), (1, 2, 0, True), (1, 2, 0, False)]
    arrivals += [
        (2, 3, 1, False),
        (3, 4, 2, False),
        (3, 5, -1, True),
        (None, 6, 0, True),
    ]
    visits = [
        {
            "patient_id": patient_id,
            "attendance_id": attendance_id,
            "arrival_date": admission_ts.date() - timedelta(days_before),
            "ambulance_ts": admission_ts if by_ambulance else None,
            "dept_type": "01",
        }
        for patient_id, attendance_id, days_before, by_ambulance in arrivals
    ]
    spells = enumerate((1, 1, 2, 3, None))
    stays = [
        make_admission(admission_ts, spell_id=spell_id, patient_id=patient_id)
        for spell_id, patient_id in spells
    ]
    assert run(patients.attendance_conversion, main_current=visits, episodes=stays) == [
        (SEPTEMBER, False, 4, 1, 0.25),
        (SEPTEMBER, True, 2, 1, 0.5),
    ]


def test_each_replan_run_is_anchored_on_its_last_trusted_month(run):
    may = datetime(2024, 5, 5)
    july = datetime(2024, 7, 5)
    episodes = [
        *[make_admission(may)] * 2,
        make_admission(may, loaded_ts=datetime(2024, 8, 15)),
    ]
    episodes += [make_admission(july)] * 4
    next_year_filter = "year(month_start) = 2025"
    result = run(
        hospital.replan_as_data_matures, where=next_year_filter, episodes=episodes
    )
    assert [
        (row[0].month, row[4].month, row.anchor_month.month, *row[6:]) for row in result
    ] == [
        (8, 5, 5, "chain", 2, None),
        (9, 5, 7, "chain", 3, 1),
        (9, 7, 7, "chain", 4, None),
        (10, 5, 9, "mean_no_anchor", 3, 0),
        (10, 7, 9, "mean_no_anchor", 4, 0),
    ]
