"""Row-level tests of the extract rules, using synthetic episodes and attendances."""

from datetime import date, datetime

import pytest

from demandcast.operators.extracts import NON_ACUTE_SPECIALTIES
from demandcast.plans import audits, hospital, traces
from demandcast.sources.schemas import SchemaError
from tests.made_up import write_warehouse
from tests.support import make_df

ADMISSION = {
    "admit_ts": datetime(2023, 5, 4, 10),
    "discharge_ts": datetime(2023, 5, 4, 18),
    "specialty": "Chest",
    "local_code": "A",
    "stay_days": "0",
    "first_episode": "Y",
    "admission_method": "EM",
    "patient_class": "1",
    "site_code": "ZQ100",
}
SAME_DAY, LONGER = "0 Day LoS", "1+ Day LoS"

# Each case is (overrides to the base admission, expected stay classes, expected audit outcome).
CASES = [
    ({}, [SAME_DAY], "kept"),
    ({"stay_days": None}, [LONGER], "kept"),
    ({"stay_days": "00"}, [LONGER], "kept"),
    ({"site_code": "zq100"}, [SAME_DAY], "kept"),
    ({"patient_class": "2", "discharge_ts": None}, [SAME_DAY], "kept"),
    ({"local_code": "TWICE"}, [SAME_DAY, SAME_DAY], "kept"),
    ({"local_code": "MIXED"}, [SAME_DAY], "kept"),
    ({"admission_method": "el"}, [SAME_DAY], "kept"),
    ({"first_episode": "y", "admission_method": "EL"}, [], "not_first"),
    ({"admit_ts": datetime(2013, 3, 31, 23, 59, 59)}, [], "too_early"),
    ({"admission_method": None}, [], "elective"),
    ({"patient_class": None}, [], "not_inpatient"),
    ({"site_code": " ZQ100"}, [], "other_site"),
    ({"local_code": "MIND"}, [], "no_acute_code"),
    ({"local_code": "NONE"}, [], "no_acute_code"),
    ({"local_code": None}, [], "no_acute_code"),
    ({"spell_type": "O"}, [], "spell_type"),
    ({"admit_ts": datetime(2099, 12, 31)}, [SAME_DAY], "no_month"),
    ({"specialty": None}, [SAME_DAY], "no_specialty"),
    ({"admit_ts": datetime(2024, 10, 1)}, [SAME_DAY], "open_month"),
    ({"admit_ts": datetime(2020, 6, 1)}, [SAME_DAY], "excluded_year"),
    ({"admit_ts": datetime(2024, 9, 30), "stay_days": "3"}, [LONGER], "immature"),
]


@pytest.fixture
def lookups(odd_rows):
    return {name: odd_rows[name] for name in ("specialties", "calendar_days")}


def test_admission_rules_assign_stay_classes_and_audit_outcomes(
    spark, tmp_path, lookups
):
    episodes = [
        {**ADMISSION, **overrides, "episode_id": i}
        for i, (overrides, _, _) in enumerate(CASES)
    ]
    data_dir = write_warehouse(tmp_path, {**lookups, "episodes": episodes})

    admitted = traces.admitted_episodes(spark, data_dir).collect()
    for episode_id, (overrides, classes, _) in enumerate(CASES):
        assert [
            row.stay_class for row in admitted if row.episode_id == episode_id
        ] == classes, overrides

    funnel = audits.admission_exclusion_funnel(spark, data_dir).collect()
    outcomes = [row.outcome for row in funnel for _ in range(row.n_episodes)]
    assert sorted(outcomes) == sorted(outcome for _, _, outcome in CASES)


def test_non_acute_deny_list_contains_expected_specialties():
    single_codes = [
        199,
        223,
        290,
        291,
        331,
        360,
        424,
        499,
        501,
        560,
        700,
        715,
        840,
        920,
    ]
    range_codes = [
        *range(344, 347),
        *range(650, 663),
        *range(710, 714),
        *range(720, 728),
    ]
    assert sorted(NON_ACUTE_SPECIALTIES) == sorted(map(str, single_codes + range_codes))
    assert len(NON_ACUTE_SPECIALTIES) == 42


def test_ambulance_arrival_in_cutover_month_counts_in_both_feeds(
    spark, tmp_path, lookups
):
    arrival = datetime(2022, 6, 30, 23, 50)
    current = {
        "arrival_date": arrival.date(),
        "ambulance_ts": datetime(2022, 7, 1, 0, 5),
    }
    legacy = {
        "arrival_ts": arrival,
        "year_month": "202206",
        "site_code": "mh",
        "arrival_mode": "1",
    }
    feeds = {"main_current": [current], "main_legacy": [legacy]}
    data_dir = write_warehouse(tmp_path, {**lookups, **feeds})
    assert sorted(hospital.extract_ambulance_arrivals(spark, data_dir).collect()) == [
        ("main_current", date(2022, 6, 1), 1),
        ("main_legacy", date(2022, 6, 1), 1),
    ]


def test_schema_error_names_feed_and_invalid_columns(spark, tmp_path, lookups):
    data_dir = write_warehouse(tmp_path, {**lookups, "main_legacy": []})
    feed_df = make_df(spark, "attendance_id bigint, dept_type int", [(1, 1)])
    feed_df.write.parquet(f"{data_dir}/main_current.parquet")
    expected_error = "main_current: arrival_date is missing; dept_type is int"
    with pytest.raises(SchemaError, match=expected_error):
        hospital.extract_main_site(spark, data_dir)
