"""A small test warehouse of edge-case rows. All patients, codes and notes are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.config import MonthSpan, add_months
from demandcast.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
SPECIALTIES = [
    "Chest",
    "CHEST",
    " Chest",
    "",
    "Ear/Nose 'and' \"Throat\"",
    "x" * 320,
    "Ｚ",
    "🚑",
]
STAY_CLASSES = ["0 Day LoS", "1+ Day LoS"]
EDGE_CASE_NOTES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "dos\r\nlines",
    "\\N",
    "\\",
    "🚑",
]
INVALID_MONTHS = [
    "2023-13-01",
    "2023-5-01",
    "2023-05-17",
    " 2023-05-01",
    "2023-05-01\n",
    "",
    None,
]

# Timestamps on either side of a rule's cutoff, and times that daylight saving skips in some zones.
BOUNDARY_TIMESTAMPS = [
    datetime(2010, 12, 31, 23, 59, 59),
    datetime(2013, 3, 31, 23, 59, 59),
    datetime(2013, 3, 31, 23, 59, 59, 1),
    datetime(2017, 11, 30, 23, 59, 59),
    datetime(2022, 6, 1, 23, 59, 59),
    datetime(2022, 6, 1, 23, 59, 59, 500_000),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 10, 1, 0, 30),
    datetime(2024, 2, 29, 12),
]
MISSING_DAY = date(2024, 2, 29)
LATEST_LOAD_TS = datetime(2024, 10, 15, 6)


def write_rows(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file, filling omitted columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{uuid4().hex}.parquet")


def write_warehouse(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir, table, rows)
    return str(data_dir)


def returns(
    admissions_by_month: dict[date, int], specialty: str = "Chest", **overrides
) -> list[dict]:
    """Build one valid ``monthly_returns`` row for each month of a series."""
    defaults = {
        "provider_id": 1,
        "specialty": specialty,
        "stay_class": STAY_CLASSES[0],
        "feed": "current",
        "loaded_ts": datetime(2024, 10, 5),
    }
    counts = (
        {"month_text": month.isoformat(), "admissions": n}
        for month, n in admissions_by_month.items()
    )
    return [defaults | month_fields | overrides for month_fields in counts]


def make_admission(admitted_at: datetime, **overrides) -> dict:
    """Build an episode row that counts as an overnight admission and has no load delay."""
    return {
        "admit_ts": admitted_at,
        "loaded_ts": admitted_at,
        "specialty": "Chest",
        "local_code": "A",
        "first_episode": "Y",
        "admission_method": "EM",
        "patient_class": "1",
        "site_code": "ZQ100",
        **overrides,
    }


def _sample_with_outliers(
    rng: random.Random, default: object, *outliers: object
) -> object:
    return default if rng.random() < 0.85 else rng.choice(outliers)


def _generate_visit(
    rng: random.Random, first_year: int, last_year: int
) -> tuple[datetime | None, dict]:
    start = datetime(first_year, 1, 1)
    span = min(datetime(last_year, 12, 31), LATEST_LOAD_TS) - start
    event_ts = _sample_with_outliers(
        rng,
        start + timedelta(minutes=rng.randrange(span.days * 1440)),
        *BOUNDARY_TIMESTAMPS,
    )
    load_delay = timedelta(days=_sample_with_outliers(rng, 1, -40, 14, 30, 31, 45, 200))
    common_fields = {
        "patient_id": _sample_with_outliers(rng, rng.randrange(40), None, 7),
        "practice_id": _sample_with_outliers(rng, 1, None, 2, 3),
        "loaded_ts": min(event_ts + load_delay, LATEST_LOAD_TS),
    }
    invalid_timestamps = [None, datetime(1900, 1, 1), datetime(2099, 12, 31)]
    return (
        event_ts if rng.random() < 0.97 else rng.choice(invalid_timestamps)
    ), common_fields


def _add_duplicates(
    rng: random.Random, rows: list[dict], amendment: dict
) -> list[dict]:
    """Add exact duplicates, late and amended resends, and skew (one row is about a third of the output)."""
    resends = []
    for row in rng.sample(rows, len(rows) // 10):
        resend_ts = row["loaded_ts"] + timedelta(days=rng.choice([0, 3, 30, 400]))
        resent_row = {**row, "loaded_ts": min(resend_ts, LATEST_LOAD_TS)}
        resends.append(rng.choice([row, resent_row, {**resent_row, **amendment}]))
    all_rows = [*rows, *resends, *[rows[len(rows) // 2]] * (len(rows) // 2)]
    rng.shuffle(all_rows)
    return all_rows


def _generate_attendances(rng: random.Random) -> dict[str, list[dict]]:
    def generate_feed(n_rows: int, years: tuple[int, int], site: str) -> list[dict]:
        rows = []
        for attendance_id in range(n_rows):
            arrival_ts, common_fields = _generate_visit(rng, *years)
            year_month = arrival_ts and f"{arrival_ts:%Y%m}"
            rows.append(
                {
                    **common_fields,
                    "attendance_id": attendance_id,
                    "arrival_ts": arrival_ts,
                    "arrival_date": arrival_ts and arrival_ts.date(),
                    "year_month": _sample_with_outliers(
                        rng, year_month, "201711", "2017111", "", None
                    ),
                    "dept_type": _sample_with_outliers(
                        rng, rng.choice(["01", "01", "03"]), "1", "", None
                    ),
                    "site_code": _sample_with_outliers(
                        rng, site, site.lower(), f" {site}", "ZQ210", "", None
                    ),
                    "arrival_mode": rng.choice(["1", "1", "01", "2", None]),
                    "ambulance_ts": rng.choice([arrival_ts, None]),
                }
            )
        return rows

    feeds = {
        "main_current": generate_feed(900, (2017, 2024), "ZQ100"),
        "main_legacy": generate_feed(500, (2010, 2022), "MH"),
        "urgent_centre": generate_feed(100, (2021, 2024), "ZQ210"),
        "minor_units": generate_feed(100, (2021, 2024), "ZQ320"),
        "satellite_legacy": generate_feed(300, (2010, 2022), "ZQ430"),
    }
    return {
        name: _add_duplicates(rng, rows, {"dept_type": "02"})
        for name, rows in feeds.items()
    }


def _generate_episodes(rng: random.Random) -> list[dict]:
    rows = []
    for episode_id in range(2500):
        admit_ts, common_fields = _generate_visit(rng, 2018, 2024)
        nights = rng.choice([0, 0, 1, 4, -1])
        rows.append(
            {
                **common_fields,
                "episode_id": episode_id,
                "spell_id": episode_id // 2,
                "admit_ts": admit_ts,
                "discharge_ts": _sample_with_outliers(
                    rng, admit_ts and admit_ts + timedelta(nights, 5000), None
                ),
                "specialty": _sample_with_outliers(rng, "Chest", *SPECIALTIES, None),
                "local_code": _sample_with_outliers(
                    rng, "A", "TWICE", "MIXED", "MIND", "NONE", "?", None
                ),
                "stay_days": _sample_with_outliers(
                    rng, str(nights), "00", " 0", "", None
                ),
                "first_episode": _sample_with_outliers(rng, "Y", "y", "N", None),
                "admission_method": _sample_with_outliers(
                    rng, "EM", "EL", "el", "", None
                ),
                "patient_class": _sample_with_outliers(rng, "1", "01", "2", None),
                "site_code": _sample_with_outliers(
                    rng, "ZQ100", "zQ100", " ZQ100", None
                ),
                "spell_type": _sample_with_outliers(rng, None, "L", "O", "A", ""),
                "note": rng.choice(EDGE_CASE_NOTES),
            }
        )
    return _add_duplicates(rng, rows, {"specialty": None, "spell_type": "D"})


def _generate_monthly_returns(rng: random.Random) -> list[dict]:
    months = MonthSpan(date(2015, 4, 1), date(2024, 10, 1)).months
    coverage_patterns = [
        months,
        months,
        months[:50],
        months[-14:],
        months[-2:],
        months[:-3],
        months[:53] + months[72:],
        months[::5],
        [month for month in months if month.month in (9, 12, 1)],
    ]
    ids, rows = count(), []
    series_keys = [(p, s, c) for p in (1, 2) for s in SPECIALTIES for c in STAY_CLASSES]
    series_keys += [
        (3, "Chest", "0 Day LoS"),
        (None, "Chest", ""),
        (1, None, ""),
        (1, "Chest", None),
    ]
    for index, (provider, specialty, stay_class) in enumerate(series_keys):
        level = rng.choice([2, 30, 400])
        for month in coverage_patterns[index % len(coverage_patterns)]:
            admissions = level * rng.uniform(0.8, 1.2) * (1.3 if month.month < 3 else 1)
            due_ts = datetime.combine(add_months(month, 1), datetime.min.time())
            loaded_ts = due_ts + timedelta(
                days=_sample_with_outliers(
                    rng, rng.choice([5, 9, 12]), -20, 14, 45, 150
                )
            )
            row = {
                "return_id": next(ids),
                "provider_id": provider,
                "specialty": specialty,
                "stay_class": stay_class,
                "month_text": month.isoformat(),
                "admissions": round(admissions * (0.5 if month.year == 2020 else 1)),
                "feed": (
                    "legacy"
                    if month < date(2018 + (provider or 0), 7, 1)
                    else "current"
                ),
                "loaded_ts": min(loaded_ts, LATEST_LOAD_TS),
            }
            invalid_overrides = [
                {"month_text": rng.choice(INVALID_MONTHS)},
                {"admissions": rng.choice([0, -4, None])},
            ]
            rows += (
                [row, {**row, **rng.choice(invalid_overrides)}]
                if rng.random() < 0.05
                else [row]
            )
    return _add_duplicates(rng, rows, {"feed": None})


def _generate_outages() -> list[dict]:
    outages = [
        (1, "Chest", date(2022, 1, 1), date(2022, 6, 1)),
        (1, "Chest", date(2022, 1, 1), date(2022, 6, 1)),
        (1, "Chest", date(2022, 4, 15), date(2023, 2, 20)),
        (1, "", date(2024, 7, 1), None),
        (1, "CHEST", date(2019, 5, 2), date(2019, 5, 30)),
        (1, " Chest", date(2023, 5, 1), date(2023, 1, 1)),
        (1, "🚑", None, date(2024, 1, 1)),
        (2, None, date(2019, 11, 1), date(2021, 2, 1)),
        (3, None, date(1900, 1, 1), date(2099, 12, 31)),
        (None, None, date(2015, 1, 1), None),
        (99, "Chest", date(2015, 1, 1), None),
    ]
    columns = ["outage_id", "provider_id", "specialty", "first_month", "last_month"]
    return [
        dict(zip(columns, (outage_id, *outage)))
        for outage_id, outage in enumerate(outages)
    ]


# Raw export lines, most deliberately malformed, mapped to their expected parse status.
RAW_ATTENDANCE_LINES = {
    "attendance_id|arrival_date|dept_type|site_code|ambulance_ts|note": "header",
    '007|2024-02-29|01| zq100|2024-03-10 02:30:00|🚑 "x"': "ok",
    "999999999999999999|2024-01-01||||": "ok",
    None: "blank",
    "": "blank",
    " ": "field_count",
    "1|2024-01-01|01|ZQ100|": "field_count",
    "1|2024-01-01|01|ZQ100||a|b": "field_count",
    "|||||": "bad_id",
    "-1|2024-01-01||||": "bad_id",
    "1\n|2024-01-01||||": "bad_id",
    "١٢|2024-01-01||||": "bad_id",
    "9999999999999999999|2024-01-01||||": "bad_id",
    "1|2023-02-29||||": "bad_date",
    "1|2024-1-01||||": "bad_date",
    "1|2024-01-01 ||||": "bad_date",
    "1|2024-01-01|||2024-01-01 24:00:00|": "bad_timestamp",
    "1|2024-01-01|||2024-01-01T10:00:00|": "bad_timestamp",
    "1|2024-01-01|||2024-02-30 10:00:00|": "bad_timestamp",
    "1|2024-01-01||| |": "bad_timestamp",
}


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    days = (date(2009, 1, 1) + timedelta(days=n) for n in range(6000))
    code_mappings = [
        ("A", "300"),
        ("TWICE", "100"),
        ("TWICE", "100"),
        ("MIXED", ""),
        ("MIXED", "501"),
        ("MIND", "710"),
        ("NONE", None),
        (None, "300"),
    ]
    return {
        **_generate_attendances(rng),
        "episodes": _generate_episodes(rng),
        "monthly_returns": _generate_monthly_returns(rng),
        "service_outages": _generate_outages(),
        "attendance_lines": [
            {
                "line_id": line_id,
                "file_name": f"export {line_id % 3}.txt",
                "line_text": text,
            }
            for line_id, text in enumerate(
                [*RAW_ATTENDANCE_LINES, *RAW_ATTENDANCE_LINES]
            )
        ],
        "specialties": [
            {"local_code": local, "national_code": national}
            for local, national in code_mappings
        ],
        "calendar_days": [
            {"cal_date": day, "month_start": day.replace(day=1)}
            for day in days
            if day != MISSING_DAY
        ],
    }
