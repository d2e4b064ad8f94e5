import platform
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from demandcast.config import ForecastConfig, MonthSpan, ReportingLag, add_months
from demandcast.functions import codes, keys, periods
from demandcast.functions.values import truncate_to_bigint
from demandcast.session import release_native_memory
from tests.support import make_df


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_month_requires_exact_format(spark):
    invalid_values = [
        "2024-13-01",
        "2024-00-01",
        "2024-2-01",
        "2024-02-02",
        " 2024-2-01",
        "+2024-2-01",
        "-024-02-01",
        "02024-2-01",
        "2024-2 -01",
        "2024-2T-01",
        "2024-2--01",
        "0000-02-01",
        "2024-02-01\n",
        "２０２４-02-01",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", ["2024-02-01", *invalid_values], periods.parse_month(col("x"))
    )
    assert parsed == [date(2024, 2, 1)] + [None] * len(invalid_values)


def test_month_index_is_contiguous_across_excluded_years(spark):
    excluded_years = (2020, 2017, 2021)
    span = MonthSpan(date(2016, 11, 1), date(2022, 2, 1))
    months = [month for month in span.months if month.year not in excluded_years]
    index_expr = periods.to_month_index("x", excluded_years)
    indices = evaluate_expression(spark, "date", months, index_expr)
    assert indices == list(range(indices[0], indices[0] + len(months)))
    assert (
        evaluate_expression(
            spark, "date", months, periods.from_month_index(index_expr, excluded_years)
        )
        == months
    )


def test_month_spine_is_inclusive_and_empty_for_invalid_ranges(spark):
    starts = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1), None]
    spines = evaluate_expression(
        spark, "date", starts, periods.month_spine(col("x"), date(2025, 1, 1))
    )
    assert spines == [starts[:2], starts[1:2], [], []]


def test_financial_years_start_in_april(spark):
    days = [date(2025, 3, 31), date(2025, 4, 1)]
    assert evaluate_expression(spark, "date", days, periods.financial_year("x")) == [
        2024,
        2025,
    ]
    assert evaluate_expression(spark, "date", days, periods.financial_month("x")) == [
        12,
        1,
    ]


def test_map_codes_optionally_ignores_case_and_does_not_trim(spark):
    mapping = {"ZQ320": "North", "ANNEXE": "Annexe"}
    values = ["zQ320", "annexe", " ZQ320", "", None]
    assert evaluate_expression(
        spark, "string", values, codes.map_codes("x", mapping, ignore_case=True)
    ) == [
        "North",
        "Annexe",
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "string", ["zq320"], codes.map_codes("x", mapping)
    ) == [None]


@pytest.mark.parametrize("keep_null", [True, False])
def test_deny_list_respects_keep_null(spark, keep_null):
    is_allowed = codes.passes_deny_list("x", ["L"], keep_null)
    assert evaluate_expression(spark, "string", ["L", "l", None], is_allowed) == [
        False,
        True,
        keep_null,
    ]


def test_feed_window_lower_bound_is_exclusive_at_microsecond_precision(spark):
    boundary = datetime(2022, 6, 1, 23, 59, 59)
    timestamps = [boundary, boundary.replace(microsecond=1), None]
    in_window = codes.in_feed_window("x", after=boundary)
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, in_window) == [
        False,
        True,
        False,
    ]


def test_truncate_to_bigint_tolerates_only_floating_point_error(spark):
    values = [7 - 1e-15, 6.9999, 0.0, 1e19, float("nan")]
    assert evaluate_expression(
        spark, "double", values, truncate_to_bigint(col("x"))
    ) == [7, 6, 0, None, None]


def test_series_folder_names_are_unique_and_path_safe(spark):
    rows = [
        ("a b", "c"),
        ("a", "b c"),
        ("A", "b c"),
        ("", None),
        (None, ""),
        ("../" * 200, "x"),
    ]
    series_df = make_df(spark, "first string, second string", rows)
    names = [
        row[0]
        for row in series_df.select(
            keys.series_folder_name(["first", "second"])
        ).collect()
    ]
    assert len({name.lower() for name in names}) == len(rows)
    assert all(len(name) < 80 and name.replace("-", "").isalnum() for name in names)


def test_date_shifts_handle_short_months():
    config = ForecastConfig(date(2024, 3, 31), MonthSpan.starting(date(2024, 4, 1), 24))
    assert config.months_earlier(1).run_date == date(2024, 2, 29)
    assert config.years_earlier(2).horizon == MonthSpan(
        date(2022, 4, 1), date(2024, 3, 1)
    )
    assert add_months(date(2024, 1, 31), -1) == date(2023, 12, 1)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="first day"):
        MonthSpan(date(2024, 1, 2), date(2024, 3, 1))
    with pytest.raises(ValueError, match="before it starts"):
        MonthSpan(date(2024, 3, 1), date(2024, 1, 1))
    with pytest.raises(ValueError, match="first day"):
        ReportingLag("pool", "late", date(2024, 9, 2))


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other C libraries cannot trim"
)
def test_driver_releases_native_memory(spark):
    assert release_native_memory(spark)
