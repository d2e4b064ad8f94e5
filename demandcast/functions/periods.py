"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of any time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_format,
    datediff,
    expr,
    floor,
    instr,
    last_day,
    lit,
    make_date,
    octet_length,
    sequence,
    trunc,
    when,
)

FINANCIAL_YEAR_START = 4

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _parse_strict(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return _parse_strict(text, _DATE_PATTERN, "date")


def parse_month(text: Column) -> Column:
    """Parse a month in strict ``yyyy-MM-01`` format, returning null if invalid.

    This runs on every return record. The cast validates the digits, so simple format checks are
    sufficient, at a quarter of the cost of a regular expression.
    """
    is_well_formed = (
        (octet_length(text) == 10) & (instr(text, "-") == 5) & text.endswith("-01")
    )
    return when(is_well_formed & (text >= "0001"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return _parse_strict(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def date_parts(date_col: Column | str = "month_start") -> list[Column]:
    """Return the ``cal_year`` and ``moy`` (month of year, 1 to 12) columns."""
    return [F.year(date_col).alias("cal_year"), F.month(date_col).alias("moy")]


def shift_month(
    date_col: Column | str, months: int = 0, fmt: str | None = None
) -> Column:
    """Truncate to the month start and add ``months``. Return a string if ``fmt`` is given."""
    month = trunc(date_col, "month")
    if months:
        month = add_months(month, months)
    return date_format(month, fmt) if fmt else month


def to_month_index(date_col: Column | str, skipped_years: Iterable[int] = ()) -> Column:
    """Convert a date to a consecutive month index, omitting ``skipped_years`` from the calendar."""
    year = F.year(date_col)
    month_index = year * 12 + F.month(date_col) - 1
    for skipped_year in sorted(set(skipped_years)):
        month_index -= when(year > skipped_year, 12).otherwise(0)
    return month_index


def from_month_index(month_index: Column, skipped_years: Iterable[int] = ()) -> Column:
    """Convert an index from ``to_month_index`` back to the first day of its month."""
    months = month_index - 1970 * 12
    for n_skipped, skipped_year in enumerate(sorted(set(skipped_years))):
        months += when(month_index >= (skipped_year - n_skipped) * 12, 12).otherwise(0)
    return add_months(lit(date(1970, 1, 1)), months)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return to_month_index(end) - to_month_index(start)


def month_spine(first: Column | date, last: Column | date) -> Column:
    """Return an array of month starts from ``first`` to ``last``, empty if ``first > last``."""
    if isinstance(first, date) and isinstance(last, date) and first <= last:
        return expr(
            f"sequence(DATE '{first}', last_day(DATE '{last}'), INTERVAL 1 MONTH)"
        )
    first, last = lit(first), lit(last)
    months = sequence(first, last_day(last), expr("INTERVAL 1 MONTH"))
    return when(first <= last, months).otherwise(array().cast("array<date>"))


def day_bucket(date_col: Column | str, n_days: int) -> Column:
    """Return a fixed-width bucket index. Values in one bucket are less than ``n_days`` apart."""
    return floor(datediff(date_col, lit(date(1970, 1, 1))) / n_days)


def financial_year(date_col: Column | str = "month_start") -> Column:
    """Return the calendar year in which the date's April-to-March financial year starts."""
    return F.year(add_months(date_col, 1 - FINANCIAL_YEAR_START))


def financial_month(date_col: Column | str = "month_start") -> Column:
    """Return the month of the financial year: 1 for April, 12 for March."""
    return F.month(add_months(date_col, 1 - FINANCIAL_YEAR_START))


def financial_year_start(fin_year: Column | str) -> Column:
    return make_date(fin_year, lit(FINANCIAL_YEAR_START), lit(1))
