"""Forecast run configuration. The run date is explicit and never read from the system clock."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col


def add_months(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of calendar months, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1:
            raise ValueError(
                f"months are named by their first day: {self.first}, {self.last}"
            )
        if self.last < self.first:
            raise ValueError(f"span ends ({self.last}) before it starts ({self.first})")

    @classmethod
    def starting(cls, first: date, n_months: int = 12) -> MonthSpan:
        return cls(first, add_months(first, n_months - 1))

    @classmethod
    def ending(cls, last: date, n_months: int = 12) -> MonthSpan:
        return cls(add_months(last, 1 - n_months), last)

    @property
    def n_months(self) -> int:
        return (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )

    @property
    def months(self) -> list[date]:
        return [add_months(self.first, offset) for offset in range(self.n_months)]

    def shifted(self, months: int) -> MonthSpan:
        return MonthSpan(add_months(self.first, months), add_months(self.last, months))

    def contains(self, column: str = "month_start") -> Column:
        """Return whether the month in ``column`` falls within the span."""
        return col(column).between(self.first, self.last)


@dataclass(frozen=True)
class Closure:
    """Months when series with ``column == value`` were closed, so counts do not reflect demand."""

    column: str
    value: object
    months: MonthSpan


@dataclass(frozen=True)
class ReportingLag:
    """Marks series with ``column == value`` as having late-arriving data.

    Months after ``anchor_month`` are still under-reported and are excluded. These series are
    forecast from ``anchor_month`` instead of the month before the run.
    """

    column: str
    value: object
    anchor_month: date

    def __post_init__(self) -> None:
        if self.anchor_month.day != 1:
            raise ValueError(
                f"months are named by their first day: {self.anchor_month}"
            )

    def applies(self) -> Column:
        return col(self.column).eqNullSafe(self.value)


@dataclass(frozen=True)
class ForecastConfig:
    """A forecast's run date, published horizon and years excluded from training."""

    run_date: date
    horizon: MonthSpan
    excluded_years: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.horizon.first < self.run_month:
            raise ValueError(
                f"the horizon starts in {self.horizon.first:%Y-%m}, "
                f"before the run month {self.run_month:%Y-%m}"
            )
        if self.horizon.n_months < 12:
            raise ValueError(
                f"the horizon has {self.horizon.n_months} months; it needs 12 or more"
            )

    @property
    def run_month(self) -> date:
        """The month containing the run date, which is still incomplete."""
        return add_months(self.run_date, 0)

    @property
    def anchor_month(self) -> date:
        """The latest complete month, used as the forecast origin."""
        return add_months(self.run_date, -1)

    @property
    def recent_year(self) -> MonthSpan:
        """The latest twelve complete months."""
        return MonthSpan.ending(self.anchor_month)

    @property
    def plan_year(self) -> MonthSpan:
        """The first twelve months of the horizon."""
        return MonthSpan.starting(self.horizon.first)

    def for_plan_year(self) -> ForecastConfig:
        """Return a copy with the horizon limited to its first twelve months."""
        return replace(self, horizon=self.plan_year)

    def months_earlier(self, months: int) -> ForecastConfig:
        """Return a copy with the run date shifted back by ``months`` and the same horizon."""
        month = add_months(self.run_date, -months)
        day = min(self.run_date.day, monthrange(month.year, month.month)[1])
        return replace(self, run_date=month.replace(day=day))

    def years_earlier(self, years: int) -> ForecastConfig:
        """Return a copy with both the run date and the horizon shifted back by ``years``."""
        return replace(
            self.months_earlier(12 * years), horizon=self.horizon.shifted(-12 * years)
        )
