"""Settings shared by all built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from demandcast.config import (
    Closure,
    ForecastConfig,
    MonthSpan,
    ReportingLag,
    add_months,
)
from demandcast.operators.extracts import (
    ADMISSION_RULES,
    ATTENDANCE_RULES,
    LONGER_STAY,
    AdmissionRules,
    AttendanceRules,
)

PANDEMIC_YEAR = 2020

# Periods when a service was almost fully closed; its few attendances would look like low demand.
PRIMARY_CARE_CLOSURE = Closure(
    "dept_type", "03", MonthSpan(date(2020, 10, 1), date(2023, 6, 1))
)
SOUTH_UNIT_CLOSURE = Closure(
    "site", "South Unit", MonthSpan(date(2019, 8, 1), date(2020, 2, 1))
)


@dataclass(frozen=True)
class PlanSettings:
    """Job settings: run date, forecast horizon, model flags, and hospital rules and closures.

    ``exclude_2020`` excludes the pandemic year from seasonal profiles and growth rates.
    ``lag_longer_stays`` accounts for overnight admissions being coded weeks after discharge: those
    series are anchored at ``trusted_month``, by default one month before all other series.
    """

    run_date: date
    horizon: MonthSpan
    exclude_2020: bool = True
    lag_longer_stays: bool = True
    trusted_month: date | None = None
    attendance_rules: AttendanceRules = ATTENDANCE_RULES
    admission_rules: AdmissionRules = ADMISSION_RULES
    main_site_closures: tuple[Closure, ...] = (PRIMARY_CARE_CLOSURE,)
    satellite_closures: tuple[Closure, ...] = (SOUTH_UNIT_CLOSURE,)

    def __post_init__(self) -> None:
        """Validate the month settings to fail fast, before any job reads or writes data."""
        run_month = self.config.run_month
        if self.trusted_month and not self.lag_longer_stays:
            raise ValueError("a trusted month needs longer stays to be lagged")
        if any(lag.anchor_month >= run_month for lag in self.lags):
            raise ValueError(
                f"the trusted month must be before the run month {run_month:%Y-%m}"
            )

    @property
    def config(self) -> ForecastConfig:
        excluded_years = (PANDEMIC_YEAR,) if self.exclude_2020 else ()
        return ForecastConfig(self.run_date, self.horizon, excluded_years)

    @property
    def lags(self) -> tuple[ReportingLag, ...]:
        if not self.lag_longer_stays:
            return ()
        anchor_month = self.trusted_month or add_months(self.run_date, -2)
        return (ReportingLag("stay_class", LONGER_STAY, anchor_month),)


AUTUMN_2024 = PlanSettings(
    date(2024, 10, 15), MonthSpan(date(2025, 4, 1), date(2031, 3, 1))
)
