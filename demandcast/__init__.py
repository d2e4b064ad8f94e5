"""Monthly demand forecasting for any number of series, as Spark DataFrame jobs."""

from demandcast.config import Closure, ForecastConfig, MonthSpan, ReportingLag
from demandcast.operators.feeds import join_calendar, monthly_counts
from demandcast.operators.forecast import (
    Forecast,
    forecast_demand,
    forecast_diagnostics,
)
from demandcast.operators.history import tidy_history
from demandcast.operators.plan_run import Dataset, PlanRun, run_plan
from demandcast.session import build_session
from demandcast.sources.publication import RunArchive
from demandcast.sources.store import TableStore

__all__ = [
    "Closure",
    "Dataset",
    "Forecast",
    "ForecastConfig",
    "MonthSpan",
    "PlanRun",
    "ReportingLag",
    "RunArchive",
    "TableStore",
    "build_session",
    "forecast_demand",
    "forecast_diagnostics",
    "join_calendar",
    "monthly_counts",
    "run_plan",
    "tidy_history",
]
