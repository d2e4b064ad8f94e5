"""Helpers for resolving output locations and publishing job results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators.forecast import Forecast
from demandcast.session import new_scratch_path
from demandcast.sources.publication import RunArchive
from demandcast.sources.store import TableStore

FORECAST_TABLE = "forecast"
UPLIFT_TABLE = "uplifts"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return str(output) if output else new_scratch_path(spark, "output")


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, resolve_output_dir(spark, output))


def open_archive(spark: SparkSession, output: str | None) -> RunArchive:
    return RunArchive(spark, resolve_output_dir(spark, output))


def publish_forecast(archive: RunArchive, run_date: date, forecast: Forecast) -> None:
    """Publish a forecast together with its yearly uplifts."""
    tables = {FORECAST_TABLE: forecast.monthly(), UPLIFT_TABLE: forecast.uplifts()}
    archive.write_run(run_date, tables)


def publish_and_return_forecast(
    forecast: Forecast, run_date: date, output: str | None
) -> DataFrame:
    """Fit once, publish the yearly uplift table under the run date, and return the forecast.

    The monthly rows are also published if ``output`` is set. Otherwise they are only returned to
    the caller, since they are much larger than the rest of the output.
    """
    fitted = forecast.materialised()
    archive = open_archive(fitted.model.sparkSession, output)
    if output:
        publish_forecast(archive, run_date, fitted)
    else:
        archive.write_run(run_date, {UPLIFT_TABLE: fitted.uplifts()})
    return fitted.monthly()
