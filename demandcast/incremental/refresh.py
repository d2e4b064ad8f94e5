"""Incremental refresh of a stored forecast, recomputing only the series affected by new counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from demandcast.config import ForecastConfig
from demandcast.functions.cells import non_null_months
from demandcast.incremental.revisions import VersionedTable
from demandcast.operators.forecast import Forecast
from demandcast.operators.history import check_counts, drop_unkeyed
from demandcast.operators.model import fit_series
from demandcast.operators.years import (
    annualise,
    month_bits_from,
    mask_months,
    sum_years,
)
from demandcast.session import cached
from demandcast.sources.store import Snapshot, Transaction

HISTORY_TABLE = "history_years"
FORECAST_TABLE = "forecast"


class StoredForecast:
    """A materialised forecast, using ``config``, of all counts ingested into a store.

    The history retains every month, including open and excluded ones, so that the store can advance
    to a later run without rereading its input. A forecast row's zero-based ``revision`` identifies
    the batch or run configuration change that produced it.
    """

    def __init__(self, keys: Sequence[str], config: ForecastConfig) -> None:
        self._keys, self._config = list(keys), config
        self._history = VersionedTable(HISTORY_TABLE, keys, self._summed)
        self._forecast = VersionedTable(FORECAST_TABLE, keys, self._newest)

    def read(self, tables: Snapshot) -> DataFrame:
        return self._forecast.read(tables)

    def refresh(self, tables: Transaction, counts: DataFrame) -> None:
        """Add new counts to the history and append an updated forecast for the affected series.

        A month of year not previously seen in any series changes the completeness criterion, which
        triggers a full recompute.
        """
        check_counts(counts, self._keys)
        self.bring_up_to_date(tables)
        tables.set_note("revision", tables.note("revision", -1) + 1)
        covered_moys = tables.note("covered_moys", [])
        with cached(
            annualise(drop_unkeyed(counts, self._keys), self._keys)
        ) as batch_df:
            self._history.revise(tables, self._cells(batch_df))
            batch_moys = self._moys(batch_df)
            if not tables.has_table(FORECAST_TABLE) or not batch_moys <= set(
                covered_moys
            ):
                self._forecast_all(tables, sorted(batch_moys.union(covered_moys)))
            elif batch_moys:
                affected_df = self._history.read_keys(tables, self._usable(batch_df))
                self._forecast.revise(tables, self._forecast_rows(tables, affected_df))

    def bring_up_to_date(self, tables: Transaction) -> None:
        """Recompute every series if the run month, horizon or excluded years have changed."""
        if tables.note("keys", self._keys) != self._keys:
            raise ValueError(
                f"the store has keys {tables.note('keys')}, not {self._keys}"
            )
        config = self._config
        fingerprint = repr(
            (config.run_month, config.horizon, sorted(config.excluded_years))
        )
        if tables.has_table(HISTORY_TABLE) and tables.note("setup") != fingerprint:
            tables.set_note("revision", tables.note("revision") + 1)
            self._forecast_all(tables, sorted(self._moys(tables.read(HISTORY_TABLE))))
        tables.set_note("keys", self._keys)
        tables.set_note("setup", fingerprint)

    def _usable(self, yearly_df: DataFrame) -> DataFrame:
        included_df = yearly_df.filter(
            ~col("cal_year").isin(list(self._config.excluded_years))
        )
        return mask_months(included_df, month_bits_from(lit(self._config.run_month)))

    def _moys(self, yearly_df: DataFrame) -> set[int]:
        moys_df = self._usable(yearly_df).select(explode(non_null_months())).distinct()
        return {moy for (moy,) in moys_df.collect()}

    def _forecast_all(self, tables: Transaction, covered_moys: list[int]) -> None:
        tables.set_note("covered_moys", covered_moys)
        tables.overwrite(
            FORECAST_TABLE, self._forecast_rows(tables, self._history.read(tables))
        )

    def _forecast_rows(self, tables: Transaction, yearly_df: DataFrame) -> DataFrame:
        covered_moys = lit(tables.note("covered_moys")).cast("array<int>")
        anchor_month = lit(self._config.anchor_month)
        model = fit_series(
            self._usable(yearly_df), self._keys, anchor_month, covered=covered_moys
        )
        monthly_df = Forecast(model, self._keys, self._config.horizon).monthly()
        return monthly_df.withColumn("revision", lit(tables.note("revision")))

    def _cells(self, yearly_df: DataFrame) -> DataFrame:
        return yearly_df.select(*self._keys, "cal_year", "cells")

    def _summed(self, yearly_df: DataFrame) -> DataFrame:
        return self._cells(sum_years(yearly_df, self._keys))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_revision = F.max("revision").over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("_newest", latest_revision)
            .filter("revision = _newest")
            .drop("_newest")
        )
