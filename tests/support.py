"""Shared test helpers for running SQL in DuckDB and comparing tables."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandcast.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_float_values), repr(row)]


def sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_same_rows(actual, expected) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def make_df(spark, schema: str, rows):
    """Create a small DataFrame as a local relation, so that using it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_counts_df(spark, series: dict[str, dict[date, int]]):
    """Create a DataFrame of monthly counts keyed by ``name``."""
    rows = [
        (name, *month_count)
        for name, counts in series.items()
        for month_count in counts.items()
    ]
    return make_df(spark, "name string, month_start date, actual bigint", rows)


def make_year_counts(year: int, value, months=range(1, 13)) -> dict[date, int]:
    """Build counts for the given months; ``value`` is a number or a function of the month of year."""
    return {
        date(year, month, 1): value(month) if callable(value) else value
        for month in months
    }


@contextmanager
def running_ahead(
    request, test: Callable, work: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` to a thread pool for each selected case of a parametrised test.

    Spark query planning dominates on small data, so running cases concurrently is several times faster.
    Yields futures keyed by the test's parameter values.
    """
    param_names = list(inspect.signature(work).parameters)
    cases = [
        tuple(item.callspec.params[name] for name in param_names)
        for item in request.session.items
        if item.function is test
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(work, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
