"""Helpers for twelve-element arrays with one cell per month of year, null for missing months.

Storing each series-year as one row cuts shuffled rows twelvefold and lets the model use array
lookups instead of joins. The functions take column names and pass each twelve-term expression to
Spark as a single SQL string, which keeps query plans fast to build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, element_at, expr, month

MONTHS_OF_YEAR = range(1, 13)
MONTH_COLUMNS = tuple(f"m{moy:02d}" for moy in MONTHS_OF_YEAR)


def _render_cell_sql(template: str, cells: str = "", separator: str = ", ") -> str:
    return separator.join(
        template.format(moy=moy, cell=f"`{cells}`[{moy - 1}]") for moy in MONTHS_OF_YEAR
    )


def sum_into_cells(value: str, moy: str = "moy") -> Column:
    """Aggregate ``value`` into an array with one sum per month of year."""
    return expr(
        f"array({_render_cell_sql(f'sum(if(`{moy}` = {{moy}}, `{value}`, NULL))')})"
    )


def map_cells(template: str, cells: str = "cells") -> Column:
    """Apply a SQL template to each cell, e.g. ``"avg({cell})"``; ``{moy}`` is the cell's month."""
    return expr(f"array({_render_cell_sql(template, cells)})")


def sum_cells(cells: str = "cells", mask: str | None = None) -> Column:
    """Sum the cells, optionally only for months that are non-null in the ``mask`` array."""
    cell = f"if(`{mask}`[{{moy}} - 1] IS NULL, NULL, {{cell}})" if mask else "{cell}"
    return expr(_render_cell_sql(f"coalesce({cell}, 0)", cells, " + "))


def sum_cells_as_double(cells: str = "cells") -> Column:
    """Sum the cells as a double."""
    return expr(_render_cell_sql("coalesce({cell}, 0D)", cells, " + "))


def count_cells(cells: str = "cells", predicate: str = "{cell} IS NOT NULL") -> Column:
    """Count the cells that satisfy ``predicate``; by default, the non-null cells."""
    return expr(_render_cell_sql(f"if({predicate}, 1L, 0L)", cells, " + "))


def non_null_months(cells: str = "cells") -> Column:
    """Return the months of year with a non-null cell, in ascending order."""
    return array_remove(map_cells("if({cell} IS NULL, 0, {moy})", cells), 0)


def get_cell_for_date(cells: Column | str, day: Column | str = "month_start") -> Column:
    """Return the cell for the month containing ``day``."""
    return element_at(cells, month(day))


def month_columns(cells: str = "cells") -> Column:
    """Expand the cells into columns ``m01`` to ``m12``. Use at most once per ``select``."""
    # With plain aliases, constraint propagation would derive 4,096 variants of each constraint.
    return expr(
        f"inline(array(struct({_render_cell_sql('{cell} AS m{moy:02d}', cells)})))"
    )
