"""DuckDB reference queries for the ``providers`` jobs under the default settings."""

from demandcast.plans.model_sql import (
    IMMATURE_MONTH_FILTER,
    LAGGED_ANCHOR,
    POOL_KEYS_SQL,
    SERIES_KEYS_SQL,
    forecast_sql,
    matrix_sql,
    methods_sql,
    profile_sql,
    timeline_sql,
    uplifts_sql,
    workings_sql,
)

VALID_MONTH_FILTER = "regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])-01') AND month_text >= '0001'"
VALID_RETURNS = f"""
    SELECT *, TRY_CAST(month_text AS DATE) AS month_start
    FROM monthly_returns
    WHERE provider_id IS NOT NULL AND specialty IS NOT NULL AND stay_class IS NOT NULL
      AND {VALID_MONTH_FILTER} AND admissions > 0
"""


def history_sql(run_month: str = "2024-10-01", condition: str = "true") -> str:
    return f"""
        SELECT {SERIES_KEYS_SQL}, month_start, month(month_start)::INT AS moy,
               sum(admissions)::BIGINT AS actual
        FROM ({VALID_RETURNS})
        WHERE month_start < DATE '{run_month}' AND year(month_start) <> 2020 AND {condition}
        GROUP BY ALL
    """


HISTORY = history_sql()
MATURE_HISTORY = history_sql(condition=f"NOT {IMMATURE_MONTH_FILTER}")

COVERED_BY_OUTAGE = """
    EXISTS (
        SELECT 1 FROM service_outages rule
        WHERE rule.provider_id = months.provider_id
          AND coalesce(rule.specialty, months.specialty) = months.specialty
          AND months.month_start BETWEEN rule.first_month AND coalesce(rule.last_month, 'infinity')
    )
"""
HISTORY_WITHOUT_OUTAGES = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, actual FROM ({HISTORY}) months WHERE NOT {COVERED_BY_OUTAGE}
"""

SEASONAL_PROFILE = profile_sql(HISTORY, SERIES_KEYS_SQL)

ANNUAL_LEVELS = f"""
    SELECT *, lag(cal_year) OVER in_order AS previous_year,
           annual_level / lag(annual_level) OVER in_order AS ratio
    FROM (
        SELECT {SERIES_KEYS_SQL}, year(month_start)::INT AS cal_year, count(*) AS n_months,
               sum(actual)::BIGINT AS total, sum(actual) / count(*) * 12 AS annual_level
        FROM ({HISTORY}) GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY cal_year)
"""

OWN_GROWTH_FORECAST = forecast_sql(HISTORY, SERIES_KEYS_SQL)
PLAN_YEAR_FORECAST = forecast_sql(HISTORY, SERIES_KEYS_SQL, n_months=12)
POOLED_FORECAST = forecast_sql(
    MATURE_HISTORY, SERIES_KEYS_SQL, anchor=LAGGED_ANCHOR, pool=POOL_KEYS_SQL
)

SERIES_UPLIFTS = f"""
    SELECT {SERIES_KEYS_SQL}, cal_year, n_ratios, growth, growth_defaulted, uplift
    FROM ({uplifts_sql(HISTORY, SERIES_KEYS_SQL)})
"""
POOL_UPLIFTS = f"""
    SELECT {POOL_KEYS_SQL}, cal_year, n_series, growth, growth_defaulted, uplift
    FROM ({uplifts_sql(MATURE_HISTORY, POOL_KEYS_SQL)})
    JOIN (
        SELECT {POOL_KEYS_SQL}, count(DISTINCT specialty) AS n_series FROM ({MATURE_HISTORY}) GROUP BY ALL
    ) USING ({POOL_KEYS_SQL})
"""

SERIES_DIAGNOSTICS = f"""
    WITH history AS ({HISTORY}),
    extent AS (
        SELECT {SERIES_KEYS_SQL}, min(month_start) AS first_month, max(month_start) AS last_month,
               count(*) AS n_months, count(DISTINCT year(month_start)) AS n_years,
               count(DISTINCT moy) AS n_moys
        FROM history GROUP BY ALL
    ),
    lacking AS (
        SELECT {SERIES_KEYS_SQL}, string_agg(moy, ',' ORDER BY moy) AS moys
        FROM (SELECT {SERIES_KEYS_SQL}, unnest((SELECT list(DISTINCT moy) FROM history)) AS moy FROM extent)
        ANTI JOIN history USING ({SERIES_KEYS_SQL}, moy)
        GROUP BY ALL
    )
    SELECT extent.*, anchor_actual, coalesce(moys, '') AS missing_moys, method,
           n_years = 1 AS growth_defaulted
    FROM extent
    JOIN ({methods_sql("FROM history", SERIES_KEYS_SQL)}) USING ({SERIES_KEYS_SQL})
    LEFT JOIN lacking USING ({SERIES_KEYS_SQL})
"""

CHAINED_TIMELINE = timeline_sql(HISTORY, SERIES_KEYS_SQL)

HISTORY_WITH_LATEST_MONTH = f"SELECT *, max(month_start) OVER (PARTITION BY {POOL_KEYS_SQL}) AS latest FROM ({MATURE_HISTORY})"
LATEST_MONTH_FORECAST = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, anchor_month,
           (date_diff('month', anchor_month, DATE '2025-04-01') - 1)::INT AS interim_months,
           method, forecast
    FROM ({workings_sql(HISTORY_WITH_LATEST_MONTH, SERIES_KEYS_SQL, anchor="latest", pool=POOL_KEYS_SQL)})
"""

POOL_ROLLUP = f"""
    SELECT {POOL_KEYS_SQL}, 'actual' AS kind, month_start, sum(actual)::BIGINT AS demand,
           count(*) AS n_series
    FROM ({MATURE_HISTORY}) GROUP BY ALL
    UNION ALL
    SELECT {POOL_KEYS_SQL}, 'forecast', month_start, TRY_CAST(sum(forecast) AS BIGINT), count(*)
    FROM ({POOLED_FORECAST}) GROUP BY ALL
"""

PROVIDER_MATRICES = f"""
    SELECT {SERIES_KEYS_SQL}, cal_year, kind,
           row_number() OVER (
               PARTITION BY provider_id ORDER BY specialty, stay_class, cal_year, kind
           ) AS row_no,
           COLUMNS('^m[0-9]+$')
    FROM ({matrix_sql(HISTORY, OWN_GROWTH_FORECAST, SERIES_KEYS_SQL)})
"""


def _run_audit_sql(month: int) -> str:
    history = history_sql(f"2024-{month:02d}-01")
    return f"""
        SELECT DATE '2024-{month:02d}-15' AS run_date, provider_id, count(*) AS forecast_rows,
               TRY_CAST(sum(forecast) AS BIGINT) AS forecast_total,
               7 * count(DISTINCT (specialty, stay_class)) AS uplift_rows
        FROM ({forecast_sql(history, SERIES_KEYS_SQL, anchor=f"DATE '2024-{month - 1:02d}-01'")})
        GROUP BY ALL
    """


ARCHIVE_AUDIT = " UNION ALL ".join(_run_audit_sql(month) for month in (8, 9, 10))
