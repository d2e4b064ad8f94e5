"""DuckDB reference queries for the ``traces`` jobs under the default settings."""

from demandcast.plans.hospital_sql import (
    ACUTE_SPECIALTIES,
    ADMISSION_EVENTS,
    ATTENDANCE_EVENTS,
    SATELLITE_NAME,
    STAY_CLASS,
)
from demandcast.plans.model_sql import (
    LAGGED_ANCHOR,
    POOL_KEYS_SQL,
    SERIES_KEYS_SQL,
    growth_sql,
    methods_sql,
    timeline_sql,
    workings_sql,
)
from demandcast.plans.providers_sql import (
    HISTORY,
    HISTORY_WITH_LATEST_MONTH,
    MATURE_HISTORY,
    OWN_GROWTH_FORECAST,
    POOLED_FORECAST,
    VALID_MONTH_FILTER,
    VALID_RETURNS,
)
from demandcast.plans.settings import AUTUMN_2024

CURRENT_FEED = "SELECT * FROM main_current"

CONFORMED_LEGACY_FEED = f"""
    SELECT 'satellite_legacy' AS feed, '03' AS dept_type, {SATELLITE_NAME} AS site,
           attendance_id, arrival_date
    FROM satellite_legacy
"""

SITE_CODE_NAMES = f"""
    SELECT site_code, {SATELLITE_NAME} AS site, count(*) AS n_rows
    FROM satellite_legacy GROUP BY ALL
"""

STAY_DAY_CLASSES = f"""
    SELECT stay_days, {STAY_CLASS} AS stay_class, count(*) AS n_rows FROM episodes GROUP BY ALL
"""

TRUSTED_LEGACY_ROWS = """
    SELECT attendance_id, arrival_ts, year_month, site_code
    FROM main_legacy WHERE year_month BETWEEN '201101' AND '201711'
"""

ADMITTED_EPISODES = f"""
    SELECT episode_id, month_start, specialty, stay_class, national_code FROM ({ADMISSION_EVENTS})
"""

ALLOWED_CODES = f"""
    SELECT national_code, spell_type, count(*) AS n_rows
    FROM episodes JOIN ({ACUTE_SPECIALTIES}) USING (local_code)
    WHERE coalesce(spell_type, '') NOT IN ('L', 'O') GROUP BY ALL
"""

ATTENDANCES_WITH_MONTH = """
    SELECT attendance_id, arrival_ts, month_start
    FROM main_legacy LEFT JOIN calendar_days ON cal_date = arrival_ts::DATE
"""

EPISODES_WITH_NATIONAL_CODES = """
    SELECT episode_id, local_code, national_code
    FROM episodes LEFT JOIN specialties USING (local_code)
"""

LIVE_ATTENDANCES = f"""
    SELECT feed, arrival_date, dept_type, site, attendance_id,
           date_trunc('month', arrival_date)::DATE AS month_start
    FROM ({ATTENDANCE_EVENTS}) WHERE feed NOT LIKE '%legacy'
"""

MONTHLY_EPISODES = """
    SELECT date_trunc('month', admit_ts)::DATE AS month_start, specialty, count(*) AS n_episodes
    FROM episodes GROUP BY ALL
"""

LEGACY_MONTH_MISMATCHES = """
    SELECT year_month, month_start, count(*) AS n_rows,
           year_month IN (strftime(month_start - 1, '%Y%m'), strftime(month_start + 31, '%Y%m'))
           AS one_month_off
    FROM (SELECT *, date_trunc('month', arrival_ts)::DATE AS month_start FROM main_legacy)
    WHERE year_month <> strftime(arrival_ts, '%Y%m')
    GROUP BY ALL
"""

PARSED_MONTHS = f"""
    SELECT *, year(month_start)::INT AS cal_year, month(month_start)::INT AS moy
    FROM (
        SELECT month_text, count(*) AS n_rows,
               if({VALID_MONTH_FILTER}, TRY_CAST(month_text AS DATE), NULL) AS month_start
        FROM monthly_returns GROUP BY ALL
    )
"""

AGGREGATED_RETURNS = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, sum(admissions)::BIGINT AS actual
    FROM ({VALID_RETURNS}) GROUP BY ALL
"""
CLOSED_MONTH_RETURNS = (
    f"SELECT * FROM ({AGGREGATED_RETURNS}) WHERE month_start < DATE '2024-10-01'"
)
NON_EXCLUDED_YEAR_RETURNS = (
    f"SELECT * FROM ({AGGREGATED_RETURNS}) WHERE year(month_start) <> 2020"
)
MATURE_RETURNS = f"SELECT * EXCLUDE (moy) FROM ({MATURE_HISTORY})"

SERIES_LIST = f"SELECT DISTINCT {SERIES_KEYS_SQL} FROM ({HISTORY})"

SERIES_LABELS = f"""
    SELECT provider_id::VARCHAR AS key_1, specialty AS key_2, stay_class AS key_3,
           concat_ws(' ', {SERIES_KEYS_SQL}) AS label
    FROM ({SERIES_LIST})
"""

NOTIFIED_SERIES_HISTORY = f"""
    SELECT * FROM ({HISTORY}) months
    WHERE EXISTS (
        FROM service_outages rule
        WHERE rule.provider_id = months.provider_id
          AND coalesce(rule.specialty, months.specialty) = months.specialty
    )
"""

PROVIDER_CALENDAR = f"""
    WITH history AS ({AGGREGATED_RETURNS})
    SELECT provider_id, month_start, sum(actual)::BIGINT AS demand, count(actual) AS n_series,
           year(month_start) = 2020 OR month_start >= DATE '2024-10-01' AS excluded
    FROM (
        SELECT provider_id,
               unnest(generate_series(
                   min(history.month_start), max(history.month_start), INTERVAL 1 MONTH
               ))::DATE AS month_start
        FROM history GROUP BY provider_id
    )
    LEFT JOIN history USING (provider_id, month_start)
    GROUP BY ALL
"""

LATEST_POOL_MONTHS = f"""
    SELECT {POOL_KEYS_SQL}, max(month_start) AS last_month FROM ({MATURE_HISTORY}) GROUP BY ALL
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"max(actual) FILTER (WHERE moy = {moy}) AS m{moy:02d}" for moy in range(1, 13)
)
SERIES_YEARS = f"""
    SELECT {SERIES_KEYS_SQL}, year(month_start)::INT AS cal_year, {_MONTH_PIVOT_COLUMNS}, 12 * avg(actual) AS annual_level
    FROM ({HISTORY}) GROUP BY ALL
"""

SERIES_GROWTH = growth_sql(HISTORY, SERIES_KEYS_SQL)
POOL_GROWTH = growth_sql(MATURE_HISTORY, POOL_KEYS_SQL)

SERIES_COVERAGE = f"""
    WITH history AS ({HISTORY})
    SELECT *, n_missing = 0 AS complete
    FROM (
        SELECT {SERIES_KEYS_SQL},
               ((SELECT count(DISTINCT moy) FROM history) - count(DISTINCT moy))::INT AS n_missing
        FROM history GROUP BY {SERIES_KEYS_SQL}
    )
"""

SERIES_ANCHORS = f"""
    SELECT * EXCLUDE (method) FROM ({methods_sql(HISTORY, SERIES_KEYS_SQL)}) WHERE anchor_actual IS NOT NULL
"""
POOLED_ANCHORS = f"""
    SELECT * EXCLUDE (method) FROM ({methods_sql(MATURE_HISTORY, SERIES_KEYS_SQL, LAGGED_ANCHOR)})
    WHERE anchor_actual IS NOT NULL
"""


def _months_until_horizon_sql(month_col: str) -> str:
    return f"unnest(range({month_col} + INTERVAL 1 MONTH, DATE '2025-04-01', INTERVAL 1 MONTH))::DATE"


SERIES_INTERIM_MONTHS = f"""
    SELECT {SERIES_KEYS_SQL}, {_months_until_horizon_sql("anchor_month")} AS month_start FROM ({SERIES_ANCHORS})
"""
POOL_INTERIM_MONTHS = f"""
    SELECT *, {_months_until_horizon_sql("last_month")} AS month_start FROM ({LATEST_POOL_MONTHS})
"""

HORIZON_GRID = f"""
    SELECT *, month(month_start)::INT AS moy
    FROM (
        SELECT *, unnest(range(DATE '2025-04-01', DATE '2031-04-01', INTERVAL 1 MONTH))::DATE
                  AS month_start
        FROM ({SERIES_LIST})
    )
"""

POOLED_TIMELINE = timeline_sql(MATURE_HISTORY, SERIES_KEYS_SQL, LAGGED_ANCHOR)
LATEST_MONTH_TIMELINE = timeline_sql(
    HISTORY_WITH_LATEST_MONTH, SERIES_KEYS_SQL, "latest"
)

_POOLED_WORKINGS = workings_sql(
    MATURE_HISTORY, SERIES_KEYS_SQL, anchor=LAGGED_ANCHOR, pool=POOL_KEYS_SQL
)
HORIZON_BASE = f"SELECT {SERIES_KEYS_SQL}, month_start, base FROM ({_POOLED_WORKINGS})"
FORECAST_WORKINGS = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, seasonal_mean, base, uplift, forecast FROM ({_POOLED_WORKINGS})
"""
CHAINED_BASES = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, anchor_actual, seasonal_mean, base
    FROM ({workings_sql(HISTORY, SERIES_KEYS_SQL)}) WHERE method = 'chain'
"""
FALLBACK_BASES = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, method, base
    FROM ({workings_sql(HISTORY, SERIES_KEYS_SQL)}) WHERE method <> 'chain'
"""

_MONTH_COLUMNS = ", ".join(
    f"""max(forecast) FILTER (WHERE month_start = '{month}') AS "{month}" """
    for month in AUTUMN_2024.horizon.months
)
WIDE_PROVIDER_FORECAST = f"""
    SELECT {SERIES_KEYS_SQL}, {_MONTH_COLUMNS} FROM ({OWN_GROWTH_FORECAST}) GROUP BY ALL
"""
PUBLISHED_POOLED_RUN = f"""
    SELECT {SERIES_KEYS_SQL}, {_MONTH_COLUMNS}, DATE '2024-10-15' AS run_date
    FROM ({POOLED_FORECAST}) GROUP BY ALL
"""
