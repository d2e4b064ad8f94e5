"""DuckDB reference queries for the ``hospital`` jobs under the default settings."""

from demandcast.plans.model_sql import (
    ANCHOR,
    LAGGED_ANCHOR,
    forecast_sql,
    matrix_sql,
    methods_sql,
    uplifts_sql,
    workings_sql,
)

LEGACY_ATTENDANCE_FILTER = (
    "upper(site_code) = 'MH' AND year_month BETWEEN '201101' AND '201711'"
)
LEGACY_AMBULANCE_FILTER = "upper(site_code) = 'MH' AND year_month BETWEEN '201101' AND '202206' AND arrival_mode = '1'"
CURRENT_AMBULANCE_FILTER = "ambulance_ts > TIMESTAMP '2022-06-01 23:59:59'"
UNIT_NAME = "CASE upper(site_code) WHEN 'ZQ320' THEN 'North Unit' WHEN 'ZQ430' THEN 'South Unit' END"
SATELLITE_NAME = (
    f"CASE upper(site_code) WHEN 'ZQ210' THEN 'Urgent Centre' ELSE {UNIT_NAME} END"
)
STAY_CLASS = "CASE WHEN stay_days = '0' THEN '0 Day LoS' ELSE '1+ Day LoS' END"
USABLE_MONTH_FILTER = "month_start < DATE '2024-10-01' AND year(month_start) <> 2020"

_NON_ACUTE_CODE_PATTERN = "199|223|29[01]|331|34[4-6]|360|424|499|501|560|65[0-9]|66[0-2]|700|71[0-35]|72[0-7]|840|920"
ACUTE_SPECIALTIES = f"FROM specialties WHERE NOT regexp_full_match(national_code, '{_NON_ACUTE_CODE_PATTERN}')"

_PASSTHROUGH_COLUMNS = "attendance_id, patient_id, practice_id, loaded_ts"
ATTENDANCE_EVENTS = f"""
    SELECT feed, attendance_id, arrival_date, month_start, dept_type, site,
           patient_id, practice_id, loaded_ts
    FROM (
        SELECT 'main_current' AS feed, arrival_date, dept_type, 'Main Site' AS site, {_PASSTHROUGH_COLUMNS}
        FROM main_current
        UNION ALL
        SELECT 'main_legacy', arrival_ts::DATE, '01', 'Main Site', {_PASSTHROUGH_COLUMNS}
        FROM main_legacy WHERE {LEGACY_ATTENDANCE_FILTER}
        UNION ALL
        SELECT 'urgent_centre', arrival_date, dept_type, 'Urgent Centre', {_PASSTHROUGH_COLUMNS}
        FROM urgent_centre
        UNION ALL
        SELECT 'minor_units', arrival_date, dept_type, {UNIT_NAME}, {_PASSTHROUGH_COLUMNS} FROM minor_units
        UNION ALL
        SELECT 'satellite_legacy', arrival_date, '03', {SATELLITE_NAME}, {_PASSTHROUGH_COLUMNS}
        FROM satellite_legacy WHERE arrival_date >= DATE '2011-01-01'
    )
    LEFT JOIN calendar_days ON cal_date = arrival_date
"""

ADMISSION_EVENTS = f"""
    SELECT episodes.*, national_code, {STAY_CLASS} AS stay_class, month_start
    FROM episodes
    JOIN ({ACUTE_SPECIALTIES}) USING (local_code)
    LEFT JOIN calendar_days ON cal_date = admit_ts::DATE
    WHERE first_episode = 'Y' AND admit_ts > TIMESTAMP '2013-03-31 23:59:59'
      AND admission_method <> 'EL' AND (patient_class = '1' OR discharge_ts IS NULL)
      AND upper(site_code) = 'ZQ100' AND coalesce(spell_type, '') NOT IN ('L', 'O')
"""

ATTENDANCE_COUNTS = f"""
    SELECT feed, month_start, dept_type, site, count(*) AS attendances
    FROM ({ATTENDANCE_EVENTS}) GROUP BY ALL
"""
MAIN_SITE_COUNTS = f"SELECT * FROM ({ATTENDANCE_COUNTS}) WHERE feed LIKE 'main%'"
SATELLITE_COUNTS = f"SELECT * FROM ({ATTENDANCE_COUNTS}) WHERE feed NOT LIKE 'main%'"

AMBULANCE_COUNTS = f"""
    SELECT feed, month_start, count(*) AS arrivals
    FROM (
        SELECT 'main_current' AS feed, arrival_date FROM main_current WHERE {CURRENT_AMBULANCE_FILTER}
        UNION ALL
        SELECT 'main_legacy', arrival_ts::DATE FROM main_legacy WHERE {LEGACY_AMBULANCE_FILTER}
    )
    LEFT JOIN calendar_days ON cal_date = arrival_date
    GROUP BY ALL
"""

ADMISSION_COUNTS = f"""
    SELECT month_start, specialty, stay_class, count(*) AS admissions
    FROM ({ADMISSION_EVENTS}) GROUP BY ALL
"""

MAIN_SITE_HISTORY = f"""
    SELECT dept_type, site, month_start, sum(attendances)::BIGINT AS actual
    FROM ({MAIN_SITE_COUNTS})
    WHERE {USABLE_MONTH_FILTER} AND dept_type IS NOT NULL
      AND NOT (dept_type = '03' AND month_start BETWEEN '2020-10-01' AND '2023-06-01')
    GROUP BY ALL
"""
SATELLITE_HISTORY = f"""
    SELECT dept_type, site, month_start, sum(attendances)::BIGINT AS actual
    FROM ({SATELLITE_COUNTS})
    WHERE {USABLE_MONTH_FILTER} AND dept_type IS NOT NULL AND site IS NOT NULL
      AND NOT (site = 'South Unit' AND month_start BETWEEN '2019-08-01' AND '2020-02-01')
    GROUP BY ALL
"""
AMBULANCE_HISTORY = f"""
    SELECT 'Ambulance' AS label, month_start, sum(arrivals)::BIGINT AS actual
    FROM ({AMBULANCE_COUNTS}) WHERE {USABLE_MONTH_FILTER} GROUP BY ALL
"""
ADMISSION_HISTORY = f"""
    SELECT specialty, stay_class, month_start, admissions AS actual
    FROM ({ADMISSION_COUNTS})
    WHERE {USABLE_MONTH_FILTER} AND specialty IS NOT NULL
      AND NOT (stay_class = '1+ Day LoS' AND month_start = DATE '2024-09-01')
"""

MAIN_SITE_FORECAST = forecast_sql(MAIN_SITE_HISTORY, "dept_type, site")
SATELLITE_FORECAST = forecast_sql(SATELLITE_HISTORY, "dept_type, site")
AMBULANCE_FORECAST = forecast_sql(AMBULANCE_HISTORY, "label")
ADMISSION_FORECAST = forecast_sql(
    ADMISSION_HISTORY, "specialty, stay_class", anchor=LAGGED_ANCHOR, pool="stay_class"
)

PRACTICE_FORECAST = forecast_sql(
    f"""
    SELECT practice_id, site, month_start, count(*) AS actual
    FROM ({ATTENDANCE_EVENTS})
    WHERE {USABLE_MONTH_FILTER} AND practice_id IS NOT NULL AND site IS NOT NULL
    GROUP BY ALL
    """,
    "practice_id, site",
)


def _union_sections_sql(
    main_sql: str,
    satellite_sql: str,
    ambulance_sql: str,
    admissions_sql: str,
    columns: str,
) -> str:
    return f"""
        SELECT 1 AS section, dept_type AS key_1, site AS key_2, {columns} FROM ({main_sql})
        UNION ALL SELECT 2, dept_type, site, {columns} FROM ({satellite_sql})
        UNION ALL SELECT 3, label, NULL, {columns} FROM ({ambulance_sql})
        UNION ALL SELECT 4, specialty, stay_class, {columns} FROM ({admissions_sql})
    """


def _rekey_by_pool_sql(sections_sql: str) -> str:
    return f"""
        SELECT * REPLACE (
            if(section = 4, key_2, key_1) AS key_1, if(section = 4, NULL, key_2) AS key_2
        )
        FROM ({sections_sql})
    """


CLEAN_HISTORIES = _union_sections_sql(
    MAIN_SITE_HISTORY,
    SATELLITE_HISTORY,
    AMBULANCE_HISTORY,
    ADMISSION_HISTORY,
    "month_start, actual",
)
PLAN_FORECASTS = _union_sections_sql(
    MAIN_SITE_FORECAST,
    SATELLITE_FORECAST,
    AMBULANCE_FORECAST,
    ADMISSION_FORECAST,
    "month_start, method, forecast",
)
PUBLISHED_PLAN = f"""
    SELECT section, key_1, key_2, month_start, DATE '2024-10-15' AS run_date, forecast
    FROM ({PLAN_FORECASTS}) WHERE forecast IS NOT NULL
"""


def _diagnostics_sql(history_sql: str, keys: str, anchor_expr: str = ANCHOR) -> str:
    month_count_expr = "count(DISTINCT month(month_start))"
    return f"""
        SELECT * FROM ({methods_sql(history_sql, keys, anchor_expr)})
        JOIN (
            SELECT {keys}, ((SELECT {month_count_expr} FROM ({history_sql})) - {month_count_expr})::INT AS n_missing_moys
            FROM ({history_sql}) GROUP BY {keys}
        ) USING ({keys})
    """


PLAN_DIAGNOSTICS = _union_sections_sql(
    _diagnostics_sql(MAIN_SITE_HISTORY, "dept_type, site"),
    _diagnostics_sql(SATELLITE_HISTORY, "dept_type, site"),
    _diagnostics_sql(AMBULANCE_HISTORY, "label"),
    _diagnostics_sql(ADMISSION_HISTORY, "specialty, stay_class", LAGGED_ANCHOR),
    "anchor_month, anchor_actual, method, n_missing_moys",
)

PLAN_UPLIFTS = f"""
    SELECT section, dept_type, site, label, stay_class, cal_year, growth, uplift
    FROM (
        SELECT 1 AS section, * FROM ({uplifts_sql(MAIN_SITE_HISTORY, "dept_type, site")})
        UNION ALL BY NAME
        SELECT 2 AS section, * FROM ({uplifts_sql(SATELLITE_HISTORY, "dept_type, site")})
        UNION ALL BY NAME
        SELECT 3 AS section, * FROM ({uplifts_sql(AMBULANCE_HISTORY, "label")})
        UNION ALL BY NAME
        SELECT 4 AS section, * FROM ({uplifts_sql(ADMISSION_HISTORY, "stay_class")})
    )
"""

PLAN_MATRIX = f"""
    SELECT section, key_1, key_2, cal_year, kind,
           row_number() OVER (ORDER BY section, key_1, key_2, cal_year, kind) AS row_no,
           COLUMNS('^m[0-9]+$')
    FROM (
        {matrix_sql(_rekey_by_pool_sql(CLEAN_HISTORIES), _rekey_by_pool_sql(PLAN_FORECASTS), "section, key_1, key_2")}
    )
"""

CHART_LINES = f"""
    SELECT section, key_1, key_2, cal_year, kind, unnest(range(1, 13))::INT AS moy,
           concat_ws(' ', key_1, key_2) AS label,
           CASE WHEN cal_year <= 2024 THEN 'past' WHEN cal_year <= 2026 THEN 'next'
                ELSE 'later' END AS band,
           unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS demand
    FROM ({PLAN_MATRIX})
"""

REPORT_INDEX = f"""
    SELECT section, key_1, key_2, label, count(*) // 12 AS report_rows,
           min(cal_year) AS first_year, max(cal_year) AS last_year,
           coalesce(sum(demand) FILTER (WHERE kind = 'actual'), 0)::BIGINT AS actual_total,
           coalesce(sum(demand) FILTER (WHERE kind = 'forecast'), 0)::BIGINT AS forecast_total
    FROM ({CHART_LINES}) GROUP BY ALL
"""


def _plan_as_of_sql(run_month: int, trusted: int) -> str:
    """Build the query for all four forecasts from rows loaded before the 15th of a month in 2024."""
    run_date = f"DATE '2024-{run_month:02d}-15'"
    default_anchor = f"DATE '2024-{run_month - 1:02d}-01'"
    lagged_anchor = (
        f"if(stay_class = '1+ Day LoS', DATE '2024-{trusted:02d}-01', {default_anchor})"
    )
    feeds = "main_current main_legacy urgent_centre minor_units satellite_legacy episodes".split()
    snapshot_ctes = [
        f"{feed} AS (FROM {feed} WHERE loaded_ts < {run_date})" for feed in feeds
    ]
    admissions_sql = f"""
        SELECT *, admissions AS actual FROM ({ADMISSION_COUNTS})
        WHERE {USABLE_MONTH_FILTER} AND specialty IS NOT NULL
    """

    def build_section_sql(
        history_sql: str,
        keys: str,
        anchor_expr: str = default_anchor,
        pool: str | None = None,
    ) -> str:
        training_sql = f"FROM ({history_sql}) WHERE month_start <= {anchor_expr}"
        return workings_sql(training_sql, keys, anchor=anchor_expr, pool=pool)

    sections_sql = _union_sections_sql(
        build_section_sql(MAIN_SITE_HISTORY, "dept_type, site"),
        build_section_sql(SATELLITE_HISTORY, "dept_type, site"),
        build_section_sql(AMBULANCE_HISTORY, "label"),
        build_section_sql(
            admissions_sql, "specialty, stay_class", lagged_anchor, "stay_class"
        ),
        f"month_start, anchor_month, method, forecast, {run_date} AS run_date",
    )
    return f"WITH {', '.join(snapshot_ctes)} FROM ({sections_sql})"


PLAN_AS_OF_RUN_DATE = _plan_as_of_sql(10, trusted=8)

MATURING_PLANS = f"""
    WITH runs AS (
        ({_plan_as_of_sql(8, trusted=5)})
        UNION ALL ({_plan_as_of_sql(9, trusted=7)})
        UNION ALL ({_plan_as_of_sql(10, trusted=9)})
    )
    SELECT runs.run_date, runs.* EXCLUDE (run_date), runs.forecast - earlier.forecast AS revision
    FROM runs LEFT JOIN runs earlier
      ON earlier.run_date + INTERVAL 1 MONTH = runs.run_date AND earlier.section = runs.section
     AND earlier.key_1 = runs.key_1 AND earlier.key_2 IS NOT DISTINCT FROM runs.key_2
     AND earlier.month_start = runs.month_start
"""
