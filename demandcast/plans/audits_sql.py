"""DuckDB reference queries for the ``audits`` jobs under the default settings."""

from demandcast.plans.hospital_sql import (
    ACUTE_SPECIALTIES,
    ADMISSION_EVENTS,
    CURRENT_AMBULANCE_FILTER,
    LEGACY_AMBULANCE_FILTER,
    LEGACY_ATTENDANCE_FILTER,
)
from demandcast.plans.model_sql import POOL_KEYS_SQL, SERIES_KEYS_SQL
from demandcast.plans.providers_sql import (
    COVERED_BY_OUTAGE,
    HISTORY,
    MATURE_HISTORY,
    VALID_RETURNS,
)
from demandcast.sources.schemas import EVENT_FEEDS

FEED_QUALITY_METRICS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, date_trunc('month', loaded_ts)::DATE AS load_month, count(*) AS n_rows,
           count(*) FILTER (WHERE {event_time_col} IS NULL) AS no_date,
           count({event_time_col}) FILTER (WHERE cal_date IS NULL) AS off_calendar,
           count(*) FILTER (WHERE loaded_ts::DATE - cal_date > 30) AS late_rows,
           count(*) FILTER (WHERE delivery > 1) AS repeat_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {event_id_col} ORDER BY loaded_ts) AS delivery
        FROM {feed}
    )
    LEFT JOIN calendar_days ON cal_date = {event_time_col}::DATE
    GROUP BY ALL
    """ for feed, (event_id_col, event_time_col) in EVENT_FEEDS.items())

EXCLUSION_FUNNEL = f"""
    SELECT year(admit_ts)::INT AS admit_year,
           CASE WHEN first_episode IS DISTINCT FROM 'Y' THEN 'not_first'
                WHEN (admit_ts > TIMESTAMP '2013-03-31 23:59:59') IS NOT TRUE THEN 'too_early'
                WHEN coalesce(admission_method, 'EL') = 'EL' THEN 'elective'
                WHEN patient_class IS DISTINCT FROM '1' AND discharge_ts IS NOT NULL
                THEN 'not_inpatient'
                WHEN upper(site_code) IS DISTINCT FROM 'ZQ100' THEN 'other_site'
                WHEN acute IS NULL THEN 'no_acute_code'
                WHEN spell_type IN ('L', 'O') THEN 'spell_type'
                WHEN month_start IS NULL THEN 'no_month'
                WHEN specialty IS NULL THEN 'no_specialty'
                WHEN month_start >= DATE '2024-10-01' THEN 'open_month'
                WHEN year(month_start) = 2020 THEN 'excluded_year'
                WHEN month_start = DATE '2024-09-01' AND stay_days IS DISTINCT FROM '0'
                THEN 'immature'
                ELSE 'kept' END AS outcome,
           count(*) AS n_episodes
    FROM episodes
    LEFT JOIN (SELECT DISTINCT local_code, true AS acute FROM ({ACUTE_SPECIALTIES}))
        USING (local_code)
    LEFT JOIN calendar_days ON cal_date = admit_ts::DATE
    GROUP BY ALL
"""

PROBLEM_CODES = """
    SELECT feed, code, problem, count(*) AS n_rows,
           min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
    FROM (
        SELECT 'minor_units' AS feed, upper(site_code) AS code, 'unmapped' AS problem, loaded_ts
        FROM minor_units WHERE (code IN ('ZQ320', 'ZQ430')) IS NOT TRUE
        UNION ALL
        SELECT 'satellite_legacy', upper(site_code) AS code, 'unmapped', loaded_ts
        FROM satellite_legacy WHERE (code IN ('ZQ210', 'ZQ320', 'ZQ430')) IS NOT TRUE
        UNION ALL
        SELECT 'episodes', local_code,
               CASE WHEN codes IS NULL THEN 'unmapped' WHEN len(codes) > 1 THEN 'ambiguous'
                    WHEN codes[1] IS NULL THEN 'no_national_code' END,
               loaded_ts
        FROM episodes
        LEFT JOIN (SELECT local_code, list(national_code) AS codes FROM specialties GROUP BY ALL)
            USING (local_code)
    )
    WHERE problem IS NOT NULL
    GROUP BY ALL
"""


def _feed_intersection_sql(current_filter: str, legacy_filter: str) -> str:
    return f"""
        SELECT month_start, count(patient_id) AS n
        FROM (
            SELECT patient_id, arrival_date FROM main_current WHERE {current_filter}
            INTERSECT ALL
            SELECT patient_id, arrival_ts::DATE FROM main_legacy WHERE {legacy_filter}
        )
        JOIN calendar_days ON cal_date = arrival_date
        GROUP BY ALL
    """


FEED_OVERLAP = f"""
    SELECT month_start, current_rows, legacy_rows, coalesce(visits.n, 0) AS matched,
           coalesce(counted.n, 0) AS attendances_twice, coalesce(flagged.n, 0) AS ambulances_twice
    FROM (
        SELECT month_start, count(*) AS current_rows
        FROM main_current JOIN calendar_days ON cal_date = arrival_date GROUP BY ALL
    )
    JOIN (
        SELECT month_start, count(*) AS legacy_rows
        FROM main_legacy JOIN calendar_days ON cal_date = arrival_ts::DATE
        WHERE upper(site_code) = 'MH' GROUP BY ALL
    ) USING (month_start)
    LEFT JOIN ({_feed_intersection_sql("true", "upper(site_code) = 'MH'")}) visits USING (month_start)
    LEFT JOIN ({_feed_intersection_sql("true", LEGACY_ATTENDANCE_FILTER)}) counted USING (month_start)
    LEFT JOIN ({_feed_intersection_sql(CURRENT_AMBULANCE_FILTER, LEGACY_AMBULANCE_FILTER)}) flagged USING (month_start)
"""


def _expected_months_sql(end_month_expr: str) -> str:
    return f"""
        WITH history AS ({HISTORY})
        SELECT * FROM (
            SELECT {SERIES_KEYS_SQL}, median(actual) AS median_actual,
                   unnest(generate_series(
                       min(history.month_start), {end_month_expr}, INTERVAL 1 MONTH
                   ))::DATE
                   AS month_start
            FROM history GROUP BY {SERIES_KEYS_SQL}
        )
        LEFT JOIN history USING ({SERIES_KEYS_SQL}, month_start)
        WHERE year(month_start) <> 2020
    """


HISTORY_GAPS = f"""
    SELECT {SERIES_KEYS_SQL}, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*) AS n_months, max(month_start) = DATE '2024-09-01' AS still_open
    FROM (
        SELECT *, count(actual) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start) AS rows_so_far
        FROM ({_expected_months_sql("DATE '2024-09-01'")})
    )
    WHERE actual IS NULL
    GROUP BY {SERIES_KEYS_SQL}, rows_so_far
"""

LOW_ACTIVITY_SPANS = f"""
    SELECT {SERIES_KEYS_SQL}, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*) AS n_months, coalesce(sum(actual), 0)::BIGINT AS actual_total, median_actual,
           bool_or(covered) AS on_record
    FROM (
        SELECT *, {COVERED_BY_OUTAGE} AS covered, 4 * coalesce(actual, 0) < median_actual AS low,
               count(*) FILTER (WHERE NOT low) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start)
               AS normal_so_far
        FROM ({_expected_months_sql("max(history.month_start)")}) months
        WHERE median_actual >= 10
    )
    WHERE low
    GROUP BY {SERIES_KEYS_SQL}, median_actual, normal_so_far
    HAVING count(*) >= 3
"""

ANOMALOUS_YEARS = f"""
    WITH full_years AS (
        SELECT {SERIES_KEYS_SQL}, year(month_start)::INT AS cal_year, sum(admissions) AS total
        FROM ({VALID_RETURNS}) WHERE month_start < DATE '2024-10-01'
        GROUP BY ALL HAVING count(DISTINCT month_start) = 12
    )
    SELECT specialty, cal_year, count(*) AS n_series,
           count(*) FILTER (WHERE 5 * total < 2 * around) AS n_low,
           count(*) FILTER (WHERE 8 * total > 5 * around) AS n_high,
           median(2 * total / around) AS median_ratio,
           2 * n_low > n_series OR 2 * n_high > n_series AS abnormal
    FROM (
        SELECT specialty, this.cal_year, this.total, earlier.total + later.total AS around
        FROM full_years this
        JOIN full_years earlier USING ({SERIES_KEYS_SQL})
        JOIN full_years later USING ({SERIES_KEYS_SQL})
        WHERE earlier.cal_year = this.cal_year - 1 AND later.cal_year = this.cal_year + 1
    )
    GROUP BY specialty, cal_year
"""

CUTOVER_SHIFTS = f"""
    WITH history AS ({HISTORY})
    SELECT {SERIES_KEYS_SQL}, cutover_month, count(*) AS n_pairs,
           sum(earlier.actual)::BIGINT AS total_before, sum(later.actual)::BIGINT AS total_after,
           sum(later.actual) / sum(earlier.actual) AS ratio
    FROM history later
    JOIN history earlier USING ({SERIES_KEYS_SQL}, moy)
    JOIN (
        SELECT provider_id, min(month_start) FILTER (WHERE feed = 'current') AS cutover_month
        FROM ({VALID_RETURNS}) GROUP BY ALL HAVING bool_or(feed = 'legacy')
    ) USING (provider_id)
    WHERE date_diff('month', earlier.month_start, later.month_start) = 12
      AND date_diff('month', cutover_month, later.month_start) BETWEEN 1 AND 11
    GROUP BY ALL
"""

LIKE_FOR_LIKE_GROWTH = f"""
    WITH history AS (SELECT *, year(month_start)::INT AS cal_year FROM ({MATURE_HISTORY})),
    steps AS (
        SELECT {POOL_KEYS_SQL}, cal_year, lag(cal_year) OVER in_order AS previous_year,
               avg(actual) / lag(avg(actual)) OVER in_order AS pooled_ratio
        FROM history GROUP BY {POOL_KEYS_SQL}, cal_year
        WINDOW in_order AS (PARTITION BY {POOL_KEYS_SQL} ORDER BY cal_year)
    )
    SELECT {POOL_KEYS_SQL}, cal_year, previous_year, pooled_ratio, count(earlier) AS n_matched,
           sum(actual) FILTER (WHERE earlier IS NOT NULL) / sum(earlier) AS matched_ratio
    FROM steps
    JOIN history USING ({POOL_KEYS_SQL}, cal_year)
    LEFT JOIN (
        SELECT {SERIES_KEYS_SQL}, moy, cal_year AS previous_year, actual AS earlier FROM history
    ) USING ({SERIES_KEYS_SQL}, moy, previous_year)
    WHERE previous_year IS NOT NULL
    GROUP BY ALL
"""

LAG_TRIANGLE = f"""
    SELECT *, (sum(admissions) OVER so_far)::BIGINT AS known,
           sum(admissions) OVER so_far
           / sum(admissions) OVER (PARTITION BY stay_class, month_start) AS known_share
    FROM (
        SELECT stay_class, month_start,
               greatest(date_diff('month', month_start, loaded_ts), 0)::INT AS lag_months,
               count(*) AS admissions
        FROM ({ADMISSION_EVENTS}) WHERE month_start IS NOT NULL GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY stay_class, month_start ORDER BY lag_months)
"""

_REPORTING_DELAYS = f"""
    SELECT specialty, stay_class, month_start, loaded_ts::DATE - last_day(month_start) AS delay
    FROM ({ADMISSION_EVENTS})
    WHERE specialty IS NOT NULL AND loaded_ts < TIMESTAMP '2024-10-15'
"""
_MATURE_MONTHS_PREDICATE = "BETWEEN '2022-10-01' AND '2023-09-01'"
_COMPLETENESS = f"""
    SELECT avg(if(delay <= DATE '2024-10-14' - last_day(recent.month_start), 1, 0))
    FROM known mature WHERE mature.stay_class = recent.stay_class AND mature.month_start {_MATURE_MONTHS_PREDICATE}
"""

NOWCAST = f"""
    WITH known AS ({_REPORTING_DELAYS})
    SELECT *, reported / nullif(completeness, 0) AS estimate
    FROM (
        SELECT *, ({_COMPLETENESS}) AS completeness
        FROM (
            SELECT specialty, stay_class, month_start, count(*) AS reported,
                   (DATE '2024-10-14' - last_day(month_start))::INT AS age_days
            FROM known WHERE month_start BETWEEN '2024-04-01' AND '2024-09-01' GROUP BY ALL
        ) recent
    )
"""

ANCHOR_READINESS = f"""
    WITH known AS ({_REPORTING_DELAYS})
    SELECT *, month_start IS NOT DISTINCT FROM
              max(if(completeness >= 0.95, month_start, NULL)) OVER (PARTITION BY stay_class)
              AS recommended
    FROM (
        SELECT *, ({_COMPLETENESS}) AS completeness
        FROM (
            SELECT stay_class, make_date(2024, unnest(range(4, 10)), 1) AS month_start
            FROM (SELECT DISTINCT stay_class FROM known WHERE month_start {_MATURE_MONTHS_PREDICATE})
        ) recent
    )
"""
