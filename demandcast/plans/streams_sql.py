"""DuckDB reference queries for the ``streams`` output tables after all input is processed."""

from demandcast.plans.hospital_sql import ATTENDANCE_EVENTS
from demandcast.plans.ingestion_sql import VALIDATED_LINES

LIVE_ATTENDANCE_COUNTS = f"""
    SELECT site, dept_type, month_start, count(*) AS attendances, max(loaded_ts) AS last_loaded_ts
    FROM ({ATTENDANCE_EVENTS})
    WHERE feed NOT LIKE '%legacy'
      AND site IS NOT NULL AND dept_type IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
"""

ROLLING_DEMAND = """
    SELECT period_start, dept_type, count(*) AS attendances, count(ambulance_ts) AS with_ambulance
    FROM (
        SELECT *, date_trunc('week', arrival_date)::DATE - unnest([0, 7, 14, 21]) AS period_start
        FROM main_current JOIN calendar_days ON cal_date = arrival_date
    )
    GROUP BY ALL
"""

DEDUPLICATED_ATTENDANCES = """
    SELECT DISTINCT attendance_id, arrival_date, dept_type, ambulance_ts FROM main_current
"""

MONTH_STATUS = """
    SELECT month_start, dept_type, count(*) FILTER (WHERE loaded_ts < deadline) AS on_time,
           count(*) FILTER (WHERE loaded_ts >= deadline) AS late,
           (SELECT max(loaded_ts) FROM main_current) >= deadline AS closed
    FROM (
        SELECT *, month_start + INTERVAL 1 MONTH + INTERVAL 14 DAY AS deadline
        FROM main_current JOIN calendar_days ON cal_date = arrival_date
    )
    GROUP BY month_start, dept_type, deadline
"""

SURGE_ALERTS = """
    WITH months AS (
        SELECT practice_id, date_trunc('month', arrival_date)::DATE AS month_start, count(*) AS n,
               list_sort(list(loaded_ts)) AS loads
        FROM main_current GROUP BY ALL
    )
    SELECT practice_id, this.month_start, earlier.n AS baseline,
           earlier.n * 5 // 4 + 1 AS threshold, this.n AS attendances,
           this.loads[threshold] AS alert_ts
    FROM months this JOIN months earlier USING (practice_id)
    WHERE earlier.month_start + INTERVAL 12 MONTH = this.month_start
      AND earlier.n >= 5 AND year(earlier.month_start) <> 2020 AND this.n >= threshold
"""

REPORTING_SESSIONS = """
    SELECT provider_id, specialty, min(loaded_ts) AS first_loaded_ts,
           max(loaded_ts) AS last_loaded_ts, count(*) AS n_rows,
           (SELECT max(loaded_ts) FROM monthly_returns) > max(loaded_ts) + INTERVAL 45 DAY AS ended
    FROM (
        SELECT *, count(*) FILTER (WHERE loaded_ts > previous + INTERVAL 45 DAY)
                  OVER (PARTITION BY provider_id, specialty ORDER BY loaded_ts) AS run
        FROM (
            SELECT *, lag(loaded_ts) OVER (PARTITION BY provider_id, specialty ORDER BY loaded_ts)
                      AS previous
            FROM monthly_returns WHERE provider_id IS NOT NULL AND specialty IS NOT NULL
        )
    )
    GROUP BY provider_id, specialty, run
"""

MATCHED_VISITS = """
    SELECT DISTINCT ours.attendance_id AS current_id, theirs.attendance_id AS legacy_id,
           patient_id, arrival_date
    FROM (SELECT DISTINCT * FROM main_current) ours
    JOIN (SELECT DISTINCT *, arrival_ts::DATE AS arrival_date FROM main_legacy) theirs
        USING (patient_id, arrival_date)
    WHERE upper(site_code) = 'MH'
      AND ours.loaded_ts
          BETWEEN theirs.loaded_ts - INTERVAL 30 DAY AND theirs.loaded_ts + INTERVAL 30 DAY
"""

LINES_PER_FILE = f"""
    SELECT file_name, status, count(*) AS n_lines,
           min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM ({VALIDATED_LINES}) GROUP BY ALL
"""
