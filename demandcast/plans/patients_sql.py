"""DuckDB reference queries for the ``patients`` jobs under the default settings."""

from demandcast.plans.hospital_sql import (
    ADMISSION_EVENTS,
    ATTENDANCE_EVENTS,
    MAIN_SITE_FORECAST,
    SATELLITE_FORECAST,
)

STAYS = f"""
    SELECT * FROM ({ADMISSION_EVENTS}) WHERE month_start IS NOT NULL AND specialty IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY spell_id
        ORDER BY loaded_ts DESC, admit_ts DESC, discharge_ts DESC NULLS LAST, specialty DESC,
                 patient_id DESC NULLS LAST
    ) = 1
"""

BED_CENSUS = f"""
    WITH stays AS ({STAYS}),
    nights AS (
        SELECT specialty,
               unnest(range(DATE '2013-04-01', DATE '2024-10-15', INTERVAL 1 DAY))::DATE AS night
        FROM (SELECT DISTINCT specialty FROM stays)
    )
    SELECT nights.specialty, night AS census_date,
           count(*) FILTER (WHERE admit_ts::DATE = night) AS admitted,
           count(*) FILTER (WHERE discharge_ts::DATE > night) AS occupied,
           count(spell_id) FILTER (WHERE discharge_ts IS NULL) AS unclosed
    FROM nights LEFT JOIN stays ON stays.specialty = nights.specialty AND admit_ts::DATE <= night
    GROUP BY ALL
"""

READMISSIONS = f"""
    WITH stays AS ({STAYS})
    SELECT specialty, month_start, count(*) AS n_stays, count(patient_id) AS n_identified,
           count(*) FILTER (WHERE came_back) AS readmissions,
           readmissions / nullif(n_identified, 0) AS share
    FROM (
        SELECT *, EXISTS (
            FROM stays earlier
            WHERE earlier.patient_id = stays.patient_id AND earlier.discharge_ts >= earlier.admit_ts
              AND earlier.discharge_ts < stays.admit_ts
              AND earlier.discharge_ts >= stays.admit_ts - INTERVAL 720 HOURS
        ) AS came_back
        FROM stays
    )
    GROUP BY specialty, month_start
"""

CONVERSION = f"""
    WITH visits AS (
        SELECT attendance_id, patient_id, arrival_date, month_start,
               count(ambulance_ts) > 0 AS by_ambulance
        FROM main_current JOIN calendar_days ON cal_date = arrival_date
        WHERE dept_type = '01' AND patient_id IS NOT NULL
        GROUP BY ALL
    ),
    credited AS (
        SELECT DISTINCT attendance_id, patient_id, arrival_date, true AS has_stay
        FROM ({STAYS}) JOIN visits USING (patient_id)
        WHERE admit_ts::DATE - arrival_date IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY spell_id ORDER BY arrival_date DESC, attendance_id DESC
        ) = 1
    )
    SELECT month_start, by_ambulance, count(*) AS attendances, count(has_stay) AS admitted,
           admitted / attendances AS conversion
    FROM visits LEFT JOIN credited USING (attendance_id, patient_id, arrival_date)
    GROUP BY month_start, by_ambulance
"""

DIVERTED_ATTENDANCES = f"""
    WITH sites AS (
        SELECT unnest(['Main Site', 'Urgent Centre', 'North Unit', 'South Unit']) AS site
    ),
    pairs AS (
        SELECT one.site AS closed_site, other.site AS receiving_site,
               (other.site = 'Main Site')::DOUBLE AS by_default
        FROM sites one JOIN sites other ON one.site NOT IN ('Main Site', other.site)
    ),
    habits AS (
        SELECT practice_id, site, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY practice_id) AS n_all
        FROM ({ATTENDANCE_EVENTS})
        WHERE site IS NOT NULL AND month_start BETWEEN '2023-10-01' AND '2024-09-01'
        GROUP BY practice_id, site
    ),
    shares AS (
        SELECT closed_site, receiving_site, coalesce(
            sum(own.n * if(
                own.practice_id IS NULL OR own.n_all = own.n,
                by_default,
                coalesce(there.n, 0) / (own.n_all - own.n)
            )) / sum(own.n),
            by_default
        ) AS share
        FROM pairs
        LEFT JOIN habits own ON own.site = closed_site
        LEFT JOIN habits there
          ON there.site = receiving_site AND there.practice_id = own.practice_id
        GROUP BY closed_site, receiving_site, by_default
    ),
    plans AS (
        SELECT site, month_start, sum(forecast)::BIGINT AS planned
        FROM (({MAIN_SITE_FORECAST}) UNION ALL ({SATELLITE_FORECAST})) GROUP BY ALL
    ),
    months AS (
        SELECT *, (DATE '2025-04-01' + to_months(unnest(range(72))::INT))::DATE AS month_start
        FROM shares
    )
    SELECT closed_site, receiving_site, months.month_start,
           coalesce(shut.planned, 0) AS displaced, coalesce(own.planned, 0) AS baseline, share,
           baseline + displaced * share AS expected
    FROM months
    LEFT JOIN plans shut ON shut.site = closed_site AND shut.month_start = months.month_start
    LEFT JOIN plans own ON own.site = receiving_site AND own.month_start = months.month_start
"""
