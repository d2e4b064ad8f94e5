"""DuckDB reference queries that recompute the final state of the ``maintenance`` tables in full."""

from demandcast.plans.assessment_sql import HISTORY_AS_OF_OCTOBER
from demandcast.plans.hospital_sql import ADMISSION_EVENTS
from demandcast.plans.model_sql import SERIES_KEYS_SQL
from demandcast.plans.providers_sql import (
    HISTORY,
    OWN_GROWTH_FORECAST,
    VALID_RETURNS,
    history_sql,
)

MERGED_ADMISSIONS = f"""
    SELECT month_start, specialty, stay_class, count(*) AS admissions,
           count(batch) AS merged_admissions, max(batch) AS last_batch
    FROM (
        SELECT *, if(loaded_ts >= '2024-07-01', date_trunc('month', loaded_ts)::DATE, NULL) AS batch
        FROM ({ADMISSION_EVENTS})
    )
    GROUP BY ALL
"""

LATEST_EPISODES = """
    SELECT episode_id, loaded_ts, admit_ts, discharge_ts, specialty, stay_days, spell_type,
           count(*) OVER (PARTITION BY episode_id) AS n_deliveries
    FROM episodes
    QUALIFY row_number() OVER (
        PARTITION BY episode_id
        ORDER BY loaded_ts DESC, admit_ts DESC NULLS LAST, discharge_ts DESC NULLS LAST,
                 specialty DESC NULLS LAST, stay_days DESC NULLS LAST, spell_type DESC NULLS LAST
    ) = 1
"""

REFRESHED_FORECAST = f"""
    WITH earlier AS ({history_sql(condition="loaded_ts < '2024-10-10'")}),
    later AS ({history_sql(condition="loaded_ts >= '2024-10-10'")})
    SELECT planned.*,
           arrived IS NOT NULL OR EXISTS (SELECT moy FROM later EXCEPT SELECT moy FROM earlier)
           AS refreshed
    FROM ({OWN_GROWTH_FORECAST}) planned
    LEFT JOIN (SELECT DISTINCT {SERIES_KEYS_SQL}, true AS arrived FROM later) USING ({SERIES_KEYS_SQL})
"""

INCREMENTAL_PROFILE = f"""
    SELECT {SERIES_KEYS_SQL}, moy, count(*) AS n_months, sum(actual)::BIGINT AS total,
           avg(actual) AS seasonal_mean
    FROM ({HISTORY_AS_OF_OCTOBER}) GROUP BY ALL
"""

RESTATED_HISTORY = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, coalesce(rebuilt, original.actual) AS actual,
           rebuilt IS NOT NULL AS restated, coalesce(original.actual - rebuilt, 0) AS removed
    FROM ({HISTORY}) original
    LEFT JOIN (
        SELECT {SERIES_KEYS_SQL}, month_start, sum(admissions)::BIGINT AS rebuilt
        FROM (SELECT DISTINCT return_id, {SERIES_KEYS_SQL}, month_start, admissions FROM ({VALID_RETURNS}))
        WHERE month_start BETWEEN '2023-04-01' AND '2024-03-01'
        GROUP BY ALL
    ) USING ({SERIES_KEYS_SQL}, month_start)
"""

ARCHIVED_EPISODES = """
    SELECT date_trunc('month', admit_ts)::DATE AS month_start,
           episode_id, admit_ts, specialty, stay_days, note, loaded_ts
    FROM episodes
"""
