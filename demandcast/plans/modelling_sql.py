"""DuckDB reference queries for the closed-form ``modelling`` jobs under the default settings."""

from demandcast.plans.model_sql import SERIES_KEYS_SQL
from demandcast.plans.providers_sql import HISTORY, SEASONAL_PROFILE, SERIES_UPLIFTS

_PLAN_MONTH = "make_date(if(moy < 4, 2026, 2025), moy, 1)"

TREND_FORECAST = f"""
    WITH centred AS (
        SELECT {SERIES_KEYS_SQL}, moy, t, y, avg(t) OVER alike AS mean_t, avg(y) OVER alike AS mean_y
        FROM (
            SELECT *, date_diff('month', DATE '2025-04-01', month_start) AS t, ln(actual) AS y
            FROM ({HISTORY})
        )
        WINDOW alike AS (PARTITION BY {SERIES_KEYS_SQL}, moy)
    ),
    slopes AS (
        SELECT {SERIES_KEYS_SQL}, count(*) AS n_months,
               coalesce(sum((t - mean_t) * (y - mean_y)) / nullif(sum((t - mean_t) ** 2), 0), 0)
               AS b
        FROM centred GROUP BY ALL
    )
    SELECT {SERIES_KEYS_SQL}, {_PLAN_MONTH} AS month_start, n_months, exp(12 * b) AS yearly_growth,
           exp(mean_y + b * ((moy + 8) % 12 - mean_t)) AS forecast
    FROM (SELECT DISTINCT {SERIES_KEYS_SQL}, moy, mean_t, mean_y FROM centred) JOIN slopes USING ({SERIES_KEYS_SQL})
"""

SMOOTHED_FORECAST = f"""
    WITH RECURSIVE profile AS ({SEASONAL_PROFILE}),
    adjusted AS (
        SELECT {SERIES_KEYS_SQL}, actual / seasonal_mean AS z,
               row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start) AS n
        FROM ({HISTORY}) JOIN profile USING ({SERIES_KEYS_SQL}, moy)
    ),
    smoothed AS (
        SELECT {SERIES_KEYS_SQL}, n + 1 AS n, unnest(range(1, 11)) / 10 AS alpha, z AS level,
               0::DOUBLE AS error
        FROM adjusted WHERE n = 1
        UNION ALL
        SELECT {SERIES_KEYS_SQL}, n + 1, alpha, level + alpha * (z - level),
               error + (z - level) * (z - level)
        FROM smoothed JOIN adjusted USING ({SERIES_KEYS_SQL}, n)
    ),
    best AS (
        SELECT {SERIES_KEYS_SQL}, min(alpha) AS alpha, arg_min(level, alpha) AS final_level
        FROM (
            SELECT {SERIES_KEYS_SQL}, alpha, arg_max(level, n) AS level FROM smoothed
            GROUP BY {SERIES_KEYS_SQL}, alpha
            QUALIFY max(error) <= min(max(error)) OVER (PARTITION BY {SERIES_KEYS_SQL}) + 1e-9
        )
        GROUP BY ALL
    )
    SELECT {SERIES_KEYS_SQL}, {_PLAN_MONTH} AS month_start, alpha, final_level,
           final_level * seasonal_mean * uplift AS forecast
    FROM best JOIN profile USING ({SERIES_KEYS_SQL}) JOIN ({SERIES_UPLIFTS}) USING ({SERIES_KEYS_SQL})
    WHERE cal_year = year({_PLAN_MONTH})
"""

IMPUTED_SEASONAL_PROFILES = f"""
    WITH profile AS (
        SELECT *, count(*) OVER series AS n_moys,
               seasonal_mean / avg(seasonal_mean) OVER series AS shape
        FROM ({SEASONAL_PROFILE}) WINDOW series AS (PARTITION BY {SERIES_KEYS_SQL})
    ),
    borrowed AS (
        SELECT {SERIES_KEYS_SQL}, moy, coalesce(n, 0) AS n_donors, coalesce(mean_shape, 1) AS season_index
        FROM (
            SELECT *, unnest(range(1, 13))::INT AS moy
            FROM (SELECT DISTINCT {SERIES_KEYS_SQL} FROM profile WHERE n_moys < 12)
        )
        LEFT JOIN (
            SELECT specialty, stay_class, moy, count(*) AS n, avg(shape) AS mean_shape
            FROM profile WHERE n_moys = 12 GROUP BY ALL
        ) USING (specialty, stay_class, moy)
    )
    SELECT {SERIES_KEYS_SQL}, moy, n_donors, season_index,
           sum(seasonal_mean * n_months) OVER series / sum(season_index * n_months) OVER series
           * season_index AS base,
           n_months IS NOT NULL AS observed
    FROM borrowed LEFT JOIN profile USING ({SERIES_KEYS_SQL}, moy)
    WINDOW series AS (PARTITION BY {SERIES_KEYS_SQL})
"""
