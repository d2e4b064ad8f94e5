"""The forecast model in DuckDB's SQL, by months and joins, for checking the jobs against."""

SERIES_KEYS_SQL = "provider_id, specialty, stay_class"
POOL_KEYS_SQL = "provider_id, stay_class"

ANCHOR = "DATE '2024-09-01'"
LAGGED_ANCHOR = (
    f"CASE WHEN stay_class = '1+ Day LoS' THEN DATE '2024-08-01' ELSE {ANCHOR} END"
)
IMMATURE_MONTH_FILTER = f"(stay_class = '1+ Day LoS' AND month_start = {ANCHOR})"


def growth_sql(history: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(ratio) AS n_ratios, coalesce(avg(ratio), 1) AS growth,
               count(ratio) = 0 AS growth_defaulted
        FROM (
            SELECT {keys}, level / lag(level) OVER (PARTITION BY {keys} ORDER BY cal_year) AS ratio
            FROM (
                SELECT {keys}, year(month_start) AS cal_year, avg(actual) AS level
                FROM ({history}) GROUP BY ALL
            )
        )
        GROUP BY ALL
    """


def uplifts_sql(history: str, keys: str) -> str:
    return f"""
        SELECT *, pow(growth, cal_year - 2024) AS uplift
        FROM (
            SELECT *, unnest(range(2025, 2032))::INT AS cal_year FROM ({growth_sql(history, keys)})
        )
    """


def methods_sql(history: str, keys: str, anchor: str = ANCHOR) -> str:
    return f"""
        WITH observed AS ({history})
        SELECT {keys}, max({anchor}) AS anchor_month,
               max(actual) FILTER (WHERE month_start = {anchor}) AS anchor_actual,
               CASE WHEN anchor_actual IS NULL THEN 'mean_no_anchor'
                    WHEN count(DISTINCT month(month_start))
                         < (SELECT count(DISTINCT month(month_start)) FROM observed)
                    THEN 'mean_incomplete'
                    ELSE 'chain' END AS method
        FROM observed GROUP BY {keys}
    """


def profile_sql(history: str, keys: str) -> str:
    return f"""
        SELECT *,
               coalesce(lag(moy) OVER in_order, max(moy) OVER series) AS previous_moy,
               seasonal_mean / coalesce(
                   lag(seasonal_mean) OVER in_order, arg_max(seasonal_mean, moy) OVER series
               ) AS ratio
        FROM (
            SELECT {keys}, moy, count(*) AS n_months, avg(actual) AS seasonal_mean
            FROM ({history}) GROUP BY ALL
        )
        WINDOW series AS (PARTITION BY {keys}), in_order AS (PARTITION BY {keys} ORDER BY moy)
    """


def timeline_sql(history: str, keys: str, anchor: str = ANCHOR) -> str:
    """The path before growth, chained month by month as a running product."""
    return f"""
        SELECT {keys}, month_start,
               CASE WHEN month_start = anchor_month THEN 'Current Position'
                    WHEN month_start < DATE '2025-04-01' THEN 'Interim Period'
                    ELSE 'Forecast Period' END AS phase,
               if(month_start = anchor_month, months.anchor_actual, NULL) AS anchor_actual,
               seasonal_mean, ratio,
               CASE WHEN method = 'chain'
                    THEN product(if(month_start = anchor_month, months.anchor_actual, ratio))
                         OVER (PARTITION BY {keys} ORDER BY month_start)
                    ELSE seasonal_mean END AS base
        FROM (
            SELECT *, month(month_start) AS moy
            FROM (
                SELECT *, unnest(range(anchor_month, DATE '2031-04-01', INTERVAL 1 MONTH))::DATE
                          AS month_start
                FROM ({methods_sql(history, keys, anchor)})
            )
            WHERE month_start > anchor_month OR anchor_actual IS NOT NULL
        ) months
        JOIN ({profile_sql(history, keys)}) USING ({keys}, moy)
    """


def workings_sql(
    history: str,
    keys: str,
    *,
    anchor: str = ANCHOR,
    pool: str | None = None,
    first_year: int = 2025,
    n_months: int = 72,
) -> str:
    """Every factor of the forecast, for ``n_months`` from April of ``first_year``."""
    return f"""
        WITH learned AS ({history}),
        means AS (
            SELECT {keys}, month(month_start) AS moy, avg(actual) AS seasonal_mean
            FROM learned GROUP BY ALL
        ),
        starts AS (
            SELECT {keys}, anchor_month, anchor_actual, method,
                   max(seasonal_mean) FILTER (WHERE moy = month(anchor_month)) AS anchor_mean
            FROM ({methods_sql("FROM learned", keys, anchor)}) JOIN means USING ({keys})
            GROUP BY ALL
        ),
        horizon AS (
            SELECT (DATE '{first_year}-04-01' + to_months(step::INT))::DATE AS month_start,
                   month(month_start) AS moy
            FROM range({n_months}) steps(step)
        )
        SELECT {keys}, month_start, method, anchor_month, anchor_actual, seasonal_mean, growth,
               CASE WHEN method = 'chain' THEN anchor_actual * seasonal_mean / anchor_mean
                    ELSE seasonal_mean END AS base,
               pow(growth, year(month_start) - {first_year} + 1) AS uplift,
               TRY_CAST(trunc(base * uplift * (1 + 1e-12)) AS BIGINT) AS forecast
        FROM starts
        JOIN means USING ({keys})
        JOIN horizon USING (moy)
        JOIN ({growth_sql("FROM learned", pool or keys)}) USING ({pool or keys})
    """


def forecast_sql(history: str, keys: str, **options) -> str:
    workings = workings_sql(history, keys, **options)
    return f"SELECT {keys}, month_start, method, forecast FROM ({workings})"


def matrix_sql(history: str, forecast: str, keys: str) -> str:
    cells = ", ".join(
        f"(sum(demand) FILTER (WHERE month(month_start) = {moy}))::BIGINT AS m{moy:02d}"
        for moy in range(1, 13)
    )
    return f"""
        SELECT {keys}, year(month_start)::INT AS cal_year, kind, {cells}
        FROM (
            SELECT {keys}, month_start, 'actual' AS kind, actual AS demand FROM ({history})
            UNION ALL
            SELECT {keys}, month_start, 'forecast', forecast FROM ({forecast})
        )
        WHERE demand IS NOT NULL
        GROUP BY ALL
    """
