"""DuckDB SQL reference queries for the ``assessment`` jobs under the default settings."""

from itertools import product

from demandcast.plans import hospital_sql
from demandcast.plans.model_sql import (
    ANCHOR,
    IMMATURE_MONTH_FILTER,
    LAGGED_ANCHOR,
    POOL_KEYS_SQL,
    SERIES_KEYS_SQL,
    forecast_sql,
    workings_sql,
)
from demandcast.plans.providers_sql import (
    HISTORY,
    HISTORY_WITHOUT_OUTAGES,
    OWN_GROWTH_FORECAST,
    PLAN_YEAR_FORECAST,
    POOLED_FORECAST,
    VALID_RETURNS,
    history_sql,
)

FIN_YEAR = "year(month_start - INTERVAL 3 MONTH)::INT"
RECENT_YEAR_FILTER = "month_start BETWEEN '2023-10-01' AND '2024-09-01'"


def _history_before_october_sql(year: int) -> str:
    return f"SELECT * FROM history WHERE month_start < DATE '{year}-10-01'"


def _past_plan_sql(year: int) -> str:
    anchor = f"DATE '{year}-09-01'"
    return forecast_sql(
        _history_before_october_sql(year),
        SERIES_KEYS_SQL,
        anchor=anchor,
        first_year=year + 1,
        n_months=12,
    )


def _year_totals_sql(history_query: str, anchor: str = ANCHOR) -> str:
    return f"""
        SELECT {SERIES_KEYS_SQL}, method, sum(forecast)::BIGINT AS total
        FROM ({forecast_sql(history_query, SERIES_KEYS_SQL, anchor=anchor, n_months=12)}) GROUP BY ALL
    """


_PAST_PLANS = " UNION ALL ".join(
    f"SELECT DATE '{year}-10-15' AS run_date, * FROM ({_past_plan_sql(year)})"
    for year in range(2016, 2024)
)
SCORED_FORECASTS = f"""
    WITH history AS ({HISTORY})
    SELECT * FROM ({_PAST_PLANS}) JOIN history USING ({SERIES_KEYS_SQL}, month_start)
"""

ERRORS_BY_LEAD = f"""
    SELECT run_date, method, month_start,
           (date_diff('month', run_date, month_start) + 1)::INT AS lead_months,
           count(*) AS n_scored, sum(actual)::BIGINT AS actual_total,
           sum(forecast)::BIGINT AS forecast_total,
           sum(abs(forecast - actual))::BIGINT AS abs_error,
           sum(abs(forecast - actual)) / sum(actual) AS wape
    FROM ({SCORED_FORECASTS}) GROUP BY ALL
"""

FORECAST_INTERVALS = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, method, forecast, coalesce(n, 0) AS n_errors,
           forecast * ratios[(n + 9) // 10] AS lower_bound,
           forecast * ratios[(9 * n + 9) // 10] AS upper_bound
    FROM (SELECT *, month(month_start) AS moy FROM ({PLAN_YEAR_FORECAST}))
    LEFT JOIN (
        SELECT method, moy, count(*) AS n, list_sort(list(actual / forecast)) AS ratios
        FROM ({SCORED_FORECASTS}) WHERE forecast <> 0 GROUP BY ALL
    ) USING (method, moy)
"""


def _candidate_forecasts_sql(year: int) -> str:
    return f"""
        SELECT {SERIES_KEYS_SQL}, month_start, unnest([1, 2, 3]) AS priority,
               unnest(['model', 'last_year', 'seasonal_mean']) AS candidate,
               unnest([forecast, latest, mean]) AS forecast
        FROM (SELECT *, month(month_start) AS moy FROM ({_past_plan_sql(year)}))
        JOIN (
            SELECT {SERIES_KEYS_SQL}, moy, arg_max(actual, month_start) AS latest,
                   (sum(actual) // count(*))::BIGINT AS mean
            FROM ({_history_before_october_sql(year)}) GROUP BY ALL
        ) USING ({SERIES_KEYS_SQL}, moy)
    """


BEST_METHODS = f"""
    WITH history AS ({HISTORY}),
    winners AS (
        SELECT {SERIES_KEYS_SQL}, candidate AS winner, sum(abs(forecast - actual))::BIGINT AS trial_error
        FROM ({_candidate_forecasts_sql(2022)}) JOIN history USING ({SERIES_KEYS_SQL}, month_start)
        GROUP BY {SERIES_KEYS_SQL}, candidate, priority
        QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY trial_error, priority) = 1
    )
    SELECT {SERIES_KEYS_SQL}, month_start, candidate AS winner, trial_error, forecast
    FROM ({_candidate_forecasts_sql(2024)}) LEFT JOIN winners USING ({SERIES_KEYS_SQL})
    WHERE candidate = coalesce(winners.winner, 'model')
"""

PLAN_VARIANCES = f"""
    WITH history AS ({HISTORY})
    SELECT {SERIES_KEYS_SQL}, month_start, forecast AS planned, actual,
           coalesce(actual, 0) - coalesce(forecast, 0) AS variance,
           (sum(coalesce(actual, 0) - coalesce(forecast, 0))
               OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start))::BIGINT AS variance_ytd,
           CASE WHEN forecast IS NULL THEN 'unplanned' WHEN actual IS NULL THEN 'unreported'
                WHEN 10 * actual > 11 * forecast THEN 'over'
                WHEN 10 * actual < 9 * forecast THEN 'under' ELSE 'on_plan' END AS status
    FROM ({_past_plan_sql(2023)}) FULL JOIN history USING ({SERIES_KEYS_SQL}, month_start)
    WHERE month_start BETWEEN '2024-04-01' AND '2024-09-01'
"""

_HISTORY_AS_OF_JULY = history_sql("2024-07-01", "loaded_ts < TIMESTAMP '2024-07-15'")
HISTORY_AS_OF_OCTOBER = history_sql("2024-10-01", "loaded_ts < TIMESTAMP '2024-10-15'")
FORECAST_REVISIONS = f"""
    SELECT {SERIES_KEYS_SQL}, july.method AS old_method, october.method AS new_method,
           july.total AS old_total, october.total AS new_total,
           october.total - coalesce(july.total, 0) AS revision,
           CASE WHEN july.method IS NULL THEN 'new' WHEN july.total = october.total THEN 'same'
                ELSE 'revised' END AS status
    FROM ({_year_totals_sql(HISTORY_AS_OF_OCTOBER)}) october
    LEFT JOIN ({_year_totals_sql(_HISTORY_AS_OF_JULY, "DATE '2024-06-01'")}) july USING ({SERIES_KEYS_SQL})
"""

OUTAGE_IMPACT = f"""
    SELECT {SERIES_KEYS_SQL}, months_removed, whole.method AS method_before, whole.total AS total_before,
           cut.method AS method_after, cut.total AS total_after
    FROM (
        SELECT {SERIES_KEYS_SQL}, count(*) AS months_removed
        FROM ({HISTORY}) ANTI JOIN ({HISTORY_WITHOUT_OUTAGES}) USING ({SERIES_KEYS_SQL}, month_start)
        GROUP BY ALL
    )
    JOIN ({_year_totals_sql(HISTORY)}) whole USING ({SERIES_KEYS_SQL})
    LEFT JOIN ({_year_totals_sql(HISTORY_WITHOUT_OUTAGES)}) cut USING ({SERIES_KEYS_SQL})
"""


def _scenario_sql(exclude_2020: bool, lag_longer_stays: bool) -> str:
    history_query = f"""
        SELECT {SERIES_KEYS_SQL}, month_start, sum(admissions) AS actual FROM ({VALID_RETURNS})
        WHERE month_start < DATE '2024-10-01'
          AND NOT ({exclude_2020} AND year(month_start) = 2020) AND NOT ({lag_longer_stays} AND {IMMATURE_MONTH_FILTER})
        GROUP BY ALL
    """
    return f"""
        SELECT {exclude_2020} AS exclude_2020, {lag_longer_stays} AS lag_longer_stays, {POOL_KEYS_SQL},
               {FIN_YEAR} AS fin_year, TRY_CAST(sum(forecast) AS BIGINT) AS forecast_total
        FROM ({forecast_sql(history_query, SERIES_KEYS_SQL, anchor=LAGGED_ANCHOR if lag_longer_stays else ANCHOR, pool=POOL_KEYS_SQL)})
        GROUP BY ALL
    """


_SCENARIOS = " UNION ALL ".join(
    _scenario_sql(*flags) for flags in product((True, False), repeat=2)
)
SCENARIO_TOTALS = f"""
    WITH totals AS ({_SCENARIOS})
    SELECT totals.*, totals.forecast_total - both_on.forecast_total AS difference
    FROM totals
    LEFT JOIN (FROM totals WHERE exclude_2020 AND lag_longer_stays) both_on USING ({POOL_KEYS_SQL}, fin_year)
"""


def _level_totals_sql(level: str, *keys: str) -> str:
    group_keys = ", ".join(["fin_year", *keys])
    return f"""
        SELECT '{level}' AS plan_level, *
        FROM (
            SELECT {group_keys}, TRY_CAST(sum(forecast) AS BIGINT) AS forecast_total,
                   count(DISTINCT ({SERIES_KEYS_SQL})) AS n_series
            FROM planned GROUP BY ALL
        )
        JOIN (
            SELECT {group_keys}, month_start AS peak_month,
                   TRY_CAST(sum(forecast) AS BIGINT) AS peak_total
            FROM planned GROUP BY {group_keys}, month_start
            QUALIFY row_number()
                OVER (PARTITION BY {group_keys} ORDER BY peak_total DESC, month_start) = 1
        ) USING ({group_keys})
    """


FINANCIAL_YEAR_TOTALS = f"""
    WITH planned AS (SELECT *, {FIN_YEAR} AS fin_year FROM ({OWN_GROWTH_FORECAST}))
    SELECT plan_level, {SERIES_KEYS_SQL}, fin_year, forecast_total, n_series, peak_month, peak_total
    FROM (
        {_level_totals_sql("total")}
        UNION ALL BY NAME {_level_totals_sql("stay_class", "stay_class")}
        UNION ALL BY NAME {_level_totals_sql("specialty", "specialty")}
        UNION ALL BY NAME {_level_totals_sql("provider", "provider_id")}
        UNION ALL BY NAME {_level_totals_sql("provider_class", "provider_id", "stay_class")}
    )
"""

_ANCHOR_SCENARIOS = " UNION ALL ".join(
    f"SELECT *, {anchor} AS anchor_month FROM ({_year_totals_sql('FROM history', anchor)})"
    for anchor in (f"DATE '2024-{month:02d}-01'" for month in range(4, 10))
)
TOTALS_BY_ANCHOR = f"""
    WITH history AS ({HISTORY})
    SELECT {SERIES_KEYS_SQL}, anchor_month, tried.method, tried.total, tried.total - own.total AS difference
    FROM ({_ANCHOR_SCENARIOS}) tried JOIN ({_year_totals_sql("FROM history")}) own USING ({SERIES_KEYS_SQL})
"""

PLAN_BRIDGE = f"""
    SELECT {POOL_KEYS_SQL}, count(*) - count(recent) AS n_dormant,
           coalesce(sum(recent), 0)::BIGINT AS recent_total,
           coalesce(sum(base) FILTER (WHERE recent IS NULL), 0) AS dormant_effect,
           coalesce(sum(base - recent), 0) AS level_effect, sum(planned - base) AS growth_effect,
           sum(planned)::BIGINT AS planned_total
    FROM (
        SELECT {SERIES_KEYS_SQL}, sum(base) AS base, sum(forecast) AS planned
        FROM ({workings_sql(HISTORY, SERIES_KEYS_SQL, n_months=12)}) GROUP BY ALL
    )
    LEFT JOIN (
        SELECT {SERIES_KEYS_SQL}, sum(actual) AS recent FROM ({HISTORY}) WHERE {RECENT_YEAR_FILTER} GROUP BY ALL
    ) USING ({SERIES_KEYS_SQL})
    GROUP BY ALL
"""

TOP_GROWTH = f"""
    SELECT specialty,
           (row_number() OVER (
               PARTITION BY specialty ORDER BY total - recent_total DESC, provider_id, stay_class
           ))::INT AS place,
           provider_id, stay_class, recent_total, total AS planned_total,
           total - recent_total AS increase
    FROM ({_year_totals_sql(HISTORY)})
    JOIN (
        SELECT {SERIES_KEYS_SQL}, sum(actual)::BIGINT AS recent_total
        FROM ({HISTORY}) WHERE {RECENT_YEAR_FILTER} GROUP BY ALL
    ) USING ({SERIES_KEYS_SQL})
    WHERE method = 'chain'
    QUALIFY place <= 10
"""


def _largest_remainder_sql(
    weights_query: str, total_col: str, partition_keys: str, tiebreaker: str
) -> str:
    return f"""
        SELECT *, (quota + if(
                   row_number() OVER (PARTITION BY {partition_keys} ORDER BY remainder DESC, {tiebreaker})
                   <= {total_col} - sum(quota) OVER (PARTITION BY {partition_keys}), 1, 0))::BIGINT AS allocated
        FROM (
            SELECT *, {total_col}::HUGEINT * weight // sum(weight) OVER sharers AS quota,
                   {total_col}::HUGEINT * weight % sum(weight) OVER sharers AS remainder
            FROM ({weights_query}) WINDOW sharers AS (PARTITION BY {partition_keys})
        )
    """


_POOL_HISTORY = f"SELECT {POOL_KEYS_SQL}, month_start, sum(actual) AS actual FROM ({HISTORY}) GROUP BY ALL"
_POOL_SHARES = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, forecast AS pool_forecast, weight
    FROM ({forecast_sql(_POOL_HISTORY, POOL_KEYS_SQL, n_months=12)})
    JOIN (
        SELECT {SERIES_KEYS_SQL}, sum(actual)::BIGINT AS weight
        FROM ({HISTORY}) WHERE {RECENT_YEAR_FILTER} GROUP BY ALL
    ) USING ({POOL_KEYS_SQL})
"""
TOP_DOWN_ALLOCATION = f"""
    SELECT {SERIES_KEYS_SQL}, month_start, pool_forecast, weight, allocated
    FROM ({_largest_remainder_sql(_POOL_SHARES, "pool_forecast", f"{POOL_KEYS_SQL}, month_start", "specialty")})
"""

_SCALING_CTES = "".join(f""",
    step_{step} AS (
        SELECT * REPLACE (
            reconciled * sum(pooled_total) OVER margin / sum(reconciled) OVER margin AS reconciled
        )
        FROM step_{step - 1} WINDOW margin AS (PARTITION BY {margin_key})
    )""" for step, margin_key in enumerate(["specialty", "provider_id"] * 20, start=1))
RECONCILED_CELLS = f"""
    WITH step_0 AS (
        SELECT *, own_total::DOUBLE AS reconciled
        FROM (
            SELECT provider_id, specialty, sum(forecast)::BIGINT AS own_total
            FROM ({PLAN_YEAR_FORECAST}) GROUP BY ALL
        )
        JOIN (
            SELECT provider_id, specialty, sum(forecast)::BIGINT AS pooled_total
            FROM ({POOLED_FORECAST}) WHERE month_start < DATE '2026-04-01' GROUP BY ALL
        ) USING (provider_id, specialty)
        WHERE own_total > 0 AND pooled_total > 0
    ){_SCALING_CTES}
    SELECT * FROM step_40
"""

_DAY_SHARES = f"""
    SELECT dept_type, site, month_start, forecast, plan_date, 1 + coalesce(n, 0) AS weight
    FROM (
        SELECT *, dayofweek(plan_date) AS weekday
        FROM (
            SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS plan_date
            FROM ({hospital_sql.MAIN_SITE_FORECAST} UNION ALL {hospital_sql.SATELLITE_FORECAST})
        )
    )
    LEFT JOIN (
        SELECT dept_type, site, dayofweek(arrival_date) AS weekday, count(*) AS n
        FROM ({hospital_sql.ATTENDANCE_EVENTS})
        WHERE arrival_date BETWEEN '2023-10-02' AND '2024-09-29' GROUP BY ALL
    ) USING (dept_type, site, weekday)
"""
DAILY_ATTENDANCES = f"""
    SELECT dept_type, site, plan_date, weight, allocated AS attendances
    FROM (
        {_largest_remainder_sql(_DAY_SHARES, "forecast", "dept_type, site, month_start", "plan_date")}
    )
"""

AMBULANCE_SHARE = f"""
    WITH wholes AS (
        SELECT 'actual' AS kind, month_start, actual AS attendances
        FROM ({hospital_sql.MAIN_SITE_HISTORY}) WHERE dept_type = '01'
        UNION ALL
        SELECT 'forecast', month_start, forecast
        FROM ({hospital_sql.MAIN_SITE_FORECAST}) WHERE dept_type = '01'
    ),
    parts AS (
        SELECT 'actual' AS kind, month_start, actual AS arrivals
        FROM ({hospital_sql.AMBULANCE_HISTORY})
        UNION ALL
        SELECT 'forecast', month_start, forecast FROM ({hospital_sql.AMBULANCE_FORECAST})
    )
    SELECT kind, month_start, attendances, arrivals, arrivals / nullif(attendances, 0) AS share,
           sum(arrivals) FILTER (WHERE attendances IS NOT NULL) OVER recent
           / nullif(sum(attendances) FILTER (WHERE arrivals IS NOT NULL) OVER recent, 0)
           AS share_12m
    FROM wholes FULL JOIN parts USING (kind, month_start)
    WINDOW recent AS (PARTITION BY kind ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
"""

OCCUPIED_BEDS = f"""
    WITH stays AS (
        SELECT specialty, discharge_ts::DATE - admit_ts::DATE AS nights
        FROM ({hospital_sql.ADMISSION_EVENTS})
        WHERE stay_class = '1+ Day LoS' AND month_start BETWEEN '2023-04-01' AND '2024-03-01'
          AND specialty IS NOT NULL AND discharge_ts >= admit_ts
    )
    SELECT *, forecast * mean_nights / day(last_day(month_start)) AS beds
    FROM (
        SELECT specialty, month_start, forecast, coalesce(n, 0) AS n_stays,
               coalesce(own_mean, (SELECT avg(nights) FROM stays)) AS mean_nights
        FROM ({hospital_sql.ADMISSION_FORECAST})
        LEFT JOIN (
            SELECT specialty, count(*) AS n, avg(nights) AS own_mean FROM stays GROUP BY ALL
        ) USING (specialty)
        WHERE stay_class = '1+ Day LoS'
    )
"""
