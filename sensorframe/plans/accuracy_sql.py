"""DuckDB reference queries for the daily forecast accuracy jobs."""

from sensorframe.plans.inputs_sql import (
    each,
    finite_or_null_sql,
    summary_stats_sql,
    utc_timestamp_sql,
)
from sensorframe.sources.tables import DAILY_WEATHER_MEASURES

_RANKED_MEASURES = ("max_temperature", "min_temperature", "wind_speed")
_INPUT_COLUMNS = [
    f"{side}_{measure}"
    for side in ("actual", "forecasted")
    for measure in DAILY_WEATHER_MEASURES
]
_ERROR_TEMPLATE = (
    "abs(actual_{0} - forecasted_{0}) / nullif(abs(actual_{0}), 0) / 100 AS {0}_error"
)
_MIN_ERROR_EXPR = f"least({each('{0}_error', _RANKED_MEASURES)})"

_SCORES_CTE = f"""
days AS (
    SELECT DISTINCT site_id, provider, {utc_timestamp_sql("ts")} AS ts, {finite_or_null_sql(_INPUT_COLUMNS)} FROM forecast_days
),
errors AS (
    SELECT site_id, provider, ts, {each(_ERROR_TEMPLATE, _RANKED_MEASURES)},
           abs(actual_wind_gust_speed - forecasted_wind_speed)
               / nullif(abs(actual_wind_gust_speed), 0) / 100 AS wind_gust_speed_error
    FROM days
),
scores AS (
    SELECT *, {each("100 - {0}_error AS {0}_accuracy", _RANKED_MEASURES)},
           100 - ({each("{0}_error", _RANKED_MEASURES, " + ")} + wind_gust_speed_error) / 4
               AS average_accuracy,
           {each(f"coalesce({{0}}_error = {_MIN_ERROR_EXPR}, false) AS {{0}}_accuracy_max", _RANKED_MEASURES)}
    FROM errors
)
"""

FORECAST_ACCURACY = f"WITH {_SCORES_CTE} SELECT * FROM scores"

ACCURACY_SEASONALITY = f"""
WITH {_SCORES_CTE},
midnights AS (
    SELECT site_id, provider,
           unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts), INTERVAL 1 DAY)) AS ts
    FROM scores GROUP BY site_id, provider
),
trended AS (
    SELECT site_id, provider, ts, average_accuracy AS observed, dayofweek(ts) AS weekday,
           CASE WHEN count(*) OVER week = 7 THEN avg(average_accuracy) OVER week END AS trend
    FROM midnights ASOF LEFT JOIN scores USING (site_id, provider, ts)
    WINDOW whole AS (PARTITION BY site_id, provider),
           week AS (
               PARTITION BY site_id, provider ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
           )
    QUALIFY count(*) OVER whole >= 14 AND count(*) OVER whole = count(average_accuracy) OVER whole
),
pattern AS (
    SELECT site_id, provider, weekday,
           avg(observed - trend)
               - avg(avg(observed - trend)) OVER (PARTITION BY site_id, provider) AS seasonal
    FROM trended GROUP BY site_id, provider, weekday
)
SELECT site_id, provider, ts, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended JOIN pattern USING (site_id, provider, weekday)
"""

PROVIDER_ACCURACY_COMPARISON = f"""
WITH {_SCORES_CTE}
SELECT site_id, count(*) AS pairs, {summary_stats_sql("x.average_accuracy - y.average_accuracy")}
FROM scores x JOIN scores y USING (site_id, ts)
WHERE x.provider = 'flat' AND y.provider = 'nested' GROUP BY site_id
"""

ACCURACY_NULL_REPORT = f"""
WITH {_SCORES_CTE},
missing AS (
    UNPIVOT (SELECT site_id, provider, COLUMNS('accuracy') IS NULL FROM scores)
    ON COLUMNS('accuracy') INTO NAME column_name VALUE is_null
)
SELECT site_id, provider, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS nulls,
       sum(count(*) FILTER (is_null)) OVER (PARTITION BY site_id, provider)::BIGINT AS total_nulls
FROM missing GROUP BY site_id, provider, column_name
"""

PROVIDER_ALIGNMENT = f"""
WITH {_SCORES_CTE}
SELECT site_id, ts, max(forecasted_max_temperature) FILTER (provider = 'flat') AS value_x,
       max(forecasted_max_temperature) FILTER (provider = 'nested') AS value_y,
       value_x - value_y AS difference, count(*) = 2 AS matched
FROM days WHERE provider IN ('flat', 'nested') GROUP BY site_id, ts
"""
