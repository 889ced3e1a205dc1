"""DuckDB reference queries for the climate jobs that do not use a trained model."""

from sensorframe.plans.inputs_sql import (
    all_finite_sql,
    each,
    finite_or_null_sql,
    utc_timestamp_sql,
)

_FEATURES = ("pressure", "temperature", "density")

_LINES_CTE = f"""
lines AS (
    SELECT line_id, site_id, {utc_timestamp_sql("ts")} AS ts, {finite_or_null_sql([*_FEATURES, "humidity"])},
           row_number() OVER (PARTITION BY site_id ORDER BY ts, line_id) AS row_no,
           count(*) OVER (PARTITION BY site_id) AS n
    FROM climate_log WHERE ts IS NOT NULL
),
model_rows AS (
    SELECT site_id, ts, pressure, temperature, density,
           row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY site_id) AS n
    FROM (
        FROM lines WHERE {all_finite_sql(_FEATURES)}
        QUALIFY line_id = min(line_id) OVER (PARTITION BY site_id, ts)
    )
)
"""

ORDERED_LOCAL_TIME_TABLE = f"""
WITH {_LINES_CTE}
SELECT line_id, site_id, row_no, ts,
       ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Athens' AS timestamp_local,
       date_diff('minute', ts, timestamp_local)::INTEGER AS offset_minutes, temperature
FROM lines
"""

VALIDATE_SERIES = f"""
WITH {_LINES_CTE},
kept AS (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY site_id ORDER BY ts)) / 1e6
               AS gap
    FROM (FROM lines QUALIFY line_id = min(line_id) OVER (PARTITION BY site_id, ts))
)
SELECT site_id, ts, line_id, row_number() OVER (site ORDER BY ts) AS row_no,
       CASE WHEN count(DISTINCT gap) OVER site = 1 THEN max(gap) OVER site END AS step_seconds,
       pressure, temperature, density, humidity
FROM kept WINDOW site AS (PARTITION BY site_id)
"""

CHRONOLOGICAL_SPLIT = f"""
WITH {_LINES_CTE}
SELECT line_id, site_id, row_no, ts, row_no > n - 24 AS held_tail,
       row_no > n - ceil(n / 5) AS held_share, row_no > 300000 AS held_rest
FROM lines
"""

STANDARDIZE_CLIMATE = f"""
WITH {_LINES_CTE},
split AS (SELECT *, i < least(300000, 4 * n // 5) AS is_train FROM model_rows),
moments AS (
    SELECT site_id, {each("avg({0}) AS {0}_mean", _FEATURES)},
           {each("if(min({0}) = max({0}), 1, stddev_pop({0})) AS {0}_deviation", _FEATURES)}
    FROM split WHERE is_train GROUP BY site_id
)
SELECT site_id, ts, is_train, {each("({0} - {0}_mean) / {0}_deviation AS {0}_z", _FEATURES)}
FROM split JOIN moments USING (site_id)
"""

HORIZON_WINDOWS = f"""
WITH {_LINES_CTE}
SELECT site_id, ts,
       list_slice(
           list([pressure, temperature, density])
               OVER (by_time ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING),
           1, 720, 6
       ) AS history,
       list(temperature) OVER (by_time ROWS BETWEEN CURRENT ROW AND 71 FOLLOWING) AS labels,
       lead(temperature, 72) OVER by_time AS single_label
FROM model_rows WINDOW by_time AS (PARTITION BY site_id ORDER BY ts)
QUALIFY i >= 720 AND i < n - 72
"""
