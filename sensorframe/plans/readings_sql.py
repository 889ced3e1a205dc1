"""DuckDB reference queries for the raw readings jobs."""

from sensorframe.plans.inputs_sql import MAST, MESSAGES_CTE, each

DEVICE_READINGS = f"""
WITH {MESSAGES_CTE} SELECT feed, device_id, ts, metric, raw_value, value FROM readings
"""

RANGE_RULE_AUDIT = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT *, CASE WHEN raw_value IS NULL THEN 'missing'
                   WHEN raw_value < valid_min THEN 'low'
                   WHEN raw_value > valid_max THEN 'high'
                   ELSE 'valid' END AS verdict
    FROM readings
)
SELECT feed, device_id, metric, count(*) AS readings,
       count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'low') AS too_low,
       count(*) FILTER (verdict = 'high') AS too_high,
       count(*) FILTER (verdict = 'valid') AS valid,
       max(ts) FILTER (verdict IN ('low', 'high')) AS last_violation
FROM judged GROUP BY ALL
"""

CHANNEL_PIVOT = f"""
WITH {MESSAGES_CTE}
SELECT device_id, ts,
       max(signed_value) FILTER (channel = '01') AS ph,
       max(signed_value) FILTER (channel = '02') AS orp,
       max(signed_value) FILTER (channel = '03') AS total_coli,
       max(signed_value) FILTER (channel = '04') AS bod,
       max(signed_value) FILTER (channel = '05') AS cod,
       max(signed_value) FILTER (channel = '06') AS no3
FROM latest WHERE channel IS NOT NULL AND signed_value IS NOT NULL GROUP BY ALL
"""

_MAST_READINGS_CTE = f"""
{MESSAGES_CTE},
mast AS (SELECT device_id, metric, ts, value FROM readings WHERE feed = 'weather_mast')
"""

_FILL_WINDOWS = """
WINDOW earlier AS (PARTITION BY device_id, metric ORDER BY ts),
       later AS (PARTITION BY device_id, metric ORDER BY ts DESC)
"""

FILL_RAW_READINGS = f"""
WITH {_MAST_READINGS_CTE}
SELECT *, last_value(value IGNORE NULLS) OVER later AS backward,
       last_value(value IGNORE NULLS) OVER earlier AS forward
FROM mast {_FILL_WINDOWS}
"""

INTERPOLATE_RAW_READINGS = f"""
WITH {_MAST_READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, metric ORDER BY ts) AS k FROM mast
),
neighbours AS (
    SELECT *, last_value(value IGNORE NULLS) OVER earlier AS a,
           last_value(value IGNORE NULLS) OVER later AS b,
           max(k) FILTER (value IS NOT NULL) OVER earlier AS i,
           min(k) FILTER (value IS NOT NULL) OVER later AS j
    FROM numbered {_FILL_WINDOWS}
)
SELECT device_id, metric, ts, value,
       coalesce(value, a + (b - a) * (k - i) / (j - i), a, b) AS filled
FROM neighbours
"""

MIDNIGHT_ASOF = f"""
WITH {_MAST_READINGS_CTE},
midnights AS (
    SELECT device_id, metric,
           unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts), INTERVAL 1 DAY)) AS midnight
    FROM mast GROUP BY device_id, metric
)
SELECT m.*, r.ts AS source_ts, r.value
FROM midnights m
ASOF LEFT JOIN mast r ON m.device_id = r.device_id AND m.metric = r.metric AND m.midnight >= r.ts
"""

CIRCULAR_WIND_HOURLY = f"""
WITH {_MAST_READINGS_CTE},
hours AS (
    SELECT device_id, date_trunc('hour', ts) AS ts,
           avg(sin(radians(value))) FILTER (metric = 'wind_direction') AS east,
           avg(cos(radians(value))) FILTER (metric = 'wind_direction') AS north,
           max(value) FILTER (metric = 'gust_windspeed') AS peak_gust,
           avg(value) FILTER (metric = 'windspeed') AS mean_speed
    FROM mast GROUP BY ALL
)
SELECT device_id, ts,
       CASE WHEN sqrt(east * east + north * north) >= 1e-9
            THEN round((degrees(atan2(east, north)) + 360) % 360, 6) % 360 END AS direction,
       peak_gust, mean_speed
FROM hours
"""

UNFILLED_MAST_HOURS = f"""
WITH {_MAST_READINGS_CTE},
occupied AS (
    SELECT device_id, date_trunc('hour', ts) AS ts, metric,
           if(metric = 'precipitation', sum(value), avg(value)) AS value
    FROM mast GROUP BY 1, 2, 3
),
grid AS (
    SELECT device_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM occupied GROUP BY device_id
)
SELECT device_id, ts, {each("max(value) FILTER (metric = '{0}') AS {0}", MAST)}
FROM grid LEFT JOIN occupied USING (device_id, ts) GROUP BY device_id, ts
"""
