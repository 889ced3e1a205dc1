"""DuckDB reference queries for the history profiling jobs."""

from sensorframe.plans.inputs_sql import (
    MAST,
    STORED_CTE,
    repair_gaps_sql,
    summary_stats_sql,
)

SERIES_DESCRIBE = f"""
WITH {STORED_CTE} SELECT device_id, metric, {summary_stats_sql("value")} FROM series GROUP BY ALL
"""

SERIES_EXTENT = f"""
WITH {STORED_CTE}
SELECT device_id, metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count,
       count(*) - count(value) AS nulls,
       sum(count(*) - count(value)) OVER (PARTITION BY device_id, metric LIKE 'soil%')::BIGINT
           AS device_nulls,
       min(value) AS min_value, max(value) AS max_value
FROM series GROUP BY device_id, metric
"""

VALUE_HISTOGRAM = f"""
WITH {STORED_CTE},
spans AS (
    SELECT device_id, metric, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS lo, max(value) + pad AS hi
    FROM complete_series GROUP BY device_id, metric
),
counts AS (
    SELECT device_id, metric, least(9, floor(10 * (value - lo) / (hi - lo))) AS bin, count(*) AS n
    FROM complete_series JOIN spans USING (device_id, metric) GROUP BY ALL
)
SELECT device_id, metric, bins.bin::INTEGER AS bin, lo + bins.bin * (hi - lo) / 10 AS bin_from,
       lo + (bins.bin + 1) * (hi - lo) / 10 AS bin_to, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10)) AS bin FROM spans) bins
LEFT JOIN counts USING (device_id, metric, bin)
"""

MISSING_HOURS = f"""
WITH {STORED_CTE},
present AS (
    SELECT 'soil_probe' AS feed, device_id, ts FROM soil
    UNION ALL SELECT 'weather_mast', device_id, ts FROM mast
)
SELECT feed, device_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
FROM present GROUP BY feed, device_id
EXCEPT SELECT * FROM present
"""

GAP_REPAIR = f"WITH {STORED_CTE} SELECT * FROM ({repair_gaps_sql('mast', MAST)})"

DAILY_CYCLE_DECOMPOSITION = f"""
WITH {STORED_CTE},
known AS (SELECT * FROM series WHERE value IS NOT NULL),
ticks AS (
    SELECT device_id, metric, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM known GROUP BY device_id, metric HAVING max(ts) >= min(ts) + INTERVAL 47 HOUR
),
trended AS (
    SELECT device_id, metric, ts, value AS observed,
           (sum(value) OVER (by_time ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING)
               + (lag(value, 12) OVER by_time + lead(value, 12) OVER by_time) / 2) / 24 AS trend
    FROM ticks ASOF JOIN known USING (device_id, metric, ts)
    WINDOW by_time AS (PARTITION BY device_id, metric ORDER BY ts)
),
pattern AS (
    SELECT device_id, metric, hour(ts) AS hour,
           avg(observed - trend)
               - avg(avg(observed - trend)) OVER (PARTITION BY device_id, metric) AS seasonal
    FROM trended GROUP BY device_id, metric, hour
)
SELECT device_id, metric, ts, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM (SELECT *, hour(ts) AS hour FROM trended) JOIN pattern USING (device_id, metric, hour)
"""
