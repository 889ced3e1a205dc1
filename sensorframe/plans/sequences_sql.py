"""DuckDB reference queries for the sequence jobs that do not need a trained model."""

from sensorframe.plans.inputs_sql import STORED_CTE

_SCALED_CTE = f"""
{STORED_CTE},
split AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, metric ORDER BY ts DESC) <= 24 AS is_test
    FROM complete_series
),
ranges AS (
    SELECT device_id, metric, min(value) AS lo, coalesce(nullif(max(value) - lo, 0), 1) AS width
    FROM split WHERE NOT is_test GROUP BY device_id, metric
),
scaled_series AS (
    SELECT *, (value - lo) / width AS scaled FROM split JOIN ranges USING (device_id, metric)
)
"""

_PREVIOUS_DAY_WINDOW = """
WINDOW day_before AS (
    PARTITION BY device_id, metric ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER day_before = 24
"""

MINMAX_SCALE = f"""
WITH {_SCALED_CTE}
SELECT device_id, metric, ts, is_test, value, scaled, scaled * width + lo AS restored
FROM scaled_series
"""

QUANTILE_THRESHOLD = f"""
WITH {_SCALED_CTE}
SELECT device_id, metric, count(*) AS n, quantile_cont(value, 0.01) AS low_quantile,
       abs((low_quantile - lo) / width) AS threshold
FROM scaled_series GROUP BY device_id, metric, lo, width
"""

SLIDING_WINDOWS = f"""
WITH {STORED_CTE}
SELECT device_id, metric, ts, min(ts) OVER day_before AS first_ts,
       list(value) OVER day_before AS history, value AS label
FROM complete_series {_PREVIOUS_DAY_WINDOW}
"""

WINDOW_LOSS_ANOMALIES = f"""
WITH {_SCALED_CTE},
windows AS (SELECT *, list(scaled) OVER day_before AS history FROM scaled_series {_PREVIOUS_DAY_WINDOW}),
losses AS (
    SELECT *, list_avg(list_transform(history, lambda x: abs(x - mean))) AS loss
    FROM (SELECT *, list_avg(history) AS mean FROM windows)
)
SELECT device_id, metric, ts, value, loss,
       max(loss) FILTER (NOT is_test) OVER (PARTITION BY device_id, metric) AS threshold,
       loss - threshold > 1e-9 AS anomaly
FROM losses QUALIFY is_test AND threshold IS NOT NULL
"""
