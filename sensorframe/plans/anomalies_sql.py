"""DuckDB reference queries for the rule-based detectors."""

from sensorframe.plans.inputs_sql import (
    HOURS_CTE,
    MAST,
    MESSAGES_CTE,
    SOIL,
    STORED_CTE,
    unpivot_series_sql,
    repair_gaps_sql,
    pivot_hours_sql,
)


def _threshold_anomalies_sql(soil_table: str, mast_table: str) -> str:
    return f"""
    SELECT device_id, metric, ts, value,
           min(value) OVER whole * 1.01::DOUBLE AS low, max(value) OVER whole * 0.99::DOUBLE AS high
    FROM ({unpivot_series_sql(f"({repair_gaps_sql(soil_table, SOIL)})", f"({repair_gaps_sql(mast_table, MAST)})")})
    WINDOW whole AS (PARTITION BY device_id, metric)
    QUALIFY value < low OR value > high
    """


THRESHOLD_ANOMALIES = f"WITH {STORED_CTE} {_threshold_anomalies_sql('soil', 'mast')}"

INGEST_THEN_DETECT = f"""
WITH {MESSAGES_CTE}, {HOURS_CTE}, {STORED_CTE},
new_soil AS ({pivot_hours_sql("soil_probe", SOIL)}),
new_mast AS ({pivot_hours_sql("weather_mast", MAST)}),
merged_soil AS (FROM new_soil UNION ALL FROM soil ANTI JOIN new_soil USING (device_id, ts)),
merged_mast AS (FROM new_mast UNION ALL FROM mast ANTI JOIN new_mast USING (device_id, ts)),
new_values AS ({unpivot_series_sql("new_soil", "new_mast")})
SELECT flagged.*, new_values.ts IS NOT NULL AS fresh
FROM ({_threshold_anomalies_sql("merged_soil", "merged_mast")}) flagged
LEFT JOIN new_values USING (device_id, metric, ts)
"""

SEASONAL_ANOMALIES = f"""
WITH {STORED_CTE},
residuals AS (
    SELECT device_id, metric, ts, value,
           value - avg(value) OVER (PARTITION BY device_id, metric, hour(ts)) AS residual
    FROM series WHERE value IS NOT NULL
),
quartiles AS (
    SELECT device_id, metric, quantile_cont(abs(residual), 0.25) AS q1,
           quantile_cont(abs(residual), 0.75) AS q3
    FROM residuals GROUP BY ALL
)
SELECT residuals.*, q3 + 3 * (q3 - q1) AS threshold
FROM residuals JOIN quartiles USING (device_id, metric)
WHERE abs(residual) - threshold > 1e-9
"""

FLAGGED_MAST_HOURS = f"""
WITH {STORED_CTE} SELECT * FROM mast SEMI JOIN (
    FROM ({SEASONAL_ANOMALIES}) WHERE metric NOT LIKE 'soil%'
) USING (device_id, ts)
"""
