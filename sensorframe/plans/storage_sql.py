"""DuckDB reference queries for the jobs that merge, export and preview stored tables."""

from sensorframe.plans.inputs_sql import (
    STORED_CTE,
    finite_or_null_sql,
    utc_timestamp_sql,
)

SOIL_HOURS_AFTER_BATCHES = f"""
WITH {STORED_CTE},
rejected AS (
    SELECT batch_id FROM soil_batches GROUP BY batch_id, device_id, ts HAVING count(*) > 1
),
changes AS (
    SELECT batch_id, device_id, {utc_timestamp_sql("ts")} AS ts, {finite_or_null_sql(["soil_moisture", "soil_temperature"])}
    FROM soil_batches ANTI JOIN rejected USING (batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY device_id, ts)
)
SELECT device_id, ts, soil_bulk_ec,
       if(batch_id IS NULL, soil.soil_moisture, changes.soil_moisture) AS soil_moisture,
       if(batch_id IS NULL, soil.soil_temperature, changes.soil_temperature) AS soil_temperature
FROM soil FULL JOIN changes USING (device_id, ts)
"""

HOURLY_CSV_EXPORT = f"""
WITH {STORED_CTE} SELECT device_id, ts, precipitation, air_temperature, windspeed FROM mast
"""

HOURLY_JSON_EXPORT = f"""
WITH {STORED_CTE}
SELECT device_id,
       replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text,
       soil_bulk_ec, soil_moisture, soil_temperature, 5 AS key_count
FROM soil
"""

LATEST_HOURS = f"""
WITH {STORED_CTE}
SELECT device_id, ts,
       row_number() OVER (PARTITION BY device_id ORDER BY ts DESC)::INTEGER AS recency,
       soil_bulk_ec, soil_moisture, soil_temperature
FROM soil QUALIFY recency <= 10
"""
