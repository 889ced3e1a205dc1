"""DuckDB reference queries for the device feed output of the daily runs."""

from sensorframe.plans.inputs_sql import (
    HOURS_CTE,
    MESSAGES_CTE,
    SOIL,
    STORED_CTE,
    decoded_messages_cte,
    each,
)

# Output of the default run, excluding station rows.
DAILY_DEVICE_HOURS = f"""
WITH {decoded_messages_cte("arrived_at > TIMESTAMPTZ '2023-10-30 22:05:00+00'")}, {HOURS_CTE}
SELECT * FROM device_hours
"""

DAILY_RUNS_RESUMED = f"""
WITH {MESSAGES_CTE}, {STORED_CTE},
days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE + 2, INTERVAL 1 DAY)) AS day
    FROM usable
),
runs AS (
    SELECT (day + INTERVAL 5 MINUTE) AT TIME ZONE 'Europe/Athens' AT TIME ZONE 'UTC' AS run
    FROM days
),
means AS (
    SELECT run, device_id, date_trunc('hour', ts) AS ts,
           {each("avg(value) FILTER (metric = '{0}') AS {0}", SOIL)}
    FROM readings JOIN runs ON ts > run - INTERVAL 24 HOUR AND ts <= run
    WHERE feed = 'soil_probe' GROUP BY ALL
),
grid AS (
    SELECT run, device_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM means GROUP BY run, device_id
),
filled AS (
    SELECT run, device_id, ts, {each("last_value({0} IGNORE NULLS) OVER later AS {0}", SOIL)}
    FROM grid LEFT JOIN means USING (run, device_id, ts)
    WINDOW later AS (PARTITION BY run, device_id ORDER BY ts DESC)
),
versions AS (
    SELECT * FROM filled WHERE coalesce({each("{0}", SOIL)}) IS NOT NULL
    UNION ALL SELECT NULL, * FROM soil
)
SELECT * EXCLUDE (run) FROM versions
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY run DESC NULLS LAST) = 1
"""
