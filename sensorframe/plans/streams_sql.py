"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from sensorframe.plans.forecasts_sql import (
    FLAT_FORECAST_ENTRIES,
    NESTED_FORECAST_ENTRIES,
)
from sensorframe.plans.inputs_sql import (
    MESSAGES_CTE,
    STORED_CTE,
    each,
    parse_number_sql,
)
from sensorframe.sources.forecasts import FLAT, NESTED, Provider

HOURLY_TOTALS = f"""
WITH {MESSAGES_CTE}
SELECT feed, device_id, date_trunc('hour', ts) AS ts, metric, count(*) AS readings,
       if(bool_or(summed), sum(value), avg(value)) AS value
FROM every_reading WHERE value IS NOT NULL GROUP BY ALL
"""

THRESHOLD_ALERTS = f"""
WITH {MESSAGES_CTE}, {STORED_CTE},
limits AS (
    SELECT device_id, metric, if(metric LIKE 'soil%', 'soil_probe', 'weather_mast') AS feed,
           min(value) * 1.01::DOUBLE AS low, max(value) * 0.99::DOUBLE AS high
    FROM series GROUP BY ALL
),
incoming AS (
    SELECT seq, device_id, metric, ts, body ->> format('$."{{}}"', raw_key) AS text,
           {parse_number_sql("text")} AS value, low, high, valid_min, valid_max
    FROM limits JOIN feed_measures USING (feed, metric) JOIN usable USING (device_id)
)
SELECT seq, device_id, metric, ts, value, low, high FROM incoming
WHERE (value < low OR value > high)
  AND value BETWEEN coalesce(valid_min, value) AND coalesce(valid_max, value)
"""


def _latest_forecast_sql(provider: Provider, entries_sql: str) -> str:
    return f"""
    SELECT '{provider.name}' AS provider, site_id, ts, metric, response_id, value
    FROM (
        FROM ({entries_sql}) WHERE entry_no < 24
        QUALIFY row_number() OVER (
            PARTITION BY site_id, ts ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
        ) = 1
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN ({each('"{0}"', provider.measures)}))
    """


NEWEST_FORECASTS = f"{_latest_forecast_sql(FLAT, FLAT_FORECAST_ENTRIES)} UNION ALL {_latest_forecast_sql(NESTED, NESTED_FORECAST_ENTRIES)}"
