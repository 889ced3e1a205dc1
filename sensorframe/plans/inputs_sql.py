"""DuckDB SQL fragments shared by the jobs' reference queries. All timestamps are UTC."""

from collections.abc import Iterable, Sequence

from sensorframe.feeds import SOIL_PROBE, WEATHER_MAST

SOIL = SOIL_PROBE.metrics
MAST = WEATHER_MAST.metrics


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null_sql(columns: Sequence[str]) -> str:
    return each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)


def all_finite_sql(columns: Sequence[str]) -> str:
    return each("isfinite({0})", columns, " AND ")


def utc_timestamp_sql(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_number_sql(text: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"if(regexp_full_match({text}, '{decimal_pattern}') AND isfinite({value}), {value}, NULL)"


def unpivot_series_sql(soil_table: str, mast_table: str) -> str:
    """Build a query that unpivots the soil and mast tables into ``metric``/``value`` rows."""
    return f"""
    SELECT * FROM {soil_table} UNPIVOT INCLUDE NULLS (value FOR metric IN ({each("{0}", SOIL)}))
    UNION ALL
    SELECT * FROM {mast_table} UNPIVOT INCLUDE NULLS (value FOR metric IN ({each("{0}", MAST)}))
    """


def repair_gaps_sql(table: str, measures: Sequence[str]) -> str:
    """Build a query that reindexes devices with gaps to an hourly grid and forward-fills them."""
    return f"""
    WITH ticks AS (
        SELECT device_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
        FROM {table} GROUP BY device_id
    ),
    gappy AS (SELECT DISTINCT device_id FROM ticks ANTI JOIN {table} USING (device_id, ts))
    SELECT device_id, ts, stored.ts IS NULL AS inserted,
           {each("last_value({0} IGNORE NULLS) OVER so_far AS {0}", measures)}
    FROM ticks JOIN gappy USING (device_id) LEFT JOIN {table} AS stored USING (device_id, ts)
    WINDOW so_far AS (PARTITION BY device_id ORDER BY ts)
    UNION ALL
    SELECT device_id, ts, false, {each("{0}", measures)}
    FROM {table} ANTI JOIN gappy USING (device_id)
    """


def summary_stats_sql(column: str) -> str:
    """Build the aggregate expressions for a column's summary statistics."""
    return f"""
    count({column}) AS n, avg({column}) AS mean, stddev_samp({column}) AS std,
    min({column}) AS min_value, quantile_cont({column}, 0.25) AS q1,
    quantile_cont({column}, 0.5) AS median, quantile_cont({column}, 0.75) AS q3,
    max({column}) AS max_value
    """


STORED_CTE = f"""
soil AS (SELECT device_id, {utc_timestamp_sql("ts")} AS ts, {finite_or_null_sql(SOIL)} FROM soil_hours),
mast AS (SELECT device_id, {utc_timestamp_sql("ts")} AS ts, {finite_or_null_sql(MAST)} FROM mast_hours),
series AS ({unpivot_series_sql("soil", "mast")}),
complete_soil AS (SELECT * FROM soil WHERE {all_finite_sql(SOIL)}),
complete_mast AS (SELECT * FROM mast WHERE {all_finite_sql(MAST)}),
complete_series AS ({unpivot_series_sql("complete_soil", "complete_mast")})
"""


def decoded_messages_cte(condition: str = "true") -> str:
    """Build the ``usable``, ``latest`` and ``readings`` CTEs for messages matching a condition."""
    return f"""
usable AS (
    SELECT seq, device_id, feed, {utc_timestamp_sql("arrived_at")} AS ts, payload.objectjson AS body,
           CASE WHEN feed = 'water_channels' AND json_type(body, '$.channel') = 'VARCHAR'
                THEN body ->> '$.channel' END AS channel,
           {parse_number_sql("body ->> '$.value'")}
               * CASE body ->> '$.sign' WHEN '-' THEN -1 WHEN '+' THEN 1 WHEN '' THEN 1 END
               AS signed_value,
           seq = max(seq) OVER (PARTITION BY device_id, arrived_at, channel) AS is_latest
    FROM (
        SELECT DISTINCT * FROM device_messages
        WHERE arrived_at IS NOT NULL AND {condition}
          AND CASE WHEN json_valid(payload.objectjson) THEN json_type(payload.objectjson) END
              = 'OBJECT'
    ) LEFT JOIN devices USING (device_id)
),
every_reading AS (
    SELECT seq, is_latest, feed, device_id, ts, metric, summed, valid_min, valid_max,
           CASE WHEN feed = 'water_channels' THEN signed_value
                ELSE {parse_number_sql("body ->> ('$.\"' || replace(raw_key, '.', '\".\"') || '\"')")}
           END AS raw_value,
           CASE WHEN raw_value < valid_min OR raw_value > valid_max THEN NULL ELSE raw_value END
               AS value
    FROM usable JOIN feed_measures USING (feed)
    WHERE feed NOT IN ('station', 'station_health')
      AND (feed <> 'water_channels' OR channel = raw_key)
),
latest AS (SELECT * FROM usable WHERE is_latest),
readings AS (SELECT * FROM every_reading WHERE is_latest)
"""


MESSAGES_CTE = decoded_messages_cte()

# Must follow the decoded message CTEs. The final CTE is ``device_hours``.
HOURS_CTE = """
hour_grid AS (
    SELECT feed, device_id,
           unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM latest
    WHERE feed <> 'water_channels' OR (channel IS NOT NULL AND signed_value IS NOT NULL)
    GROUP BY feed, device_id
),
occupied AS (
    SELECT device_id, metric, date_trunc('hour', ts) AS ts, sum(value) AS total, avg(value) AS mean
    FROM readings GROUP BY ALL
),
filled AS (
    SELECT feed, device_id, ts, metric,
           CASE WHEN summed THEN coalesce(total, 0)
                ELSE last_value(mean IGNORE NULLS)
                     OVER (PARTITION BY device_id, metric ORDER BY ts DESC)
           END AS value
    FROM hour_grid JOIN feed_measures USING (feed) LEFT JOIN occupied USING (device_id, metric, ts)
    WHERE feed NOT IN ('station', 'station_health')
),
device_hours AS (SELECT * FROM filled QUALIFY count(value) OVER (PARTITION BY device_id, ts) > 0)
"""


def pivot_hours_sql(feed: str, metrics: Sequence[str]) -> str:
    """Build a query that pivots one feed's ``device_hours`` rows to one column per metric."""
    return f"""
    SELECT device_id, ts, {each("max(value) FILTER (metric = '{0}') AS {0}", metrics)}
    FROM device_hours WHERE feed = '{feed}' GROUP BY device_id, ts
    """
