"""DuckDB reference queries for the raw message jobs."""

from sensorframe.plans.inputs_sql import (
    MESSAGES_CTE,
    parse_number_sql,
    utc_timestamp_sql,
)

MESSAGE_QUARANTINE = f"""
SELECT DISTINCT seq, device_id, {utc_timestamp_sql("arrived_at")} AS arrived_at,
       CASE WHEN arrived_at IS NULL THEN 'no_time'
            WHEN payload.objectjson IS NULL THEN 'no_payload'
            WHEN NOT json_valid(payload.objectjson) THEN 'malformed'
            WHEN json_type(payload.objectjson) <> 'OBJECT' THEN 'not_object'
            WHEN feed IS NULL THEN 'no_feed'
       END AS reason,
       payload.objectjson AS payload_text
FROM device_messages LEFT JOIN devices USING (device_id)
WHERE reason IS NOT NULL
"""

LATEST_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT seq, device_id, ts AS arrived_at, channel, body AS payload_text,
       count(*) OVER (PARTITION BY device_id, ts, channel) AS versions
FROM usable QUALIFY is_latest
"""

_FIELDS_CTE = f"""
parents AS (
    SELECT seq, device_id, feed, ts, member.key AS name, member.value AS content
    FROM usable, json_each(body) AS member WHERE member.key <> 'timestamp'
),
leaves AS (
    SELECT * FROM parents WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT seq, device_id, feed, ts, name || '.' || child.key, child.value
    FROM (SELECT * FROM parents WHERE json_type(content) = 'OBJECT'), json_each(content) AS child
),
fields AS (
    SELECT seq, device_id, feed, ts AS arrived_at, name AS field,
           CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(content), 'NULL'))
           END AS kind,
           {parse_number_sql("content ->> '$'")} AS number_value,
           CASE WHEN kind = 'string' THEN content ->> '$' END AS text_value
    FROM leaves
)
"""

PAYLOAD_FIELDS = (
    f"WITH {MESSAGES_CTE}, {_FIELDS_CTE} SELECT * EXCLUDE (feed) FROM fields"
)

PAYLOAD_KEY_CENSUS = f"""
WITH {MESSAGES_CTE}, {_FIELDS_CTE}
SELECT feed, field, count(*) AS messages, count(DISTINCT device_id) AS devices,
       count(number_value) AS numbers, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       CASE WHEN feed = 'water_channels' THEN field IN ('channel', 'sign', 'value')
            ELSE EXISTS (FROM feed_measures m WHERE m.feed = fields.feed AND m.raw_key = field)
       END AS expected
FROM fields WHERE feed IS NOT NULL GROUP BY feed, field
"""
