"""DuckDB reference queries for the hourly forecast jobs."""

from sensorframe.plans.inputs_sql import each, parse_number_sql, utc_timestamp_sql
from sensorframe.sources.forecasts import FLAT, NESTED, Provider


def _has_incomplete_entry(provider: Provider) -> str:
    required_paths = [provider.measures[metric] for metric in provider.required]
    has_timestamp = f"coalesce(json_type(entry, '$.{provider.time}') IN ('BIGINT', 'UBIGINT'), false)"
    has_required_fields = each("json_exists(entry, '$.{0}')", required_paths, " AND ")
    return f"len(list_filter(entries, lambda entry: NOT ({has_timestamp} AND {has_required_fields}))) > 0"


_VALIDATED_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE provider WHEN 'flat' THEN document -> '$.hourly[*]' ELSE document -> '$[*]' END
               AS entries
    FROM forecast_responses
),
screened AS (
    SELECT *,
           CASE WHEN provider NOT IN ('flat', 'nested') THEN 'unknown_provider'
                WHEN document IS NULL THEN 'unreadable'
                WHEN provider = 'nested' AND (document ->> '$.Code') IS NOT NULL
                    THEN 'provider_error'
                WHEN len(entries) = 0 THEN 'no_entries'
                WHEN provider = 'flat' AND {_has_incomplete_entry(FLAT)} THEN 'missing_field'
                WHEN provider = 'nested' AND {_has_incomplete_entry(NESTED)} THEN 'missing_field'
           END AS reason
    FROM parsed
)
"""


def _entries_sql(provider: Provider) -> str:
    json_exprs = {
        metric: f"entry ->> '$.{path}'" for metric, path in provider.measures.items()
    }
    measures_sql = ", ".join(
        f"{parse_number_sql(expr)} AS {metric}" for metric, expr in json_exprs.items()
    )
    return f"""
    WITH {_VALIDATED_CTE},
    entries AS (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS entry_no
        FROM screened WHERE reason IS NULL AND provider = '{provider.name}'
    )
    SELECT response_id, entry_no::INTEGER AS entry_no, site_id, {utc_timestamp_sql("fetched_at")} AS fetched_at,
           make_timestamp((entry ->> '$.{provider.time}')::BIGINT * 1000000) AS ts, {measures_sql}
    FROM entries
    """


def _latest_forecast_sql(provider: Provider) -> str:
    return f"""
    SELECT site_id, ts, fetched_at, {each("{0}", provider.measures)}
    FROM ({_entries_sql(provider)}) WHERE entry_no < 24
    QUALIFY row_number() OVER (
        PARTITION BY site_id, ts ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
    ) = 1
    """


FLAT_FORECAST_ENTRIES = _entries_sql(FLAT)
NESTED_FORECAST_ENTRIES = _entries_sql(NESTED)
FLAT_FORECAST_REFRESH = _latest_forecast_sql(FLAT)
NESTED_FORECAST_REFRESH = _latest_forecast_sql(NESTED)

FORECAST_REJECTS = f"""
WITH {_VALIDATED_CTE}
SELECT response_id, site_id, provider, reason,
       CASE WHEN reason = 'provider_error' AND json_type(document, '$.Message') = 'VARCHAR'
            THEN document ->> '$.Message' END AS message
FROM screened WHERE reason IS NOT NULL
"""
