"""DuckDB reference queries for the effluent sample statistics."""

from sensorframe.plans.inputs_sql import each, finite_or_null_sql
from sensorframe.sources.tables import EFFLUENT_FEATURES

_COLUMNS = [*EFFLUENT_FEATURES, "lab_cod"]

_CELLS_CTE = f"""
cells AS (
    FROM (SELECT sample_id, {finite_or_null_sql(_COLUMNS)} FROM effluent_samples)
    UNPIVOT INCLUDE NULLS (value FOR name IN ({each("{0}", _COLUMNS)}))
)
"""

FEATURE_CORRELATIONS = f"""
WITH {_CELLS_CTE}
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation,
       coalesce(abs(correlation) > 0.7, false) AS strong
FROM cells a JOIN cells b ON a.sample_id = b.sample_id AND a.name < b.name
GROUP BY a.name, b.name
"""

_BIN_TEMPLATE = """
if(min({0}) OVER feature = max({0}) OVER feature, 0, least(9, floor(
    10 * ({0} - min({0}) OVER feature) / (max({0}) OVER feature - min({0}) OVER feature)
))) AS {0}_bin
"""

FEATURE_MUTUAL_INFORMATION = f"""
WITH {_CELLS_CTE},
binned AS (
    SELECT name, {each(_BIN_TEMPLATE, ["value", "lab_cod"])}
    FROM cells JOIN effluent_samples USING (sample_id)
    WHERE value IS NOT NULL AND isfinite(lab_cod)
    WINDOW feature AS (PARTITION BY name)
),
shares AS (
    SELECT name, sum(count(*)) OVER (PARTITION BY name) AS n, count(*) / n AS p,
           sum(count(*)) OVER (PARTITION BY name, value_bin) / n AS px,
           sum(count(*)) OVER (PARTITION BY name, lab_cod_bin) / n AS py
    FROM binned GROUP BY name, value_bin, lab_cod_bin
)
SELECT name AS feature, coalesce(max(n), 0)::BIGINT AS n,
       coalesce(sum(p * ln(p / (px * py))), 0) AS information
FROM (SELECT unnest([{each("'{0}'", EFFLUENT_FEATURES)}]) AS name) LEFT JOIN shares USING (name)
GROUP BY name
"""
