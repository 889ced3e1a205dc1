"""Strict JSON parsing into variant columns, and typed field accessors."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.columns import with_pushdown_barrier
from sensorframe.session import configure

# Randomized per process so that keys in the input cannot collide with it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Maps Spark variant type names to JSON types.
_JSON_TYPES = {
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``document``, null unless the entire string is JSON."""
    configure(df.sparkSession)
    # Spark's parser ignores trailing content after the first value. Wrap the input in an array
    # with a sentinel, which is the second element only if the input was exactly one value.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    )
    is_valid = F.try_variant_get(
        "_listed", f"$[1].{_END_SENTINEL}", "variant"
    ).isNotNull()
    document = F.when(is_valid, F.try_variant_get("_listed", "$[0]", "variant"))
    return with_pushdown_barrier(
        df.withColumn("_listed", wrapped), "document", document
    ).drop("_listed")


def get_json_field(document: Column | str, path: str, dtype: str = "variant") -> Column:
    """Return the value at a dotted path as ``dtype``, or null. An empty path selects the root."""
    segments = [
        f"['{key}']" if '"' in key else f'["{key}"]' for key in path.split(".") if key
    ]
    return F.try_variant_get(document, "$" + "".join(segments), dtype)


def as_number_text(value: Column) -> Column:
    """Serialize a JSON value without quotes, so ``parse_number`` reads bare and quoted numbers."""
    # This is much cheaper than casting the variant to a string.
    return F.replace(F.to_json(value), F.lit('"'))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def is_object(document: Column | str) -> Column:
    """Return whether the value is a JSON object, including an empty one."""
    return get_json_field(document, "", "struct<>").isNotNull()


def as_map(document: Column | str) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return get_json_field(document, "", "map<string, variant>")


def json_type_of(document: Column | str) -> Column:
    """Return the JSON type name: number, string, boolean, null, array or object."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(document), "<", 1), "(", 1
    )
    return F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )[spark_type]
