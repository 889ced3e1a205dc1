"""Validate and deduplicate raw device messages, and flatten their JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.numbers import parse_number
from sensorframe.operators.dedup import drop_duplicate_rows
from sensorframe.sources.documents import (
    as_string,
    get_json_field,
    is_object,
    json_type_of,
    as_map,
    as_number_text,
    with_parsed_json,
)
from sensorframe.workspace import broadcast_if_small

CHANNEL_FIELDS = ("channel", "sign", "value")


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a timestamp and a JSON object, adding ``payload_text`` and ``document``."""
    return _parse_payloads(messages.where(F.isnotnull("arrived_at"))).where(
        is_object("document")
    )


def find_invalid_messages(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the distinct messages that ingestion rejects, with the first matching ``reason``."""
    reason = (
        F.when(F.isnull("arrived_at"), "no_time")
        .when(F.isnull("payload_text"), "no_payload")
        .when(F.isnull("document"), "malformed")
        .when(~is_object("document"), "not_object")
        .when(F.isnull("feed"), "no_feed")
    )
    return (
        _parse_payloads(with_feed(messages, devices, "left"))
        .select(
            "seq", "device_id", "arrived_at", reason.alias("reason"), "payload_text"
        )
        .where(F.isnotnull("reason"))
        .distinct()
    )


def with_feed(messages: DataFrame, devices: DataFrame, how: str = "inner") -> DataFrame:
    """Join messages to the device registry to add the ``feed`` column.

    A small registry is broadcast to avoid a skewed sort-merge join on high-volume devices.
    """
    device_feeds = devices.select("device_id", "feed").where(F.isnotnull("feed"))
    return messages.join(broadcast_if_small(device_feeds), "device_id", how)


def extract_channel(multichannel_feeds: Sequence[str]) -> Column:
    """Extract the channel of a valid message, or null for feeds without channels."""
    return F.when(
        F.col("feed").isin(list(multichannel_feeds)),
        as_string(get_json_field("document", "channel")),
    )


def get_latest_messages(
    messages: DataFrame, devices: DataFrame, multichannel_feeds: Sequence[str]
) -> DataFrame:
    """Return the latest valid message by ``seq`` for each device, timestamp and channel.

    ``versions`` is the number of distinct messages in each group.
    """
    valid_messages = filter_valid_messages(with_feed(messages, devices, "left"))
    grouped = valid_messages.groupBy(
        "device_id", "arrived_at", extract_channel(multichannel_feeds).alias("channel")
    )
    latest = grouped.agg(
        F.max("seq").alias("seq"),
        F.max_by("payload_text", "seq").alias("payload_text"),
        F.count_distinct("seq").alias("versions"),
    )
    return latest.select(
        "seq", "device_id", "arrived_at", "channel", "payload_text", "versions"
    )


def flatten_payloads(messages: DataFrame) -> DataFrame:
    """Flatten payloads with arbitrary keys to one row per distinct valid message and ``field``.

    Nested objects are flattened one level into ``parent.child`` fields; deeper objects are left
    intact. The payload's top-level ``timestamp`` is dropped because the arrival time replaces it.
    """
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    has_dotted_key = F.array_join(F.map_keys("members"), "").contains(".")
    exploded = (
        filter_valid_messages(drop_duplicate_rows(messages, "seq"))
        .withColumn("members", as_map("document"))
        .withColumn(
            "rivals", F.when(has_dotted_key, F.json_object_keys("payload_text"))
        )
        .select("*", F.explode("members").alias("key", "parent"))
        .select("*", F.explode_outer(as_map("parent")).alias("child_key", "child"))
        .where(
            (F.col("key") != "timestamp")
            & (F.isnotnull("child_key") | ~is_object("parent"))
        )
        .withColumn("field", F.concat_ws(".", "key", "child_key"))
    )
    value = F.coalesce("child", "parent")
    fields = exploded.where(F.isnull("rivals") | ~_is_shadowed_by_later_key()).select(
        *passthrough_columns,
        "field",
        json_type_of(value).alias("kind"),
        as_number_text(value).alias("number_value"),
        as_string(value).alias("text_value"),
    )
    return fields.withColumn("number_value", parse_number(F.col("number_value")))


def _is_shadowed_by_later_key() -> Column:
    """Check whether a later key in ``rivals`` flattens to the same field name and overrides it.

    Names can only collide when a key contains a dot, e.g. ``a.b`` and ``b`` nested under ``a``.
    """
    field_name = F.col("field")
    reversed_keys = F.reverse(F.array_remove("rivals", "timestamp"))

    def produces_same_field(key: Column) -> Column:
        children = as_map(F.col("members")[key])
        child_paths = F.transform(
            F.map_keys(children), lambda child: F.concat_ws(".", key, child)
        )
        return F.coalesce(F.array_contains(child_paths, field_name), key == field_name)

    num_later_keys = F.greatest(
        F.array_position(reversed_keys, F.col("key")).cast("int") - 1, F.lit(0)
    )
    return F.exists(F.slice(reversed_keys, 1, num_later_keys), produces_same_field)


def _parse_payloads(messages: DataFrame) -> DataFrame:
    raw_payloads = messages.withColumn(
        "payload_text", F.col("payload.objectjson")
    ).drop("payload")
    return with_parsed_json(raw_payloads, "payload_text")
