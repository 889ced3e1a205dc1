"""Jobs that inspect raw device messages before any measure is decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import WATER_CHANNELS
from sensorframe.plans.inputs import read_raw_messages
from sensorframe.sinks.files import write_parquet
from sensorframe.sources.messages import (
    CHANNEL_FIELDS,
    flatten_payloads,
    get_latest_messages,
    find_invalid_messages,
    with_feed,
)
from sensorframe.sources.tables import read_table
from sensorframe.workspace import resolve_output_dir


def message_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid messages to quarantine, partitioned by rejection reason."""
    path = f"{resolve_output_dir(spark, out_dir)}/quarantine/messages"
    invalid_messages = find_invalid_messages(*read_raw_messages(spark, data_dir))
    return write_parquet(
        invalid_messages.hint("rebalance", "reason"), path, apart_by=["reason"]
    )


def latest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last ingested message per device, timestamp and channel, with a version count."""
    return get_latest_messages(
        *read_raw_messages(spark, data_dir), [WATER_CHANNELS.name]
    )


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every payload into typed fields without a predefined schema."""
    messages, _ = read_raw_messages(spark, data_dir)
    return flatten_payloads(messages)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys observed in each feed to find measures that are not ingested."""
    fields = flatten_payloads(with_feed(*read_raw_messages(spark, data_dir)))
    field_stats = fields.groupBy("feed", "field").agg(
        F.count("*").alias("messages"),
        F.count_distinct("device_id").alias("devices"),
        F.count("number_value").alias("numbers"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    catalogue = read_table(spark, data_dir, "feed_measures")
    known_fields = catalogue.selectExpr(
        "feed", "raw_key AS field", "true AS listed"
    ).distinct()
    is_expected = F.when(
        F.col("feed") == WATER_CHANNELS.name, F.col("field").isin(*CHANNEL_FIELDS)
    ).otherwise(F.isnotnull("listed"))
    return field_stats.join(known_fields, ["feed", "field"], "left").select(
        *field_stats.columns, is_expected.alias("expected")
    )
