"""Jobs that aggregate messages from the six device feeds into hourly tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorframe import feeds
from sensorframe.plans.inputs import read_raw_messages
from sensorframe.sinks.feed_outputs import get_hourly_table, publish_feed
from sensorframe.sources.device_feeds import FeedDecoder, build_feed_hours
from sensorframe.sources.tables import read_catalogue
from sensorframe.workspace import materialize, resolve_output_dir, run_concurrently


def device_hourly_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every device feed's stored hourly table from all raw messages in a single scan.

    Measures are defined by the catalogue. Returns one row per feed, device, hour and metric.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    decoder = FeedDecoder(read_catalogue(spark, data_dir).device_feeds)
    hours = materialize(decoder.hours(*read_raw_messages(spark, data_dir)))
    overwrite_tasks = [
        partial(
            get_hourly_table(spark, out_dir, feed.name).replace,
            decoder.wide(hours, feed),
        )
        for feed in decoder.feeds
    ]
    run_concurrently(spark, overwrite_tasks)
    return decoder.long(hours)


def soil_probe_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly table for the soil probes."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.SOIL_PROBE)


def soil_profile_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly table for the three-depth soil profiles."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.SOIL_PROFILE)


def chlorine_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly table for the chlorine analysers."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.CHLORINE)


def water_sonde_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly table for the water quality sondes."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.WATER_SONDE)


def water_channels_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly table for probes that send one channel at a time."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.WATER_CHANNELS)


def weather_mast_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build, export and upsert the hourly means and rainfall totals for the weather masts."""
    return _run_hourly_feed(spark, data_dir, out_dir, feeds.WEATHER_MAST)


def _run_hourly_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: feeds.Feed
) -> DataFrame:
    hours = build_feed_hours(*read_raw_messages(spark, data_dir), feed)
    return publish_feed(hours, resolve_output_dir(spark, out_dir), feed.name)
