"""DuckDB reference queries for the hourly device feed jobs."""

from sensorframe import feeds
from sensorframe.plans.inputs_sql import HOURS_CTE, MESSAGES_CTE, pivot_hours_sql


def _feed_hourly_sql(feed: feeds.Feed) -> str:
    return (
        f"WITH {MESSAGES_CTE}, {HOURS_CTE} {pivot_hours_sql(feed.name, feed.metrics)}"
    )


DEVICE_HOURLY_BACKFILL = f"WITH {MESSAGES_CTE}, {HOURS_CTE} SELECT * FROM device_hours"
SOIL_PROBE_HOURLY = _feed_hourly_sql(feeds.SOIL_PROBE)
SOIL_PROFILE_HOURLY = _feed_hourly_sql(feeds.SOIL_PROFILE)
CHLORINE_HOURLY = _feed_hourly_sql(feeds.CHLORINE)
WATER_SONDE_HOURLY = _feed_hourly_sql(feeds.WATER_SONDE)
WATER_CHANNELS_HOURLY = _feed_hourly_sql(feeds.WATER_CHANNELS)
WEATHER_MAST_HOURLY = _feed_hourly_sql(feeds.WEATHER_MAST)
