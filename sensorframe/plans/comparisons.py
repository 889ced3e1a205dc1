"""Jobs that compare forecasts and mast readings with station observations at the same site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import STATION, WEATHER_MAST
from sensorframe.functions.times import DAY, HOUR, floor_time, interval_index
from sensorframe.operators.align import summarize_errors
from sensorframe.operators.columns import union_all
from sensorframe.operators.resample import roll_up
from sensorframe.plans.forecasts import flat_forecast_entries, nested_forecast_entries
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    read_raw_messages,
    read_raw_responses,
    read_validated_forecasts,
)
from sensorframe.sinks.files import write_csv
from sensorframe.sources.device_feeds import decode_valid_readings
from sensorframe.sources.forecasts import FLAT, NESTED, PROVIDERS, newest_entries
from sensorframe.sources.station_xml import (
    latest_readings,
    reported_rows,
    station_hours,
)
from sensorframe.sources.tables import DAILY_WEATHER_MEASURES, read_table
from sensorframe.workspace import materialize, resolve_output_dir

TEMPERATURE = "air_temperature"
WIND = "wind_speed_100_hz"
SITE_HOUR_KEYS = ["site_id", "ts"]

# Conversion factor from each source's wind speed unit to km/h.
KMH_PER_UNIT = {STATION.name: 3.6, FLAT.name: 3.6, NESTED.name: 1.0}


def forecast_days_from_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export the daily observed and forecast weather used for accuracy scoring.

    Each UTC day aggregates only the ``hours`` present in both the provider's latest forecast and
    the site's station data. The maximum hourly wind speed is a proxy for the observed gust. Wind
    speeds are in km/h.
    """
    forecasts = union_all(
        newest_entries(
            read_validated_forecasts(spark, data_dir, provider), provider
        ).select(
            *SITE_HOUR_KEYS,
            F.lit(provider.name).alias("provider"),
            "temp",
            (F.col("wind_gust") * KMH_PER_UNIT[provider.name]).alias("gust"),
            (F.col("wind_speed") * KMH_PER_UNIT[provider.name]).alias("wind"),
        )
        for provider in PROVIDERS
    )

    def build_daily_aggs(
        prefix: str, temp_col: str, gust_col: str, wind_col: str
    ) -> list[Column]:
        aggs = F.max(temp_col), F.min(temp_col), F.max(gust_col), F.avg(wind_col)
        named_aggs = zip(aggs, DAILY_WEATHER_MEASURES, strict=True)
        return [agg.alias(f"{prefix}_{name}") for agg, name in named_aggs]

    joined = forecasts.join(_load_site_weather(spark, data_dir), SITE_HOUR_KEYS)
    daily_weather = joined.groupBy(
        "site_id", "provider", floor_time("ts", DAY).alias("ts")
    ).agg(
        F.count("*").alias("hours"),
        *build_daily_aggs("actual", TEMPERATURE, WIND, WIND),
        *build_daily_aggs("forecasted", "temp", "gust", "wind"),
    )
    daily_weather = materialize(daily_weather)
    write_csv(
        daily_weather,
        f"{resolve_output_dir(spark, out_dir)}/csv/forecast_days",
        apart_by=["provider"],
    )
    return daily_weather


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's temperature forecast error by lead time in hours."""
    lead_hours = (interval_index("ts", HOUR) - interval_index("fetched_at", HOUR)).cast(
        "int"
    )
    entry_loaders = {
        FLAT.name: flat_forecast_entries,
        NESTED.name: nested_forecast_entries,
    }
    forecasts = union_all(
        load_entries(spark, data_dir).select(
            *SITE_HOUR_KEYS,
            F.lit(provider).alias("provider"),
            lead_hours.alias("lead_hours"),
            F.col("temp").alias("value"),
        )
        for provider, load_entries in entry_loaders.items()
    )
    observations = _load_station_temperatures(spark, data_dir)
    return summarize_errors(
        forecasts.dropna(), observations, SITE_HOUR_KEYS, ["provider", "lead_hours"]
    )


def mast_station_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather mast's hourly air temperature with the station at its site."""
    messages, devices = read_raw_messages(spark, data_dir)
    readings = decode_valid_readings(messages, devices, WEATHER_MAST.only(TEMPERATURE))
    mast_temps = _roll_up_with_site(readings, devices).withColumnsRenamed(
        {"device_id": "mast_id", "value": "at_mast"}
    )
    station_temps = _load_station_temperatures(spark, data_dir).withColumnRenamed(
        "device_id", "station_id"
    )
    difference = F.col("at_mast") - F.col("value")
    return (
        mast_temps.join(station_temps, SITE_HOUR_KEYS)
        .groupBy("mast_id", "station_id", "site_id")
        .agg(
            F.count("*").alias("hours"),
            F.avg(difference).alias("bias"),
            F.avg(F.abs(difference)).alias("mae"),
            F.max(F.abs(difference)).alias("worst"),
        )
    )


def _load_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each site's gap-filled hourly temperature and wind speed, averaged over its stations."""
    hours = station_hours(reported_rows(read_raw_responses(spark, data_dir)))
    hours_with_site = hours.join(
        _get_device_sites(read_table(spark, data_dir, "devices")), DEVICE_KEYS
    )
    return hours_with_site.groupBy(*SITE_HOUR_KEYS).agg(
        F.avg(TEMPERATURE).alias(TEMPERATURE),
        (F.avg(WIND) * KMH_PER_UNIT[STATION.name]).alias(WIND),
    )


def _get_device_sites(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", "site_id").where(F.isnotnull("site_id"))


def _load_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = STATION.only(TEMPERATURE)
    readings = reported_rows(read_raw_responses(spark, data_dir), feed)
    return _roll_up_with_site(
        latest_readings(readings, feed), read_table(spark, data_dir, "devices")
    )


def _roll_up_with_site(readings: DataFrame, devices: DataFrame) -> DataFrame:
    temperatures = readings.withColumnRenamed(TEMPERATURE, "value").where(
        F.isnotnull("value")
    )
    return roll_up(temperatures, DEVICE_KEYS, {"value": "mean"}).join(
        _get_device_sites(devices), DEVICE_KEYS
    )
