"""Jobs that process device readings at their original timestamps, before hourly aggregation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import WATER_CHANNELS, WEATHER_MAST
from sensorframe.functions.angles import circular_mean
from sensorframe.functions.times import DAY
from sensorframe.operators.align import pivot_channels
from sensorframe.operators.columns import (
    move_columns_first,
    make_struct,
    rename_columns,
    unpivot_measures,
)
from sensorframe.operators.fill import interpolate, with_fill_columns
from sensorframe.operators.profile import describe_approx
from sensorframe.operators.resample import densify, roll_up, sample_asof
from sensorframe.operators.series import Series
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    DEVICE_HOURLY_SERIES,
    read_raw_messages,
)
from sensorframe.sources.device_feeds import (
    DEVICE_FEED_KEYS,
    FeedDecoder,
    decode_valid_readings,
)
from sensorframe.sources.tables import read_catalogue
from sensorframe.workspace import materialize

RAW_SERIES = Series(DEVICE_KEYS)


def device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all device feeds into one long-format table with raw and validated values."""
    return _load_all_readings(spark, data_dir).drop("valid_min", "valid_max")


def range_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, below-range, above-range and valid readings per device and measure."""
    is_out_of_range = F.isnotnull("raw_value") & F.isnull("value")
    too_low_count = F.count_if(F.col("raw_value") < F.col("valid_min"))
    return (
        _load_all_readings(spark, data_dir)
        .groupBy("feed", "device_id", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.isnull("raw_value")).alias("missing"),
            too_low_count.alias("too_low"),
            (F.count_if(is_out_of_range) - too_low_count).alias("too_high"),
            F.count("value").alias("valid"),
            F.max(F.when(is_out_of_range, F.col("ts"))).alias("last_violation"),
        )
    )


def channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot signed, unvalidated water channel values to one row per device and timestamp."""
    decoder = FeedDecoder([WATER_CHANNELS])
    decoded = decoder.latest(*read_raw_messages(spark, data_dir)).where("has_value")
    channel_codes = {
        measure.metric: measure.raw_key for measure in WATER_CHANNELS.measures
    }
    readings = decoded.withColumn("value", F.coalesce(*decoder.slots))
    return pivot_channels(readings, ["device_id", "ts"], "channel", channel_codes)


def raw_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the valid readings per device and measure, with approximate quartiles."""
    decoder = FeedDecoder(read_catalogue(spark, data_dir).device_feeds)
    valid_df = decoder.validate(decoder.latest(*read_raw_messages(spark, data_dir)))
    summaries = decoder.name_metrics(
        describe_approx(valid_df, DEVICE_FEED_KEYS, decoder.slots).where("n > 0")
    )
    return summaries.select(
        "device_id",
        "metric",
        "n",
        "mean",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def fill_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add backward-filled and forward-filled values to each weather mast reading."""
    readings, metrics = _load_mast_readings(spark, data_dir)
    return _to_long_format(
        with_fill_columns(readings, RAW_SERIES, metrics),
        metrics,
        lambda metric: make_struct(
            value=metric, backward=f"{metric}_backward", forward=f"{metric}_forward"
        ),
    )


def interpolate_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing mast readings by row position and fill leading and trailing nulls."""
    readings, metrics = _load_mast_readings(spark, data_dir)
    return _to_long_format(
        interpolate(readings, RAW_SERIES, metrics),
        metrics,
        lambda metric: make_struct(value=metric, filled=f"{metric}_filled"),
    )


def midnight_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather mast's latest reading as of every UTC midnight."""
    readings, metrics = _load_mast_readings(spark, data_dir)
    daily_samples = _to_long_format(
        sample_asof(readings, RAW_SERIES, DAY),
        metrics,
        lambda metric: make_struct(source_ts="source_ts", value=metric),
    )
    return rename_columns(daily_samples, {"ts": "midnight"})


def circular_wind_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mast wind by hour, unfilled: circular mean direction, peak gust and mean speed."""
    aggregations = {
        "wind_direction": circular_mean,
        "gust_windspeed": "max",
        "windspeed": "mean",
    }
    wind_feed = (
        read_catalogue(spark, data_dir).feed(WEATHER_MAST.name).only(*aggregations)
    )
    hourly_df = roll_up(
        decode_valid_readings(*read_raw_messages(spark, data_dir), wind_feed),
        DEVICE_KEYS,
        aggregations,
    )
    return rename_columns(
        hourly_df, ["device_id", "ts", "direction", "peak_gust", "mean_speed"]
    )


def unfilled_mast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly mast grid without gap filling, to show which values get imputed."""
    readings = decode_valid_readings(*read_raw_messages(spark, data_dir), WEATHER_MAST)
    return densify(
        materialize(roll_up(readings, DEVICE_KEYS, WEATHER_MAST.rules)),
        DEVICE_HOURLY_SERIES,
    )


def _load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    decoder = FeedDecoder(read_catalogue(spark, data_dir).device_feeds)
    return decoder.readings(*read_raw_messages(spark, data_dir))


def _load_mast_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    feed = read_catalogue(spark, data_dir).feed(WEATHER_MAST.name)
    return (
        decode_valid_readings(*read_raw_messages(spark, data_dir), feed),
        feed.metrics,
    )


def _to_long_format(
    df: DataFrame, metrics: list[str], fields: Callable[[str], Column]
) -> DataFrame:
    long_df = unpivot_measures(df, ["device_id", "ts"], metrics, fields)
    return move_columns_first(long_df, "device_id", "metric", "ts")
