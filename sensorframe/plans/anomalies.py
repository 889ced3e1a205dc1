"""Value-based anomaly detection on stored readings: threshold, seasonal and isolation forest.

If ``tables`` is given, a detector reads those tables from ``data_dir``, which may then also be a
JDBC URL, and the first column of its result is ``table_name``.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import WEATHER_MAST, Feed
from sensorframe.operators.seasonal import find_seasonal_outliers
from sensorframe.operators.series import Series
from sensorframe.operators.thresholds import select_flagged
from sensorframe.plans.detectors import FOREST, isolation_scores, near_extremes
from sensorframe.plans.devices import device_hourly_backfill
from sensorframe.plans.findings import resolve_table_name_column, report_anomalies
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    DEVICE_HOURLY_SERIES,
    HISTORY_TABLES,
    load_complete_histories,
    map_histories,
    load_histories,
    read_raw_messages,
    read_stored_hours,
)
from sensorframe.plans.profiles import HOURS_PER_DAY, value_histogram
from sensorframe.plans.stations import station_hourly
from sensorframe.sinks.feed_outputs import HOUR_KEY, get_hourly_table
from sensorframe.sinks.files import write_csv
from sensorframe.sources.device_feeds import FeedDecoder
from sensorframe.workspace import materialize, resolve_output_dir, run_concurrently

# FOREST with feed added to the series key, to process the sample pools of several tables at once.
MULTI_FEED_FOREST = replace(FOREST, series=Series(["feed", *DEVICE_KEYS]))


def threshold_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Fill gaps in the stored histories and flag readings near their series' min or max."""
    anomalies = map_histories(load_histories(spark, data_dir, tables), near_extremes)
    return report_anomalies(anomalies, out_dir, "threshold", tables=tables)


def ingest_then_detect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate raw messages by hour, upsert them into the history and flag threshold anomalies.

    ``fresh`` is true for anomalies in the newly ingested hours.
    """
    out_dir, decoder = resolve_output_dir(spark, out_dir), FeedDecoder(
        list(HISTORY_TABLES)
    )
    new_hours = materialize(decoder.hours(*read_raw_messages(spark, data_dir)))

    def upsert_feed(feed: Feed) -> tuple[Feed, DataFrame]:
        table = get_hourly_table(spark, out_dir, feed.name)
        table.seed(read_stored_hours(spark, data_dir, feed))
        table.upsert(decoder.wide(new_hours, feed))
        return feed, table.read(feed.hours_schema)

    histories = dict(
        run_concurrently(spark, [partial(upsert_feed, feed) for feed in decoder.feeds])
    )
    anomalies = map_histories(histories, near_extremes)
    new_keys = new_hours.select("feed", *HOUR_KEY, F.lit(True).alias("fresh"))
    annotated = anomalies.join(new_keys, ["feed", *HOUR_KEY], "left").fillna(
        {"fresh": False}
    )
    return report_anomalies(annotated, out_dir, "ingested")


def all_feeds_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the hourly tables of all seven feeds from raw input and flag threshold anomalies."""
    out_dir = resolve_output_dir(spark, out_dir)
    jobs = (device_hourly_backfill, station_hourly)
    run_concurrently(spark, [partial(job, spark, data_dir, out_dir) for job in jobs])
    anomalies = map_histories(load_histories(spark, out_dir), near_extremes)
    return report_anomalies(anomalies, out_dir, "all_feeds")


def seasonal_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Flag stored readings that deviate strongly from their series' hour-of-day baseline."""
    anomalies = map_histories(
        load_histories(spark, data_dir, tables), _find_daily_cycle_outliers
    )
    return report_anomalies(anomalies, out_dir, "seasonal", tables=tables)


def flagged_mast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures for mast hours with a seasonal anomaly, to tell weather from faults."""
    hours = read_stored_hours(spark, data_dir, WEATHER_MAST)
    return select_flagged(
        hours, _find_daily_cycle_outliers(hours, WEATHER_MAST.metrics), HOUR_KEY
    )


def isolation_score_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Score evenly spaced values across each series' range and export its histogram to CSV."""
    histograms = value_histogram(spark, data_dir, tables=tables)
    write_csv(histograms, f"{resolve_output_dir(spark, out_dir)}/csv/histograms")
    return resolve_table_name_column(
        MULTI_FEED_FOREST.score_range(_build_sample_pools(spark, data_dir, tables)),
        tables,
    )


def isolation_outlier_regions(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Return the value ranges that each series' isolation forest classifies as outliers."""
    return resolve_table_name_column(
        MULTI_FEED_FOREST.outlier_regions(_build_sample_pools(spark, data_dir, tables)),
        tables,
    )


def isolation_reading_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Score every stored reading with its series' isolation forest and report the outliers."""
    scored = map_histories(
        load_complete_histories(spark, data_dir, tables), isolation_scores
    )
    return report_anomalies(scored, out_dir, "isolation", "outlier", tables)


def _find_daily_cycle_outliers(hours: DataFrame, measures: list[str]) -> DataFrame:
    return find_seasonal_outliers(hours, DEVICE_HOURLY_SERIES, measures, HOURS_PER_DAY)


def _build_sample_pools(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> DataFrame:
    return map_histories(
        load_complete_histories(spark, data_dir, tables), FOREST.draw_pools
    )
