"""Input readers shared across job modules."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.feeds import SOIL_PROBE, STANDARD_FEEDS, WEATHER_MAST, Feed
from sensorframe.functions.times import HOUR
from sensorframe.operators.clean import drop_incomplete_rows, nullify_non_finite
from sensorframe.operators.columns import union_all
from sensorframe.operators.series import Series
from sensorframe.session import configure
from sensorframe.sinks.feed_outputs import TABLES_DIR, get_hourly_table
from sensorframe.sinks.files import write_csv
from sensorframe.sources import station_csv
from sensorframe.sources.forecasts import Provider, screen
from sensorframe.sources.stored import TableLayout, TableSource
from sensorframe.sources.tables import (
    read_in_small_splits,
    read_table,
    repartition_if_needed,
)
from sensorframe.workspace import Folder, materialize, run_concurrently

# Hourly history input table for each feed.
HISTORY_TABLES = {SOIL_PROBE: "soil_hours", WEATHER_MAST: "mast_hours"}
STATION_HISTORY = "station_history"

DEVICE_KEYS = ["device_id"]
DEVICE_HOURLY_SERIES = Series(DEVICE_KEYS, step=HOUR)

Histories = Mapping[Feed | TableLayout, DataFrame]


def read_raw_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw device messages and the lookup table that maps devices to feeds."""
    messages = repartition_if_needed(
        read_in_small_splits(spark, data_dir, "device_messages"), "seq"
    )
    return messages, read_table(spark, data_dir, "devices")


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station XML responses."""
    return repartition_if_needed(
        read_table(spark, data_dir, "station_responses"), "response_id"
    )


def read_raw_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON responses from all forecast providers."""
    return repartition_if_needed(
        read_table(spark, data_dir, "forecast_responses"), "response_id"
    )


def read_validated_forecasts(
    spark: SparkSession, data_dir: str, provider: Provider
) -> DataFrame:
    """Read one provider's responses, each with its parsed entries or a rejection reason."""
    responses = read_raw_forecasts(spark, data_dir).where(
        F.col("provider") == provider.name
    )
    return screen(responses, [provider])


def read_station_exports(
    spark: SparkSession, data_dir: str, separator: str
) -> DataFrame:
    """Read and parse the legacy station CSV exports."""
    exports = repartition_if_needed(
        read_table(spark, data_dir, "station_exports"), "export_id"
    )
    return station_csv.parse_exports(exports, station_csv.ExportFormat(separator))


def load_station_history(
    spark: SparkSession, data_dir: str, out_dir: str, separator: str
) -> DataFrame:
    """Load station history from the legacy exports and report rejected files and dropped lines."""
    parsed = read_station_exports(spark, data_dir, separator)
    rejected = station_csv.rejected_files(parsed)
    lines = station_csv.timed_lines(parsed)
    dropped = lines.where("reason IS NULL AND ts IS NULL").select(
        "export_id", "line_no", "status"
    )
    actions = [
        partial(materialize, station_csv.history_rows(lines)),
        partial(write_csv, rejected, f"{out_dir}/reports/rejected_exports"),
        partial(write_csv, dropped, f"{out_dir}/reports/dropped_export_lines"),
    ]
    return run_concurrently(spark, actions)[0]


def read_stored_hours(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's hourly history table, replacing non-finite values with null."""
    return nullify_non_finite(
        read_table(spark, data_dir, HISTORY_TABLES[feed]), feed.metrics
    )


def load_histories(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> Histories:
    """Load hourly histories, replacing non-finite values with null.

    If ``tables`` is given, read those tables from a directory or JDBC URL via ``sources.stored``.
    Otherwise, read the soil and mast tables if ``data_dir`` is an input directory, or all stored
    tables if it is the ``out_dir`` of ingestion jobs.
    """
    histories = _find_histories(spark, data_dir, tables)
    return {
        feed: nullify_non_finite(df, feed.metrics) for feed, df in histories.items()
    }


def load_complete_histories(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ()
) -> Histories:
    """Like ``load_histories``, but drop rows with any missing measure. Used as model input."""
    histories = _find_histories(spark, data_dir, tables)
    return {
        feed: drop_incomplete_rows(df, feed.metrics) for feed, df in histories.items()
    }


def map_histories(
    histories: Histories, transform: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Apply ``transform(df, measures)`` to each history and union the results.

    A leading ``feed`` column identifies the source of each row. For a named table, ``feed`` is the
    table name and ``metric`` holds the table's original column names.
    """

    def transform_source(source: Feed | TableLayout) -> DataFrame:
        df = transform(histories[source], source.metrics)
        if isinstance(source, TableLayout):
            df = df.withColumn("metric", source.own_name(F.col("metric")))
        return df.select(F.lit(source.name).alias("feed"), "*")

    spark = next(iter(histories.values())).sparkSession
    return union_all(
        run_concurrently(
            spark, [partial(transform_source, source) for source in histories]
        )
    )


def _find_histories(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Histories:
    if tables:
        return TableSource(spark, data_dir).read_all(tables)
    folder = Folder(configure(spark), data_dir)
    if any(folder.names("*_hours.*")) or not folder.has(TABLES_DIR):
        return {
            feed: read_table(spark, data_dir, name)
            for feed, name in HISTORY_TABLES.items()
        }
    feeds = [feed for feed in STANDARD_FEEDS if (folder / TABLES_DIR).has(feed.name)]
    if not feeds:
        raise FileNotFoundError(f"{data_dir} holds no hourly history.")
    return {
        feed: get_hourly_table(spark, data_dir, feed.name).read(feed.hours_schema)
        for feed in feeds
    }
