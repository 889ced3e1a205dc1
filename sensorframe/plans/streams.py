"""Streaming jobs. Each resumes from its checkpoint, processes all available data, and stops.

In production, set ``landing_dir`` to where new Parquet files arrive, one subdirectory per table,
and schedule the job to meet your freshness requirements. Without a ``landing_dir``, the job replays
the stored tables in ``data_dir`` in a few increments, stopping and resuming after each.

The hourly jobs partition each hour of their tables into ``buckets`` device buckets. Aim for a few
hundred megabytes per bucket per hour, and keep the count fixed for the lifetime of ``out_dir``.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sensorframe.models.sequence import WINDOW
from sensorframe.operators.clean import drop_incomplete_rows
from sensorframe.operators.columns import unpivot_measures
from sensorframe.operators.thresholds import fit_limits
from sensorframe.plans.inputs import (
    DEVICE_KEYS,
    HISTORY_TABLES,
    map_histories,
    read_stored_hours,
)
from sensorframe.plans.sequences import next_value_models, sequence_model_fit
from sensorframe.sources.device_feeds import FeedDecoder
from sensorframe.sources.tables import read_catalogue, read_table
from sensorframe.streaming import hourly
from sensorframe.streaming.alerts import ThresholdAlerts
from sensorframe.streaming.forecasts import LatestForecasts
from sensorframe.streaming.landing import (
    run_available_now,
    read_landing_stream,
    replay_tables,
)
from sensorframe.streaming.scoring import score_stream
from sensorframe.workspace import Folder, resolve_output_dir

REPLAY_INCREMENTS = 3
DEVICE_BUCKETS = 1

# The column that defines row arrival order for each table.
ARRIVAL_ORDER = {
    "device_messages": "seq",
    "station_responses": "response_id",
    "forecast_responses": "response_id",
    **dict.fromkeys(HISTORY_TABLES.values(), "ts"),
}


def stream_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    buckets: int = DEVICE_BUCKETS,
) -> DataFrame:
    """Maintain unfilled hourly means and sums for all device feeds, with no late-data cutoff."""
    folder = _folder(spark, out_dir, "hourly_totals")
    totals = hourly.HourlyTotals(
        folder.path, *_load_devices_and_decoder(spark, data_dir), buckets
    )
    _run_stream(folder, data_dir, landing_dir, ["device_messages"], totals.writer)
    return totals.read()


def stream_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    buckets: int = DEVICE_BUCKETS,
) -> DataFrame:
    """Upsert each micro-batch into a gap-filled hourly table that matches a full rebuild."""
    folder = _folder(spark, out_dir, "device_hours")
    table = hourly.DeviceHourlyTable(
        folder.path, *_load_devices_and_decoder(spark, data_dir), buckets
    )
    _run_stream(folder, data_dir, landing_dir, ["device_messages"], table.writer)
    return table.read()


def stream_station_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    buckets: int = DEVICE_BUCKETS,
) -> DataFrame:
    """Update the hourly station table as new and revised responses arrive."""
    folder = _folder(spark, out_dir, "station_hours")
    table = hourly.StationHourlyTable(spark, folder.path, buckets)
    _run_stream(folder, data_dir, landing_dir, ["station_responses"], table.writer)
    return table.read()


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest forecasts from both providers, handling out-of-order responses."""
    folder = _folder(spark, out_dir, "forecasts")
    forecasts = LatestForecasts(spark, folder.path)
    _run_stream(folder, data_dir, landing_dir, ["forecast_responses"], forecasts.writer)
    return forecasts.read()


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per incoming reading outside the thresholds fitted on its stored history."""
    folder = _folder(spark, out_dir, "alerts")
    catalogue = read_catalogue(spark, data_dir)
    limits = {
        catalogue.feed(feed.name).only(*feed.metrics): fit_limits(
            read_stored_hours(spark, data_dir, feed), DEVICE_KEYS, feed.metrics
        )
        for feed in HISTORY_TABLES
    }
    alerts = ThresholdAlerts(f"{folder.path}/alerts", limits)
    _run_stream(folder, data_dir, landing_dir, ["device_messages"], alerts.writer)
    return alerts.read()


def stream_sequence_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """Score each incoming hourly row once with the saved next-value models.

    Models are fitted first only if none exist in ``out_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = _folder(spark, out_dir, "sequence_scores")
    model_store = next_value_models(spark, out_dir, window)
    if not (models := model_store.load()):
        sequence_model_fit(spark, data_dir, out_dir, window)
        models = model_store.load()

    def unpivot_complete_rows(df: DataFrame, measures: list[str]) -> DataFrame:
        return unpivot_measures(
            drop_incomplete_rows(df, measures), ["device_id", "ts"], measures
        )

    def build_writer(*streams: DataFrame) -> DataStreamWriter:
        long_df = map_histories(
            dict(zip(HISTORY_TABLES, streams, strict=True)), unpivot_complete_rows
        )
        scores = score_stream(long_df, models, model_store.detector)
        return scores.writeStream.format("parquet").option(
            "path", f"{folder.path}/scores"
        )

    _run_stream(
        folder, data_dir, landing_dir, list(HISTORY_TABLES.values()), build_writer
    )
    return spark.read.schema(
        "device_id bigint, metric string, ts timestamp, value double, prediction double, "
        "loss double, threshold double, anomaly boolean"
    ).parquet(f"{folder.path}/scores")


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> Folder:
    return Folder(spark, f"{resolve_output_dir(spark, out_dir)}/streams/{name}")


def _load_devices_and_decoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeedDecoder]:
    decoder = FeedDecoder(read_catalogue(spark, data_dir).device_feeds)
    return read_table(spark, data_dir, "devices"), decoder


def _run_stream(
    folder: Folder,
    data_dir: str,
    landing_dir: str | None,
    tables: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
) -> None:
    """Run the streaming query from ``build_writer`` on the tables' landing files or a replay."""
    spark = folder.spark
    replay_folder = folder / "replay"

    @cache
    def get_writer() -> DataStreamWriter:
        return build_writer(
            *(
                read_landing_stream(spark, landing_dir or replay_folder.path, name)
                for name in tables
            )
        )

    def run_query() -> None:
        run_available_now(spark, get_writer(), f"{folder.path}/checkpoint")

    if landing_dir:
        run_query()
    else:
        source_tables = {name: read_table(spark, data_dir, name) for name in tables}
        replay_tables(
            source_tables,
            ARRIVAL_ORDER[tables[0]],
            replay_folder,
            run_query,
            REPLAY_INCREMENTS,
        )
