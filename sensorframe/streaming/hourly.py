"""Hourly aggregate tables maintained incrementally from a stream.

A late or revised reading can affect any past hour, which would require a state store to retain
every reading. Instead, each message is decoded once and its values are appended to a log, from which
each micro-batch recomputes the affected hours. The log and the table are partitioned by hour and
device bucket, so a micro-batch reads and writes only the hours it contains, and a late message
rewrites only one bucket of its hour. Each micro-batch adds a file to the affected log partitions,
which are compacted once they have too many files.

The aggregations ignore duplicates, so reprocessing a micro-batch is idempotent. Gap filling depends
on later hours, so aggregates are stored unfilled and gaps are filled on read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorframe.feeds import STATION, Feed
from sensorframe.functions.times import HOUR, floor_time
from sensorframe.operators.columns import add_codegen_barrier, make_struct
from sensorframe.operators.resample import fill_buckets, roll_up
from sensorframe.operators.series import Series
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.device_feeds import (
    DEVICE_FEED_KEYS,
    FeedDecoder,
    deduplicate_messages,
)
from sensorframe.sources.station_xml import latest_readings, reported_rows
from sensorframe.sources.tables import repartition_if_needed
from sensorframe.workspace import as_lookup, materialize

_DEVICE_HOUR_SCHEMA = "device_id bigint, feed string, ts timestamp"


class _LogBackedHourlyTable(ABC):
    """Base class for hourly aggregate tables that are recomputed from a log of readings."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], buckets: int):
        self.log = StoredTable(
            spark, f"{folder}/log", keys, buckets=buckets, by_hour=True
        )
        self.hours = StoredTable(
            spark, f"{folder}/hours", keys, buckets=buckets, by_hour=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.absorb(batch_df)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        """Append one micro-batch to the log and upsert the affected hourly aggregates."""
        new_df = materialize(self._to_log(batch_df))
        partitions = self.log.partitions_of(new_df)
        existing_partitions = list(filter(self.log.folder.has, partitions))
        self.log.append(new_df)
        # Newly created partitions contain only this micro-batch's rows, so they need no join.
        affected_df = self.log.read(
            new_df.schema, sorted({*partitions} - {*existing_partitions})
        )
        if existing_partitions:
            affected_df = affected_df.unionByName(
                self._touched_by(new_df, existing_partitions)
            )
        self.hours.upsert(self._to_hours(affected_df))
        self.log.compact(partitions)

    def _touched_by(self, new_df: DataFrame, partitions: list[str]) -> DataFrame:
        """Return the log rows in ``partitions`` that match a new row on device and hour."""
        hour = floor_time("ts", HOUR).alias("hour")
        affected_keys = as_lookup(
            self.log.rows_in(new_df, partitions).select("device_id", hour).distinct()
        )
        log_df = self.log.read(new_df.schema, partitions).select("*", hour)
        return log_df.join(affected_keys, ["device_id", "hour"], "left_semi").drop(
            "hour"
        )

    @abstractmethod
    def _to_log(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch to the rows to append to the log."""

    @abstractmethod
    def _to_hours(self, log_df: DataFrame) -> DataFrame:
        """Compute the hourly rows to store, given all log rows for those hours."""


class _MessageHourlyTable(_LogBackedHourlyTable):
    def __init__(
        self, folder: str, devices: DataFrame, decoder: FeedDecoder, buckets: int
    ):
        super().__init__(
            devices.sparkSession, folder, [*DEVICE_FEED_KEYS, "ts"], buckets
        )
        self.devices = devices
        self.decoder = decoder

    def _to_log(self, batch_df: DataFrame) -> DataFrame:
        decoded = self.decoder.decode(
            repartition_if_needed(batch_df, "seq"), self.devices
        )
        return self.decoder.to_map(add_codegen_barrier(decoded))


class HourlyTotals(_MessageHourlyTable):
    """Hourly means, sums and counts per measure over all distinct messages, without gap filling."""

    def read(self) -> DataFrame:
        totals_type = "map<string, struct<readings: bigint, value: double>>"
        return (
            self.hours.read(f"{_DEVICE_HOUR_SCHEMA}, by_metric {totals_type}")
            .select("*", F.explode("by_metric").alias("metric", "total"))
            .select("feed", "device_id", "ts", "metric", "total.*")
            .where("readings > 0")
        )

    def _to_hours(self, log_df: DataFrame) -> DataFrame:
        validated = self.decoder.validate(self.decoder.from_map(log_df).distinct())
        return self.decoder.to_map(
            roll_up(validated, DEVICE_FEED_KEYS, _build_slot_transforms(self.decoder))
        )


class DeviceHourlyTable(_MessageHourlyTable):
    """Gap-filled hourly aggregates of the device feeds, always identical to a full rebuild."""

    def read(self) -> DataFrame:
        schema = (
            f"{_DEVICE_HOUR_SCHEMA}, has_value boolean, by_metric map<string, double>"
        )
        non_empty_hours = self.decoder.from_map(
            self.hours.read(schema).where("has_value")
        )
        return self.decoder.long(self.decoder.fill(non_empty_hours))

    def _to_hours(self, log_df: DataFrame) -> DataFrame:
        # If all of an hour's messages were superseded by ones without values, the hour is stored
        # as a tombstone (``has_value`` is false).
        validated = self.decoder.validate(
            deduplicate_messages(self.decoder.from_map(log_df))
        )
        aggregations = self.decoder.rules | {"has_value": "bool_or"}
        return self.decoder.to_map(roll_up(validated, DEVICE_FEED_KEYS, aggregations))


class StationHourlyTable(_LogBackedHourlyTable):
    """Gap-filled hourly station aggregates, where refetched readings supersede earlier ones."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int, feed: Feed = STATION
    ):
        super().__init__(spark, folder, ["device_id", "ts"], buckets)
        self.feed = feed

    def read(self) -> DataFrame:
        hourly_df = self.hours.read(self.feed.hours_schema)
        return fill_buckets(
            hourly_df, Series(["device_id"], step=HOUR), self.feed.rules
        )

    def _to_log(self, batch_df: DataFrame) -> DataFrame:
        return reported_rows(repartition_if_needed(batch_df, "response_id"), self.feed)

    def _to_hours(self, log_df: DataFrame) -> DataFrame:
        return roll_up(
            latest_readings(log_df, self.feed), ["device_id"], self.feed.rules
        )


def _build_slot_transforms(
    decoder: FeedDecoder,
) -> dict[str, Callable[[Column], Column]]:
    def aggregate_with_count(agg_name: str, value: Column) -> Column:
        return make_struct(
            readings=F.count(value), value=F.call_function(agg_name, value)
        )

    return {
        slot: partial(aggregate_with_count, agg_name)
        for slot, agg_name in decoder.rules.items()
    }
