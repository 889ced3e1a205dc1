"""Streaming alerts for readings outside the thresholds fitted on their series' history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorframe.feeds import Feed
from sensorframe.operators.columns import union_all
from sensorframe.operators.thresholds import beyond_limits
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.device_feeds import DEVICE_FEED_KEYS, FeedDecoder
from sensorframe.workspace import as_lookup

SCHEMA = (
    "seq bigint, device_id bigint, metric string, ts timestamp, value double, low double, "
    "high double"
)


class ThresholdAlerts:
    """An append-only table of alerts. ``limits`` maps each feed to its ``fit_limits`` output.

    Alerts are deduplicated against the table itself, so the stream is stateless and a duplicate
    message never raises a second alert, however late it arrives.
    """

    def __init__(self, path: str, limits: Mapping[Feed, DataFrame]):
        spark = next(iter(limits.values())).sparkSession
        self.table = StoredTable(spark, path, ["ts", "seq", "metric"])
        self.decoder = FeedDecoder(list(limits))
        self.limits = as_lookup(
            union_all(self._by_slot(feed, limits[feed]) for feed in limits)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build a writer that appends each micro-batch's alerts, skipping those already stored."""
        validated = self.decoder.validate(
            self.decoder.decode(messages, self.limits.select(*DEVICE_FEED_KEYS))
        )
        readings = validated.select("seq", *DEVICE_FEED_KEYS, "ts", *self.decoder.slots)
        violations = beyond_limits(
            readings, self.limits, DEVICE_FEED_KEYS, self.decoder.slots
        )
        alerts = self.decoder.name_metrics(violations).drop("feed")
        return alerts.writeStream.foreachBatch(
            lambda batch_df, _: self.table.insert_new(batch_df.distinct())
        )

    def read(self) -> DataFrame:
        return self.table.read(SCHEMA)

    def _by_slot(self, feed: Feed, limits: DataFrame) -> DataFrame:
        """Rename a feed's limit columns to the decoder's slots so that one scan covers all feeds."""
        metrics = self.decoder.metrics_by_slot(feed)

        def build_limit_column(slot: str, bound: str) -> Column:
            value = (
                F.col(f"{metrics[slot]}_{bound}") if slot in metrics else F.lit(None)
            )
            return value.cast("double").alias(f"{slot}_{bound}")

        limit_columns = (
            build_limit_column(slot, bound)
            for slot in self.decoder.slots
            for bound in ("low", "high")
        )
        return limits.select(
            "device_id", F.lit(feed.name).alias("feed"), *limit_columns
        )
