"""Incremental detection of new device messages without reading their payloads.

Messages are assigned sequence numbers in read order, regardless of arrival time. A single
high-water mark on the sequence number therefore identifies new messages, even those with late or
early timestamps, and lets the scan skip all older files.

However, files from concurrent writers can land out of order. A late message below the high-water
mark is detected through the table's row count, which Parquet stores in its footers. Only a count
mismatch triggers an automatic recount of all days to find those with new rows.
"""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.times import utc_date


@dataclass(frozen=True)
class Intake:
    """Ingestion state: ``n_rows`` messages seen, with ``mark`` as the high-water mark on ``seq``.

    ``per_day`` holds message counts for monitored devices by UTC date, so its size is bounded by
    the number of days.
    """

    mark: int | None = None
    n_rows: int = 0
    per_day: Mapping[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Intake":
        return cls(**json.loads(text))

    def updated(
        self, messages: DataFrame, devices: DataFrame, recount: bool = False
    ) -> tuple["Intake", list[datetime]]:
        """Return the ingestion state for all ``messages`` and the arrival time bounds of new ones.

        Each day with new messages from ``devices`` contributes two arrival timestamps that bound
        all of those messages. ``recount`` also detects historical messages from devices added
        since the last update. Messages deleted from the table are dropped from the counts and are
        not reported as new data.
        """
        if self.mark is not None and not recount:
            days = _count_days(messages.where(F.col("seq") > self.mark), devices)
            if (new_state := self._plus(days)).n_rows == messages.count():
                return new_state, [
                    ts for day in days if day["date"] for ts in day["ends"]
                ]
        days = _count_days(messages, devices)
        bounds = [
            ts for day in days if day["date"] and self._lacks(day) for ts in day["ends"]
        ]
        return Intake(self.mark)._plus(days), bounds

    def _plus(self, days: list[dict]) -> "Intake":
        marks = [self.mark, *(day["seq"] for day in days)]
        daily_counts = Counter(
            {day["date"]: day["n_rows"] for day in days if day["date"]}
        )
        return Intake(
            max((mark for mark in marks if mark is not None), default=None),
            self.n_rows + sum(day["n_rows"] for day in days),
            dict(daily_counts + Counter(self.per_day)),
        )

    def _lacks(self, day: dict) -> bool:
        return (
            day["n_rows"] > self.per_day.get(day["date"], 0) or day["seq"] > self.mark
        )


def _count_days(messages: DataFrame, devices: DataFrame) -> list[dict]:
    """Aggregate messages from ``devices`` by UTC ``date``, grouping the rest under a null date."""
    monitored_df = (
        devices.select("device_id").distinct().withColumn("is_watched", F.lit(True))
    )
    date = F.when(F.col("is_watched"), utc_date("arrived_at").cast("string")).alias(
        "date"
    )
    daily_stats_df = (
        messages.join(monitored_df, "device_id", "left")
        .groupBy(date)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("seq").alias("seq"),
            F.array(F.min("arrived_at"), F.max("arrived_at")).alias("ends"),
        )
    )
    return daily_stats_df.toArrow().to_pylist()
