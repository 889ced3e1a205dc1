"""Index station readings by day so that time range queries scan only the relevant partitions.

A response may be fetched at any time after its readings, so its time range is only known once it is
parsed. Each response is parsed once, when its file arrives, and stored by the date of its readings.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorframe.feeds import STATION
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.station_xml import reported_rows
from sensorframe.sources.tables import (
    repartition_if_needed,
    stream_table,
    get_table_version,
)
from sensorframe.streaming.landing import run_available_now
from sensorframe.workspace import broadcast_if_small

RESPONSES_TABLE = "station_responses"
KEY = ["response_id", "fetched_at"]
KEY_SCHEMA = "response_id bigint, fetched_at timestamp"


class ResponseIndex:
    """An index of the ``reported_rows`` of all responses, partitioned by UTC reading date.

    A checkpointed file source reads each input file once. If files are rewritten, an anti-join on
    the IDs already seen for those fetch dates avoids reparsing old responses. Responses are
    immutable, so both tables are append-only and duplicates from an interrupted run are harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._reported = StoredTable(spark, f"{path}/reported", ["device_id", "ts"])
        self._seen = StoredTable(spark, f"{path}/seen", KEY, time="fetched_at")

    def update(self, data_dir: str) -> None:
        """Index the responses added to the input table since the last update."""
        stream = stream_table(self._spark, data_dir, RESPONSES_TABLE)
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: self._file(batch_df)
        )
        version = get_table_version(self._spark, data_dir, RESPONSES_TABLE)
        run_available_now(self._spark, writer, f"{self._path}/checkpoints/{version}")

    def reported_around(self, start: datetime, end: datetime) -> DataFrame:
        """Read all daily partitions that overlap the range from ``start`` to ``end``."""
        partitions = self._reported.partitions_between(start, end)
        return self._reported.read(f"{KEY_SCHEMA}, {STATION.hours_schema}", partitions)

    def _file(self, responses: DataFrame) -> None:
        if self._seen.exists():
            seen_keys = self._seen.read(KEY_SCHEMA, self._seen.partitions_of(responses))
            responses = responses.join(broadcast_if_small(seen_keys), KEY, "left_anti")
        self._reported.append(
            reported_rows(repartition_if_needed(responses, "response_id"))
        )
        self._seen.append(responses.select(*KEY))
