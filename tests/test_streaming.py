"""Tests that streaming matches batch despite micro-batching, duplicates, late data and failures."""

import json
import os
import re
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorframe.feeds import (
    SOIL_PROBE,
    STANDARD_FEEDS,
    STATION,
    WATER_CHANNELS,
    WEATHER_MAST,
)
from sensorframe.plans import streams
from sensorframe.plans.inputs import read_raw_messages
from sensorframe.session import setting
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.device_feeds import FeedDecoder
from sensorframe.streaming.hourly import HourlyTotals
from sensorframe.streaming.landing import replay_tables
from sensorframe.workspace import Folder
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    create_arrow_table,
    timestamp_at,
    make_catalogue_rows,
    create_df,
    make_message,
    write_tables,
)


class StreamingTestEnv:
    """Input tables, landing directory and output directory for a single streaming test."""

    def __init__(self, spark, base_dir, **tables):
        self.spark = spark
        self.folder = base_dir
        self.files = count()
        self.data_dir = write_tables(
            base_dir / "in",
            feed_measures=make_catalogue_rows(SOIL_PROBE, WATER_CHANNELS, WEATHER_MAST),
            devices=[(1, SOIL_PROBE.name), (2, WATER_CHANNELS.name)],
            **tables,
        )

    def land(self, table_name: str, *rows: tuple) -> None:
        landing_dir = self.folder / "landing" / table_name
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(list(rows), table_name),
            landing_dir / f"{next(self.files)}.parquet",
        )

    def run(self, job, **options):
        directories = (f"{self.folder}/out", f"{self.folder}/landing")
        return job(self.spark, self.data_dir, *directories, **options)


def make_moisture_message(seq: int, hour: float, value: float) -> tuple:
    return make_message(
        seq, 1, timestamp_at(hour), json.dumps({"soil-moisture0-%": value})
    )


def make_ph_message(seq: int, hour: float, value: object) -> tuple:
    return make_message(
        seq,
        2,
        timestamp_at(hour),
        json.dumps({"channel": "01", "sign": "+", "value": value}),
    )


def test_totals_count_messages_exactly_once_despite_duplicates_and_failure(
    spark, tmp_path, monkeypatch
):
    env = StreamingTestEnv(spark, tmp_path)
    env.land(
        "device_messages",
        make_moisture_message(1, 0, 10),
        make_moisture_message(2, 5000, 1),
    )
    env.run(streams.stream_hourly)

    def fail_upsert(*_):
        raise InterruptedError

    env.land(
        "device_messages",
        make_moisture_message(1, 0, 10),
        make_moisture_message(3, 0, 20),
        make_moisture_message(4, 0.5, 999),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", fail_upsert)
        env.run(streams.stream_hourly)
    totals_df = env.run(streams.stream_hourly)
    assert collect_sorted_rows(totals_df, "ts", "readings", "value") == [
        (timestamp_at(0), 2, 15),
        (timestamp_at(5000), 1, 1),
    ]


def test_very_late_message_is_counted_and_rewrites_only_affected_bucket(
    spark, tmp_path
):
    env = StreamingTestEnv(spark, tmp_path)
    table_dir = tmp_path / "out" / "streams" / "hourly_totals" / "hours"
    far_future_message = make_moisture_message(3, 500_000, 1)
    env.land(
        "device_messages",
        make_moisture_message(1, 0, 10),
        make_ph_message(2, 0, 7),
        far_future_message,
    )
    env.run(streams.stream_hourly, buckets=64)
    files_before = set(table_dir.rglob("part-*"))

    env.land("device_messages", make_moisture_message(4, 0.5, 20))
    totals_df = env.run(streams.stream_hourly, buckets=64)
    assert collect_sorted_rows(totals_df, "ts", "value") == [
        (timestamp_at(0), 7),
        (timestamp_at(0), 15),
        (timestamp_at(500_000), 1),
    ]
    assert (
        len(files_before) == 3
        and len(files_before - set(table_dir.rglob("part-*"))) == 1
    )
    assert "payload" not in spark.read.parquet(str(table_dir.parent / "log")).columns


class HourlyTotalsHarness:
    """Test harness that sends messages from 50 probes directly to HourlyTotals."""

    def __init__(self, spark, output_dir):
        self.spark, self.numbers = spark, count()
        devices_df = create_df(
            spark, [(device_id, SOIL_PROBE.name) for device_id in range(50)], "devices"
        )
        self.totals = HourlyTotals(
            str(output_dir), devices_df, FeedDecoder([SOIL_PROBE]), buckets=2
        )

    def report(self, hour: float) -> None:
        payload = json.dumps({"soil-moisture0-%": 10})
        message_rows = [
            make_message(next(self.numbers), device_id, timestamp_at(hour), payload)
            for device_id in range(50)
        ]
        self.totals.absorb(create_df(self.spark, message_rows, "device_messages"))


def test_each_micro_batch_reads_and_writes_only_its_hour_partition(
    spark, tmp_path, monkeypatch
):
    def read_and_count_bytes(self, *args):
        df = original_read(self, *args)
        paths = [uri.removeprefix("file:") for uri in df.inputFiles()]
        bytes_read[-1] += sum(map(os.path.getsize, paths))
        return df

    def ingest_and_get_changed_partitions(hour: float) -> set[str]:
        files_before = set(tmp_path.rglob("part-*"))
        bytes_read.append(0)
        harness.report(hour)
        return {path.parts[-3] for path in files_before ^ set(tmp_path.rglob("part-*"))}

    harness = HourlyTotalsHarness(spark, tmp_path)
    bytes_read = []
    original_read = StoredTable._read_published
    monkeypatch.setattr(StoredTable, "_read_published", read_and_count_bytes)
    for hour in range(24):
        assert ingest_and_get_changed_partitions(hour) == {f"hour={hour}"}
    assert 0 < max(bytes_read) < 1.05 * min(bytes_read)
    assert ingest_and_get_changed_partitions(3.5) == {"hour=3"}
    assert collect_sorted_rows(harness.totals.read().groupBy("readings").count()) == [
        (1, 23 * 50),
        (2, 50),
    ]


def test_hot_log_partition_is_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sensorframe.sinks.table.SPARE_FILES", 2)
    harness = HourlyTotalsHarness(spark, tmp_path)
    file_counts = []
    for minute in range(5):
        harness.report(minute / 60)
        file_counts.append(len(list(tmp_path.glob("log/*/*/bucket_of_2=0/part-*"))))
    assert file_counts == [1, 2, 1, 2, 1]
    assert collect_sorted_rows(harness.totals.read(), "readings") == [(5,)] * 50


def test_late_and_revised_messages_update_gap_filled_hours(spark, tmp_path):
    env = StreamingTestEnv(spark, tmp_path)

    def ingest_and_collect(*rows: tuple) -> list[tuple]:
        env.land("device_messages", *rows)
        return collect_sorted_rows(
            env.run(streams.stream_hourly_upsert).where("metric = 'ph'"), "ts", "value"
        )

    assert ingest_and_collect(make_ph_message(5, 0, 1), make_ph_message(6, 2, 3)) == [
        (timestamp_at(0), 1),
        (timestamp_at(1), 3),
        (timestamp_at(2), 3),
    ]
    # A stale revision is ignored, and a newer revision with no value removes the first hour.
    assert ingest_and_collect(
        make_ph_message(4, 2, 9),
        make_ph_message(7, 0, "--------"),
        make_ph_message(6, 2, 3),
    ) == [(timestamp_at(2), 3)]


def test_late_arriving_forecast_does_not_overwrite_newer_forecast(spark, tmp_path):
    def make_response(
        response_id: int, fetched_hour: float, *forecast_hours: int
    ) -> tuple:
        entry = {"UVIndex": response_id, "RelativeHumidity": None, "CloudCover": None}
        body = [
            entry | {"EpochDateTime": int(timestamp_at(hour).timestamp())}
            for hour in forecast_hours
        ]
        return response_id, 1, "nested", timestamp_at(fetched_hour), json.dumps(body)

    env = StreamingTestEnv(spark, tmp_path)
    for rows in (
        [make_response(1, 5, 6)],
        [make_response(2, 4, 5, 6), (3, 1, "flat", timestamp_at(), None)],
    ):
        env.land("forecast_responses", *rows)
        latest_df = env.run(streams.stream_forecast_refresh)
    assert collect_sorted_rows(latest_df.where("metric = 'uvi'"), "ts", "value") == [
        (timestamp_at(5), 2),
        (timestamp_at(6), 1),
    ]
    rejected_df = spark.read.parquet(
        f"{tmp_path}/out/streams/forecasts/rejected_responses"
    )
    assert collect_sorted_rows(rejected_df, "response_id", "reason") == [
        (3, "unreadable")
    ]


def test_threshold_alerts_are_deduplicated(spark, tmp_path):
    history = [(1, timestamp_at(0), None, 10.0), (1, timestamp_at(1), None, 50.0)]
    env = StreamingTestEnv(spark, tmp_path, soil_hours=history, mast_hours=[])
    first_batch = [
        make_moisture_message(1, 2, 60),
        make_moisture_message(1, 2, 60),
        make_moisture_message(2, 2, 30),
        make_moisture_message(3, 2, 101),
    ]
    for rows in (
        first_batch,
        [make_moisture_message(1, 2, 60), make_moisture_message(4, 2, 5)],
    ):
        env.land("device_messages", *rows)
        alerts_df = env.run(streams.stream_threshold_alerts)
    assert collect_sorted_rows(alerts_df, "seq", "value") == [(1, 60), (4, 5)]


def test_replay_is_idempotent(spark, tmp_path):
    env = StreamingTestEnv(
        spark,
        tmp_path,
        device_messages=[
            make_moisture_message(1, 0, 10),
            make_moisture_message(9, 0.5, 20),
        ],
    )
    for _ in range(2):
        totals_df = streams.stream_hourly(spark, env.data_dir, f"{tmp_path}/out")
        assert collect_sorted_rows(totals_df, "readings", "value") == [(2, 15)]


def test_replay_writes_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    replay_tables(
        {"texts": df}, "id", Folder(spark, str(tmp_path)), lambda: None, increments=1
    )
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert metadata.num_rows == 60_000 and metadata.num_row_groups >= 4


def test_log_decoder_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    feeds = [feed for feed in STANDARD_FEEDS if feed != STATION]
    env = StreamingTestEnv(
        spark, tmp_path, device_messages=[make_moisture_message(1, 0, 10)]
    )
    messages_df, devices_df = read_raw_messages(spark, env.data_dir)
    log_df = HourlyTotals(
        f"{tmp_path}/out", devices_df, FeedDecoder(feeds), buckets=1
    )._to_log(messages_df)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        log_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_log_lookup_is_limited_to_devices_in_reopened_hours(
    spark, tmp_path, monkeypatch
):
    def record_lookup(keys_df):
        lookup_keys.extend(collect_sorted_rows(keys_df))
        return keys_df

    env = StreamingTestEnv(spark, tmp_path)
    lookup_keys = []
    monkeypatch.setattr("sensorframe.streaming.hourly.as_lookup", record_lookup)
    for rows in (
        [make_ph_message(1, 0, 2), make_moisture_message(2, 0, 10)],
        [make_ph_message(3, 0.5, 4), make_ph_message(4, 1, 7)],
    ):
        env.land("device_messages", *rows)
        hourly_df = env.run(streams.stream_hourly_upsert).where("value IS NOT NULL")
    assert lookup_keys == [(2, timestamp_at(0))]
    assert collect_sorted_rows(hourly_df, "ts", "value") == [
        (timestamp_at(0), 3),
        (timestamp_at(0), 10),
        (timestamp_at(1), 7),
    ]
