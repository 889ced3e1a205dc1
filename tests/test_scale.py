"""Tests for query plan properties that only matter at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sensorframe import workspace
from sensorframe.feeds import SOIL_PROBE
from sensorframe.functions.times import DAY, HOUR
from sensorframe.operators import membership
from sensorframe.operators.clean import filter_lookback
from sensorframe.operators.dedup import drop_duplicate_rows
from sensorframe.operators.order import validate
from sensorframe.operators.resample import resample
from sensorframe.operators.series import Series
from sensorframe.plans import forecasts, messages, profiles, readings
from sensorframe.plans.inputs import read_raw_messages
from sensorframe.session import setting
from sensorframe.sources import device_feeds
from sensorframe.sources.device_feeds import decode_valid_readings
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    timestamp_at,
    make_catalogue_rows,
    make_message,
    write_tables,
)

HOURLY = Series(["key"], step=HOUR)
RAW = Series(["key"], ties=["id"])


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def one_series(spark) -> DataFrame:
    df = spark.range(100_000).selectExpr(
        "1 AS key", "timestamp_seconds(id * 3600) AS ts", "id", "sin(id) AS observed"
    )
    return workspace.materialize(df)


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_CELLS", 10)
    for size, join_strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        joined_df = spark.range(5).join(workspace.as_lookup(spark.range(size)), "id")
        assert join_strategy in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "job", [readings.device_readings, forecasts.nested_forecast_entries]
)
def test_decoder_codegen_stays_below_jit_method_size_limit(
    spark, data_dir, capsys, job
):
    df = job(spark, data_dir)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.fixture
def many_splits(spark):
    """Simulate large tables by reading them in many small input splits."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        yield


def get_shuffled_columns(plan: str) -> list[set[str]]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_payload_flattening_shuffles_only_duplicate_messages(
    spark, data_dir, many_splits, capsys, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_CELLS", 0)
    plan = get_query_plan(messages.payload_fields(spark, data_dir), capsys)
    assert len(get_shuffled_columns(plan)) == 1 and "Join" not in plan
    plan_tree, _, _ = plan.partition("\n\n")
    assert re.search(r"(?s)- Exchange .*Filter [^\n]*\n[^\n]*Scan parquet", plan_tree)


@pytest.mark.parametrize("max_cells, most_others", [(1 << 20, 0.01), (500, 0.4)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_cells, most_others
):
    monkeypatch.setattr(membership, "MAX_CELLS", max_cells)
    df = spark.range(-50_000, 50_000).selectExpr(
        "nullif(id * 4294967296, 0) AS key", "id"
    )
    duplicates_df = df.where("id % 10 = 0")
    candidates_df = df.where(membership.bloom_might_contain(duplicates_df, "key"))
    assert candidates_df.where("id % 10 = 0").count() == 10_000
    assert candidates_df.count() - 10_000 < most_others * 90_000
    assert_same_rows(drop_duplicate_rows(df.union(duplicates_df), "key"), df)
    assert drop_duplicate_rows(df, "key").count() == 100_000


def test_lookback_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    messages_df, devices_df = read_raw_messages(spark, data_dir)
    recent_df = decode_valid_readings(
        filter_lookback(messages_df, timestamp_at(), DAY, "arrived_at"),
        devices_df,
        SOIL_PROBE,
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(arrived_at", get_query_plan(recent_df, capsys)
    )


def test_gap_detection_prunes_measure_columns(spark, data_dir, capsys):
    plan = get_query_plan(profiles.missing_hours(spark, data_dir), capsys)
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert set(schemas) == {"struct<device_id:bigint,ts:timestamp>"}


@pytest.fixture
def busy_probe(tmp_path, monkeypatch) -> str:
    """Write skewed input for ten tasks: one probe with 2000 messages, each revised once."""
    monkeypatch.setattr(device_feeds, "MESSAGES_PER_TASK", 400)
    message_rows = [
        make_message(
            seq,
            1,
            timestamp_at(seq % 2000),
            f'{{"soil-moisture0-%": {10 + seq // 2000}}}',
        )
        for seq in range(4000)
    ]
    tables = {
        "feed_measures": make_catalogue_rows(SOIL_PROBE),
        "devices": [(1, SOIL_PROBE.name)],
    }
    return write_tables(tmp_path / "in", device_messages=message_rows, **tables)


def test_raw_series_sketches_reuse_decoder_range_partitioning(
    spark, busy_probe, capsys
):
    summary_df = readings.raw_describe_approx(spark, busy_probe)
    plan = get_query_plan(summary_df, capsys)
    assert re.search(r"rangepartitioning\(device_id.*arrived_at.*, 10\)", plan)
    assert not any("ts" in columns for columns in get_shuffled_columns(plan))
    assert collect_sorted_rows(summary_df, "n", "min_value", "median", "max_value") == [
        (2000, 11, 11, 11)
    ]


def test_skewed_device_readings_have_bounded_partition_size(spark, busy_probe):
    readings_df = readings.device_readings(spark, busy_probe)
    assert get_max_partition_fraction(readings_df) < 0.2
    assert (
        collect_sorted_rows(readings_df.where("metric = 'soil_moisture'"), "value")
        == [(11,)] * 2000
    )


def test_large_message_table_is_read_in_small_splits(
    spark, busy_probe, monkeypatch, capsys
):
    path = f"{busy_probe}/device_messages.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    split_bytes = workspace.Folder(spark, path).size() // 20
    monkeypatch.setattr(
        "sensorframe.sources.tables.SMALL_SPLIT_BYTES", split_bytes, raising=False
    )
    with setting(spark, "spark.sql.files.openCostInBytes", 1):
        original_conf = spark.conf.getAll
        messages_df, _ = read_raw_messages(spark, busy_probe)
        assert get_max_partition_fraction(messages_df) < 0.1
        assert messages_df.sparkSession is spark and spark.conf.getAll == original_conf
        recent_df = filter_lookback(messages_df, timestamp_at(), DAY, "arrived_at")
        assert re.search(
            r"PushedFilters: .*GreaterThan\(arrived_at",
            get_query_plan(recent_df, capsys),
        )
        readings_df = readings.device_readings(spark, busy_probe)
        assert (
            collect_sorted_rows(readings_df.where("metric = 'soil_moisture'"), "value")
            == [(11,)] * 2000
        )


def test_device_feed_lookup_uses_broadcast_join(spark, busy_probe, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        plan = get_query_plan(readings.device_readings(spark, busy_probe), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
