"""Tests for exports and stored tables: round trips, idempotency and crash recovery."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from sensorframe.plans import devices, forecasts, messages
from sensorframe.sinks.files import write_csv, write_flagged, write_json
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import timestamp_at, create_df, make_message, write_tables

SCHEMA = "id bigint, ts timestamp, a double, b double"
PARTIAL_SCHEMA = "id bigint, ts timestamp, a double"
EXISTING_ROWS = [
    (1, timestamp_at(0), 1.0, 10.0),
    (2, timestamp_at(0), 2.0, 20.0),
    (1, timestamp_at(24), 3.0, 30.0),
]
BATCH_ROWS = [(2, timestamp_at(0), None), (3, timestamp_at(48), 4.0)]
MERGED_ROWS = sorted(
    [
        EXISTING_ROWS[0],
        (2, timestamp_at(0), None, 20.0),
        EXISTING_ROWS[2],
        (3, timestamp_at(48), 4.0, None),
    ]
)


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def read_part_lines(directory: Path) -> list[str]:
    return [
        line
        for path in list_part_files(directory)
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path), ["id", "ts"])
    stored_table.upsert(create_df(spark, EXISTING_ROWS, SCHEMA))
    return stored_table


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    unaffected_files = list_part_files(tmp_path / "day=2023-10-02")
    for _ in range(2):
        table.upsert(create_df(spark, BATCH_ROWS, PARTIAL_SCHEMA))
        assert collect_sorted_rows(table.read(SCHEMA)) == MERGED_ROWS
    assert list_part_files(tmp_path / "day=2023-10-02") == unaffected_files
    assert list_part_files(tmp_path / "_stages") == set()
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("day"))
        == MERGED_ROWS
    )


def test_empty_and_rejected_batches_leave_table_unchanged(spark, table, tmp_path):
    files_before = set(tmp_path.glob("day=*/part-*"))
    table.upsert(create_df(spark, [], PARTIAL_SCHEMA))
    with pytest.raises(ValueError, match=r"table lacks the columns \['c'\]"):
        table.upsert(create_df(spark, BATCH_ROWS, "id bigint, ts timestamp, c double"))
    with pytest.raises(PySparkException, match="key twice"):
        table.upsert(create_df(spark, BATCH_ROWS * 2, PARTIAL_SCHEMA))
    assert set(tmp_path.glob("day=*/part-*")) == files_before
    table.upsert(create_df(spark, BATCH_ROWS, PARTIAL_SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA)) == MERGED_ROWS


def test_interrupted_publish_recovers_without_data_loss(spark, table, monkeypatch):
    original_write = StoredTable._write

    def write_partially_then_fail(self, df, *args):
        original_write(self, df.where("id = 2"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_partially_then_fail)
        table.upsert(create_df(spark, BATCH_ROWS, PARTIAL_SCHEMA))
    assert EXISTING_ROWS[0] not in collect_sorted_rows(
        spark.read.parquet(table.folder.path).drop("day")
    )
    assert collect_sorted_rows(table.read(SCHEMA)) == MERGED_ROWS
    assert collect_sorted_rows(table.read(PARTIAL_SCHEMA, ["day=2023-10-03"])) == [
        BATCH_ROWS[1]
    ]

    table.upsert(create_df(spark, BATCH_ROWS, PARTIAL_SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA)) == MERGED_ROWS

    # Recovered staging data must not be republished and overwrite later changes.
    table.upsert(create_df(spark, [(1, timestamp_at(0), 9.0)], PARTIAL_SCHEMA))
    table.upsert(create_df(spark, [], PARTIAL_SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA))[0] == (1, timestamp_at(0), 9.0, 10.0)


def test_upsert_with_recency_ignores_stale_rows(spark, table):
    table.upsert(
        create_df(
            spark,
            [(1, timestamp_at(0), 0.0, 0.0), (2, timestamp_at(0), 5.0, None)],
            SCHEMA,
        ),
        recency=["a"],
    )
    assert collect_sorted_rows(table.read(SCHEMA, ["day=2023-10-01"])) == [
        EXISTING_ROWS[0],
        (2, timestamp_at(0), 5.0, None),
    ]


def test_seed_completes_partial_load_and_runs_only_once(spark, table):
    table.seed(
        create_df(spark, [*EXISTING_ROWS, (4, timestamp_at(0), 4.0, 40.0)], SCHEMA)
    )
    table.seed(create_df(spark, [(5, timestamp_at(0), 5.0, 50.0)], SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA), "id") == [(1,), (1,), (2,), (4,)]


def test_replace_drops_all_existing_partitions(spark, table):
    table.replace(create_df(spark, [(9, timestamp_at(72), 1.0, 1.0)], SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA), "id") == [(9,)]


def test_table_rejects_bucket_count_change(spark, tmp_path):
    def open_table(num_buckets: int) -> StoredTable:
        return StoredTable(spark, str(tmp_path), ["id", "ts"], buckets=num_buckets)

    open_table(5).upsert(create_df(spark, EXISTING_ROWS, SCHEMA))
    open_table(5).upsert(create_df(spark, BATCH_ROWS, PARTIAL_SCHEMA))
    assert collect_sorted_rows(open_table(5).read(SCHEMA)) == MERGED_ROWS
    for mismatched_count in (1, 6):
        with pytest.raises(ValueError, match="buckets"):
            open_table(mismatched_count)


def test_hourly_table_rewrites_one_partition_and_rejects_partitioning_change(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), ["id", "ts"], by_hour=True)
    table.upsert(
        create_df(
            spark,
            [(1, timestamp_at(hour), 1.0) for hour in (-1, 0, 0.5, 1)],
            PARTIAL_SCHEMA,
        )
    )
    files_before = list_part_files(tmp_path)
    table.upsert(create_df(spark, [(1, timestamp_at(0.5), 2.0)], PARTIAL_SCHEMA))
    assert [path.parts[-3:-1] for path in files_before - list_part_files(tmp_path)] == [
        ("day=2023-10-01", "hour=0")
    ]
    first_day_df = table.read(
        PARTIAL_SCHEMA, table.partitions_between(timestamp_at(5), timestamp_at(6))
    )
    assert collect_sorted_rows(first_day_df, "ts", "a") == [
        (timestamp_at(0), 1),
        (timestamp_at(0.5), 2),
        (timestamp_at(1), 1),
    ]
    with pytest.raises(ValueError, match="hours"):
        StoredTable(spark, str(tmp_path), ["id", "ts"])


def test_interrupted_compaction_preserves_existing_rows_and_later_appends(
    spark, table, monkeypatch
):
    def write_partially_then_fail(self, df, *args):
        original_write(self, df.limit(1), *args)
        raise InterruptedError

    original_write = StoredTable._write
    new_rows = [(8, timestamp_at(0), 8.0, 8.0), (9, timestamp_at(0), 9.0, 9.0)]
    monkeypatch.setattr("sensorframe.sinks.table.SPARE_FILES", 1)
    table.append(create_df(spark, new_rows[:1], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_partially_then_fail)
        table.compact(["day=2023-10-01", "day=2023-10-02"])
    table.append(create_df(spark, new_rows[1:], SCHEMA))
    assert collect_sorted_rows(table.read(SCHEMA)) == sorted(EXISTING_ROWS + new_rows)


def test_missing_table_reads_as_empty(spark, tmp_path):
    assert StoredTable(spark, f"{tmp_path}/absent", ["id", "ts"]).read(SCHEMA).isEmpty()


def test_exports_put_timestamp_first_and_overwrite_existing_output(spark, tmp_path):
    df = create_df(spark, [(1, timestamp_at(7), 0.5, None)], SCHEMA)
    for _ in range(2):
        write_csv(df, f"{tmp_path}/csv")
        write_json(df, f"{tmp_path}/json")
    assert read_part_lines(tmp_path / "csv") == [
        "ts,id,a,b",
        "2023-10-01 07:00:00+00:00,1,0.5,",
    ]
    assert read_part_lines(tmp_path / "json") == [
        '{"timestamp":"2023-10-01 07:00:00+00:00","id":1,"a":0.5,"b":null}'
    ]


def test_flagged_rows_are_partitioned_by_feed_and_metric(spark, tmp_path):
    flagged_df = create_df(
        spark, [("f", "m", timestamp_at())], "feed string, metric string, ts timestamp"
    )
    write_flagged(flagged_df, str(tmp_path))
    assert read_part_lines(tmp_path / "feed=f" / "metric=m") == [
        "ts",
        "2023-10-01 00:00:00+00:00",
    ]


def test_empty_feed_preserves_existing_output(spark, tmp_path):
    device_rows = [(1, "chlorine")]
    output_dir = tmp_path / "out"
    message_rows = [make_message(1, 1, timestamp_at(), '{"analogInput":{"2":1}}')]
    populated_feed_dir = write_tables(
        tmp_path / "busy", devices=device_rows, device_messages=message_rows
    )
    empty_feed_dir = write_tables(
        tmp_path / "quiet", devices=device_rows, device_messages=[]
    )
    devices.chlorine_hourly(spark, populated_feed_dir, str(output_dir))
    written_files = list_part_files(output_dir)
    assert {path.relative_to(output_dir).parts[0] for path in written_files} == {
        "csv",
        "json",
        "tables",
    }
    assert devices.chlorine_hourly(spark, empty_feed_dir, str(output_dir)).isEmpty()
    assert list_part_files(output_dir) == written_files


@pytest.mark.parametrize(
    "name, kind",
    [("climate_log", "csv"), ("effluent_samples", "csv"), ("device_messages", "json")],
)
def test_read_table_supports_csv_and_json(spark, data_dir, tmp_path, name, kind):
    df = read_table(spark, data_dir, name)
    df.write.save(f"{tmp_path}/{name}.{kind}", kind, header=True)
    assert_same_rows(
        read_table(spark, str(tmp_path), name).drop("payload"), df.drop("payload")
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "devices")


def test_quarantine_retains_rejected_payloads(spark, data_dir, tmp_path):
    reasons = collect_sorted_rows(
        messages.message_quarantine(spark, data_dir, str(tmp_path)), "reason"
    )
    partitions = {
        path.name for path in (tmp_path / "quarantine" / "messages").glob("reason=*")
    }
    assert partitions == {f"reason={reason}" for (reason,) in reasons}
    forecasts.forecast_rejects(spark, data_dir, str(tmp_path))
    assert (
        pd.read_parquet(tmp_path / "quarantine" / "forecast_responses")
        .body.notna()
        .any()
    )
