"""Tests for the daily job's input windows, scheduling and incremental runs."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorframe.feeds import CHLORINE, SOIL_PROBE, STATION
from sensorframe.plans import daily, daily_sql
from sensorframe.sinks.run_ledger import RunLedger
from sensorframe.sinks.table import StoredTable
from sensorframe.sources.intake import Intake
from sensorframe.workspace import Folder
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    create_arrow_table,
    timestamp_at,
    make_catalogue_rows,
    make_message,
    read_rows,
    parse_utc,
    write_tables,
)


def test_run_covers_all_seven_feeds_and_is_idempotent(spark, data_dir, sql, tmp_path):
    values_pdf = by_hand.parse_timestamped_values(
        read_rows(data_dir, "station_responses")
    )
    last_day_pdf = values_pdf[
        values_pdf.ts.between(
            parse_utc("2023-10-30 22:00"), parse_utc("2023-10-31 22:00"), "left"
        )
    ]
    station_hourly_pdf = by_hand.compute_station_hours(last_day_pdf)
    station_long_pdf = station_hourly_pdf.assign(feed=STATION.name).melt(
        ["feed", "device_id", "ts"]
    )

    for _ in range(2):
        output_df = daily.daily_sensor_run(spark, data_dir, str(tmp_path))
    assert_same_rows(
        output_df.where("feed <> 'station'"), sql(daily_sql.DAILY_DEVICE_HOURS)
    )
    assert_same_rows(
        output_df.where("feed = 'station'"), by_hand.to_tuples(station_long_pdf)
    )

    feed_counts_df = (
        output_df.select("feed", "device_id", "ts").distinct().groupBy("feed").count()
    )
    assert len(feed_counts_df.collect()) == 7
    for feed, count in feed_counts_df.collect():
        assert spark.read.parquet(f"{tmp_path}/tables/{feed}").count() == count
        assert spark.read.csv(f"{tmp_path}/csv/{feed}", header=True).count() == count
        assert spark.read.text(f"{tmp_path}/json/{feed}").count() == count
    stored_df = spark.read.parquet(f"{tmp_path}/tables/station").drop("day")
    assert_same_rows(stored_df, pa.Table.from_pandas(station_hourly_pdf))


def make_moisture_message(seq: int, arrived_at: str, value: float) -> tuple:
    return make_message(
        seq, 1, parse_utc(arrived_at), json.dumps({"soil-moisture0-%": value})
    )


@pytest.fixture
def soil_tables(tmp_path):
    def write_inputs(*messages: tuple) -> str:
        return write_tables(
            tmp_path / "in",
            feed_measures=make_catalogue_rows(SOIL_PROBE, CHLORINE),
            devices=[(1, SOIL_PROBE.name)],
            device_messages=list(messages),
            station_responses=[],
            soil_hours=[(1, parse_utc("2023-10-28 21:00"), 5.0, 5.0, 5.0)],
        )

    return write_inputs


def test_run_without_input_preserves_existing_output(spark, soil_tables, tmp_path):
    data_dir = soil_tables(make_moisture_message(1, "2023-10-20 12:00", 1))
    out_dir = tmp_path / "out"
    assert (
        daily.daily_sensor_run(
            spark, data_dir, str(out_dir), parse_utc("2023-10-20 21:05")
        ).count()
        == 3
    )
    existing_paths = set(out_dir.rglob("*"))
    assert [path.name for path in out_dir.glob("csv/*")] == [SOIL_PROBE.name]
    assert daily.daily_sensor_run(
        spark, data_dir, str(out_dir), parse_utc("2023-10-21 21:05")
    ).isEmpty()
    assert set(out_dir.rglob("*")) == existing_paths


def make_response_row(
    response_id: int, fetch_day: int, reading_day: int, value: int
) -> tuple:
    body = f'<response><node><v t="202310{reading_day}T12:00:00">{value}</v></node></response>'
    return response_id, response_id % 10, parse_utc(f"2023-10-{fetch_day} 20:00"), body


def test_run_skips_files_from_unrelated_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", feed_measures=[], devices=[], device_messages=[]
    )
    landing_dir = tmp_path / "in/station_responses.parquet"
    index_dir = tmp_path / "out/indexes/responses"
    landing_dir.mkdir()

    def run_and_collect_wind_speeds(day: int, *responses: tuple) -> list[tuple]:
        pq.write_table(
            create_arrow_table(list(responses), "station_responses"),
            landing_dir / f"{day}.parquet",
        )
        as_of = parse_utc(f"2023-10-{day} 21:05")
        hourly_df = daily.daily_sensor_run(spark, data_dir, f"{tmp_path}/out", as_of)
        return collect_sorted_rows(
            hourly_df.where("metric = 'wind_speed_100_hz'"), "device_id", "value"
        )

    assert run_and_collect_wind_speeds(
        10, make_response_row(1, 11, 10, 1), make_response_row(2, 11, 20, 2)
    ) == [(1, 1)]
    # Deliberately corrupt these files so that the run fails if it reads any of them.
    unrelated_paths = [
        landing_dir / "10.parquet",
        *index_dir.glob("*/day=2023-10-1[01]/part-*"),
    ]
    for path in unrelated_paths:
        path.write_bytes(b"no Parquet")
    assert len(unrelated_paths) == 3
    assert run_and_collect_wind_speeds(20, make_response_row(3, 21, 20, 3)) == [
        (2, 2),
        (3, 3),
    ]


def test_later_run_parses_only_new_responses_in_overwritten_file(
    spark, soil_tables, tmp_path
):
    def run_and_collect_wind_speeds(day: int, *responses: tuple) -> list[tuple]:
        write_tables(tmp_path / "in", station_responses=list(responses))
        hourly_df = daily.daily_sensor_run(
            spark, data_dir, out_dir, parse_utc(f"2023-10-{day} 21:05")
        )
        return collect_sorted_rows(
            hourly_df.where("metric = 'wind_speed_100_hz'"), "device_id", "value"
        )

    data_dir = soil_tables()
    out_dir = f"{tmp_path}/out"
    next_day_responses = [
        make_response_row(2, 21, 21, 2),
        make_response_row(3, 21, 21, 3),
    ]
    assert run_and_collect_wind_speeds(
        20, make_response_row(1, 25, 20, 1), *next_day_responses
    ) == [(1, 1)]
    # Give the first response a next-day reading, which would appear in the output if reparsed.
    replacement = make_response_row(1, 25, 21, 99)
    refetched = make_response_row(13, 30, 21, 4)
    assert run_and_collect_wind_speeds(
        21, replacement, *next_day_responses, refetched
    ) == [(2, 2), (3, 4)]


def test_resumed_run_includes_late_arriving_messages_in_its_window(
    spark, soil_tables, tmp_path
):
    first_message = make_moisture_message(1, "2023-10-10 01:00", 1)
    out_dir = f"{tmp_path}/out"
    daily.daily_runs_resumed(spark, soil_tables(first_message), out_dir)
    new_messages = make_moisture_message(
        2, "2023-10-10 02:00", 2
    ), make_moisture_message(3, "2023-10-11 01:00", 3)
    resumed_df = daily.daily_runs_resumed(
        spark, soil_tables(first_message, *new_messages), out_dir
    )
    assert collect_sorted_rows(resumed_df, "soil_moisture") == [(1,), (2,), (3,), (5,)]


def test_late_and_future_dated_messages_trigger_only_affected_runs(
    spark, soil_tables, tmp_path
):
    out_dir = f"{tmp_path}/out"
    messages = [
        make_moisture_message(1, "2023-10-10 12:00", 1),
        make_moisture_message(2, "2099-01-01 12:00", 2),
    ]
    messages += [make_moisture_message(3, "2023-10-14 12:00", 3)]
    daily.daily_runs_resumed(spark, soil_tables(*messages), out_dir)

    messages += [
        make_moisture_message(4, "2023-10-11 12:00", 4),
        make_moisture_message(5, "2023-10-15 12:00", 6),
    ]
    data_dir = soil_tables(
        *messages, make_message(6, 99, parse_utc("2023-10-10 12:00"), "{}")
    )
    executed_runs = daily.execute_due_runs(spark, data_dir, out_dir)
    assert executed_runs == [
        parse_utc("2023-10-11 21:05"),
        parse_utc("2023-10-15 21:05"),
    ]
    resumed_df = daily.daily_runs_resumed(spark, data_dir, out_dir)
    assert collect_sorted_rows(resumed_df, "soil_moisture") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_late_message_below_high_watermark_is_processed(spark, soil_tables, tmp_path):
    out_dir = f"{tmp_path}/out"
    first_message = make_moisture_message(9, "2023-10-10 12:00", 1)
    daily.execute_due_runs(spark, soil_tables(first_message), out_dir)
    data_dir = soil_tables(
        first_message, make_moisture_message(4, "2023-10-14 12:00", 2)
    )
    assert daily.execute_due_runs(spark, data_dir, out_dir) == [
        parse_utc("2023-10-14 21:05")
    ]
    resumed_df = daily.daily_runs_resumed(spark, data_dir, out_dir)
    assert collect_sorted_rows(resumed_df, "soil_moisture") == [(1,), (2,), (5,)]


def test_recount_backfills_late_registered_probe(spark, soil_tables, tmp_path):
    data_dir = soil_tables(make_moisture_message(1, "2023-10-10 12:00", 1))
    out_dir = f"{tmp_path}/out"
    write_tables(tmp_path / "in", devices=[])
    assert daily.execute_due_runs(spark, data_dir, out_dir) == []
    write_tables(tmp_path / "in", devices=[(1, SOIL_PROBE.name)])
    recounted_df = daily.daily_runs_resumed(spark, data_dir, out_dir, recount=True)
    assert collect_sorted_rows(recounted_df, "soil_moisture") == [(1,), (5,)]


def test_rerun_preserves_next_run_output_and_retracts_superseded_rows(
    spark, soil_tables, tmp_path
):
    timestamps = [
        "2023-10-10 21:01",
        "2023-10-10 21:30",
        "2023-10-20 12:00",
        "2023-10-28 21:02",
    ]
    messages = [
        make_moisture_message(seq, ts, 10 * seq) for seq, ts in enumerate(timestamps, 1)
    ]
    initial_df = daily.daily_runs_resumed(
        spark, soil_tables(*messages), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(initial_df, "soil_moisture") == [(20,), (30,), (40,)]

    messages += [
        make_moisture_message(5, timestamps[0], 11),
        make_moisture_message(6, timestamps[2], 999),
        make_moisture_message(7, timestamps[3], 999),
    ]
    assert collect_sorted_rows(
        daily.daily_runs_resumed(spark, soil_tables(*messages), f"{tmp_path}/out")
    ) == [
        (1, parse_utc("2023-10-10 21:00"), None, 20, None),
        (1, parse_utc("2023-10-28 21:00"), 5, 5, 5),
    ]


def test_incremental_runs_match_full_refresh_regardless_of_message_order(
    spark, soil_tables, tmp_path
):
    rng = random.Random(3)
    timestamps = [
        timestamp_at(21, days=rng.randint(26, 28), minutes=rng.randint(-2, 9) * 2)
        for _ in range(45)
    ]
    messages = [
        make_moisture_message(seq, str(ts), rng.choice([seq, 999]))
        for seq, ts in enumerate(timestamps)
    ]
    for count, until in [(15, parse_utc("2023-10-29")), (30, None), (45, None)]:
        data_dir = soil_tables(*messages[:count])
        resumed_df = daily.daily_runs_resumed(spark, data_dir, f"{tmp_path}/out", until)
    assert_same_rows(resumed_df, daily.daily_runs_resumed(spark, data_dir))


def test_ledger_retains_pending_runs_and_ignores_incomplete_checkpoint(spark, tmp_path):
    first_run, second_run, third_run = (
        daily.run_at_or_after(timestamp_at(days=day)) for day in range(3)
    )
    ledger = RunLedger(Folder(spark, str(tmp_path)))
    assert (ledger.intake, ledger.due(), ledger.reached()) == (Intake(), [], None)
    ledger.advance(Intake(-9, 1), [first_run, second_run])
    ledger.begin(first_run)
    ledger.finish(first_run)
    latest_state = Intake(2**62 + 1, 5, {"2023-10-01": 4})
    ledger.advance(latest_state, [third_run])
    (tmp_path / "page-3").mkdir()
    reloaded = RunLedger(Folder(spark, str(tmp_path)))
    assert (reloaded.intake, reloaded.due(), reloaded.reached()) == (
        latest_state,
        [second_run, third_run],
        first_run,
    )


def test_runs_continue_through_last_window_containing_a_message(spark, soil_tables):
    data_dir = soil_tables(
        make_moisture_message(1, "2023-03-25 21:00", 1),
        make_moisture_message(2, "2023-03-25 21:30", 3),
    )
    assert collect_sorted_rows(
        daily.daily_runs_resumed(spark, data_dir), "soil_moisture"
    ) == [(3,), (5,)]


def test_schedule_follows_local_time_across_dst():
    assert daily.run_at_or_after(parse_utc("2023-10-28 21:05")) == parse_utc(
        "2023-10-28 21:05"
    )
    assert daily.run_at_or_after(parse_utc("2023-10-28 21:05:01")) == parse_utc(
        "2023-10-29 22:05"
    )
    assert daily.run_at_or_after(parse_utc("2023-03-25 22:06")) == parse_utc(
        "2023-03-26 21:05"
    )


def test_runs_resume_after_interruption_and_skip_one_hour_at_dst_end(
    spark, soil_tables, tmp_path, monkeypatch
):
    data_dir = soil_tables(
        make_moisture_message(1, "2019-01-01 00:00", 1),
        make_moisture_message(2, "2023-10-28 21:05", 2),
        make_moisture_message(3, "2023-10-28 21:30", 3),
        make_moisture_message(4, "2023-10-28 22:30", 4),
    )
    out_dir = f"{tmp_path}/out"
    initial_df = daily.daily_runs_resumed(
        spark, data_dir, out_dir, until=parse_utc("2023-10-01")
    )
    assert collect_sorted_rows(initial_df, "soil_moisture") == [(1,), (5,)]

    original_upsert = StoredTable.upsert

    def upsert_then_interrupt(self, batch):
        original_upsert(self, batch)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", upsert_then_interrupt)
        daily.daily_runs_resumed(spark, data_dir, out_dir)

    assert collect_sorted_rows(daily.daily_runs_resumed(spark, data_dir, out_dir)) == [
        (1, parse_utc("2019-01-01 00:00"), None, 1, None),
        (1, parse_utc("2023-10-28 21:00"), None, 2, None),
        (1, parse_utc("2023-10-28 22:00"), None, 4, None),
    ]
    assert daily.execute_due_runs(spark, data_dir, out_dir) == []


def test_run_windows_overlap_by_one_hour_at_dst_start(spark, soil_tables):
    data_dir = soil_tables(
        make_moisture_message(1, "2023-03-25 21:00", 1),
        make_moisture_message(2, "2023-03-25 21:30", 3),
        make_moisture_message(3, "2023-03-25 22:30", 7),
    )
    dst_start_df = daily.daily_runs_resumed(spark, data_dir).where(
        "soil_bulk_ec IS NULL"
    )
    assert collect_sorted_rows(dst_start_df, "ts", "soil_moisture") == [
        (parse_utc("2023-03-25 21:00"), 3),
        (parse_utc("2023-03-25 22:00"), 7),
    ]
