"""Tests for detecting new messages regardless of arrival order."""

import pytest

from sensorframe.sources import intake
from sensorframe.sources.intake import Intake
from tests.support.tables import parse_utc

MONDAY, TUESDAY, FRIDAY = (parse_utc(f"2023-10-{day} 23:30") for day in (23, 24, 27))
MESSAGES = [
    (10, 1, MONDAY),
    (11, 1, MONDAY),
    (20, 1, TUESDAY),
    (25, 1, None),
    (30, 2, FRIDAY),
]
EXPECTED_INTAKE = Intake(30, 5, {"2023-10-23": 2, "2023-10-24": 1})


@pytest.fixture
def update(spark):
    def update_state(
        state: Intake, rows: list[tuple], n_devices: int = 1, recount: bool = False
    ):
        messages_df = spark.createDataFrame(
            rows, "seq long, device_id long, arrived_at timestamp"
        )
        devices_df = spark.range(1, n_devices + 1).toDF("device_id")
        new_state, arrival_bounds = state.updated(messages_df, devices_df, recount)
        return new_state, set(arrival_bounds)

    return update_state


def test_messages_are_new_only_on_first_update(update):
    assert update(Intake(), []) == (Intake(), set())
    assert update(Intake(), MESSAGES) == (EXPECTED_INTAKE, {MONDAY, TUESDAY})
    assert update(EXPECTED_INTAKE, MESSAGES) == (EXPECTED_INTAKE, set())


def test_in_order_arrivals_update_daily_counts_incrementally(update, monkeypatch):
    original_count_days = intake._count_days
    input_counts = []

    def count_days_spy(messages_df, devices_df):
        input_counts.append(messages_df.count())
        return original_count_days(messages_df, devices_df)

    monkeypatch.setattr(intake, "_count_days", count_days_spy)
    new_state, arrival_bounds = update(EXPECTED_INTAKE, [*MESSAGES, (31, 1, MONDAY)])
    assert (new_state, arrival_bounds) == (
        Intake(31, 6, EXPECTED_INTAKE.per_day | {"2023-10-23": 3}),
        {MONDAY},
    )
    assert input_counts == [1]


def test_late_message_marks_only_its_own_day_as_changed(update):
    new_state, arrival_bounds = update(
        EXPECTED_INTAKE, [*MESSAGES, (15, 1, TUESDAY), (16, 2, MONDAY)]
    )
    assert (new_state, arrival_bounds) == (
        Intake(30, 7, EXPECTED_INTAKE.per_day | {"2023-10-24": 2}),
        {TUESDAY},
    )


def test_purge_does_not_flag_days_or_mask_messages_above_high_watermark(update):
    assert update(EXPECTED_INTAKE, MESSAGES[1:])[1] == set()
    assert update(EXPECTED_INTAKE, [*MESSAGES[1:], (31, 1, MONDAY)])[1] == {MONDAY}
    assert update(EXPECTED_INTAKE, []) == (Intake(30), set())


def test_detecting_historical_messages_of_new_device_requires_recount(update):
    assert update(EXPECTED_INTAKE, MESSAGES, n_devices=2)[1] == set()
    assert update(EXPECTED_INTAKE, MESSAGES, n_devices=2, recount=True)[1] == {FRIDAY}
