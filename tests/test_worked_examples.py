"""Tests that run jobs on small datasets and compare against hand-calculated results."""

import json
import math
from functools import partial

from sensorframe.feeds import CHLORINE, WATER_CHANNELS
from sensorframe.plans import (
    accuracy,
    anomalies,
    effluent,
    messages,
    profiles,
    readings,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    timestamp_at,
    make_catalogue_rows,
    make_message,
    write_tables,
)

MOISTURE_FILTER = "metric = 'soil_moisture'"


def write_soil_tables(data_dir, moisture_values: list) -> str:
    """Write hourly readings for one probe with the given moisture values and other metrics constant."""
    hourly_rows = [
        (1, timestamp_at(hour), 5.0, value, 5.0)
        for hour, value in enumerate(moisture_values)
    ]
    return write_tables(data_dir, soil_hours=hourly_rows, mast_hours=[])


def make_forecast_day(
    provider: str, day_offset: int, forecast_max: float | None, actual_max: float = 10
) -> tuple:
    """Build a daily forecast row in which only the maximum temperature can contribute an error."""
    return (
        1,
        provider,
        timestamp_at(days=day_offset),
        actual_max,
        5,
        20,
        20,
        forecast_max,
        5,
        99,
        20,
    )


def test_series_profiles_report_statistics_extent_and_null_counts(spark, tmp_path):
    values = [4, 1, math.nan, 3, 2]
    hourly_rows = [
        (1, timestamp_at(2 * n), None, value, 7 if n == 0 else None)
        for n, value in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, soil_hours=hourly_rows, mast_hours=[])
    assert_same_rows(
        profiles.series_describe(spark, data_dir),
        [
            (1, "soil_bulk_ec", 0, *[None] * 7),
            (1, "soil_moisture", 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4),
            (1, "soil_temperature", 1, 7, None, 7, 7, 7, 7, 7),
        ],
    )
    assert_same_rows(
        profiles.series_extent(spark, data_dir),
        [
            (1, "soil_bulk_ec", timestamp_at(0), timestamp_at(8), 5, 5, 10, None, None),
            (1, "soil_moisture", timestamp_at(0), timestamp_at(8), 5, 1, 10, 1, 4),
            (1, "soil_temperature", timestamp_at(0), timestamp_at(8), 5, 4, 10, 7, 7),
        ],
    )


def test_provider_alignment_and_accuracy_comparison(spark, tmp_path):
    flat_rows = [
        make_forecast_day("flat", 0, 10),
        make_forecast_day("flat", 1, 20),
        make_forecast_day("flat", 2, None),
        make_forecast_day("flat", 3, 11),
    ]
    nested_rows = [
        make_forecast_day("nested", 0, 50),
        make_forecast_day("nested", 1, 40),
        make_forecast_day("nested", 2, 9),
        make_forecast_day("nested", 4, 8),
    ]
    data_dir = write_tables(
        tmp_path,
        forecast_days=[
            *flat_rows,
            *nested_rows,
            flat_rows[0],
            make_forecast_day("other", 0, 1),
        ],
    )
    assert_same_rows(
        accuracy.provider_alignment(spark, data_dir),
        [
            (1, timestamp_at(days=0), 10, 50, -40, True),
            (1, timestamp_at(days=1), 20, 40, -20, True),
            (1, timestamp_at(days=2), None, 9, None, True),
            (1, timestamp_at(days=3), 11, None, None, False),
            (1, timestamp_at(days=4), None, 8, None, False),
        ],
    )
    # The errors are 0 vs 0.04 and 0.01 vs 0.03. Each has a weight of 1/4 in the average accuracy.
    expected_stats = (0.03, math.sqrt(2) / 100, 0.02, 0.025, 0.03, 0.035, 0.04)
    compare_providers = partial(accuracy.provider_accuracy_comparison, spark, data_dir)
    assert_same_rows(
        compare_providers(column="max_temperature_accuracy"),
        [(1, 3, 2, *expected_stats)],
    )
    assert_same_rows(
        compare_providers(), [(1, 3, 2, *(value / 4 for value in expected_stats))]
    )


def test_accuracy_seasonality_decomposes_selected_column(spark, tmp_path):
    daily_rows = [
        make_forecast_day("flat", day_offset, 80 if day_offset % 7 == 0 else 10)
        for day_offset in range(14)
    ]
    data_dir = write_tables(tmp_path, forecast_days=daily_rows)
    decomposition_df = accuracy.accuracy_seasonality(
        spark, data_dir, column="max_temperature_error"
    )
    with_trend_df = decomposition_df.where("trend IS NOT NULL").select(
        "observed", "trend", "seasonal", "residual"
    )
    assert_same_rows(with_trend_df, [(0, 0.01, -0.01, 0)] * 7 + [(0.07, 0.01, 0.06, 0)])


def test_forecast_accuracy_and_null_report(spark, tmp_path):
    daily_rows = [
        (1, "flat", timestamp_at(days=0), 20, -10, 50, 8, 22, -11, 999, 10),
        (1, "flat", timestamp_at(days=1), 0, 5, 20, 20, 1, None, 20, 15),
    ]
    data_dir = write_tables(tmp_path, forecast_days=daily_rows)
    scores_df = accuracy.forecast_accuracy(spark, data_dir).drop(
        "site_id", "provider", "ts"
    )
    assert_same_rows(
        scores_df,
        [
            (
                0.001,
                0.001,
                0.0025,
                0.008,
                99.999,
                99.999,
                99.9975,
                99.996875,
                True,
                True,
                False,
            ),
            (None, None, 0.0025, 0.0025, None, None, 99.9975, None, False, False, True),
        ],
    )
    report_df = accuracy.accuracy_null_report(spark, data_dir, containing="wind_speed")
    expected_columns = [
        "wind_speed_error",
        "wind_speed_accuracy",
        "wind_speed_accuracy_max",
    ]
    assert_same_rows(
        report_df, [(1, "flat", name, 2, 0, 0) for name in expected_columns]
    )
    report_df = accuracy.accuracy_null_report(spark, data_dir).where("nulls > 0")
    expected_columns = [
        "max_temperature_accuracy",
        "min_temperature_accuracy",
        "average_accuracy",
    ]
    assert_same_rows(
        report_df, [(1, "flat", name, 2, 1, 3) for name in expected_columns]
    )


def test_seasonal_anomalies_flags_readings_far_from_hour_of_day_mean(spark, tmp_path):
    # Each hour is 1 or 2 above its mean on day one and equally far below on day two, except the
    # last two hours, which deviate by 5 and 6. Only the last exceeds the threshold.
    deviations = [1] * 12 + [2] * 10 + [5, 6]
    data_dir = write_soil_tables(
        tmp_path, [h + sign * deviations[h] for sign in (1, -1) for h in range(24)]
    )
    assert_same_rows(
        anomalies.seasonal_anomalies(spark, data_dir),
        [
            (1, "soil_moisture", timestamp_at(23), 29, 6, 5),
            (1, "soil_moisture", timestamp_at(47), 17, -6, 5),
        ],
    )


def test_range_rule_audit_and_payload_key_census(spark, tmp_path):
    # The payloads are synthetic test data.
    payloads = [{"analogInput": {"2": value}} for value in (-0.1, 0, "2", 2.1, "n/a")]
    payloads.append({"ANALOGINPUT": None, "timestamp": 1})
    message_rows = [
        make_message(n, 1, timestamp_at(n), json.dumps(payload))
        for n, payload in enumerate(payloads)
    ]
    message_rows.append(
        make_message(9, 2, timestamp_at(9), '{"channel":"01","sign":"-","value":"3"}')
    )
    data_dir = write_tables(
        tmp_path,
        feed_measures=make_catalogue_rows(CHLORINE, WATER_CHANNELS),
        devices=[(1, CHLORINE.name), (2, WATER_CHANNELS.name)],
        device_messages=[
            *message_rows,
            message_rows[0],
            make_message(10, 3, timestamp_at(), '{"stray":1}'),
        ],
    )
    assert_same_rows(
        readings.range_rule_audit(spark, data_dir),
        [
            ("chlorine", 1, "chlorine", 6, 2, 1, 1, 2, timestamp_at(3)),
            ("chlorine", 1, "temperature_sensor", 6, 6, 0, 0, 0, None),
            ("water_channels", 2, "ph", 1, 0, 1, 0, 0, timestamp_at(9)),
        ],
    )
    assert_same_rows(
        messages.payload_key_census(spark, data_dir),
        [
            (
                "chlorine",
                "analogInput.2",
                5,
                1,
                4,
                timestamp_at(0),
                timestamp_at(4),
                True,
            ),
            (
                "chlorine",
                "ANALOGINPUT",
                1,
                1,
                0,
                timestamp_at(5),
                timestamp_at(5),
                False,
            ),
            (
                "water_channels",
                "channel",
                1,
                1,
                1,
                timestamp_at(9),
                timestamp_at(9),
                True,
            ),
            ("water_channels", "sign", 1, 1, 0, timestamp_at(9), timestamp_at(9), True),
            (
                "water_channels",
                "value",
                1,
                1,
                1,
                timestamp_at(9),
                timestamp_at(9),
                True,
            ),
        ],
    )


def write_plant_tables(data_dir) -> str:
    """Write four effluent samples, varying only inflow, pump hours, energy, turbidity and the label."""
    samples = [
        (1, 1, 1, 0, 0),
        (2, 0, 1, 0, 0),
        (3, 0, math.nan, 0, 10),
        (4, 1, 3, 1, 10),
    ]
    rows = [
        (n, 1, None, *sample[:4], *[1.0] * 9, sample[4])
        for n, sample in enumerate(samples)
    ]
    return write_tables(data_dir, effluent_samples=rows)


def test_feature_correlations_with_label(spark, tmp_path):
    correlations_df = effluent.feature_correlations(spark, write_plant_tables(tmp_path))
    columns_sql = "('energy', 'inflow', 'lab_cod', 'ph', 'pump_hours', 'turbidity')"
    correlations_df = correlations_df.where(
        f"column_a IN {columns_sql} AND column_b IN {columns_sql}"
    )
    assert_same_rows(
        correlations_df.where("'lab_cod' IN (column_a, column_b)"),
        [
            ("energy", "lab_cod", 3, 1.0, True),
            ("inflow", "lab_cod", 4, 2 / math.sqrt(5), True),
            ("lab_cod", "ph", 4, None, False),
            ("lab_cod", "pump_hours", 4, 0.0, False),
            ("lab_cod", "turbidity", 4, 1 / math.sqrt(3), False),
        ],
    )


def test_feature_mutual_information_with_label(spark, tmp_path):
    # Entropy of three samples split 1:2; four samples split evenly have entropy ln 2.
    one_in_three_entropy = math.log(3) - 2 / 3 * math.log(2)
    mutual_info_df = effluent.feature_mutual_information(
        spark, write_plant_tables(tmp_path)
    )
    assert_same_rows(
        mutual_info_df.where(
            "feature IN ('energy', 'inflow', 'ph', 'pump_hours', 'turbidity')"
        ),
        [
            ("energy", 3, one_in_three_entropy),
            ("inflow", 4, math.log(2)),
            ("ph", 4, 0.0),
            ("pump_hours", 4, 0.0),
            ("turbidity", 4, math.log(2) - 3 / 4 * one_in_three_entropy),
        ],
    )
