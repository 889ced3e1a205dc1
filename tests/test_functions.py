"""Tests for the numeric, timestamp and angle column expressions."""

import math
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sensorframe.functions import times
from sensorframe.functions.angles import circular_mean
from sensorframe.functions.numbers import (
    apply_sign,
    equal_width_bin_index,
    finite,
    parse_number,
    null_if_out_of_range,
)
from tests.support.by_hand import ATHENS, get_candidate_instants
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df, parse_utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on typed values, in input order."""

    def evaluate_expr(build_expr, values, data_type):
        df = create_df(spark, list(enumerate(values)), f"n int, x {data_type}")
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("n", build_expr(F.col("x")).alias("y"))
            )
        ]

    return evaluate_expr


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid_cases = {
        "1": 1,
        " -2.5 ": -2.5,
        "+007": 7,
        "1e3": 1000,
        "2.E-1": 0.2,
        ".5": 0.5,
    }
    invalid_inputs = [
        "",
        None,
        *"NaN Infinity inf 1e999 12,5 1d 0x1p3 true --------".split(),
    ]
    assert evaluate(parse_number, [*valid_cases, *invalid_inputs], "string") == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_strict_parsing_rejects_non_numeric_text_but_allows_nulls(evaluate):
    def parse_strict(text):
        return parse_number(text, strict=True)

    assert evaluate(parse_strict, ["1", None], "string") == [1, None]
    with pytest.raises(SparkRuntimeException, match="Not a number: ERR"):
        evaluate(parse_strict, ["ERR"], "string")


def test_finite_replaces_nan_and_infinity_with_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(finite, values, "double") == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    "low, high, kept",
    [
        (0, 10, [None, 0, 10, None]),
        (None, 10, [-1, 0, 10, None]),
        (None, None, [-1, 0, 10, 11]),
    ],
)
def test_range_bounds_are_inclusive_and_optional(evaluate, low, high, kept):
    assert (
        evaluate(
            lambda x: null_if_out_of_range(x, low, high), [-1, 0, 10, 11], "double"
        )
        == kept
    )


def test_apply_sign(evaluate):
    signs = ["-", "+", "", " ", None]
    signed_values = evaluate(lambda sign: apply_sign(F.lit(2.0), sign), signs, "string")
    assert signed_values == [-2, 2, 2, None, None]


def test_last_bin_includes_upper_bound(evaluate):
    bins = evaluate(
        lambda x: equal_width_bin_index(x, F.lit(0), F.lit(10), 10),
        [0, 0.99, 1, 10],
        "double",
    )
    assert bins == [0, 0, 1, 9]
    assert evaluate(lambda x: equal_width_bin_index(x, x, x, 10), [3], "double") == [0]


def test_circular_mean(spark):
    wind_directions = [
        (1, 350),
        (1, 10),
        (2, 90),
        (2, 270),
        (3, 270),
        (3, None),
        (4, None),
    ]
    means_df = (
        create_df(spark, wind_directions, "id int, x double")
        .groupBy("id")
        .agg(circular_mean(F.col("x")))
    )
    assert collect_sorted_rows(means_df.toDF("id", "mean")) == [
        (1, 0.0),
        (2, None),
        (3, 270.0),
        (4, None),
    ]


def test_timestamp_rounding_before_and_after_epoch(evaluate):
    texts = ["1969-12-31 23:59:59.999999", "2023-10-29 01:00", "2023-10-29 01:00:01"]
    timestamps = [parse_utc(text) for text in texts]
    floors = evaluate(
        lambda x: times.floor_time(x, times.HOUR), timestamps, "timestamp"
    )
    ceilings = evaluate(
        lambda x: times.ceil_time(x, times.HOUR), timestamps, "timestamp"
    )
    assert floors == [parse_utc("1969-12-31 23:00"), timestamps[1], timestamps[1]]
    assert ceilings == [
        parse_utc("1970-01-01"),
        timestamps[1],
        parse_utc("2023-10-29 02:00"),
    ]
    assert evaluate(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


# Cover both DST transitions in Athens and both in the test session's time zone.
@pytest.mark.parametrize(
    "day", ["2023-03-26", "2023-10-29", "2023-03-12", "2023-11-05"]
)
def test_time_zone_conversions_match_zoneinfo(evaluate, day):
    naive_times = [
        datetime.fromisoformat(day) + timedelta(minutes=20 * n) for n in range(24)
    ]
    utc_times = [ts.replace(tzinfo=UTC) for ts in naive_times]
    local_times = [ts.astimezone(ATHENS) for ts in utc_times]
    assert evaluate(times.wall_clock, utc_times, "timestamp") == [
        ts.replace(tzinfo=None) for ts in local_times
    ]
    assert evaluate(times.offset_minutes, utc_times, "timestamp") == [
        ts.utcoffset() // timedelta(minutes=1) for ts in local_times
    ]
    assert evaluate(times.standard_instant, naive_times, "timestamp_ntz") == [
        max(get_candidate_instants(ts)) for ts in naive_times
    ]
    assert evaluate(times.utc_text, utc_times, "timestamp") == [
        str(ts) for ts in utc_times
    ]


def test_iso_text_has_six_fractional_digits_or_none(evaluate):
    texts = ["2023-10-01 07:00", "2023-10-01 07:00:00.5", "1969-01-01 00:00:00.00002"]
    timestamps = [parse_utc(text) for text in texts]
    assert evaluate(times.iso_text, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]


def test_out_of_range_epoch_seconds_return_null(evaluate):
    assert evaluate(times.from_epoch, [0, 2**62], "bigint") == [
        parse_utc("1970-01-01"),
        None,
    ]
