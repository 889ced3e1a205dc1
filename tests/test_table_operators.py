"""Tests for operators that do not depend on time series ordering."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sensorframe.functions.times import DAY
from sensorframe.operators import clean, columns
from sensorframe.operators.align import summarize_errors, pivot_channels
from sensorframe.operators.dedup import keep_first, keep_last
from sensorframe.operators.merge import merge_by_key
from sensorframe.operators.quantiles import exact_quantiles, compress_for_quantiles
from sensorframe.plans import inputs_sql, profiles, readings
from tests.support.by_hand import to_tuples
from tests.support.compare import assert_same_rows, collect_sorted_rows, to_pandas
from tests.support.tables import timestamp_at, create_df, parse_utc


def test_select_and_rename_columns_with_special_characters(spark):
    df = spark.range(1).select(
        *(F.lit(1).alias(name) for name in ("a.2", "b-%", "b`μ"))
    )
    assert columns.select_existing(df, ["b`μ", "absent", "a.2"]).columns == [
        "b`μ",
        "a.2",
    ]
    assert columns.select_matching(df, "%", keep=["a.2"]).columns == ["a.2", "b-%"]
    assert columns.rename_columns(df, {"a.2": "a", "absent": "c"}).columns == [
        "a",
        "b-%",
        "b`μ",
    ]
    assert columns.rename_columns(df, ["x", "y"]).columns == ["x", "y", "b`μ"]


def test_lookback_has_exclusive_lower_bound_and_no_upper_bound(spark):
    df = create_df(
        spark,
        [
            (timestamp_at(0),),
            (timestamp_at(microseconds=1),),
            (timestamp_at(99),),
            (None,),
        ],
        "ts timestamp",
    )
    assert collect_sorted_rows(clean.filter_lookback(df, timestamp_at(24), DAY)) == [
        (timestamp_at(microseconds=1),),
        (timestamp_at(99),),
    ]
    with pytest.raises(ValueError, match="time zone"):
        clean.filter_lookback(df, datetime(2023, 10, 2), DAY)


def test_day_before_midnight_spans_24_hours_across_dst_transition(spark):
    hours = pd.date_range(parse_utc("2023-10-28 12:00"), periods=48, freq="h")
    df = create_df(spark, [(hour,) for hour in hours], "ts timestamp")
    filtered_rows = collect_sorted_rows(
        clean.filter_before_midnight(df, parse_utc("2023-10-29 22:05"), DAY)
    )
    assert (filtered_rows[0], filtered_rows[-1]) == (
        (parse_utc("2023-10-28 22:00"),),
        (parse_utc("2023-10-29 21:00"),),
    )


def test_replace_sentinels_replaces_entire_value(spark):
    df = create_df(spark, [("1*", "1*"), ("*", "2")], "a string, b string")
    substring_match_df = clean.replace_sentinels(df, "*", {"a": None, "b": "0"})
    assert collect_sorted_rows(substring_match_df) == [(None, "0"), (None, "2")]
    exact_match_df = clean.replace_sentinels(df, "*", {"a": None}, exact=True)
    assert collect_sorted_rows(exact_match_df) == [("1*", "1*"), (None, "2")]


def test_drops_empty_and_incomplete_rows(spark):
    rows = [(1, 1.0, 2.0), (2, 1.0, None), (3, None, None), (4, 1.0, np.inf)]
    df = create_df(spark, rows, "id int, a double, b double")
    assert collect_sorted_rows(clean.drop_empty_rows(df, ["a", "b"]), "id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(clean.drop_incomplete_rows(df, ["a", "b"]), "id") == [
        (1,)
    ]


@pytest.mark.parametrize("order", [["seq"], ["seq", "a"]])
def test_deduplication_preserves_whole_rows(spark, order):
    df = create_df(
        spark, [(1, 1, None, 2), (1, 2, 3, None)] * 2, "id int, seq int, a int, b int"
    )
    assert collect_sorted_rows(keep_last(df, ["id"], order)) == [(1, 2, 3, None)]
    assert collect_sorted_rows(keep_first(df, ["id"], order)) == [(1, 1, None, 2)]


def test_pivot_averages_each_channel_into_a_column(spark):
    rows = [(1, "01", 7.0), (1, "01", 8.0), (1, "09", 1.0), (2, "02", 3.0)]
    df = create_df(spark, rows, "id int, channel string, value double")
    pivoted_df = pivot_channels(df, ["id"], "channel", {"ph": "01", "orp": "02"})
    assert collect_sorted_rows(pivoted_df) == [(1, 7.5, None), (2, None, 3.0)]


def test_merge_overwrites_with_nulls_and_preserves_other_columns(spark):
    target_df = create_df(spark, [(1, 1, 10), (2, 2, 20)], "k int, a int, b int")
    updates_df = create_df(spark, [(2, None), (3, 3)], "k int, a int")
    assert collect_sorted_rows(merge_by_key(target_df, updates_df, ["k"])) == [
        (1, 1, 10),
        (2, None, 20),
        (3, 3, None),
    ]
    with pytest.raises(ValueError, match="table lacks"):
        merge_by_key(updates_df, target_df, ["k"])
    with pytest.raises(SparkRuntimeException, match="key twice"):
        merge_by_key(target_df, updates_df.union(updates_df), ["k"]).collect()


def test_compression_preserves_exact_quantiles_and_reduces_cardinality(spark):
    rng = np.random.default_rng(3)
    probabilities = [0.0, 0.01, 0.25, 0.5, 1.0]
    values = {
        1: rng.lognormal(size=40_000),
        2: rng.integers(0, 3, 5000).astype(float),
        3: np.where(rng.random(5000) < 0.99, np.nan, rng.normal(size=5000)),
        4: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    pdf = pd.concat(pd.DataFrame({"id": key, "x": x}) for key, x in values.items())
    df = create_df(spark, to_tuples(pdf), "id int, x double")
    compressed_df = compress_for_quantiles(
        df, ["id"], ["x"], probabilities, long_series_rows=1000
    )
    result = compressed_df.groupBy("id").agg(
        exact_quantiles("x", probabilities), F.count_distinct("x_narrow")
    )
    for key, quantiles, distinct_count in result.collect():
        np.testing.assert_allclose(
            quantiles, np.nanquantile(values[key], probabilities), rtol=1e-12
        )
        assert distinct_count < 4000


def test_error_summary_matches_pairwise_join(spark):
    rng = np.random.default_rng(5)
    estimates, actuals = (
        pd.DataFrame(
            {"site": rng.integers(0, num_sites, n), "value": rng.integers(-9, 9, n) / 2}
        )
        for num_sites, n in ((4, 300), (3, 100))
    )
    estimates["source"] = rng.choice(["a", "b"], len(estimates))
    pairs = estimates.merge(actuals, on="site")
    errors = (pairs.value_x - pairs.value_y).groupby(pairs.source)
    expected = errors.agg(
        ["count", "mean", lambda error: error.abs().mean()]
    ).reset_index()
    result = summarize_errors(
        create_df(spark, to_tuples(estimates), "site int, value double, source string"),
        create_df(spark, to_tuples(actuals), "site int, value double"),
        on=["site"],
        by=["source"],
    )
    assert_same_rows(result, to_tuples(expected))


def assert_near_rank(
    value: float, sorted_values: np.ndarray, probability: float
) -> None:
    n = len(sorted_values)
    min_rank, max_rank = np.clip(
        [np.floor((probability - 0.001) * n), np.ceil((probability + 0.001) * n) + 1],
        1,
        n,
    )
    assert sorted_values[int(min_rank) - 1] <= value <= sorted_values[int(max_rank) - 1]


def test_approximate_fleet_quantiles_are_within_rank_tolerance(spark, data_dir, sql):
    stored_pdf = sql(
        f"WITH {inputs_sql.STORED_CTE} FROM series WHERE value IS NOT NULL"
    ).to_pandas()
    values_by_metric = stored_pdf.groupby("metric").value
    result = to_pandas(profiles.fleet_quantile_approx(spark, data_dir))
    assert len(result) == values_by_metric.ngroups
    for row in result.itertuples():
        sorted_values = np.sort(values_by_metric.get_group(row.metric))
        assert (row.n, row.below) == (
            len(sorted_values),
            (sorted_values < row.threshold).sum(),
        )
        assert_near_rank(row.threshold, sorted_values, 0.01)
