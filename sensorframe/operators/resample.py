"""Resampling of irregular readings to a fixed interval."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.times import HOUR, ceil_time, floor_time, shift_timestamp
from sensorframe.operators.dedup import keep_last
from sensorframe.operators.grid import TICK, explode_ticks
from sensorframe.operators.series import (
    Series,
    first_time,
    next_non_null,
    next_time,
    previous_time,
)
from sensorframe.workspace import materialize

# The name of a Spark aggregate, such as "mean", "sum" or "max", or a function that builds one.
AggregationRule = str | Callable[[Column], Column]


def resample(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, AggregationRule],
    step: timedelta = HOUR,
) -> DataFrame:
    """Resample readings to one row per ``step``, from each series' first ``ts`` to its last.

    See ``roll_up`` for the aggregation and ``fill_buckets`` for how empty buckets are filled.
    """
    # Materialize the buckets: filling reads them twice, and they are far smaller than the input.
    buckets_df = materialize(roll_up(df, keys, rules, step))
    return fill_buckets(buckets_df, Series(keys, step=step), rules)


def roll_up(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, AggregationRule],
    step: timedelta = HOUR,
) -> DataFrame:
    """Aggregate each column by its rule for every non-empty bucket, labelled by its start time.

    Columns without a rule are dropped.
    """

    def aggregate(name: str, rule: AggregationRule) -> Column:
        return (
            F.call_function(rule, name) if isinstance(rule, str) else rule(F.col(name))
        )

    grouped = df.groupBy(*keys, floor_time("ts", step))
    return grouped.agg(*starmap(aggregate, rules.items())).toDF(*keys, "ts", *rules)


def densify(buckets_df: DataFrame, series: Series) -> DataFrame:
    """Insert a row with null values for each missing bucket between a series' first and last."""
    ticks_df = _expand_gaps(
        series.annotate(buckets_df, _previous=previous_time()), series
    )
    has_data = F.col(TICK) == F.col(series.time)
    value_cols = [
        name for name in buckets_df.columns if name not in (*series.keys, series.time)
    ]
    return ticks_df.select(
        *series.keys,
        F.col(TICK).alias(series.time),
        *(F.when(has_data, F.col(name)).alias(name) for name in value_cols),
    )


def fill_buckets(
    buckets_df: DataFrame, series: Series, rules: Mapping[str, AggregationRule]
) -> DataFrame:
    """Insert the missing buckets of each series and fill null values.

    Sums are filled with 0 (for example, no reading means no rainfall). All other columns are
    backward-filled without a limit, so only trailing nulls remain.
    """
    backfills = {
        name: next_non_null(name) for name, rule in rules.items() if rule != "sum"
    }
    # Empty buckets get the same backfilled values as the next row, so fill the sparse rows first
    # and then explode them. This avoids shuffling or sorting the full grid.
    ticks_df = _expand_gaps(
        series.annotate(buckets_df, _previous=previous_time(), **backfills), series
    )
    has_data = F.col(TICK) == F.col(series.time)

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.when(has_data, F.col(name)), F.lit(0.0)).alias(name)

    return ticks_df.select(
        *series.keys,
        F.col(TICK).alias(series.time),
        *(name if name in backfills else sum_or_zero(name) for name in rules),
    )


def sample_asof(
    df: DataFrame, series: Series, step: timedelta, from_first_row: bool = False
) -> DataFrame:
    """Sample all columns of the latest row at or before each tick, with no staleness limit.

    Ticks run from a series' first timestamp to its last, both floored to ``step``, so the first
    tick may precede all rows and contain nulls. With ``from_first_row``, ticks start exactly at the
    first timestamp instead. ``source_ts`` is the timestamp of the sampled row.
    """
    value_cols = [
        name for name in df.columns if name not in (*series.keys, series.time)
    ]
    time = F.col(series.time)
    if series.step is None and not from_first_row:
        # Only a row on a tick, or the last row between two ticks, can be sampled.
        tick_bounds = {"_floor": floor_time(time, step), "_ceil": ceil_time(time, step)}
        df = keep_last(
            df.withColumns(tick_bounds), [*series.keys, *tick_bounds], series.order
        )
        series = Series(series.keys, series.time, step=step)
        df = materialize(df.drop(*tick_bounds))

    spans_df = series.annotate(df, _first=first_time(), _next=next_time())
    origin = F.col("_first") if from_first_row else None
    start = F.when(time == F.col("_first"), floor_time(time, step, origin))
    end = F.coalesce(shift_timestamp("_next", -timedelta.resolution), time)
    ticks_df = explode_ticks(
        spans_df, start.otherwise(ceil_time(time, step, origin)), end, step
    )
    has_source_row = time <= F.col(TICK)
    return ticks_df.select(
        *series.keys,
        F.col(TICK).alias(series.time),
        F.when(has_source_row, time).alias("source_ts"),
        *(F.when(has_source_row, F.col(name)).alias(name) for name in value_cols),
    )


def _expand_gaps(buckets_df: DataFrame, series: Series) -> DataFrame:
    """Explode each bucket into one row per tick after ``_previous``, up to and including its own."""
    start = F.coalesce(shift_timestamp("_previous", series.step), series.time)
    return explode_ticks(buckets_df, start, F.col(series.time), series.step)
