"""Order-based series operators: first and last rows, regularity checks and train/test splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.operators.dedup import keep_first
from sensorframe.operators.series import Series, length, next_time, position
from sensorframe.workspace import as_lookup


def add_row_positions(df: DataFrame, series: Series) -> DataFrame:
    """Add each row's zero-based ``position`` in its series, and the series' ``length``."""
    return series.annotate(df, position=position(), length=length())


def first_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the earliest ``n`` rows of each series, with ``rank`` 1 for the earliest."""
    return _top_n_per_key(df, series.keys, [F.asc(name) for name in series.order], n)


def last_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the latest ``n`` rows of each series, with ``rank`` 1 for the latest."""
    return _top_n_per_key(df, series.keys, [F.desc(name) for name in series.order], n)


def flag_last_rows(df: DataFrame, series: Series, n: int, flag_col: str) -> DataFrame:
    """Flag the latest ``n`` rows of each series without numbering every row."""
    sort_key = F.struct(*series.order)
    tail_df = last_rows(df.select(*series.keys, *series.order), series, n)
    cutoffs_df = as_lookup(
        tail_df.groupBy(*series.keys).agg(F.min(sort_key).alias("_tail"))
    )
    flagged_df = df.join(cutoffs_df, list(series.keys)).withColumn(
        flag_col, sort_key >= F.col("_tail")
    )
    return flagged_df.drop("_tail")


def validate(df: DataFrame, series: Series) -> DataFrame:
    """Deduplicate each series by timestamp, keeping the first row in ``series.ties`` order.

    Adds a one-based ``row_no``, and ``step_seconds`` (null unless the series is evenly spaced).
    """
    deduped_df = keep_first(df, [*series.keys, series.time], series.ties)
    numbered_df = Series(series.keys, series.time).annotate(
        deduped_df, row_no=position(first=1), _next=next_time()
    )
    gap_micros = F.unix_micros("_next") - F.unix_micros(series.time)
    steps_df = numbered_df.groupBy(*series.keys).agg(
        F.when(F.min(gap_micros) == F.max(gap_micros), F.min(gap_micros) / 1e6).alias(
            "step_seconds"
        )
    )
    return numbered_df.drop("_next").join(as_lookup(steps_df), list(series.keys))


def train_size_by_holdout(holdout_size: int) -> Column:
    """Return the training size of a numbered series with its last ``holdout_size`` rows held out."""
    return F.col("length") - holdout_size


def train_size_by_fraction(
    fraction: Fraction, total_rows: Column | None = None
) -> Column:
    """Return the training size as ``fraction`` of the series' ``length``, or of ``total_rows``.

    The result is rounded down using integer arithmetic.
    """
    size = F.col("length") if total_rows is None else total_rows
    return F.call_function(
        "div", size * fraction.numerator, F.lit(fraction.denominator)
    )


def held_out(train_size: Column | int) -> Column:
    """Return whether a row's ``position`` is after the training rows of its series."""
    return F.col("position") >= train_size


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    # Spark pushes the rank limit down to each map task, so long series are not shuffled in full.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)
