"""Forward fill, backward fill and interpolation of null values. No rows are added."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.series import Series, last_non_null, next_non_null, position


def forward_fill(df: DataFrame, series: Series, measures: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's previous non-null value. Leading nulls are not filled."""
    return series.annotate(
        df, **{measure: last_non_null(measure) for measure in measures}
    )


def backward_fill(df: DataFrame, series: Series, measures: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's next non-null value. Trailing nulls are not filled."""
    return series.annotate(
        df, **{measure: next_non_null(measure) for measure in measures}
    )


def with_fill_columns(
    df: DataFrame, series: Series, measures: Sequence[str]
) -> DataFrame:
    """Add forward and backward fills as ``<measure>_forward`` and ``<measure>_backward``."""
    return series.annotate(
        df,
        **{f"{measure}_forward": last_non_null(measure) for measure in measures},
        **{f"{measure}_backward": next_non_null(measure) for measure in measures},
    )


def interpolate(df: DataFrame, series: Series, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_filled``, with nulls linearly interpolated by row position.

    Leading and trailing nulls are filled with the nearest non-null value.
    """
    numbered_df = series.annotate(series.split(df), _position=position())
    row_pos = F.col("_position")
    non_null_positions = {
        f"_{measure}_at": F.when(F.isnotnull(measure), row_pos) for measure in measures
    }
    fills_df = with_fill_columns(
        numbered_df.withColumns(non_null_positions),
        series,
        [*measures, *non_null_positions],
    )

    def interpolate_measure(measure: str) -> Column:
        prev_value = F.col(f"{measure}_forward")
        next_value = F.col(f"{measure}_backward")
        prev_pos = F.col(f"_{measure}_at_forward")
        next_pos = F.col(f"_{measure}_at_backward")
        interpolated = prev_value + F.try_divide(
            (next_value - prev_value) * (row_pos - prev_pos), next_pos - prev_pos
        )
        return F.coalesce(measure, interpolated, prev_value, next_value).alias(
            f"{measure}_filled"
        )

    return fills_df.select(*df.columns, *map(interpolate_measure, measures))
