"""Per-series scaling.

A scaler is a DataFrame with one row per series, containing ``<measure>_offset`` and
``<measure>_scale``. Fit it on training data, join it to the data to scale, and apply ``scaled``.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_minmax(
    train_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Fit a min-max scaler that maps each series to [0, 1]. Constant series get a scale of 1.

    Any ``extra_aggs`` are computed in the same pass.
    """
    parameters = _scaler_parameters(
        measures, F.min, lambda name: F.max(name) - F.min(name)
    )
    return train_df.groupBy(*keys).agg(*parameters, *extra_aggs)


def fit_standard(
    train_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Fit a standard scaler using the mean and population standard deviation.

    Constant series get a scale of 1.
    """
    return train_df.groupBy(*keys).agg(
        *_scaler_parameters(measures, F.avg, F.stddev_pop)
    )


def scaled(measure: str, value: Column | None = None) -> Column:
    """Apply the fitted scaler to a measure, or to a ``value`` in the same unit, without clipping."""
    value = F.col(measure) if value is None else value
    return (value - F.col(f"{measure}_offset")) / F.col(f"{measure}_scale")


def restored(measure: str, value: Column) -> Column:
    """Inverse-transform a scaled value to the measure's original unit."""
    return value * F.col(f"{measure}_scale") + F.col(f"{measure}_offset")


def _scaler_parameters(
    measures: Sequence[str],
    offset_func: Callable[[str], Column],
    scale_func: Callable[[str], Column],
) -> Iterator[Column]:
    for measure in measures:
        yield offset_func(measure).alias(f"{measure}_offset")
        has_variance = F.min(measure) < F.max(measure)
        yield F.when(has_variance, scale_func(measure)).otherwise(1.0).alias(
            f"{measure}_scale"
        )
