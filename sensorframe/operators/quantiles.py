"""Exact quantiles of series that may be too long for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.workspace import as_lookup

LONG_SERIES_ROWS = 100_000


def compress_for_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: Sequence[float],
    long_series_rows: int = LONG_SERIES_ROWS,
) -> DataFrame:
    """Add ``<measure>_narrow``, a lower-cardinality column that preserves the requested quantiles.

    Spark's exact ``percentile`` keeps every distinct value of a group in memory. For long series,
    an approximate sketch first gives lower and upper bounds for each quantile, and values outside
    all of these intervals are clamped to a bound. This preserves their order, so the quantiles stay
    exact, and only values inside the intervals remain distinct: under 0.1% per quantile in a
    series of a billion rows. Short series are copied unchanged.
    """
    long_series_df = df.groupBy(*keys).count().where(F.col("count") > long_series_rows)
    max_length = long_series_df.agg(F.max("count")).first()[0]
    if max_length is None:
        return df.withColumns(
            {f"{measure}_narrow": F.col(measure) for measure in measures}
        )

    accuracy = int(max_length**0.5) + 1
    # Allow for the sketch's error and for the two values a quantile is interpolated between.
    margin = 2 / accuracy + 2 / long_series_rows
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-margin, margin)
    ]

    def estimate_bounds(measure: str) -> Column:
        sketch = F.percentile_approx(measure, bound_probs, accuracy)
        return F.when(F.count(measure) > long_series_rows, sketch).alias(
            f"_{measure}_edges"
        )

    def clamp_to_bounds(measure: str) -> Column:
        value = F.col(measure)
        bounds = F.col(f"_{measure}_edges")
        candidates = [
            F.when(value >= bounds[i], F.least(value, bounds[i + 1]))
            for i in range(0, len(bound_probs), 2)
        ]
        clamped = F.greatest(F.array_min(bounds), *candidates)
        return F.when(bounds.isNull() | value.isNull(), value).otherwise(clamped)

    long_rows_df = df.join(as_lookup(long_series_df), list(keys), "left_semi")
    bounds_df = as_lookup(
        long_rows_df.groupBy(*keys).agg(*map(estimate_bounds, measures))
    )
    return df.join(bounds_df, list(keys), "left").select(
        *df.columns,
        *(clamp_to_bounds(measure).alias(f"{measure}_narrow") for measure in measures),
    )


def exact_quantiles(measure: str, probabilities: Sequence[float]) -> Column:
    """Aggregate ``<measure>_narrow`` into an array of quantiles, interpolated at ``p * (n - 1)``."""
    return F.percentile(f"{measure}_narrow", list(probabilities))


def column_quantiles(
    df: DataFrame, measure: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return a column's exact quantiles over all rows, each ``None`` if it has no non-null values."""
    single_series_df = df.select(measure, F.lit(True).alias("_all"))
    compressed_df = compress_for_quantiles(
        single_series_df, ["_all"], [measure], probabilities
    )
    return compressed_df.agg(exact_quantiles(measure, probabilities)).first()[0] or [
        None
    ] * len(probabilities)
