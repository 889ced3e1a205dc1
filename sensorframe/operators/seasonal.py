"""Additive seasonal decomposition and seasonal outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.times import shift_timestamp, interval_index
from sensorframe.operators.columns import make_struct, unpivot_measures
from sensorframe.operators.quantiles import exact_quantiles, compress_for_quantiles
from sensorframe.operators.series import Series
from sensorframe.workspace import as_lookup, materialize

# Residuals of a constant series are floating-point error and must not be flagged as outliers.
NOISE_TOLERANCE = 1e-9


def find_undecomposable_series(
    df: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Return the series that ``decompose`` skips.

    The ``reason`` is either ``too_short`` (fewer than two periods) or ``has_nulls``.
    """
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("ticks"), F.count_if(F.isnull("observed")).alias("nulls")
    )
    reason = F.when(F.col("ticks") < 2 * period, "too_short").when(
        F.col("nulls") > 0, "has_nulls"
    )
    return counts_df.withColumn("reason", reason).dropna(subset="reason")


def decompose(df: DataFrame, series: Series, period: int) -> DataFrame:
    """Decompose ``observed`` into ``trend``, ``seasonal`` and ``residual`` components.

    Rows must be exactly ``series.step`` apart. The trend is a centred moving average over one
    period, and is null for half a period at each end. The seasonal component is the mean detrended
    value at each phase of the period, shifted to sum to zero. Series reported by
    ``find_undecomposable_series`` are excluded from the output.
    """
    keys = series.keys
    observed = F.col("observed")
    trend = F.col("trend")
    trend_df = materialize(_with_trend(df, series, period))
    with_phase_df = trend_df.withColumn("_phase", _phase(series, period))
    is_valid_phase = F.bool_and(observed.isNotNull()) & (F.count("*") >= 2)
    phase_means_df = with_phase_df.groupBy(*keys, "_phase").agg(
        F.when(is_valid_phase, F.avg(observed - trend)).alias("mean")
    )
    series_window = Window.partitionBy(*keys)
    seasonal_df = phase_means_df.select(
        *keys,
        "_phase",
        (F.col("mean") - F.avg("mean").over(series_window)).alias("seasonal"),
        F.count("mean").over(series_window).alias("known_phases"),
    ).where(F.col("known_phases") == period)
    return with_phase_df.join(as_lookup(seasonal_df), [*keys, "_phase"]).select(
        *trend_df.columns,
        "seasonal",
        (observed - trend - F.col("seasonal")).alias("residual"),
    )


def find_seasonal_outliers(
    df: DataFrame,
    series: Series,
    measures: Sequence[str],
    period: int,
    iqr_factor: float = 3.0,
) -> DataFrame:
    """Return readings that are outliers relative to their series' mean at the same seasonal phase.

    The ``threshold`` is ``q3 + iqr_factor * (q3 - q1)`` of the series' absolute residuals.
    """
    keys = list(series.keys)
    probabilities = (0.25, 0.75)
    with_phase_df = df.withColumn("_phase", _phase(series, period))
    phase_means_df = with_phase_df.groupBy(*keys, "_phase").agg(
        *(F.avg(measure).alias(f"{measure}_normal") for measure in measures)
    )
    residuals = {
        measure: F.col(measure) - F.col(f"{measure}_normal") for measure in measures
    }
    abs_residuals = {
        f"{measure}_distance": F.abs(residuals[measure]) for measure in measures
    }
    residuals_df = with_phase_df.join(
        as_lookup(phase_means_df), [*keys, "_phase"]
    ).withColumns(abs_residuals)

    def compute_threshold(measure: str) -> Column:
        quartiles = exact_quantiles(f"{measure}_distance", probabilities)
        return (quartiles[1] + (quartiles[1] - quartiles[0]) * iqr_factor).alias(
            f"{measure}_threshold"
        )

    compressed_df = compress_for_quantiles(
        residuals_df, keys, list(abs_residuals), probabilities
    )
    thresholds_df = compressed_df.groupBy(*keys).agg(*map(compute_threshold, measures))
    readings_df = unpivot_measures(
        residuals_df.join(as_lookup(thresholds_df), keys),
        [*keys, series.time],
        measures,
        lambda name: make_struct(
            value=name, residual=residuals[name], threshold=f"{name}_threshold"
        ),
    )
    return readings_df.where(F.abs("residual") - F.col("threshold") > NOISE_TOLERANCE)


def _phase(series: Series, period: int) -> Column:
    return F.pmod(interval_index(series.time, series.step), F.lit(period))


def _with_trend(df: DataFrame, series: Series, period: int) -> DataFrame:
    """Add ``trend``, a centred moving average computed over overlapping time blocks."""
    half_period = period // 2
    block_duration = series.step * series.block_steps
    overlap = series.step * half_period
    block_ids = F.sequence(
        interval_index(shift_timestamp(series.time, -overlap), block_duration),
        interval_index(shift_timestamp(series.time, overlap), block_duration),
    )
    window = Window.partitionBy(*series.keys, "_span").orderBy(series.time)
    endpoint_sum = F.lag("observed", half_period).over(window) + F.lead(
        "observed", half_period
    ).over(window)
    window_sum = F.sum("observed").over(window.rowsBetween(-half_period, half_period))
    # An even period has no centre row, so the window spans one extra row and gives both endpoints
    # half weight. For any period, the endpoint sum makes the result null for incomplete windows.
    endpoint_discount = 0.5 if period % 2 == 0 else 0.0
    return (
        df.select(
            *series.keys, series.time, "observed", F.explode(block_ids).alias("_span")
        )
        .withColumn("trend", (window_sum - endpoint_sum * endpoint_discount) / period)
        .where(F.col("_span") == interval_index(series.time, block_duration))
        .drop("_span")
    )
