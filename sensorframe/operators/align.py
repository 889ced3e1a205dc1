"""Align and compare series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.series import Series, running_total, total


def pivot_channels(
    readings: DataFrame,
    keys: Sequence[str],
    channel_col: str,
    channel_codes: Mapping[str, object],
) -> DataFrame:
    """Pivot to one row per key, with one column for each channel's mean ``value``.

    ``channel_codes`` maps output column names to channel codes. Unmapped channels get no column.
    """
    channel = F.col(channel_col)
    value = F.col("value")
    return readings.groupBy(*keys).agg(
        *(
            F.avg(F.when(channel == code, value)).alias(name)
            for name, code in channel_codes.items()
        )
    )


def join_and_diff(
    x: DataFrame, y: DataFrame, on: Sequence[str], column: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames and return ``column`` as ``value_x``, ``value_y`` and ``difference``.

    ``how="full"`` keeps timestamps from either side; ``matched`` flags rows present in both.
    """
    left = x.select(*on, F.col(column).alias("value_x"), F.lit(True).alias("_in_x"))
    right = y.select(*on, F.col(column).alias("value_y"), F.lit(True).alias("_in_y"))
    return left.join(right, list(on), how).select(
        *on,
        "value_x",
        "value_y",
        (F.col("value_x") - F.col("value_y")).alias("difference"),
        (F.isnotnull("_in_x") & F.isnotnull("_in_y")).alias("matched"),
    )


def summarize_errors(
    estimates: DataFrame, actuals: DataFrame, on: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compare each estimate's ``value`` with every actual that has the same ``on`` keys.

    Returns ``pairs``, ``bias`` and ``mae``, grouped by the estimates' ``by`` columns. Avoids a
    many-to-many join: with both sides sorted by value, an estimate's errors are derived from the
    running and total counts and sums of the actuals.
    """
    estimate_counts = estimates.groupBy(*on, *by, "value").agg(
        F.count("*").alias("estimates")
    )
    actual_totals = actuals.groupBy(*on, "value").agg(
        F.count("*").alias("truths"), F.sum("value").alias("mass")
    )
    combined = estimate_counts.unionByName(
        actual_totals, allowMissingColumns=True
    ).fillna(0, ["truths", "mass"])
    cumulative = Series(on, time="value", ties=["truths", *by]).annotate(
        combined,
        n=total("truths"),
        n_below=running_total("truths"),
        all_mass=total("mass"),
        mass_below=running_total("mass"),
    )
    errors = cumulative.where("estimates > 0 AND n > 0").selectExpr(
        *by,
        "estimates * n AS pairs",
        "estimates * (value * n_below - mass_below) AS excess",
        "estimates * (all_mass - mass_below - value * (n - n_below)) AS shortfall",
    )
    return errors.groupBy(*by).agg(
        F.sum("pairs").alias("pairs"),
        F.expr("sum(excess - shortfall) / sum(pairs)").alias("bias"),
        F.expr("sum(excess + shortfall) / sum(pairs)").alias("mae"),
    )
