"""Feature selection by mutual information with the label, pruning highly correlated features.

Spark aggregates the data to one statistic per feature and per feature pair. Only these statistics
are collected to the driver for selection.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.numbers import equal_width_bin_index, finite
from sensorframe.operators.quantiles import column_quantiles
from sensorframe.workspace import run_concurrently

CORRELATION_THRESHOLD = 0.7
MUTUAL_INFORMATION_BINS = 10


class FeatureDecision(NamedTuple):
    """A feature's pruning outcome and round, and the kept feature that replaced it, if any."""

    feature: str
    kept: bool
    round_no: int
    dropped_for: str | None


def compute_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute pairwise Pearson correlations over the ``n`` rows where both columns are finite.

    The correlation is null if either column is constant. ``strong`` flags pairs whose absolute
    correlation exceeds ``threshold``.
    """
    sorted_cols = sorted(columns)
    pairs = list(combinations(sorted_cols, 2))
    indices_sql = ", ".join(
        f"({sorted_cols.index(a)}, {sorted_cols.index(b)})" for a, b in pairs
    )
    moments = (
        df.select(F.array(*map(finite, sorted_cols)).alias("cells"))
        .selectExpr("cells", f"posexplode(array({indices_sql})) AS (pair, place)")
        .selectExpr("pair", "cells[place.col1] AS a", "cells[place.col2] AS b")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.expr("min(a) < max(a) AND min(b) < max(b)").alias("varies"),
            F.covar_pop("a", "b").alias("covariance"),
            (F.stddev_pop("a") * F.stddev_pop("b")).alias("spread"),
        )
    )
    pair_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit([list(pair) for pair in pairs])).alias("pair", "names")
    )
    correlation = F.when(F.col("varies"), F.try_divide("covariance", "spread"))
    return pair_names.join(moments, "pair", "left").select(
        F.get("names", 0).alias("column_a"),
        F.get("names", 1).alias("column_b"),
        F.zeroifnull("n").alias("n"),
        correlation.alias("correlation"),
        F.coalesce(F.abs(correlation) > threshold, F.lit(False)).alias("strong"),
    )


def compute_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    bins: int = MUTUAL_INFORMATION_BINS,
) -> DataFrame:
    """Compute each feature's mutual ``information`` with the label, in nats.

    Uses the ``n`` rows where the feature and label are both finite, with equal-width bins for each.
    """
    values = df.select(
        F.posexplode(F.array(*map(finite, features))).alias("index", "x"),
        finite(label).alias("y"),
    ).dropna()
    bounds = values.groupBy("index").agg(
        *(F.min(axis).alias(f"{axis}_low") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_high") for axis in "xy"),
    )
    bin_cols = [
        equal_width_bin_index(
            F.col(axis), F.col(f"{axis}_low"), F.col(f"{axis}_high"), bins
        ).alias(axis)
        for axis in "xy"
    ]
    # Per feature, the broadcast bounds have one row and the joint counts at most bins ** 2 rows.
    joint_counts = (
        values.join(F.broadcast(bounds), "index").groupBy("index", *bin_cols).count()
    )
    with_marginals = joint_counts.withColumns(
        {
            name: F.sum("count").over(Window.partitionBy("index", *axes))
            for name, axes in {"n": [], "in_x": ["x"], "in_y": ["y"]}.items()
        }
    )
    mutual_info = with_marginals.groupBy("index").agg(
        F.max("n").alias("n"),
        F.expr("sum(count / n * ln((count / in_x) / (in_y / n)))").alias("information"),
    )
    feature_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(features))).alias("index", "feature")
    )
    return feature_names.join(mutual_info, "index", "left").drop("index").fillna(0)


def prune_correlated(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = CORRELATION_THRESHOLD,
) -> list[FeatureDecision]:
    """Greedily keep the most informative feature and drop those strongly correlated with it.

    Repeats until no candidates remain. A dropped feature never causes another to be dropped.
    """
    if len(features) < 2:
        return [FeatureDecision(feature, True, 1, None) for feature in features]
    strong_correlations, mutual_info = run_concurrently(
        df.sparkSession,
        [
            compute_correlations(df, features, threshold).where("strong").collect,
            compute_mutual_information(df, features, label).collect,
        ],
    )
    correlated_pairs = {
        frozenset((pair.column_a, pair.column_b)) for pair in strong_correlations
    }
    # Round so that equal scores tie regardless of summation order. Ties are broken by name.
    scores = {row.feature: round(row.information, 12) for row in mutual_info}
    candidates = sorted(features, key=lambda feature: (-scores[feature], feature))

    decisions, round_no = [], 0
    while candidates:
        best, round_no = candidates.pop(0), round_no + 1
        redundant = [other for other in candidates if {best, other} in correlated_pairs]
        decisions.append(FeatureDecision(best, True, round_no, None))
        decisions += [
            FeatureDecision(feature, False, round_no, best) for feature in redundant
        ]
        candidates = [other for other in candidates if other not in redundant]
    return decisions


def select_features(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = CORRELATION_THRESHOLD,
) -> list[str]:
    """Return the non-constant features that remain after pruning, sorted by name.

    ``df`` must have no missing values. Labels are clipped to the 1st and 99th percentiles before
    computing mutual information, as one outlier could otherwise push all others into a single bin.
    """
    is_varying = df.agg(*(F.min(name) < F.max(name) for name in features)).first()
    non_constant = [
        feature for feature, flag in zip(features, is_varying, strict=True) if flag
    ]
    low, high = map(F.lit, column_quantiles(df, label, [0.01, 0.99]))
    clipped_df = df.withColumn(label, F.least(F.greatest(label, low), high))
    decisions = prune_correlated(clipped_df, non_constant, label, threshold)
    return sorted(decision.feature for decision in decisions if decision.kept)
