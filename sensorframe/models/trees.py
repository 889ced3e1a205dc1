"""MLlib tree ensembles, configured for reproducible training on any cluster."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.quantiles import column_quantiles
from sensorframe.operators.scaling import fit_standard, scaled
from sensorframe.workspace import materialize, run_concurrently

# MLlib caches a bagging weight and a node id per row and tree: 8 bytes, or 80 MB per partition.
ROW_TREES_PER_PARTITION = 10_000_000
ROWS_PER_PARTITION = 500_000
# The partition count also sets the parallelism of the best-split search.
MIN_PARTITIONS = 4
# Number of independently trained subforests per forest.
NUM_SUBFORESTS = 8
SEED = 42

# The probability that a bootstrap sample draws a row more often than this is below 1e-14.
MAX_BOOTSTRAP_DRAWS = 16
# Labels further from the median than this multiple of the p1-p99 range are outliers.
OUTLIER_SPAN_FACTOR = 8

# Early stopping: hold out one in VALIDATION_MODULUS rows, and stop boosting once a round's relative
# improvement falls below MIN_IMPROVEMENT.
VALIDATION_MODULUS = 5
MIN_IMPROVEMENT = 0.001


def repartition_deterministically(
    df: DataFrame, row_id: str, n_trees: int = 1, min_partitions: int = MIN_PARTITIONS
) -> DataFrame:
    """Materialise ``df`` with partitioning that depends only on the data and ``n_trees``.

    ``n_trees`` is the number of trees trained at once. MLlib samples per partition, so models would
    otherwise vary with the file layout and cluster. Each partition also shuffles statistics for
    every node, so the partition count is kept to a minimum.
    """
    rows_per_partition = min(ROWS_PER_PARTITION, ROW_TREES_PER_PARTITION // n_trees)
    n_partitions = max(min_partitions, math.ceil(df.count() / rows_per_partition))
    return materialize(
        df.repartition(n_partitions, row_id).sortWithinPartitions(row_id)
    )


def get_subforest_sizes(n_trees: int) -> list[int]:
    """Return the number of trees in each subforest, largest first."""
    if n_trees < 1:
        raise ValueError("A forest needs at least one tree.")
    return [
        len(range(i, n_trees, NUM_SUBFORESTS))
        for i in range(min(n_trees, NUM_SUBFORESTS))
    ]


def repartition_for_forest(df: DataFrame, row_id: str, n_trees: int) -> DataFrame:
    """Apply ``repartition_deterministically``, sized for one subforest at a time.

    Spare cores are used by concurrent subforests rather than by extra partitions.
    """
    return repartition_deterministically(
        df, row_id, max(get_subforest_sizes(n_trees)), min_partitions=1
    )


class LabelGrid(NamedTuple):
    """Quantises labels to integer steps from the median, making sums and sums of squares exact.

    MLlib merges these sums in task completion order. With floating-point error, that order would
    break ties between equally good splits.

    The step is the smallest for which every sum fits in a double's 53-bit significand. Outliers are
    clipped to the grid's bounds, as a single one would otherwise reduce precision for all labels.
    """

    centre: float
    step: float
    reach: int

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> "LabelGrid":
        """Fit the grid to the labels in ``df``, which must be finite and not all equal."""
        count, label_min, label_max = df.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        p01, median, p99 = column_quantiles(df, label, [0.01, 0.5, 0.99])
        half_width = min(
            max(label_max - median, median - label_min),
            OUTLIER_SPAN_FACTOR * (p99 - p01) or math.inf,
        )
        max_steps = math.isqrt((1 << 53) // (MAX_BOOTSTRAP_DRAWS * count))
        return cls(median, half_width / max_steps, max_steps)

    def steps(self, label: str) -> Column:
        """Quantise the label to the nearest grid point."""
        nearest = F.rint((F.col(label) - self.centre) / self.step)
        return F.greatest(F.least(nearest, F.lit(self.reach)), F.lit(-self.reach))

    def restored(self, steps: Column) -> Column:
        """Convert a possibly fractional number of steps back to the label's original scale."""
        return steps * self.step + self.centre


class BoostingResult(NamedTuple):
    """Normalised gain-based feature importances and the validation squared error per round."""

    importances: dict[str, float]
    validation_errors: Sequence[float] = ()


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    row_id: str,
    max_rounds: int,
    depth: int,
) -> BoostingResult:
    """Fit gradient-boosted trees with early stopping on a 20% validation split.

    Rows are split by a hash of ``row_id``. If either split is empty, the model trains on all rows
    for all rounds. Each tree's importances are weighted by its reduction in training squared error,
    because MLlib's own importances ignore the step size. With no gain, importances are uniform.
    """
    if not features:
        return BoostingResult({})
    is_held_out = F.pmod(F.xxhash64(row_id), F.lit(VALIDATION_MODULUS)) == 0
    vector = array_to_vector(F.array(*features))
    dataset = df.select(
        label, vector.alias("features"), is_held_out.alias("is_held_out")
    )
    train_df = dataset.where("NOT is_held_out")
    validation_df = dataset.where("is_held_out")
    booster = GBTRegressor(
        labelCol=label,
        maxIter=max_rounds,
        maxDepth=depth,
        validationTol=MIN_IMPROVEMENT,
        seed=SEED,
    )
    if train_df.isEmpty() or validation_df.isEmpty():
        train_df, model, errors = dataset, booster.fit(dataset), []
    else:
        model = booster.setValidationIndicatorCol("is_held_out").fit(dataset)
        errors = model.evaluateEachIteration(validation_df, "squared")

    variance = train_df.agg(F.var_pop(label)).first()[0]
    loss_reductions = -np.diff(
        [variance, *model.evaluateEachIteration(train_df, "squared")]
    )
    gains = loss_reductions.clip(0) @ [
        tree.featureImportances.toArray() for tree in model.trees
    ]
    importances = (
        gains / gains.sum()
        if gains.any()
        else np.full(len(features), 1 / len(features))
    )
    return BoostingResult(
        dict(zip(features, importances.tolist(), strict=True)), errors
    )


@dataclass(frozen=True)
class Forest:
    """A random forest on standardised features; predicts the mean label if there are no features.

    Scaler parameters are stored in single precision and labels are quantised, so results do not
    depend on summation order.

    Trees are independent, so they are trained in separately seeded subforests (``groves``). If the
    data occupies all cores, subforests train sequentially and only the current one's weights and
    node ids are cached. Smaller datasets train subforests concurrently instead of using more
    partitions, since each partition shuffles a full set of node statistics. The resulting forest is
    the same either way.
    """

    features: Sequence[str]
    scaler: Mapping[str, float]
    low: float | None
    mean: float | None
    high: float | None
    grid: LabelGrid | None = None
    groves: Sequence[RandomForestRegressionModel] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int,
        depth: int,
        min_leaf_rows: int,
        bins: int,
        memory_mb: int,
    ) -> "Forest":
        """Fit a forest to the output of ``repartition_for_forest``, with no missing values allowed.

        Each pass over the data splits as many nodes as can fit their statistics in ``memory_mb``.
        """
        low, mean, high = train_df.agg(F.min(label), F.avg(label), F.max(label)).first()
        if not features or low == high:
            return cls([], {}, low, mean, high)
        scaler_params = fit_standard(train_df, [], features).first().asDict()
        scaler = {
            name: float(np.float32(value)) for name, value in scaler_params.items()
        }
        forest = cls(features, scaler, low, mean, high, LabelGrid.fit(train_df, label))
        make_regressor = partial(
            RandomForestRegressor,
            maxDepth=depth,
            minInstancesPerNode=min_leaf_rows,
            maxBins=bins,
            featureSubsetStrategy="all",
            cacheNodeIds=True,
            maxMemoryInMB=memory_mb,
        )
        # MLlib adds the partition index to the seed, so keep the subforest seeds far apart.
        estimators = [
            make_regressor(
                numTrees=size, seed=SEED + (i << 32), predictionCol=f"_grove_{i}"
            )
            for i, size in enumerate(get_subforest_sizes(n_trees))
        ]
        dataset = forest._with_vectors(train_df).withColumn(
            "label", forest.grid.steps(label)
        )
        fit_jobs = [
            partial(estimator.fit, dataset.select("features", "label"))
            for estimator in estimators
        ]
        spark = train_df.sparkSession
        concurrency = math.ceil(
            spark.sparkContext.defaultParallelism / train_df.rdd.getNumPartitions()
        )
        return replace(forest, groves=run_concurrently(spark, fit_jobs, concurrency))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clipped to the range of the training labels."""
        scored_df = df
        prediction = F.lit(self.mean).cast("double")
        if self.groves:
            scored_df = self._with_vectors(df)
            for subforest in self.groves:
                scored_df = subforest.transform(scored_df)
            tree_counts = {
                subforest.getPredictionCol(): subforest.getNumTrees
                for subforest in self.groves
            }
            weighted_sum = sum(
                F.col(name) * n_trees for name, n_trees in tree_counts.items()
            )
            prediction = self.grid.restored(weighted_sum / sum(tree_counts.values()))
        clipped = F.greatest(F.least(prediction, F.lit(self.high)), F.lit(self.low))
        return scored_df.select(*df.columns, clipped.alias("prediction"))

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        scaler_cols = {name: F.lit(value) for name, value in self.scaler.items()}
        vector = array_to_vector(F.array(*map(scaled, self.features)))
        return df.withColumns(scaler_cols).withColumn("features", vector)
