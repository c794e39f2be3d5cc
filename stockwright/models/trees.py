"""Tree ensembles for weekly demand forecasting, each trained as one global model across all SKUs.

Trees cannot extrapolate beyond the demand of the training rows in a leaf, and they split only at feature
quantiles. Prefer the linear model for a SKU whose demand is far higher than all others.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit

from stockwright.models.bagging import grow_grove
from stockwright.models.binning import binned
from stockwright.models.boosting import boost
from stockwright.models.ensemble import TreeEnsemble
from stockwright.models.training import (
    MOST_ROWS_IN_A_LONE_TASK,
    TrainingSet,
    as_vector,
    partition_count,
    build_training_set,
)
from stockwright.operators.features import FEATURES, LABEL
from stockwright.session import run_concurrently
from stockwright.sizes import heap_mb_per_task
from stockwright.sources.schemas import SKU_WEEK_KEY

# Prevents sub-forest seed collisions between forests with nearby seeds.
SEED_STRIDE = 2**20
# Histograms are copied during the shuffle, so limit them to this fraction of a task's heap.
HISTOGRAM_HEAP_SHARE = 1 / 5
LEAST_HISTOGRAM_MB, MOST_HISTOGRAM_MB = 16, 256
# Each pass scans every row, and more histogram memory means fewer passes. This ratio balances the two costs.
ROWS_PER_HISTOGRAM_MB = 2**12
# Below this heap size per task, fewer sub-forests are trained concurrently.
GROVE_HEAP_MB = 256


def build_forecast_training_set(
    features: DataFrame, lone_task_rows: int = MOST_ROWS_IN_A_LONE_TASK
) -> TrainingSet:
    """Build a training set from the untransformed features and demand label of every row."""
    # Similar rows reach the same tree nodes, so sorting them together improves CPU cache locality.
    return build_training_set(
        features,
        FEATURES,
        col(LABEL),
        ["is_promo_week", "roll_mean_8", *SKU_WEEK_KEY],
        lone_task_rows,
    )


def histogram_memory_mb(task_rows: int, heap_mb: int) -> int:
    """Return histogram memory per task, capped by the heap. Larger tasks get more, to split more nodes per pass."""
    target_mb = min(
        max(task_rows // ROWS_PER_HISTOGRAM_MB, LEAST_HISTOGRAM_MB), MOST_HISTOGRAM_MB
    )
    return min(target_mb, math.floor(heap_mb * HISTOGRAM_HEAP_SHARE) + 1)


@dataclass(frozen=True)
class TreeForecaster:
    """A fitted ensemble that averages its ``members``, weighted by tree count."""

    name: str
    members: Sequence[TreeEnsemble | RandomForestRegressionModel | GBTRegressionModel]

    def _weights(self) -> list[float]:
        tree_counts = [member.getNumTrees for member in self.members]
        return [count / sum(tree_counts) for count in tree_counts]

    def predict(self, features: DataFrame) -> DataFrame:
        """Add an unrounded, non-negative ``forecast_units`` column to the feature rows in a single pass."""
        scored, forecast = features, lit(0.0)
        for member, weight in zip(self.members, self._weights(), strict=True):
            if isinstance(member, TreeEnsemble):
                forecast += member.predictions(array(*FEATURES)) * weight
            else:
                scored = member.transform(
                    scored.withColumn("features", as_vector(FEATURES))
                )
                forecast += col(member.getPredictionCol()) * weight
        return scored.select(
            *features.columns, greatest(forecast, lit(0.0)).alias("forecast_units")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, or all zeros if no tree has a split."""
        gains = np.dot(
            self._weights(),
            [member.featureImportances.toArray() for member in self.members],
        )
        return dict(zip(FEATURES, (gains / (gains.sum() or 1.0)).tolist(), strict=True))


@dataclass(frozen=True)
class RandomForest:
    """Deep trees trained on bootstrap samples, considering all features at every split.

    Training runs in sub-forests of at most ``grove_trees`` trees, each using the full dataset; see :mod:`bagging`.
    ``histogram_mb`` is the per-task memory for subtree histograms and defaults to :func:`histogram_memory_mb`. Raising
    it reduces the passes needed before subtrees fit in their tasks, but never changes the trees. Datasets with more
    than ``lone_task_rows`` rows are split across multiple tasks.
    """

    name: ClassVar[str] = "Random Forest"
    trees: int = 300
    depth: int = 12
    min_leaf: int = 3
    bins: int = 64
    seed: int = 42
    grove_trees: int = 40
    histogram_mb: int | None = None
    lone_task_rows: int = 2**18

    def fit(self, features: DataFrame) -> TreeForecaster:
        """Train the sub-forests concurrently, since each pass runs only one task per partition."""
        spark = features.sparkSession
        training_set = build_forecast_training_set(features, self.lone_task_rows)
        heap_mb = heap_mb_per_task(spark)
        num_partitions = partition_count(training_set.row_count, self.lone_task_rows)
        estimators = self.estimators(
            histogram_memory_mb(training_set.row_count // num_partitions, heap_mb)
        )
        parallelism = spark.sparkContext.defaultParallelism * min(
            heap_mb / GROVE_HEAP_MB, 1
        )
        with binned(training_set, self.bins) as binned_rows:
            fit_jobs = [
                partial(grow_grove, estimator, binned_rows) for estimator in estimators
            ]
            return TreeForecaster(
                self.name,
                run_concurrently(spark, fit_jobs, max(2, math.ceil(parallelism))),
            )

    def estimators(
        self, default_histogram_mb: int = MOST_HISTOGRAM_MB
    ) -> list[RandomForestRegressor]:
        """Return each sub-forest's hyperparameters as an MLlib estimator that trains the same kind of trees."""
        num_subforests = math.ceil(self.trees / self.grove_trees)
        return [
            RandomForestRegressor(
                numTrees=len(range(index, self.trees, num_subforests)),
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy="all",
                maxBins=self.bins,
                cacheNodeIds=True,
                maxMemoryInMB=self.histogram_mb or default_histogram_mb,
                seed=self.seed + index * SEED_STRIDE,
                predictionCol=f"grove_{index}",
            )
            for index in range(num_subforests)
        ]


@dataclass(frozen=True)
class GradientBoosting:
    """Shallow trees, each fitted to the residuals of the previous trees under squared-error loss."""

    name: ClassVar[str] = "Gradient Boosting"
    trees: int = 300
    depth: int = 3
    learning_rate: float = 0.05
    bins: int = 256
    seed: int = 42
    lone_task_rows: int = MOST_ROWS_IN_A_LONE_TASK

    def fit(self, features: DataFrame) -> TreeForecaster:
        """Train the trees sequentially."""
        with binned(
            build_forecast_training_set(features, self.lone_task_rows), self.bins
        ) as binned_rows:
            return TreeForecaster(self.name, [boost(self.estimator(), binned_rows)])

    def estimator(self) -> GBTRegressor:
        """Return the hyperparameters as an MLlib estimator that fits the same model."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxBins=self.bins,
            seed=self.seed,
        )


TreeLearner = RandomForest | GradientBoosting
