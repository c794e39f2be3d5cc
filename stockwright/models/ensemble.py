"""A Spark ML model for regression tree ensembles that stores each tree as flat arrays."""

import sys
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score this many rows at a time so both the batch and the tree stay in the CPU cache.
SCORING_BATCH_ROWS = 2**12


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays indexed by node, with the root first.

    A row goes to node ``left``, or to ``left + 1`` if its ``input`` feature exceeds ``threshold``.
    A leaf points to itself and predicts its ``value``.
    """

    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def depth(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        depth, nodes = 0, np.zeros(1, np.intp)
        while len(nodes := self.left[nodes][self.left[nodes] != nodes]):
            depth = depth + 1
            nodes = np.append(nodes, nodes + 1)
        return depth


def _sum_of_trees(trees: Sequence[tuple], vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    predictions = np.zeros(len(vectors))
    for feature, threshold, left, value, depth in trees:
        feature = feature.astype(np.intp)
        left = left.astype(np.intp)
        for batch_start in range(0, len(predictions), SCORING_BATCH_ROWS):
            batch = slice(batch_start, batch_start + SCORING_BATCH_ROWS)
            nodes = left[0] + (values.take(offsets[batch] + feature[0]) > threshold[0])
            for _ in range(depth - 1):
                feature_values = values.take(
                    offsets[batch] + feature.take(nodes, mode="clip")
                )
                nodes = left.take(nodes, mode="clip") + (
                    feature_values > threshold.take(nodes, mode="clip")
                )
            predictions[batch] += value.take(nodes, mode="clip")
    return pa.array(predictions)


class TreeEnsemble(Model, HasPredictionCol, MLReadable, MLWritable):
    """A model that sums its trees' predictions on the ``features`` column. Its API mirrors MLlib's tree ensembles."""

    def __init__(
        self, trees: Sequence[Tree], importances: Sequence[float], prediction_col: str
    ):
        super().__init__()
        self.trees = trees
        self.getNumTrees = len(trees)
        self.featureImportances = DenseVector(importances)
        self._set(predictionCol=prediction_col)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            [(*tree, tree.depth()) for tree in self.trees]
        )

    def predictions(self, features: Column) -> Column:
        """Predict from an array column of features, avoiding the per-row conversion that a vector column needs."""
        broadcast_trees = self._shared_trees

        def predict(vectors: pa.Array) -> pa.Array:
            return _sum_of_trees(broadcast_trees.value, vectors)

        return arrow_udf(predict, "double")(features.cast("array<double>"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), self.predictions(vector_to_array(col("features")))
        )

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: TreeEnsemble):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        extra_metadata = {
            "importances": self.model.featureImportances.toArray().tolist()
        }
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, extra_metadata
        )
        columns = {
            name: [getattr(tree, name) for tree in self.model.trees]
            for name in Tree._fields
        }
        tree_table = pa.table({"tree": range(self.model.getNumTrees), **columns})
        self.sparkSession.createDataFrame(tree_table).write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> TreeEnsemble:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tree_table = (
            self.sparkSession.read.parquet(f"{path}/trees")
            .toArrow()
            .sort_by("tree")
            .select(Tree._fields)
        )
        trees = [
            Tree(*[field.values.to_numpy() for field in row])
            for row in zip(*tree_table.columns, strict=True)
        ]
        return TreeEnsemble(
            trees, metadata["importances"], metadata["paramMap"]["predictionCol"]
        )
