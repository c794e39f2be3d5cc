"""Shared model interfaces and training data preparation for MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from stockwright.sources.workspace import enable_checkpoints

MOST_ROWS_IN_A_LONE_TASK = 20_000
MOST_ROWS_PER_TASK = 2_000_000


class Forecaster(Protocol):
    def predict(self, features: DataFrame) -> DataFrame:
        """Add an unrounded, non-negative ``forecast_units`` column to the feature rows."""


class Learner(Protocol):
    def fit(self, features: DataFrame) -> Forecaster:
        """Fit a model on all rows of ``features``, which must not be empty."""


def as_vector(inputs: Sequence[Column | str]) -> Column:
    """Assemble columns into an MLlib ``features`` vector of continuous values. Size metadata saves MLlib a job."""
    metadata = {"ml_attr": {"num_attrs": len(inputs)}}
    return array_to_vector(array(*inputs).cast("array<double>")).alias(
        "features", metadata=metadata
    )


@dataclass(frozen=True)
class TrainingSet:
    """Deterministically partitioned and sorted training rows, with their feature and label expressions."""

    placed: DataFrame
    inputs: Sequence[Column | str]
    label: Column | None
    row_count: int

    @cached_property
    def rows(self) -> DataFrame:
        """The MLlib ``features`` and ``label`` columns, checkpointed because fitting scans them many times."""
        label_cols = (
            [] if self.label is None else [self.label.cast("double").alias("label")]
        )
        return self.placed.select(as_vector(self.inputs), *label_cols).checkpoint()

    def numbers(self) -> DataFrame:
        """Return the features followed by the label as double columns, which are much cheaper than vectors."""
        columns = [
            col(column) if isinstance(column, str) else column
            for column in [*self.inputs, self.label]
        ]
        return self.placed.select(
            [
                column.cast("double").alias(f"_{index}")
                for index, column in enumerate(columns)
            ]
        )


def partition_count(
    row_count: int, lone_task_rows: int = MOST_ROWS_IN_A_LONE_TASK
) -> int:
    """Return the training partition count. MLlib seeds each partition, so this must not depend on the cluster.

    Each task scans its rows and produces a fixed-size aggregate; the square root of the row count balances these costs.
    ``lone_task_rows`` is the number of rows whose scan costs as much as one aggregate.
    """
    balanced_count = math.sqrt(row_count / lone_task_rows)
    return max(1, math.ceil(balanced_count), math.ceil(row_count / MOST_ROWS_PER_TASK))


def build_training_set(
    df: DataFrame,
    inputs: Sequence[Column | str],
    label: Column | None,
    key: Sequence[str],
    lone_task_rows: int = MOST_ROWS_IN_A_LONE_TASK,
) -> TrainingSet:
    """Repartition and sort by ``key`` so the same data and seed produce the same model on any cluster."""
    row_count = df.count()
    enable_checkpoints(df.sparkSession)
    partitioned = df.repartition(
        partition_count(row_count, lone_task_rows), *key
    ).sortWithinPartitions(*key)
    return TrainingSet(partitioned, inputs, label, row_count)
