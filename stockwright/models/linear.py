"""A linear demand model, for analyses that refit often or must extrapolate beyond the training range."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from stockwright.models.training import as_vector
from stockwright.operators.features import DEMAND_FEATURES, FEATURES, LABEL

# Weekly demand has Poisson-like noise, plus proportional noise of about this fraction of its level.
RELATIVE_NOISE = 0.1
# Systems with a higher condition number are treated as singular.
MAX_CONDITION_NUMBER = 1e10


def _regression_terms() -> list[Column]:
    """Return the features plus demand-promotion interaction terms, since promotion uplift is multiplicative."""
    return [
        *map(col, FEATURES),
        *[F.expr(f"{name} * is_promo_week") for name in DEMAND_FEATURES],
    ]


def _feature_vector() -> Column:
    return as_vector(_regression_terms())


def _sample_weight() -> Column:
    level = F.abs("roll_mean_8") + 1
    return 1 / (level + level * level * RELATIVE_NOISE**2)


@dataclass(frozen=True)
class LinearForecaster:
    model: LinearRegressionModel

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``forecast_units``, unrounded and clipped at zero."""
        predictions = self.model.transform(features.select("*", _feature_vector()))
        return predictions.select(
            *features.columns, greatest("prediction", lit(0.0)).alias("forecast_units")
        )


@dataclass(frozen=True)
class CoefficientForecaster:
    """Equivalent to :class:`LinearForecaster`, but defined by explicit coefficients."""

    intercept: float
    coefficients: Sequence[float]

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``forecast_units``, unrounded and clipped at zero."""
        forecast = sum(
            term * coef
            for term, coef in zip(_regression_terms(), self.coefficients, strict=True)
        )
        return features.withColumn(
            "forecast_units", greatest(forecast + self.intercept, lit(0.0))
        )


@dataclass(frozen=True)
class LinearDemandLearner:
    """Weighted least squares, solved from sufficient statistics computed in a single pass."""

    def fit(self, features: DataFrame) -> LinearForecaster:
        """Fit with inverse-variance weights: noise grows with demand, so high-volume SKUs would otherwise dominate."""
        train = features.select(
            _feature_vector(),
            col(LABEL).cast("double").alias("label"),
            _sample_weight().alias("weight"),
        )
        return LinearForecaster(
            LinearRegression(solver="normal", weightCol="weight").fit(train)
        )

    def fit_before(
        self, features: DataFrame, cutoffs: Sequence[date]
    ) -> dict[date, CoefficientForecaster]:
        """Fit one model per cutoff week in a single pass, each equivalent to :meth:`fit` on all earlier rows.

        Cutoffs without a unique least-squares solution are omitted.
        """
        cutoffs = sorted(cutoffs)
        models = map(
            _solve_least_squares,
            _weighted_gram_matrices(features, cutoffs).cumsum(axis=0),
        )
        return {
            cutoff: model
            for cutoff, model in zip(cutoffs, models, strict=True)
            if model
        }


def _weighted_gram_matrices(features: DataFrame, cutoffs: list[date]) -> np.ndarray:
    """Compute a weighted Gram matrix of (1, terms, label) per cutoff, over the rows in [previous cutoff, cutoff)."""
    exprs = [lit(1), *_regression_terms(), col(LABEL)]
    shape = (len(cutoffs), len(exprs), len(exprs))
    bucket = sum((col("week_start") >= w).cast("int") for w in cutoffs)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            for bucket_id in np.unique(columns[0]):
                rows = columns[:, columns[0] == bucket_id]
                sums[int(bucket_id)] += (rows[2:] * rows[1]) @ rows[2:].T
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    input_cols = [
        expr.cast("double").alias(f"_{i}")
        for i, expr in enumerate([bucket, _sample_weight(), *exprs])
    ]
    train = features.where(col("week_start") < cutoffs[-1])
    totals = np.zeros(shape)
    partial_sums = train.select(input_cols).mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[cell] = total
    return totals


def _solve_least_squares(sums: np.ndarray) -> CoefficientForecaster | None:
    """Solve the normal equations, or return ``None`` if singular. Zero-variance terms get a coefficient of zero."""
    if not sums[0, 0]:
        return None
    means = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    covariance = second_moments - np.outer(means, means)
    nonconstant = np.flatnonzero(
        (covariance.diagonal() > second_moments.diagonal() / MAX_CONDITION_NUMBER)[:-1]
    )
    std = np.sqrt(covariance.diagonal()[nonconstant])
    correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(std, std)
    if not len(nonconstant) or np.linalg.cond(correlation) > MAX_CONDITION_NUMBER:
        return None
    coefficients = np.zeros(len(means) - 1)
    coefficients[nonconstant] = (
        np.linalg.solve(correlation, covariance[nonconstant, -1] / std) / std
    )
    return CoefficientForecaster(
        float(means[-1] - means[:-1] @ coefficients), coefficients.tolist()
    )
