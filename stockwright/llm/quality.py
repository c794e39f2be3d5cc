"""Score text quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

One weight vector over hashed features gives each text a latent score s, and ordered thresholds map it to grades:
P(grade >= g) = sigmoid(s - threshold[g]). Unlike separate classifiers per grade, these probabilities are monotonic in
the grade, so one model can filter a corpus at any grade and confidence.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit

from stockwright.llm.batches import text_batch_slices, to_numpy
from stockwright.llm.columns import text_or_empty, unique_column_name
from stockwright.llm.hashed_text import HashedTexts
from stockwright.llm.labelled import labelled_sample
from stockwright.sources.workspace import materialize

MAX_GRADES = 100
# The sample size is bounded, so a fixed number of tasks per pass is enough. Each returns one partial gradient.
GRADIENT_TASKS = 6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with ascending ``thresholds``, one for each of the sorted ``grades`` after the first."""

    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        grade: str = "grade",
        max_labelled: int = 20_000,
        buckets: int = 2**17,
        penalty: float = 0.1,
        iterations: int = 30,
    ) -> Self:
        """Train on the full text of at most ``max_labelled`` documents with integer grades, where higher is better.

        Minimises the negative log-likelihood plus ``penalty`` times half the squared L2 norm of the weights, using
        L-BFGS with gradients aggregated in Spark. See :func:`labelled_sample` for null and duplicate handling.
        With a single distinct grade, the model always predicts it; with no labels, it predicts grade 0.
        """
        sample_df = labelled_sample(
            docs, ratings, label=grade, key=key, text=text, limit=max_labelled
        )
        counts = dict(sample_df.groupBy("label").count().orderBy("label").collect())
        if len(counts) > MAX_GRADES:
            raise ValueError(
                f"ratings may have {MAX_GRADES} distinct grades, not {len(counts)}"
            )
        grades = list(counts) or [0]
        if len(grades) == 1:
            return cls(grades, np.empty(0), np.zeros(buckets))

        def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in text_batch_slices(batch["text"])
            ):
                levels = np.searchsorted(grades, to_numpy(chunk["label"]))
                yield pa.record_batch(
                    {
                        "level": levels,
                        **HashedTexts.of(chunk["text"], buckets).to_lists(),
                    }
                )

        features_df = materialize(
            sample_df.mapInArrow(
                hash_texts, "level long, buckets array<int>, values array<float>"
            )
        )
        cumulative_probs = np.cumsum(list(counts.values()))[:-1] / sum(counts.values())
        initial_params = _pack_params(
            np.zeros(buckets), np.log(cumulative_probs / (1 - cumulative_probs))
        )
        objective = _make_objective(
            features_df.coalesce(GRADIENT_TASKS), buckets, penalty
        )
        weights, thresholds = _unpack_params(
            minimize(objective, initial_params, iterations), buckets
        )
        return cls(grades, thresholds, weights)

    def score(
        self, docs: DataFrame, min_grade: int, *, text: str = "text"
    ) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of a grade of at least ``min_grade``.

        Null texts and texts without words get the lowest grade with probability 1. Identical texts get identical
        scores, long texts are not truncated, and empty input yields an empty result.
        """
        weights = self.weights

        @arrow_udf("double")
        def compute_latent_scores(texts: pa.Array) -> pa.Array:
            chunks = (
                HashedTexts.of(texts[rows], len(weights))
                for rows in text_batch_slices(texts)
            )
            scores = (
                np.where(
                    chunk.times(np.ones(len(weights))) > 0,
                    chunk.times(weights),
                    -np.inf,
                )
                for chunk in chunks
            )
            return pa.array(np.concatenate(list(scores)))

        latent_col = unique_column_name(docs, "latent_score")
        tail_probs = [
            lit(1.0),
            *[
                1 / (1 + exp(float(threshold) - col(latent_col)))
                for threshold in self.thresholds
            ],
        ]
        grade_steps = np.diff(self.grades, prepend=0).tolist()
        expected_grade = sum(prob * step for prob, step in zip(tail_probs, grade_steps))
        min_grade_prob = next(
            (
                prob
                for grade, prob in zip(self.grades, tail_probs)
                if grade >= min_grade
            ),
            lit(0.0),
        )
        return (
            docs.withColumn(latent_col, compute_latent_scores(text_or_empty(text)))
            .withColumns(
                {"expected_grade": expected_grade, "tail_probability": min_grade_prob}
            )
            .drop(latent_col)
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: int,
        *,
        text: str = "text",
        confidence: float = 0.5,
    ) -> DataFrame:
        """Return the scored rows that reach ``min_grade`` with a probability of at least ``confidence``."""
        return self.score(docs, min_grade, text=text).where(
            col("tail_probability") >= confidence
        )


def ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of zero-based levels and its gradients w.r.t. scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - bounds[levels]
    upper_margin = bounds[levels + 1] - scores
    # Express the difference of two sigmoids as a product for numerical stability far from the thresholds.
    gap = lower_margin + upper_margin
    losses = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-gap))
    )
    grad_lower = np.exp(-np.logaddexp(0, lower_margin)) + 1 / np.expm1(gap)
    grad_upper = -np.exp(-np.logaddexp(0, upper_margin)) - 1 / np.expm1(gap)
    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    return losses.sum(), -grad_lower - grad_upper, grad_bounds[1:-1]


def minimize(objective: Objective, params: np.ndarray, iterations: int) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980) with backtracking line search on a function that returns its value and gradient."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1]
            if history
            else (gradient, gradient * max(np.linalg.norm(gradient), 1))
        )
        step *= param_delta @ grad_delta / max(grad_delta @ grad_delta, 1e-300)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while -(gradient @ step) > 1e-6 * max(abs(value), 1):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 4
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _pack_params(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Concatenate the weights, the first threshold and the log gaps. Using log gaps keeps the thresholds ordered."""
    return np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])


def _unpack_params(params: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return params[:buckets], np.cumsum(
        [params[buckets], *np.exp(params[buckets + 1 :])]
    )


def _make_objective(features_df: DataFrame, buckets: int, penalty: float) -> Objective:
    """Build a function of packed parameters that computes the regularised loss and gradient in one data pass."""

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = _unpack_params(params, buckets)
        broadcast_weights = features_df.sparkSession.sparkContext.broadcast(weights)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + buckets + len(thresholds))
            for batch in batches:
                features = HashedTexts.from_lists(batch["buckets"], batch["values"])
                scores = features.times(broadcast_weights.value)
                levels = to_numpy(batch["level"])
                loss, grad_scores, grad_thresholds = ordinal_loss(
                    scores, levels, thresholds
                )
                sums += np.concatenate(
                    [
                        [loss],
                        features.transposed_times(grad_scores, buckets),
                        grad_thresholds,
                    ]
                )
            yield pa.record_batch({"sums": [sums.tobytes()]})

        total = sum(
            np.frombuffer(row.sums)
            for row in features_df.mapInArrow(
                compute_partial_sums, "sums binary"
            ).collect()
        )
        broadcast_weights.destroy()
        (loss,), grad_weights, grad_thresholds = np.split(total, [1, 1 + buckets])
        grad_packed = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            [grad_weights + penalty * weights, grad_packed]
        )

    return evaluate
