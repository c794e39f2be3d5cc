"""Model selection: evaluate candidates on a holdout and forecast next week with the best one."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stockwright.functions.measures import wmape
from stockwright.models.trees import (
    GradientBoosting,
    RandomForest,
    TreeForecaster,
    TreeLearner,
)
from stockwright.operators.baselines import (
    MOVING_AVERAGE,
    NAIVE,
    as_next_week_forecast,
    baseline_predictions,
    round_forecast_units,
)
from stockwright.operators.features import LABEL, holdout_split, next_week_features
from stockwright.operators.joins import bloom_semi_join, union_by_name
from stockwright.session import run_concurrently
from stockwright.sizes import repartition_across_cores
from stockwright.sources.schemas import RESULT_SCHEMAS, SKU_WEEK_KEY
from stockwright.sources.workspace import materialize, create_local_dataframe

CANDIDATE_LEARNERS = (RandomForest(), GradientBoosting())
EVALUATION_OUTPUTS = ("model_comparison", "feature_importance", "holdout_predictions")
PREDICTION_COLUMNS = [*SKU_WEEK_KEY, "category", LABEL, "forecast_units"]


def _empty_predictions(test: DataFrame) -> DataFrame:
    return (
        test.withColumn("forecast_units", lit(0.0))
        .select(PREDICTION_COLUMNS)
        .where(lit(False))
    )


def _fit_and_score(
    learner: TreeLearner, train: DataFrame, test: DataFrame
) -> tuple[TreeForecaster, DataFrame]:
    model = learner.fit(train)
    return model, materialize(model.predict(test).select(PREDICTION_COLUMNS))


def forecast_holdout(features: DataFrame, learner: TreeLearner) -> DataFrame:
    """Forecast the last eight weeks with a model trained on earlier weeks. The result is empty if there are none."""
    train, test = holdout_split(features)
    return (
        _empty_predictions(test)
        if train.isEmpty()
        else _fit_and_score(learner, train, test)[1]
    )


@dataclass(frozen=True)
class ModelSelectionResult:
    """The result of :func:`select_model`. Without training rows, no model is selected and all outputs are empty."""

    features: DataFrame
    ranking: list[dict]
    model: TreeForecaster | None
    scored: DataFrame

    def _result(self, name: str, rows: Sequence[dict]) -> DataFrame:
        return create_local_dataframe(
            self.features.sparkSession, rows, RESULT_SCHEMAS[name]
        )

    def model_comparison(self) -> DataFrame:
        """Return the holdout error and rank of each baseline and model."""
        return self._result("model_comparison", self.ranking)

    def feature_importance(self) -> DataFrame:
        """Return the selected model's feature importances in descending order."""
        importances = (
            sorted(self.model.importances().items(), key=lambda item: -item[1])
            if self.model
            else []
        )
        rows = [
            {"feature": feature, "importance": importance, "position": position}
            for position, (feature, importance) in enumerate(importances, start=1)
        ]
        return self._result("feature_importance", rows)

    def holdout_predictions(self) -> DataFrame:
        """Return the selected model's rounded forecast and absolute error for each holdout SKU-week."""
        rounded = self.scored.withColumn(
            "forecast_units", round_forecast_units(col("forecast_units"))
        )
        return rounded.withColumn(
            "abs_error", F.abs(col(LABEL) - col("forecast_units"))
        )

    def evidence(self) -> dict[str, DataFrame]:
        """Return the evaluation DataFrames, keyed by the names in ``EVALUATION_OUTPUTS``."""
        results = (
            self.model_comparison().coalesce(1),
            self.feature_importance().coalesce(1),
            self.holdout_predictions(),
        )
        return dict(zip(EVALUATION_OUTPUTS, results, strict=True))

    def forecast_next_week(self, exact_features: bool = False) -> DataFrame:
        """Forecast next week's demand per SKU with the selected model, without refitting it."""
        if self.model is None:
            return self._result("next_week_forecast", [])
        # Filter to each SKU's latest week first to avoid shuffling and sorting its earlier rows.
        last_weeks = materialize(
            self.features.groupBy("sku_id").agg(F.max("week_start").alias("week_start"))
        )
        latest = repartition_across_cores(
            materialize(bloom_semi_join(self.features, last_weeks, SKU_WEEK_KEY)),
            "sku_id",
        )
        return as_next_week_forecast(
            self.model.predict(next_week_features(latest, exact_features))
        )


def select_model(
    features: DataFrame, candidates: Sequence[TreeLearner] = CANDIDATE_LEARNERS
) -> ModelSelectionResult:
    """Train the candidates and rank them, along with both baselines, on a holdout of the last eight weeks.

    The best candidate is selected even if a baseline outperforms it. Ties are broken by list order.
    """
    train, test = holdout_split(features)
    if train.isEmpty():
        return ModelSelectionResult(features, [], None, _empty_predictions(test))

    fits = run_concurrently(
        features.sparkSession,
        [partial(_fit_and_score, learner, train, test) for learner in candidates],
    )
    fitted = {model.name: (model, scored) for model, scored in fits}
    predictions = [
        scored.withColumn("model", lit(model.name)) for model, scored in fits
    ]
    ranking = _rank_models(
        union_by_name([baseline_predictions(test), *predictions]),
        [NAIVE, MOVING_AVERAGE, *fitted],
    )
    best_name = next(entry["model"] for entry in ranking if entry["model"] in fitted)
    return ModelSelectionResult(
        features,
        [entry | {"is_chosen": entry["model"] == best_name} for entry in ranking],
        *fitted[best_name]
    )


def _rank_models(predictions: DataFrame, model_order: list[str]) -> list[dict]:
    metrics = predictions.groupBy("model").agg(
        count("*").alias("test_rows"), wmape(LABEL, "forecast_units").alias("wmape_pct")
    )
    ranked = sorted(
        metrics.collect(),
        key=lambda row: (row.wmape_pct or 0.0, model_order.index(row.model)),
    )
    return [
        row.asDict() | {"error_rank": rank} for rank, row in enumerate(ranked, start=1)
    ]
