"""Forecasting stage: predict next week's demand per SKU from weekly history."""

from collections.abc import Sequence

from stockwright.models.selection import CANDIDATE_LEARNERS, select_model
from stockwright.models.trees import TreeLearner
from stockwright.operators.baselines import (
    baseline_accuracy,
    baseline_next_week_forecast,
)
from stockwright.operators.demand import weekly_demand
from stockwright.operators.features import forecast_features, history_features
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.workspace import materialize


def run_forecasting(
    inputs: Inputs,
    results: Results,
    candidates: Sequence[TreeLearner] = CANDIDATE_LEARNERS,
) -> None:
    """Train and compare the candidate models, then publish the best model's forecast and the evaluation results."""
    selection = select_model(
        forecast_features(weekly_demand(inputs.sales), inputs.catalog), candidates
    )
    results.publish(
        next_week_forecast=selection.forecast_next_week(), **selection.evidence()
    )


def run_baseline_forecasting(inputs: Inputs, results: Results) -> None:
    """Publish the moving-average forecast and its accuracy, so that downstream stages can run without a model."""
    features = materialize(
        history_features(weekly_demand(inputs.sales), inputs.catalog)
    )
    results.publish(
        baseline_accuracy=baseline_accuracy(features),
        next_week_forecast=baseline_next_week_forecast(features),
    )
