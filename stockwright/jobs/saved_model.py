"""Train and persist the forecast model for reuse across runs.

Training takes hundreds of passes over the weekly history, while inference takes one. A week of new sales has little
effect on a model trained on two years of data, so a team can retrain monthly and plan daily.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stockwright.models.selection import (
    CANDIDATE_LEARNERS,
    EVALUATION_OUTPUTS,
    select_model,
)
from stockwright.models.trees import TreeForecaster, TreeLearner
from stockwright.operators.baselines import as_next_week_forecast
from stockwright.operators.demand import weekly_demand
from stockwright.operators.features import (
    category_codes,
    apply_category_codes,
    forecast_features,
    history_features,
    holdout_cutoff,
    next_week_features,
)
from stockwright.session import run_concurrently
from stockwright.sources.folders import HadoopPath
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results

DESCRIPTION = "model.json"


class SavedModel:
    """A directory containing the selected ensemble, the category codes used in training, and the evaluation results.

    Each directory stores one immutable model. Its metadata is written last, so a partially saved model is never used.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.evidence = Results(spark, f"{path}/evidence")
        self._folder = HadoopPath(spark, path)

    def train(
        self, inputs: Inputs, candidates: Sequence[TreeLearner] = CANDIDATE_LEARNERS
    ) -> None:
        """Evaluate the candidates on the holdout set and save the best. The directory must be new or empty."""
        if self._folder.names():
            raise FileExistsError(
                f"{self.path} is not empty; give each model a folder of its own"
            )
        features = forecast_features(weekly_demand(inputs.sales), inputs.catalog)
        selection = select_model(features, candidates)
        if selection.model is None:
            raise ValueError("the sales are too short a history to train on")
        writes = [
            partial(
                PipelineModel(list(selection.model.members)).save,
                f"{self.path}/ensemble",
            ),
            partial(category_codes(features).write.parquet, f"{self.path}/categories"),
            partial(self.evidence.publish, **selection.evidence()),
        ]
        run_concurrently(self.spark, writes)
        (best_learner,) = (
            learner for learner in candidates if learner.name == selection.model.name
        )
        metadata = {
            "model": best_learner.name,
            "settings": repr(best_learner),
            "last_training_week": str(holdout_cutoff(features)),
        }
        self._folder.add_note(DESCRIPTION, metadata)

    def describe(self) -> dict[str, str]:
        """Return the saved metadata: the ``model`` name, ``settings`` and ``last_training_week``."""
        if not self._folder.holds(DESCRIPTION):
            raise FileNotFoundError(
                f"{self.path} holds no finished model; make one with the train command"
            )
        return self._folder.read_note(DESCRIPTION)

    def forecast_next_week(self, sales: DataFrame, catalog: DataFrame) -> DataFrame:
        """Forecast next week's demand per SKU from current sales, including SKUs and categories unseen in training."""
        model = TreeForecaster(
            self.describe()["model"], PipelineModel.load(f"{self.path}/ensemble").stages
        )
        codes = self.spark.read.parquet(f"{self.path}/categories")
        features = apply_category_codes(
            history_features(weekly_demand(sales), catalog), codes
        )
        return as_next_week_forecast(model.predict(next_week_features(features)))

    def run_forecasting(self, inputs: Inputs, results: Results) -> None:
        """Publish the forecasting stage's outputs without training, reusing the model's saved holdout evaluation."""
        forecast = self.forecast_next_week(inputs.sales, inputs.catalog)
        results.publish(
            next_week_forecast=forecast,
            **{name: self.evidence.read(name) for name in EVALUATION_OUTPUTS},
        )
