"""Multi-week forecasting and rolling-origin evaluation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stockwright.functions.dates import WEEK
from stockwright.functions.measures import wmape
from stockwright.models.linear import LinearDemandLearner
from stockwright.models.training import Learner
from stockwright.models.trees import RandomForest
from stockwright.operators.features import (
    HOLDOUT_WEEKS,
    LABEL,
    advance_week,
    holdout_split,
)
from stockwright.operators.joins import union_by_name
from stockwright.operators.periods import latest_date
from stockwright.operators.promotions import with_planned_promotions
from stockwright.session import run_concurrently
from stockwright.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    conform_to_schema,
    schema,
)
from stockwright.sources.workspace import materialize, create_local_dataframe

HORIZON_SCHEMA = schema(
    sku_id=TEXT,
    horizon=INT,
    forecast_week=DATE,
    is_promo_week=INT,
    lag_1=DOUBLE,
    forecast_demand_units=DOUBLE,
)
FOLD_SCHEMA = schema(
    fold=INT,
    cutoff_week=DATE,
    train_rows=LONG,
    test_rows=LONG,
    naive_wmape_pct=DOUBLE,
    moving_average_wmape_pct=DOUBLE,
    model_wmape_pct=DOUBLE,
)
# One fold's short stages leave spare capacity for a second. Each running fold holds its model in driver memory.
MAX_CONCURRENT_FOLDS = 2


def multi_week_forecast(
    features: DataFrame,
    promotions: DataFrame,
    weeks: int = 4,
    learner: Learner = LinearDemandLearner(),
) -> DataFrame:
    """Forecast ``weeks`` ahead for the SKUs active in the latest week.

    Forecasting is recursive: each prediction feeds the next week's lags. Promotion flags come from the calendar.
    """
    if features.isEmpty():
        return create_local_dataframe(features.sparkSession, [], HORIZON_SCHEMA)
    model = learner.fit(features)

    current_week = features.where(
        col("week_start") == latest_date(features, "week_start")
    )
    forecasts = []
    for horizon in range(1, weeks + 1):
        next_week = with_planned_promotions(advance_week(current_week), promotions)
        current_week = materialize(
            model.predict(next_week).withColumnRenamed("forecast_units", LABEL)
        )
        forecasts.append(current_week.withColumn("horizon", lit(horizon)))
    column_renames = {"week_start": "forecast_week", LABEL: "forecast_demand_units"}
    return conform_to_schema(
        union_by_name(forecasts).withColumnsRenamed(column_renames), HORIZON_SCHEMA
    )


def rolling_origin_evaluation(
    features: DataFrame,
    folds: int = 4,
    weeks: int = HOLDOUT_WEEKS,
    learner: Learner = RandomForest(),
) -> DataFrame:
    """Compute the WMAPE of both baselines and a retrained model on successive holdouts.

    Fold 1 is the most recent. Folds with an empty training or test set are skipped.
    """
    latest_week = latest_date(features, "week_start")
    tasks = [
        partial(
            _evaluate_fold,
            features,
            fold,
            latest_week - fold * weeks * WEEK,
            weeks,
            learner,
        )
        for fold in range(1, folds + 1)
    ]
    fold_metrics = run_concurrently(features.sparkSession, tasks, MAX_CONCURRENT_FOLDS)
    return create_local_dataframe(
        features.sparkSession, filter(None, fold_metrics), FOLD_SCHEMA
    )


def _evaluate_fold(
    features: DataFrame, fold: int, cutoff: date, weeks: int, learner: Learner
) -> dict | None:
    train, test = holdout_split(
        features.where(col("week_start") <= cutoff + weeks * WEEK), cutoff
    )
    train_rows = train.count()
    if not train_rows or test.isEmpty():
        return None
    predictions = learner.fit(train).predict(test)
    metrics = predictions.agg(
        count("*").alias("test_rows"),
        wmape(LABEL, "lag_1").alias("naive_wmape_pct"),
        wmape(LABEL, "roll_mean_4").alias("moving_average_wmape_pct"),
        wmape(LABEL, "forecast_units").alias("model_wmape_pct"),
    )
    return {
        "fold": fold,
        "cutoff_week": cutoff,
        "train_rows": train_rows,
        **metrics.first().asDict(),
    }
