"""Test that gradient boosting on binned blocks fits the same model as MLlib while reading far less data."""

import pytest

from stockwright.models.trees import GradientBoosting, build_forecast_training_set
from tests import test_tree_growth
from tests.costs import measure_job_metrics

weeks = test_tree_growth.weeks


@pytest.mark.parametrize("lone_task_rows", [10**6, 500])
def test_boosting_matches_mllib_and_reads_under_a_third_of_the_bytes(
    spark, weeks, lone_task_rows
):
    learner = GradientBoosting(trees=12, lone_task_rows=lone_task_rows)
    training_df = build_forecast_training_set(weeks, lone_task_rows).rows
    binned_run = measure_job_metrics(spark, learner.fit, weeks)
    mllib_run = measure_job_metrics(spark, learner.estimator().fit, training_df)
    test_tree_growth.assert_same_model(
        binned_run.result.members[0], mllib_run.result, training_df
    )
    assert binned_run.read_bytes < mllib_run.read_bytes / 3
