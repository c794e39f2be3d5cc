"""Test that trees trained on binned blocks match MLlib's in far fewer passes. All data is synthetic."""

import random

import numpy as np
import pytest

from stockwright.models import bagging
from stockwright.models.binning import binned
from stockwright.models.histograms import Block, bootstrap_draws
from stockwright.models.trees import RandomForest, build_forecast_training_set
from stockwright.operators.features import FEATURES
from tests.costs import measure_job_metrics
from tests.tables import day, make_dataframe


@pytest.fixture(scope="module")
def weeks(spark):
    rng, rows = random.Random(5), []
    for row_index in range(3000):
        features = [
            rng.randint(0, 40 * (1 + feature_index % 3))
            for feature_index in range(len(FEATURES))
        ]
        demand = (
            9 * features[0] + features[1] * features[4] // 20 + rng.randint(-99, 99)
        )
        rows.append(
            (
                f"S{row_index % 60}",
                day(7 * (row_index // 60)),
                "Toys",
                demand,
                *features,
            )
        )
    feature_ddl = "".join(f", {name} long" for name in FEATURES)
    return make_dataframe(
        spark,
        f"sku_id string, week_start date, category string, demand_units long{feature_ddl}",
        rows,
    )


def assert_same_model(actual, expected, df):
    actual_preds, expected_preds = (
        model.transform(df).toPandas()[model.getPredictionCol()]
        for model in (actual, expected)
    )
    assert actual_preds.tolist() == pytest.approx(expected_preds.tolist(), abs=1e-6)
    assert list(actual.featureImportances) == pytest.approx(
        expected.featureImportances.toArray().tolist(), abs=1e-9
    )


@pytest.mark.parametrize("lone_task_rows", [10**6, 100])
def test_trees_match_mllib_without_bootstrap(weeks, lone_task_rows):
    (estimator,) = RandomForest(trees=2, depth=7, min_leaf=20).estimators()
    training_set = build_forecast_training_set(weeks, lone_task_rows)
    with binned(
        training_set, estimator.setBootstrap(False).getMaxBins()
    ) as binned_rows:
        assert_same_model(
            bagging.grow_grove(estimator, binned_rows),
            estimator.fit(training_set.rows),
            training_set.rows,
        )


def test_deeper_trees_need_no_extra_spark_jobs(spark, weeks):
    shallow_metrics, deep_metrics = (
        measure_job_metrics(
            spark, RandomForest(trees=3, depth=depth, histogram_mb=64).fit, weeks
        )
        for depth in (2, 12)
    )
    assert deep_metrics.jobs == shallow_metrics.jobs


def test_bootstrap_samples_are_independent_per_tree_and_cover_all_rows():
    row_seeds = np.random.default_rng(1).integers(2**32, size=10**5, dtype=np.uint32)
    block = Block(
        np.zeros((1, len(row_seeds)), np.uint8), np.zeros(len(row_seeds)), row_seeds
    )
    weights = np.array(
        [bootstrap_draws(block, (42, tree_id)) for tree_id in range(30)], float
    )
    assert (
        weights.any(axis=0).all()
        and np.abs(np.corrcoef(weights) - np.eye(30)).max() < 0.02
    )
    assert [weights.mean(), weights.var(), (weights == 0).mean()] == pytest.approx(
        [1, 1, np.exp(-1)], abs=0.01
    )


def test_node_assignment_bounds_rows_per_task():
    nodes = [
        bagging.Node(tree_id, 2, frozenset({(0, tree_id, 0)}), 10**6, tree_id)
        for tree_id in range(100)
    ]
    tasks = bagging.assign_nodes_to_tasks(nodes, least_tasks=2)
    assert [
        node for task in tasks for node_group in task.values() for node in node_group
    ] == nodes
    assert max(map(len, tasks)) * 10**6 <= bagging.MAX_ROWS_PER_TASK + 10**6
