"""Test that training and scoring optimizations preserve results, using synthetic weekly data."""

import threading

import numpy as np
import pytest

from stockwright.jobs.replenishment import ReplenishmentRun
from stockwright.models import training, trees
from stockwright.models.histograms import Layout, amounts
from stockwright.models.horizons import rolling_origin_evaluation
from stockwright.models.selection import select_model
from stockwright.models.trees import GradientBoosting, RandomForest
from stockwright.operators.baselines import as_next_week_forecast
from stockwright.operators.features import FEATURES, holdout_split, next_week_features
from tests import test_tree_growth
from tests.comparison import assert_tables_equal
from tests.costs import measure_job_metrics

weeks = test_tree_growth.weeks


@pytest.mark.parametrize("width, words", [(64, 2), (50, 2), (256, 2), (1000, 3)])
def test_packed_features_match_unpacked_histograms_and_splits(width, words):
    rng = np.random.default_rng(3)
    max_bin_ids = [width - 1, width - 1, 0, width - 1, 11, 1]
    layout = Layout.of(max_bin_ids, width)
    nodes = []
    expected = []
    for num_rows in (0, 7, 70_000, 300):
        bins, labels = [
            rng.integers(max_bin_id + 1, size=num_rows) for max_bin_id in max_bin_ids
        ], rng.integers(-9, 99, num_rows)
        nodes.append((layout.pack(bins), amounts(labels)))
        expected.append(
            [
                np.bincount(bin_ids, None, width)
                + 1j * np.bincount(bin_ids, labels, width)
                for bin_ids in bins
            ]
        )
        node_mask = layout.reaching(
            layout.pack(bins), frozenset({(0, 20, 1), (1, 30, 0), (4, 5, 1)})
        )
        assert np.array_equal(
            node_mask, (bins[0] > 20) & (bins[1] <= 30) & (bins[4] > 5)
        )
    assert len(nodes[0][0]) == words and np.array_equal(layout.count(nodes), expected)


def test_folds_train_concurrently_on_their_own_training_sets(weeks):
    barrier = threading.Barrier(2, timeout=120)
    train_row_counts = []

    class BarrierLearner:
        def fit(self, train_df):
            barrier.wait()
            train_row_counts.append(train_df.count())
            return RandomForest(trees=1, depth=1).fit(train_df)

    folds = rolling_origin_evaluation(
        weeks, folds=2, learner=BarrierLearner()
    ).collect()
    assert [(fold.fold, fold.train_rows, fold.test_rows) for fold in folds] == [
        (1, 2520, 480),
        (2, 2040, 480),
    ]
    assert sorted(train_row_counts) == [2040, 2520]


def test_forest_learns_feature_importances_without_assembling_vectors(
    weeks, monkeypatch
):
    monkeypatch.setattr(
        training,
        "as_vector",
        lambda feature_cols: pytest.fail("the rows were made into vectors"),
    )
    importances = RandomForest(trees=2, depth=3).fit(weeks).importances()
    assert max(importances, key=importances.get) == "lag_1" and sum(
        importances.values()
    ) == pytest.approx(1)


def test_boosting_runs_fewer_spark_jobs_than_tree_levels(spark, weeks):
    single_tree_jobs, multi_tree_jobs = (
        measure_job_metrics(spark, GradientBoosting(trees=num_trees).fit, weeks).jobs
        for num_trees in (1, 21)
    )
    assert multi_tree_jobs - single_tree_jobs < 20 * 2.5


def test_holdout_scoring_from_columns_matches_scoring_from_vectors(weeks, monkeypatch):
    monkeypatch.setattr(
        trees,
        "as_vector",
        lambda feature_cols: pytest.fail("the rows were made into vectors"),
    )
    selection = select_model(weeks, [RandomForest(trees=3, depth=9)])
    (forest,), test_df = selection.model.members, holdout_split(weeks)[1]
    expected = forest.transform(
        test_df.select("sku_id", "week_start", training.as_vector(FEATURES))
    ).collect()
    actual = {row[:2]: row.forecast_units for row in selection.scored.collect()}
    assert len(actual) == 480 and actual == {
        row[:2]: max(row[-1], 0) for row in expected
    }


def test_next_week_forecast_avoids_shuffling_full_history(spark, weeks):
    history_df = weeks.where("sku_id != 'S7'").union(
        weeks.where("sku_id = 'S7'").orderBy("week_start").limit(3)
    )
    selection = select_model(history_df, [RandomForest(trees=2, depth=3)])
    metrics = measure_job_metrics(
        spark, lambda: selection.forecast_next_week().toArrow()
    )
    assert_tables_equal(
        metrics.result,
        as_next_week_forecast(selection.model.predict(next_week_features(history_df))),
    )
    assert len(metrics.result) == 60 and metrics.shuffled_rows < history_df.count() / 2


def test_replenishment_run_trains_and_forecasts_without_assembling_vectors(
    retailer, tmp_path, monkeypatch
):
    for module in training, trees:
        monkeypatch.setattr(
            module,
            "as_vector",
            lambda feature_cols: pytest.fail("the rows were made into vectors"),
        )
    run = ReplenishmentRun(
        retailer,
        str(tmp_path),
        [RandomForest(trees=2, depth=3), GradientBoosting(trees=2)],
    )
    run.run_stage("forecasting")
    forecast_pdf = run.results.read("next_week_forecast").toPandas()
    assert (
        len(forecast_pdf) >= 100
        and forecast_pdf.sku_id.is_unique
        and (forecast_pdf.forecast_demand_units >= 0).all()
    )
    assert run.results.read("model_comparison").count() == 4
