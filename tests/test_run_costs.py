"""Performance optimizations in a full planning run do not change its results. All test data is synthetic."""

import numpy as np
import pytest
from pyspark import StorageLevel

from stockwright.jobs.replenishment import STAGES, ReplenishmentRun
from stockwright.models import boosting, isolation
from stockwright.models.binning import binned
from stockwright.models.histograms import amounts
from stockwright.models.trees import GradientBoosting, build_forecast_training_set
from stockwright.operators.demand import weekly_demand
from stockwright.session import TWO_LEVEL_AGGREGATION, many_groups
from stockwright.sources.workspace import computed_once
from tests import test_tree_growth
from tests.comparison import assert_tables_equal
from tests.costs import measure_job_metrics

weeks = test_tree_growth.weeks


def test_full_run_saves_one_sales_scan_over_separate_stages(spark, awkward, tmp_path):
    full_run, staged_run = (
        ReplenishmentRun(awkward, str(tmp_path / name), ())
        for name in ("whole", "parts")
    )
    assert awkward.as_of
    full_metrics = measure_job_metrics(spark, full_run.run)
    staged_metrics = measure_job_metrics(
        spark, lambda: list(map(staged_run.run_stage, STAGES))
    )
    assert (
        staged_metrics.read_rows - full_metrics.read_rows > 0.9 * awkward.sales.count()
    )
    for name in (
        "next_week_forecast",
        "demand_anomalies",
        "anomaly_rate",
        "reorder_alerts",
    ):
        assert_tables_equal(full_run.results.read(name), staged_run.results.read(name))


def test_failed_run_unpersists_cache_and_restores_config(
    spark, awkward, tmp_path, monkeypatch
):
    def get_session_state():
        return weekly_demand(awkward.sales).storageLevel, spark.conf.get(
            TWO_LEVEL_AGGREGATION, None
        )

    def fail_stage(run, stage):
        assert get_session_state() == (StorageLevel.DISK_ONLY, "false")
        raise InterruptedError

    monkeypatch.setattr(ReplenishmentRun, "_execute", fail_stage)
    with pytest.raises(InterruptedError):
        ReplenishmentRun(awkward, str(tmp_path)).run()
    assert get_session_state() == (StorageLevel.NONE, None)


def test_existing_cache_and_config_are_preserved(spark):
    session = spark.newSession()
    session.conf.set(TWO_LEVEL_AGGREGATION, "true")
    df = session.range(3).persist(StorageLevel.MEMORY_ONLY)
    with many_groups(session), computed_once(session.range(3)):
        assert session.conf.get(TWO_LEVEL_AGGREGATION) == "true"
    assert (df.storageLevel, session.conf.get(TWO_LEVEL_AGGREGATION, None)) == (
        StorageLevel.MEMORY_ONLY,
        "true",
    )
    df.unpersist()


def test_boosting_aggregates_all_rows_once_then_only_smaller_child_nodes(
    spark, weeks, monkeypatch
):
    row_count = spark.sparkContext.accumulator(0)

    def amounts_spy(labels):
        row_count.add(len(labels))
        return amounts(labels)

    monkeypatch.setattr(boosting, "amounts", amounts_spy)
    GradientBoosting(trees=11, depth=1).fit(weeks)
    assert 1 < row_count.value / weeks.count() <= 1 + 10 / 2


@pytest.mark.parametrize("depth, min_leaf", [(0, 1), (1, 1), (4, 400)])
def test_shallow_boosted_trees_match_mllib(weeks, depth, min_leaf):
    estimator = (
        GradientBoosting(trees=7, depth=depth)
        .estimator()
        .setMinInstancesPerNode(min_leaf)
    )
    training_set = build_forecast_training_set(weeks, 500)
    with binned(training_set, estimator.getMaxBins()) as binned_rows:
        test_tree_growth.assert_same_model(
            boosting.boost(estimator, binned_rows),
            estimator.fit(training_set.rows),
            training_set.rows,
        )


def test_batched_scoring_matches_per_series_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    lengths = [1, 2, 8, 64, 100, 256, 300]
    series = [
        np.sort(rng.normal(1, 0.3, length).round(decimals))
        for decimals in range(5)
        for length in lengths
    ]
    expected = [
        isolation.outlier_margin(values, 30, 0.06, 42).tolist() for values in series
    ]
    original_score = isolation.isolation_score
    calls = []
    monkeypatch.setattr(
        isolation,
        "isolation_score",
        lambda *args: calls.append(args) or original_score(*args),
    )
    assert [
        margins.tolist() for margins in isolation.outlier_margins(series, 30, 0.06, 42)
    ] == expected
    assert len(calls) == len(lengths)
