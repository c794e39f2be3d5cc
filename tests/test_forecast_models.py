"""Tests for the forecast models, evaluated on holdout weeks. Most ensembles are small to keep the tests fast."""

from dataclasses import replace
from datetime import timedelta
from inspect import signature

import numpy as np
import pytest
from pyspark.sql.functions import col, max_by, when

from stockwright.functions.measures import wmape
from stockwright.models import horizons, training
from stockwright.models.linear import LinearDemandLearner
from stockwright.models.selection import (
    CANDIDATE_LEARNERS,
    forecast_holdout,
    select_model,
)
from stockwright.models.trees import (
    GradientBoosting,
    RandomForest,
    build_forecast_training_set,
    histogram_memory_mb,
)
from stockwright.operators.baselines import (
    MOVING_AVERAGE,
    NAIVE,
    baseline_accuracy,
    baseline_next_week_forecast,
)
from stockwright.operators.demand import weekly_demand
from stockwright.operators.features import (
    DEMAND_FEATURES,
    FEATURES,
    LABEL,
    forecast_features,
    holdout_cutoff,
    holdout_split,
)
from stockwright.operators.periods import latest_date
from stockwright.plans.forecasting import forecast_intervals
from stockwright.sources.workspace import materialize
from tests.comparison import assert_tables_equal
from tests.tables import make_sales_row, table, values

SMALL_MODELS = (
    RandomForest(trees=30, depth=8),
    GradientBoosting(trees=25, learning_rate=0.2),
)
TINY_MODELS = (RandomForest(trees=2, depth=3), GradientBoosting(trees=2))


@pytest.fixture(scope="module")
def features(retailer):
    return materialize(
        forecast_features(weekly_demand(retailer.sales), retailer.catalog)
    )


@pytest.fixture(scope="module")
def selection(features):
    return select_model(features, SMALL_MODELS)


def make_constant_demand_features(spark, num_weeks, demand):
    sales = table(
        spark,
        "daily_sales",
        [make_sales_row(7 * week, demand) for week in range(num_weeks)],
    )
    return forecast_features(
        weekly_demand(sales), table(spark, "sku_master", [{"sku_id": "S"}])
    )


def test_both_models_beat_naive_baseline_and_best_is_selected(selection, features):
    ranking = selection.model_comparison().toPandas().set_index("model")
    candidates = ranking.loc[[learner.name for learner in SMALL_MODELS]]
    assert (candidates.wmape_pct < ranking.wmape_pct[NAIVE]).all()
    assert ranking.index[ranking.is_chosen].tolist() == [candidates.wmape_pct.idxmin()]
    assert ranking.sort_values("wmape_pct").error_rank.tolist() == [1, 2, 3, 4]
    for baseline in baseline_accuracy(features).where("level = 'all'").collect():
        assert ranking.wmape_pct[baseline.model] == pytest.approx(baseline.wmape_pct)
        assert (ranking.test_rows == baseline.test_rows).all()


def test_lags_and_rolling_means_dominate_feature_importance(selection):
    importances = selection.feature_importance().toPandas()
    assert sorted(importances.feature) == sorted(
        FEATURES
    ) and importances.position.tolist() == list(range(1, 12))
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )
    assert (
        importances.importance[importances.feature.str.match("lag|roll_mean")].sum()
        > 0.5
    )


def test_holdout_errors_use_rounded_forecast(selection, features):
    holdout = selection.holdout_predictions().toPandas()
    assert len(holdout) == holdout_split(features)[1].count()
    assert (holdout.forecast_units >= 0).all() and (
        holdout.forecast_units == holdout.forecast_units.round(1)
    ).all()
    assert (
        holdout.abs_error == (holdout.demand_units - holdout.forecast_units).abs()
    ).all()


def test_next_week_forecast_covers_baseline_skus_with_similar_total(
    selection, features
):
    forecast = selection.forecast_next_week()
    baseline = baseline_next_week_forecast(features)
    assert_tables_equal(
        forecast.drop("forecast_demand_units"), baseline.drop("forecast_demand_units")
    )
    assert (
        0.5
        < sum(values(forecast, "forecast_demand_units"))
        / sum(values(baseline, "forecast_demand_units"))
        < 2
    )


@pytest.mark.parametrize("learner", TINY_MODELS)
def test_forecasts_are_independent_of_holdout_labels_and_partitioning(
    features, learner
):
    is_holdout = col("week_start") > holdout_cutoff(features)
    perturbed = features.withColumn(
        "demand_units", when(is_holdout, 10**6).otherwise(col("demand_units"))
    )
    assert_tables_equal(
        *[
            forecast_holdout(df, learner).drop("demand_units")
            for df in (features, perturbed.repartition(7))
        ]
    )


def test_subforests_are_distinct_sum_to_tree_count_and_predict_without_shuffle(
    features, capsys
):
    forest = RandomForest(trees=45, depth=2).fit(features)
    forest.predict(features).explain()
    assert "Exchange" not in capsys.readouterr().out
    subforests = forest.members
    assert sum(subforest.getNumTrees for subforest in subforests) == 45
    assert (
        len({tuple(subforest.featureImportances) for subforest in subforests})
        == len(subforests)
        > 1
    )


def add_demand_outlier(features):
    is_outlier = (
        col("sku_id") == features.agg(max_by("sku_id", "roll_mean_8")).first()[0]
    )
    factor = when(is_outlier, 10_000).otherwise(1)
    return features.withColumns(
        {"is_giant": is_outlier}
        | {c: col(c) * factor for c in [*DEMAND_FEATURES, LABEL]}
    )


def test_linear_model_stays_accurate_for_outlier_and_other_skus(features):
    train, test = holdout_split(add_demand_outlier(features))
    errors = (
        LinearDemandLearner()
        .fit(train)
        .predict(test)
        .groupBy("is_giant")
        .agg(wmape(LABEL, "forecast_units"))
        .collect()
    )
    assert len(errors) == 2 and all(error < 50 for _, error in errors)


def test_tree_training_set_preserves_all_rows_and_values(features):
    df = add_demand_outlier(features)
    training_rows = [
        (*row.features, row.label)
        for row in build_forecast_training_set(df).rows.collect()
    ]
    assert sorted(training_rows) == sorted(
        map(tuple, df.select(*FEATURES, LABEL).collect())
    )


def test_default_models_use_documented_hyperparameters(spark):
    subforests = RandomForest().estimators()
    gbt = GradientBoosting().estimator()
    assert (
        sum(subforest.getNumTrees() for subforest in subforests) == 300
        and subforests[0].getSeed() == 42
    )
    param_names = [
        "maxDepth",
        "minInstancesPerNode",
        "featureSubsetStrategy",
        "subsamplingRate",
        "maxBins",
    ]
    assert {
        tuple(map(subforest.getOrDefault, param_names)) for subforest in subforests
    } == {(12, 3, "all", 1.0, 64)}
    param_names = ["lossType", "maxIter", "maxDepth", "stepSize", "seed", "maxBins"]
    assert list(map(gbt.getOrDefault, param_names)) == [
        "squared",
        300,
        3,
        0.05,
        42,
        256,
    ]
    assert CANDIDATE_LEARNERS == (RandomForest(), GradientBoosting())
    assert (
        signature(horizons.rolling_origin_evaluation).parameters["learner"].default
        == RandomForest()
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=26, depth=2, grove_trees=13), GradientBoosting(trees=2)],
)
def test_forecasts_are_independent_of_cluster_size(features, learner):
    learner = replace(learner, lone_task_rows=500)
    conf = features.sparkSession.sparkContext._jsc.sc().conf()
    forecasts = []
    try:
        for cores in (2, 40):
            conf.set("spark.default.parallelism", str(cores))
            assert features.sparkSession.sparkContext.defaultParallelism == cores
            forecasts.append(forecast_holdout(features, learner))
    finally:
        conf.remove("spark.default.parallelism")
    assert_tables_equal(*forecasts)


def test_default_forest_beats_naive_baseline(features):
    assert features.select("sku_id").distinct().count() >= 100
    (error,) = (
        forecast_holdout(features, RandomForest())
        .agg(wmape(LABEL, "forecast_units"))
        .first()
    )
    assert error < holdout_split(features)[1].agg(wmape(LABEL, "lag_1")).first()[0]


def test_histogram_memory_affects_job_count_but_not_forecasts(spark, features):
    forecasts, job_counts = [], []
    for memory_mb in (1, 64):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"forest in {memory_mb} MB"
        )
        forecasts.append(
            forecast_holdout(
                features, RandomForest(trees=4, depth=7, histogram_mb=memory_mb)
            )
        )
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"forest in {memory_mb} MB"
                )
            )
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] > job_counts[1]
    assert_tables_equal(*forecasts)


def test_histogram_memory_scales_with_row_count_and_is_capped_by_heap():
    assert [
        histogram_memory_mb(num_rows, heap_mb=4096)
        for num_rows in (0, 10**5, 10**6, 2 * 10**6)
    ] == [16, 24, 244, 256]
    assert [histogram_memory_mb(10**6, heap_mb) for heap_mb in (0, 128, 1000)] == [
        1,
        26,
        201,
    ]


def test_partition_count_scales_with_training_set_size():
    assert [
        training.partition_count(num_rows)
        for num_rows in (0, 10**4, 10**5, 10**7, 10**10)
    ] == [1, 1, 3, 23, 5000]


@pytest.mark.parametrize("demand", [0, 5])
def test_linear_model_handles_constant_demand(spark, demand):
    forecast = horizons.multi_week_forecast(
        make_constant_demand_features(spark, 12, demand),
        table(spark, "promo_windows", []),
    )
    assert values(forecast, "forecast_demand_units") == [pytest.approx(demand)] * 4


def test_zero_demand_ties_are_broken_by_declaration_order(spark):
    result = select_model(make_constant_demand_features(spark, 30, 0), TINY_MODELS)
    assert values(
        result.model_comparison(), "model", "wmape_pct", "is_chosen", by="error_rank"
    ) == [
        (NAIVE, None, False),
        (MOVING_AVERAGE, None, False),
        ("Random Forest", None, True),
        ("Gradient Boosting", None, False),
    ]
    assert values(
        result.feature_importance(), "feature", "importance", by="position"
    ) == [(f, 0) for f in FEATURES]


def test_insufficient_history_returns_empty_results(spark):
    short_history = make_constant_demand_features(spark, 16, 5)
    empty_selection = select_model(short_history, TINY_MODELS)
    results = [
        empty_selection.model_comparison(),
        empty_selection.feature_importance(),
        empty_selection.holdout_predictions(),
    ]
    results += [
        empty_selection.forecast_next_week(),
        horizons.rolling_origin_evaluation(short_history),
    ]
    assert all(df.isEmpty() for df in results)


def test_multi_week_forecast_is_recursive(features, retailer):
    predictions = horizons.multi_week_forecast(features, retailer.promotions).toPandas()
    last_week = latest_date(features, "week_start")
    actual = (
        features.where(col("week_start") == last_week)
        .toPandas()
        .set_index("sku_id")
        .sort_index()
    )
    by_horizon = predictions.pivot(
        index="sku_id", columns="horizon", values=["lag_1", "forecast_demand_units"]
    )
    lag = by_horizon["lag_1"]
    forecast = by_horizon["forecast_demand_units"]

    assert (lag[1] == actual.demand_units).all()
    assert all((lag[horizon + 1] == forecast[horizon]).all() for horizon in (1, 2, 3))
    assert (forecast >= 0).all(axis=None) and (
        forecast.sum() / actual.roll_mean_4.sum()
    ).between(0.5, 2).all()
    promo_windows = retailer.promotions.collect()
    for horizon, week, is_promo in (
        predictions[["horizon", "forecast_week", "is_promo_week"]]
        .drop_duplicates()
        .values
    ):
        assert week == last_week + timedelta(weeks=horizon)
        assert is_promo == any(
            w.start_date <= week + timedelta(days=6) and w.end_date >= week
            for w in promo_windows
        )


def test_model_beats_naive_baseline_in_rolling_origin_evaluation(features):
    folds = horizons.rolling_origin_evaluation(
        features, learner=RandomForest(trees=8, depth=8)
    ).toPandas()
    pdf = features.toPandas()
    assert folds.fold.tolist() == [1, 2, 3, 4]
    assert folds.model_wmape_pct.mean() < folds.naive_wmape_pct.mean()
    for fold in folds.itertuples():
        assert fold.cutoff_week == pdf.week_start.max() - timedelta(weeks=8 * fold.fold)
        test = pdf[
            (pdf.week_start > fold.cutoff_week)
            & (pdf.week_start <= fold.cutoff_week + timedelta(weeks=8))
        ]
        assert (fold.train_rows, fold.test_rows) == (
            (pdf.week_start <= fold.cutoff_week).sum(),
            len(test),
        )
        naive_wmape = (
            100
            * (test.demand_units - test.lag_1).abs().sum()
            / test.demand_units.abs().sum()
        )
        assert fold.naive_wmape_pct == pytest.approx(naive_wmape)


def test_upper_quantiles_meet_target_coverage_and_beat_normal_approximation(
    spark, realistic_folder, features
):
    intervals = forecast_intervals(spark, realistic_folder).toPandas()
    last_week = latest_date(features, "week_start")
    assert (
        (0 <= intervals.forecast_units)
        & (intervals.forecast_units <= intervals.upper_units)
    ).all()

    test = holdout_split(features)[1].toPandas()
    holdout = intervals.merge(test.drop(columns=LABEL), on=["sku_id", "week_start"])
    full_weeks = holdout[holdout.week_start < last_week]
    quantile = full_weeks.target_pct / 100
    z = full_weeks.target_pct.map({98: 2.05, 95: 1.65, 90: 1.28})
    assert (full_weeks.demand_units <= full_weeks.upper_units).mean() == pytest.approx(
        quantile.mean(), abs=0.04
    )

    def pinball_loss(upper):
        return np.maximum(
            quantile * (full_weeks.demand_units - upper),
            (quantile - 1) * (full_weeks.demand_units - upper),
        ).sum()

    assert pinball_loss(full_weeks.upper_units) < pinball_loss(
        full_weeks.roll_mean_4 + z * full_weeks.roll_std_4
    )

    next_week = intervals[intervals.week_start > last_week].merge(
        baseline_next_week_forecast(features).toPandas()
    )
    assert (
        len(holdout) == len(test) == len(intervals) - len(next_week)
        and next_week.demand_units.isna().all()
    )
    assert sorted(next_week.sku_id) == sorted(test.sku_id[test.week_start == last_week])
    assert (
        0.5 < next_week.forecast_units.sum() / next_week.forecast_demand_units.sum() < 2
    )
