"""Test the isolation forest against a reference implementation and check the invariants of its anomaly flags."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.models import anomalies
from stockwright.models.isolation import isolation_score, outlier_margin
from stockwright.operators.demand import weekly_demand
from stockwright.operators.trend import trend_ratio
from stockwright.sources.workspace import materialize
from tests.comparison import assert_tables_equal
from tests.tables import day, make_sales_row, table, values


def average_path_length(size):
    return (
        2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        if size > 2
        else size - 1
    )


def reference_isolation_score(value, series, num_trees, rng):
    sample_size = min(len(series), 256)
    total_path_length = 0
    for _ in range(num_trees):
        node, depth = rng.sample(series, sample_size), 0
        while depth < math.ceil(math.log2(sample_size)) and min(node) < max(node):
            threshold = rng.uniform(min(node), max(node))
            node, depth = [
                x for x in node if (x <= threshold) == (value <= threshold)
            ], depth + 1
        total_path_length += depth + average_path_length(len(node))
    return 2 ** (-total_path_length / num_trees / average_path_length(sample_size))


@pytest.mark.parametrize("count", [8, 100, 400])
def test_scores_match_reference_isolation_forest(count):
    rng = random.Random(count)
    series = sorted(
        [round(rng.gauss(1, 0.2), 2) for _ in range(count - 2)] + [0.0, 4.0]
    )
    scores = isolation_score(np.array(series), trees=3000, seed=1)
    for index in (0, 1, count // 2, count - 2, count - 1):
        assert scores[index] == pytest.approx(
            reference_isolation_score(series[index], series, 1500, rng), abs=0.02
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, math.nextafter(1, 2)]),
        min_size=1,
        max_size=300,
    )
)
def test_equal_values_score_equally_and_contamination_bounds_outlier_count(series):
    series = np.sort(series)
    margins = outlier_margin(series, trees=20, contamination=0.06, seed=42)
    assert np.isfinite(margins).all() and (margins < 0).sum() <= 1 + 0.06 * len(series)
    assert (np.diff(margins)[np.diff(series) == 0] == 0).all()


def test_constant_series_has_no_outliers():
    assert (
        outlier_margin(np.ones(50), trees=200, contamination=0.06, seed=42) == 0
    ).all()


def test_injected_spike_and_drop_rank_highest(spark):
    demand = [100 + week % 5 for week in range(60)]
    demand[20], demand[45] = 900, 2
    sales_df = table(
        spark,
        "daily_sales",
        [
            make_sales_row(7 * week, units, sku)
            for week, units in enumerate(demand)
            for sku in "SX"
        ],
    )
    anomalies_df = anomalies.find_anomalies(
        weekly_demand(sales_df), table(spark, "sku_master", [{"sku_id": "S"}])
    )
    assert values(
        anomalies.top_anomalies(anomalies_df, 2),
        "sku_id",
        "week_start",
        "anomaly_type",
        by="position",
    ) == [
        ("S", day(140), "DEMAND SPIKE"),
        ("S", day(315), "DEMAND DROP"),
    ]


def test_scores_are_independent_of_partitioning_and_other_skus(awkward):
    ratios_df = materialize(trend_ratio(weekly_demand(awkward.sales)))
    scores_df = materialize(anomalies.isolation_scores(ratios_df))
    assert_tables_equal(
        scores_df.drop("anomaly_score", "is_anomaly"), ratios_df.drop("trend_units")
    )
    sku_filter = "sku_id < 'S05'"
    assert_tables_equal(
        scores_df.where(sku_filter),
        anomalies.isolation_scores(ratios_df.where(sku_filter).repartition(7)),
    )


def test_flags_about_six_percent_of_weeks_in_distribution_tails(retailer):
    weekly_df = materialize(weekly_demand(retailer.sales))
    scores_df = materialize(anomalies.isolation_scores(trend_ratio(weekly_df)))
    scores_pdf = scores_df.toPandas()
    q1, q3 = (
        scores_pdf.groupby("sku_id").ratio_to_trend.transform("quantile", quantile)
        for quantile in (0.25, 0.75)
    )
    assert 0.05 <= scores_pdf.is_anomaly.mean() <= 0.08
    assert (
        scores_pdf.ratio_to_trend.between(q1, q3)[scores_pdf.is_anomaly].mean() <= 0.05
    )

    anomalies_df = anomalies.demand_anomalies(scores_df, retailer.catalog)
    counts = (weekly_df.count(), len(scores_pdf), anomalies_df.count())
    assert anomalies.anomaly_rate(anomalies_df, weekly_df).first() == (
        *counts,
        pytest.approx(100 * counts[2] / counts[0]),
    )
