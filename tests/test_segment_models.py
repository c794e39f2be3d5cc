"""Validate demand clustering and stockout risk against brute-force calculations and held-out weeks."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from stockwright.functions.dates import last_monday
from stockwright.models.patterns import (
    SHARE_COLUMNS,
    demand_pattern_clusters,
    demand_shapes,
)
from stockwright.models.stockout_risk import (
    stockout_risk_model,
    build_weekly_risk_features,
)
from tests.comparison import assert_tables_equal
from tests.tables import (
    HISTORY_DAYS,
    awkward_tables,
    day,
    make_sales_row,
    table,
    values,
)


def test_demand_shapes_are_shares_of_thirteen_four_week_blocks(awkward):
    block_demand = {}
    for row in awkward_tables()["daily_sales"]:
        age_days = (day(HISTORY_DAYS - 1) - row["date"]).days
        if age_days < 364:
            block_demand.setdefault(row["sku_id"], np.zeros(13))[
                12 - age_days // 28
            ] += (row["demand_units"] or 0)
    expected = {
        sku: units.clip(0) for sku, units in block_demand.items() if (units > 0).any()
    }

    shapes = demand_shapes(awkward.sales).collect()
    assert {row.sku_id for row in shapes} == set(expected)
    for row in shapes:
        units = expected[row.sku_id]
        assert (row.demand_units, row.peak_block) == (units.sum(), units.argmax() + 1)
        assert [row[name] for name in SHARE_COLUMNS] == pytest.approx(
            units / units.sum()
        )


def test_clusters_are_compact_and_skus_are_assigned_to_nearest_centroid(retailer):
    shapes = demand_shapes(retailer.sales)
    assignments = (
        demand_pattern_clusters(shapes)
        .join(shapes.select("sku_id", *SHARE_COLUMNS), "sku_id")
        .toPandas()
    )
    points = assignments[SHARE_COLUMNS].to_numpy()
    centroids = assignments.groupby("cluster_id")[SHARE_COLUMNS].mean()
    assigned_sq_dist = (
        (points - centroids.loc[assignments.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )

    assert set(assignments.cluster_id) <= set(range(6))
    assert assignments.squared_distance.to_numpy() == pytest.approx(assigned_sq_dist)
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_fewer_shapes_than_clusters(spark):
    sales = table(
        spark,
        "daily_sales",
        [
            make_sales_row(0, 1, "A"),
            make_sales_row(0, 5, "B"),
            make_sales_row(100, 2, "C"),
        ],
    )
    a, b, c = values(
        demand_pattern_clusters(demand_shapes(sales)), "cluster_id", "squared_distance"
    )
    assert a == b != c and a[1] == c[1] == 0


def test_risk_samples_and_labels_match_brute_force(awkward):
    sales_by_key = {
        (row["date"], row["sku_id"], row["fc_id"]): row
        for row in awkward_tables()["daily_sales"]
    }
    last_day, expected = day(HISTORY_DAYS - 1), {}
    for (monday, sku, site), row in sales_by_key.items():
        if monday.weekday() == 0 and monday >= last_monday(last_day) - timedelta(
            days=56
        ):
            label_dates = [monday + timedelta(days=offset) for offset in range(1, 8)]
            stocked_out = any(
                (sales_by_key.get((date, sku, site), {}).get("lost_sales_units") or 0)
                > 0
                for date in label_dates
            )
            expected[monday, sku, site] = (
                row["closing_stock_units"],
                stocked_out if label_dates[-1] <= last_day else None,
            )

    predictions = stockout_risk_model(awkward.sales, awkward.catalog).collect()
    assert (
        len(predictions) == len(expected)
        and {row[:3]: row[3:5] for row in predictions} == expected
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_features_do_not_leak_future_data(awkward):
    cutoff_filter = col("date") <= day(6 + 7 * 40)
    feature_sets = [
        build_weekly_risk_features(sales, awkward.catalog, awkward.as_of)
        for sales in (awkward.sales, awkward.sales.where(cutoff_filter))
    ]
    assert_tables_equal(
        *[df.where(cutoff_filter).drop("stocked_out") for df in feature_sets]
    )


def test_risk_model_meets_holdout_auc_threshold(retailer):
    predictions = (
        stockout_risk_model(retailer.sales, retailer.catalog)
        .dropna(subset="stocked_out")
        .toPandas()
    )
    positives = predictions.stocked_out.sum()
    negatives = (~predictions.stocked_out).sum()
    rank_sum = predictions.risk.rank()[predictions.stocked_out].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8


@pytest.mark.parametrize(
    ("days", "lost", "risk"), [(20, 0, 0.0), (120, 0, 0.0), (120, 1, 1.0)]
)
def test_risk_model_handles_empty_or_single_class_training_data(
    spark, days, lost, risk
):
    sales = table(
        spark,
        "daily_sales",
        [make_sales_row(offset, 1, lost_sales_units=lost) for offset in range(days)],
    )
    assert set(
        values(stockout_risk_model(sales, table(spark, "sku_master", [])), "risk")
    ) == {risk}
