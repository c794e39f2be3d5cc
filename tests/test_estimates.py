"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_format, desc

from stockwright.functions.dates import week_start
from stockwright.jobs.summaries import StockoutSummaries
from stockwright.operators import estimates
from stockwright.sources.workspace import materialize
from tests.comparison import assert_tables_equal
from tests.tables import day, make_dataframe


def close_to(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


@pytest.fixture(params=["awkward", "more SKUs than a sketch holds"])
def sales(request, spark, awkward):
    if request.param == "awkward":
        return awkward.sales
    return spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-02', int(id % 97)) AS date",
        "concat('S', id % 110017) AS sku_id",
        "concat('F', id % 3) AS fc_id",
        "1L AS lost_sales_units",
    )


def test_sales_profile_approximates_exact_counts(sales):
    sales_pdf = sales.withColumn("period", date_format("date", "yyyy-MM")).toPandas()
    sales_by_period = {"all": sales_pdf, **dict(list(sales_pdf.groupby("period")))}
    profile = estimates.approx_sales_profile(sales).collect()
    assert sorted(row.period for row in profile) == sorted(sales_by_period)
    for actual in profile:
        group = sales_by_period[actual.period]
        exact_counts = [
            group.sku_id.nunique(),
            group.fc_id.nunique(),
            len(group[["sku_id", "fc_id"]].drop_duplicates()),
        ]
        assert actual[1:] == (
            len(group),
            group.date.min(),
            group.date.max(),
            *map(close_to, exact_counts),
        )


def test_estimates_ignore_duplicates_and_row_order(sales):
    duplicated = sales.unionAll(sales).repartition(3)
    assert_tables_equal(
        *[
            estimates.approx_sales_profile(df).drop("row_count")
            for df in (sales, duplicated)
        ]
    )


def test_stockout_reach_from_materialized_summaries_approximates_exact_counts(
    sales, awkward
):
    stockouts = (
        sales.where("lost_sales_units > 0")
        .join(awkward.sites, "fc_id", "left")
        .fillna({"region": "none"})
    )
    stockouts_pdf = stockouts.withColumn("week", week_start()).toPandas()
    reach = estimates.stockout_reach(
        materialize(estimates.stockout_summaries(sales, awkward.sites))
    ).collect()
    assert len(reach) == len(stockouts_pdf[["region", "week"]].drop_duplicates())
    for actual in reach:
        region_pdf = stockouts_pdf[stockouts_pdf.region == (actual.region or "none")]
        week_pdf = region_pdf[region_pdf.week == actual.week_start]
        trailing_pdf = region_pdf[
            region_pdf.week.between(
                actual.week_start - timedelta(weeks=11), actual.week_start
            )
        ]
        exact_counts = week_pdf.sku_id.nunique(), trailing_pdf.sku_id.nunique()
        assert actual[2:] == (
            week_pdf.lost_sales_units.sum(),
            *map(close_to, exact_counts),
        )


def test_incremental_summary_update_matches_full_rebuild(spark, awkward, tmp_path):
    incremental, full_rebuild = (
        StockoutSummaries(spark, f"{tmp_path}/{name}")
        for name in ("stepwise", "at_once")
    )
    incremental.update(awkward.sales.where(col("date") <= day(402)), awkward.sites)
    incremental.update(awkward.sales, awkward.sites, since=day(403))
    full_rebuild.update(awkward.sales, awkward.sites)
    assert_tables_equal(incremental.reach(), full_rebuild.reach())


@pytest.mark.parametrize("tables", ["awkward", "retailer"])
def test_quantile_rank_error_is_within_half_a_percent(request, tables):
    inputs = request.getfixturevalue(tables)
    df = inputs.sales.dropna(subset="demand_units").join(
        inputs.catalog.select("sku_id", "category"), "sku_id"
    )
    df = df.fillna({"category": "none"}).toPandas()
    groups = df.groupby(["category", df.is_promo_day == 1]).demand_units
    quantiles = estimates.approx_demand_quantiles(
        inputs.sales, inputs.catalog
    ).collect()
    assert len(quantiles) == 4 * groups.ngroups
    for actual in quantiles:
        demand = groups.get_group((actual.category or "none", actual.on_promo))
        assert actual.row_count == len(demand) and (demand == actual.demand_units).any()
        assert 100 * (demand <= actual.demand_units).mean() >= actual.quantile_pct - 0.5
        assert 100 * (demand < actual.demand_units).mean() <= actual.quantile_pct + 0.5


REVENUE_DISTRIBUTIONS = {
    "long tail": lambda rng: [int(rng.paretovariate(0.9) * 100) for _ in range(2000)],
    "crowded into one band": lambda rng: [1]
    + [10**9 + rng.randrange(500) for _ in range(2000)],
    "large ties": lambda rng: [
        rng.choice([-5, 0, 100, 100, 250, 9000]) for _ in range(500)
    ],
    "a single SKU": lambda rng: [4200],
}


@pytest.mark.parametrize("spread", REVENUE_DISTRIBUTIONS)
def test_approx_abc_classes_differ_from_exact_only_near_thresholds(spark, spread):
    revenues = [
        Decimal(cents) / 100
        for cents in REVENUE_DISTRIBUTIONS[spread](random.Random(5))
    ]
    revenue_df = make_dataframe(
        spark, "sku_id int, revenue_12m decimal(33,2)", enumerate([*revenues, None])
    )
    positive_revenues = [amount for amount in revenues if amount > 0]
    classified = (
        estimates.approx_abc_classes(revenue_df)
        .orderBy(desc("revenue_12m"), desc("abc_class"))
        .collect()
    )

    labels = [row.abc_class for row in classified]
    assert len(labels) == len(positive_revenues) and labels == sorted(labels)
    for row in classified:
        cum_pct = (
            100
            * sum(amount for amount in positive_revenues if amount >= row.revenue_12m)
            / sum(positive_revenues)
        )
        assert {"A": cum_pct <= 80, "B": 79.5 <= cum_pct <= 95, "C": cum_pct >= 94.5}[
            row.abc_class
        ]
