"""Test inventory policy backtests against hand-computed cases and a day-by-day reference implementation."""

import math
import random
from decimal import Decimal

from pyspark.sql.functions import col, when

from stockwright.models import walk_forward
from stockwright.models.trees import RandomForest
from stockwright.operators import backtest
from stockwright.operators.impact import policy_impact
from tests.comparison import assert_tables_equal
from tests.tables import day, make_dataframe, make_sales_row, table, values

REORDER_POINTS_SCHEMA = "sku_id string, reorder_point_units double, safety_stock_units double, supplier_lead_time_days int, moq_units long"
OUTCOME = ["sold_units", "lost_units", "closing_stock_units", "orders_placed"]
TINY_FOREST = RandomForest(trees=2, depth=4)


def run_reorder_backtest(sales_df, reorder_point, safety_stock, lead_time, moq_units):
    reorder_points_df = make_dataframe(
        sales_df.sparkSession,
        REORDER_POINTS_SCHEMA,
        [("S", reorder_point, safety_stock, lead_time, moq_units)],
    )
    return backtest.backtest_reorder_point(
        backtest.backtest_inputs(backtest.recent_series(sales_df), reorder_points_df)
    )


def test_reorder_point_backtest(spark):
    sales_df = table(
        spark,
        "daily_sales",
        [make_sales_row(offset, units) for offset, units in enumerate([3, 7, 3, 3, 6])],
    )
    backtest_df = run_reorder_backtest(sales_df, 6.0, 2.0, 2, 5)
    assert values(backtest_df, *OUTCOME) == [(20, 2, 4, 3)]


def test_order_due_on_missing_day_arrives_on_next_recorded_day(spark):
    sales_df = table(spark, "daily_sales", [make_sales_row(0, 8), make_sales_row(5, 8)])
    backtest_df = run_reorder_backtest(sales_df, 6.0, 2.0, 2, None)
    assert values(backtest_df, *OUTCOME) == [(16, 0, 0, 2)]


def test_fractional_lost_sales_sum_to_whole_units(spark):
    sales_df = table(
        spark, "daily_sales", [make_sales_row(0, 1, site=site) for site in "ABC"]
    )
    backtest_df = run_reorder_backtest(sales_df, 2.0, 0.0, 9, 0)
    impact = policy_impact(sales_df, backtest_df).first()
    assert (
        impact.lost_sales_after_est,
        impact.fill_rate_after_pct,
        impact.improvement_pp,
    ) == (1, 66.67, -33.33)


def test_periodic_review_backtest(spark):
    sales_df = table(
        spark, "daily_sales", [make_sales_row(offset, 3) for offset in range(8)]
    )
    sku_attributes = {
        "base_daily_demand": Decimal(2),
        "assigned_fcs": "F",
        "supplier_lead_time_days": 2,
        "moq_units": 5,
    }
    catalog_df = table(spark, "sku_master", [sku_attributes | {"sku_id": "S"}])
    assert values(
        backtest.backtest_periodic_review(sales_df, catalog_df, opening_days=2),
        *OUTCOME,
    ) == [(21, 3, 0, 2)]


def reference_backtest(weeks):
    stock, open_order = weeks[0]["stock"], None
    for week in weeks:
        site_share = (
            min(week["site_demand"] / week["sku_demand"], 1)
            if week["sku_demand"]
            else 0
        )
        daily_forecast = week["forecast_units"] / 7
        reorder_point = (
            daily_forecast * week["supplier_lead_time_days"]
            + week["safety_stock_units"]
        )
        order_up_to_level = math.ceil(
            site_share * (reorder_point + daily_forecast * 14)
        )
        sold_units = ordered_units = 0
        for day_ordinal, demand in enumerate(
            week["days"], start=week["week_start"].toordinal()
        ):
            if open_order and open_order[0] <= day_ordinal:
                stock, open_order = stock + open_order[1], None
            fulfilled_units = min(stock, demand or 0)
            stock = stock - fulfilled_units
            sold_units = sold_units + fulfilled_units
            if (
                open_order is None
                and stock <= site_share * reorder_point
                and stock < order_up_to_level
            ):
                open_order = (
                    day_ordinal + week["supplier_lead_time_days"],
                    max(order_up_to_level - stock, week["moq_units"] or 0),
                )
                ordered_units += open_order[1]
        yield sold_units, ordered_units, stock


def test_forecast_driven_backtest_matches_daily_reference(spark):
    rng = random.Random(3)
    column_generators = {
        "sku_id string": lambda site, week: "S",
        "fc_id string": lambda site, week: f"F{site:02d}",
        "week_start date": lambda site, week: day(7 * week),
        "days array<long>": lambda site, week: [
            rng.choice([None, *range(-1, 9)]) for _ in range(7)
        ],
        "stock long": lambda site, week: rng.randint(0, 30),
        "demand_units long": lambda site, week: 0,
        "actual_sold_units long": lambda site, week: 0,
        "site_demand long": lambda site, week: rng.choice([0, 10, 50]),
        "sku_demand long": lambda site, week: rng.choice([0, 40, 40, 100]),
        "forecast_units double": lambda site, week: rng.uniform(0, 60),
        "safety_stock_units double": lambda site, week: rng.choice([0.0, 4.5]),
        "supplier_lead_time_days int": lambda site, week: site % 12,
        "moq_units long": lambda site, week: rng.choice([None, 12]),
    }
    site_plans = [
        [
            {
                column_ddl.split()[0]: generate(site, week)
                for column_ddl, generate in column_generators.items()
            }
            for week in (0, 1, 2, 4, 5)[site % 5 :]
        ]
        for site in range(40)
    ]
    plans_df = make_dataframe(
        spark,
        ", ".join(column_generators),
        [week.values() for weeks in site_plans for week in reversed(weeks)],
    )
    actual = values(
        walk_forward.replay_sites(plans_df),
        *walk_forward.OUTCOME_COLUMNS[2:],
        by=["fc_id", "week_start"],
    )
    assert actual == [
        outcome for weeks in site_plans for outcome in reference_backtest(weeks)
    ]


def test_weekly_plan_has_no_leakage_from_current_or_future_weeks(awkward):
    origin = day(7 * 58)
    inflated_columns = {
        column: when(col("date") >= origin, 500).otherwise(col(column))
        for column in ("demand_units", "sold_units", "is_promo_day")
    }
    plans = [
        walk_forward.weekly_plans(
            sales_df, awkward.catalog, awkward.promotions, [origin], TINY_FOREST
        )
        for sales_df in (
            awkward.sales,
            awkward.sales.withColumns(inflated_columns),
            awkward.sales.where(col("date") < origin),
        )
    ]
    assert not plans[0].isEmpty()
    assert_tables_equal(plans[0], plans[1])
    assert_tables_equal(plans[0], plans[2])


def test_missing_weeks_are_treated_as_zero_demand(spark):
    missing_weeks_by_site = {"F": {10, 13, 14}, "G": {10, 14}}
    rows = [
        make_sales_row(
            offset,
            0 if offset // 7 in weeks else 1 + offset % 5,
            site=site,
            closing_stock_units=40,
        )
        for site, weeks in missing_weeks_by_site.items()
        for offset in range(7 * 16)
    ]
    catalog_df = table(
        spark, "sku_master", [{"sku_id": "S", "supplier_lead_time_days": 9}]
    )
    dense_df, sparse_df = (
        walk_forward.walk_forward_policy_backtest(
            table(spark, "daily_sales", sales_rows),
            catalog_df,
            table(spark, "promo_windows", []),
            weeks=4,
        )
        for sales_rows in (rows, [row for row in rows if row["demand_units"]])
    )
    assert_tables_equal(dense_df, sparse_df)
    weeks = values(sparse_df, "demand_units", "closing_stock_units", by="week_start")
    assert len(weeks) == 4 and weeks[2][0] == 0 and weeks[2][1] >= weeks[1][1] > 0


def test_walk_forward_backtest_has_high_fill_rate_and_sales_never_exceed_demand(
    retailer,
):
    weekly_pdf = walk_forward.walk_forward_policy_backtest(
        retailer.sales, retailer.catalog, retailer.promotions, weeks=3
    ).toPandas()
    assert len(weekly_pdf) == 9 and weekly_pdf.week_start.nunique() == 3
    assert (weekly_pdf.replay_sold_units <= weekly_pdf.demand_units).all()
    assert weekly_pdf.replay_sold_units.sum() > 0.9 * weekly_pdf.demand_units.sum()
    assert 0.8 < weekly_pdf.forecast_units.sum() / weekly_pdf.demand_units.sum() < 1.25
