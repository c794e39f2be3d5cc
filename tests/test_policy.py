"""Hand-calculated test cases for ABC classification, reorder points, allocations and alerts."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, length, lit

from stockwright.operators import (
    alerts,
    classes,
    demand,
    policy,
    revenue,
    service,
    summary,
)
from stockwright.operators.allocation import order_allocation
from stockwright.operators.budget import order_budget_plan
from stockwright.operators.past_alerts import alert_outcomes
from stockwright.operators.policy_history import reorder_points_on
from stockwright.operators.transfers import stock_transfers
from stockwright.sources.schemas import RESULT_SCHEMAS
from stockwright.sources.workspace import materialize, create_local_dataframe
from tests.comparison import assert_tables_equal
from tests.tables import day, make_dataframe, make_sales_row, table, values


def points(spark, skus=("S",), **overrides):
    defaults = {
        "abc_class": "A",
        "avg_daily_demand": 10.0,
        "supplier_lead_time_days": 4,
        "moq_units": 10,
    }
    defaults |= {"safety_stock_units": 20.0, "reorder_point_units": 60.0}
    return create_local_dataframe(
        spark,
        [defaults | overrides | {"sku_id": sku} for sku in skus],
        RESULT_SCHEMAS["reorder_points"],
    )


def stock(spark, **units):
    return table(
        spark,
        "inventory_snapshot",
        [{"sku_id": sku, "on_hand_units": n} for sku, n in units.items()],
    )


def build_alerts(spark, units, forecast=70.0, **overrides):
    forecasts = make_dataframe(
        spark,
        "sku_id string, forecast_demand_units double",
        [(sku, forecast) for sku in units],
    )
    catalog = table(
        spark,
        "sku_master",
        [{"sku_id": sku, "sku_name": "100% {cotton}"} for sku in units],
    )
    return alerts.reorder_alerts(
        points(spark, units, **overrides), stock(spark, **units), forecasts, catalog
    )


@pytest.mark.parametrize(
    ("revenues", "ranks", "in_turn", "with_peers"),
    [
        ([70, 10, 10, 10], [1, 2, 2, 2], "AABC", "ACCC"),
        ([80004, 19996], [1, 2], "AC", "BC"),
        ([80, 15, 5, None], [1, 2, 3, 4], "ABCC", "ABCC"),
        ([5], [1], "C", "C"),
        ([0, 0], [1, 1], "CC", "CC"),
        ([5, -5], [1, 2], "CC", "CC"),
        ([-1, -9], [1, 2], "AC", "AC"),
    ],
)
def test_class_boundaries_and_ties(spark, revenues, ranks, in_turn, with_peers):
    rows = [
        (f"S{n}", "Toys", 1, None if amount is None else Decimal(amount))
        for n, amount in enumerate(revenues)
    ]
    sku_revenue = make_dataframe(
        spark,
        "sku_id string, category string, units_sold_12m long, revenue_12m decimal(33,2)",
        rows,
    )
    assert values(
        classes.abc_classification(sku_revenue), "revenue_rank", "abc_class"
    ) == list(zip(ranks, in_turn))
    assert values(
        classes.abc_classification_peers(sku_revenue, sku_revenue), "abc_class"
    ) == list(with_peers)


@pytest.mark.parametrize(
    ("z", "mean", "deviation", "lead_time", "stepwise", "expected"),
    [
        (2.05, 52.63, 24.39, 5, False, (111.8, 375.0)),
        (1.65, 14.69, 8.05, 3, False, (23.0, 67.1)),
        (1.28, 65.66, 33.64, 4, False, (86.1, 348.8)),
        (1.28, 65.66, 33.64, 4, True, (86.1, 348.7)),
        (2.05, 0.0, 3.0, 1, False, (6.2, 6.2)),
        (1.65, -2.0, 1.0, 1, False, (1.7, -0.4)),
        (1.645, 0.0, 100.0, 1, False, (164.5, 164.5)),
        (2.05, 1e10, 1e9, 16, False, (8.2e9, 1.682e11)),
        (2.05, 5.0, 1.0, 0, False, (0.0, 0.0)),
        (2.05, 5.0, 1.0, -1, False, (None, None)),
        (2.05, None, None, 0, False, (None, None)),
    ],
)
def test_safety_stock_and_reorder_point(
    spark, z, mean, deviation, lead_time, stepwise, expected
):
    schema = "sku_id string, avg_daily_demand double, stddev_daily_demand double, supplier_lead_time_days int"
    stats = make_dataframe(spark, schema, [("S", mean, deviation, lead_time)])
    levels = policy.with_reorder_levels(stats, lit(z), stepwise=stepwise)
    assert values(levels, "safety_stock_units", "reorder_point_units") == [expected]


def test_multi_date_policy_matches_per_date_runs(awkward):
    dates = [day(30), day(380), day(381), day(429)]
    policy_history = materialize(
        reorder_points_on(awkward.sales, awkward.catalog, dates)
    )
    for as_of in dates:
        expected = policy.policy_from_sales(
            awkward.sales.where(col("date") <= as_of), awkward.catalog
        )
        assert_tables_equal(
            policy_history.where(col("as_of") == as_of).drop("as_of"), expected
        )


def test_sku_summary_matches_separate_aggregations_for_past_date(awkward):
    sales = awkward.sales
    catalog = awkward.catalog
    as_of = day(410)
    sku_summary = materialize(summary.sku_summary(sales, as_of))
    stats = demand.demand_stats(sales, as_of=as_of)
    sku_revenue = revenue.sku_revenue(sales, catalog, as_of=as_of)
    assert_tables_equal(summary.demand_stats_from_summary(sku_summary), stats)
    assert_tables_equal(summary.revenue_from_summary(sku_summary, catalog), sku_revenue)
    assert_tables_equal(service.sku_totals(sku_summary), service.sku_totals(sales))
    expected_policy = policy.reorder_points(
        stats, classes.abc_classification(sku_revenue), catalog
    )
    assert_tables_equal(
        policy.policy_from_sales(sales, catalog, as_of), expected_policy
    )


def test_actions_round_half_up_and_alerts_round_half_even(spark):
    overrides = {"avg_daily_demand": 0.0, "safety_stock_units": 12.5}
    assert values(
        policy.reorder_actions(points(spark, **overrides), stock(spark, S=0)),
        "suggested_order_qty",
    ) == [13]
    assert values(
        build_alerts(spark, {"S": 0}, forecast=0.0, **overrides), "suggested_order_qty"
    ) == [12]


def test_urgency_boundaries(spark):
    reorder_alerts = build_alerts(spark, {"A": 19, "B": 20, "C": 40, "D": 60, "E": 61})
    assert values(reorder_alerts, "urgency") == [
        "CRITICAL",
        "HIGH",
        "MEDIUM",
        "MEDIUM",
        "OK",
    ]
    assert values(
        alerts.open_alerts(reorder_alerts, urgency="MEDIUM", k=1), "sku_id", "position"
    ) == [("C", 1)]


def test_alert_message_formats_nulls_as_nan(spark):
    reorder_alerts = build_alerts(
        spark, {"S": 0}, forecast=2.5, avg_daily_demand=0.0, moq_units=None
    )
    assert values(alerts.open_alerts(reorder_alerts), "alert_message") == [
        "[MEDIUM] S (100% {cotton}, nan, Class A): 0 units on hand = nan days of cover vs 4-day lead time."
        " Forecasted demand next week: 2 units. Recommend ordering nan units now."
    ]


@pytest.mark.parametrize(
    ("units", "mean", "shown"),
    [(-1, 100.0, "0.0"), (-(10**9), 0.01, "-100000000000.0")],
)
def test_alert_message_avoids_signed_zero_and_scientific_notation(
    spark, units, mean, shown
):
    (message,) = values(
        alerts.open_alerts(build_alerts(spark, {"S": units}, avg_daily_demand=mean)),
        "alert_message",
    )
    assert f"= {shown} days" in message


@pytest.mark.parametrize(
    ("quantity", "demands", "expected"),
    [
        (10, [1, 1, 1], [4, 3, 3]),
        (7, [0, -5, None], [3, 2, 2]),
        (5, [1, 0, 3, 3], [1, 0, 2, 2]),
        (3, [2] * 40, [1] * 3 + [0] * 37),
    ],
)
def test_allocation_uses_largest_remainder_method(
    spread_spark, quantity, demands, expected
):
    order_rows = [("S", "REORDER NOW", quantity)]
    actions = make_dataframe(
        spread_spark,
        "sku_id string, action string, suggested_order_qty long",
        order_rows,
    )
    sales = table(
        spread_spark,
        "daily_sales",
        [make_sales_row(0, units, site=f"F{n:02d}") for n, units in enumerate(demands)],
    )
    allocated = values(order_allocation(actions, sales), "allocated_units", by="fc_id")
    assert allocated == expected


def test_transfers_match_largest_surplus_to_largest_deficit_within_region(spread_spark):
    on_hand = {"A": 20, "B": 14, "C": 2, "D": 8, "E": 5, "F": 10, "FAR": 99}
    schema = "sku_id string, fc_id string, on_hand_units long, action string"
    rows = [
        ("S", site, units, "REORDER NOW" if units <= 8 else "OK")
        for site, units in on_hand.items()
    ]
    levels = {
        "avg_daily_demand": lit(0.0),
        "safety_stock_units": lit(9.5),
        "reorder_point_units": lit(8.0),
    }
    site_reorder_points = make_dataframe(spread_spark, schema, rows).withColumns(
        levels | {"region": length("fc_id")}
    )
    route_columns = ["from_fc_id", "to_fc_id"]
    transfers = values(
        stock_transfers(site_reorder_points, within=["region"]),
        *route_columns,
        "transfer_units",
        by=route_columns,
    )
    assert transfers == [("A", "C", 8), ("A", "E", 2), ("B", "D", 1), ("B", "E", 3)]


def test_budget_funds_orders_strictly_by_urgency(spark):
    reorder_alerts = build_alerts(
        spark, {"A": 60, "B": 0, "C": 20, "D": 10, "E": 50, "F": 99}
    )
    costs = {
        "A": Decimal("9.00"),
        "B": Decimal("1.00"),
        "C": Decimal("0.50"),
        "D": None,
        "E": Decimal("0.01"),
    }
    catalog = table(
        spark,
        "sku_master",
        [{"sku_id": sku, "unit_cost": cost} for sku, cost in costs.items()],
    )
    plan = order_budget_plan(reorder_alerts, catalog, Decimal("290.00"))
    assert values(plan, "sku_id", "running_value", "is_funded", by="position") == [
        ("B", 200, True),
        ("D", 200, None),
        ("C", 290, True),
        ("A", 1550, False),
        ("E", Decimal("1551.50"), False),
    ]


def test_alert_outcomes_count_only_days_after_check_date(spark):
    def make_history(sku, closing_stock, stockout_day):
        return [
            make_sales_row(
                n,
                10,
                sku,
                closing_stock_units=closing_stock,
                lost_sales_units=3 * (n == stockout_day),
            )
            for n in range(10)
        ]

    sales = table(
        spark,
        "daily_sales",
        make_history("WARNED", 0, 3)
        + make_history("RECOVERED", 0, 2)
        + make_history("MISSED", 99, 9),
    )
    catalog = (
        sales.select("sku_id").distinct().withColumn("supplier_lead_time_days", lit(4))
    )
    outcomes = alert_outcomes(
        sales, table(spark, "sku_master", []).unionByName(catalog, True), checks=1
    )
    assert values(
        outcomes,
        "urgency",
        "sku_checks",
        "stockouts",
        "demand_units",
        "lost_sales_units",
        by="urgency",
    ) == [
        ("CRITICAL", 2, 1, 140, 3),
        ("OK", 1, 1, 70, 3),
    ]
