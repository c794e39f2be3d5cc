"""Test queries end to end on small inputs against hand-computed results."""

from datetime import date, datetime, time
from decimal import Decimal

import pytest

from stockwright.operators.policy import PolicySettings
from stockwright.plans.directory import discover_queries
from tests.tables import day, make_sales_row, values, write_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, sales, catalog=(), **tables):
        tables |= {"daily_sales": sales, "sku_master": catalog}
        return discover_queries()[name](
            spark, write_tables(tmp_path_factory.mktemp("case"), tables)
        )

    return run_query


def make_catalog_row(sku="S", price="2.00", lead_time=2, **overrides):
    pricing = {"unit_price": Decimal(price), "unit_cost": Decimal("0.50")}
    return (
        {"sku_id": sku, "category": "Toys", "supplier_lead_time_days": lead_time}
        | pricing
        | overrides
    )


def make_promotion_row(priority, start, end, multiplier):
    return {
        "priority": priority,
        "start_date": day(start),
        "end_date": day(end),
        "multiplier": multiplier,
    }


def test_promotion_tagging_uses_lowest_priority_value_and_inclusive_bounds(run):
    promotions = [
        make_promotion_row(5, 1, 3, 1.5),
        make_promotion_row(2, 3, 3, 3.0),
        make_promotion_row(1, 4, 0, 9.0),
    ]
    tagged_df = run(
        "tag_promotions",
        [make_sales_row(offset, 1) for offset in (0, 1, 3, 3, 4)],
        promo_windows=promotions,
    )
    actual = values(tagged_df, "priority", "promo_multiplier", "promo_flag", by="date")
    assert actual == [
        (None, 1.0, 0),
        (5, 1.5, 1),
        (2, 3.0, 1),
        (2, 3.0, 1),
        (None, 1.0, 0),
    ]


def test_uplift_baseline_uses_non_promo_days_in_prior_four_weeks(run):
    sales = [
        make_sales_row(1, 100),
        make_sales_row(2, 3),
        make_sales_row(20, 50),
        make_sales_row(29, 5),
    ]
    sales += [
        make_sales_row(30, 8),
        make_sales_row(31, 12, sold_units=7),
        make_sales_row(31, None),
    ]
    promotions = [
        make_promotion_row(1, 30, 31, 2.0),
        make_promotion_row(2, 20, 20, 1.1),
    ]
    uplift_df = run(
        "promo_uplift", sales, [make_catalog_row()], promo_windows=promotions
    )
    assert uplift_df.where("priority = 1").collect() == [
        (1, "Toys", 2.0, 10.0, 4.0, 2.5, 75.0)
    ]


def test_sales_validation_counts_each_violation_once(run):
    valid_stock = {"closing_stock_units": 1}
    sales = [
        make_sales_row(0, 1, day_of_week=1, **valid_stock),
        make_sales_row(1, 5, sold_units=3, **valid_stock),
        make_sales_row(1, -1, "X", **valid_stock),
    ]
    audit_df = run(
        "validate_daily_sales",
        sales + [make_sales_row(4, 1, day_of_week=0)] * 3,
        [make_catalog_row()],
    )
    assert audit_df.collect() == [("F", False, 6, 2, 2, 3, 1, 1, 1, 1, 1, 2)]


def test_peak_season_sku_launch_does_not_inflate_seasonal_index(run):
    sales = [
        make_sales_row(0, 10),
        make_sales_row(7, 30),
        make_sales_row(7, 15, "LATE"),
    ]
    seasonal_df = run(
        "seasonal_index_fit", sales, [make_catalog_row(), make_catalog_row("LATE")]
    )
    assert values(seasonal_df, "seasonal_index", by="week_of_year") == pytest.approx(
        [0.5, 1.5], abs=1e-6
    )


def test_revenue_uses_price_effective_on_sale_date(run):
    price_changes = [(2, 1, 23, "5.00"), (1, 1, 23, "7.00"), (3, 2, 0, None)]
    updates = [
        {
            "update_id": update_id,
            "changed_at": datetime.combine(day(offset), time(hour)),
            "is_deleted": not price,
        }
        | {"sku_id": "S", "unit_price": price and Decimal(price)}
        for update_id, offset, hour, price in price_changes
    ]
    revenue_df = run(
        "revenue_at_effective_price",
        [make_sales_row(n, 10**n) for n in range(3)],
        [make_catalog_row()],
        sku_updates=updates,
    )
    assert revenue_df.collect() == [("S", 111, 100, 2.0 + 50.0, 222.0)]


def test_abc_migration_tracks_class_changes(run):
    previous_year = {"DOWN": 70, "GONE": 20, "UP": 6, "SAME": 4}
    current_year = {"UP": 80, "DOWN": 15, "NEW": 3, "SAME": 2}
    sales = [
        make_sales_row(offset, units, sku)
        for offset, units_by_sku in ((0, previous_year), (365, current_year))
        for sku, units in units_by_sku.items()
    ]
    migration_df = run(
        "abc_migration",
        sales,
        [make_catalog_row(sku) for sku in previous_year | current_year],
    )
    assert values(
        migration_df, "previous_class", "current_class", "current_rank", "movement"
    ) == [
        ("A", "B", 2, "down"),
        ("B", None, None, "gone"),
        (None, "C", 3, "new"),
        ("C", "C", 4, "same"),
        ("C", "A", 1, "up"),
    ]


def test_stock_above_three_weeks_of_demand_is_excess(run):
    stock = [
        {"sku_id": sku, "on_hand_units": units}
        for sku, units in (("S", 25), ("S", 25), ("FULL", 42), ("UNSOLD", 6))
    ]
    catalog = [make_catalog_row(sku) for sku in ("S", "FULL", "UNSOLD")]
    excess_df = run(
        "excess_stock",
        [make_sales_row(0, 2), make_sales_row(0, 2, "FULL")],
        catalog,
        inventory_snapshot=stock,
    )
    actual = values(
        excess_df, "sku_id", "target_units", "excess_units", "excess_value", "status"
    )
    assert actual == [("S", 42, 8, 4, "overstocked"), ("UNSOLD", 0, 6, 3, "dead")]


def test_empirical_lead_time_demand_uses_sliding_windows(run):
    sales = [
        make_sales_row(offset, units)
        for offset, units in [
            (0, 1),
            (1, 1),
            (3, 1),
            (4, 1),
            (5, 1),
            (6, 1),
            (7, 9),
            (8, 9),
        ]
    ]
    # Mean 3 and stddev 3.46 give 6 + 1.28 * 3.46 * sqrt(2). The window sums are 2, 1, 1, 2, 2, 2, 10 and 18.
    assert run("empirical_reorder_points", sales, [make_catalog_row()]).collect() == [
        ("S", "C", 12.3, 90, 8, 18, 87.5)
    ]


def test_subtotals_keep_unknown_sites_and_skus(run):
    sales = [
        make_sales_row(0, 10, sold_units=6, lost_sales_units=4),
        make_sales_row(31, 10),
    ]
    sales.append(make_sales_row(0, 5, "X", "Y", sold_units=0, lost_sales_units=5))
    rollup_df = run(
        "fill_rate_rollup",
        sales,
        [make_catalog_row()],
        fulfillment_centers=[{"fc_id": "F", "region": "North"}],
    )
    actual = {
        row[:4]: (row.lost_revenue, row.fill_rate_pct) for row in rollup_df.collect()
    }
    assert len(actual) == 8 and actual["all", None, None, None] == (8, 64)
    assert actual["region", "North", None, None] == (8, 80) and actual[
        "region", None, None, None
    ] == (0, 0)
    assert actual["month", "North", "Toys", date(2024, 1, 1)] == (8, 60)


def test_missing_day_or_null_lost_sales_ends_stockout_episode(run):
    lost_sales = [(0, 1), (1, 2), (1, 2), (3, 4), (4, None), (5, 8)]
    episodes_df = run(
        "stockout_episodes",
        [
            make_sales_row(offset, 9, lost_sales_units=units)
            for offset, units in lost_sales
        ],
        [make_catalog_row()],
    )
    actual = values(
        episodes_df,
        "end_date",
        "duration_days",
        "lost_units",
        "lost_revenue",
        "is_open",
        by="start_date",
    )
    assert actual == [
        (day(1), 2, 3, 6, False),
        (day(3), 1, 4, 8, False),
        (day(5), 1, 8, 16, True),
    ]


def test_service_level_search_stops_at_first_safety_factor_meeting_target(run):
    # Mean and stddev are both 5, so the simulation starts with 5 + 10 * z units and must fill 9 of 10 units of demand.
    result_df = run(
        "service_level_search",
        [make_sales_row(0, 10), make_sales_row(1, 0)],
        [make_catalog_row(lead_time=1)],
    )
    assert result_df.collect() == [("S", "C", 90, 0.5, True, 2.5, 7.5, 100.0)]


def test_stock_changes_unexplained_by_sales_are_receipts_or_shrinkage(run):
    closing_stock = {5: 10, 6: 8, 7: 26, 8: 21, 10: 99}
    movements_df = run(
        "stock_movements",
        [
            make_sales_row(offset, 2, closing_stock_units=units)
            for offset, units in closing_stock.items()
        ],
    )
    assert movements_df.collect() == [("S", "F", 3, 1, 20, day(7), 3)]


def test_turnover_averages_stock_per_site_over_non_null_days(run):
    rows = [(0, "F", 6), (0, "F", 6), (1, "F", -2), (2, "F", None), (0, "G", 5)]
    sales = [
        make_sales_row(offset, 4, site=site, closing_stock_units=units)
        for offset, site, units in rows
    ]
    assert run("inventory_turnover", sales, [make_catalog_row()]).collect() == [
        ("S", "Toys", 16, 8.0, 2.0, 6.0)
    ]


@pytest.mark.parametrize("zeros_sent", [False, True])
def test_variability_is_unaffected_by_zero_demand_rows(run, zeros_sent):
    demand_by_sku = {"RARE": {0: 5, 30: 5}, "STEADY": dict.fromkeys(range(20, 60), 5)}
    demand_by_sku |= {"NEW": {57: 5}, "WILD": {1: 1, 9: 1, 40: 99}}
    sales = [
        make_sales_row(7 * week + 6, units_by_week.get(week, 0), sku)
        for sku, units_by_week in demand_by_sku.items()
        for week in range(60)
    ]
    variability_df = run(
        "demand_variability",
        [row for row in sales if zeros_sent or row["demand_units"]],
    )
    assert values(variability_df, "sku_id", "demand_interval", "pattern") == [
        ("NEW", 3, "too new"),
        ("RARE", 52, "intermittent"),
        ("STEADY", 1, "smooth"),
        ("WILD", 26, "lumpy"),
    ]


def test_forecast_bias_excludes_incomplete_week(run):
    bias_df = run(
        "forecast_bias",
        [make_sales_row(offset, 10) for offset in range(7 * 20 + 2)],
        [make_catalog_row()],
    )
    assert values(bias_df, "weeks", "excess_units", "bias") == [(7, 0, "none")] * 2


@pytest.mark.parametrize(
    "settings", [{"stats_days": 0}, {"cuts": (95, 80)}, {"z": {"A": 2.0}}]
)
def test_rejects_invalid_policy_settings(settings):
    with pytest.raises(ValueError):
        PolicySettings(**settings)
