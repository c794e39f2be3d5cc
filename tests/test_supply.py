"""Test open orders, lead times, lost sales causes, transfers and the supply plan against hand-computed results."""

import math
import random
from decimal import Decimal

from pyspark.sql.functions import lit, spark_partition_id

from stockwright.jobs.supply import run_supply_plan
from stockwright.operators import joins, orders, outlook, supply
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from tests.comparison import assert_tables_equal, compute_expected_result
from tests.tables import day, make_dataframe, order, make_sales_row, table, values

LANES_SCHEMA = "lane_id long, from_fc_id string, to_fc_id string, transit_days int, cost_per_unit decimal(12,2)"


def make_stock_positions(spark, stock_by_site, **overrides):
    """Build one SKU's site positions from (on hand, on order) units, with target level 10 and reorder point 8."""
    stock_df = make_dataframe(
        spark,
        "fc_id string, on_hand_units long, on_order_units long",
        [(site, *units) for site, units in stock_by_site.items()],
    )
    policy = {
        "avg_daily_demand": 0.0,
        "safety_stock_units": 9.5,
        "reorder_point_units": 8.0,
    }
    sku_attrs = {
        "sku_id": "S",
        "abc_class": "A",
        "supplier_lead_time_days": 5,
        "moq_units": 3,
        "unit_cost": 1.5,
    }
    return stock_df.withColumns(
        {name: lit(value) for name, value in (policy | sku_attrs | overrides).items()}
    )


def test_open_orders_are_projected_from_stock_earlier_orders_and_demand(spark):
    order_rows = [
        order(1, 0, None, None),
        order(2, 0, 10, None),
        order(3, 5, 13, 11),
        order(4, 5, 13, None),
    ]
    order_rows += [order(5, 9, 20, None)] * 2 + [
        order(6, 0, 5, 10),
        order(7, 11, 15, None),
        order(8, 0, 12, None, units=0),
    ]
    demand_df = make_dataframe(
        spark,
        "sku_id string, fc_id string, avg_daily_demand double",
        [("S", "F", 2.55)],
    )
    stock_df = table(
        spark,
        "inventory_snapshot",
        [{"sku_id": "S", "fc_id": "F", "on_hand_units": 2}] * 2,
    )
    open_orders_df = orders.open_orders(
        table(spark, "purchase_orders", order_rows), demand_df, stock_df, day(10)
    )
    assert values(open_orders_df, "projected_units", "status", by="order_id") == [
        (None, "undated"),
        (None, "overdue"),
        (-1.1, "expedite"),
        (-1.1, "expedite"),
        (1.05, "on_track"),
    ]


def test_lead_times_are_measured_from_deliveries_only(spark):
    order_rows = [order(1, 0, 3, 2)] * 2 + [order(2, 0, 3, 6)]
    order_rows += [
        order(3, 5, 6, 4),
        order(4, 0, 3, None),
        order(5, 0, 3, 90, units=-1),
    ]
    policy_ddl = "service_level_z double, avg_daily_demand double, stddev_daily_demand double, reorder_point_units double"
    policy_df = make_dataframe(
        spark, f"sku_id string, {policy_ddl}", [("S", 2.0, 4.0, 3.0, 30.0)]
    )
    lead_times_df = orders.measured_lead_times(
        table(spark, "purchase_orders", order_rows),
        policy_df,
        table(spark, "sku_master", []),
    )
    assert lead_times_df.collect() == [("S", 2, 4.0, 2.0, 50.0, None, 30.0, 20.0, 36.0)]


def test_each_stockout_day_has_one_cause(spark):
    sales_df = table(
        spark,
        "daily_sales",
        [
            make_sales_row(offset, 9, lost_sales_units=2**offset)
            for offset in [*range(6), 3]
        ],
    )
    orders_df = table(
        spark,
        "purchase_orders",
        [order(1, 0, 2, 4), order(2, 1, None, 5), order(3, 0, 0, 9, site="G")],
    )
    catalog_df = table(
        spark, "sku_master", [{"sku_id": "S", "unit_price": Decimal("0.50")}]
    )
    causes_df = orders.lost_sales_causes(sales_df, orders_df, catalog_df)
    assert values(
        causes_df, "cause", "stockout_days", "lost_units", "lost_revenue", by="cause"
    ) == [
        ("nothing_on_order", 2, 1 + 32, 16.5),
        ("ordered_too_late", 2, 2 + 16, 9),
        ("supplier_late", 2, 4 + 8, 6),
    ]


def test_unmet_transfer_demand_falls_back_to_next_best_source(spread_spark):
    stock_by_site = {
        "NEAR": (16, 0),
        "FAR": (30, 0),
        "A": (5, 0),
        "B": (2, 1),
        "COVERED": (0, 9),
        "REMOTE": (0, 0),
    }
    lanes = [
        (1, "NEAR", "A", 1, 2),
        (2, "NEAR", "A", 1, 1),
        (3, "NEAR", "B", 1, None),
        (4, "FAR", "B", 5, 3),
    ]
    lanes += [
        (5, "FAR", "COVERED", 0, 1),
        (6, "FAR", "REMOTE", 6, 1),
        (7, "FAR", "REMOTE", -1, 1),
    ]
    lanes += [(8, "REMOTE", "FAR", 1, 1), (9, "FAR", "A", None, 1)]
    transfers_df = supply.lane_transfers(
        make_stock_positions(spread_spark, stock_by_site),
        make_dataframe(spread_spark, LANES_SCHEMA, lanes),
    )
    actual = values(
        transfers_df, "lane_id", "transfer_units", "transfer_cost", by="lane_id"
    )
    assert actual == [(2, 5, 5), (3, 1, None), (4, 6, 18)]


def test_spark_job_count_does_not_scale_with_source_count_for_tied_lanes(spark):
    job_counts = []
    for num_sources in (2, 200):
        stock_by_site = {
            f"{prefix}{n}": (units, 0)
            for n in range(num_sources)
            for prefix, units in (("G", 17), ("T", 3))
        }
        endpoint_exprs = (
            f"concat('G', id div {num_sources}) AS from_fc_id",
            f"concat('T', id % {num_sources}) AS to_fc_id",
        )
        lanes_df = spark.range(num_sources**2).selectExpr(
            "id AS lane_id",
            *endpoint_exprs,
            "1 AS transit_days",
            "1.00 AS cost_per_unit",
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{num_sources} givers"
        )
        transfers = (
            supply.lane_transfers(make_stock_positions(spark, stock_by_site), lanes_df)
            .select(*supply.ROUTE_KEY, "transfer_units")
            .collect()
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"{num_sources} givers"
                )
            )
        )
        assert sorted(transfers) == sorted(
            (f"G{n}", f"T{n}", 7) for n in range(num_sources)
        )
    assert job_counts[1] <= job_counts[0] + 3


def test_transfers_are_unchanged_when_sku_exceeds_task_limit(spark):
    rng = random.Random(3)
    remaining = {
        f"{prefix}{n}": rng.randint(2, 10) for n in range(12) for prefix in "GT"
    }
    stock_by_site = {
        site: (10 + units if site[0] == "G" else 10 - units, 0)
        for site, units in remaining.items()
    }
    routes = rng.sample(
        [(f"G{source}", f"T{dest}") for source in range(12) for dest in range(12)], 70
    )
    lanes = [
        (n, *route, rng.randint(0, 3), rng.randint(1, 3))
        for n, route in enumerate(routes)
    ]
    expected = {}
    for lane_id, source, dest, *_ in sorted(lanes, key=lambda lane: lane[3:]):
        if units := min(remaining[source], remaining[dest]):
            expected[lane_id], remaining[source], remaining[dest] = (
                units,
                remaining[source] - units,
                remaining[dest] - units,
            )
    for limit in (70, 3):
        transfers_df = supply.lane_transfers(
            make_stock_positions(spark, stock_by_site),
            make_dataframe(spark, LANES_SCHEMA, lanes),
            options_per_task=limit,
        )
        assert (
            dict(transfers_df.select("lane_id", "transfer_units").collect()) == expected
        )


def test_salted_join_spreads_skewed_key_across_partitions(spread_spark):
    destinations_df = spread_spark.range(300).selectExpr(
        "id AS sku", "if(id < 290, 'HUB', string(id)) AS to_fc_id"
    )
    lanes_df = spread_spark.range(280, 300).selectExpr(
        "id AS lane", "if(id < 295, 'HUB', string(id)) AS to_fc_id"
    )
    joined_df = joins.salted_join(
        destinations_df, lanes_df, "to_fc_id", pairs_per_task=200
    )
    assert_tables_equal(joined_df, destinations_df.join(lanes_df, "to_fc_id"))
    assert (
        max(
            row_count
            for _, row_count in joined_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 290 * 15 / 2
    )


SITE_POLICY_SCHEMA = (
    "sku_id string, fc_id string, on_hand_units long, avg_daily_demand double, safety_stock_units double, "
    "reorder_point_units double"
)


def test_stock_projection_is_exact_with_promotions_and_receipts(spark):
    sites = [
        ("S", "EXACT", 1, 0.2),
        ("S", "F", 3, 2.0),
        ("S", "RETURNS", -4, -1.0),
        ("NO LEAD", "F", 0, 0.01),
    ]
    policy_df = make_dataframe(
        spark, SITE_POLICY_SCHEMA, [(*site, 0.0, 0.0) for site in sites]
    )
    order_rows = [
        *[order(1, 0, 14, None, 5)] * 2,
        order(2, 0, 10, None),
        order(3, 0, None, None),
        order(4, 0, 15, None),
    ]
    lead_times = [
        {"sku_id": sku, "supplier_lead_time_days": days}
        for sku, days in [("S", 7), ("NO LEAD", -1)]
    ]
    promo_windows = [(1, day(12), day(12), 1.9), (2, day(12), day(13), 1.1)]
    promotions_df = make_dataframe(
        spark,
        "priority long, start_date date, end_date date, multiplier double",
        promo_windows,
    )
    projection_df = outlook.stock_projection(
        policy_df,
        table(spark, "purchase_orders", order_rows),
        table(spark, "sku_master", lead_times),
        promotions_df,
        day(10),
        4,
    )
    assert sorted(projection_df.collect()) == [
        ("NO LEAD", "F", 0, 0, 0.05, 0.05, 0.03, 0, day(11), None),
        ("S", "EXACT", 1, 0, 1, 0, 0, 0, None, None),
        ("S", "F", 3, 5, 10, 5, 5, 3, day(12), day(5)),
        ("S", "RETURNS", 0, 0, 0, 0, 0, 0, None, None),
    ]


def test_early_orders_are_postponed_until_stock_reaches_target_or_cancelled(spark):
    policy_df = make_dataframe(
        spark,
        SITE_POLICY_SCHEMA,
        [("S", "F", 0, 0.1, 0.9, 2.0), ("S", "INCOMPLETE", 0, 1.0, None, None)],
    )
    stock_rows = [
        {"sku_id": "S", "fc_id": site, "on_hand_units": 3}
        for site in ("F", "INCOMPLETE", "IDLE")
    ]
    order_rows = [
        order(9, 0, 5, None, 1),
        order(70_000, 0, None, None, 2),
        order(70_001, 0, 11, None, 33),
    ]
    order_rows += [
        *[order(1, 0, 21, None, 1)] * 2,
        order(2, 0, 21, None, 1),
        order(3, 0, 400, None),
    ]
    order_rows += [
        order(4, 0, 12, None, site="INCOMPLETE"),
        order(5, 0, 12, None, site="IDLE"),
    ]
    order_rows += [order(n, 0, 12, None, sku="UNLISTED") for n in (6, 7)]
    catalog_df = table(
        spark, "sku_master", [{"sku_id": "S", "unit_cost": Decimal("0.50")}]
    )
    rescheduled_df = outlook.order_rescheduling(
        table(spark, "purchase_orders", order_rows),
        policy_df,
        table(spark, "inventory_snapshot", stock_rows),
        catalog_df,
        day(10),
    )
    columns = (
        "order_id",
        "target_units",
        "cover_units",
        "action",
        "new_due_date",
        "order_value",
    )
    assert values(rescheduled_df, *columns, by="order_id") == [
        (1, 3, 38, "postpone", day(371), 0.5),
        (2, 3, 39, "cancel", None, 0.5),
        (5, 0, 3, "cancel", None, 5),
        (70_000, 3, 4, "postpone", day(21), 1),
        (70_001, 3, 6, "postpone", day(41), 16.5),
    ]


def test_purchases_cover_shortfall_after_open_orders_and_transfers(spark):
    stock_by_site = {"A": (1, 2), "B": (8, 0), "C": (9, 0), "D": (14, 0)}
    transfers_df = make_dataframe(
        spark,
        "sku_id string, from_fc_id string, to_fc_id string, transfer_units long",
        [("S", "D", "A", 2)],
    )
    plan_df = supply.supply_plan(
        make_stock_positions(spark, stock_by_site), transfers_df, day(0)
    )
    assert values(
        plan_df,
        "position_units",
        "purchase_units",
        "due_date",
        "purchase_cost",
        by="fc_id",
    ) == [
        (5, 5, day(5), 7.5),
        (8, 3, day(5), 4.5),
        (9, 0, None, 0),
        (12, 0, None, 0),
    ]


def test_supply_job_exhausts_feasible_transfers_and_is_idempotent(
    spark, realistic_folder, tmp_path
):
    inputs = Inputs(spark, realistic_folder)
    results = Results(spark, str(tmp_path))
    for _ in range(2):
        run_supply_plan(inputs, results)
    assert_tables_equal(
        results.read("open_orders"),
        compute_expected_result(realistic_folder, "open_orders"),
    )

    reorder_points = compute_expected_result(
        realistic_folder, "site_reorder_points"
    ).to_pylist()
    policy_by_key = {(row["sku_id"], row["fc_id"]): row for row in reorder_points}
    plan_rows = results.read("supply_plan").collect()
    surplus_keys = set()
    shortage_keys = set()
    assert sorted(row[:2] for row in plan_rows) == sorted(policy_by_key)
    for row in (row for row in plan_rows if row.reorder_point_units is not None):
        policy = policy_by_key[row[:2]]
        target_units = round(
            21 * policy["avg_daily_demand"] + policy["safety_stock_units"], 2
        )
        order_up_to_level = math.ceil(max(target_units, row.reorder_point_units, 0))
        needs_reorder = (
            row.on_hand_units + row.on_order_units <= row.reorder_point_units
        )
        assert row.net_transfer_units >= min(order_up_to_level - row.on_hand_units, 0)
        assert (
            row.net_transfer_units <= 0
            or needs_reorder
            and row.position_units <= order_up_to_level
        )
        if row.on_hand_units + row.net_transfer_units > order_up_to_level:
            surplus_keys.add(row[:2])
        elif needs_reorder and row.position_units < order_up_to_level:
            shortage_keys.add(row[:2])

    lead_times = dict(
        inputs.catalog.select("sku_id", "supplier_lead_time_days").collect()
    )
    for lane in inputs.read("transfer_lanes").where("transit_days >= 0").collect():
        eligible_skus = [
            sku
            for sku, site in shortage_keys
            if site == lane.to_fc_id and lane.transit_days <= lead_times[sku]
        ]
        assert not any((sku, lane.from_fc_id) in surplus_keys for sku in eligible_skus)
    transferred_units = sum(
        row.transfer_units for row in results.read("stock_transfers").collect()
    )
    assert sum(row.net_transfer_units for row in plan_rows) == 0
    assert (
        sum(max(row.net_transfer_units, 0) for row in plan_rows)
        == transferred_units
        > 0
    )
