"""Queries for purchase orders, inter-site transfers and the supply plan."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.supply import run_supply_plan
from stockwright.operators import orders, outlook, supply
from stockwright.plans.policy import (
    REORDER_POINTS_SQL,
    SITE_REORDER_POINTS_SQL,
    current_policy,
    site_reorder_points,
)
from stockwright.plans.sql import DISTINCT_SALES, LAST_DAY, scaled_integer_sql, total
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.schemas import cast_decimals_to_double
from stockwright.sources.workspace import create_temp_dir

_VALID_ORDERS_SQL = "SELECT DISTINCT * FROM purchase_orders WHERE ordered_units > 0"


def open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return open purchase orders, flagging those that are overdue or due after the site's projected stockout."""
    inputs = Inputs(spark, folder)
    return orders.open_orders(
        inputs.orders, site_reorder_points(spark, folder), inputs.snapshot, inputs.as_of
    )


OPEN_ORDERS_SQL = f"""
WITH book AS (
    SELECT *, {LAST_DAY} AS today FROM ({_VALID_ORDERS_SQL})
    WHERE order_date <= {LAST_DAY} AND (receipt_date IS NULL OR receipt_date > {LAST_DAY})),
supplied AS (
    SELECT *,
           (SELECT coalesce(sum(on_hand_units), 0) FROM inventory_snapshot s
            WHERE s.sku_id = o.sku_id AND s.fc_id = o.fc_id)
           + (SELECT coalesce(sum(e.ordered_units), 0) FROM book e
              WHERE e.sku_id = o.sku_id AND e.fc_id = o.fc_id AND e.due_date > e.today AND e.due_date < o.due_date)
           AS supply
    FROM book o)
SELECT order_id, sku_id, fc_id, order_date, due_date, ordered_units,
       CASE WHEN due_date > today
            THEN (100 * supply - coalesce({scaled_integer_sql("avg_daily_demand", 2)}, 0) * (due_date - today - 1)) / 100 END
           AS projected_units,
       CASE WHEN due_date IS NULL THEN 'undated' WHEN due_date <= today THEN 'overdue'
            WHEN projected_units < 0 THEN 'expedite' ELSE 'on_track' END AS status
FROM supplied LEFT JOIN ({SITE_REORDER_POINTS_SQL}) USING (sku_id, fc_id)
"""


def measured_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's actual lead time, on-time rate and reorder point adjusted for lead time variability."""
    inputs = Inputs(spark, folder)
    return orders.measured_lead_times(
        inputs.orders, current_policy(inputs), inputs.catalog
    )


MEASURED_LEAD_TIMES_SQL = f"""
WITH measured AS (
    SELECT sku_id, count(*) AS delivery_count, avg(receipt_date - order_date) AS mean_lead_days,
           stddev_pop(receipt_date - order_date) AS stddev_lead_days,
           100 * avg((receipt_date <= due_date)::INT) AS on_time_pct
    FROM ({_VALID_ORDERS_SQL}) WHERE receipt_date >= order_date GROUP BY sku_id)
SELECT measured.*, m.supplier_lead_time_days, reorder_point_units,
       service_level_z * sqrt(mean_lead_days * stddev_daily_demand ^ 2 + (avg_daily_demand * stddev_lead_days) ^ 2)
           AS measured_safety_units,
       avg_daily_demand * mean_lead_days + measured_safety_units AS measured_point_units
FROM measured LEFT JOIN sku_master m USING (sku_id) LEFT JOIN ({REORDER_POINTS_SQL}) USING (sku_id)
"""


def lost_sales_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each SKU's lost sales to supplier delays, late ordering or having no open order."""
    inputs = Inputs(spark, folder)
    return cast_decimals_to_double(
        orders.lost_sales_causes(inputs.sales, inputs.orders, inputs.catalog)
    )


LOST_SALES_CAUSES_SQL = f"""
WITH days AS (
    SELECT s.sku_id, lost_sales_units,
           CASE WHEN bool_or(due_date <= date) THEN 'supplier_late' WHEN count(order_id) > 0 THEN 'ordered_too_late'
                ELSE 'nothing_on_order' END AS cause
    FROM ({DISTINCT_SALES}) s LEFT JOIN ({_VALID_ORDERS_SQL}) o
      ON s.sku_id = o.sku_id AND s.fc_id = o.fc_id AND order_date < date AND coalesce(receipt_date, 'infinity') > date
    WHERE lost_sales_units > 0 GROUP BY s.sku_id, s.fc_id, date, lost_sales_units)
SELECT sku_id, cause, count(*) AS stockout_days, sum(lost_sales_units)::BIGINT AS lost_units,
       (lost_units * unit_price)::DOUBLE AS lost_revenue,
       100 * lost_units / sum(lost_units) OVER (PARTITION BY sku_id) AS share_pct
FROM days LEFT JOIN sku_master USING (sku_id) GROUP BY sku_id, cause, unit_price
"""


def order_rescheduling(spark: SparkSession, folder: str) -> DataFrame:
    """Find open orders that could be postponed or cancelled because the site is overstocked without them."""
    inputs = Inputs(spark, folder)
    reorder_points_df = site_reorder_points(spark, folder)
    reschedulable_df = outlook.order_rescheduling(
        inputs.orders, reorder_points_df, inputs.snapshot, inputs.catalog, inputs.as_of
    )
    return cast_decimals_to_double(reschedulable_df)


ORDER_RESCHEDULING_SQL = f"""
WITH counts AS (SELECT sku_id, fc_id, sum(on_hand_units) AS counted FROM inventory_snapshot GROUP BY ALL),
book AS (
    SELECT *, {LAST_DAY} AS today, if(status IN ('overdue', 'undated'), {LAST_DAY} + 1, due_date) AS expected,
           coalesce(avg_daily_demand::DECIMAL(18, 2), 0) AS rate,
           greatest(0, reorder_point_units::DECIMAL(18, 2), 21 * rate + safety_stock_units::DECIMAL(18, 2)) AS target
    FROM ({OPEN_ORDERS_SQL}) JOIN sku_master USING (sku_id) LEFT JOIN counts USING (sku_id, fc_id)
    LEFT JOIN ({SITE_REORDER_POINTS_SQL}) USING (sku_id, fc_id)
    WHERE abc_class IS NULL OR reorder_point_units IS NOT NULL),
supplied AS MATERIALIZED (
    SELECT *, coalesce(counted, 0) - ordered_units
              + sum(ordered_units) OVER (PARTITION BY sku_id, fc_id ORDER BY expected, order_id) AS supply
    FROM book),
reached AS (
    SELECT order_id, min(today + ahead::INT) AS new_due_date
    FROM (SELECT *, unnest(range(1, 366)) AS ahead FROM supplied)
    WHERE ahead > expected - today AND supply::BIGINT - rate * (ahead - 1) <= target GROUP BY order_id)
SELECT order_id, sku_id, fc_id, due_date, ordered_units, target::DOUBLE AS target_units,
       (supply::BIGINT - rate * (expected - today - 1))::DOUBLE AS cover_units,
       if(new_due_date IS NULL, 'cancel', 'postpone') AS action, new_due_date,
       (ordered_units * unit_cost)::DOUBLE AS order_value
FROM supplied LEFT JOIN reached USING (order_id) WHERE supply::BIGINT - rate * (expected - today - 1) > target
"""


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project three weeks of stock per site, given open orders and promotions, with stockout and order-by dates."""
    inputs = Inputs(spark, folder)
    reorder_points_df = site_reorder_points(spark, folder)
    return outlook.stock_projection(
        reorder_points_df,
        inputs.orders,
        inputs.catalog,
        inputs.promotions,
        inputs.as_of,
    )


STOCK_PROJECTION_SQL = f"""
WITH calendar AS (
    SELECT day, coalesce(arg_min(multiplier, priority), 1)::DECIMAL(18, 8) AS lift, count(priority) AS promotions
    FROM (SELECT {LAST_DAY} + unnest(range(1, 22))::INT AS day)
    LEFT JOIN promo_windows ON day BETWEEN start_date AND end_date GROUP BY day),
receipts AS (
    SELECT sku_id, fc_id, due_date AS day, sum(ordered_units)::BIGINT AS received
    FROM ({OPEN_ORDERS_SQL}) GROUP BY ALL),
days AS (
    SELECT *, greatest(on_hand_units, 0) AS opening, greatest(avg_daily_demand::DECIMAL(20, 2) * lift, 0) AS demand
    FROM (SELECT *, unnest((SELECT list(day) FROM calendar)) AS day FROM ({SITE_REORDER_POINTS_SQL}))
    JOIN calendar USING (day) LEFT JOIN receipts USING (sku_id, fc_id, day)),
deficits AS (
    SELECT *, sum(demand - coalesce(received, 0)) OVER (PARTITION BY sku_id, fc_id ORDER BY day) - opening AS deficit
    FROM days),
losses AS (
    SELECT *, greatest(deficit - greatest(max(deficit) OVER earlier, 0), 0) AS lost FROM deficits
    WINDOW earlier AS (PARTITION BY sku_id, fc_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT sku_id, fc_id, opening AS opening_stock_units, {total("received")} AS receipt_units,
       sum(demand)::DOUBLE AS demand_units, sum(lost)::DOUBLE AS lost_units,
       sum(if(promotions > 0, lost, 0))::DOUBLE AS promo_lost_units,
       (sum(lost) - arg_max(deficit, day))::DOUBLE AS closing_stock_units, min(day) FILTER (lost > 0) AS stockout_date,
       if(supplier_lead_time_days >= 0, stockout_date - supplier_lead_time_days, NULL) AS order_by_date
FROM losses JOIN sku_master USING (sku_id) GROUP BY sku_id, fc_id, opening, supplier_lead_time_days
"""


def stock_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Plan transfers over carrier lanes from overstocked sites to sites with a shortage net of open orders."""
    inputs = Inputs(spark, folder)
    open_orders_df = orders.orders_open_on(inputs.orders, inputs.as_of)
    positions_df = supply.site_positions(
        site_reorder_points(spark, folder), open_orders_df, inputs.catalog
    )
    return supply.lane_transfers(positions_df, inputs.read("transfer_lanes"))


def supply_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the supply plan in a temp directory and return each site's published inventory position and purchases."""
    result_store = Results(spark, create_temp_dir(spark))
    run_supply_plan(Inputs(spark, folder), result_store)
    return result_store.read("supply_plan")
