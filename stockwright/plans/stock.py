"""Queries for on-hand inventory and stock movements."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import stock, turnover
from stockwright.plans.sql import DISTINCT_SALES, LAST_DAY, total
from stockwright.sources.inputs import Inputs


def network_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Sum on-hand units per SKU across all sites."""
    return stock.network_on_hand(Inputs(spark, folder).snapshot)


NETWORK_ON_HAND_SQL = "SELECT sku_id, sum(on_hand_units)::BIGINT AS on_hand_units FROM inventory_snapshot GROUP BY 1"


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile counted stock against book stock per SKU and site."""
    inputs = Inputs(spark, folder)
    return stock.snapshot_reconciliation(inputs.sales, inputs.snapshot, inputs.as_of)


SNAPSHOT_RECONCILIATION_SQL = f"""
WITH books AS (SELECT DISTINCT sku_id, fc_id, closing_stock_units AS units FROM daily_sales WHERE date = {LAST_DAY}),
counts AS (SELECT sku_id, fc_id, sum(on_hand_units)::BIGINT AS units FROM inventory_snapshot GROUP BY ALL)
SELECT sku_id, fc_id, books.units AS book_units, counts.units AS counted_units,
       counts.units - books.units AS difference_units,
       CASE WHEN counts.sku_id IS NULL THEN 'not_counted' WHEN books.sku_id IS NULL THEN 'not_in_books'
            WHEN difference_units IS NULL THEN 'unknown' WHEN difference_units = 0 THEN 'match'
            WHEN difference_units < 0 THEN 'short' ELSE 'over' END AS status
FROM books FULL JOIN counts USING (sku_id, fc_id)
"""


def site_capacity_use(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's monthly peak stock and capacity utilization."""
    inputs = Inputs(spark, folder)
    return stock.site_capacity_use(inputs.sales, inputs.sites)


SITE_CAPACITY_USE_SQL = f"""
WITH daily AS (
    SELECT fc_id, date, sum(greatest(closing_stock_units, 0))::BIGINT AS units FROM ({DISTINCT_SALES}) GROUP BY ALL)
SELECT fc_id, date_trunc('month', date)::DATE AS month_start, region, capacity_units,
       max(units) AS peak_units, first(date ORDER BY units DESC, date) AS peak_date,
       CASE WHEN capacity_units > 0 THEN 100 * max(units) / capacity_units END AS peak_use_pct,
       CASE WHEN capacity_units > 0 THEN count(*) FILTER (units > capacity_units) END AS days_over_capacity
FROM daily LEFT JOIN fulfillment_centers USING (fc_id)
GROUP BY 1, 2, 3, 4
"""


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's inventory turnover and gross margin return on inventory over the last 365 days."""
    inputs = Inputs(spark, folder)
    return turnover.inventory_turnover(inputs.sales, inputs.catalog, as_of=inputs.as_of)


INVENTORY_TURNOVER_SQL = f"""
WITH sites AS (
    SELECT sku_id, sum(sold_units) AS sold, avg(if(closing_stock_units < 0, 0, closing_stock_units)) AS stock
    FROM ({DISTINCT_SALES}) WHERE date > {LAST_DAY} - 365 GROUP BY sku_id, fc_id)
SELECT sku_id, category, {total("sold")} AS units_sold, sum(stock) AS average_stock_units,
       units_sold / nullif(average_stock_units, 0) AS turns,
       turns * (unit_price - unit_cost) / nullif(unit_cost, 0) AS margin_return
FROM sites JOIN sku_master USING (sku_id) GROUP BY sku_id, category, unit_price, unit_cost
"""


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Infer deliveries and unexplained losses per SKU and site from daily changes in book stock."""
    return turnover.stock_movements(Inputs(spark, folder).sales)


STOCK_MOVEMENTS_SQL = f"""
WITH once AS ({DISTINCT_SALES}),
changes AS (
    SELECT t.sku_id, t.fc_id, t.date, t.closing_stock_units - y.closing_stock_units + t.sold_units AS moved
    FROM once t LEFT JOIN once y ON t.sku_id = y.sku_id AND t.fc_id = y.fc_id AND t.date = y.date + 1)
SELECT sku_id, fc_id, count(moved) AS days_compared, count(*) FILTER (moved > 0) AS deliveries,
       {total("greatest(moved, 0)")} AS delivered_units, max(date) FILTER (moved > 0) AS last_delivery,
       {total("greatest(-moved, 0)")} AS missing_units
FROM changes GROUP BY sku_id, fc_id
"""
