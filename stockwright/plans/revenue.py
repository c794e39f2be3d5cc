"""Queries for revenue and revenue-based ABC classification."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import classes, revenue
from stockwright.plans.sql import (
    LAST_DAY,
    divide_half_up_sql,
    trailing_sales_sql,
    total,
)
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import cast_decimals_to_double


def earned(inputs: Inputs) -> DataFrame:
    """Compute trailing-year revenue per SKU, preserving exact decimal types."""
    return revenue.sku_revenue(inputs.sales, inputs.catalog, as_of=inputs.as_of)


def classify_for_policy(inputs: Inputs) -> DataFrame:
    """Return the ABC classification used by the reorder policy."""
    return classes.abc_classification(earned(inputs))


def classify_for_report(inputs: Inputs) -> DataFrame:
    """Return the ABC classification used by the report."""
    return classes.abc_classification_peers(earned(inputs), inputs.catalog)


def sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue and gross margin per SKU over the last 365 days."""
    return cast_decimals_to_double(earned(Inputs(spark, data_dir)))


def revenue_cents_sql(as_of: str = LAST_DAY, days: int = 365) -> str:
    return f"""
SELECT sku_id, category, sum(sold_units)::BIGINT AS units_sold_12m,
       sum(sold_units) * (unit_price * 100)::HUGEINT AS cents, cents / 100 AS revenue_12m,
       sum(sold_units) * ((unit_price - unit_cost) * 100)::HUGEINT / 100 AS gross_margin_12m
FROM ({trailing_sales_sql(days, as_of)}) JOIN sku_master USING (sku_id)
GROUP BY sku_id, category, unit_price, unit_cost
"""


SKU_REVENUE_SQL = f"SELECT * EXCLUDE (cents) FROM ({revenue_cents_sql()})"


def revenue_at_effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 365-day revenue at both the price effective on each sales date and the catalog price."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.read("sku_updates")
    revenue_by_sku = revenue.revenue_at_effective_price(
        inputs.sales, inputs.catalog, updates, as_of=inputs.as_of
    )
    return cast_decimals_to_double(revenue_by_sku)


REVENUE_AT_EFFECTIVE_PRICE_SQL = f"""
WITH changes AS (
    SELECT sku_id, changed_at::DATE AS day, if(is_deleted, NULL, unit_price) AS new_price FROM sku_updates
    QUALIFY row_number() OVER (PARTITION BY sku_id, day ORDER BY changed_at DESC, update_id DESC) = 1),
priced AS (
    SELECT s.sku_id, sold_units, m.unit_price AS list_price, if(day IS NULL, m.unit_price, new_price) AS price
    FROM ({trailing_sales_sql(365)}) s ASOF LEFT JOIN changes c ON s.sku_id = c.sku_id AND date >= day
    LEFT JOIN sku_master m ON s.sku_id = m.sku_id)
SELECT sku_id, {total("sold_units")} AS units_sold, {total("if(price IS NULL, sold_units, 0)")} AS unpriced_units,
       coalesce(sum(sold_units * price), 0)::DOUBLE AS effective_revenue,
       ({total("sold_units")} * list_price)::DOUBLE AS catalog_revenue
FROM priced GROUP BY sku_id, list_price
"""


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs with sales by revenue and classify them as A, B or C by cumulative revenue share."""
    return cast_decimals_to_double(classify_for_policy(Inputs(spark, data_dir)))


def abc_classes_sql(
    as_of: str = LAST_DAY, days: int = 365, cutoffs: tuple[int, int] = (80, 95)
) -> str:
    return f"""
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY cents DESC NULLS LAST) AS revenue_rank, sum(cents) OVER () AS whole,
           coalesce(sum(cents) OVER (ORDER BY cents DESC NULLS LAST, sku_id), 0) AS reached
    FROM ({revenue_cents_sql(as_of, days)}))
SELECT * EXCLUDE (whole, reached), {divide_half_up_sql("100 * reached", "whole", 2)} AS cumulative_pct_revenue,
       CASE WHEN cumulative_pct_revenue <= {cutoffs[0]} THEN 'A' WHEN cumulative_pct_revenue <= {cutoffs[1]} THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""


ABC_CLASSIFICATION_SQL = f"SELECT * EXCLUDE (cents) FROM ({abc_classes_sql()})"


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU count and revenue by ABC class."""
    return classes.abc_summary(classify_for_policy(Inputs(spark, data_dir)))


ABC_SUMMARY_SQL = f"""
WITH per_class AS (
    SELECT abc_class, count(*) AS skus, sum(cents) AS earned,
           sum(count(*)) OVER () AS all_skus, sum(sum(cents)) OVER () AS all_earned
    FROM ({abc_classes_sql()}) GROUP BY abc_class)
SELECT abc_class, skus AS sku_count, {divide_half_up_sql("100 * skus", "all_skus", 1)} AS pct_of_skus,
       {divide_half_up_sql("earned", "100", 0)} AS total_revenue, {divide_half_up_sql("100 * earned", "all_earned", 1)} AS pct_of_revenue
FROM per_class
"""


def abc_classification_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every catalog SKU, giving revenue ties the same cumulative share and ABC class."""
    return cast_decimals_to_double(classify_for_report(Inputs(spark, data_dir)))


_PEER_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT sku_id, m.category, units_sold_12m, cents, revenue_12m, rank() OVER richest AS revenue_rank,
           coalesce(sum(cents) OVER richest, 0) / nullif(sum(cents) OVER (), 0) AS cumulative_share
    FROM sku_master m LEFT JOIN ({revenue_cents_sql()}) USING (sku_id)
    WINDOW richest AS (ORDER BY cents DESC NULLS LAST))
SELECT *, CASE WHEN cumulative_share <= 0.8 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
ABC_CLASSIFICATION_PEERS_SQL = f"SELECT * EXCLUDE (cents) FROM ({_PEER_CLASSES_SQL})"


def abc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ABC class's share of SKUs and revenue for the report."""
    return classes.abc_shares(classify_for_report(Inputs(spark, data_dir)))


ABC_SHARES_SQL = f"""
SELECT abc_class, count(sku_id) AS sku_count, count(sku_id) / nullif(sum(count(sku_id)) OVER (), 0) AS sku_share,
       coalesce(sum(cents), 0) / nullif(sum(sum(cents)) OVER (), 0) AS revenue_share
FROM (VALUES ('A'), ('B'), ('C')) labels(abc_class) LEFT JOIN ({_PEER_CLASSES_SQL}) USING (abc_class)
GROUP BY abc_class
"""


def abc_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's year-over-year change in ABC class."""
    inputs = Inputs(spark, data_dir)
    return classes.abc_migration(inputs.sales, inputs.catalog, as_of=inputs.as_of)


ABC_MIGRATION_SQL = f"""
SELECT sku_id, p.abc_class AS previous_class, p.revenue_rank AS previous_rank,
       c.abc_class AS current_class, c.revenue_rank AS current_rank,
       CASE WHEN p.sku_id IS NULL THEN 'new' WHEN c.sku_id IS NULL THEN 'gone' WHEN c.abc_class < p.abc_class THEN 'up'
            WHEN c.abc_class > p.abc_class THEN 'down' ELSE 'same' END AS movement
FROM ({abc_classes_sql(f"({LAST_DAY} - 365)")}) p FULL JOIN ({abc_classes_sql()}) c USING (sku_id)
"""
