"""Queries for fill rates and stockouts."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import stockout_risk
from stockwright.operators import classes, service, summary
from stockwright.plans.revenue import ABC_CLASSIFICATION_SQL
from stockwright.plans.sql import (
    DISTINCT_SALES,
    LAST_DAY,
    divide_half_up_sql,
    trailing_sales_sql,
    total,
)
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import FLOW_UNIT_COLUMNS, cast_decimals_to_double
from stockwright.sources.workspace import materialize

FLOW_TOTALS_EXPR = ", ".join(f"{total(name)} AS {name}" for name in FLOW_UNIT_COLUMNS)
FILL_RATE_EXPR = (
    f"100 * ({total('sold_units')} / nullif(sum(demand_units), 0)) AS fill_rate_pct"
)
_ROUNDED_FILL_RATE_EXPR = divide_half_up_sql(
    "100 * sum(sold_units)", "sum(demand_units)", 2
)


def _compute_totals_and_classes(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    sku_totals = materialize(
        summary.sku_summary(inputs.sales, inputs.as_of, with_moments=False)
    )
    return sku_totals, classes.abc_classification(
        summary.revenue_from_summary(sku_totals, inputs.catalog)
    )


def network_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide fill rate and share of demand lost over the full sales history."""
    return service.network_fill_rate(Inputs(spark, data_dir).sales)


NETWORK_FILL_RATE_SQL = f"""
SELECT {_ROUNDED_FILL_RATE_EXPR} AS network_fill_rate_pct, sum(demand_units)::BIGINT AS total_demand,
       sum(sold_units)::BIGINT AS total_sold, sum(lost_sales_units)::BIGINT AS total_lost_sales,
       {divide_half_up_sql("100 * sum(lost_sales_units)", "sum(demand_units)", 2)} AS pct_demand_lost
FROM daily_sales
"""


def recent_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide unit totals and fill rate over the last 12 weeks."""
    inputs = Inputs(spark, data_dir)
    return service.recent_fill_rate(inputs.sales, as_of=inputs.as_of)


RECENT_FILL_RATE_SQL = (
    f"SELECT {FLOW_TOTALS_EXPR}, {FILL_RATE_EXPR} FROM ({trailing_sales_sql(84)})"
)


def fill_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate per ABC class over the full sales history."""
    return service.fill_rate_by_class(
        *_compute_totals_and_classes(Inputs(spark, data_dir))
    )


FILL_RATE_BY_CLASS_SQL = f"""
SELECT abc_class, sum(demand_units)::BIGINT AS total_demand_units, sum(sold_units)::BIGINT AS total_sold_units,
       sum(lost_sales_units)::BIGINT AS total_lost_units, {_ROUNDED_FILL_RATE_EXPR} AS fill_rate_pct
FROM daily_sales JOIN ({ABC_CLASSIFICATION_SQL}) USING (sku_id) GROUP BY abc_class
"""


def worst_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 SKUs with the lowest fill rate over the full sales history."""
    return service.worst_fill_rate(
        *_compute_totals_and_classes(Inputs(spark, data_dir))
    )


WORST_FILL_RATE_SQL = f"""
SELECT sku_id, category, abc_class, sum(demand_units)::BIGINT AS demand, sum(sold_units)::BIGINT AS sold,
       {_ROUNDED_FILL_RATE_EXPR} AS fill_rate_pct
FROM daily_sales JOIN ({ABC_CLASSIFICATION_SQL}) USING (sku_id)
GROUP BY sku_id, category, abc_class HAVING demand > 0
ORDER BY fill_rate_pct NULLS FIRST, sku_id LIMIT 15
"""


def fill_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fill rate and lost revenue by region, category and month, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        service.fill_rate_rollup(inputs.sales, inputs.catalog, inputs.sites)
    )


FILL_RATE_ROLLUP_SQL = f"""
WITH labeled AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM daily_sales LEFT JOIN sku_master USING (sku_id) LEFT JOIN fulfillment_centers USING (fc_id))
SELECT CASE grouping(region, category, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'category' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region, category, month_start, {FLOW_TOTALS_EXPR},
       coalesce(sum(lost_sales_units * unit_price), 0)::DOUBLE AS lost_revenue, {FILL_RATE_EXPR}
FROM labeled GROUP BY ROLLUP (region, category, month_start) HAVING count(*) > 0
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days with lost sales into episodes per SKU and site, with duration and lost revenue."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        service.stockout_episodes(inputs.sales, inputs.catalog, inputs.as_of)
    )


STOCKOUT_EPISODES_SQL = f"""
WITH days AS (
    SELECT *, lag(date) OVER (PARTITION BY sku_id, fc_id ORDER BY date) IS DISTINCT FROM date - 1 AS begins
    FROM ({DISTINCT_SALES}) WHERE lost_sales_units > 0),
runs AS (SELECT *, max(if(begins, date, NULL)) OVER (PARTITION BY sku_id, fc_id ORDER BY date) AS start_date FROM days)
SELECT sku_id, fc_id, start_date, max(date) AS end_date, count(*)::INT AS duration_days,
       sum(lost_sales_units)::BIGINT AS lost_units, sum(lost_sales_units * unit_price)::DOUBLE AS lost_revenue,
       max(date) = {LAST_DAY} AS is_open
FROM runs LEFT JOIN sku_master USING (sku_id) GROUP BY sku_id, fc_id, start_date
"""


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of lost sales per SKU and site in the week after each recent Monday."""
    inputs = Inputs(spark, data_dir)
    return stockout_risk.stockout_risk_model(
        inputs.sales, inputs.catalog, as_of=inputs.as_of
    )
