"""Queries that analyze historical demand."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import patterns, seasonality
from stockwright.operators import demand, promotions
from stockwright.plans.sql import (
    LAST_DAY,
    WEEK_START,
    divide_half_up_sql,
    trailing_sales_sql,
    total,
)
from stockwright.sources.inputs import Inputs


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand, sales and lost sales across all sites by day and SKU."""
    return demand.daily_demand(Inputs(spark, folder).sales)


DAILY_DEMAND_SQL = """
SELECT date, sku_id, sum(demand_units)::BIGINT AS demand_units, sum(sold_units)::BIGINT AS sold_units,
       sum(lost_sales_units)::BIGINT AS lost_sales_units
FROM daily_sales GROUP BY date, sku_id
"""


def demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each SKU's daily demand over the last 90 days."""
    inputs = Inputs(spark, folder)
    return demand.demand_stats(inputs.sales, as_of=inputs.as_of)


def demand_stats_sql(as_of: str = LAST_DAY, by: str = "sku_id", days: int = 90) -> str:
    return f"""
WITH daily AS (SELECT {by}, sum(demand_units) AS units FROM ({trailing_sales_sql(days, as_of)}) GROUP BY {by}, date),
sums AS (
    SELECT {by}, count(*) AS days_observed, nullif(count(units), 0) AS n, sum(units) AS s, sum(units * units) AS q
    FROM daily GROUP BY {by})
SELECT {by}, days_observed, {divide_half_up_sql("s", "n", 2)} AS avg_daily_demand,
       floor((200 * sqrt(n * q - s * s) + n) / (2 * n)) / 100 AS stddev_daily_demand
FROM sums
"""


DEMAND_STATS_SQL = demand_stats_sql()


def top_demand_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten SKUs with the highest mean daily demand."""
    return demand.top_demand_skus(demand_stats(spark, folder))


TOP_DEMAND_SKUS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY avg_daily_demand DESC NULLS LAST, sku_id) AS position
FROM ({DEMAND_STATS_SQL}) QUALIFY position <= 10
"""


def rolling_demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's rolling 90-day demand statistics for every day on which it has sales rows."""
    return demand.rolling_demand_stats(Inputs(spark, folder).sales)


ROLLING_DEMAND_STATS_SQL = f"""
SELECT date, sku_id, count(*) OVER recent AS days_observed, avg(demand_units) OVER recent AS avg_daily_demand,
       stddev_pop(demand_units) OVER recent AS stddev_daily_demand
FROM ({DAILY_DEMAND_SQL})
WINDOW recent AS (PARTITION BY sku_id ORDER BY date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand per SKU into Tuesday-to-Monday weeks and flag promotion weeks."""
    return demand.weekly_demand(Inputs(spark, folder).sales)


def weekly_demand_sql(sales: str = "daily_sales") -> str:
    return f"""
SELECT sku_id, {WEEK_START} AS week_start, {total("demand_units")} AS demand_units,
       max(coalesce(is_promo_day, 0)) AS is_promo_week
FROM {sales} GROUP BY 1, 2
"""


WEEKLY_DEMAND_SQL = weekly_demand_sql()


def demand_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each SKU's weekly demand as smooth, erratic, intermittent or lumpy."""
    inputs = Inputs(spark, folder)
    return demand.demand_variability(inputs.sales, as_of=inputs.as_of)


DEMAND_VARIABILITY_SQL = f"""
WITH selling AS (SELECT * FROM ({WEEKLY_DEMAND_SQL}) WHERE demand_units > 0),
lives AS (
    SELECT sku_id, launch + 7 * unnest(range(({LAST_DAY} + 1 - launch) // 7))::INT AS week_start
    FROM (SELECT sku_id, min(week_start) AS launch FROM selling GROUP BY sku_id)),
weeks AS (
    SELECT sku_id, demand_units::HUGEINT AS size FROM lives LEFT JOIN selling USING (sku_id, week_start)
    WHERE {LAST_DAY} - (week_start + 6) <= 363)
SELECT sku_id, count(*) AS weeks_observed, count(size) AS selling_weeks, count(*) / count(size) AS demand_interval,
       (count(size) * sum(size * size) - sum(size) * sum(size)) / (sum(size) * sum(size)) AS squared_variation,
       CASE WHEN weeks_observed < 8 THEN 'too new'
            WHEN demand_interval >= 1.32 THEN if(squared_variation >= 0.49, 'lumpy', 'intermittent')
            ELSE if(squared_variation >= 0.49, 'erratic', 'smooth') END AS pattern
FROM weeks GROUP BY sku_id HAVING count(size) > 0
"""


def promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute actual demand uplift and fill rate per promotion and category, alongside the planned uplift."""
    inputs = Inputs(spark, folder)
    return promotions.promo_uplift(inputs.sales, inputs.catalog, inputs.promotions)


PROMO_UPLIFT_SQL = f"""
WITH known AS (SELECT * FROM daily_sales JOIN sku_master USING (sku_id) WHERE demand_units IS NOT NULL),
calm AS (SELECT * FROM known ANTI JOIN promo_windows ON date BETWEEN start_date AND end_date),
during AS (
    SELECT priority, category, multiplier, avg(demand_units) AS mean,
           100 * {total("sold_units")} / nullif(sum(demand_units), 0) AS fill_rate_pct
    FROM known JOIN promo_windows ON date BETWEEN start_date AND end_date GROUP BY ALL),
baseline AS (
    SELECT priority, category, avg(demand_units) AS mean
    FROM calm JOIN promo_windows ON date BETWEEN start_date - 28 AND start_date - 1 GROUP BY ALL)
SELECT d.priority, d.category, multiplier AS planned_multiplier, d.mean AS promo_mean_demand,
       b.mean AS baseline_mean_demand, d.mean / nullif(b.mean, 0) AS uplift, fill_rate_pct
FROM during d LEFT JOIN baseline b ON d.priority = b.priority AND d.category IS NOT DISTINCT FROM b.category
"""


def seasonal_index_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a seasonal index per category and week of year, controlling for SKU launches and discontinuations."""
    return seasonality.seasonal_index_fit(
        weekly_demand(spark, folder), Inputs(spark, folder).catalog
    )


_SEASONAL_ITERATIONS = ",".join(
    f"""
levels_{step} AS MATERIALIZED (
    SELECT *, coalesce(sum(demand) OVER sku / nullif(sum(season) OVER sku, 0), 0) AS level
    FROM seasons_{step - 1} WINDOW sku AS (PARTITION BY sku_id)),
seasons_{step} AS MATERIALIZED (
    SELECT sku_id, category, week_of_year, demand,
           coalesce(sum(demand) OVER cell / nullif(sum(level) OVER cell, 0), 0) AS season
    FROM levels_{step} WINDOW cell AS (PARTITION BY category, week_of_year))"""
    for step in range(1, 11)
)
SEASONAL_INDEX_FIT_SQL = f"""
WITH seasons_0 AS (
    SELECT sku_id, category, weekofyear(week_start)::INT AS week_of_year, greatest(demand_units, 0) AS demand,
           1::DOUBLE AS season
    FROM ({WEEKLY_DEMAND_SQL}) JOIN sku_master USING (sku_id) WHERE category IS NOT NULL),
{_SEASONAL_ITERATIONS}
SELECT category, week_of_year, count(*) AS sku_weeks,
       max(season) / nullif(avg(max(season)) OVER (PARTITION BY category), 0) AS seasonal_index
FROM seasons_10 GROUP BY category, week_of_year
"""


def demand_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster SKUs into up to six groups by yearly demand profile, such as steady, seasonal or declining."""
    inputs = Inputs(spark, folder)
    return patterns.demand_pattern_clusters(
        patterns.demand_shapes(inputs.sales, inputs.as_of)
    )
