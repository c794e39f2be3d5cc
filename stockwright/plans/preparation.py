"""Queries that prepare, profile and audit the input tables."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import prepare, promotions, quality
from stockwright.plans.sql import DISTINCT_SALES, FIRST_DAY, LAST_DAY, WEEK_START
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import SALES_KEY


def sku_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each SKU into one row per assigned site, splitting its base demand evenly."""
    return prepare.sku_locations(Inputs(spark, data_dir).catalog)


SKU_LOCATIONS_SQL = """
WITH entries AS (SELECT sku_id, base_daily_demand, unnest(string_split(assigned_fcs, '|')) AS entry FROM sku_master),
pairs AS (SELECT DISTINCT sku_id, base_daily_demand, trim(entry, ' ') AS fc_id FROM entries)
SELECT sku_id, fc_id, count(*) OVER sku AS site_count, base_daily_demand::DOUBLE / count(*) OVER sku AS daily_rate
FROM pairs WHERE fc_id <> '' WINDOW sku AS (PARTITION BY sku_id)
"""


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with category, price and calendar columns, keeping only SKUs in the catalog."""
    inputs = Inputs(spark, data_dir)
    return prepare.enrich_sales(inputs.sales, inputs.catalog)


ENRICH_SALES_SQL = f"""
SELECT date, sku_id, fc_id, demand_units, category, unit_price,
       (isodow(date) - 1)::INT AS weekday, isodow(date) >= 6 AS is_weekend, (date - {FIRST_DAY})::INT AS day_index,
       {WEEK_START} AS week_start, weekofyear(date)::INT AS week_of_year, month(date)::INT AS month
FROM daily_sales JOIN sku_master USING (sku_id)
"""


def tag_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each sales row with the promotion active on that date and its planned multiplier."""
    inputs = Inputs(spark, data_dir)
    return promotions.tag_promotions(
        inputs.sales.select(*SALES_KEY, "is_promo_day"), inputs.promotions
    )


TAG_PROMOTIONS_SQL = """
WITH winners AS (
    SELECT date, min(priority) AS priority
    FROM (SELECT DISTINCT date FROM daily_sales) JOIN promo_windows ON date BETWEEN start_date AND end_date
    GROUP BY date)
SELECT date, sku_id, fc_id, is_promo_day, priority, coalesce(multiplier, 1) AS promo_multiplier,
       (priority IS NOT NULL)::INT AS promo_flag
FROM daily_sales LEFT JOIN winners USING (date) LEFT JOIN promo_windows USING (priority)
"""


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date and SKU-site pair, filling in missing dates."""
    return prepare.densify_daily(Inputs(spark, data_dir).sales)


DENSIFY_DAILY_SQL = f"""
WITH grid AS (
    SELECT sku_id, fc_id, unnest(generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT sku_id, fc_id FROM daily_sales)),
recorded AS (SELECT *, true AS found FROM ({DISTINCT_SALES}))
SELECT date, sku_id, fc_id,
       if(found, demand_units, 0) AS demand_units, if(found, sold_units, 0) AS sold_units,
       if(found, lost_sales_units, 0) AS lost_sales_units,
       last_value(closing_stock_units IGNORE NULLS) OVER (PARTITION BY sku_id, fc_id ORDER BY date)
           AS closing_stock_units,
       found IS NULL AS is_filled
FROM grid LEFT JOIN recorded USING (date, sku_id, fc_id)
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's row count and exact distinct counts of SKUs, sites and dates."""
    distinct_columns = {
        "sku_count": "sku_id",
        "site_count": "fc_id",
        "date_count": "date",
    }
    return quality.dataset_profile(Inputs(spark, data_dir).sales, distinct_columns)


DATASET_PROFILE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT sku_id) AS sku_count, count(DISTINCT fc_id) AS site_count,
       count(DISTINCT date) AS date_count
FROM daily_sales
"""


def validate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, inconsistent, unknown-SKU and missing sales rows per site."""
    inputs = Inputs(spark, data_dir)
    return quality.validate_daily_sales(inputs.sales, inputs.catalog, inputs.sites)


VALIDATE_DAILY_SALES_SQL = f"""
WITH once AS ({DISTINCT_SALES}),
sent AS (SELECT fc_id, count(*) AS row_count FROM daily_sales GROUP BY fc_id),
pair_gaps AS (SELECT fc_id, max(date) - min(date) + 1 - count(*) AS days FROM once GROUP BY fc_id, sku_id),
gaps AS (SELECT fc_id, sum(days)::BIGINT AS missing_days FROM pair_gaps GROUP BY fc_id)
SELECT fc_id, fc_id IN (SELECT fc_id FROM fulfillment_centers) AS is_known_site,
       row_count, row_count - count(*) AS repeated_rows,
       count(DISTINCT sku_id) AS sku_count, count(DISTINCT date) AS date_count,
       count(*) FILTER (demand_units + sold_units + lost_sales_units + closing_stock_units IS NULL) AS null_rows,
       count(*) FILTER (demand_units < 0 OR sold_units < 0 OR lost_sales_units < 0 OR closing_stock_units < 0)
           AS negative_rows,
       count(*) FILTER (demand_units <> sold_units + lost_sales_units) AS unbalanced_rows,
       count(*) FILTER (day_of_week <> isodow(date) - 1) AS wrong_weekday_rows,
       count(*) FILTER (sku_name IS NULL) AS unknown_sku_rows, missing_days
FROM once JOIN sent USING (fc_id) JOIN gaps USING (fc_id) LEFT JOIN sku_master USING (sku_id)
GROUP BY fc_id, row_count, missing_days
"""
