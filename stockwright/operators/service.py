"""Service-level metrics from recorded sales: fill rates and stockouts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    count,
    date_sub,
    grouping_id,
    lit,
    row_number,
)

from stockwright.functions.dates import month_start
from stockwright.functions.exact import percent_half_up
from stockwright.functions.measures import percent, sums, total, totals
from stockwright.operators.joins import enrich_with_catalog, lookup_join
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.sources.schemas import FLOW_UNIT_COLUMNS, SKU_SITE_KEY, SALES_KEY

RECENT_DAYS = 84


def sku_totals(sales: DataFrame) -> DataFrame:
    """Sum demand, sales and lost sales per SKU over the full history.

    The three full-history fill rate functions below return the same result whether given these totals, a
    ``sku_summary`` or the raw sales.
    """
    return sales.groupBy("sku_id").agg(*sums(*FLOW_UNIT_COLUMNS))


def network_fill_rate(sales: DataFrame) -> DataFrame:
    """Return one row with network-wide totals and the percentages of demand filled and lost."""
    demand, sold, lost = (F.sum(name) for name in FLOW_UNIT_COLUMNS)
    return sales.agg(
        percent_half_up(sold, demand, 2).alias("network_fill_rate_pct"),
        demand.alias("total_demand"),
        sold.alias("total_sold"),
        lost.alias("total_lost_sales"),
        percent_half_up(lost, demand, 2).alias("pct_demand_lost"),
    )


def fill_rate_by_class(sales: DataFrame, classified_skus: DataFrame) -> DataFrame:
    """Compute the fill rate per ABC revenue class over the full history."""
    demand, sold, lost = (F.sum(name) for name in FLOW_UNIT_COLUMNS)
    return (
        sku_totals(sales)
        .join(classified_skus.select("sku_id", "abc_class"), "sku_id")
        .groupBy("abc_class")
        .agg(
            demand.alias("total_demand_units"),
            sold.alias("total_sold_units"),
            lost.alias("total_lost_units"),
            percent_half_up(sold, demand, 2).alias("fill_rate_pct"),
        )
    )


def worst_fill_rate(
    sales: DataFrame, classified_skus: DataFrame, k: int = 15
) -> DataFrame:
    """Return the ``k`` classified SKUs with the lowest fill rate, sorting null rates first."""
    per_sku = sku_totals(sales).selectExpr(
        "sku_id", "demand_units AS demand", "sold_units AS sold"
    )
    return (
        classified_skus.select("sku_id", "category", "abc_class")
        .join(per_sku.where("demand > 0"), "sku_id")
        .withColumn("fill_rate_pct", percent_half_up(col("sold"), col("demand"), 2))
        .orderBy(asc_nulls_first("fill_rate_pct"), "sku_id")
        .limit(k)
    )


def with_fill_rate(df: DataFrame) -> DataFrame:
    """Add an unrounded ``fill_rate_pct`` computed from aggregated ``sold_units`` and ``demand_units``."""
    return df.withColumn(
        "fill_rate_pct", percent(col("sold_units").cast("double"), "demand_units")
    )


def recent_fill_rate(
    sales: DataFrame, days: int = RECENT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return one row with the totals and unrounded fill rate for a trailing window."""
    return with_fill_rate(
        trailing_window(sales, days, as_of).agg(*totals(*FLOW_UNIT_COLUMNS))
    )


def fill_rate_rollup(
    sales: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Roll up fill rate and lost revenue by region, category and month, labeling subtotals in ``level``.

    Unknown SKUs and sites are retained with a null category or region.
    """
    monthly = sales.groupBy(*SKU_SITE_KEY, month_start().alias("month_start")).agg(
        *totals(*FLOW_UNIT_COLUMNS)
    )
    per_site = (
        enrich_with_catalog(
            monthly, catalog, "category", "unit_price", how="left", derived=True
        )
        .groupBy("fc_id", "category", "month_start")
        .agg(
            *totals(*FLOW_UNIT_COLUMNS),
            total(col("lost_sales_units") * col("unit_price")).alias("lost_revenue"),
        )
    )
    dimensions = ["region", "category", "month_start"]
    level = lit(["month", "category", "region", "all"])[bit_count(grouping_id())]
    rolled_up = (
        lookup_join(
            per_site, sites.select("fc_id", "region"), "fc_id", "left", derived=True
        )
        .rollup(*dimensions)
        .agg(level.alias("level"), *totals(*FLOW_UNIT_COLUMNS, "lost_revenue"))
    )
    return with_fill_rate(
        rolled_up.select("level", *dimensions, *FLOW_UNIT_COLUMNS, "lost_revenue")
    )


def stockout_episodes(
    sales: DataFrame, catalog: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each run of consecutive lost-sales days per SKU and site, with its duration and lost revenue.

    Uses the gaps-and-islands pattern: date minus row number is constant within a run, so it identifies the run.
    """
    stockout_days = (
        sales.where("lost_sales_units > 0")
        .select(*SALES_KEY, "lost_sales_units")
        .distinct()
    )
    run_key = date_sub(
        "date", row_number().over(Window.partitionBy(*SKU_SITE_KEY).orderBy("date"))
    )
    episodes = (
        stockout_days.withColumn("run", run_key)
        .groupBy(*SKU_SITE_KEY, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("duration_days"),
            F.sum("lost_sales_units").alias("lost_units"),
        )
        .drop("run")
    )
    return enrich_with_catalog(
        episodes, catalog, "unit_price", how="left", derived=True
    ).select(
        *episodes.columns,
        (col("lost_units") * col("unit_price")).alias("lost_revenue"),
        (col("end_date") == (as_of or latest_date(sales))).alias("is_open"),
    )
