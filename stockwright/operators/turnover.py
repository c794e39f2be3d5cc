"""Inventory turnover, plus deliveries and shrinkage inferred from book stock."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    try_divide,
    when,
)

from stockwright.functions.dates import week_start
from stockwright.functions.measures import total, totals
from stockwright.functions.weekdays import by_day, count_days_where, deduplicated_sum
from stockwright.operators.periods import trailing_window
from stockwright.operators.revenue import REVENUE_DAYS
from stockwright.sources.schemas import SKU_SITE_KEY


def inventory_turnover(
    sales: DataFrame,
    catalog: DataFrame,
    days: int = REVENUE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute inventory turns and margin return per catalog SKU over a trailing window.

    Each site's stock is averaged over days with a non-null value, negative stock counts as 0, and rows are
    deduplicated. ``margin_return`` is the gross margin return on inventory investment (GMROI).
    """
    stock = col("closing_stock_units")
    site_average = try_divide("stock_days", "known_days").cast("decimal(38,12)")
    turns = try_divide("units_sold", "average_stock_units")
    cost = col("unit_cost").cast("double")
    price = col("unit_price").cast("double")
    return (
        trailing_window(sales, days, as_of)
        .groupBy(*SKU_SITE_KEY, week_start())
        .agg(
            deduplicated_sum(col("sold_units")).alias("units_sold"),
            deduplicated_sum(greatest(stock, lit(0))).alias("stock_days"),
            count_days_where(stock.isNotNull()).alias("known_days"),
        )
        .groupBy(*SKU_SITE_KEY)
        .agg(*totals("units_sold", "stock_days", "known_days"))
        .groupBy("sku_id")
        .agg(
            *totals("units_sold"),
            F.sum(site_average).cast("double").alias("average_stock_units")
        )
        .join(catalog, "sku_id")
        .select(
            "sku_id",
            "category",
            "units_sold",
            "average_stock_units",
            turns.alias("turns"),
            (turns * try_divide(price - cost, cost)).alias("margin_return"),
        )
    )


def stock_movements(sales: DataFrame) -> DataFrame:
    """Infer deliveries and shrinkage per SKU and site from daily changes in book stock.

    Sites do not report receipts. Where two consecutive days have data, the net movement is the stock change
    plus units sold. A positive movement counts as a delivery and a negative one as shrinkage.
    """
    window = Window.partitionBy(*SKU_SITE_KEY).orderBy("week_start")
    is_consecutive_week = lag("week_start").over(window) == date_sub("week_start", 7)
    day, net_movement = col("day"), col("moved")
    opening_stock = when(day == 0, col("week_opening")).otherwise(
        get("closing_stock_units", day - 1)
    )
    return (
        sales.groupBy(*SKU_SITE_KEY, week_start().alias("week_start"))
        .agg(by_day("sold_units"), by_day("closing_stock_units"))
        .withColumn(
            "week_opening",
            when(is_consecutive_week, lag(get("closing_stock_units", 6)).over(window)),
        )
        .select("*", posexplode("sold_units").alias("day", "sold"))
        .withColumn(
            "moved", get("closing_stock_units", day) - opening_stock + col("sold")
        )
        .groupBy(*SKU_SITE_KEY)
        .agg(
            count(net_movement).alias("days_compared"),
            count_if(net_movement > 0).alias("deliveries"),
            total(when(net_movement > 0, net_movement)).alias("delivered_units"),
            F.max(when(net_movement > 0, date_add("week_start", day))).alias(
                "last_delivery"
            ),
            total(when(net_movement < 0, -net_movement)).alias("missing_units"),
        )
    )
