"""On-hand inventory: book stock, physical counts and site capacity utilization."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    greatest,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from stockwright.functions.dates import month_start, week_start
from stockwright.functions.measures import percent
from stockwright.functions.weekdays import DAYS, aggregate_by_weekday
from stockwright.operators.joins import enrich_with_catalog
from stockwright.operators.periods import latest_date, filter_by_dates
from stockwright.sources.schemas import SKU_SITE_KEY, SALES_KEY


def book_stock(sales: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return deduplicated closing stock as ``on_hand_units`` per SKU and site for each of ``dates``."""
    return (
        filter_by_dates(sales, dates)
        .select(*SALES_KEY, col("closing_stock_units").alias("on_hand_units"))
        .distinct()
    )


def inventory_snapshot(
    sales: DataFrame, catalog: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return book stock for catalog SKUs on the exact as-of date, with lead time and minimum order quantity."""
    stock = book_stock(sales, [as_of or latest_date(sales)]).drop("date")
    return enrich_with_catalog(
        stock, catalog, "supplier_lead_time_days", "moq_units", derived=True
    )


def network_on_hand(snapshot: DataFrame) -> DataFrame:
    """Sum stock per SKU across all sites and bins. The sum is null if no bin has a count."""
    return snapshot.groupBy("sku_id").agg(F.sum("on_hand_units").alias("on_hand_units"))


def site_on_hand(snapshot: DataFrame) -> DataFrame:
    """Sum stock per SKU and site across all bins. The sum is null if no bin has a count."""
    return snapshot.groupBy(*SKU_SITE_KEY).agg(
        F.sum("on_hand_units").alias("on_hand_units")
    )


def snapshot_reconciliation(
    sales: DataFrame, snapshot: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Reconcile physical counts with book stock on the as-of date, for each SKU and site in either source."""
    closing_stock = book_stock(sales, [as_of or latest_date(sales)])
    book_balances = closing_stock.selectExpr(
        *SKU_SITE_KEY, "on_hand_units AS book_units", "true AS in_books"
    )
    counts = site_on_hand(snapshot).selectExpr(
        *SKU_SITE_KEY, "on_hand_units AS counted_units", "true AS counted"
    )
    difference = col("counted_units") - col("book_units")
    status = (
        when(isnull("counted"), "not_counted")
        .when(isnull("in_books"), "not_in_books")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    return book_balances.join(counts, SKU_SITE_KEY, "full").select(
        *SKU_SITE_KEY,
        "book_units",
        "counted_units",
        difference.alias("difference_units"),
        status.alias("status")
    )


def site_capacity_use(sales: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute peak stock and days over capacity per site and month. Null and negative stock count as zero."""
    daily_stock = (
        sales.groupBy(*SKU_SITE_KEY, week_start().alias("week_start"))
        .agg(
            array(
                aggregate_by_weekday(F.max, greatest("closing_stock_units", lit(0)))
            ).alias("stock")
        )
        .groupBy("fc_id", "week_start")
        .agg(array([F.sum(col("stock")[day]) for day in DAYS]).alias("stock"))
        .select("fc_id", "week_start", posexplode("stock").alias("day", "units"))
        .where("units IS NOT NULL")
        .withColumn("date", date_add("week_start", "day"))
    )
    capacity = when(col("capacity_units") > 0, col("capacity_units"))
    return (
        daily_stock.join(
            sites.select("fc_id", "region", "capacity_units"), "fc_id", "left"
        )
        .groupBy(
            "fc_id", month_start().alias("month_start"), "region", "capacity_units"
        )
        .agg(
            F.max("units").alias("peak_units"),
            min_by("date", struct(-col("units"), "date")).alias("peak_date"),
            percent(F.max("units"), capacity).alias("peak_use_pct"),
            F.sum((col("units") > capacity).cast("long")).alias("days_over_capacity"),
        )
    )
