"""Revenue and margin per SKU. Monetary values stay decimal, so sums are exact to the cent in any order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    greatest,
    last,
    lit,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from stockwright.functions.dates import window_start
from stockwright.functions.measures import total
from stockwright.operators.joins import union_by_name
from stockwright.operators.periods import latest_date, trailing_window

REVENUE_DAYS = 365


def with_revenue_and_margin(
    units: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add category, revenue and gross margin to per-SKU ``units_sold_12m``.

    SKUs missing from the catalog are dropped. ``extra_columns`` lists additional catalog columns to include.
    """
    sold = col("units_sold_12m")
    price = col("unit_price")
    return units.join(
        catalog.select("sku_id", "category", "unit_price", "unit_cost", *extra_columns),
        "sku_id",
    ).select(
        "sku_id",
        "category",
        *[name for name in units.columns if name != "sku_id"],
        (sold * price).alias("revenue_12m"),
        (sold * (price - col("unit_cost"))).alias("gross_margin_12m"),
        *extra_columns,
    )


def sku_revenue(
    sales: DataFrame,
    catalog: DataFrame,
    days: int = REVENUE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute units sold, revenue and gross margin for each catalog SKU with sales rows in a trailing window."""
    units = (
        trailing_window(sales, days, as_of)
        .groupBy("sku_id")
        .agg(F.sum("sold_units").alias("units_sold_12m"))
    )
    return with_revenue_and_margin(units, catalog)


def revenue_at_effective_price(
    sales: DataFrame,
    catalog: DataFrame,
    updates: DataFrame,
    days: int = REVENUE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute revenue per SKU at each day's effective price and at the catalog price.

    The last update of a day sets that day's price, and a delisting leaves sales unpriced. The catalog price
    applies until a SKU's first update. The as-of join aggregates price changes and sales to one row per SKU
    and day each, unions them and forward-fills the price, so frequent updates never cause join fan-out.
    """
    as_of = as_of or latest_date(sales)
    daily_sales = (
        trailing_window(sales, days, as_of)
        .groupBy("sku_id", "date")
        .agg(total("sold_units").alias("units"))
    )

    change_date = to_date("changed_at")
    price_change = struct(when(~col("is_deleted"), col("unit_price")).alias("price"))
    price_changes = (
        updates.where(change_date <= as_of)
        .groupBy(
            "sku_id",
            greatest(change_date, lit(window_start(as_of, days))).alias("date"),
        )
        .agg(max_by(price_change, struct("changed_at", "update_id")).alias("change"))
    )

    forward_fill_window = Window.partitionBy("sku_id").orderBy(
        "date", asc_nulls_first("units")
    )
    units = col("units")
    has_update = col("change").isNotNull()
    price = col("change.price")
    per_sku = (
        union_by_name([daily_sales, price_changes])
        .withColumn(
            "change", last("change", ignorenulls=True).over(forward_fill_window)
        )
        .where(units.isNotNull())
        .groupBy("sku_id")
        .agg(
            total(units).alias("units_sold"),
            total(when(~has_update, units)).alias("before_updates"),
            total(when(has_update & price.isNull(), units)).alias("unpriced"),
            total(units * price).alias("revenue"),
        )
    )

    list_price = col("unit_price")
    pre_update_units = col("before_updates")
    return per_sku.join(
        catalog.select("sku_id", "unit_price"), "sku_id", "left"
    ).select(
        "sku_id",
        "units_sold",
        (
            col("unpriced") + when(list_price.isNull(), pre_update_units).otherwise(0)
        ).alias("unpriced_units"),
        (col("revenue") + pre_update_units * zeroifnull(list_price)).alias(
            "effective_revenue"
        ),
        (col("units_sold") * list_price).alias("catalog_revenue"),
    )
