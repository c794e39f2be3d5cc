"""Purchase order analysis: open orders, actual lead times and lost sales attribution.

Rows with the same ``order_id`` are duplicates and count once. Orders with a null or non-positive quantity are ignored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from stockwright.functions.exact import WIDE_DECIMAL, to_scaled_integer
from stockwright.functions.measures import percent
from stockwright.operators.joins import enrich_with_catalog, lookup_join, union_by_name
from stockwright.operators.stock import site_on_hand
from stockwright.sources.schemas import SKU_SITE_KEY, RESULT_SCHEMAS, SALES_KEY
from stockwright.sources.workspace import materialize


def orders_open_on(orders: DataFrame, as_of: date) -> DataFrame:
    """Return the orders placed but not yet received by the end of ``as_of``."""
    is_outstanding = isnull("receipt_date") | (col("receipt_date") > as_of)
    return orders.where(
        (col("ordered_units") > 0) & (col("order_date") <= as_of) & is_outstanding
    ).distinct()


def on_order(open_orders: DataFrame) -> DataFrame:
    """Sum the units on order per SKU and site, including overdue and undated orders."""
    return open_orders.groupBy(*SKU_SITE_KEY).agg(
        F.sum("ordered_units").alias("on_order_units")
    )


def open_orders(
    orders: DataFrame, site_points: DataFrame, snapshot: DataFrame, as_of: date
) -> DataFrame:
    """Classify orders open at the end of ``as_of`` as ``undated``, ``overdue``, ``expedite`` or ``on_track``.

    For an order that is not yet due, ``projected_units`` is the site's stock just before delivery: on-hand stock,
    plus orders due earlier but not overdue, minus mean demand over the intervening days. Missing stock and demand
    default to 0. The status is ``expedite`` if the projection is negative.
    """
    order_book = materialize(orders_open_on(orders, as_of))
    prior_window = (
        Window.partitionBy(*SKU_SITE_KEY)
        .orderBy("due_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    supply = zeroifnull("on_hand_units") + zeroifnull(F.sum("units").over(prior_window))
    demand = zeroifnull(to_scaled_integer("avg_daily_demand", 2)) * (
        datediff("due_date", lit(as_of)) - 1
    )
    projections = (
        order_book.where(col("due_date") > as_of)
        .groupBy(*SKU_SITE_KEY, "due_date")
        .agg(F.sum("ordered_units").alias("units"))
        .join(site_on_hand(snapshot), SKU_SITE_KEY, "left")
        .join(
            site_points.select(*SKU_SITE_KEY, "avg_daily_demand"), SKU_SITE_KEY, "left"
        )
        .select(
            *SKU_SITE_KEY,
            "due_date",
            ((supply * 100 - demand) / 100).alias("projected_units"),
        )
    )
    status = (
        when(isnull("due_date"), "undated")
        .when(col("due_date") <= as_of, "overdue")
        .when(col("projected_units") < 0, "expedite")
        .otherwise("on_track")
    )
    with_status = lookup_join(
        order_book, projections, [*SKU_SITE_KEY, "due_date"], "left"
    ).withColumn("status", status)
    return with_status.select(RESULT_SCHEMAS["open_orders"].names)


def measured_lead_times(
    orders: DataFrame, points: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute actual lead time, on-time rate and an adjusted reorder point for each SKU with a delivery.

    The adjusted reorder point accounts for both lead time and demand variance, and is null for SKUs without a policy.
    Receipts dated before their order are excluded as data entry errors.
    """
    days = datediff("receipt_date", "order_date").cast(WIDE_DECIMAL)
    count = F.count("*")
    is_on_time = col("receipt_date") <= col("due_date")
    mean_lead_days = col("mean_lead_days")
    daily_demand = col("avg_daily_demand")
    variance = (
        mean_lead_days * col("stddev_daily_demand") ** 2
        + (daily_demand * col("stddev_lead_days")) ** 2
    )
    safety_stock = col("service_level_z") * sqrt(variance)
    lead_time_stats = (
        orders.where("ordered_units > 0 AND receipt_date >= order_date")
        .distinct()
        .groupBy("sku_id")
        .agg(
            count.alias("delivery_count"),
            (F.sum(days).cast("double") / count).alias("mean_lead_days"),
            (
                sqrt(count * F.sum(days * days) - F.sum(days) * F.sum(days)) / count
            ).alias("stddev_lead_days"),
            percent(count_if(is_on_time), F.count(is_on_time)).alias("on_time_pct"),
        )
    )
    return (
        lead_time_stats.join(
            catalog.select("sku_id", "supplier_lead_time_days"), "sku_id", "left"
        )
        .join(points.drop("supplier_lead_time_days"), "sku_id", "left")
        .select(
            *lead_time_stats.columns,
            "supplier_lead_time_days",
            "reorder_point_units",
            safety_stock.alias("measured_safety_units"),
            (daily_demand * mean_lead_days + safety_stock).alias(
                "measured_point_units"
            ),
        )
    )


def lost_sales_causes(
    sales: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate stockout days and lost sales by SKU and cause. Duplicate sales rows count once.

    The cause is ``supplier_late`` if an earlier order for the site was due and still open at the end of the day,
    ``ordered_too_late`` if an earlier order was open but not due, and ``nothing_on_order`` otherwise.

    Stockouts and orders are unioned into one timeline per SKU and site, with a running maximum of the receipt date.
    This avoids row fan-out when many orders overlap.
    """
    receipt_date = coalesce("receipt_date", lit(date.max))
    first_open_date = date_add("order_date", 1)
    valid_orders = orders.where("ordered_units > 0")
    events = [
        sales.where("lost_sales_units > 0").select(
            *SALES_KEY, col("lost_sales_units").alias("lost")
        ),
        valid_orders.select(
            *SKU_SITE_KEY,
            first_open_date.alias("date"),
            receipt_date.alias("open_until"),
        ),
        valid_orders.where("due_date IS NOT NULL").select(
            *SKU_SITE_KEY,
            greatest(first_open_date, "due_date").alias("date"),
            receipt_date.alias("late_until"),
        ),
    ]
    running_window = Window.partitionBy(*SKU_SITE_KEY).orderBy("date")
    is_late, is_open = (
        F.max(name).over(running_window) > col("date")
        for name in ("late_until", "open_until")
    )
    cause = (
        when(is_late, "supplier_late")
        .when(is_open, "ordered_too_late")
        .otherwise("nothing_on_order")
    )
    losses_by_cause = (
        union_by_name(events)
        .groupBy(*SALES_KEY)
        .agg(
            *[F.max(name).alias(name) for name in ("lost", "open_until", "late_until")]
        )
        .withColumn("cause", cause)
        .where("lost IS NOT NULL")
        .groupBy("sku_id", "cause")
        .agg(F.count("*").alias("stockout_days"), F.sum("lost").alias("lost_units"))
    )
    return enrich_with_catalog(
        losses_by_cause, catalog, "unit_price", how="left", derived=True
    ).select(
        *losses_by_cause.columns,
        (col("lost_units") * col("unit_price")).alias("lost_revenue"),
        percent(
            "lost_units", F.sum("lost_units").over(Window.partitionBy("sku_id"))
        ).alias("share_pct"),
    )
