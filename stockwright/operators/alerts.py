"""Reorder alerts: urgency tiers, suggested order quantities and messages for buyers."""

from decimal import Decimal
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    rint,
    when,
)

from stockwright.functions.exact import divide_half_even, to_scaled_integer
from stockwright.functions.measures import translate
from stockwright.operators.policy import CRITICAL_FRACTION, EXTRA_COVER_DAYS, apply_moq
from stockwright.operators.ranking import rank_rows
from stockwright.operators.stock import network_on_hand
from stockwright.sources.schemas import RESULT_SCHEMAS

URGENCY_SEVERITY = {"CRITICAL": 3, "HIGH": 2, "MEDIUM": 1, "OK": 0}

# Alert message template and the placeholder shown for null values.
MESSAGE_TEMPLATE = (
    "[{urgency}] {sku_id} ({sku_name}, {category}, Class {abc_class}): {on_hand_units} units on hand"
    " = {days_of_cover} days of cover vs {supplier_lead_time_days}-day lead time."
    " Forecasted demand next week: {forecast_demand_units} units."
    " Recommend ordering {suggested_order_qty} units now."
)
NULL_PLACEHOLDER = "nan"


def days_of_cover() -> Column:
    """Divide ``on_hand_units`` by mean daily demand, to 1 decimal place. Null unless the mean is positive."""
    cover = divide_half_even(
        col("on_hand_units") * 100, to_scaled_integer("avg_daily_demand", 2), 1
    )
    return when(col("avg_daily_demand") > 0, cover)


def urgency_tier(critical_fraction: float = CRITICAL_FRACTION) -> Column:
    """Classify reorder urgency: HIGH if cover is below the lead time, CRITICAL if below ``critical_fraction`` of it."""
    cover = col("days_of_cover")
    lead_time = col("supplier_lead_time_days")
    return (
        when(~col("needs_reorder"), "OK")
        .when(cover < lead_time * Decimal(str(critical_fraction)), "CRITICAL")
        .when(cover < lead_time, "HIGH")
        .otherwise("MEDIUM")
    )


def with_urgency(
    inventory: DataFrame, critical_fraction: float = CRITICAL_FRACTION
) -> DataFrame:
    """Add ``days_of_cover``, ``needs_reorder`` and ``urgency`` to reorder points with ``on_hand_units``."""
    needs_reorder = coalesce(
        col("on_hand_units") <= col("reorder_point_units"), lit(False)
    )
    flagged = inventory.withColumns(
        {"days_of_cover": days_of_cover(), "needs_reorder": needs_reorder}
    )
    return flagged.withColumn("urgency", urgency_tier(critical_fraction))


def forecast_order_qty(extra_days: int = EXTRA_COVER_DAYS) -> Column:
    """Return the order quantity that covers safety stock and forecast demand over the lead time plus ``extra_days``."""
    horizon = col("supplier_lead_time_days").cast("long") + extra_days
    shortfall_tenths = (
        to_scaled_integer("safety_stock_units", 1) - col("on_hand_units") * 10
    )
    quantity = divide_half_even(
        to_scaled_integer("forecast_demand_units", 1) * horizon + shortfall_tenths * 7,
        70,
        0,
    ).cast("long")
    return apply_moq(when(quantity < 0, 0).otherwise(quantity))


def alert_message(template: str = MESSAGE_TEMPLATE) -> Column:
    """Render ``template`` from the alert's columns, or return an empty string if no reorder is needed."""
    display_cols = {
        "days_of_cover": col("days_of_cover").cast("decimal(38,1)"),
        "forecast_demand_units": rint("forecast_demand_units").cast("long"),
    }
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            parts.append(
                coalesce(
                    display_cols.get(field, col(field)).cast("string"),
                    lit(NULL_PLACEHOLDER),
                )
            )
    return when(col("needs_reorder"), concat(*parts)).otherwise("")


def reorder_alerts(
    reorder_points: DataFrame,
    snapshot: DataFrame,
    forecast: DataFrame,
    catalog: DataFrame,
    extra_days: int = EXTRA_COVER_DAYS,
    critical_fraction: float = CRITICAL_FRACTION,
) -> DataFrame:
    """Return days of cover, urgency and order quantity for each SKU with a policy, a stock row and a forecast."""
    inventory = (
        reorder_points.join(
            network_on_hand(snapshot).fillna({"on_hand_units": 0}), "sku_id"
        )
        .join(forecast.select("sku_id", "forecast_demand_units"), "sku_id")
        .join(catalog.select("sku_id", "sku_name", "category"), "sku_id")
    )
    output_cols = [
        name
        for name in RESULT_SCHEMAS["reorder_alerts"].names
        if name != "alert_message"
    ]
    classified = with_urgency(inventory, critical_fraction)
    return classified.withColumn(
        "suggested_order_qty", forecast_order_qty(extra_days)
    ).select(output_cols)


def order_quantities(actions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join each action's ``cover_order_qty`` to its alert's ``forecast_order_qty``, urgency and any message."""
    cover_orders = actions.selectExpr(
        "sku_id", "abc_class", "action", "suggested_order_qty AS cover_order_qty"
    )
    alert_cols = [
        name for name in ("urgency", "alert_message") if name in alerts.columns
    ]
    forecast_orders = alerts.selectExpr(
        "sku_id", "suggested_order_qty AS forecast_order_qty", *alert_cols
    )
    return cover_orders.join(forecast_orders, "sku_id", "left")


def most_urgent_first(alerts: DataFrame) -> DataFrame:
    """Sort alerts by descending urgency, then ABC class, then SKU."""
    return alerts.orderBy(
        translate("urgency", URGENCY_SEVERITY).desc(), "abc_class", "sku_id"
    )


def open_alerts(
    alerts: DataFrame, urgency: str | None = None, k: int | None = None
) -> DataFrame:
    """Rank the alerts that need a reorder and add messages, optionally limited to one urgency or the top ``k``."""
    due_alerts = alerts.where("needs_reorder")
    if urgency is not None:
        due_alerts = due_alerts.where(col("urgency") == urgency)
    ranked = rank_rows(
        due_alerts.withColumn("severity", translate("urgency", URGENCY_SEVERITY)),
        "severity",
        ["abc_class", "sku_id"],
    )
    if k is not None:
        ranked = ranked.where(col("position") <= k)
    return ranked.select(
        "sku_id",
        "position",
        "sku_name",
        "category",
        "abc_class",
        "on_hand_units",
        "days_of_cover",
        "supplier_lead_time_days",
        "forecast_demand_units",
        "urgency",
        "suggested_order_qty",
        alert_message().alias("alert_message"),
    )


def urgency_counts(alerts: DataFrame) -> DataFrame:
    """Count the SKUs in each urgency tier, and how many of them need a reorder."""
    counts = count("*").alias("sku_count"), count_if("needs_reorder").alias(
        "reorder_count"
    )
    return alerts.groupBy("urgency").agg(*counts)
