"""Prioritize due orders under a limited purchasing budget."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from stockwright.functions.measures import total, translate
from stockwright.operators.alerts import URGENCY_SEVERITY
from stockwright.operators.periods import trailing_window
from stockwright.operators.policy import EXTRA_COVER_DAYS
from stockwright.operators.ranking import rank_rows
from stockwright.operators.service import sku_totals


def cost_of_sales(
    sales: DataFrame,
    catalog: DataFrame,
    days: int = EXTRA_COVER_DAYS,
    as_of: date | None = None,
) -> Decimal:
    """Return the cost of goods sold in a trailing window, which is the budget that keeps inventory value constant."""
    sku_sales = sku_totals(trailing_window(sales, days, as_of)).join(catalog, "sku_id")
    return sku_sales.agg(total(col("sold_units") * col("unit_cost"))).first()[0]


def order_budget_plan(
    alerts: DataFrame, catalog: DataFrame, budget: Decimal
) -> DataFrame:
    """Rank due orders by alert priority, with their cost and whether ``budget`` covers them.

    An order is funded if its cumulative cost (``running_value``) is within the budget, so a cheap order is never
    funded ahead of a more urgent one. Without a quantity or a valid cost, ``order_value`` and ``is_funded`` are null.
    """
    valid_cost = when(col("unit_cost") >= 0, col("unit_cost"))
    passthrough_cols = ["urgency", "abc_class", "suggested_order_qty"]
    orders = (
        alerts.where("needs_reorder")
        .join(catalog.select("sku_id", "unit_cost"), "sku_id")
        .select(
            "sku_id",
            *passthrough_cols,
            (col("suggested_order_qty") * valid_cost).alias("order_value"),
            translate("urgency", URGENCY_SEVERITY).alias("severity"),
        )
    )
    return rank_rows(
        orders, "severity", ["abc_class", "sku_id"], amount="order_value"
    ).select(
        "sku_id",
        "position",
        *passthrough_cols,
        "order_value",
        col("running_total").alias("running_value"),
        when(isnotnull("order_value"), col("running_total") <= budget).alias(
            "is_funded"
        ),
    )
