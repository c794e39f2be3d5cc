"""Backtest reorder alerts on historical dates against the stockouts that followed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    pmod,
)

from stockwright.functions.measures import percent, totals
from stockwright.operators.alerts import with_urgency
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.operators.policy_history import reorder_points_on
from stockwright.operators.stock import book_stock
from stockwright.sources.workspace import materialize

CHECK_KEY = ["sku_id", "run_date"]


def urgency_on(
    sales: DataFrame, catalog: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute cover and urgency per SKU for each ``run_date`` in ``dates``, using that day's policy and book stock."""
    stock = (
        book_stock(sales, dates)
        .withColumnRenamed("date", "run_date")
        .groupBy(*CHECK_KEY)
        .agg(*totals("on_hand_units"))
    )
    points = materialize(reorder_points_on(sales, catalog, dates)).withColumnRenamed(
        "as_of", "run_date"
    )
    return with_urgency(points.join(stock, CHECK_KEY))


def alert_outcomes(
    sales: DataFrame,
    catalog: DataFrame,
    checks: int = 4,
    days: int = 7,
    as_of: date | None = None,
) -> DataFrame:
    """Compute stockout rates per urgency tier over the last ``checks`` reorder checks, spaced ``days`` days apart.

    Each check is evaluated over the days up to the next one. The tiers are useful if the stockout rate decreases
    from CRITICAL to OK. Lost sales in the OK tier are those the policy failed to alert on.
    """
    as_of = as_of or latest_date(sales)
    run_dates = [
        as_of - timedelta(days=days * offset) for offset in range(1, checks + 1)
    ]
    days_since_check = days - pmod(datediff(lit(as_of), "date"), days)
    outcomes = (
        trailing_window(sales, checks * days, as_of)
        .groupBy("sku_id", date_sub("date", days_since_check).alias("run_date"))
        .agg(
            *totals("demand_units", "lost_sales_units"),
            bool_or(col("lost_sales_units") > 0).alias("ran_out"),
        )
    )
    return (
        urgency_on(sales, catalog, run_dates)
        .join(outcomes, CHECK_KEY, "left")
        .groupBy("urgency")
        .agg(
            count("*").alias("sku_checks"),
            count_if("ran_out").alias("stockouts"),
            *totals("demand_units", "lost_sales_units"),
        )
        .withColumn("stockout_pct", percent("stockouts", "sku_checks"))
        .withColumn("pct_demand_lost", percent("lost_sales_units", "demand_units"))
    )
