"""Validate the safety stock formula against observed demand and forecast errors."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    flatten,
    greatest,
    isnotnull,
    lead,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from stockwright.functions.dates import last_complete_week, window_start
from stockwright.functions.measures import percent, total, translate
from stockwright.operators.baselines import forecast_moving_average
from stockwright.operators.periods import latest_date
from stockwright.operators.policy import SERVICE_TARGET_PCT

HISTORY_DAYS = 365
ERROR_WEEKS = 26


def _cumulative_demand(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return an array of cumulative daily demand per SKU, with a leading 0 before its first day in the window.

    Earlier rows are grouped under the day before the window, only to indicate that the SKU already existed.
    """
    day_before_window = first_day - timedelta(days=1)
    sku_window = Window.partitionBy("sku_id").orderBy("date")
    days_until_next = coalesce(datediff(lead("date").over(sku_window), "date"), lit(1))
    days_held = days_until_next - (col("date") == day_before_window).cast("int")
    steps = sort_array(collect_list(struct("date", "running", "days_held")))
    running_totals = flatten(
        transform(steps, lambda step: array_repeat(step["running"], step["days_held"]))
    )
    return (
        sales.where(col("date") <= last_day)
        .groupBy("sku_id", greatest("date", lit(day_before_window)).alias("date"))
        .agg(total(when(col("date") >= first_day, col("demand_units"))).alias("demand"))
        .withColumns(
            {"running": F.sum("demand").over(sku_window), "days_held": days_held}
        )
        .groupBy("sku_id")
        .agg(array_prepend(running_totals, lit(0).cast("long")).alias("running"))
    )


def empirical_reorder_points(
    sales: DataFrame,
    points: DataFrame,
    days: int = HISTORY_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the empirical quantile of lead-time demand at each SKU's service level target.

    Uses every rolling lead-time period that falls within both the trailing window and the SKU's sales history.
    ``covered_pct`` is the percentage of periods whose demand the formula-based reorder point would have covered.
    """
    as_of = as_of or latest_date(sales)
    lead_time = col("supplier_lead_time_days")
    running = col("running")
    span_count = col("span_count")
    span_demand = transform(
        F.slice(running, lead_time + 1, span_count),
        lambda end_total, i: end_total - running[i],
    )
    target_pct = translate("abc_class", SERVICE_TARGET_PCT)
    covered_spans = F.filter(
        "spans", lambda demand: demand <= col("reorder_point_units")
    )
    return (
        points.where((lead_time >= 1) & isnotnull("reorder_point_units"))
        .join(_cumulative_demand(sales, window_start(as_of, days), as_of), "sku_id")
        .withColumn("span_count", array_size(running) - lead_time)
        .where(span_count > 0)
        .withColumn("spans", sort_array(span_demand))
        .select(
            "sku_id",
            "abc_class",
            "reorder_point_units",
            target_pct.alias("target_pct"),
            span_count.cast("long").alias("span_count"),
            element_at("spans", ceil(span_count * target_pct / 100).cast("int")).alias(
                "empirical_point_units"
            ),
            percent(array_size(covered_spans), span_count).alias("covered_pct"),
        )
    )


def forecast_error_safety_stock(
    features: DataFrame, points: DataFrame, as_of: date, weeks: int = ERROR_WEEKS
) -> DataFrame:
    """Compute safety stock from the moving-average forecast's RMSE and compare it with the formula-based value.

    Errors are measured over the last ``weeks`` complete weeks. The formula assumes independent daily demand, so it
    underestimates safety stock for trending or autocorrelated demand and overestimates it for stable weekly
    seasonality. Weekly forecast errors capture both effects.
    """
    last_week = last_complete_week(as_of)
    error = col("demand_units") - forecast_moving_average()
    error_stats = (
        features.where(
            col("week_start").between(last_week - timedelta(weeks=weeks - 1), last_week)
        )
        .groupBy("sku_id")
        .agg(
            count("*").alias("error_weeks"),
            sqrt(avg(error * error)).alias("weekly_rmse"),
        )
    )
    error_safety_stock = (
        col("service_level_z")
        * col("weekly_rmse")
        * sqrt(col("supplier_lead_time_days") / 7)
    )
    return (
        points.where("supplier_lead_time_days >= 0")
        .join(error_stats, "sku_id")
        .select(
            "sku_id",
            "abc_class",
            "error_weeks",
            "weekly_rmse",
            "safety_stock_units",
            error_safety_stock.alias("error_safety_stock_units"),
            (error_safety_stock - col("safety_stock_units")).alias("shortfall_units"),
        )
    )
