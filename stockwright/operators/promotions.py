"""Promotion tagging and demand uplift analysis.

Date ranges are exploded to one row per day, which turns each range join into an equi-join against a
table whose size depends on the calendar rather than on sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from stockwright.functions.dates import week_start
from stockwright.functions.measures import percent, totals
from stockwright.operators.joins import lookup_join
from stockwright.sizes import fits_broadcast

BASELINE_DAYS = 28
UPLIFT_SUMS = ("row_count", "demand_units", "sold_units")


def _explode_window_days(promotions: DataFrame, days_before: int = 0) -> DataFrame:
    dates = sequence(date_sub("start_date", days_before), "end_date")
    return promotions.where("start_date <= end_date").withColumn("date", explode(dates))


def tag_promotions(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the promotion active on each row's date. If promotions overlap, use the lowest ``priority`` value."""
    calendar = (
        _explode_window_days(promotions)
        .groupBy("date")
        .agg(
            F.min("priority").alias("priority"),
            min_by("multiplier", "priority").alias("multiplier"),
        )
    )
    return lookup_join(df, calendar, "date", "left").select(
        *df.columns,
        "priority",
        coalesce("multiplier", lit(1.0)).alias("promo_multiplier"),
        isnotnull("priority").cast("int").alias("promo_flag"),
    )


def with_planned_promotions(weeks: DataFrame, promotions: DataFrame) -> DataFrame:
    """Set ``is_promo_week`` from the promotion calendar, which is known in advance, unlike site-reported flags."""
    promo_weeks = _explode_window_days(promotions).select(
        week_start().alias("week_start"), lit(1).alias("is_promo_week")
    )
    return lookup_join(
        weeks.drop("is_promo_week"), promo_weeks.distinct(), "week_start", "left"
    ).fillna({"is_promo_week": 0})


def promo_uplift(
    sales: DataFrame,
    catalog: DataFrame,
    promotions: DataFrame,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute demand uplift and fill rate per promotion and category, with prior promotion-free days as baseline."""
    promo_dates = (
        _explode_window_days(promotions)
        .select("date", lit(True).alias("promoted"))
        .distinct()
    )
    in_promo = col("date") >= col("start_date")
    calendar = (
        _explode_window_days(promotions, baseline_days)
        .join(promo_dates, "date", "left")
        .where(in_promo | isnull("promoted"))
    )
    demand = sales.where("demand_units IS NOT NULL").withColumn("row_count", lit(1))
    categories = catalog.select("sku_id", "category")
    if not fits_broadcast(categories):
        demand = _aggregate_equivalent_days(
            demand, calendar.select("date", "priority", in_promo.alias("during"))
        )
    daily_totals = (
        demand.join(categories, "sku_id")
        .groupBy("category", "date")
        .agg(*totals(*UPLIFT_SUMS))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    def mean_demand(condition: Column) -> Column:
        return sum_if("demand_units", condition) / sum_if("row_count", condition)

    return (
        daily_totals.join(calendar, "date")
        .groupBy("priority", "category", col("multiplier").alias("planned_multiplier"))
        .agg(
            mean_demand(in_promo).alias("promo_mean_demand"),
            mean_demand(~in_promo).alias("baseline_mean_demand"),
            try_divide(mean_demand(in_promo), mean_demand(~in_promo)).alias("uplift"),
            percent(
                sum_if("sold_units", in_promo), sum_if("demand_units", in_promo)
            ).alias("fill_rate_pct"),
        )
        .where("promo_mean_demand IS NOT NULL")
    )


def _aggregate_equivalent_days(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pre-aggregate each SKU over days in the same promotion and baseline periods, keyed by their earliest ``date``.

    This reduces the shuffle for the catalog join to a few rows per SKU and promotion, regardless of site count.
    """
    date_mapping = (
        calendar.groupBy("date")
        .agg(sort_array(collect_list(struct("priority", "during"))).alias("parts"))
        .select(
            "date", F.min("date").over(Window.partitionBy("parts")).alias("first_alike")
        )
    )
    grouped = lookup_join(df, date_mapping, "date").groupBy(
        "sku_id", col("first_alike").alias("date")
    )
    return grouped.agg(*totals(*UPLIFT_SUMS))
