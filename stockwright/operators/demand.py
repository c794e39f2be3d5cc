"""Daily and weekly demand aggregates, and the statistics used by the reorder policy.

Demand is always summed across sites first. This reduces even the most widely stocked SKU to one row per day
before any window function runs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc_nulls_last,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from stockwright.functions.dates import last_complete_week, week_start
from stockwright.functions.exact import (
    WIDE_DECIMAL,
    divide_half_up,
    sqrt_floor_plus_ceil,
)
from stockwright.functions.measures import sums, totals
from stockwright.functions.weekdays import deduplicated_sum
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.operators.ranking import top_k_rows
from stockwright.sources.schemas import FLOW_UNIT_COLUMNS, SKU_SITE_KEY

STATS_DAYS = 90
# Cutoffs for the average demand interval and squared coefficient of variation (Syntetos, Boylan and Croston, JORS 2005).
RARE_INTERVAL, UNEVEN_VARIATION = 1.32, 0.49
MOMENT_COLUMNS = ("days_observed", "days_valued", "demand_sum", "demand_squares")


def daily_demand(sales: DataFrame, by: Sequence[str] = ("sku_id",)) -> DataFrame:
    """Sum demand, sales and lost sales per date and SKU. Duplicates are counted; an all-null group sums to null."""
    return sales.groupBy("date", *by).agg(*sums(*FLOW_UNIT_COLUMNS))


def weekly_demand(sales: DataFrame, *, count_copies: bool = True) -> DataFrame:
    """Aggregate demand and the promotion flag per SKU and week, treating null as 0.

    Partial weeks are kept and missing weeks are not filled in. With ``count_copies=False``, duplicates count once.
    """
    if not count_copies:
        sales = sales.groupBy(*SKU_SITE_KEY, week_start().alias("date")).agg(
            deduplicated_sum(col("demand_units")).alias("demand_units"),
            F.max(zeroifnull("is_promo_day")).alias("is_promo_day"),
        )
    is_promo_week = F.max(zeroifnull("is_promo_day")).alias("is_promo_week")
    return sales.groupBy("sku_id", week_start().alias("week_start")).agg(
        *totals("demand_units"), is_promo_week
    )


def day_moments() -> dict[str, Column]:
    """Return the contribution of one day's ``demand_units`` to each of the ``MOMENT_COLUMNS``.

    The values are integers, so their sums are independent of partitioning and can be subtracted exactly.
    """
    demand = zeroifnull("demand_units")
    has_value = col("demand_units").isNotNull().cast("long")
    return dict(
        zip(
            MOMENT_COLUMNS,
            [lit(1), has_value, demand, demand.cast(WIDE_DECIMAL) * demand],
            strict=True,
        )
    )


def _scatter() -> Column:
    """Return the population variance times the squared non-null count, which is always an integer."""
    return col("days_valued") * col("demand_squares") - col("demand_sum").cast(
        WIDE_DECIMAL
    ) * col("demand_sum")


def rounded_stats(moments: DataFrame) -> DataFrame:
    """Convert summed ``MOMENT_COLUMNS`` to the mean and population standard deviation, exact to 2 decimal places."""
    non_null_count = col("days_valued")
    scaled_stddev = sqrt_floor_plus_ceil(col("_scatter"))
    return (
        moments.withColumn("_scatter", _scatter() * 1000**2)
        .withColumn(
            "avg_daily_demand", divide_half_up(col("demand_sum"), non_null_count, 2)
        )
        .withColumn(
            "stddev_daily_demand",
            divide_half_up(scaled_stddev, non_null_count * 2000, 2),
        )
        .drop("_scatter", *MOMENT_COLUMNS[1:])
    )


def demand_stats(
    sales: DataFrame,
    days: int = STATS_DAYS,
    as_of: date | None = None,
    by: Sequence[str] = ("sku_id",),
) -> DataFrame:
    """Compute days observed, mean and population standard deviation of daily demand over a trailing window.

    Only recorded dates count. A date with all-null demand counts as observed but is excluded from the statistics.
    """
    daily = daily_demand(trailing_window(sales, days, as_of), by)
    return rounded_stats(
        daily.withColumns(day_moments()).groupBy(*by).agg(*sums(*MOMENT_COLUMNS))
    )


def top_demand_skus(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` SKUs with the highest mean daily demand."""
    return top_k_rows(stats, [desc_nulls_last("avg_daily_demand"), "sku_id"], k)


def rolling_demand_stats(sales: DataFrame, days: int = STATS_DAYS) -> DataFrame:
    """Compute unrounded demand statistics over the trailing ``days`` calendar days for each SKU and recorded date.

    Each rolling sum is the difference of two cumulative sums, so the cost per row is independent of window length.
    """
    sku_window = Window.partitionBy("sku_id").orderBy("day")
    cumulative_window = sku_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = sku_window.rangeBetween(Window.unboundedPreceding, -days)
    rolling_sums = {
        name: F.sum(name).over(cumulative_window)
        - zeroifnull(F.sum(name).over(expired_window))
        for name in MOMENT_COLUMNS
    }
    return (
        daily_demand(sales)
        .withColumns({"day": unix_date("date"), **day_moments()})
        .withColumns(rolling_sums)
        .select(
            "date",
            "sku_id",
            "days_observed",
            try_divide("demand_sum", "days_valued").alias("avg_daily_demand"),
            try_divide(sqrt(_scatter()), "days_valued").alias("stddev_daily_demand"),
        )
    )


def demand_variability(
    sales: DataFrame, weeks: int = 52, as_of: date | None = None, min_weeks: int = 8
) -> DataFrame:
    """Classify each SKU with demand in the last complete ``weeks`` as smooth, erratic, intermittent or lumpy.

    Safety stock assumes normally distributed demand, which only holds for smooth SKUs. A SKU is observed from the
    later of the window start and its first-ever demand to the window end, whether or not sites send zero-demand rows.
    A SKU observed for fewer than ``min_weeks`` is labeled ``too new``. ``demand_interval`` is observed weeks divided
    by weeks with demand, and ``squared_variation`` is the squared coefficient of variation over the weeks with demand.
    """
    last_week = last_complete_week(as_of or latest_date(sales))
    weeks_back = datediff(lit(last_week), "week_start") / 7 + 1
    demand_size = when(weeks_back <= weeks, col("demand_units").cast(WIDE_DECIMAL))
    selling_weeks = count(demand_size)
    squared_sum = F.sum(demand_size) * F.sum(demand_size)
    weeks_observed = least(F.max(weeks_back), lit(weeks))
    scaled_variance = selling_weeks * F.sum(demand_size * demand_size) - squared_sum
    is_intermittent = col("demand_interval") >= RARE_INTERVAL
    is_erratic = col("squared_variation") >= UNEVEN_VARIATION
    pattern = (
        when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return (
        weekly_demand(sales)
        .where((weeks_back >= 1) & (col("demand_units") > 0))
        .groupBy("sku_id")
        .agg(
            weeks_observed.cast("long").alias("weeks_observed"),
            selling_weeks.alias("selling_weeks"),
            try_divide(weeks_observed, selling_weeks).alias("demand_interval"),
            try_divide(
                scaled_variance.cast("double"), squared_sum.cast("double")
            ).alias("squared_variation"),
        )
        .where("selling_weeks > 0")
        .withColumn(
            "pattern",
            when(col("weeks_observed") < min_weeks, "too new").otherwise(pattern),
        )
    )
