"""Per-SKU sales aggregates shared by demand statistics, revenue classification and fill rates.

Each analysis can also read the sales directly. Jobs that run several use this summary to scan the sales only once.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit, when

from stockwright.functions.measures import sums
from stockwright.operators.demand import (
    MOMENT_COLUMNS,
    STATS_DAYS,
    day_moments,
    rounded_stats,
)
from stockwright.operators.revenue import REVENUE_DAYS, with_revenue_and_margin
from stockwright.sources.schemas import FLOW_UNIT_COLUMNS


def sku_summary(
    sales: DataFrame,
    as_of: date,
    stats_days: int = STATS_DAYS,
    revenue_days: int = REVENUE_DAYS,
    *,
    with_moments: bool = True,
) -> DataFrame:
    """Aggregate units per SKU over the full history and over two trailing windows ending on ``as_of``.

    The revenue window provides ``units_sold_12m``. If ``with_moments`` is set, the statistics window provides the
    demand ``MOMENT_COLUMNS``. Only that window keeps daily granularity; older rows are combined before the shuffle.
    """
    age = col("age")
    in_stats_window = age.between(0, stats_days - 1)
    in_revenue_window = age.between(0, revenue_days - 1)
    sales_with_age = sales.withColumn("age", datediff(lit(as_of), "date"))
    moments = []
    if with_moments:
        age_bucket = (
            when(in_stats_window, age).when(in_revenue_window, stats_days).otherwise(-1)
        )
        sales_with_age = sales_with_age.groupBy("sku_id", age_bucket.alias("age")).agg(
            *sums(*FLOW_UNIT_COLUMNS)
        )
        moments = [
            F.sum(when(in_stats_window, value)).alias(name)
            for name, value in day_moments().items()
        ]
    return sales_with_age.groupBy("sku_id").agg(
        *sums(*FLOW_UNIT_COLUMNS),
        bool_or(in_revenue_window).alias("in_revenue_window"),
        F.sum(when(in_revenue_window, col("sold_units"))).alias("units_sold_12m"),
        *moments,
    )


def demand_stats_from_summary(summary: DataFrame) -> DataFrame:
    """Compute ``demand_stats`` from a :func:`sku_summary`."""
    return rounded_stats(
        summary.where("days_observed > 0").select("sku_id", *MOMENT_COLUMNS)
    )


def revenue_from_summary(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``sku_revenue`` from a :func:`sku_summary`."""
    return with_revenue_and_margin(
        summary.where("in_revenue_window").select("sku_id", "units_sold_12m"), catalog
    )
