"""Point-in-time reorder policies for multiple historical dates, computed in a single pass over sales."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    datediff,
    explode,
    get,
    lit,
    when,
)

from stockwright.functions.dates import window_start
from stockwright.functions.measures import sums
from stockwright.operators.demand import (
    MOMENT_COLUMNS,
    STATS_DAYS,
    daily_demand,
    day_moments,
)
from stockwright.operators.policy import policy_from_sums
from stockwright.operators.revenue import REVENUE_DAYS


def reorder_points_on(
    sales: DataFrame, catalog: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute ``reorder_points`` for each ``as_of`` date in ``dates``, using only sales on or before that date."""
    return policy_from_sums(
        _window_totals(sales, sorted(set(dates))), catalog, per=["as_of"]
    )


def _window_totals(sales: DataFrame, dates: list[date]) -> DataFrame:
    """Sum units sold over the revenue window and demand moments over the statistics window, per SKU and date.

    Windows for nearby dates mostly overlap, so consecutive days that belong to the same windows are pre-aggregated
    into segments. Only the segments are replicated for each date.
    """
    day = col("date")
    segment_start = _segment_start_date(dates)
    # Days before the earliest statistics window only affect revenue, so they do not need daily granularity.
    bucket_date = when(day >= window_start(dates[0], STATS_DAYS), day).otherwise(
        segment_start
    )
    sales_in_range = sales.where(
        day.between(window_start(dates[0], REVENUE_DAYS), dates[-1])
    )
    segment_totals = (
        daily_demand(sales_in_range.withColumn("date", bucket_date))
        .repartition("sku_id")
        .withColumns(day_moments())
        .groupBy("sku_id", segment_start.alias("date"))
        .agg(*sums("sold_units", *MOMENT_COLUMNS))
    )
    age_days = datediff("as_of", "date")
    return (
        segment_totals.withColumn("as_of", explode(lit(dates)))
        .where(age_days.between(0, REVENUE_DAYS - 1))
        .groupBy("sku_id", "as_of")
        .agg(
            F.sum("sold_units").alias("units_sold_12m"),
            *[
                F.sum(when(age_days < STATS_DAYS, col(name))).alias(name)
                for name in MOMENT_COLUMNS
            ],
        )
    )


def _segment_start_date(dates: list[date]) -> Column:
    """Return the latest boundary (a window's first day, or the day after its last) on or before the row's ``date``."""
    window_starts = {
        window_start(day, length)
        for day in dates
        for length in (STATS_DAYS, REVENUE_DAYS)
    }
    boundaries = sorted(window_starts | {day + timedelta(days=1) for day in dates})
    start_by_day = concat(
        *[
            array_repeat(lit(start), (end - start).days)
            for start, end in pairwise(boundaries)
        ]
    )
    return get(start_by_day, datediff("date", lit(boundaries[0])))
