"""Weekly demand normalized by each SKU's rolling mean, so high- and low-volume SKUs are comparable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from stockwright.operators.features import latest_per_sku
from stockwright.sources.schemas import SKU_WEEK_KEY

TREND_WEEKS = 6
MIN_TREND_WEEKS = 3
SPIKE, DROP = "DEMAND SPIKE", "DEMAND DROP"
TREND_COLUMNS = [*SKU_WEEK_KEY, "demand_units", "trend_units", "ratio_to_trend"]


def _with_trend(weekly: DataFrame, window_size: int, min_periods: int) -> DataFrame:
    """Add the rolling mean of demand and each week's ratio to it.

    The ratio uses a single division of integers, so equal ratios compare equal and match thresholds exactly.
    """
    window = (
        Window.partitionBy("sku_id")
        .orderBy("week_start")
        .rowsBetween(1 - window_size, 0)
    )
    week_count = when(col("weeks") >= min_periods, col("weeks"))
    return (
        weekly.withColumns(
            {
                "weeks": count("*").over(window),
                "recent_units": F.sum("demand_units").over(window),
            }
        )
        .withColumn("trend_units", col("recent_units") / week_count)
        .withColumn(
            "ratio_to_trend",
            try_divide(col("demand_units") * week_count, "recent_units") + 0.0,
        )
    )


def trend_ratio(
    weekly: DataFrame,
    window_size: int = TREND_WEEKS,
    min_periods: int = MIN_TREND_WEEKS,
    min_weeks: int = 10,
    min_ratios: int = 8,
) -> DataFrame:
    """Divide each week's demand by the rolling mean of the ``window_size`` rows ending with that week.

    Weeks whose window has a zero mean or fewer than ``min_periods`` rows have no ratio and are excluded, as
    are SKUs with too few weeks or ratios to establish a baseline.
    """
    sku_window = Window.partitionBy("sku_id")
    eligible = (count("*").over(sku_window) >= min_weeks) & (
        count("ratio_to_trend").over(sku_window) >= min_ratios
    )
    return (
        _with_trend(weekly, window_size, min_periods)
        .withColumn("eligible", eligible)
        .where("eligible AND ratio_to_trend IS NOT NULL")
        .select(TREND_COLUMNS)
    )


def with_signals(
    weekly: DataFrame, spike_ratio: float = 1.5, drop_ratio: float = 0.5
) -> DataFrame:
    """Add each week's trend and signal (spike, drop or normal). The trend is null for a SKU's first two weeks."""
    ratio = col("ratio_to_trend")
    signal = (
        when(ratio >= spike_ratio, SPIKE)
        .when(ratio <= drop_ratio, DROP)
        .otherwise("NORMAL")
    )
    return (
        _with_trend(weekly, TREND_WEEKS, MIN_TREND_WEEKS)
        .drop("weeks", "recent_units")
        .withColumn("signal", signal)
    )


def trend_signals(
    weekly: DataFrame, spike_ratio: float = 1.5, drop_ratio: float = 0.5
) -> DataFrame:
    """Classify the latest week as a spike, a drop or normal for each SKU with at least three weeks of data."""
    latest = latest_per_sku(with_signals(weekly, spike_ratio, drop_ratio))
    return latest.where("trend_units IS NOT NULL").select(*TREND_COLUMNS, "signal")
