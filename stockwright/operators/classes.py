"""ABC classification: the few SKUs that generate most of the revenue get the highest service level."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    nullifzero,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from stockwright.functions.exact import percent_half_up
from stockwright.functions.measures import total
from stockwright.operators.joins import union_by_name
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.operators.ranking import rank_rows
from stockwright.operators.revenue import REVENUE_DAYS, with_revenue_and_margin
from stockwright.sources.schemas import TEXT, schema
from stockwright.sources.workspace import create_local_dataframe

ABC_CLASSES = ("A", "B", "C")
# Upper bounds of classes A and B, as cumulative percentages of revenue.
ABC_THRESHOLDS_PCT = (80, 95)


def class_label(is_class_a: Column, is_class_b: Column) -> Column:
    """Return the first class whose condition is true, or C if both conditions are false or null."""
    return when(is_class_a, "A").when(is_class_b, "B").otherwise("C")


def _rank_by_revenue(revenue: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    ranked = rank_rows(
        revenue, "revenue_12m", ["sku_id"], amount="revenue_12m", per=per
    )
    return ranked.withColumnRenamed("first_peer", "revenue_rank")


def abc_classification(
    revenue: DataFrame,
    thresholds_pct: tuple[int, int] = ABC_THRESHOLDS_PCT,
    per: Sequence[str] = (),
) -> DataFrame:
    """Rank SKUs by ``revenue_12m`` and classify them by cumulative percentage, rounded to 2 decimal places.

    The percentage includes the SKU's own revenue, so a SKU that crosses a threshold falls in the next class.
    Ties share a rank but accumulate in ``sku_id`` order. ``per`` lists partition columns, such as a period,
    to classify several groups at once.
    """
    cumulative_pct = col("cumulative_pct_revenue")
    return (
        _rank_by_revenue(revenue, per)
        .withColumn(
            "cumulative_pct_revenue",
            percent_half_up(col("running_total"), col("grand_total"), 2),
        )
        .withColumn(
            "abc_class", class_label(*[cumulative_pct <= pct for pct in thresholds_pct])
        )
        .select(*revenue.columns, "revenue_rank", "cumulative_pct_revenue", "abc_class")
    )


def abc_classification_peers(
    revenue: DataFrame,
    catalog: DataFrame,
    thresholds_pct: tuple[int, int] = ABC_THRESHOLDS_PCT,
) -> DataFrame:
    """Classify every catalog SKU, giving SKUs with equal revenue the same unrounded cumulative share and class."""
    sku_revenue = revenue.select("sku_id", "units_sold_12m", "revenue_12m")
    catalog_revenue = catalog.select("sku_id", "category").join(
        sku_revenue, "sku_id", "left"
    )
    remaining_peers = col("last_peer") - col("position")
    cumulative_revenue = col("running_total") + remaining_peers * zeroifnull(
        "revenue_12m"
    )
    grand_total = col("grand_total")
    class_conditions = [
        signum(cumulative_revenue * 100 - grand_total * pct)
        != nullifzero(signum(grand_total))
        for pct in thresholds_pct
    ]
    return _rank_by_revenue(catalog_revenue).select(
        *catalog_revenue.columns,
        "revenue_rank",
        try_divide(cumulative_revenue.cast("double"), grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        class_label(*class_conditions).alias("abc_class"),
    )


def _sum_over_classes(column: str) -> Column:
    """Sum a column over an unpartitioned window, which is safe because a class summary has at most three rows."""
    return F.sum(column).over(Window.partitionBy())


def abc_summary(classified: DataFrame) -> DataFrame:
    """Return the SKU count and revenue of each non-empty class, with rounded percentages of the totals."""
    return (
        classified.groupBy("abc_class")
        .agg(count("*").alias("sku_count"), F.sum("revenue_12m").alias("revenue"))
        .select(
            "abc_class",
            "sku_count",
            percent_half_up(col("sku_count"), _sum_over_classes("sku_count"), 1).alias(
                "pct_of_skus"
            ),
            F.round("revenue").cast("double").alias("total_revenue"),
            percent_half_up(col("revenue"), _sum_over_classes("revenue"), 1).alias(
                "pct_of_revenue"
            ),
        )
    )


def abc_shares(classified: DataFrame) -> DataFrame:
    """Return unrounded SKU and revenue shares for A, B and C, including empty classes."""
    labels = create_local_dataframe(
        classified.sparkSession,
        [{"abc_class": label} for label in ABC_CLASSES],
        schema(abc_class=TEXT),
    )
    total_revenue = _sum_over_classes("revenue").cast("double")
    return (
        union_by_name([classified.select("abc_class", "sku_id", "revenue_12m"), labels])
        .groupBy("abc_class")
        .agg(count("sku_id").alias("sku_count"), total("revenue_12m").alias("revenue"))
        .select(
            "abc_class",
            "sku_count",
            try_divide("sku_count", _sum_over_classes("sku_count")).alias("sku_share"),
            try_divide(col("revenue").cast("double"), total_revenue).alias(
                "revenue_share"
            ),
        )
    )


def abc_migration(
    sales: DataFrame,
    catalog: DataFrame,
    days: int = REVENUE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return each SKU's class and rank in the current and previous periods, and its movement between classes."""
    as_of = as_of or latest_date(sales)
    period = when(col("date") > as_of - timedelta(days=days), "current").otherwise(
        "previous"
    )
    units_by_period = (
        trailing_window(sales, 2 * days, as_of)
        .groupBy("sku_id", period.alias("period"))
        .agg(F.sum("sold_units").alias("units_sold_12m"))
    )
    previous_class = col("previous_class")
    current_class = col("current_class")
    movement = (
        when(previous_class.isNull(), "new")
        .when(current_class.isNull(), "gone")
        .when(current_class < previous_class, "up")
        .when(current_class > previous_class, "down")
        .otherwise("same")
    )
    return (
        abc_classification(
            with_revenue_and_margin(units_by_period, catalog).select(
                "sku_id", "period", "revenue_12m"
            ),
            per=["period"],
        )
        .groupBy("sku_id")
        .pivot("period", ["previous", "current"])
        .agg(F.max("abc_class").alias("class"), F.max("revenue_rank").alias("rank"))
        .withColumn("movement", movement)
    )
