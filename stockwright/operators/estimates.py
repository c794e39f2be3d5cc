"""Approximate aggregations using bounded-size sketches and histograms, for when an exact result needs a costly shuffle."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_format,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log1p,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from stockwright.functions.dates import month_start, week_start
from stockwright.operators.classes import ABC_THRESHOLDS_PCT, class_label
from stockwright.operators.joins import enrich_with_catalog, lookup_join
from stockwright.sources.schemas import SKU_SITE_KEY
from stockwright.sources.workspace import materialize

# Sketches of 2**14 entries have a standard error of 0.8%.
SKETCH_BITS = 14
# Each input split emits one sketch per group. These are first merged in parallel across this many partitions.
MERGE_PARTITIONS = 256
QUANTILE_PCTS = (50, 90, 95, 98)
REVENUE_BINS = 1024


def _with_merge_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_part", spark_partition_id() % MERGE_PARTITIONS)


def approx_sales_profile(sales: DataFrame) -> DataFrame:
    """Return the row count, date range and approximate distinct SKU, site and SKU-site counts per month and overall.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    The overall row, labeled ``all``, merges the monthly sketches.
    """
    distinct_keys = {
        "sku_count": ["sku_id"],
        "site_count": ["fc_id"],
        "pair_count": SKU_SITE_KEY,
    }
    monthly = (
        _with_merge_partition(sales)
        .groupBy(month_start().alias("month"), "merge_part")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *[
                theta_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ],
        )
    )
    profile = monthly.rollup("month").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[
            theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in distinct_keys
        ],
    )
    period = coalesce(date_format("month", "yyyy-MM"), lit("all"))
    return profile.select(period.alias("period"), *profile.columns[1:])


def approx_demand_quantiles(
    sales: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = QUANTILE_PCTS
) -> DataFrame:
    """Compute quantiles of site-level daily demand per category, for promotion and non-promotion days.

    Demand has low cardinality, so it is summarized as a row count per value. These counts are merged in parallel
    and give exact quantiles.
    """
    on_promo = col("is_promo_day").eqNullSafe(1).alias("on_promo")
    demand = sales.where("demand_units IS NOT NULL").select(
        "sku_id", on_promo, "demand_units"
    )
    group_window = Window.partitionBy("category", "on_promo")
    count_sum = F.sum("count")
    return (
        enrich_with_catalog(demand, catalog, "category")
        .groupBy("category", "on_promo", "demand_units")
        .count()
        .withColumns(
            {
                "at_or_below": count_sum.over(group_window.orderBy("demand_units")),
                "row_count": count_sum.over(group_window),
            }
        )
        .withColumn("quantile_pct", explode(lit(list(percentiles))))
        .where("100 * at_or_below >= quantile_pct * row_count")
        .groupBy("category", "on_promo", "quantile_pct", "row_count")
        .agg(F.min("demand_units").alias("demand_units"))
    )


def approx_abc_classes(
    revenue: DataFrame,
    thresholds_pct: tuple[int, int] = ABC_THRESHOLDS_PCT,
    tolerance_pct: float = 0.5,
) -> DataFrame:
    """Classify SKUs with positive revenue using two thresholds estimated from a histogram, avoiding a sort.

    Only a SKU whose cumulative share is within ``tolerance_pct`` below a class boundary can fall one class too low.
    """
    positive_revenue = materialize(revenue.select("sku_id", "revenue_12m")).where(
        "revenue_12m > 0"
    )
    buckets = _revenue_histogram(
        positive_revenue,
        *positive_revenue.agg(F.min("revenue_12m"), F.max("revenue_12m")).first(),
    )
    one_percent = Decimal(sum(bucket.revenue for bucket in buckets)) / 100
    tolerance = one_percent * Decimal(tolerance_pct)
    revenue_thresholds = [
        _revenue_threshold(positive_revenue, buckets, one_percent * pct, tolerance)
        for pct in thresholds_pct
    ]
    return positive_revenue.withColumn(
        "abc_class",
        class_label(
            *[col("revenue_12m") > threshold for threshold in revenue_thresholds]
        ),
    )


def _revenue_histogram(
    revenue: DataFrame, min_revenue: Decimal, max_revenue: Decimal
) -> list[Row]:
    """Build a log-scale histogram of revenues from ``min_revenue`` to ``max_revenue``, highest bucket first."""
    value = col("revenue_12m")
    log_scaled = try_divide(
        log1p(value - min_revenue), log1p(lit(max_revenue) - min_revenue)
    )
    buckets = (
        revenue.where(value.between(min_revenue, max_revenue))
        .groupBy(floor(log_scaled * REVENUE_BINS))
        .agg(
            F.sum(value).alias("revenue"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    return sorted(buckets.collect(), key=lambda bucket: bucket.lowest, reverse=True)


def _revenue_threshold(
    revenue: DataFrame,
    buckets: list[Row],
    remaining_revenue: Decimal,
    tolerance: Decimal,
) -> Decimal:
    """Find the threshold above which SKU revenues sum to at most ``remaining_revenue``.

    A bucket that is too coarse to meet ``tolerance`` is split recursively.
    """
    for bucket in buckets:
        if bucket.revenue > remaining_revenue:
            if remaining_revenue <= tolerance or bucket.lowest == bucket.highest:
                return bucket.highest
            return _revenue_threshold(
                revenue,
                _revenue_histogram(revenue, bucket.lowest, bucket.highest),
                remaining_revenue,
                tolerance,
            )
        remaining_revenue -= bucket.revenue
    return Decimal(0)


def stockout_summaries(sales: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum lost units per region and week, with a mergeable HyperLogLog sketch of the affected SKUs in ``skus``."""
    stockouts = sales.where("lost_sales_units > 0").select(
        *SKU_SITE_KEY, week_start().alias("week_start"), "lost_sales_units"
    )
    return (
        lookup_join(stockouts, sites.select("fc_id", "region"), "fc_id", "left")
        .transform(_with_merge_partition)
        .groupBy("region", "week_start", "merge_part")
        .agg(
            F.sum("lost_sales_units").alias("lost_units"),
            hll_sketch_agg(xxhash64("sku_id"), SKETCH_BITS).alias("skus"),
        )
        .groupBy("region", "week_start")
        .agg(
            F.sum("lost_units").alias("lost_units"), hll_union_agg("skus").alias("skus")
        )
    )


def stockout_reach(summaries: DataFrame, weeks: int = 12) -> DataFrame:
    """Estimate the distinct SKUs with lost sales in each week and in the trailing ``weeks`` ending with it."""
    is_current_week = col("weeks_later") == 0
    return (
        summaries.withColumn("weeks_later", explode(lit(list(range(weeks)))))
        .groupBy(
            "region", date_add("week_start", col("weeks_later") * 7).alias("week_start")
        )
        .agg(
            F.sum(when(is_current_week, col("lost_units"))).alias("lost_units"),
            F.max(when(is_current_week, hll_sketch_estimate("skus"))).alias(
                "skus_week"
            ),
            hll_sketch_estimate(hll_union_agg("skus")).alias(f"skus_{weeks}_weeks"),
        )
        .where("lost_units IS NOT NULL")
    )
