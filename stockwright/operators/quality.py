"""Data quality checks for the assumptions that downstream analyses make about the sales table."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    countDistinct,
    datediff,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    unix_date,
    weekday,
    when,
)

from stockwright.functions.measures import total, totals
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.sources.schemas import ALL_UNIT_COLUMNS, SKU_SITE_KEY
from stockwright.sources.workspace import materialize

BLOCK_BITS = 6


def has_negative_units() -> Column:
    """Return whether any non-null unit count in a sales row is negative."""
    return least(*ALL_UNIT_COLUMNS) < 0


def is_unbalanced() -> Column:
    """Return whether demand differs from sold plus lost units, or null if any of the three is null."""
    return col("demand_units") != col("sold_units") + col("lost_sales_units")


def dataset_profile(
    df: DataFrame, distinct_columns: Mapping[str, str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and exact distinct counts (output name -> source column), overall or per group."""
    distinct_counts = [
        countDistinct(column).alias(name) for name, column in distinct_columns.items()
    ]
    return df.groupBy(*group_by).agg(count("*").alias("row_count"), *distinct_counts)


def control_totals(
    read: Callable[[str], DataFrame], control_columns: Mapping[str, str], label: str
) -> DataFrame:
    """Return each dataset's name (in the ``label`` column), row count and control column sum."""
    return union_by_name(
        read(name).agg(
            lit(name).alias(label),
            count("*").alias("row_count"),
            total(column).cast("double").alias("control_total"),
        )
        for name, column in control_columns.items()
    )


def validate_daily_sales(
    sales: DataFrame, catalog: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count duplicate, incomplete, inconsistent, unknown-SKU and missing rows per site.

    Rows with the same date, SKU and site are duplicates, so a SKU-site pair has one distinct row per date.
    Dates are stored as bitmaps in 64-day blocks. This deduplicates during aggregation and avoids shuffling
    every row just to find duplicates.
    """
    quality_checks = {
        "null_rows": reduce(or_, map(isnull, ALL_UNIT_COLUMNS)),
        "negative_rows": has_negative_units(),
        "unbalanced_rows": is_unbalanced(),
        "wrong_weekday_rows": col("day_of_week") != weekday("date"),
    }
    day_bit = expr(f"shiftleft(1L, pmod(unix_date(date), {2**BLOCK_BITS}))")
    blocks = materialize(
        sales.groupBy(
            *SKU_SITE_KEY, shiftright(unix_date("date"), BLOCK_BITS).alias("block")
        ).agg(
            count("*").alias("row_count"),
            bit_or(day_bit).alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *[
                bit_count(bit_or(when(failed, day_bit))).alias(name)
                for name, failed in quality_checks.items()
            ],
        )
    )
    day_count = F.sum(bit_count("days"))
    sku_site_counts = blocks.groupBy(*SKU_SITE_KEY).agg(
        *totals("row_count", *quality_checks),
        day_count.alias("distinct_rows"),
        (datediff(F.max("last_date"), F.min("first_date")) + 1 - day_count).alias(
            "missing_days"
        ),
    )
    site_blocks = blocks.groupBy("fc_id", "block").agg(bit_or("days").alias("days"))
    site_date_counts = site_blocks.groupBy("fc_id").agg(day_count.alias("date_count"))
    return (
        lookup_join(
            sku_site_counts,
            catalog.selectExpr("sku_id", "true AS known_sku"),
            "sku_id",
            "left",
            derived=True,
        )
        .groupBy("fc_id")
        .agg(
            *totals("row_count", "distinct_rows", "missing_days", *quality_checks),
            count("*").alias("sku_count"),
            total(when(isnull("known_sku"), col("distinct_rows"))).alias(
                "unknown_sku_rows"
            ),
        )
        .join(site_date_counts, "fc_id")
        .join(sites.selectExpr("fc_id", "true AS known_site"), "fc_id", "left")
        .select(
            "fc_id",
            isnotnull("known_site").alias("is_known_site"),
            "row_count",
            (col("row_count") - col("distinct_rows")).alias("repeated_rows"),
            "sku_count",
            "date_count",
            *quality_checks,
            "unknown_sku_rows",
            "missing_days",
        )
    )
