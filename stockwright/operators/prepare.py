"""Prepare raw catalog and sales data for analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bit_get,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    split,
    transform,
    trim,
    try_divide,
    when,
)

from stockwright.functions.dates import week_start
from stockwright.functions.weekdays import DAYS, by_day, weekday_bitmask
from stockwright.operators.joins import enrich_with_catalog, union_by_name
from stockwright.operators.periods import calendar_features, date_span
from stockwright.sources.schemas import (
    ALL_UNIT_COLUMNS,
    FLOW_UNIT_COLUMNS,
    SKU_SITE_KEY,
    SALES_KEY,
)


def sku_locations(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the ``|``-separated site list to one row per SKU and site, with base demand split evenly as ``daily_rate``.

    Entries are trimmed and deduplicated, and empty ones are dropped. ``extra_cols`` names catalog columns to include.
    """
    site_ids = transform(split("assigned_fcs", r"\|"), lambda site_id: trim(site_id))
    return (
        catalog.withColumn("sites", array_except(site_ids, lit([""])))
        .withColumn("site_count", array_size("sites").cast("long"))
        .select(
            "sku_id",
            explode("sites").alias("fc_id"),
            "site_count",
            try_divide(col("base_daily_demand").cast("double"), "site_count").alias(
                "daily_rate"
            ),
            *extra_cols,
        )
    )


def enrich_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add category, price and calendar columns to sales rows, keeping only SKUs in the catalog."""
    demand = sales.select(*SALES_KEY, "demand_units")
    enriched = enrich_with_catalog(demand, catalog, "category", "unit_price")
    return calendar_features(
        enriched.select(*demand.columns, "category", "unit_price"),
        first_day=date_span(sales)[0],
    )


def densify_daily(
    sales: DataFrame,
    pairs: DataFrame | None = None,
    span: tuple[date, date] | None = None,
) -> DataFrame:
    """Fill date gaps so that each SKU-site pair has one row per day, as statistics based on row counts require.

    The output covers the pairs in ``sales`` and any additional ``pairs`` over the inclusive date range ``span``,
    which defaults to that of ``sales``. Added rows have ``is_filled`` set, zero demand and forward-filled stock.
    Each recorded week is exploded into the days up to the next one, which avoids building and joining a date spine.
    """
    first_day, last_day = span or date_span(sales)
    df = sales.where(col("date") <= last_day).select(
        *SALES_KEY, *ALL_UNIT_COLUMNS, lit(True).alias("recorded")
    )
    if pairs is not None:
        df = union_by_name(
            [df, pairs.select(*SKU_SITE_KEY, lit(first_day).alias("date"))]
        )

    first_day_offset, last_day_offset = (
        datediff(lit(bound), "week_start") for bound in (first_day, last_day)
    )
    start_offset = when(col("is_first"), first_day_offset).otherwise(
        greatest(first_day_offset, lit(0))
    )
    end_offset = coalesce(col("days_to_next") - 1, last_day_offset)
    day_offset = col("day")
    is_filled = when(
        day_offset.between(0, 6), bit_get("recorded", day_offset) == 0
    ).otherwise(True)
    return (
        _recorded_weeks(df)
        .withColumn(
            "day",
            explode(
                when(start_offset <= end_offset, sequence(start_offset, end_offset))
            ),
        )
        .select(
            date_add("week_start", day_offset).alias("date"),
            *SKU_SITE_KEY,
            *[
                when(is_filled, 0).otherwise(get(name, day_offset)).alias(name)
                for name in FLOW_UNIT_COLUMNS
            ],
            get("stock", least(day_offset, lit(6))).alias("closing_stock_units"),
            is_filled.alias("is_filled"),
        )
    )


def _recorded_weeks(df: DataFrame) -> DataFrame:
    """Aggregate by SKU, site and week, with a daily array for each unit column and for forward-filled ``stock``."""
    week_window = Window.partitionBy(*SKU_SITE_KEY).orderBy("week_start")
    prior_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    last_known_stock = [
        coalesce(*[get("closing_stock_units", i) for i in range(day, -1, -1)])
        for day in DAYS
    ]
    return (
        df.groupBy(*SKU_SITE_KEY, week_start().alias("week_start"))
        .agg(
            weekday_bitmask(col("recorded")).alias("recorded"),
            *map(by_day, ALL_UNIT_COLUMNS),
        )
        .select(
            "*",
            lag("week_start").over(week_window).isNull().alias("is_first"),
            datediff(lead("week_start").over(week_window), "week_start").alias(
                "days_to_next"
            ),
            last(last_known_stock[-1], ignorenulls=True)
            .over(prior_window)
            .alias("carried_stock"),
        )
        .withColumn(
            "stock",
            array([coalesce(stock, "carried_stock") for stock in last_known_stock]),
        )
    )
