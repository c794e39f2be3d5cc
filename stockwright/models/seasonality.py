"""Seasonal indexes by category and week of year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    weekofyear,
    zeroifnull,
)

from stockwright.functions.measures import totals
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.sources.workspace import materialize

SEASON_KEY = ["category", "week_of_year"]


def seasonal_index_fit(
    weekly: DataFrame, catalog: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit demand as a per-SKU level times a seasonal index per category and ISO week, normalized to a mean of 1.

    Simple weekly means would confound SKU launches and discontinuations with seasonality, so levels and indexes
    are fitted alternately. A level is proportional to its SKU's total demand, so SKUs with the same category
    and active weeks are aggregated into one cohort, and the iterations run over cohorts only.
    """
    sku_weeks = materialize(
        weekly.join(catalog.where("category IS NOT NULL"), "sku_id").select(
            "sku_id",
            "category",
            weekofyear("week_start").alias("week_of_year"),
            greatest("demand_units", lit(0)).alias("demand"),
        )
    )
    season_totals = materialize(
        sku_weeks.groupBy(*SEASON_KEY).agg(
            count("*").alias("sku_weeks"), *totals("demand")
        )
    )
    cohorts = materialize(
        sku_weeks.groupBy("sku_id", "category")
        .agg(sort_array(collect_list("week_of_year")).alias("weeks"), *totals("demand"))
        .groupBy("category", "weeks")
        .agg(*totals("demand"))
    )

    indexes = season_totals.withColumn("index", lit(1.0))
    for _ in range(iterations):
        indexes = _refit_indexes(season_totals, _fit_levels(cohorts, indexes))
    mean_index = avg("index").over(Window.partitionBy("category"))
    return indexes.select(
        *SEASON_KEY,
        "sku_weeks",
        try_divide("index", mean_index).alias("seasonal_index")
    )


def _fit_levels(cohorts: DataFrame, indexes: DataFrame) -> DataFrame:
    """Estimate each cohort's level as its demand divided by the sum of its weeks' seasonal indexes."""
    index_by_week = map_from_entries(collect_list(struct("week_of_year", "index")))
    patterns = materialize(
        indexes.groupBy("category").agg(index_by_week.alias("pattern"))
    )
    exposure = aggregate(
        "weeks", lit(0.0), lambda acc, week: acc + col("pattern")[week]
    )
    level = zeroifnull(try_divide("demand", exposure))
    return lookup_join(cohorts, patterns, "category").select(
        "category", "weeks", level.alias("level")
    )


def _refit_indexes(season_totals: DataFrame, levels: DataFrame) -> DataFrame:
    """Estimate each category-week's index as its demand divided by the sum of its SKU-weeks' levels."""
    weekly_levels = levels.select(
        "category", explode("weeks").alias("week_of_year"), "level"
    )
    return (
        union_by_name([season_totals, weekly_levels])
        .groupBy(*SEASON_KEY)
        .agg(*totals("sku_weeks", "demand", "level"))
        .withColumn("index", zeroifnull(try_divide("demand", "level")))
    )
