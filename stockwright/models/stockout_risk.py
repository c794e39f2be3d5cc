"""Next-week stockout probability for each SKU and site."""

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    date_add,
    greatest,
    last,
    lit,
    signum,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from stockwright.functions.dates import WEEK, last_monday, week_start
from stockwright.functions.weekdays import count_days_where, deduplicated_sum
from stockwright.models.training import as_vector, build_training_set
from stockwright.operators.features import HOLDOUT_WEEKS
from stockwright.operators.joins import enrich_with_catalog
from stockwright.operators.periods import latest_date
from stockwright.sources.schemas import SKU_SITE_KEY, SALES_KEY
from stockwright.sources.workspace import materialize

RISK_FEATURES = [
    "stock",
    "days_of_cover",
    "lead_times_of_cover",
    "daily_demand",
    "demand_momentum",
    "stock_to_usual",
    "stockout_days",
    "stockout_week_share",
    "lead_time",
]
# Sentinel below every valid feature value, so a single split can separate missing values.
MISSING_FEATURE_VALUE = -1.0
# Keeps days of cover finite for SKU-site pairs with no recent demand.
MIN_DAILY_DEMAND = 0.01


def build_weekly_risk_features(
    sales: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time ``RISK_FEATURES`` and a stockout label for each SKU-site pair's Monday rows.

    ``stocked_out`` covers the next seven days and is null if they extend past ``as_of``.
    """
    stock = col("closing_stock_units")
    is_monday = weekday("date") == 0
    weekly = (
        sales.groupBy(*SKU_SITE_KEY, date_add(week_start(), 6).alias("date"))
        .agg(
            bool_or(is_monday).alias("is_case"),
            F.max(when(is_monday, stock)).alias("closing_stock_units"),
            deduplicated_sum(greatest("demand_units", lit(0))).alias("demand"),
            count_days_where(col("lost_sales_units") > 0).alias("stockout_days"),
        )
        .withColumn("day", unix_date("date"))
    )

    window = Window.partitionBy(*SKU_SITE_KEY).orderBy("day")
    month_window = window.rangeBetween(-21, 0)
    quarter_window = window.rangeBetween(-84, 0)
    has_stockout_next_week = (
        zeroifnull(F.max("stockout_days").over(window.rangeBetween(7, 7))) > 0
    )
    snapshots = weekly.withColumns(
        {
            "stocked_out": when(col("date") <= as_of - WEEK, has_stockout_next_week),
            "stock": last(when(stock < 0, 0).otherwise(stock), ignorenulls=True).over(
                window
            ),
            "usual_stock": avg(greatest(stock, lit(0))).over(quarter_window),
            "daily_demand": avg("demand").over(month_window) / 7,
            "stockout_week_share": avg(signum("stockout_days")).over(quarter_window),
        }
    ).where("is_case")

    days_of_cover = col("stock") / greatest("daily_demand", lit(MIN_DAILY_DEMAND))
    lead_time = when(
        col("supplier_lead_time_days") >= 0,
        col("supplier_lead_time_days").cast("double"),
    )
    return (
        enrich_with_catalog(
            snapshots, catalog, "supplier_lead_time_days", how="left", derived=True
        )
        .withColumns(
            {
                "days_of_cover": days_of_cover,
                "lead_times_of_cover": days_of_cover / (lead_time + 1),
                "demand_momentum": try_divide("demand", col("daily_demand") * 7),
                "stock_to_usual": try_divide("stock", "usual_stock"),
                "lead_time": lead_time,
            }
        )
        .select(*SALES_KEY, stock, "stocked_out", *RISK_FEATURES)
        .fillna(MISSING_FEATURE_VALUE, RISK_FEATURES)
    )


def stockout_risk_model(
    sales: DataFrame,
    catalog: DataFrame,
    holdout_weeks: int = HOLDOUT_WEEKS,
    num_trees: int = 8,
    max_depth: int = 6,
    seed: int = 42,
    as_of: date | None = None,
) -> DataFrame:
    """Score the latest Monday and the preceding ``holdout_weeks`` with a random forest trained on all earlier weeks.

    The classifier is a probability forest: regression trees on the 0/1 label, which split like Gini trees
    and also handle single-class training data. With no training rows, the risk falls back to the fraction
    of the SKU-site pair's recent weeks that had a stockout.
    """
    as_of = as_of or latest_date(sales)
    features = materialize(
        build_weekly_risk_features(sales.where(col("date") <= as_of), catalog, as_of)
    )
    is_training = col("date") < last_monday(as_of) - holdout_weeks * WEEK
    training = build_training_set(
        features.where(is_training), RISK_FEATURES, col("stocked_out"), SALES_KEY
    )
    scoring_set = features.where(~is_training)
    output_cols = [*SALES_KEY, "closing_stock_units", "stocked_out"]
    if not training.row_count:
        return scoring_set.select(
            *output_cols, col("stockout_week_share").alias("risk")
        )

    forest = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=10, seed=seed
    )
    predictions = forest.fit(training.rows).transform(
        scoring_set.select("*", as_vector(RISK_FEATURES))
    )
    return predictions.select(*output_cols, col("prediction").alias("risk"))
