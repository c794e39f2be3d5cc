"""Detect weeks in which a SKU's demand is anomalous relative to its own history."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline_outer,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from stockwright.functions.measures import percent
from stockwright.models import isolation
from stockwright.operators.joins import combine_aggregates
from stockwright.operators.ranking import top_k_rows
from stockwright.operators.trend import DROP, SPIKE, trend_ratio
from stockwright.sizes import repartition_across_cores
from stockwright.sources.schemas import RESULT_SCHEMAS, SKU_WEEK_KEY

ANOMALY_SORT_COLUMNS = ["anomaly_score", *SKU_WEEK_KEY]


def isolation_scores(
    ratios: DataFrame, num_trees: int = 200, contamination: float = 0.06, seed: int = 42
) -> DataFrame:
    """Score each week of ``trend_ratio`` output with an isolation forest fitted per SKU.

    ``anomaly_score`` is negative for a SKU's most isolated weeks, roughly a ``contamination`` fraction of them.
    Each SKU's weeks are collected into one row, so the pandas UDF receives thousands of SKUs per batch,
    and only the ratios are serialized to Python.
    """

    @pandas_udf("array<double>")
    def compute_margins(series: pd.Series) -> pd.Series:
        return pd.Series(
            isolation.outlier_margins(series.tolist(), num_trees, contamination, seed),
            dtype=object,
        )

    weeks = sort_array(
        collect_list(struct("ratio_to_trend", "week_start", "demand_units"))
    )
    return (
        ratios.groupBy("sku_id")
        .agg(weeks.alias("week"))
        .withColumn("anomaly_score", compute_margins("week.ratio_to_trend"))
        .select("sku_id", inline_outer(arrays_zip("week", "anomaly_score")))
        .select(
            "sku_id",
            "week.week_start",
            "week.demand_units",
            "week.ratio_to_trend",
            "anomaly_score",
            (col("anomaly_score") < 0).alias("is_anomaly"),
        )
    )


def demand_anomalies(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the anomalous weeks of catalog SKUs, labeled as a spike (above trend) or a drop."""
    return (
        scores.where("is_anomaly")
        .join(catalog.select("sku_id", "category"), "sku_id")
        .withColumn(
            "anomaly_type", when(col("ratio_to_trend") > 1, SPIKE).otherwise(DROP)
        )
        .select(RESULT_SCHEMAS["demand_anomalies"].names)
    )


def score_weeks(weekly_demand: DataFrame) -> DataFrame:
    """Compute :func:`isolation_scores` from weekly demand with the default settings."""
    return isolation_scores(
        trend_ratio(repartition_across_cores(weekly_demand, "sku_id"))
    )


def find_anomalies(weekly_demand: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute :func:`demand_anomalies` from weekly demand with the default settings."""
    return demand_anomalies(score_weeks(weekly_demand), catalog)


def top_anomalies(anomalies: DataFrame, k: int = 8) -> DataFrame:
    """Return the ``k`` most anomalous SKU-weeks."""
    return top_k_rows(anomalies, ANOMALY_SORT_COLUMNS, k).withColumn(
        "position", col("position").cast("int")
    )


def anomaly_rate(anomalies: DataFrame, weekly_demand: DataFrame) -> DataFrame:
    """Return one row with the flagged weeks as a percentage of all SKU-weeks, including those that cannot be scored."""
    dfs_by_metric = {
        "sku_weeks": weekly_demand,
        "scored_weeks": trend_ratio(weekly_demand),
        "flagged_weeks": anomalies,
    }
    counts = combine_aggregates(
        *[df.agg(count("*").alias(name)) for name, df in dfs_by_metric.items()]
    )
    return counts.withColumn("anomaly_rate_pct", percent("flagged_weeks", "sku_weeks"))
