"""Queries that detect anomalies in weekly demand."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import anomalies
from stockwright.operators import trend
from stockwright.operators.demand import weekly_demand
from stockwright.plans.demand import WEEKLY_DEMAND_SQL
from stockwright.sources.inputs import Inputs
from stockwright.sources.workspace import materialize

WEEKLY_TREND = f"""
SELECT sku_id, week_start, demand_units,
       if(count(*) OVER recent >= 3, avg(demand_units) OVER recent, NULL) AS trend_units,
       demand_units / nullif(trend_units, 0) AS ratio_to_trend
FROM ({WEEKLY_DEMAND_SQL})
WINDOW recent AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def trend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of each SKU's weekly demand to its rolling mean."""
    return trend.trend_ratio(weekly_demand(Inputs(spark, folder).sales))


TREND_RATIO_SQL = f"""
SELECT * FROM ({WEEKLY_TREND}) WINDOW sku AS (PARTITION BY sku_id)
QUALIFY ratio_to_trend IS NOT NULL AND count(*) OVER sku >= 10 AND count(ratio_to_trend) OVER sku >= 8
"""


def isolation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly anomaly scores using one isolation forest per SKU."""
    return anomalies.score_weeks(weekly_demand(Inputs(spark, folder).sales))


def demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKU-weeks with anomalous demand, labeled as spike or drop."""
    return anomalies.demand_anomalies(
        isolation_scores(spark, folder), Inputs(spark, folder).catalog
    )


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most anomalous SKU-weeks across the catalog."""
    return anomalies.top_anomalies(demand_anomalies(spark, folder))


def anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of all SKU-weeks flagged as anomalous."""
    inputs = Inputs(spark, folder)
    weekly = materialize(weekly_demand(inputs.sales))
    return anomalies.anomaly_rate(
        anomalies.find_anomalies(weekly, inputs.catalog), weekly
    )
