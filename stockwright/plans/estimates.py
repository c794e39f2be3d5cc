"""Approximate queries that trade a small, bounded error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.summaries import StockoutSummaries
from stockwright.operators import estimates
from stockwright.plans.revenue import earned
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import cast_decimals_to_double
from stockwright.sources.workspace import create_temp_dir


def approx_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and approximate distinct counts of SKUs, sites and SKU-site pairs, per month and overall."""
    return estimates.approx_sales_profile(Inputs(spark, folder).sales)


def approx_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate site-level daily demand quantiles at the policy's service levels, by category and promotion flag."""
    inputs = Inputs(spark, folder)
    return estimates.approx_demand_quantiles(inputs.sales, inputs.catalog)


def approx_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes from two approximate revenue thresholds, for catalogs that do not need exact ranks."""
    return cast_decimals_to_double(
        estimates.approx_abc_classes(earned(Inputs(spark, folder)))
    )


def approx_stockout_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct SKUs with lost sales per region and trailing 12-week window from stored weekly sketches."""
    inputs = Inputs(spark, folder)
    summaries = StockoutSummaries(spark, create_temp_dir(spark))
    summaries.update(inputs.sales, inputs.sites)
    return summaries.reach()
