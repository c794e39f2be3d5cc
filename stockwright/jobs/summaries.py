"""Persisted weekly stockout summaries for approximate distinct SKU counts without scanning the sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BinaryType

from stockwright.functions.dates import week_start
from stockwright.operators.estimates import stockout_reach, stockout_summaries
from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.schemas import DATE, LONG, TEXT, schema

SUMMARY = schema(region=TEXT, week_start=DATE, lost_units=LONG, skus=BinaryType())


class StockoutSummaries:
    """One sketch of at most 16 KB per region and week, small enough that every update writes a full snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.editions = BatchDirectoryStore(spark, path, SUMMARY)

    def update(
        self, sales: DataFrame, sites: DataFrame, since: date | None = None
    ) -> None:
        """Recompute all weeks, or only the week containing ``since`` and later ones, retaining earlier summaries."""
        if since is None:
            self.editions.add(stockout_summaries(sales, sites))
        else:
            first_week = week_start(lit(since))
            earlier_summaries = self.editions.read_last().where(
                col("week_start") < first_week
            )
            self.editions.add(
                earlier_summaries.unionByName(
                    stockout_summaries(sales.where(col("date") >= first_week), sites)
                )
            )

    def reach(self, weeks: int = 12) -> DataFrame:
        """Estimate distinct SKUs with lost sales per region, for each week and over a trailing window of ``weeks``."""
        return stockout_reach(self.editions.read_last(), weeks)
