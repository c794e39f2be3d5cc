"""Storage for accepted sales and quarantined lines loaded from the sites' CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.schemas import (
    DATE,
    LONG,
    SALES_SCHEMA,
    SALES_KEY,
    TEXT,
    schema,
)

COUNTED_LINE_SCHEMA = schema(file_name=TEXT, line=TEXT, copies=LONG)
REJECTED_LINE_SCHEMA = schema(
    COUNTED_LINE_SCHEMA, reason=TEXT, date=DATE, sku_id=TEXT, fc_id=TEXT
)


class IncrementalSalesStore:
    """The valid lines, accepted sales and quarantine datasets under ``path``. Each load appends only new rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.valid_lines = BatchDirectoryStore(
            spark,
            f"{path}/valid_lines",
            schema(COUNTED_LINE_SCHEMA, SALES_SCHEMA),
            "date",
        )
        self.accepted = BatchDirectoryStore(
            spark, f"{path}/daily_sales", SALES_SCHEMA, "date"
        )
        self.quarantine = BatchDirectoryStore(
            spark, f"{path}/quarantine", REJECTED_LINE_SCHEMA, "reason"
        )

    def read(self) -> DataFrame:
        """Return one accepted row per date, SKU and site, excluding keys later quarantined as conflicts."""
        return self.accepted.read().join(
            self.quarantine.read().where("reason = 'conflict'"), SALES_KEY, "left_anti"
        )

    def rejected(self) -> DataFrame:
        """Return one row per file and rejected line, with its ``reason`` and the maximum ``copies`` across loads."""
        return (
            self.quarantine.read()
            .groupBy("file_name", "line", "reason")
            .agg(F.max("copies").alias("copies"))
        )
