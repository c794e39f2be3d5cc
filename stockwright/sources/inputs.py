"""Batch and streaming readers for a directory of the retailer's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stockwright.operators.periods import latest_date, filter_by_dates
from stockwright.sources.csv_files import read_csv
from stockwright.sources.folders import HadoopPath
from stockwright.sources.loaded_sales import IncrementalSalesStore
from stockwright.sources.schemas import (
    INPUT_SCHEMAS,
    SALES_REPORTS_SCHEMA,
    conform_to_schema,
)

FORMATS = ("parquet", "csv")
STREAM_OPTIONS = {
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark ignores files over a week older than the newest one, which would drop many late arrivals.
    "maxFileAge": "36500d",
}


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Return a stream reader that processes each new file once and splits a large backlog into micro-batches."""
    return spark.readStream.schema(schema).options(**STREAM_OPTIONS)


class Stored(NamedTuple):
    """A job's current output ``rows`` and their storage ``path``."""

    path: str
    rows: DataFrame


@dataclass
class Inputs:
    """Input tables at ``<folder>/<table>.<format>``, each a single file or a directory of files.

    ``stored`` overrides tables by name with a job's output, such as sales with corrections merged in.
    Sales that a CSV load has written to ``folder`` are detected automatically and need no override.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    stored: Mapping[str, Stored] = field(default_factory=dict)

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"input format must be one of {FORMATS}, not {self.format!r}"
            )
        if unknown_tables := self.stored.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(f"there is no input table named {min(unknown_tables)}")
        if "daily_sales" not in self.stored and HadoopPath(
            self.spark, self.folder
        ).holds("valid_lines"):
            loaded_sales = Stored(
                f"{self.folder}/daily_sales",
                IncrementalSalesStore(self.spark, self.folder).read(),
            )
            self.stored = {"daily_sales": loaded_sales, **self.stored}

    def path(self, table: str) -> str:
        return (
            self.stored[table].path
            if table in self.stored
            else f"{self.folder}/{table}.{self.format}"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        if table in self.stored:
            return conform_to_schema(self.stored[table].rows, INPUT_SCHEMAS[table])
        if self.format == "csv":
            has_free_text = table != "daily_sales"
            return read_csv(
                self.spark,
                self.path(table),
                INPUT_SCHEMAS[table],
                line_breaks=has_free_text,
                empty_as_null=True,
            )
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table as a stream that picks up files as they are added."""
        if self.format != "parquet" or table in self.stored:
            raise ValueError(
                "only plain Parquet tables can be streamed; CSV files go through a landing folder"
            )
        # The file source requires a directory or a glob. Use a glob so that single-file tables also work.
        return create_file_stream_reader(
            self.spark, schema or INPUT_SCHEMAS[table]
        ).parquet(f"{self.folder}/{{{table}.parquet}}")

    def report_stream(self) -> DataFrame:
        """Read sales as a stream, including the time each row was reported."""
        return self.stream("daily_sales", SALES_REPORTS_SCHEMA)

    def require(self, *tables: str) -> None:
        """Fail if a table lacks a declared column, which Parquet would silently read as nulls."""
        for table in tables:
            actual_columns = self._columns(table)
            missing_columns = [
                name
                for name in INPUT_SCHEMAS[table].names
                if name not in actual_columns
            ]
            if missing_columns:
                raise ValueError(
                    f"{self.path(table)} lacks the columns {', '.join(missing_columns)}"
                )

    def checked(self) -> Self:
        """Validate each existing table with :meth:`require` and return ``self``."""
        self.require(
            *[
                table
                for table in INPUT_SCHEMAS
                if HadoopPath(self.spark, self.path(table)).exists()
            ]
        )
        return self

    def _columns(self, table: str) -> list[str]:
        if table in self.stored:
            return self.stored[table].rows.columns
        return (
            self.spark.read.format(self.format)
            .option("header", True)
            .load(self.path(table))
            .columns
        )

    @cached_property
    def sales(self) -> DataFrame:
        return self.read("daily_sales")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("sku_master")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.read("inventory_snapshot")

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("fulfillment_centers")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.read("promo_windows")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("purchase_orders")

    @cached_property
    def as_of(self) -> date:
        """The latest sales date, cached on first access. Avoids a full scan when sales are partitioned by date."""
        partitions = HadoopPath(self.spark, self.path("daily_sales")).names(
            "date=[0-9]*"
        )
        partition_dates = [
            date.fromisoformat(name.removeprefix("date=")) for name in partitions
        ]
        if (
            partition_dates
            and not filter_by_dates(self.sales, [max(partition_dates)]).isEmpty()
        ):
            return max(partition_dates)
        return latest_date(self.sales)
