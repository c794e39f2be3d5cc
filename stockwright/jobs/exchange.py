"""Ingest CSV files from the sites and export tables as CSV."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from stockwright.operators.csv_lines import validate_and_count_lines, reconcile_lines
from stockwright.operators.joins import union_by_name
from stockwright.operators.periods import collect_distinct_dates, filter_by_dates
from stockwright.operators.stock import inventory_snapshot
from stockwright.session import run_concurrently
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.folders import HadoopPath
from stockwright.sources.inputs import Inputs
from stockwright.sources.landing import read_landing
from stockwright.sources.loaded_sales import COUNTED_LINE_SCHEMA, IncrementalSalesStore
from stockwright.sources.schemas import (
    INPUT_SCHEMAS,
    SALES_KEY,
    TEXT,
    conform_to_schema,
)
from stockwright.sources.workspace import materialize

SOURCE_TABLES = (
    "daily_sales",
    "sku_master",
    "inventory_snapshot",
    "fulfillment_centers",
)


def load_sales_files(
    spark: SparkSession, landing_dir: str, output_dir: str, line_end: str = "\n"
) -> DataFrame:
    """Load ``landing_dir`` into ``output_dir`` with :func:`load_sales_lines`, and return all sales loaded so far."""
    if HadoopPath(spark, output_dir).holds("daily_sales.parquet"):
        raise FileExistsError(
            f"{output_dir} holds plain Parquet sales, which the loaded table would hide"
        )
    sales_store = IncrementalSalesStore(spark, output_dir)
    load_sales_lines(read_landing(spark, landing_dir, line_end), sales_store)
    return sales_store.read()


def load_sales_lines(lines: DataFrame, loaded: IncrementalSalesStore) -> None:
    """Append rows from valid lines to the date-partitioned ``loaded`` store, and quarantine the remaining lines.

    Valid lines from all loads are retained, and any date that receives a new line is reconciled again in full. The
    sales and quarantine tables therefore do not depend on file order or batching: a late-arriving line that conflicts
    with a loaded row retracts that row. A rerun writes no rows, and a retry completes an interrupted load.
    """
    counted_lines = validate_and_count_lines(lines)
    existing_lines = loaded.valid_lines.read()
    candidate_lines = valid_lines = counted_lines.where("reason IS NULL")
    if loaded.valid_lines.finished():
        valid_lines = materialize(
            valid_lines.join(
                filter_by_dates(existing_lines, collect_distinct_dates(valid_lines)),
                COUNTED_LINE_SCHEMA.names,
                "left_anti",
            )
        )
        candidate_lines = union_by_name(
            [
                filter_by_dates(existing_lines, collect_distinct_dates(valid_lines)),
                valid_lines,
            ]
        )
    accepted, conflicting = reconcile_lines(candidate_lines)
    rejected = union_by_name([conflicting, counted_lines.where("reason IS NOT NULL")])
    newly_accepted = accepted.join(
        filter_by_dates(loaded.accepted.read(), collect_distinct_dates(valid_lines)),
        SALES_KEY,
        "left_anti",
    )
    newly_rejected = rejected.join(
        loaded.quarantine.read(), COUNTED_LINE_SCHEMA.names, "left_anti"
    )
    writes = [
        partial(loaded.accepted.add, newly_accepted),
        partial(loaded.quarantine.add, newly_rejected),
    ]
    run_concurrently(lines.sparkSession, writes)
    # Mark the lines as processed last, so that retrying an interrupted load reconciles the same dates.
    loaded.valid_lines.add(valid_lines)


def export_source_tables(
    inputs: Inputs, output_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> Inputs:
    """Export input tables as CSV, verify that each round-trips, and return the copies as ``Inputs``."""
    copies = Inputs(inputs.spark, output_dir, "csv")
    run_concurrently(
        inputs.spark,
        [
            partial(_export_and_verify, inputs.read(table), copies, table)
            for table in tables
        ],
    )
    return copies


def publish_book_stock(
    inputs: Inputs, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the last day's book stock to the ``inventory_snapshot`` CSV table, and return the written table."""
    stock = inventory_snapshot(inputs.sales, inputs.catalog, as_of or inputs.as_of)
    path = Inputs(inputs.spark, output_dir, "csv").path("inventory_snapshot")
    schema = INPUT_SCHEMAS["inventory_snapshot"]
    write_csv(conform_to_schema(stock, schema), path)
    return read_csv(inputs.spark, path, schema)


def _count_and_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all values, treating empty strings as null."""
    values = [
        nullif(field.name, lit("")) if field.dataType == TEXT else col(field.name)
        for field in df.schema
    ]
    return df.agg(
        count("*").alias("rows"), F.sum(F.hash(*values) % 2**16).alias("checksum")
    ).first()


def _export_and_verify(df: DataFrame, copies: Inputs, table: str) -> None:
    df = conform_to_schema(df, INPUT_SCHEMAS[table])
    write_csv(df, copies.path(table))
    expected = _count_and_checksum(df)
    actual = _count_and_checksum(copies.read(table))
    if actual != expected:
        raise ValueError(
            f"{copies.path(table)} does not read back as written: {actual} instead of {expected}"
        )
