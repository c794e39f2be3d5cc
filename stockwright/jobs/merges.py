"""Merge corrections and updates into the stored sales, catalog and weekly demand tables.

The tables are merge-on-read: base rows are immutable, and each merge appends a batch directory with the changes that
are newer than the stored ones, including deletes. A read returns the base rows of unchanged keys plus the latest change
per key. Changes can therefore arrive in any order and in any number of batches, and replaying one writes nothing.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockwright.functions.dates import week_start
from stockwright.functions.weekdays import DAYS
from stockwright.operators.changes import (
    CATALOG_UPDATES,
    SALES_CORRECTIONS,
    ChangeFeed,
    apply_corrections,
    find_new_reports,
    exclude_changed_keys,
)
from stockwright.operators.copies import deduplicate_by_date
from stockwright.operators.demand import weekly_demand
from stockwright.operators.joins import lookup_join, bloom_semi_join, union_by_name
from stockwright.operators.periods import collect_distinct_dates, filter_by_dates
from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.schemas import (
    CATALOG_SCHEMA,
    INPUT_SCHEMAS,
    SALES_SCHEMA,
    SALES_KEY,
    SKU_WEEK_KEY,
    WEEKLY_DEMAND_SCHEMA,
)
from stockwright.sources.workspace import materialize


class CorrectedSales:
    """Merge-on-read table of reported sales, partitioned by date, and their audit corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self.reports = BatchDirectoryStore(
            spark, f"{path}/reports", SALES_SCHEMA, "date"
        )
        self.corrections = BatchDirectoryStore(
            spark, f"{path}/corrections", INPUT_SCHEMAS["sales_corrections"]
        )

    def start_from(self, sales: DataFrame) -> None:
        """Initialize the table with deduplicated sales, unless a batch is already stored."""
        if not self.reports.finished():
            self.add_reports(sales)

    def add_reports(self, sales: DataFrame) -> None:
        """Append sales rows that are not yet stored. A correction that arrived before its row still takes precedence."""
        reported = sales.select(SALES_SCHEMA.names)
        if self.reports.finished():
            reported = find_new_reports(reported.distinct(), self.reports.read())
        self.reports.add(deduplicate_by_date(reported), clustered=True)

    def merge(self, corrections: DataFrame) -> None:
        """Apply updates, inserts and deletes, without reading or rewriting any reported row."""
        _append_newer_changes(SALES_CORRECTIONS, self.corrections, corrections)

    def read(self) -> DataFrame:
        """Return the current rows, with an ``origin`` of ``original``, ``updated`` or ``inserted``."""
        reports = self.reports.read()
        latest_corrections = SALES_CORRECTIONS.winners(self.corrections.read())
        upserts = latest_corrections.where("NOT is_deleted").select(SALES_SCHEMA.names)
        updated_keys = bloom_semi_join(reports, upserts, SALES_KEY).selectExpr(
            *SALES_KEY, "'updated' AS origin"
        )
        corrected = upserts.join(updated_keys, SALES_KEY, "left").fillna(
            {"origin": "inserted"}
        )
        return (
            exclude_changed_keys(reports, latest_corrections)
            .withColumn("origin", lit("original"))
            .unionByName(corrected)
        )


class UpdatedCatalog:
    """Merge-on-read table of the catalog and its updates from the merchandising system."""

    def __init__(self, spark: SparkSession, path: str):
        self.listings = BatchDirectoryStore(spark, f"{path}/listings", CATALOG_SCHEMA)
        self.updates = BatchDirectoryStore(
            spark, f"{path}/updates", INPUT_SCHEMAS["sku_updates"]
        )

    def start_from(self, catalog: DataFrame) -> None:
        """Insert catalog rows for SKUs that are not yet stored. Updates take precedence, even if merged earlier."""
        new_listings = catalog.join(self.listings.read(), "sku_id", "left_anti")
        if not new_listings.isEmpty():
            self.listings.add(new_listings)

    def merge(self, updates: DataFrame) -> None:
        """Apply changes, new listings and delistings."""
        _append_newer_changes(CATALOG_UPDATES, self.updates, updates)

    def read(self) -> DataFrame:
        """Return the currently listed SKUs, with ``last_update_id`` set for those that were updated."""
        current = CATALOG_UPDATES.latest(
            union_by_name(
                [self.updates.read(), CATALOG_UPDATES.unchanged(self.listings.read())]
            )
        )
        return current.where("NOT is_deleted").select(
            *CATALOG_SCHEMA.names, col("update_id").alias("last_update_id")
        )


class WeeklyDemandTable:
    """Weekly demand from deduplicated sales, plus recomputed SKU-weeks. Null demand marks a deleted SKU-week."""

    def __init__(self, spark: SparkSession, path: str):
        self.initial = BatchDirectoryStore(
            spark, f"{path}/initial_weeks", WEEKLY_DEMAND_SCHEMA
        )
        self.redone = BatchDirectoryStore(
            spark, f"{path}/redone_weeks", WEEKLY_DEMAND_SCHEMA
        )

    def start_from(self, sales: DataFrame) -> None:
        """Build the table from the sales unless it already exists."""
        self.initial.add(weekly_demand(sales, count_copies=False), 0)

    def refresh(
        self, sales: DataFrame, corrections: DataFrame, since: date | None = None
    ) -> DataFrame:
        """Recompute SKU-weeks affected by ``corrections`` or by sales on or after ``since``, dropping any left empty.

        ``corrections`` must contain every correction to those SKU-weeks that is not already applied to ``sales``.
        Returns the full table, with ``previous_demand_units`` and a ``touched`` flag for recomputed rows.
        """
        previous_demand = self.read().selectExpr(
            *SKU_WEEK_KEY, "demand_units AS previous_demand_units"
        )
        changes = (
            union_by_name([corrections, sales.where(col("date") >= since)])
            if since
            else corrections
        )
        affected_keys = materialize(
            changes.select("sku_id", week_start().alias("week_start")).distinct()
        )
        pruned_sales = filter_by_dates(
            sales,
            [
                week + timedelta(day)
                for week in collect_distinct_dates(affected_keys, "week_start")
                for day in DAYS
            ],
        )
        affected_sales = lookup_join(
            pruned_sales.withColumn("week_start", week_start()),
            affected_keys,
            SKU_WEEK_KEY,
            "left_semi",
        )
        recomputed = weekly_demand(
            apply_corrections(affected_sales, corrections), count_copies=False
        )
        self.redone.add(affected_keys.join(recomputed, SKU_WEEK_KEY, "left"))
        return (
            self.read()
            .join(previous_demand, SKU_WEEK_KEY, "left")
            .join(affected_keys.withColumn("touched", lit(True)), SKU_WEEK_KEY, "left")
            .fillna({"touched": False})
        )

    def read(self) -> DataFrame:
        """Return the current demand and promotion flag for every SKU-week that has sales rows."""
        latest = (
            ChangeFeed(SKU_WEEK_KEY, ["batch"])
            .latest(self.redone.read_with_batch())
            .drop("batch")
        )
        unchanged = self.initial.read().join(
            self.redone.read(), SKU_WEEK_KEY, "left_anti"
        )
        return unchanged.unionByName(latest.where("demand_units IS NOT NULL"))


def _append_newer_changes(
    feed: ChangeFeed, store: BatchDirectoryStore, changes: DataFrame
) -> None:
    newer_changes = materialize(feed.newer_than(store.read(), feed.winners(changes)))
    if not newer_changes.isEmpty():
        store.add(newer_changes)
