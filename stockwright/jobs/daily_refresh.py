"""Daily job that ingests the raw feeds and publishes reorder alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockwright.jobs.automation import publish_alerts
from stockwright.jobs.exchange import load_sales_lines, publish_book_stock
from stockwright.jobs.merges import CorrectedSales, UpdatedCatalog
from stockwright.operators.baselines import baseline_next_week_forecast
from stockwright.operators.changes import SALES_CORRECTIONS, exclude_changed_keys
from stockwright.operators.demand import weekly_demand
from stockwright.operators.features import history_features
from stockwright.operators.joins import union_by_name
from stockwright.operators.periods import latest_date
from stockwright.operators.policy import PolicySettings, policy_from_sales
from stockwright.session import run_concurrently
from stockwright.sources.inputs import Inputs, Stored
from stockwright.sources.loaded_sales import IncrementalSalesStore
from stockwright.sources.results import Results
from stockwright.sources.schemas import SALES_SCHEMA
from stockwright.sources.workspace import materialize


class DailyRefresh:
    """Maintain the sales facts, catalog and stock in ``output``, and publish alerts to its ``results`` subdirectory.

    In the fact table, corrections take precedence over site CSV rows, which take precedence over reported sales.
    Each feed is ingested incrementally and idempotently, so the result does not depend on row order or on how rows
    are split across runs, and reruns or restarts never lose or duplicate data.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.loaded = IncrementalSalesStore(spark, f"{output}/loaded")
        self.sales = CorrectedSales(spark, f"{output}/sales")
        self.catalog = UpdatedCatalog(spark, f"{output}/catalog")
        self.results = Results(spark, f"{output}/results")

    def run(
        self,
        inputs: Inputs,
        lines: DataFrame,
        settings: PolicySettings = PolicySettings(),
        since: date | None = None,
    ) -> DataFrame:
        """Run :meth:`take_in` and :meth:`publish`, then return the published alerts with their ``as_of_date``."""
        self.take_in(inputs, lines, since)
        as_of = self.publish(settings)
        return self.results.read("reorder_alerts").withColumn("as_of_date", lit(as_of))

    def take_in(
        self, inputs: Inputs, lines: DataFrame, since: date | None = None
    ) -> None:
        """Incrementally ingest raw CSV ``lines``, sales on or after ``since``, corrections and catalog updates."""
        tasks = [
            partial(load_sales_lines, lines, self.loaded),
            partial(
                self.sales.add_reports,
                inputs.sales.where(col("date") >= since) if since else inputs.sales,
            ),
            partial(self.sales.merge, inputs.read("sales_corrections")),
            partial(self.catalog.start_from, inputs.catalog),
            partial(self.catalog.merge, inputs.read("sku_updates")),
        ]
        run_concurrently(self.spark, tasks)

    def facts(self) -> DataFrame:
        """Return the current sales facts, with one row per date, SKU and site."""
        csv_sales = SALES_CORRECTIONS.unchanged(self.loaded.read())
        latest_changes = SALES_CORRECTIONS.winners(
            union_by_name([self.sales.corrections.read(), csv_sales])
        )
        upserts = latest_changes.where("NOT is_deleted").select(SALES_SCHEMA.names)
        return exclude_changed_keys(
            self.sales.reports.read(), latest_changes
        ).unionByName(upserts)

    def publish(self, settings: PolicySettings = PolicySettings()) -> date:
        """Rebuild stock, policy, forecast and alerts as of the latest date in the fact table, and return that date."""
        facts = self.facts()
        catalog = materialize(self.catalog.read())
        # The CSV files usually contain the most recent dates, so finding the latest date rarely needs a full scan.
        recent_facts = facts.where(
            col("date") >= latest_date(self.loaded.accepted.read())
        )
        as_of = latest_date(facts if recent_facts.isEmpty() else recent_facts)

        def build_inputs(**tables: DataFrame) -> Inputs:
            stored = {name: Stored(self.output, df) for name, df in tables.items()}
            return Inputs(self.spark, self.output, stored=stored)

        def build_forecast() -> DataFrame:
            return baseline_next_week_forecast(
                history_features(weekly_demand(facts), catalog)
            )

        tasks = [
            lambda: publish_book_stock(
                build_inputs(daily_sales=facts, sku_master=catalog), self.output, as_of
            ),
            lambda: self.results.publish(
                reorder_points=policy_from_sales(facts, catalog, as_of, settings)
            ),
            lambda: self.results.publish(next_week_forecast=build_forecast()),
        ]
        stock, *_ = run_concurrently(self.spark, tasks)
        publish_alerts(
            build_inputs(sku_master=catalog, inventory_snapshot=stock),
            self.results,
            settings,
        )
        return as_of
