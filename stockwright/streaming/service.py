"""Streaming jobs that incrementally maintain fill rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, date_sub, explode, lit

from stockwright.functions.dates import week_start
from stockwright.functions.measures import totals
from stockwright.operators.changes import SALES_CORRECTIONS
from stockwright.operators.copies import deduplicate_by_date
from stockwright.operators.joins import lookup_join, split_by_bloom_filter
from stockwright.operators.periods import collect_distinct_dates, filter_by_dates
from stockwright.operators.service import with_fill_rate
from stockwright.sizes import SMALL_DATAFRAME_BYTES, estimate_size_bytes
from stockwright.sources.schemas import (
    DATE,
    BOOLEAN,
    FLOW_UNIT_COLUMNS,
    LONG,
    SALES_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from stockwright.sources.workspace import materialize
from stockwright.streaming.job import StreamingJob

FLOW_UNIT_FIELDS = dict.fromkeys(FLOW_UNIT_COLUMNS, LONG)
SITE_WEEK_SCHEMA = schema(fc_id=TEXT, week_start=DATE, **FLOW_UNIT_FIELDS)
SKU_TOTALS_SCHEMA = schema(sku_id=TEXT, row_count=LONG, **FLOW_UNIT_FIELDS)
CORRECTION_SCHEMA = schema(
    date=DATE,
    sku_id=TEXT,
    fc_id=TEXT,
    corrected_at=TIMESTAMP,
    correction_id=LONG,
    is_deleted=BOOLEAN,
    **FLOW_UNIT_FIELDS,
)


class SiteFillRate(StreamingJob):
    """Computes each site's fill rate over sliding windows of ``weeks`` weeks, with a new window every Tuesday.

    The stream pre-aggregates rows by week, and windows are built from those totals. At the default window size, this
    stores and shuffles one twelfth of the data needed to assign each row to every window that contains it.
    """

    def __init__(self, spark: SparkSession, job_dir: str, weeks: int = 12):
        super().__init__(spark, job_dir)
        self.window_weeks = weeks
        self.site_weeks = self.output("site_weeks", SITE_WEEK_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "fc_id", week_start().alias("week_start"), *FLOW_UNIT_COLUMNS
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.site_weeks.add(
            batch_df.groupBy("fc_id", "week_start").agg(*totals(*FLOW_UNIT_COLUMNS)),
            batch_id,
        )

    def result(self) -> DataFrame:
        window_days = 7 * self.window_weeks
        start = date_sub("week_start", "days_back")
        return with_fill_rate(
            self.site_weeks.read()
            .withColumn("days_back", explode(lit(list(range(0, window_days, 7)))))
            .groupBy(
                "fc_id",
                start.alias("window_start"),
                date_add(start, window_days - 1).alias("window_end"),
            )
            .agg(*totals(*FLOW_UNIT_COLUMNS))
        )


class CorrectedFillRate(StreamingJob):
    """Maintains per-SKU totals over a static ``sales_df`` by applying a stream of audit corrections.

    A correction retracts the row it replaces and adds its own values. Each micro-batch stores the applied corrections
    and their per-SKU deltas; the sales table is never copied. ``sales_df`` is not needed to read the result.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, sales_df: DataFrame | None = None
    ):
        super().__init__(spark, job_dir)
        self.sales = sales_df
        self.reported_totals = self.output("reported_totals", SKU_TOTALS_SCHEMA)
        self.adjustments = self.output("adjustments", SKU_TOTALS_SCHEMA)
        self.applied = self.output("applied_corrections", CORRECTION_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.sales is None:
            raise ValueError("the job needs the sales to run")
        if not self.reported_totals.finished():
            daily_df = deduplicate_by_date(
                self.sales.select(*SALES_KEY, *FLOW_UNIT_COLUMNS), SALES_KEY
            )
            # Coalesce so each task pre-aggregates several dates and shuffles only one row per SKU.
            num_partitions = max(
                self.spark.sparkContext.defaultParallelism,
                estimate_size_bytes(self.sales) // SMALL_DATAFRAME_BYTES,
            )
            self.reported_totals.add(
                _aggregate_by_sku(
                    daily_df.coalesce(min(num_partitions, 2**30)).withColumn(
                        "row_count", lit(1)
                    )
                ),
                0,
            )
        return stream_df.select(CORRECTION_SCHEMA.names)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = SALES_CORRECTIONS.winners(batch_df)
        dates = collect_distinct_dates(latest_df)
        candidates_df, _ = split_by_bloom_filter(
            filter_by_dates(self.sales.select(*SALES_KEY, *FLOW_UNIT_COLUMNS), dates),
            latest_df,
            SALES_KEY,
        )
        matched_df = lookup_join(
            candidates_df,
            latest_df.select(*SALES_KEY),
            SALES_KEY,
            "left_semi",
            derived=True,
        )
        reported_df = SALES_CORRECTIONS.unchanged(matched_df)
        prior_corrections_df = filter_by_dates(
            self.applied.read(before=batch_id), dates
        )
        changes_df = materialize(
            SALES_CORRECTIONS.newer_than(
                prior_corrections_df.unionByName(reported_df), latest_df
            )
        )

        additions_df = changes_df.where("NOT is_deleted").selectExpr(
            "sku_id", "1 AS row_count", *FLOW_UNIT_COLUMNS
        )
        retractions_df = changes_df.where("NOT replaced.is_deleted").selectExpr(
            "sku_id",
            "-1 AS row_count",
            *[f"-replaced.{name} AS {name}" for name in FLOW_UNIT_COLUMNS],
        )
        self.adjustments.add(
            _aggregate_by_sku(additions_df.unionByName(retractions_df)), batch_id
        )
        self.applied.add(changes_df.sortWithinPartitions("date"), batch_id)

    def result(self) -> DataFrame:
        totals_df = _aggregate_by_sku(
            self.reported_totals.read().union(self.adjustments.read())
        )
        return with_fill_rate(totals_df.where("row_count > 0"))


def _aggregate_by_sku(df: DataFrame) -> DataFrame:
    return df.groupBy("sku_id").agg(*totals("row_count", *FLOW_UNIT_COLUMNS))
