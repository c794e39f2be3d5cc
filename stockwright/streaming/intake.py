"""Streaming jobs that ingest site reports and CSV files into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, to_date

from stockwright.functions.measures import totals
from stockwright.operators.changes import find_new_reports
from stockwright.operators.copies import deduplicate_by_date
from stockwright.operators.csv_lines import validate_lines
from stockwright.operators.joins import union_by_name
from stockwright.session import run_concurrently
from stockwright.sources.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    SALES_SCHEMA,
    TEXT,
    schema,
)
from stockwright.sources.workspace import materialize
from stockwright.streaming.job import StreamingJob

EXPECTED_DELAY_DAYS = 1
INTAKE_LOG_SCHEMA = schema(
    file_name=TEXT,
    valid_lines=LONG,
    invalid_lines=LONG,
    demand_units=LONG,
    first_date=DATE,
    last_date=DATE,
)


class SalesIngest(StreamingJob):
    """Appends reports to the fact table, dropping duplicates regardless of arrival time and flagging late reports.

    Each micro-batch is deduplicated against the date partitions it touches, which avoids keeping every key in state.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.facts = self.output(
            "facts", schema(SALES_SCHEMA, delay_days=INT, is_late=BOOLEAN), "date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = datediff(to_date("reported_at"), "date")
        return stream_df.select(
            *SALES_SCHEMA.names,
            delay.alias("delay_days"),
            (delay > EXPECTED_DELAY_DAYS).alias("is_late")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_reports_df = (
            find_new_reports(batch_df.distinct(), self.facts.read())
            if self.facts.finished()
            else batch_df
        )
        self.facts.add(deduplicate_by_date(new_reports_df), batch_id, clustered=True)

    def result(self) -> DataFrame:
        return self.facts.read()


class CsvIntake(StreamingJob):
    """Validates incoming CSV lines, stages valid lines, quarantines invalid ones and logs per-file statistics.

    Each line is validated independently. Duplicates and conflicts are resolved by the batch load.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.staging = self.output(
            "staging", schema(SALES_SCHEMA, file_name=TEXT), "date"
        )
        self.quarantine = self.output(
            "quarantine", schema(file_name=TEXT, line=TEXT, reason=TEXT)
        )
        self.log = self.output("log", INTAKE_LOG_SCHEMA)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_lines(batch_df))
        valid_df = validated_df.where("reason IS NULL")
        invalid_df = validated_df.where("reason IS NOT NULL")
        log_dfs = [
            valid_df.selectExpr(
                "*", "1 AS valid_lines", "date AS first_date", "date AS last_date"
            ),
            invalid_df.selectExpr("file_name", "1 AS invalid_lines"),
            batch_df.select("file_name"),
        ]
        writes = [
            partial(self.staging.add, valid_df, batch_id),
            partial(self.quarantine.add, invalid_df, batch_id),
            partial(self.log.add, _aggregate_by_file(union_by_name(log_dfs)), batch_id),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return _aggregate_by_file(self.log.read())


def _aggregate_by_file(log_df: DataFrame) -> DataFrame:
    date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return log_df.groupBy("file_name").agg(
        *totals("valid_lines", "invalid_lines", "demand_units"), *date_bounds
    )
