"""Daily reorder check and alert history."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, lag

from stockwright.operators.past_alerts import urgency_on
from stockwright.session import run_concurrently
from stockwright.sources.batch_folders import BatchDirectoryStore, read_partitions
from stockwright.sources.folders import HadoopPath
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import DATE, DOUBLE, LONG, TEXT, schema
from stockwright.sources.workspace import materialize, short_lived_scratch

ALERT = schema(
    sku_id=TEXT,
    abc_class=TEXT,
    on_hand_units=LONG,
    reorder_point_units=DOUBLE,
    days_of_cover=DOUBLE,
    urgency=TEXT,
)
DATES_PER_PASS = 7


def run_daily_alerts(
    inputs: Inputs,
    path: str,
    start_date: date,
    end_date: date | None = None,
    *,
    redo: bool = False,
    dates_per_pass: int = DATES_PER_PASS,
) -> list[date]:
    """Compute and write alerts for each date from ``start_date`` through ``end_date``, and return the dates processed.

    Completed dates are skipped, so an interrupted backfill can resume. With ``redo`` they are reprocessed,
    replacing only their own rows. Dates are processed in batches that share one scan of the sales table.
    """
    end_date = end_date or start_date
    if end_date < start_date:
        raise ValueError(
            f"the last run date, {end_date}, is before the first, {start_date}"
        )
    if end_date > inputs.as_of:
        raise ValueError(
            f"there are no sales for {end_date} yet; the latest are for {inputs.as_of}"
        )

    def write_partition(alerts: DataFrame, day: date) -> None:
        BatchDirectoryStore(inputs.spark, f"{path}/run_date={day}", ALERT).add(
            alerts.where(col("run_date") == day)
        )

    completed_partitions = {} if redo else _latest_check_paths(inputs.spark, path)
    requested_dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    pending_dates = [
        day for day in requested_dates if f"run_date={day}" not in completed_partitions
    ]
    for batch_start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[batch_start : batch_start + dates_per_pass]
        with short_lived_scratch():
            alerts = materialize(
                urgency_on(inputs.sales, inputs.catalog, batch_dates).where(
                    "needs_reorder"
                )
            )
            run_concurrently(
                inputs.spark,
                [partial(write_partition, alerts, day) for day in batch_dates],
            )
    return pending_dates


def alert_history(spark: SparkSession, path: str) -> DataFrame:
    """Return all stored alerts, with ``is_new`` set when the SKU had no alert on the previous day.

    The flag is computed at read time, so it stays correct when earlier dates are backfilled.
    """
    previous_run_date = lag("run_date").over(
        Window.partitionBy("sku_id").orderBy("run_date")
    )
    is_new = ~previous_run_date.eqNullSafe(date_sub("run_date", 1))
    history = read_partitions(
        spark,
        path,
        _latest_check_paths(spark, path).values(),
        schema(schema(run_date=DATE), ALERT),
    )
    return history.withColumn("is_new", is_new)


def _latest_check_paths(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each ``run_date`` partition to the relative path of its latest completed batch."""
    return {
        batch_path.partition("/")[0]: batch_path
        for batch_path in HadoopPath(spark, path).finished("run_date=*/batch=*")
    }
