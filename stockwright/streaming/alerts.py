"""Streaming job that maintains the reorder urgency of each SKU."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date
from pyspark.sql.streaming.state import GroupState

from stockwright.operators.alerts import with_urgency
from stockwright.operators.changes import ChangeFeed
from stockwright.operators.policy import CRITICAL_FRACTION
from stockwright.sources.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    SKU_SITE_KEY,
    TEXT,
    schema,
)
from stockwright.sources.workspace import materialize
from stockwright.streaming.job import StreamingJob, combine_map_side

SITE_STOCK_STATE_SCHEMA = schema(day=INT, units=LONG)
STOCK_DELTA_SCHEMA = schema(sku_id=TEXT, day=INT, added_units=LONG, added_sites=LONG)
ALERT_SCHEMA = schema(
    sku_id=TEXT,
    abc_class=TEXT,
    reorder_point_units=DOUBLE,
    on_hand_units=LONG,
    site_count=LONG,
    stock_date=DATE,
    days_of_cover=DOUBLE,
    needs_reorder=BOOLEAN,
    urgency=TEXT,
)


class LiveReorderAlerts(StreamingJob):
    """Tracks the latest stock per SKU and site and compares SKU totals with static ``reorder_points``.

    The report with the latest date is used regardless of arrival order. The state store holds one row per SKU and
    site, and its deltas are aggregated into one row per SKU. State per key therefore stays constant as sites are added,
    and a micro-batch only reads and writes the keys it contains. ``reorder_points`` is not needed to read the result.
    """

    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        reorder_points: DataFrame | None = None,
        critical_fraction: float = CRITICAL_FRACTION,
    ):
        super().__init__(spark, job_dir)
        self.points = None if reorder_points is None else materialize(reorder_points)
        self.critical_fraction = critical_fraction
        self.alerts = self.output("alerts", ALERT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.points is None:
            raise ValueError("the job needs reorder points to run")
        return (
            _compute_stock_deltas(stream_df)
            .groupBy("sku_id")
            .agg(
                F.sum("added_units").alias("on_hand_units"),
                F.sum("added_sites").alias("site_count"),
                date_from_unix_date(F.max("day")).alias("stock_date"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.add(
            with_urgency(batch_df.join(self.points, "sku_id"), self.critical_fraction),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            ChangeFeed(["sku_id"], ["batch"])
            .latest(self.alerts.read_with_batch())
            .drop("batch")
        )


def _compute_stock_deltas(reports_df: DataFrame) -> DataFrame:
    """Emit a delta to the SKU totals for each SKU and site whose report is newer than its stored state."""

    def get_latest_per_site(table: pa.Table) -> pa.Table:
        return (
            table.sort_by("day")
            .group_by(SKU_SITE_KEY, use_threads=False)
            .aggregate([("day", "last"), ("units", "last")])
        )

    def update_site_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        day, units = max(
            report
            for pdf in pdfs
            for report in zip(pdf["day"].tolist(), pdf["units"].tolist())
        )
        is_new = not state.exists
        prev_day, prev_units = (day, 0) if is_new else state.get
        if is_new or day > prev_day:
            state.update((day, units))
            yield pd.DataFrame(
                [(key[0], day, units - prev_units, int(is_new))],
                columns=STOCK_DELTA_SCHEMA.names,
            )

    stock_df = reports_df.selectExpr(
        *SKU_SITE_KEY, "unix_date(date) AS day", "closing_stock_units AS units"
    ).dropna()
    grouped = combine_map_side(stock_df, get_latest_per_site).groupBy(*SKU_SITE_KEY)
    return grouped.applyInPandasWithState(
        update_site_state,
        STOCK_DELTA_SCHEMA,
        SITE_STOCK_STATE_SCHEMA,
        "append",
        "NoTimeout",
    )
