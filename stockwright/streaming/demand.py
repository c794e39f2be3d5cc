"""Streaming jobs that maintain weekly demand and trend signals per SKU."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType

from stockwright.functions.dates import last_monday, week_start
from stockwright.functions.measures import totals
from stockwright.operators.changes import ChangeFeed
from stockwright.operators.periods import latest_date
from stockwright.operators.trend import TREND_WEEKS, with_signals
from stockwright.session import run_concurrently
from stockwright.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SALES_REPORTS_SCHEMA,
    SKU_WEEK_KEY,
    TEXT,
    schema,
)
from stockwright.streaming.job import StreamingJob, combine_map_side

ALLOWED_LATENESS_DAYS = 14

WEEKLY_TOTALS_SCHEMA = schema(
    sku_id=TEXT, week_start=DATE, row_count=LONG, demand_units=LONG, is_promo_week=INT
)
TREND_SIGNAL_SCHEMA = schema(
    sku_id=TEXT,
    week_start=DATE,
    demand_units=LONG,
    trend_units=DOUBLE,
    ratio_to_trend=DOUBLE,
    signal=TEXT,
)
TREND_STATE_SCHEMA = schema(weeks=ArrayType(INT), demands=ArrayType(LONG), last_day=INT)
RECENT_WEEK_SCHEMA = schema(
    sku_id=TEXT, weeks_back=INT, week=INT, demand_units=LONG, last_day=INT
)


class WeeklyDemandStream(StreamingJob):
    """Aggregates demand per SKU and week. Reports over ``grace_days`` past the week's end go to a late-data output.

    Lateness is based on each row's ``reported_at``. A watermark would depend on arrival order, so a replay
    could produce different totals. Each micro-batch writes deltas for the SKU-weeks it affects.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, grace_days: int = ALLOWED_LATENESS_DAYS
    ):
        super().__init__(spark, job_dir)
        self.grace_days = grace_days
        self.weeks = self.output("weeks", WEEKLY_TOTALS_SCHEMA)
        self.late_reports = self.output("late_reports", SALES_REPORTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time = to_date("reported_at") <= date_add(week_start(), 6 + self.grace_days)
        return stream_df.withColumns({"week_start": week_start(), "on_time": on_time})

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        measure_columns = {
            "row_count": lit(1),
            "is_promo_week": zeroifnull("is_promo_day"),
        }
        writes = [
            partial(
                self.weeks.add,
                _aggregate_by_sku_week(
                    batch_df.where("on_time").withColumns(measure_columns)
                ),
                batch_id,
            ),
            partial(self.late_reports.add, batch_df.where("NOT on_time"), batch_id),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return _aggregate_by_sku_week(self.weeks.read())


class TrendMonitor(StreamingJob):
    """Flags SKUs whose latest complete week deviates from their trend, updating the signals as late data arrives.

    The state store holds only the trend window and the current week, since older weeks can no longer affect a SKU's
    signal. Each micro-batch evaluates the last two weeks of the SKUs it contains. Which of the two is the latest
    complete week depends on all SKUs, so it is resolved at read time.
    """

    keeps_state = True

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.signals = self.output(
            "signals", schema(TREND_SIGNAL_SCHEMA, last_date=DATE)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def aggregate_by_week(table: pa.Table) -> pa.Table:
            return table.group_by(["sku_id", "week"]).aggregate(
                [("demand", "sum"), ("day", "max")]
            )

        def update_sku_state(
            key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            weeks, demands, last_day = state.get if state.exists else ([], [], -(2**31))
            demand_by_week = Counter(dict(zip(weeks, demands, strict=True)))
            for pdf in pdfs:
                last_day = max(last_day, *pdf["day"].tolist())
                for week, units in zip(
                    pdf["week"].tolist(), pdf["demand"].tolist(), strict=True
                ):
                    demand_by_week[week] += units
            weeks = sorted(demand_by_week, reverse=True)[: TREND_WEEKS + 1]
            state.update((weeks, [demand_by_week[week] for week in weeks], last_day))
            rows = [
                (*key, weeks_back, week, demand_by_week[week], last_day)
                for weeks_back, week in enumerate(weeks)
            ]
            yield pd.DataFrame(rows, columns=RECENT_WEEK_SCHEMA.names)

        daily_df = stream_df.select(
            "sku_id",
            unix_date(week_start()),
            zeroifnull("demand_units"),
            unix_date("date"),
        )
        grouped = combine_map_side(
            daily_df.toDF("sku_id", "week", "demand", "day"), aggregate_by_week
        ).groupBy("sku_id")
        return grouped.applyInPandasWithState(
            update_sku_state,
            RECENT_WEEK_SCHEMA,
            TREND_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        date_columns = {
            "week_start": date_from_unix_date("week"),
            "last_date": date_from_unix_date("last_day"),
        }
        self.signals.add(
            with_signals(batch_df.withColumns(date_columns)).where("weeks_back < 2"),
            batch_id,
        )

    def result(self) -> DataFrame:
        signals_df = self.signals.read_with_batch()
        complete_weeks_df = signals_df.where(
            col("week_start") < last_monday(latest_date(signals_df, "last_date"))
        )
        latest_df = ChangeFeed(["sku_id"], ["week_start", "batch"]).latest(
            complete_weeks_df
        )
        return latest_df.where("trend_units IS NOT NULL").select(
            TREND_SIGNAL_SCHEMA.names
        )


def _aggregate_by_sku_week(df: DataFrame) -> DataFrame:
    is_promo_week = F.max("is_promo_week").alias("is_promo_week")
    return df.groupBy(*SKU_WEEK_KEY).agg(
        *totals("row_count", "demand_units"), is_promo_week
    )
