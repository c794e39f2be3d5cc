"""Dry runs of the streaming jobs: each processes all available input in a temp directory and returns its final state."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.plans.alerts import URGENCY_COLUMNS
from stockwright.plans.anomalies import WEEKLY_TREND
from stockwright.plans.jobs import VALIDATED_LINES_SQL, MERGE_SALES_CORRECTIONS_SQL
from stockwright.plans.policy import REORDER_POINTS_SQL, current_policy
from stockwright.plans.service import FILL_RATE_EXPR, FLOW_TOTALS_EXPR
from stockwright.plans.sql import LAST_DAY, SALES_COLUMNS, WEEK_START, total
from stockwright.sources.inputs import Inputs
from stockwright.sources.workspace import create_temp_dir
from stockwright.streaming.alerts import LiveReorderAlerts
from stockwright.streaming.demand import TrendMonitor, WeeklyDemandStream
from stockwright.streaming.intake import CsvIntake, SalesIngest
from stockwright.streaming.service import CorrectedFillRate, SiteFillRate


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming sales reports to a fact table exactly once, flagging late arrivals."""
    return SalesIngest(spark, create_temp_dir(spark)).catch_up(
        Inputs(spark, folder).report_stream()
    )


STREAM_SALES_INGEST_SQL = f"""
SELECT DISTINCT {SALES_COLUMNS}, (reported_at::DATE - date)::INT AS delay_days, delay_days > 1 AS is_late
FROM daily_sales
"""


def stream_csv_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate CSV lines as they arrive and maintain a per-file ingestion log."""
    return CsvIntake(spark, create_temp_dir(spark)).catch_up(
        Inputs(spark, folder).stream("sales_csv_lines")
    )


STREAM_CSV_INTAKE_SQL = f"""
SELECT file_name, count(line) - count(reason) AS valid_lines, count(reason) AS invalid_lines,
       {total("if(reason IS NULL, demand_units, 0)")} AS demand_units,
       min(date) FILTER (reason IS NULL) AS first_date, max(date) FILTER (reason IS NULL) AS last_date
FROM (SELECT DISTINCT file_name FROM sales_csv_lines) LEFT JOIN ({VALIDATED_LINES_SQL}) USING (file_name)
GROUP BY file_name
"""


def stream_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate weekly demand per SKU, finalizing each week 14 days after it ends."""
    return WeeklyDemandStream(spark, create_temp_dir(spark)).catch_up(
        Inputs(spark, folder).report_stream()
    )


STREAM_WEEKLY_DEMAND_SQL = f"""
SELECT sku_id, {WEEK_START} AS week_start, count(*) AS row_count, {total("demand_units")} AS demand_units,
       max(coalesce(is_promo_day, 0)) AS is_promo_week
FROM daily_sales WHERE reported_at::DATE <= {WEEK_START} + 20 GROUP BY 1, 2
"""


def stream_site_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each site's fill rate over 12-week sliding windows."""
    return SiteFillRate(spark, create_temp_dir(spark)).catch_up(
        Inputs(spark, folder).stream("daily_sales")
    )


STREAM_SITE_FILL_RATE_SQL = f"""
SELECT fc_id, window_start, window_start + 83 AS window_end, {FLOW_TOTALS_EXPR}, {FILL_RATE_EXPR}
FROM (SELECT *, {WEEK_START} - 7 * unnest(range(12))::INT AS window_start FROM daily_sales)
GROUP BY fc_id, window_start
"""


def stream_reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Track each SKU's latest stock across sites and update its reorder urgency."""
    inputs = Inputs(spark, folder)
    job = LiveReorderAlerts(spark, create_temp_dir(spark), current_policy(inputs))
    return job.catch_up(inputs.stream("daily_sales"))


STREAM_REORDER_ALERTS_SQL = f"""
WITH sites AS (
    SELECT sku_id, max(date) AS day, arg_max(closing_stock_units, date) AS units
    FROM daily_sales WHERE closing_stock_units IS NOT NULL GROUP BY sku_id, fc_id),
stock AS (
    SELECT sku_id, sum(units)::BIGINT AS on_hand_units, count(*) AS site_count, max(day) AS stock_date
    FROM sites GROUP BY sku_id)
SELECT sku_id, abc_class, reorder_point_units, on_hand_units, site_count, stock_date, {URGENCY_COLUMNS}
FROM ({REORDER_POINTS_SQL}) JOIN stock USING (sku_id)
"""


def stream_corrected_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Update each SKU's totals and fill rate as audit corrections arrive."""
    inputs = Inputs(spark, folder)
    return CorrectedFillRate(spark, create_temp_dir(spark), inputs.sales).catch_up(
        inputs.stream("sales_corrections")
    )


STREAM_CORRECTED_FILL_RATE_SQL = f"""
SELECT sku_id, count(*) AS row_count, {FLOW_TOTALS_EXPR}, {FILL_RATE_EXPR} FROM ({MERGE_SALES_CORRECTIONS_SQL}) GROUP BY sku_id
"""


def stream_trend_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Flag SKUs whose demand in the latest complete week deviates sharply from trend, as reports arrive."""
    return TrendMonitor(spark, create_temp_dir(spark)).catch_up(
        Inputs(spark, folder).stream("daily_sales")
    )


STREAM_TREND_MONITOR_SQL = f"""
SELECT *, CASE WHEN round(ratio_to_trend, 13) >= 1.5 THEN 'DEMAND SPIKE'
               WHEN round(ratio_to_trend, 13) <= 0.5 THEN 'DEMAND DROP' ELSE 'NORMAL' END AS signal
FROM ({WEEKLY_TREND}) WHERE week_start + 6 <= {LAST_DAY} AND trend_units IS NOT NULL
QUALIFY week_start = max(week_start) OVER (PARTITION BY sku_id)
"""
