"""Dry runs of the batch jobs. Each job writes to a temporary directory and returns its persisted output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from stockwright.functions.dates import window_start
from stockwright.jobs import (
    analytics,
    automation,
    daily_alerts,
    exchange,
    forecasting,
    merges,
    report,
)
from stockwright.jobs.daily_refresh import DailyRefresh
from stockwright.jobs.policy_trial import run_cover_trial, run_policy_trial
from stockwright.jobs.replenishment import ReplenishmentRun
from stockwright.operators.baselines import baseline_next_week_forecast
from stockwright.operators.policy import PolicySettings
from stockwright.operators.quality import control_totals
from stockwright.plans.alerts import (
    ALERT_MESSAGE,
    OPEN_ALERTS_SQL,
    REORDER_ALERTS_SQL,
    past_checks_sql,
    reorder_alerts_sql,
)
from stockwright.plans.backtests import IMPACT_METRICS_SQL
from stockwright.plans.demand import DEMAND_STATS_SQL, weekly_demand_sql
from stockwright.plans.forecasting import (
    BASELINE_ACCURACY_SQL,
    TOP_FORECASTS_SQL,
    build_history_features,
)
from stockwright.plans.policy import (
    ALIGN_TO_CATALOG_SQL,
    REORDER_ACTIONS_SQL,
    REORDER_POINTS_SQL,
    REORDER_POINTS_STEPWISE_SQL,
    current_policy,
    reorder_actions_sql,
    reorder_points_sql,
)
from stockwright.plans.revenue import (
    ABC_CLASSIFICATION_PEERS_SQL,
    ABC_CLASSIFICATION_SQL,
    ABC_SHARES_SQL,
    ABC_SUMMARY_SQL,
)
from stockwright.plans.service import (
    FILL_RATE_BY_CLASS_SQL,
    NETWORK_FILL_RATE_SQL,
    WORST_FILL_RATE_SQL,
)
from stockwright.plans.sql import DISTINCT_SALES, LAST_DAY, SALES_COLUMNS, WEEK_START
from stockwright.session import run_concurrently
from stockwright.sources.inputs import Inputs
from stockwright.sources.loaded_sales import IncrementalSalesStore
from stockwright.sources.results import Results
from stockwright.sources.workspace import create_temp_dir

# Uses shorter lookback windows to track recent demand, and concentrates safety stock on fewer SKUs.
RESPONSIVE_POLICY = PolicySettings(
    stats_days=56, revenue_days=182, cuts=(70, 90), z={"A": 2.33, "B": 1.88, "C": 1.04}
)
# Orders four weeks of cover, uses a shorter forecast horizon, and raises critical alerts earlier.
LONG_COVER_POLICY = PolicySettings(cover_days=28, extra_days=7, critical_fraction=0.75)

VALIDATED_LINES_SQL = """
WITH split AS (
    SELECT file_name, line, string_split(line, ',') AS f FROM sales_csv_lines
    WHERE line <> '' AND NOT starts_with(line, 'date,'))
SELECT file_name, line, try_cast(f[1] AS DATE) AS date, f[2] AS sku_id, f[3] AS fc_id,
       try_cast(f[4] AS INT) AS day_of_week, try_cast(f[5] AS INT) AS is_promo_day,
       try_cast(f[6] AS BIGINT) AS demand_units, try_cast(f[7] AS BIGINT) AS sold_units,
       try_cast(f[8] AS BIGINT) AS lost_sales_units, try_cast(f[9] AS BIGINT) AS closing_stock_units,
       CASE WHEN len(f) <> 9 THEN 'field_count'
            WHEN len(f[1]) <> 10 OR date::VARCHAR IS DISTINCT FROM f[1] THEN 'bad_date'
            WHEN sku_id = '' OR fc_id = '' THEN 'missing_id'
            WHEN len([x FOR x IN f[4:] IF NOT regexp_full_match(x, '(-?[0-9]{1,9})?')]) > 0 THEN 'bad_number'
            WHEN demand_units < 0 OR sold_units < 0 OR lost_sales_units < 0 OR closing_stock_units < 0
                THEN 'negative_units'
            WHEN demand_units <> sold_units + lost_sales_units THEN 'unbalanced' END AS reason
FROM split
"""
RECONCILED_LINES_SQL = f"""
WITH checked AS ({VALIDATED_LINES_SQL}),
readings AS (
    SELECT date, sku_id, fc_id, count(*) AS versions
    FROM (SELECT DISTINCT {SALES_COLUMNS} FROM checked WHERE reason IS NULL) GROUP BY ALL)
SELECT * REPLACE (coalesce(reason, if(versions > 1, 'conflict', NULL)) AS reason)
FROM checked LEFT JOIN readings USING (date, sku_id, fc_id)
"""


def _scratch_results(spark: SparkSession) -> Results:
    return Results(spark, create_temp_dir(spark))


def _control_totals_sql(label_column: str, datasets: dict[str, tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_column}, count(*) AS row_count, coalesce(sum({column}), 0)::DOUBLE AS control_total"
        f" FROM ({sql})"
        for name, (sql, column) in datasets.items()
    )


def sales_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV lines with their rejection reasons so that sites can fix and resend them."""
    sales_store = IncrementalSalesStore(spark, create_temp_dir(spark))
    exchange.load_sales_lines(
        Inputs(spark, data_dir).read("sales_csv_lines"), sales_store
    )
    return sales_store.rejected()


SALES_CSV_QUARANTINE_SQL = f"""
SELECT file_name, line, reason, count(*) AS copies FROM ({RECONCILED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY ALL
"""


def source_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four source tables to CSV, validate them, and return the catalog read back from the export."""
    return exchange.export_source_tables(
        Inputs(spark, data_dir), create_temp_dir(spark)
    ).catalog


SOURCE_CSV_ROUND_TRIP_SQL = """
SELECT * REPLACE (nullif(sku_id, '') AS sku_id, nullif(sku_name, '') AS sku_name, nullif(category, '') AS category,
                  nullif(assigned_fcs, '') AS assigned_fcs)
FROM sku_master
"""


def build_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current stock per SKU and site from the last day's closing stock."""
    return exchange.publish_book_stock(Inputs(spark, data_dir), create_temp_dir(spark))


BUILD_INVENTORY_SNAPSHOT_SQL = f"""
SELECT sku_id, fc_id, closing_stock_units AS on_hand_units, supplier_lead_time_days, moq_units
FROM ({DISTINCT_SALES}) JOIN sku_master USING (sku_id) WHERE date = {LAST_DAY}
"""


def sql_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics stage and return the row count and control total for each of its eight outputs."""
    results = _scratch_results(spark)
    analytics.run_analytics(Inputs(spark, data_dir), results)
    return control_totals(results.read, analytics.CONTROL_COLUMNS, "output_name")


SQL_ANALYTICS_JOB_SQL = _control_totals_sql(
    "output_name",
    {
        "demand_stats": (DEMAND_STATS_SQL, "avg_daily_demand"),
        "abc_classification": (ABC_CLASSIFICATION_SQL, "revenue_12m"),
        "abc_summary": (ABC_SUMMARY_SQL, "total_revenue"),
        "reorder_points": (REORDER_POINTS_SQL, "reorder_point_units"),
        "reorder_actions": (REORDER_ACTIONS_SQL, "suggested_order_qty"),
        "fill_rate_by_class": (FILL_RATE_BY_CLASS_SQL, "total_sold_units"),
        "network_fill_rate": (NETWORK_FILL_RATE_SQL, "total_demand"),
        "worst_fill_rate": (WORST_FILL_RATE_SQL, "fill_rate_pct"),
    },
)


def policy_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analytics and alerts with the responsive policy and compare its actions with the default policy's."""
    return run_policy_trial(
        Inputs(spark, data_dir), _scratch_results(spark), RESPONSIVE_POLICY
    )


_RESPONSIVE_POINTS = reorder_points_sql(settings=RESPONSIVE_POLICY)
POLICY_SETTINGS_JOB_SQL = f"""
SELECT sku_id, row_number() OVER (ORDER BY own.action = 'OK', own.abc_class, sku_id) AS position, own.abc_class,
       own.safety_stock_units, own.reorder_point_units, own.action, own.suggested_order_qty, urgency,
       usual.abc_class AS default_abc_class, usual.reorder_point_units AS default_reorder_point_units,
       usual.action AS default_action
FROM ({reorder_actions_sql(_RESPONSIVE_POINTS)}) own
LEFT JOIN ({reorder_alerts_sql(_RESPONSIVE_POINTS)}) USING (sku_id)
LEFT JOIN ({REORDER_ACTIONS_SQL}) usual USING (sku_id)
"""


def cover_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish actions and alerts with the long-cover policy and compare quantities and urgencies with the defaults."""
    return run_cover_trial(
        Inputs(spark, data_dir), _scratch_results(spark), LONG_COVER_POLICY
    )


COVER_SETTINGS_JOB_SQL = f"""
WITH points AS MATERIALIZED ({REORDER_POINTS_SQL}),
alerts AS (
    SELECT *, if(needs_reorder, {ALERT_MESSAGE}, '') AS alert_message
    FROM ({reorder_alerts_sql("FROM points", extra_days=7, critical_fraction=0.75)}))
SELECT sku_id, actions.abc_class, actions.action, actions.suggested_order_qty AS cover_order_qty,
       alerts.suggested_order_qty AS forecast_order_qty, alerts.urgency, alert_message,
       usual_actions.suggested_order_qty AS default_cover_order_qty,
       usual_alerts.suggested_order_qty AS default_forecast_order_qty, usual_alerts.urgency AS default_urgency
FROM ({reorder_actions_sql("FROM points", cover_days=28)}) actions
JOIN ({reorder_actions_sql("FROM points")}) usual_actions USING (sku_id)
LEFT JOIN alerts USING (sku_id) LEFT JOIN ({reorder_alerts_sql("FROM points")}) usual_alerts USING (sku_id)
"""


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting stage and return the published next-week demand forecast per SKU."""
    results = _scratch_results(spark)
    forecasting.run_forecasting(Inputs(spark, data_dir), results)
    return results.read("next_week_forecast")


def automation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the automation stage on the baseline forecast and return a per-SKU summary of its outputs."""
    inputs = Inputs(spark, data_dir)
    results = _scratch_results(spark)
    run_concurrently(
        spark,
        [
            lambda: results.publish(reorder_points=current_policy(inputs)),
            lambda: results.publish(
                next_week_forecast=baseline_next_week_forecast(
                    build_history_features(inputs)
                )
            ),
        ],
    )
    automation.run_automation(inputs, results)
    anomaly_counts = results.read("demand_anomalies").groupBy("sku_id").count()
    return (
        results.read("reorder_alerts")
        .join(anomaly_counts, "sku_id", "left")
        .select(
            "sku_id",
            "urgency",
            "suggested_order_qty",
            "alert_message",
            zeroifnull("count").alias("anomaly_weeks"),
            results.read("policy_impact")
            .select("fill_rate_after_pct")
            .scalar()
            .alias("fill_rate_after_pct"),
        )
    )


def report_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report using the baseline forecast and return the row count and control total per dataset."""
    inputs = Inputs(spark, data_dir)
    results = _scratch_results(spark)
    for steps in (
        (analytics.run_analytics, forecasting.run_baseline_forecasting),
        (automation.publish_alerts, automation.publish_impact),
    ):
        run_concurrently(spark, [partial(step, inputs, results) for step in steps])
    exported = report.Report(spark, create_temp_dir(spark))
    exported.export(
        report.report_datasets(inputs, results, accuracy="baseline_accuracy")
    )
    return control_totals(
        exported.read,
        {name: report.CONTROL_COLUMNS[name] for name in exported.names()},
        "dataset",
    )


REPORT_EXPORT_JOB_SQL = _control_totals_sql(
    "dataset",
    {
        "catalog": ("SELECT * FROM sku_master", "unit_price"),
        "align_to_catalog": (ALIGN_TO_CATALOG_SQL, "avg_daily_demand"),
        "abc_classification_peers": (ABC_CLASSIFICATION_PEERS_SQL, "revenue_12m"),
        "abc_shares": (ABC_SHARES_SQL, "sku_count"),
        "reorder_points_stepwise": (REORDER_POINTS_STEPWISE_SQL, "reorder_point_units"),
        "impact_metrics": (IMPACT_METRICS_SQL, "value"),
        "baseline_accuracy": (BASELINE_ACCURACY_SQL, "wmape_pct"),
        "top_forecasts": (TOP_FORECASTS_SQL, "forecast_demand_units"),
        "open_alerts": (OPEN_ALERTS_SQL, "suggested_order_qty"),
    },
)


def replenishment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages with a trained forecast model and return the report's final reorder list."""
    pipeline = ReplenishmentRun(Inputs(spark, data_dir), create_temp_dir(spark))
    pipeline.run()
    alert_columns = [
        "sku_id",
        "position",
        "abc_class",
        "on_hand_units",
        "days_of_cover",
        "urgency",
    ]
    return pipeline.report.read("open_alerts").select(
        *alert_columns, "forecast_demand_units", "suggested_order_qty"
    )


def scheduled_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily reorder check for the last seven days and return the alert history."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_dir(spark)
    daily_alerts.run_daily_alerts(
        inputs, output_dir, window_start(inputs.as_of, 7), inputs.as_of
    )
    return daily_alerts.alert_history(spark, output_dir)


SCHEDULED_ALERT_JOB_SQL = f"""
SELECT date AS run_date, sku_id, abc_class, on_hand_units, reorder_point_units, days_of_cover, urgency,
       lag(date) OVER (PARTITION BY sku_id ORDER BY date) IS DISTINCT FROM date - 1 AS is_new
FROM ({past_checks_sql(range(7))}) WHERE needs_reorder
"""


def merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge audit corrections into a persisted copy of the sales table and return the result."""
    inputs = Inputs(spark, data_dir)
    target_table = merges.CorrectedSales(spark, create_temp_dir(spark))
    target_table.start_from(inputs.sales)
    target_table.merge(inputs.read("sales_corrections"))
    return target_table.read()


MERGE_SALES_CORRECTIONS_SQL = f"""
WITH reported AS ({DISTINCT_SALES}),
winners AS (
    SELECT * FROM sales_corrections
    QUALIFY row_number() OVER (PARTITION BY date, sku_id, fc_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
SELECT *, 'original' AS origin FROM reported ANTI JOIN winners USING (date, sku_id, fc_id)
UNION ALL
SELECT {SALES_COLUMNS}, 'updated' FROM winners SEMI JOIN reported USING (date, sku_id, fc_id) WHERE NOT is_deleted
UNION ALL
SELECT {SALES_COLUMNS}, 'inserted' FROM winners ANTI JOIN reported USING (date, sku_id, fc_id) WHERE NOT is_deleted
"""


def merge_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge price, cost, lead-time and listing changes into a persisted copy of the catalog and return the result."""
    inputs = Inputs(spark, data_dir)
    target_table = merges.UpdatedCatalog(spark, create_temp_dir(spark))
    target_table.start_from(inputs.catalog)
    target_table.merge(inputs.read("sku_updates"))
    return target_table.read()


MERGE_CATALOG_UPDATES_SQL = """
WITH winners AS (
    SELECT * FROM sku_updates
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT *, NULL::BIGINT AS last_update_id FROM sku_master ANTI JOIN winners USING (sku_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_deleted), update_id FROM winners WHERE NOT is_deleted
"""


def refresh_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist weekly demand, recompute only the SKU-weeks affected by corrections, and return the table."""
    inputs = Inputs(spark, data_dir)
    target_table = merges.WeeklyDemandTable(spark, create_temp_dir(spark))
    target_table.start_from(inputs.sales)
    return target_table.refresh(inputs.sales, inputs.read("sales_corrections"))


REFRESH_WEEKLY_DEMAND_SQL = f"""
WITH corrected AS (SELECT DISTINCT sku_id, {WEEK_START} AS week_start FROM sales_corrections)
SELECT rebuilt.*, stored.demand_units AS previous_demand_units, corrected.sku_id IS NOT NULL AS touched
FROM ({weekly_demand_sql(f"({MERGE_SALES_CORRECTIONS_SQL})")}) rebuilt
LEFT JOIN ({weekly_demand_sql(f"({DISTINCT_SALES})")}) stored USING (sku_id, week_start)
LEFT JOIN corrected USING (sku_id, week_start)
"""


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest site files, apply corrections and catalog updates, and return alerts based on the refreshed tables."""
    inputs = Inputs(spark, data_dir)
    return (
        DailyRefresh(spark, create_temp_dir(spark))
        .run(inputs, inputs.read("sales_csv_lines"))
        .select(
            "sku_id",
            "as_of_date",
            "abc_class",
            "supplier_lead_time_days",
            "avg_daily_demand",
            "reorder_point_units",
            "on_hand_units",
            "days_of_cover",
            "forecast_demand_units",
            "urgency",
            "suggested_order_qty",
        )
    )


DAILY_REFRESH_JOB_SQL = f"""
WITH from_files AS MATERIALIZED (SELECT DISTINCT {SALES_COLUMNS} FROM ({RECONCILED_LINES_SQL}) WHERE reason IS NULL),
with_files AS MATERIALIZED (
    FROM ({DISTINCT_SALES}) ANTI JOIN from_files USING (date, sku_id, fc_id) UNION ALL FROM from_files),
current_facts AS MATERIALIZED (WITH daily_sales AS (FROM with_files) FROM ({MERGE_SALES_CORRECTIONS_SQL})),
current_skus AS MATERIALIZED ({MERGE_CATALOG_UPDATES_SQL})
FROM (
    WITH daily_sales AS (FROM current_facts), sku_master AS (FROM current_skus),
    inventory_snapshot AS ({BUILD_INVENTORY_SNAPSHOT_SQL})
    SELECT sku_id, {LAST_DAY} AS as_of_date, abc_class, supplier_lead_time_days, avg_daily_demand,
           reorder_point_units, on_hand_units, days_of_cover, forecast_demand_units, urgency, suggested_order_qty
    FROM ({REORDER_ALERTS_SQL}))
"""
