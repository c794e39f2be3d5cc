"""Queries that generate and prioritize reorder alerts."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import alerts, budget, past_alerts
from stockwright.operators.baselines import baseline_next_week_forecast
from stockwright.plans.forecasting import (
    BASELINE_NEXT_WEEK_FORECAST_SQL,
    build_history_features,
)
from stockwright.plans.policy import (
    REORDER_POINTS_SQL,
    current_policy,
    reorder_points_sql,
)
from stockwright.plans.sql import (
    DISTINCT_SALES,
    LAST_DAY,
    divide_half_even_sql,
    trailing_sales_sql,
    scaled_integer_sql,
    total,
)
from stockwright.session import run_concurrently
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import cast_decimals_to_double


def urgency_columns_sql(critical_fraction: float = 0.5) -> str:
    return f"""
CASE WHEN avg_daily_demand > 0 THEN {divide_half_even_sql("100 * on_hand_units", scaled_integer_sql("avg_daily_demand", 2), 1)} END
    AS days_of_cover,
coalesce(on_hand_units <= reorder_point_units, false) AS needs_reorder,
CASE WHEN NOT needs_reorder THEN 'OK'
     WHEN days_of_cover < supplier_lead_time_days * {critical_fraction} THEN 'CRITICAL'
     WHEN days_of_cover < supplier_lead_time_days THEN 'HIGH' ELSE 'MEDIUM' END AS urgency
"""


URGENCY_COLUMNS = urgency_columns_sql()


def _current_alerts(inputs: Inputs) -> DataFrame:
    policy, forecast = run_concurrently(
        inputs.spark,
        [
            lambda: current_policy(inputs),
            lambda: baseline_next_week_forecast(build_history_features(inputs)),
        ],
    )
    return alerts.reorder_alerts(policy, inputs.snapshot, forecast, inputs.catalog)


def reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days of cover, urgency and order quantity per SKU from policy, stock and the baseline forecast."""
    return _current_alerts(Inputs(spark, folder))


def reorder_alerts_sql(
    policy_sql: str, extra_days: int = 14, critical_fraction: float = 0.5
) -> str:
    scaled_shortfall_sql = f"""
{scaled_integer_sql("forecast_demand_units", 1)} * (supplier_lead_time_days + {extra_days})
- 70 * on_hand_units + 7 * {scaled_integer_sql("safety_stock_units", 1)}
"""
    return f"""
WITH stock AS (SELECT sku_id, {total("on_hand_units")} AS on_hand_units FROM inventory_snapshot GROUP BY sku_id),
judged AS (
    SELECT *, {urgency_columns_sql(critical_fraction)}, {divide_half_even_sql(scaled_shortfall_sql, "70", 0)}::BIGINT AS needed
    FROM ({policy_sql}) JOIN stock USING (sku_id) JOIN ({BASELINE_NEXT_WEEK_FORECAST_SQL}) USING (sku_id))
SELECT sku_id, sku_name, category, abc_class, on_hand_units, days_of_cover, supplier_lead_time_days, avg_daily_demand,
       forecast_demand_units, reorder_point_units, safety_stock_units, needs_reorder, urgency,
       if(needed + moq_units IS NULL, NULL, greatest(0, needed, moq_units)) AS suggested_order_qty
FROM judged JOIN (SELECT sku_id, sku_name FROM sku_master) USING (sku_id)
"""


REORDER_ALERTS_SQL = reorder_alerts_sql(REORDER_POINTS_SQL)


def open_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKUs that need a reorder, most urgent first, each with a formatted alert message."""
    return alerts.open_alerts(reorder_alerts(spark, folder))


ALERT_MESSAGE = f"""
printf('[%s] %s (%s, %s, Class %s): %d units on hand = %s days of cover vs %d-day lead time. '
       || 'Forecasted demand next week: %d units. Recommend ordering %s units now.',
       urgency, sku_id, sku_name, coalesce(category, 'nan'), abc_class, on_hand_units,
       coalesce(printf('%.1f', days_of_cover), 'nan'), supplier_lead_time_days,
       {divide_half_even_sql(scaled_integer_sql("forecast_demand_units", 1), "10", 0)}::BIGINT,
       coalesce(suggested_order_qty::VARCHAR, 'nan'))
"""
OPEN_ALERTS_SQL = f"""
SELECT sku_id,
       row_number() OVER (ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM'], urgency), abc_class, sku_id)
           AS position,
       sku_name, category, abc_class, on_hand_units, days_of_cover, supplier_lead_time_days, forecast_demand_units,
       urgency, suggested_order_qty,
       {ALERT_MESSAGE} AS alert_message
FROM ({REORDER_ALERTS_SQL}) WHERE needs_reorder
"""


def urgency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the SKUs in each urgency tier and how many of them need a reorder."""
    return alerts.urgency_counts(reorder_alerts(spark, folder))


URGENCY_COUNTS_SQL = f"""
SELECT urgency, count(*) AS sku_count, count(*) FILTER (needs_reorder) AS reorder_count
FROM ({REORDER_ALERTS_SQL}) GROUP BY urgency
"""


def order_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate a budget equal to the last two weeks' cost of sales to open alerts in priority order."""
    inputs = Inputs(spark, folder)
    order_budget = budget.cost_of_sales(
        inputs.sales, inputs.catalog, as_of=inputs.as_of
    )
    return cast_decimals_to_double(
        budget.order_budget_plan(_current_alerts(inputs), inputs.catalog, order_budget)
    )


ORDER_BUDGET_PLAN_SQL = f"""
WITH budget AS (SELECT coalesce(sum(sold_units * unit_cost), 0) FROM ({trailing_sales_sql(14)}) JOIN sku_master USING (sku_id)),
orders AS (
    SELECT *, if(unit_cost >= 0, suggested_order_qty * unit_cost, NULL) AS cost
    FROM ({OPEN_ALERTS_SQL}) JOIN sku_master USING (sku_id)),
spending AS (SELECT *, coalesce(sum(cost) OVER (ORDER BY position), 0) AS spent FROM orders)
SELECT sku_id, position, urgency, abc_class, suggested_order_qty, cost::DOUBLE AS order_value,
       spent::DOUBLE AS running_value, if(cost IS NULL, NULL, spent <= (FROM budget)) AS is_funded
FROM spending
"""


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stockout rate per urgency tier in the week after each of the last four weekly checks."""
    inputs = Inputs(spark, folder)
    return past_alerts.alert_outcomes(inputs.sales, inputs.catalog, as_of=inputs.as_of)


def past_checks_sql(day_offsets: range) -> str:
    """Build SQL for each SKU's urgency on each check ``date``, ``day_offsets`` days before the latest date."""
    check_dates = [f"({LAST_DAY} - {offset})" for offset in day_offsets]
    policies_sql = " UNION ALL ".join(
        f"SELECT {day} AS date, * FROM ({reorder_points_sql(day)})"
        for day in check_dates
    )
    stock_sql = f"SELECT date, sku_id, {total('closing_stock_units')} AS on_hand_units FROM ({DISTINCT_SALES}) GROUP BY ALL"
    return f"SELECT *, {URGENCY_COLUMNS} FROM ({policies_sql}) JOIN ({stock_sql}) USING (date, sku_id)"


ALERT_OUTCOMES_SQL = f"""
WITH followed AS (
    SELECT urgency, sum(demand_units) AS demand, sum(lost_sales_units) AS lost, max(lost_sales_units) > 0 AS ran_out
    FROM ({past_checks_sql(range(7, 29, 7))}) c
    LEFT JOIN daily_sales s ON s.sku_id = c.sku_id AND s.date BETWEEN c.date + 1 AND c.date + 7
    GROUP BY c.sku_id, c.date, urgency)
SELECT urgency, count(*) AS sku_checks, count(*) FILTER (ran_out) AS stockouts, {total("demand")} AS demand_units,
       {total("lost")} AS lost_sales_units, 100 * stockouts / sku_checks AS stockout_pct,
       100 * lost_sales_units / nullif(demand_units, 0) AS pct_demand_lost
FROM followed GROUP BY urgency
"""
