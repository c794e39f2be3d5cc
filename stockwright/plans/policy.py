"""Queries for the reorder policy and current replenishment actions."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import allocation, lead_time_demand, policy, transfers
from stockwright.operators.demand import demand_stats
from stockwright.plans.demand import (
    DAILY_DEMAND_SQL,
    DEMAND_STATS_SQL,
    demand_stats_sql,
)
from stockwright.plans.forecasting import FORECAST_FEATURES_SQL, build_history_features
from stockwright.plans.revenue import (
    ABC_CLASSIFICATION_PEERS_SQL,
    abc_classes_sql,
    classify_for_policy,
    classify_for_report,
)
from stockwright.plans.sql import (
    LAST_DAY,
    divide_half_up_sql,
    trailing_sales_sql,
    scaled_integer_sql,
    total,
)
from stockwright.plans.stock import NETWORK_ON_HAND_SQL
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import cast_decimals_to_double

_Z_BY_CLASS = (
    "(CASE abc_class WHEN 'A' THEN {A} WHEN 'B' THEN {B} ELSE {C} END)::DOUBLE"
)
_DEFAULT_SETTINGS = policy.PolicySettings(
    90, 365, (80, 95), {"A": 2.05, "B": 1.65, "C": 1.28}
)
CLASS_Z = _Z_BY_CLASS.format(**_DEFAULT_SETTINGS.z)
CLASS_TARGET = "CASE abc_class WHEN 'A' THEN 98 WHEN 'B' THEN 95 ELSE 90 END"
ACTION = "if(on_hand_units <= reorder_point_units, 'REORDER NOW', 'OK')"

# Scale quantities by 10,000 so that every possible rounding tie is an exact integer.
_LEAD_TIME = "if(supplier_lead_time_days >= 0, supplier_lead_time_days, NULL)"
_SCALED_SAFETY_STOCK = f"round(service_level_z * 100) * round(stddev_daily_demand * 100) * sqrt({_LEAD_TIME})"
_SCALED_LEAD_TIME_DEMAND = f"round(avg_daily_demand * 100) * 100 * {_LEAD_TIME}"
SAFETY_STOCK = f"round({_SCALED_SAFETY_STOCK} / 1000) / 10"
REORDER_POINT = (
    f"round(({_SCALED_LEAD_TIME_DEMAND} + {_SCALED_SAFETY_STOCK}) / 1000) / 10"
)
_TARGET_HUNDREDTHS = f"(21 * {scaled_integer_sql('avg_daily_demand', 2)} + {scaled_integer_sql('safety_stock_units', 2)})"


def current_policy(inputs: Inputs) -> DataFrame:
    """Compute reorder points as of the latest sales date."""
    return policy.policy_from_sales(inputs.sales, inputs.catalog, inputs.as_of)


def _align_inputs_to_catalog(inputs: Inputs) -> DataFrame:
    return policy.align_to_catalog(
        inputs.catalog, demand_stats(inputs.sales, as_of=inputs.as_of), inputs.snapshot
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's safety stock and reorder point from its demand, lead time and ABC class."""
    return current_policy(Inputs(spark, data_dir))


def reorder_points_sql(
    as_of: str = LAST_DAY,
    by: str = "sku_id",
    settings: policy.PolicySettings = _DEFAULT_SETTINGS,
) -> str:
    return f"""
SELECT {by}, abc_class, avg_daily_demand, stddev_daily_demand, supplier_lead_time_days,
       {_Z_BY_CLASS.format(**settings.z)} AS service_level_z,
       {SAFETY_STOCK} AS safety_stock_units, {REORDER_POINT} AS reorder_point_units, moq_units
FROM ({demand_stats_sql(as_of, by, settings.stats_days)})
JOIN ({abc_classes_sql(as_of, settings.revenue_days, settings.cuts)}) USING (sku_id) JOIN sku_master USING (sku_id)
"""


REORDER_POINTS_SQL = reorder_points_sql()


def reorder_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs due for reorder and compute the quantity needed to restore three weeks of cover."""
    inputs = Inputs(spark, data_dir)
    return policy.reorder_actions(current_policy(inputs), inputs.snapshot)


def reorder_actions_sql(points_sql: str, cover_days: int = 21) -> str:
    target_expr = f"{cover_days} * {scaled_integer_sql('avg_daily_demand', 2)} + {scaled_integer_sql('safety_stock_units', 2)}"
    return f"""
WITH stocked AS (
    SELECT *, {divide_half_up_sql(f"{target_expr} - 100 * on_hand_units", "100", 0)}::BIGINT AS needed
    FROM ({points_sql}) JOIN ({NETWORK_ON_HAND_SQL}) USING (sku_id))
SELECT sku_id, abc_class, on_hand_units AS network_on_hand_units, reorder_point_units, safety_stock_units,
       avg_daily_demand, supplier_lead_time_days, {ACTION} AS action,
       if(needed + moq_units IS NULL, NULL, greatest(needed, moq_units)) AS suggested_order_qty
FROM stocked
"""


REORDER_ACTIONS_SQL = reorder_actions_sql(REORDER_POINTS_SQL)


def reorder_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs by ABC class and reorder action."""
    return policy.reorder_action_counts(reorder_actions(spark, data_dir))


REORDER_ACTION_COUNTS_SQL = f"SELECT abc_class, action, count(*) AS sku_count FROM ({REORDER_ACTIONS_SQL}) GROUP BY ALL"


def align_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join demand statistics and on-hand stock onto the catalog, keeping SKUs that have neither."""
    return _align_inputs_to_catalog(Inputs(spark, data_dir))


ALIGN_TO_CATALOG_SQL = f"""
SELECT sku_id, days_observed, avg_daily_demand, stddev_daily_demand, coalesce(on_hand_units, 0) AS on_hand_units
FROM sku_master LEFT JOIN ({DEMAND_STATS_SQL}) USING (sku_id) LEFT JOIN ({NETWORK_ON_HAND_SQL}) USING (sku_id)
"""


def reorder_points_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's reorder point for every catalog SKU, rounding at each step."""
    inputs = Inputs(spark, data_dir)
    return policy.reorder_points_stepwise(
        _align_inputs_to_catalog(inputs), classify_for_report(inputs), inputs.catalog
    )


REORDER_POINTS_STEPWISE_SQL = f"""
SELECT sku_id, abc_class, avg_daily_demand, stddev_daily_demand, supplier_lead_time_days, {CLASS_Z} AS service_level_z,
       {SAFETY_STOCK} AS safety_stock_units,
       round(({_SCALED_LEAD_TIME_DEMAND} + round(safety_stock_units * 10000)) / 1000) / 10 AS reorder_point_units,
       on_hand_units, {ACTION} AS action
FROM ({ALIGN_TO_CATALOG_SQL}) JOIN ({ABC_CLASSIFICATION_PEERS_SQL}) USING (sku_id) JOIN sku_master USING (sku_id)
"""


def site_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reorder policy per site to detect local shortages."""
    inputs = Inputs(spark, data_dir)
    return policy.site_reorder_points(
        inputs.sales,
        classify_for_policy(inputs),
        inputs.catalog,
        inputs.snapshot,
        as_of=inputs.as_of,
    )


SITE_REORDER_POINTS_SQL = f"""
WITH counts AS (SELECT sku_id, fc_id, sum(on_hand_units) AS units FROM inventory_snapshot GROUP BY ALL)
SELECT sku_id, fc_id, abc_class, avg_daily_demand, stddev_daily_demand, safety_stock_units, reorder_point_units,
       coalesce(units, 0)::BIGINT AS on_hand_units, {ACTION} AS action
FROM ({reorder_points_sql(by="sku_id, fc_id")}) LEFT JOIN counts USING (sku_id, fc_id)
"""


def order_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each due order across sites in whole units, in proportion to their recent demand."""
    inputs = Inputs(spark, data_dir)
    actions = policy.reorder_actions(current_policy(inputs), inputs.snapshot)
    return allocation.order_allocation(actions, inputs.sales, as_of=inputs.as_of)


ORDER_ALLOCATION_SQL = f"""
WITH sites AS (
    SELECT sku_id, fc_id, greatest({total("demand_units")}, 0) AS demand FROM ({trailing_sales_sql(90)}) GROUP BY ALL),
weighted AS (
    SELECT sku_id, fc_id, demand, suggested_order_qty AS qty,
           if(sum(demand) OVER (PARTITION BY sku_id) > 0, demand, 1)::HUGEINT AS weight
    FROM sites JOIN ({REORDER_ACTIONS_SQL}) USING (sku_id) WHERE action = 'REORDER NOW' AND qty > 0),
quotas AS (
    SELECT *, qty * weight // sum(weight) OVER sku AS whole, qty * weight % sum(weight) OVER sku AS remainder
    FROM weighted WINDOW sku AS (PARTITION BY sku_id))
SELECT sku_id, fc_id, qty AS suggested_order_qty, demand AS site_demand_units,
       (whole + (row_number() OVER (PARTITION BY sku_id ORDER BY remainder DESC, fc_id)
                 <= qty - sum(whole) OVER (PARTITION BY sku_id))::INT)::BIGINT AS allocated_units
FROM quotas
"""


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overstocked and dead-stock SKUs with the value of inventory above the policy target."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        policy.excess_stock(current_policy(inputs), inputs.catalog, inputs.snapshot)
    )


EXCESS_STOCK_SQL = f"""
WITH targets AS (
    SELECT sku_id, category, unit_cost, on_hand_units, if(p.sku_id IS NULL, 0, {_TARGET_HUNDREDTHS}) AS level,
           100 * on_hand_units - greatest(level, 0) AS excess
    FROM sku_master JOIN ({NETWORK_ON_HAND_SQL}) USING (sku_id) LEFT JOIN ({REORDER_POINTS_SQL}) p USING (sku_id))
SELECT sku_id, category, on_hand_units, greatest(level, 0) / 100 AS target_units, excess / 100 AS excess_units,
       excess * (unit_cost * 100)::HUGEINT / 10000 AS excess_value, if(level <= 0, 'dead', 'overstocked') AS status
FROM targets WHERE level IS NOT NULL AND excess > 0
"""


def empirical_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare formula-based reorder points with observed lead-time demand."""
    inputs = Inputs(spark, data_dir)
    return lead_time_demand.empirical_reorder_points(
        inputs.sales, current_policy(inputs), as_of=inputs.as_of
    )


EMPIRICAL_REORDER_POINTS_SQL = f"""
WITH lives AS (
    SELECT sku_id, greatest(min(date), {LAST_DAY} - 364) AS first_day, max(date) AS last_day
    FROM daily_sales GROUP BY sku_id),
starts AS (
    SELECT sku_id, abc_class, reorder_point_units, supplier_lead_time_days AS lead_time,
           first_day + unnest(range(last_day - first_day + 2 - supplier_lead_time_days))::INT AS span_start
    FROM ({REORDER_POINTS_SQL}) JOIN lives USING (sku_id)
    WHERE reorder_point_units IS NOT NULL AND supplier_lead_time_days >= 1),
spans AS (
    SELECT s.sku_id, abc_class, reorder_point_units, span_start, {total("demand_units")} AS demand
    FROM starts s LEFT JOIN ({DAILY_DEMAND_SQL}) d
      ON s.sku_id = d.sku_id AND date >= span_start AND date < span_start + lead_time
    GROUP BY ALL)
SELECT sku_id, abc_class, reorder_point_units, {CLASS_TARGET} AS target_pct, count(*) AS span_count,
       list(demand ORDER BY demand)[(count(*) * {CLASS_TARGET} + 99) // 100] AS empirical_point_units,
       100 * count(*) FILTER (demand <= reorder_point_units) / count(*) AS covered_pct
FROM spans GROUP BY sku_id, abc_class, reorder_point_units
"""


def forecast_error_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock from each SKU's recent forecast errors and compare it with the formula-based value."""
    inputs = Inputs(spark, data_dir)
    return lead_time_demand.forecast_error_safety_stock(
        build_history_features(inputs), current_policy(inputs), inputs.as_of
    )


FORECAST_ERROR_SAFETY_STOCK_SQL = f"""
WITH errors AS (
    SELECT sku_id, count(*) AS error_weeks, sqrt(avg((demand_units - roll_mean_4) ^ 2)) AS weekly_rmse
    FROM ({FORECAST_FEATURES_SQL}) WHERE {LAST_DAY} - (week_start + 6) BETWEEN 0 AND 26 * 7 - 1 GROUP BY sku_id)
SELECT sku_id, abc_class, error_weeks, weekly_rmse, safety_stock_units,
       service_level_z * weekly_rmse * sqrt({_LEAD_TIME} / 7) AS error_safety_stock_units,
       error_safety_stock_units - safety_stock_units AS shortfall_units
FROM ({REORDER_POINTS_SQL}) JOIN errors USING (sku_id) WHERE supplier_lead_time_days >= 0
"""


def pooled_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfers from overstocked to understocked sites, assuming any site can ship to any other."""
    return transfers.stock_transfers(site_reorder_points(spark, data_dir))


POOLED_STOCK_TRANSFERS_SQL = f"""
WITH balances AS (
    SELECT sku_id, fc_id,
           on_hand_units - greatest(ceil({_TARGET_HUNDREDTHS} / 100), ceil(reorder_point_units), 0)::BIGINT AS surplus
    FROM ({SITE_REORDER_POINTS_SQL})
    WHERE reorder_point_units IS NOT NULL AND (surplus > 0 OR action = 'REORDER NOW')),
single_units AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, surplus > 0 ORDER BY abs(surplus) DESC, fc_id) AS unit
    FROM (SELECT *, unnest(range(abs(surplus))) FROM balances))
SELECT sku_id, giver.fc_id AS from_fc_id, taker.fc_id AS to_fc_id, count(*) AS transfer_units
FROM single_units giver JOIN single_units taker USING (sku_id, unit)
WHERE giver.surplus > 0 AND taker.surplus < 0 GROUP BY ALL
"""
