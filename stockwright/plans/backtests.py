"""Queries that backtest ordering policies against historical demand."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import walk_forward
from stockwright.operators import backtest, impact
from stockwright.plans.policy import (
    CLASS_TARGET,
    REORDER_POINT,
    REORDER_POINTS_SQL,
    SAFETY_STOCK,
    reorder_points_sql,
)
from stockwright.plans.preparation import SKU_LOCATIONS_SQL
from stockwright.plans.service import RECENT_FILL_RATE_SQL
from stockwright.plans.sql import (
    FIRST_DAY,
    LAST_DAY,
    divide_half_even_sql,
    trailing_sales_sql,
    scaled_integer_sql,
    total,
)
from stockwright.sources.inputs import Inputs
from stockwright.sources.schemas import SKU_SITE_KEY, cast_decimals_to_double

REPLAY_TOTAL_COLUMNS = [
    "demand_units",
    "sold_units",
    "lost_units",
    "closing_stock_units",
    "orders_placed",
]


def _series_and_policy(inputs: Inputs) -> list[DataFrame]:
    return impact.series_and_policy(inputs.sales, inputs.catalog, inputs.as_of)


def _run_backtest(inputs: Inputs) -> DataFrame:
    return backtest.backtest_reorder_point(
        backtest.backtest_inputs(*_series_and_policy(inputs))
    )


def _site_replay_sql(policy_sql: str) -> str:
    """Build SQL for backtest totals per SKU-site pair and service-level z-score in ``policy_sql``.

    Stock and sales are scaled integers; divide by the ``ticks`` column to convert them to units.
    """
    return f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT sku_id, fc_id, date, {total("demand_units")} AS wanted,
           row_number() OVER (PARTITION BY sku_id, fc_id ORDER BY date) AS step
    FROM ({trailing_sales_sql(84)}) GROUP BY sku_id, fc_id, date),
pairs AS (
    SELECT sku_id, fc_id, max(step) AS steps, sum(wanted)::BIGINT AS demand,
           10 * count(*) OVER (PARTITION BY sku_id) AS ticks
    FROM days GROUP BY sku_id, fc_id),
plans AS MATERIALIZED (
    SELECT *, {scaled_integer_sql("reorder_point_units", 1)} AS point, point + {scaled_integer_sql("safety_stock_units", 1)} AS opening,
           ticks * greatest(coalesce(moq_units, 0), {divide_half_even_sql("opening", "ticks", 0)}::HUGEINT) AS lot
    FROM pairs JOIN ({policy_sql}) USING (sku_id) WHERE reorder_point_units IS NOT NULL),
replay AS (
    SELECT sku_id, fc_id, service_level_z, 0::BIGINT AS done, opening AS stock, NULL::DATE AS due,
           0::HUGEINT AS sold, 0::BIGINT AS orders
    FROM plans
    UNION ALL
    SELECT sku_id, fc_id, service_level_z, step, morning - sale, if(reorders, date + lead_time, awaited),
           sold + sale, orders + reorders::INT
    FROM (SELECT replay.*, step, date, supplier_lead_time_days AS lead_time,
                 stock + if(due <= date, lot, 0) AS morning, if(due > date, due, NULL) AS awaited,
                 least(wanted * ticks, morning) AS sale, awaited IS NULL AND morning - sale <= point AS reorders
          FROM replay JOIN plans USING (sku_id, fc_id, service_level_z) JOIN days USING (sku_id, fc_id)
          WHERE step = done + 1))
SELECT * FROM replay JOIN plans USING (sku_id, fc_id, service_level_z) WHERE done = steps
"""


def _sku_replay_sql(policy_sql: str) -> str:
    return f"""
SELECT sku_id, abc_class, service_level_z, safety_stock_units, reorder_point_units, ticks,
       sum(demand) AS demand_units, sum(sold) AS sold_ticks, sum(sold) / ticks AS sold_units,
       sum(demand * ticks - sold) / ticks AS lost_units
FROM ({_site_replay_sql(policy_sql)}) GROUP BY 1, 2, 3, 4, 5, 6
"""


def _scenarios_sql(z_scores_sql: str) -> str:
    return f"""
SELECT * REPLACE ({SAFETY_STOCK} AS safety_stock_units, {REORDER_POINT} AS reorder_point_units)
FROM (SELECT * REPLACE (unnest({z_scores_sql})::DOUBLE AS service_level_z) FROM ({REORDER_POINTS_SQL}))
"""


def backtest_reorder_point(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate sales and lost sales per SKU and site under the reorder-point policy for the last 12 weeks."""
    return cast_decimals_to_double(
        _run_backtest(Inputs(spark, folder)).select(
            *SKU_SITE_KEY, "site_count", *REPLAY_TOTAL_COLUMNS
        )
    )


BACKTEST_REORDER_POINT_SQL = f"""
SELECT sku_id, fc_id, ticks // 10 AS site_count, demand AS demand_units, sold / ticks AS sold_units,
       (demand * ticks - sold) / ticks AS lost_units, stock / ticks AS closing_stock_units, orders AS orders_placed
FROM ({_site_replay_sql(REORDER_POINTS_SQL)})
"""


def backtest_periodic_review(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate sales and lost sales per SKU and site under a weekly order-up-to policy without safety stock."""
    inputs = Inputs(spark, folder)
    return backtest.backtest_periodic_review(inputs.sales, inputs.catalog)


BACKTEST_PERIODIC_REVIEW_SQL = f"""
WITH RECURSIVE recorded AS (SELECT sku_id, fc_id, date, {total("demand_units")} AS units FROM daily_sales GROUP BY ALL),
calendar AS (
    SELECT sku_id, fc_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM recorded GROUP BY sku_id, fc_id),
series AS (
    SELECT sku_id, fc_id, min(date) - {FIRST_DAY} AS day, list(coalesce(units, 0) ORDER BY date) AS wanted
    FROM calendar LEFT JOIN recorded USING (sku_id, fc_id, date) GROUP BY sku_id, fc_id),
replay AS (
    SELECT sku_id, fc_id, list_sum(wanted)::BIGINT AS demand, 10 * site_count AS ticks,
           (base_daily_demand * 10)::BIGINT AS rate, supplier_lead_time_days AS lead_time,
           coalesce(moq_units, 0) AS minimum, day, wanted, {divide_half_even_sql("21 * rate", "ticks", 0)}::BIGINT AS stock,
           []::STRUCT(due BIGINT, units BIGINT)[] AS on_order, 0::BIGINT AS sold, 0::BIGINT AS orders
    FROM series JOIN ({SKU_LOCATIONS_SQL}) USING (sku_id, fc_id) JOIN sku_master USING (sku_id)
    WHERE daily_rate IS NOT NULL AND supplier_lead_time_days >= 0
    UNION ALL
    SELECT sku_id, fc_id, demand, ticks, rate, lead_time, minimum, day + 1, wanted[2:], morning - sale,
           if(reorders, list_append(awaited, {{'due': day + lead_time, 'units': quantity}}), awaited),
           sold + sale, orders + reorders::INT
    FROM (SELECT *, day % 7 = 0 AND gap > 0 AS reorders,
                 greatest(minimum, {divide_half_even_sql("gap", "ticks", 0)}::BIGINT) AS quantity
          FROM (SELECT *, [o FOR o IN on_order IF o.due > day] AS awaited,
                       stock + coalesce(list_sum([o.units FOR o IN on_order IF o.due <= day]), 0) AS morning,
                       coalesce(list_sum([o.units FOR o IN on_order IF o.due > day]), 0) AS coming,
                       least(wanted[1], morning) AS sale,
                       rate * (lead_time + 7) - ticks * (morning - sale + coming) AS gap
                FROM replay WHERE len(wanted) > 0)))
SELECT sku_id, fc_id, demand AS demand_units, sold AS sold_units, demand - sold AS lost_units,
       stock AS closing_stock_units, orders AS orders_placed
FROM replay WHERE len(wanted) = 0
"""


def policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the last 12 weeks' actual fill rate with the simulated fill rate of the reorder-point policy."""
    inputs = Inputs(spark, folder)
    return impact.policy_impact(inputs.sales, _run_backtest(inputs), as_of=inputs.as_of)


POLICY_IMPACT_SQL = f"""
WITH recorded AS ({RECENT_FILL_RATE_SQL}),
rates AS (
    SELECT (SELECT fill_rate_pct FROM recorded) AS was, 100 * sum(sold_units) / nullif(sum(demand_units), 0) AS would,
           {total("demand_units")} AS demand, coalesce(sum(lost_units), 0) AS lost
    FROM ({_sku_replay_sql(REORDER_POINTS_SQL)}))
SELECT 'Last 12 weeks' AS period,
       {divide_half_even_sql(scaled_integer_sql("was", 9), "1000000000", 2)} AS fill_rate_before_pct,
       {divide_half_even_sql(scaled_integer_sql("would", 9), "1000000000", 2)} AS fill_rate_after_pct,
       {divide_half_even_sql(scaled_integer_sql("(would - was)", 9), "1000000000", 2)} AS improvement_pp,
       demand AS demand_units, (SELECT lost_sales_units FROM recorded) AS lost_sales_before,
       trunc(round(lost, 6))::BIGINT AS lost_sales_after_est
FROM rates
"""


def impact_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the policy impact into the six metric rows shown in the report."""
    return impact.impact_metrics(policy_impact(spark, folder))


IMPACT_METRICS_SQL = f"""
SELECT unnest(['fill_rate_before', 'fill_rate_after', 'improvement_pp', 'demand_units', 'lost_sales_before',
               'lost_sales_after_est']) AS metric,
       unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest([fill_rate_before_pct / 100, fill_rate_after_pct / 100, improvement_pp, demand_units, lost_sales_before,
               lost_sales_after_est]) AS value
FROM ({POLICY_IMPACT_SQL})
"""


def out_of_sample_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the last 12 weeks per ABC class, using a policy computed only from earlier data."""
    inputs = Inputs(spark, folder)
    return impact.out_of_sample_impact(inputs.sales, inputs.catalog, as_of=inputs.as_of)


OUT_OF_SAMPLE_IMPACT_SQL = f"""
WITH recorded AS (SELECT sku_id, {total("sold_units")} AS actual FROM ({trailing_sales_sql(84)}) GROUP BY sku_id)
SELECT abc_class, count(*) AS sku_count, sum(r.demand_units)::BIGINT AS demand_units,
       sum(actual)::BIGINT AS actual_sold_units, sum(sold_units) AS replay_sold_units,
       100 * sum(actual) / nullif(sum(r.demand_units), 0) AS fill_rate_before_pct,
       100 * sum(sold_units) / nullif(sum(r.demand_units), 0) AS fill_rate_after_pct
FROM ({_sku_replay_sql(reorder_points_sql(f"({LAST_DAY} - 84)"))}) r JOIN recorded USING (sku_id)
GROUP BY abc_class
"""


def service_level_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the simulated fill rate and safety stock value per ABC class at four service levels."""
    inputs = Inputs(spark, folder)
    return cast_decimals_to_double(
        impact.service_level_sweep(*_series_and_policy(inputs), inputs.catalog)
    )


SERVICE_LEVEL_SWEEP_SQL = f"""
SELECT abc_class, dense_rank() OVER (ORDER BY service_level_z)::INT AS scenario, service_level_z, count(*) AS sku_count,
       sum(safety_stock_units * coalesce(unit_cost, 0)) AS safety_stock_value,
       sum(r.demand_units)::BIGINT AS demand_units, sum(r.lost_units) AS lost_units,
       100 * sum(sold_units) / nullif(sum(r.demand_units), 0) AS fill_rate_pct
FROM ({_sku_replay_sql(_scenarios_sql("[0, 1.28, 1.65, 2.05]"))}) r JOIN sku_master USING (sku_id)
GROUP BY abc_class, service_level_z
"""


def service_level_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest safety factor per SKU that meets its ABC class's service target in the backtest."""
    return impact.service_level_search(*_series_and_policy(Inputs(spark, folder)))


SERVICE_LEVEL_SEARCH_SQL = f"""
SELECT sku_id, abc_class, {CLASS_TARGET} AS target_pct, service_level_z,
       demand_units <= 0 OR 100 * sold_ticks >= target_pct * demand_units * ticks AS target_met,
       safety_stock_units, reorder_point_units,
       CASE WHEN demand_units > 0 THEN 100 * sold_units / demand_units END AS fill_rate_pct
FROM ({_sku_replay_sql(_scenarios_sql("[step / 4 FOR step IN range(17)]"))})
QUALIFY service_level_z = min(if(target_met, service_level_z, 4)) OVER (PARTITION BY sku_id)
"""


def walk_forward_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 12-week walk-forward backtest, recomputing the forecast, ABC classes and reorder points each week."""
    inputs = Inputs(spark, folder)
    return walk_forward.walk_forward_policy_backtest(
        inputs.sales, inputs.catalog, inputs.promotions, as_of=inputs.as_of
    )
