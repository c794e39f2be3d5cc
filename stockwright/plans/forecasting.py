"""Queries that build forecast features, train models and forecast weekly demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.functions.dates import last_complete_week
from stockwright.models import horizons, intervals, selection
from stockwright.models.trees import GradientBoosting, RandomForest
from stockwright.operators import baselines, features
from stockwright.operators.demand import weekly_demand
from stockwright.plans.demand import WEEKLY_DEMAND_SQL
from stockwright.plans.revenue import classify_for_policy
from stockwright.plans.sql import LAST_DAY, divide_half_even_sql
from stockwright.sources.inputs import Inputs


def build_history_features(inputs: Inputs) -> DataFrame:
    """Build the weekly features without category encoding, which only the models need."""
    return features.history_features(weekly_demand(inputs.sales), inputs.catalog)


def _model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return features.forecast_features(weekly_demand(inputs.sales), inputs.catalog)


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly table of lag, rolling, calendar and category features."""
    return _model_inputs(spark, folder).select(features.FEATURE_TABLE_COLUMNS)


def _history_sql(weekly_sql: str) -> str:
    return f"""
SELECT sku_id, week_start, category, demand_units,
       lag(demand_units, 1) OVER sku AS lag_1, lag(demand_units, 2) OVER sku AS lag_2,
       lag(demand_units, 4) OVER sku AS lag_4, lag(demand_units, 8) OVER sku AS lag_8,
       avg(demand_units) OVER (sku ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4,
       stddev_samp(demand_units) OVER (sku ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_std_4,
       avg(demand_units) OVER (sku ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS roll_mean_8,
       weekofyear(week_start)::INT AS week_of_year, month(week_start)::INT AS month, is_promo_week
FROM ({weekly_sql}) JOIN sku_master USING (sku_id)
WINDOW sku AS (PARTITION BY sku_id ORDER BY week_start) QUALIFY row_number() OVER sku > 8
"""


FORECAST_FEATURES_SQL = f"""
SELECT *, (dense_rank() OVER (ORDER BY category NULLS LAST) - 1)::INT AS category_enc
FROM ({_history_sql(WEEKLY_DEMAND_SQL)})
"""
_FEATURES_WITH_CUTOFF_SQL = f"SELECT *, max(week_start) OVER () - 56 AS cutoff_week FROM ({FORECAST_FEATURES_SQL})"
_LATEST_FEATURES_SQL = f"SELECT * FROM ({FORECAST_FEATURES_SQL}) QUALIFY week_start = max(week_start) OVER (PARTITION BY sku_id)"


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the training set and the holdout set (the last eight weeks)."""
    return features.holdout_profile(build_history_features(Inputs(spark, folder)))


HOLDOUT_SPLIT_SQL = f"""
WITH sides AS (
    SELECT *, unnest([if(week_start <= cutoff_week, 'train', 'test'), 'all']) AS split_name FROM ({_FEATURES_WITH_CUTOFF_SQL}))
SELECT split_name, cutoff_week, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count,
       count(DISTINCT week_start) AS week_count, min(week_start) AS first_week, max(week_start) AS last_week
FROM sides GROUP BY ALL
"""


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the naive (last week) and four-week moving average forecasts for every holdout SKU-week."""
    return baselines.baseline_holdout(build_history_features(Inputs(spark, folder)))


BASELINE_PREDICTIONS_SQL = f"""
SELECT unnest(['Naive (last week)', 'Moving Average (4wk)']) AS model, sku_id, week_start, category, demand_units,
       unnest([lag_1, roll_mean_4]) AS forecast_units
FROM ({_FEATURES_WITH_CUTOFF_SQL}) WHERE week_start > cutoff_week
"""


def baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout WMAPE for the naive and four-week moving average forecasts, overall and per category."""
    return baselines.baseline_accuracy(build_history_features(Inputs(spark, folder)))


BASELINE_ACCURACY_SQL = f"""
SELECT model, if(grouping(category) = 1, 'all', 'category') AS level, category, count(*) AS test_rows,
       100 * sum(abs(demand_units - forecast_units)) / nullif(sum(abs(demand_units)), 0) AS wmape_pct
FROM ({BASELINE_PREDICTIONS_SQL}) GROUP BY model, ROLLUP (category)
"""


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Detect systematic over- or under-forecasting per baseline and SKU during the holdout period.

    Incomplete weeks are excluded, since a seven-day forecast would look too high against partial demand.
    """
    is_complete_week = col("week_start") <= last_complete_week(
        Inputs(spark, folder).as_of
    )
    return baselines.forecast_bias(
        baseline_predictions(spark, folder).where(is_complete_week),
        by=["model", "sku_id"],
    )


FORECAST_BIAS_SQL = f"""
SELECT model, sku_id, count(*) AS weeks, sum(forecast_units - demand_units) AS excess_units,
       excess_units * weeks / nullif(sum(abs(forecast_units - demand_units)), 0) AS tracking_signal,
       CASE WHEN tracking_signal > 4 THEN 'too high' WHEN tracking_signal < -4 THEN 'too low' ELSE 'none' END AS bias
FROM ({BASELINE_PREDICTIONS_SQL}) WHERE week_start + 6 <= {LAST_DAY} GROUP BY model, sku_id
"""


def next_week_features(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each SKU's latest features one week ahead, in both the carry-forward (default) and exact variants."""
    return features.next_week_variants(_model_inputs(spark, folder))


_EXTENDED_WEEKLY_DEMAND_SQL = f"""
{WEEKLY_DEMAND_SQL} UNION ALL SELECT sku_id, max(week_start) + 7, NULL, NULL FROM ({WEEKLY_DEMAND_SQL}) GROUP BY sku_id
"""
NEXT_WEEK_FEATURES_SQL = f"""
SELECT sku_id, 'carried' AS variant, week_start AS from_week,
       l.demand_units AS lag_1, l.lag_1 AS lag_2, l.lag_2 AS lag_4, l.lag_4 AS lag_8,
       roll_mean_4, roll_std_4, roll_mean_8, l.week_of_year % 52 + 1 AS week_of_year, month, is_promo_week, category_enc
FROM ({_LATEST_FEATURES_SQL}) l
UNION ALL
SELECT sku_id, 'exact', l.week_start, n.lag_1, n.lag_2, n.lag_4, n.lag_8,
       n.roll_mean_4, n.roll_std_4, n.roll_mean_8, n.week_of_year, n.month, l.is_promo_week, l.category_enc
FROM ({_LATEST_FEATURES_SQL}) l JOIN ({_history_sql(_EXTENDED_WEEKLY_DEMAND_SQL)}) n USING (sku_id) WHERE n.week_start > l.week_start
"""


def baseline_next_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next week's demand per SKU using the four-week moving average, which needs no trained model."""
    return baselines.baseline_next_week_forecast(
        build_history_features(Inputs(spark, folder))
    )


BASELINE_NEXT_WEEK_FORECAST_SQL = f"""
SELECT sku_id, category, max(week_start) OVER () + 7 AS forecast_week,
       {divide_half_even_sql("greatest(roll_mean_4, 0) * 4", "4", 1)} AS forecast_demand_units
FROM ({_LATEST_FEATURES_SQL})
"""


def top_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 SKUs with the largest baseline forecast for next week."""
    return baselines.top_forecasts(baseline_next_week_forecast(spark, folder))


TOP_FORECASTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY forecast_demand_units DESC, sku_id) AS position
FROM ({BASELINE_NEXT_WEEK_FORECAST_SQL}) QUALIFY position <= 15
"""


def forecast_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the eight holdout weeks for every SKU using a random forest."""
    return selection.forecast_holdout(_model_inputs(spark, folder), RandomForest())


def forecast_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the eight holdout weeks for every SKU using gradient-boosted trees."""
    return selection.forecast_holdout(_model_inputs(spark, folder), GradientBoosting())


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank two baselines and two trained models by holdout error and flag the selected model."""
    return selection.select_model(_model_inputs(spark, folder)).model_comparison()


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected model's forecast and the actual demand for every holdout SKU-week."""
    return selection.select_model(_model_inputs(spark, folder)).holdout_predictions()


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected model's feature importances."""
    return selection.select_model(_model_inputs(spark, folder)).feature_importance()


def multi_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively forecast the next four weeks of demand per SKU, using each forecast as input to the next."""
    return horizons.multi_week_forecast(
        _model_inputs(spark, folder), Inputs(spark, folder).promotions
    )


def rolling_origin_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a retrained model's error with the baselines' over four successive holdout periods."""
    return horizons.rolling_origin_evaluation(_model_inputs(spark, folder))


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast expected demand and its upper quantile per SKU for the holdout weeks and next week."""
    inputs = Inputs(spark, folder)
    weekly_features = _model_inputs(spark, folder)
    return intervals.forecast_intervals(
        weekly_features,
        classify_for_policy(inputs),
        inputs.catalog,
        inputs.promotions,
        inputs.as_of,
    )
