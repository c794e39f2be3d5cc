"""Upper quantiles of next week's demand, used to size safety stock from forecast error.

A model predicts expected demand. Its training residuals are scaled by the noise expected for the SKU's demand level
and history, making low- and high-volume SKUs comparable. Quantiles of the scaled residuals give the safety margins.
Errors are larger during promotions and in some seasons, so quantiles are computed per month and promotion flag.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    sort_array,
    sqrt,
    when,
)

from stockwright.functions.measures import translate
from stockwright.models.linear import RELATIVE_NOISE, LinearDemandLearner
from stockwright.models.training import Learner
from stockwright.operators.features import ALL_LAGS, LABEL, advance_week, holdout_split
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.periods import latest_date
from stockwright.operators.policy import SERVICE_TARGET_PCT
from stockwright.operators.promotions import with_planned_promotions
from stockwright.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    conform_to_schema,
    schema,
)
from stockwright.sources.workspace import materialize, create_local_dataframe

INTERVALS_SCHEMA = schema(
    sku_id=TEXT,
    week_start=DATE,
    target_pct=INT,
    demand_units=LONG,
    forecast_units=DOUBLE,
    upper_units=DOUBLE,
    safety_stock_units=DOUBLE,
)
# Histogram bins per unit of log1p(scaled error), giving a few thousand bins in total.
BINS_PER_UNIT = 200
SEASON_KEY = ["month", "is_promo_week"]
# Seasons with fewer training rows fall back to the global quantiles.
MIN_SEASON_ROWS = 100


def forecast_intervals(
    features: DataFrame,
    abc_classes: DataFrame,
    catalog: DataFrame,
    promotions: DataFrame,
    as_of: date,
    learner: Learner = LinearDemandLearner(),
) -> DataFrame:
    """Forecast demand and its quantile at the ABC class's service target, for the holdout weeks and next week.

    The model and quantiles are fitted on pre-holdout weeks; if there are none, the result is empty. Promotion flags
    come from the calendar. If the latest week ends after ``as_of``, it is scaled to seven days before use as history.
    ``safety_stock_units`` scales the weekly margin to the lead time, and is null for a null or negative lead time.
    """
    with_promos = with_planned_promotions(features, promotions)
    train, test = holdout_split(with_promos)
    if train.isEmpty():
        return create_local_dataframe(features.sparkSession, [], INTERVALS_SCHEMA)
    model = learner.fit(train)
    last_week = latest_date(features, "week_start")
    full_week_demand = col(LABEL) * 7 / min((as_of - last_week).days + 1, 7)
    next_week = advance_week(
        with_promos.where(col("week_start") == last_week).withColumn(
            LABEL, full_week_demand
        )
    )

    service_target = coalesce(
        translate("abc_class", SERVICE_TARGET_PCT),
        lit(min(SERVICE_TARGET_PCT.values())),
    )
    sku_params = catalog.join(
        abc_classes.select("sku_id", "abc_class"), "sku_id", "left"
    ).select(
        "sku_id",
        service_target.alias("target_pct"),
        col("supplier_lead_time_days").alias("lead_time"),
    )
    forecasts = model.predict(
        union_by_name([test, with_planned_promotions(next_week, promotions)])
    ).join(sku_params, "sku_id")
    histogram = _error_histogram(model.predict(train))
    seasonal_quantiles = _quantiles(histogram, SEASON_KEY, "seasonal", MIN_SEASON_ROWS)
    forecasts = lookup_join(
        forecasts, seasonal_quantiles, [*SEASON_KEY, "target_pct"], "left", derived=True
    )
    forecasts = lookup_join(
        forecasts, _quantiles(histogram, [], "usual"), "target_pct", derived=True
    )
    margin = coalesce("seasonal", "usual") * _error_scale()
    lead_time = col("lead_time")
    intervals = forecasts.withColumns(
        {
            "upper_units": col("forecast_units") + margin,
            "safety_stock_units": when(lead_time >= 0, margin * sqrt(lead_time / 7)),
        }
    )
    return conform_to_schema(intervals, INTERVALS_SCHEMA)


def _error_scale() -> Column:
    """Estimate the error scale from the forecast level and the interquartile range of recent weekly demand."""
    level = col("forecast_units")
    sorted_lags = sort_array(array(*[f"lag_{k}" for k in ALL_LAGS]))
    spread = (sorted_lags[len(ALL_LAGS) - 2] - sorted_lags[1]) / 2
    return sqrt(1 + level + (RELATIVE_NOISE * level) ** 2 + spread**2)


def _error_histogram(predictions: DataFrame) -> DataFrame:
    """Count rows per season and scaled-error bin. Negative residuals (over-forecasts) are clipped to zero."""
    error = greatest((col(LABEL) - col("forecast_units")) / _error_scale(), lit(0.0))
    return materialize(
        predictions.groupBy(
            *SEASON_KEY, ceil(log1p(error) * BINS_PER_UNIT).alias("band")
        ).count()
    )


def _quantiles(
    histogram: DataFrame, group_cols: list[str], output_col: str, min_rows: int = 1
) -> DataFrame:
    """Compute the scaled-error quantile at each service target, for groups with at least ``min_rows`` rows."""
    window = Window.partitionBy(*group_cols, "target_pct")
    row_count = F.sum("count")
    return (
        histogram.withColumn(
            "target_pct", explode(lit(sorted(set(SERVICE_TARGET_PCT.values()))))
        )
        .withColumns(
            {
                "reached": row_count.over(window.orderBy("band")),
                "rows": row_count.over(window),
            }
        )
        .where(
            (col("rows") >= min_rows)
            & (100 * col("reached") >= col("target_pct") * col("rows"))
        )
        .groupBy(*group_cols, "target_pct")
        .agg(expm1(F.min("band") / BINS_PER_UNIT).alias(output_col))
    )
