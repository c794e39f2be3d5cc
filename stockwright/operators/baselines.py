"""Baseline forecasts that need no training, used as benchmarks and as a fallback when no model is available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_add,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    try_divide,
    when,
)

from stockwright.functions.exact import round_half_even
from stockwright.functions.measures import wmape
from stockwright.operators.features import LABEL, holdout_split, latest_per_sku
from stockwright.operators.ranking import top_k_rows
from stockwright.sources.schemas import SKU_WEEK_KEY
from stockwright.sources.workspace import materialize

NAIVE = "Naive (last week)"
MOVING_AVERAGE = "Moving Average (4wk)"


def forecast_naive() -> Column:
    """Use the previous week's demand as the forecast."""
    return col("lag_1").cast("double")


def forecast_moving_average() -> Column:
    """Use the mean demand of the previous four weeks as the forecast."""
    return col("roll_mean_4")


def round_forecast_units(prediction: Column) -> Column:
    """Clip a prediction at zero and round it to 1 decimal place for reporting."""
    return round_half_even(greatest(prediction, lit(0.0)), 1)


def baseline_predictions(features: DataFrame) -> DataFrame:
    """Return each feature row once per baseline, with ``model`` and its unrounded ``forecast_units``."""
    by_model = create_map(
        lit(NAIVE), forecast_naive(), lit(MOVING_AVERAGE), forecast_moving_average()
    )
    return features.select("*", explode(by_model).alias("model", "forecast_units"))


def baseline_holdout(features: DataFrame) -> DataFrame:
    """Return :func:`baseline_predictions` for the holdout weeks."""
    passthrough_cols = [*SKU_WEEK_KEY, "category", LABEL]
    _, test = holdout_split(
        materialize(features.select(*passthrough_cols, "lag_1", "roll_mean_4"))
    )
    return baseline_predictions(test).select(
        "model", *passthrough_cols, "forecast_units"
    )


def baseline_accuracy(features: DataFrame) -> DataFrame:
    """Compute holdout WMAPE for both baselines, overall (``level`` is ``all``) and per category."""
    level = when(grouping("category") == 1, "all").otherwise("category")
    return (
        baseline_holdout(features)
        .groupingSets([["model", "category"], ["model"]], "model", "category")
        .agg(
            level.alias("level"),
            count("*").alias("test_rows"),
            wmape(LABEL, "forecast_units").alias("wmape_pct"),
        )
        .select("model", "level", "category", "test_rows", "wmape_pct")
    )


def as_next_week_forecast(predictions: DataFrame) -> DataFrame:
    """Convert per-SKU ``forecast_units`` to the output schema, all dated one week after the latest ``from_week``."""
    forecasts = materialize(
        predictions.select("sku_id", "category", "from_week", "forecast_units")
    )
    return forecasts.select(
        "sku_id",
        "category",
        date_add(forecasts.select(F.max("from_week")).scalar(), 7).alias(
            "forecast_week"
        ),
        round_forecast_units(col("forecast_units")).alias("forecast_demand_units"),
    )


def baseline_next_week_forecast(features: DataFrame) -> DataFrame:
    """Forecast next week's demand per SKU as the mean of the four weeks before its latest (possibly partial) week."""
    latest = latest_per_sku(features).withColumnRenamed("week_start", "from_week")
    return as_next_week_forecast(
        latest.withColumn("forecast_units", forecast_moving_average())
    )


def top_forecasts(forecast: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` SKUs with the highest forecast demand."""
    return top_k_rows(forecast, [desc("forecast_demand_units"), "sku_id"], k)


def forecast_bias(
    predictions: DataFrame, by: Sequence[str] = ("sku_id",), threshold: float = 4.0
) -> DataFrame:
    """Detect systematic over- or under-forecasting in ``forecast_units``, which aggregate absolute error cannot show.

    The tracking signal is the cumulative error divided by the mean absolute error. The forecast is flagged as
    too high or too low when the signal's magnitude exceeds ``threshold``.
    """
    error = col("forecast_units") - col(LABEL)
    signal = col("tracking_signal")
    return (
        predictions.groupBy(*by)
        .agg(
            count("*").alias("weeks"),
            F.sum(error).alias("excess_units"),
            try_divide(F.sum(error) * count("*"), F.sum(F.abs(error))).alias(
                "tracking_signal"
            ),
        )
        .withColumn(
            "bias",
            when(signal > threshold, "too high")
            .when(signal < -threshold, "too low")
            .otherwise("none"),
        )
    )
