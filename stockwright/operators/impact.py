"""Estimate the impact of the reorder-point policy and the costs or savings of alternative service levels."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from stockwright.functions.measures import percent, total, totals, translate
from stockwright.operators.backtest import (
    backtest_inputs,
    backtest_reorder_point,
    recent_series,
)
from stockwright.operators.joins import combine_aggregates
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.operators.policy import (
    SERVICE_TARGET_PCT,
    policy_from_sales,
    with_reorder_levels,
)
from stockwright.operators.service import RECENT_DAYS, recent_fill_rate, with_fill_rate
from stockwright.session import run_concurrently

SWEEP_Z = (0.0, 1.28, 1.65, 2.05)
SEARCH_Z = tuple(step / 4 for step in range(17))


def _replay_totals() -> list[Column]:
    """Return sums across backtested sites, rounded so that fractional shares such as thirds add up to whole units."""
    return [
        *totals("demand_units"),
        *[F.round(total(name), 9).alias(name) for name in ("sold_units", "lost_units")],
    ]


def series_and_policy(
    sales: DataFrame,
    catalog: DataFrame,
    as_of: date,
    policy_date: date | None = None,
    days: int = RECENT_DAYS,
) -> list[DataFrame]:
    """Return the backtest's demand series up to ``as_of`` and its policy as of ``policy_date`` (default ``as_of``)."""
    return run_concurrently(
        sales.sparkSession,
        [
            lambda: recent_series(sales, days, as_of),
            lambda: policy_from_sales(sales, catalog, policy_date or as_of),
        ],
    )


def policy_impact(
    sales: DataFrame,
    backtest: DataFrame,
    days: int = RECENT_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row comparing the actual network-wide fill rate with that of the backtested SKUs."""
    actual = recent_fill_rate(sales, days, as_of).selectExpr(
        "fill_rate_pct AS before", "lost_sales_units"
    )
    simulated = with_fill_rate(backtest.agg(*_replay_totals()))

    def round_pct(value: Column) -> Column:
        return bround(value.cast("decimal(38,10)"), 2).cast("double")

    return combine_aggregates(actual, simulated).select(
        lit(f"Last {days // 7} weeks" if days % 7 == 0 else f"Last {days} days").alias(
            "period"
        ),
        round_pct(col("before")).alias("fill_rate_before_pct"),
        round_pct(col("fill_rate_pct")).alias("fill_rate_after_pct"),
        round_pct(col("fill_rate_pct") - col("before")).alias("improvement_pp"),
        "demand_units",
        col("lost_sales_units").alias("lost_sales_before"),
        F.round("lost_units", 6).cast("long").alias("lost_sales_after_est"),
    )


def impact_metrics(impact: DataFrame) -> DataFrame:
    """Unpivot the :func:`policy_impact` row into the report's six metric rows, with fill rates as fractions."""
    passthrough_columns = (
        "improvement_pp",
        "demand_units",
        "lost_sales_before",
        "lost_sales_after_est",
    )
    metrics = {
        name: col(f"{name}_pct") / 100
        for name in ("fill_rate_before", "fill_rate_after")
    }
    metrics |= {name: col(name).cast("double") for name in passthrough_columns}
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            lit(position).alias("position"),
            value.alias("value"),
        )
        for position, (name, value) in enumerate(metrics.items(), start=1)
    ]
    return impact.select(inline(array(*metric_structs)))


def out_of_sample_impact(
    sales: DataFrame,
    catalog: DataFrame,
    days: int = RECENT_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Compare actual and backtested fill rates per class, using a policy fitted before the backtest period.

    :func:`policy_impact` is optimistic because it is in-sample: its policy statistics come from the backtest period.
    """
    as_of = as_of or latest_date(sales)
    series, reorder_points = series_and_policy(
        sales, catalog, as_of, as_of - timedelta(days=days), days
    )
    actual_sales = (
        trailing_window(sales, days, as_of)
        .groupBy("sku_id")
        .agg(total("sold_units").alias("actual"))
    )
    demand = F.sum("demand_units")
    actual_sold = F.sum("actual")
    simulated_sold = F.sum("sold_units").cast("double")
    return (
        backtest_reorder_point(backtest_inputs(series, reorder_points))
        .groupBy("sku_id", "abc_class")
        .agg(*totals("demand_units", "sold_units"))
        .join(actual_sales, "sku_id")
        .groupBy("abc_class")
        .agg(
            count("*").alias("sku_count"),
            demand.alias("demand_units"),
            actual_sold.alias("actual_sold_units"),
            simulated_sold.alias("replay_sold_units"),
            percent(actual_sold, demand).alias("fill_rate_before_pct"),
            percent(simulated_sold, demand).alias("fill_rate_after_pct"),
        )
    )


def _replay_scenarios(
    series: DataFrame, reorder_points: DataFrame, z_scores: Sequence[float]
) -> DataFrame:
    """Compute backtest totals per SKU and z-score, numbered from 1 in ``scenario``.

    Each series is replicated per scenario only after its join.
    """
    scenarios = reorder_points.select(
        "*", posexplode(lit([float(z) for z in z_scores])).alias("index", "z")
    )
    policy = (
        with_reorder_levels(scenarios, col("z"))
        .withColumn("scenario", col("index") + 1)
        .drop("index", "z")
    )
    return (
        backtest_reorder_point(backtest_inputs(series, policy))
        .groupBy(
            "sku_id",
            "abc_class",
            "scenario",
            "service_level_z",
            "safety_stock_units",
            "reorder_point_units",
        )
        .agg(*_replay_totals())
    )


def service_level_sweep(
    series: DataFrame,
    reorder_points: DataFrame,
    catalog: DataFrame,
    z_scores: Sequence[float] = SWEEP_Z,
) -> DataFrame:
    """Return the backtested fill rate and safety stock value per class and z-score."""
    safety_stock_value = col("safety_stock_units").cast("decimal(24,1)") * col(
        "unit_cost"
    )
    return (
        _replay_scenarios(series, reorder_points, z_scores)
        .join(catalog.select("sku_id", "unit_cost"), "sku_id")
        .groupBy("abc_class", "scenario", "service_level_z")
        .agg(
            count("*").alias("sku_count"),
            total(safety_stock_value).alias("safety_stock_value"),
            *_replay_totals(),
        )
        .transform(with_fill_rate)
        .drop("sold_units")
    )


def service_level_search(
    series: DataFrame, reorder_points: DataFrame, z_scores: Sequence[float] = SEARCH_Z
) -> DataFrame:
    """Find each SKU's smallest z-score whose backtest meets the class target, or the largest if none does.

    The fill rate is not monotonic in z: more safety stock shifts order dates and can lower it. Binary search
    would miss solutions, so every candidate is backtested.
    """
    demand = col("demand_units")
    z = col("service_level_z")
    target_met = col("target_met")
    fill_rate = when(demand > 0, col("fill_rate_pct")).alias("fill_rate_pct")
    result = struct(
        z, target_met, "safety_stock_units", "reorder_point_units", fill_rate
    )
    sort_key = struct(~target_met, when(target_met, z).otherwise(-z))
    return (
        with_fill_rate(_replay_scenarios(series, reorder_points, z_scores))
        .withColumn("target_pct", translate("abc_class", SERVICE_TARGET_PCT))
        .withColumn(
            "target_met",
            (demand <= 0) | (col("sold_units") * 100 >= demand * col("target_pct")),
        )
        .groupBy("sku_id", "abc_class", "target_pct")
        .agg(min_by(result, sort_key).alias("best"))
        .select("sku_id", "abc_class", "target_pct", "best.*")
    )
