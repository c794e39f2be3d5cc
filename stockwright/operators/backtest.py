"""Backtest ordering policies by simulating sales and lost sales against historical demand.

Each SKU-site pair is aggregated into one row, with one array element per calendar day, and joined to its
policy. Pairs are independent, so a SKU sold at many sites does not cause data skew.

A site's share of a SKU-level quantity is fractional. It is stored as a fixed-point integer in steps of
``1 / (10 * site_count)`` units, which keeps all sums and comparisons exact.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    datediff,
    flatten,
    greatest,
    ifnull,
    lit,
    map_from_entries,
    pmod,
    rint,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
    zeroifnull,
)

from stockwright.functions.dates import week_start
from stockwright.functions.exact import divide_half_even, to_scaled_integer
from stockwright.functions.measures import totals
from stockwright.functions.weekdays import aggregate_by_weekday
from stockwright.operators import replay
from stockwright.operators.joins import lookup_join
from stockwright.operators.periods import date_span, trailing_window
from stockwright.operators.policy import COVER_DAYS
from stockwright.operators.prepare import sku_locations
from stockwright.operators.service import RECENT_DAYS
from stockwright.sources.schemas import SKU_SITE_KEY
from stockwright.sources.workspace import materialize

REVIEW_DAYS = 7


def demand_series(sales: DataFrame) -> DataFrame:
    """Return total ``demand_units`` and a ``daily_demand`` array per SKU-site, from ``first_date`` to its last date.

    Each element is the sum of that day's rows, treating nulls as 0. Days with no rows are null.
    """
    weekly = sales.groupBy(*SKU_SITE_KEY, unix_date(week_start()).alias("week")).agg(
        array(aggregate_by_weekday(F.sum, zeroifnull("demand_units"))).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *totals("demand_units"),
    )
    sku_sites = weekly.groupBy(*SKU_SITE_KEY).agg(
        map_from_entries(collect_list(struct("week", "days"))).alias("recorded"),
        sequence(F.min("week"), F.max("week"), lit(7)).alias("weeks"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *totals("demand_units"),
    )
    null_week = array_repeat(lit(None).cast("long"), 7)
    padded_days = flatten(
        transform(
            "weeks", lambda week: ifnull(try_element_at("recorded", week), null_week)
        )
    )
    offset = datediff("first_date", week_start("first_date"))
    length = datediff("last_date", "first_date") + 1
    return sku_sites.select(
        *SKU_SITE_KEY,
        "demand_units",
        "first_date",
        F.slice(padded_days, offset + 1, length).alias("daily_demand"),
    )


def recent_series(
    sales: DataFrame, days: int = RECENT_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return :func:`demand_series` for a trailing window, materialized for reuse across policy backtests."""
    return materialize(demand_series(trailing_window(sales, days, as_of)))


def backtest_inputs(series: DataFrame, reorder_points: DataFrame) -> DataFrame:
    """Join :func:`recent_series` to each SKU's policy and ``site_count``, dropping SKUs without a reorder point.

    ``reorder_points`` may contain a few scenarios per SKU, in which case each series appears once per scenario.
    """
    site_counts = series.groupBy("sku_id").agg(count("*").alias("site_count"))
    policy = materialize(reorder_points.join(site_counts, "sku_id")).where(
        "reorder_point_units IS NOT NULL"
    )
    return lookup_join(series, policy, "sku_id")


def backtest_reorder_point(inputs: DataFrame) -> DataFrame:
    """Simulate a daily reorder-point policy on :func:`backtest_inputs` and add the resulting totals to each row.

    Each site starts with an equal share of reorder point plus safety stock. Whenever its stock is at or below
    its share of the reorder point and no order is open, it orders that opening quantity, subject to the minimum
    order quantity. Only recorded days are simulated. Fractional totals are returned as decimals.
    """
    scale = col("site_count") * 10
    reorder_point = to_scaled_integer("reorder_point_units", 1)
    opening_stock = reorder_point + to_scaled_integer("safety_stock_units", 1)
    lot_size = (
        greatest(
            divide_half_even(opening_stock, scale, 0).cast("long"),
            zeroifnull("moq_units"),
        )
        * scale
    )

    def to_units(scaled_qty: Column) -> Column:
        return scaled_qty.cast("decimal(19,0)") / scale.cast("decimal(19,0)")

    outcome = _replay_policy(
        replay.reorder_point,
        opening=opening_stock,
        trigger=reorder_point,
        lot=lot_size,
        ticks=scale,
    )
    return inputs.withColumn("outcome", outcome).select(
        *[
            name
            for name in inputs.columns
            if name not in ("first_date", "daily_demand")
        ],
        to_units(col("outcome.sold")).alias("sold_units"),
        to_units(col("demand_units") * scale - col("outcome.sold")).alias("lost_units"),
        to_units(col("outcome.stock")).alias("closing_stock_units"),
        col("outcome.orders").alias("orders_placed"),
    )


def backtest_periodic_review(
    sales: DataFrame,
    catalog: DataFrame,
    review_days: int = REVIEW_DAYS,
    opening_days: int = COVER_DAYS,
) -> DataFrame:
    """Simulate an order-up-to policy without safety stock over the full history of each assigned SKU-site pair.

    Each pair starts with ``opening_days`` of stock at its planned daily rate. Every ``review_days``, counted from
    the table's first date, it orders enough to raise stock plus open orders to the planned demand for one lead
    time and one review period. Multiple orders can be open at once.
    """
    plans = sku_locations(catalog, "supplier_lead_time_days", "moq_units")
    scale = col("site_count") * 10
    scaled_rate = rint(col("daily_rate") * scale).cast("long")
    outcome = _replay_policy(
        replay.periodic_review,
        opening=divide_half_even(scaled_rate * opening_days, scale, 0),
        target=scaled_rate * col("supplier_lead_time_days") + scaled_rate * review_days,
        ticks=scale,
        minimum=zeroifnull("moq_units"),
        first_review=pmod(
            datediff(lit(date_span(sales)[0]), "first_date"), review_days
        ),
        period=lit(review_days),
    )
    return (
        demand_series(sales)
        .join(
            plans.where("daily_rate IS NOT NULL AND supplier_lead_time_days >= 0"),
            SKU_SITE_KEY,
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            *SKU_SITE_KEY,
            "demand_units",
            "outcome.sold AS sold_units",
            "demand_units - outcome.sold AS lost_units",
            "outcome.stock AS closing_stock_units",
            "outcome.orders AS orders_placed",
        )
    )


def _replay_policy(policy: Callable, **params: Column) -> Column:
    """Run a policy from :mod:`replay` on each row's ``daily_demand`` as an Arrow UDF and return the totals."""
    params["lead_time"] = col("supplier_lead_time_days")
    params_struct = struct(
        *[value.cast("long").alias(name) for name, value in params.items()]
    )
    return arrow_udf(policy, replay.TOTALS_SCHEMA)("daily_demand", params_struct)
