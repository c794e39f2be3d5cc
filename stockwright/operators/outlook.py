"""Project each site's stock and open orders forward to find stockouts and orders that arrive too early.

Quantities remain scaled integers until the final step so that rounding errors cannot affect dates.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stockwright.functions.exact import WIDE_DECIMAL, to_scaled_integer, integer_divide
from stockwright.operators.joins import enrich_with_catalog, lookup_join
from stockwright.operators.orders import orders_open_on
from stockwright.operators.policy import COVER_DAYS, target_level_hundredths
from stockwright.operators.promotions import tag_promotions
from stockwright.operators.stock import site_on_hand
from stockwright.sources.schemas import DATE, SKU_SITE_KEY, schema
from stockwright.sources.workspace import materialize, create_local_dataframe

PROJECTED_DAYS = 21
MAX_POSTPONEMENT_DAYS = 365
MAX_MULTIPLIER_SCALE = 20
# A site's orders are summed in blocks of consecutive IDs, which caps the orders per window partition at this size.
ORDERS_PER_BLOCK = 2**16


def stock_projection(
    site_points: DataFrame,
    orders: DataFrame,
    catalog: DataFrame,
    promotions: DataFrame,
    as_of: date,
    days: int = PROJECTED_DAYS,
) -> DataFrame:
    """Project stock, lost sales, stockout date and order-by date per SKU and site for ``days`` days after ``as_of``.

    Daily demand is the site's mean times that day's planned promotion multiplier, floored at 0. Open orders arrive
    at the start of their due date; overdue and undated orders are excluded. Negative opening stock is treated as 0,
    and unmet demand is lost. ``order_by_date`` may be in the past, and is null without a stockout or a valid lead time.

    The projection aggregates over an array in one row per SKU and site, so row count does not grow with the horizon.
    """
    if days < 1:
        raise ValueError("a projection needs at least one day")
    calendar, scale_factor = _promotion_calendar(promotions, as_of, days)
    due_orders = orders_open_on(orders, as_of).where(
        datediff("due_date", lit(as_of)).between(1, days)
    )
    receipts_by_date = map_from_entries(
        collect_list(struct("due_date", "units"))
    ).alias("receipts")
    daily_receipts = due_orders.groupBy(*SKU_SITE_KEY, "due_date").agg(
        F.sum("ordered_units").alias("units")
    )
    receipts = daily_receipts.groupBy(*SKU_SITE_KEY).agg(
        receipts_by_date, F.sum("units").alias("receipt_units")
    )

    def build_state(stockout_date: Column, **quantities: Column) -> Column:
        decimal_fields = [
            quantity.cast(WIDE_DECIMAL).alias(name)
            for name, quantity in quantities.items()
        ]
        return struct(
            *decimal_fields, stockout_date.cast("date").alias("stockout_date")
        )

    def advance_day(acc: Column, day: Column) -> Column:
        available = (
            acc["closing_stock"]
            + zeroifnull(try_element_at("receipts", day["date"])) * scale_factor
        )
        demand = greatest(
            to_scaled_integer("avg_daily_demand", 2) * day["multiplier"], lit(0)
        )
        lost_sales = greatest(demand - available, lit(0))
        return build_state(
            coalesce(acc["stockout_date"], when(lost_sales > 0, day["date"])),
            demand=acc["demand"] + demand,
            lost=acc["lost"] + lost_sales,
            promo_lost=acc["promo_lost"] + lost_sales * day["promo_flag"],
            closing_stock=available - demand + lost_sales,
        )

    opening_stock = greatest("on_hand_units", lit(0))
    zero = lit(0)
    lead_time = col("supplier_lead_time_days")
    initial = {
        "demand": zero,
        "lost": zero,
        "promo_lost": zero,
        "closing_stock": opening_stock * scale_factor,
    }
    sites = site_points.join(receipts, SKU_SITE_KEY, "left")
    return (
        enrich_with_catalog(sites, catalog, "supplier_lead_time_days", derived=True)
        .withColumn(
            "end",
            explode(
                array(
                    aggregate(calendar, build_state(lit(None), **initial), advance_day)
                )
            ),
        )
        .select(
            *SKU_SITE_KEY,
            opening_stock.alias("opening_stock_units"),
            zeroifnull("receipt_units").alias("receipt_units"),
            *[
                (col("end")[name].cast("double") / float(scale_factor)).alias(
                    f"{name}_units"
                )
                for name in initial
            ],
            "end.stockout_date",
            when(lead_time >= 0, date_sub("end.stockout_date", lead_time)).alias(
                "order_by_date"
            ),
        )
    )


def order_rescheduling(
    orders: DataFrame,
    site_points: DataFrame,
    snapshot: DataFrame,
    catalog: DataFrame,
    as_of: date,
    cover_days: int = COVER_DAYS,
    horizon_days: int = MAX_POSTPONEMENT_DAYS,
) -> DataFrame:
    """Find open orders for catalog SKUs that would arrive while the site's stock is already above target.

    An order is expected on its due date, or the day after ``as_of`` if overdue or undated. Its cover is on-hand stock
    plus all orders expected before it (by date, then ID), minus mean demand until then. The action is ``postpone``,
    to the first day cover is at or below target, or ``cancel`` if that does not happen within ``horizon_days``.

    The target is the greater of the reorder point and safety stock plus ``cover_days`` of demand. Demand and target
    default to 0 for a site with no policy for the SKU. Sites with an incomplete policy are excluded.
    """
    target = greatest(
        lit(0),
        to_scaled_integer("reorder_point_units", 2),
        target_level_hundredths(cover_days),
    )
    policy_cols = {
        "rate": to_scaled_integer("avg_daily_demand", 2),
        "target": target,
        "incomplete": isnull("reorder_point_units"),
    }
    days_between = greatest(datediff("due_date", lit(as_of)) - 1, lit(0))
    block_cols = {
        "days_between": days_between,
        "block": integer_divide(col("order_id"), lit(ORDERS_PER_BLOCK)),
    }
    order_book = materialize(orders_open_on(orders, as_of).withColumns(block_cols))
    block_key = [*SKU_SITE_KEY, *block_cols]
    block_supply = (
        order_book.groupBy(*block_key)
        .agg(F.sum("ordered_units").alias("ordered_units"))
        .join(site_on_hand(snapshot), SKU_SITE_KEY, "left")
        .join(
            site_points.withColumns(policy_cols).select(*SKU_SITE_KEY, *policy_cols),
            SKU_SITE_KEY,
            "left",
        )
        .fillna({"on_hand_units": 0, "rate": 0, "target": 0, "incomplete": False})
        .where("NOT incomplete")
        .select(
            *block_key,
            "rate",
            "target",
            (
                col("on_hand_units")
                + _preceding_ordered_units(SKU_SITE_KEY, [*block_cols])
            ).alias("supply"),
        )
    )

    cover = col("supply") * 100 - col("rate") * col("days_between")
    days_to_target = (
        integer_divide(
            col("supply") * 100 - col("target") + col("rate") - 1, col("rate")
        )
        + 1
    )
    is_needed = (col("rate") > 0) & (days_to_target <= horizon_days)
    early_orders = (
        lookup_join(order_book, block_supply, block_key)
        .withColumn(
            "supply", col("supply") + _preceding_ordered_units(block_key, ["order_id"])
        )
        .where(cover > col("target"))
    )
    return enrich_with_catalog(early_orders, catalog, "unit_cost", derived=True).select(
        "order_id",
        *SKU_SITE_KEY,
        "due_date",
        "ordered_units",
        (col("target") / 100).alias("target_units"),
        (cover / 100).alias("cover_units"),
        when(is_needed, "postpone").otherwise("cancel").alias("action"),
        date_add(lit(as_of), when(is_needed, days_to_target).cast("int")).alias(
            "new_due_date"
        ),
        (col("ordered_units") * col("unit_cost")).alias("order_value"),
    )


def _preceding_ordered_units(partition_by: list[str], order_by: list[str]) -> Column:
    prior_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("ordered_units").over(prior_window))


def _promotion_calendar(
    promotions: DataFrame, as_of: date, days: int
) -> tuple[Column, Decimal]:
    """Return a literal array of upcoming days with integer-scaled multipliers, and the scale factor for quantities."""
    dates = [{"date": as_of + timedelta(offset + 1)} for offset in range(days)]
    future_dates = create_local_dataframe(
        promotions.sparkSession, dates, schema(date=DATE)
    )
    tagged_days = sorted(tag_promotions(future_dates, promotions).collect())
    lifts = [Decimal(repr(day.promo_multiplier)) for day in tagged_days]
    if not all(lift.is_finite() for lift in lifts):
        raise ValueError("a planned promotion has a multiplier that is not a number")
    scale = min(
        max(0, *[-lift.as_tuple().exponent for lift in lifts]), MAX_MULTIPLIER_SCALE
    )
    entries = [
        f"(DATE '{day.date}' AS date, {round(lift.scaleb(scale))}BD AS multiplier, {day.promo_flag} AS promo_flag)"
        for day, lift in zip(tagged_days, lifts, strict=True)
    ]
    return expr(f"array({', '.join(entries)})"), Decimal(100 * 10**scale)
