"""The reorder policy: safety stock and reorder points from demand, lead time and revenue class."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from stockwright.functions.exact import (
    WIDE_DECIMAL,
    divide_half_up,
    sqrt_floor_plus_ceil,
    to_scaled_integer,
)
from stockwright.functions.measures import translate
from stockwright.operators.classes import (
    ABC_CLASSES,
    ABC_THRESHOLDS_PCT,
    abc_classification,
)
from stockwright.operators.demand import (
    MOMENT_COLUMNS,
    STATS_DAYS,
    demand_stats,
    rounded_stats,
)
from stockwright.operators.joins import lookup_join
from stockwright.operators.periods import latest_date, trailing_window
from stockwright.operators.ranking import rank_rows
from stockwright.operators.revenue import REVENUE_DAYS, with_revenue_and_margin
from stockwright.operators.stock import network_on_hand, site_on_hand
from stockwright.operators.summary import sku_summary
from stockwright.sources.schemas import SKU_SITE_KEY, RESULT_SCHEMAS

# Target service level (percent) and the corresponding z-score for each ABC class.
SERVICE_TARGET_PCT = {"A": 98, "B": 95, "C": 90}
SERVICE_Z = {"A": 2.05, "B": 1.65, "C": 1.28}
COVER_DAYS = 21
EXTRA_COVER_DAYS = 14
CRITICAL_FRACTION = 0.5
REORDER_NOW = "REORDER NOW"
SUPPLY_TERMS = ("supplier_lead_time_days", "moq_units")


@dataclass(frozen=True)
class PolicySettings:
    """Configurable parameters of the reorder policy.

    Reorder points depend on the two window lengths in days, the upper percentage thresholds of classes A and B
    (``cuts``) and the z-score per class. The other settings control actions and alerts. An action's order quantity
    covers ``cover_days`` of mean demand, and an alert's covers the forecast for the lead time plus ``extra_days``.
    An alert is critical if the stock lasts less than ``critical_fraction`` of the lead time.
    """

    stats_days: int = STATS_DAYS
    revenue_days: int = REVENUE_DAYS
    cuts: tuple[int, int] = ABC_THRESHOLDS_PCT
    z: Mapping[str, float] = field(default_factory=SERVICE_Z.copy)
    cover_days: int = COVER_DAYS
    extra_days: int = EXTRA_COVER_DAYS
    critical_fraction: float = CRITICAL_FRACTION

    def __post_init__(self):
        if min(self.stats_days, self.revenue_days) < 1:
            raise ValueError("a window needs at least one day")
        if not 0 <= self.cuts[0] <= self.cuts[1] <= 100:
            raise ValueError(
                f"the class cuts must rise from 0 to at most 100, not {self.cuts}"
            )
        if self.z.keys() != set(ABC_CLASSES) or min(self.z.values()) < 0:
            raise ValueError(
                f"each of the classes {ABC_CLASSES} needs a z of at least 0"
            )
        if (
            min(self.cover_days, self.extra_days) < 0
            or not 0 <= self.critical_fraction <= 1
        ):
            raise ValueError(
                "days to cover must not be negative, and the critical fraction must be between 0 and 1"
            )


def with_reorder_levels(
    df: DataFrame, z: Column, *, stepwise: bool = False
) -> DataFrame:
    """Add ``service_level_z``, plus ``safety_stock_units`` and ``reorder_point_units`` exact to 1 decimal place.

    Safety stock is ``z * stddev_daily_demand * sqrt(lead time)``; the reorder point adds mean demand over the
    lead time. If ``stepwise`` is set, safety stock is rounded before the addition. Both are null if demand
    statistics are missing or the lead time is null or negative. ``z`` is used to 4 decimal places.
    """
    lead_time = when(
        col("supplier_lead_time_days") >= 0,
        col("supplier_lead_time_days").cast(WIDE_DECIMAL),
    )
    daily_safety_stock = to_scaled_integer("service_level_z", 4).cast(
        WIDE_DECIMAL
    ) * to_scaled_integer("stddev_daily_demand", 2)
    # Daily safety stock is scaled by 10**6, and sqrt_floor_plus_ceil adds a factor of 2.
    scale_factor = 2 * 10**6
    safety_stock = (
        to_scaled_integer("safety_stock_units", 1) * (scale_factor // 10)
        if stepwise
        else col("_safety")
    )
    lead_time_demand = (
        to_scaled_integer("avg_daily_demand", 2) * lead_time * (scale_factor // 100)
    )
    return (
        df.withColumn("service_level_z", z)
        .withColumn("_square", daily_safety_stock * daily_safety_stock * lead_time)
        .withColumn("_safety", sqrt_floor_plus_ceil(col("_square")))
        .withColumn(
            "safety_stock_units", divide_half_up(col("_safety"), scale_factor, 1)
        )
        .withColumn(
            "reorder_point_units",
            divide_half_up(lead_time_demand + safety_stock, scale_factor, 1),
        )
        .drop("_square", "_safety")
    )


def _supply_terms(sku_classes: DataFrame, catalog: DataFrame) -> DataFrame:
    return sku_classes.select("sku_id", "abc_class").join(
        catalog.select("sku_id", *SUPPLY_TERMS), "sku_id"
    )


def _action(stock_col: str) -> Column:
    return (
        when(col(stock_col) <= col("reorder_point_units"), REORDER_NOW)
        .otherwise("OK")
        .alias("action")
    )


def target_level_hundredths(cover_days: int) -> Column:
    """Return the order-up-to level in hundredths of a unit: safety stock plus ``cover_days`` of mean demand."""
    return to_scaled_integer("avg_daily_demand", 2) * cover_days + to_scaled_integer(
        "safety_stock_units", 2
    )


def apply_moq(quantity: Column) -> Column:
    """Return the greater of ``quantity`` and ``moq_units`` (a minimum, not a pack size), or null if either is null."""
    moq = col("moq_units")
    return when(quantity >= moq, quantity).when(quantity < moq, moq)


def reorder_points(
    stats: DataFrame,
    sku_classes: DataFrame,
    catalog: DataFrame,
    z: Mapping[str, float] = SERVICE_Z,
) -> DataFrame:
    """Compute safety stock and reorder point for each SKU that has both demand statistics and an ABC class."""
    joined = stats.join(_supply_terms(sku_classes, catalog), "sku_id")
    return with_reorder_levels(joined, translate("abc_class", z)).select(
        RESULT_SCHEMAS["reorder_points"].names
    )


def policy_from_sums(
    window_sums: DataFrame,
    catalog: DataFrame,
    per: Sequence[str] = (),
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Compute :func:`reorder_points` from ``units_sold_12m`` and the demand ``MOMENT_COLUMNS`` of each SKU with sales.

    Statistics and supply terms are carried through the ranking so that only one join is needed. ``per`` names
    the grouping columns when the input holds sums for multiple dates.
    """
    sku_revenue = with_revenue_and_margin(window_sums, catalog, *SUPPLY_TERMS)
    ranking_input = sku_revenue.select(
        "sku_id", *per, "revenue_12m", *MOMENT_COLUMNS, *SUPPLY_TERMS
    )
    stats = rounded_stats(
        abc_classification(ranking_input, settings.cuts, per).where("days_observed > 0")
    )
    return with_reorder_levels(stats, translate("abc_class", settings.z)).select(
        *per, *RESULT_SCHEMAS["reorder_points"].names
    )


def policy_from_sales(
    sales: DataFrame,
    catalog: DataFrame,
    as_of: date | None = None,
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Compute :func:`reorder_points` in a single pass over sales, with both windows ending on ``as_of``."""
    as_of = as_of or latest_date(sales)
    window_lengths = (settings.stats_days, settings.revenue_days)
    summary = sku_summary(
        trailing_window(sales, max(window_lengths), as_of), as_of, *window_lengths
    )
    return policy_from_sums(
        summary.where("in_revenue_window"), catalog, settings=settings
    )


def reorder_actions(
    points: DataFrame, snapshot: DataFrame, cover_days: int = COVER_DAYS
) -> DataFrame:
    """Return the reorder action for each SKU in the snapshot, and the order quantity that restores its cover."""
    shortfall = target_level_hundredths(cover_days) - col("on_hand_units") * 100
    return (
        points.join(network_on_hand(snapshot), "sku_id")
        .withColumn("_needed", divide_half_up(shortfall, 100, 0).cast("long"))
        .withColumn("action", _action("on_hand_units"))
        .withColumn("suggested_order_qty", apply_moq(col("_needed")))
        .withColumnRenamed("on_hand_units", "network_on_hand_units")
        .select(RESULT_SCHEMAS["reorder_actions"].names)
    )


def due_first(actions: DataFrame) -> DataFrame:
    """Sort actions for display: ``REORDER NOW`` first, then by ABC class and SKU."""
    return actions.orderBy(desc("action"), "abc_class", "sku_id")


def compare_actions(
    actions: DataFrame, alerts: DataFrame, default_actions: DataFrame
) -> DataFrame:
    """Join a policy's actions and urgencies to the default policy's results, numbering rows in display order."""
    comparison_cols = ("abc_class", "reorder_point_units", "action")
    defaults = default_actions.select(
        "sku_id", *[col(name).alias(f"default_{name}") for name in comparison_cols]
    )
    action_cols = [
        "abc_class",
        "safety_stock_units",
        "reorder_point_units",
        "action",
        "suggested_order_qty",
    ]
    return (
        rank_rows(actions, "action", ["abc_class", "sku_id"])
        .select("sku_id", "position", *action_cols)
        .join(alerts.select("sku_id", "urgency"), "sku_id", "left")
        .join(defaults, "sku_id", "left")
        .orderBy("position")
    )


def reorder_action_counts(actions: DataFrame) -> DataFrame:
    """Count SKUs by ABC class and action."""
    return actions.groupBy("abc_class", "action").agg(count("*").alias("sku_count"))


def align_to_catalog(
    catalog: DataFrame, stats: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return every catalog SKU with its demand statistics (null if missing) and on-hand stock (0 if missing)."""
    return (
        catalog.select("sku_id")
        .join(stats, "sku_id", "left")
        .join(network_on_hand(snapshot), "sku_id", "left")
        .fillna({"on_hand_units": 0})
    )


def reorder_points_stepwise(
    aligned_stats: DataFrame,
    sku_classes: DataFrame,
    catalog: DataFrame,
    z: Mapping[str, float] = SERVICE_Z,
) -> DataFrame:
    """Compute reorder points from the output of :func:`align_to_catalog`, rounding at each step.

    This lets planners reproduce each value from the rounded values displayed.
    """
    joined = aligned_stats.join(_supply_terms(sku_classes, catalog), "sku_id")
    return with_reorder_levels(joined, translate("abc_class", z), stepwise=True).select(
        *[
            name
            for name in RESULT_SCHEMAS["reorder_points"].names
            if name != "moq_units"
        ],
        "on_hand_units",
        _action("on_hand_units"),
    )


def site_reorder_points(
    sales: DataFrame,
    sku_classes: DataFrame,
    catalog: DataFrame,
    snapshot: DataFrame,
    days: int = STATS_DAYS,
    as_of: date | None = None,
    z: Mapping[str, float] = SERVICE_Z,
) -> DataFrame:
    """Apply the policy to site-level demand and stock to reveal shortages hidden by network totals."""
    site_stats = demand_stats(sales, days, as_of, by=SKU_SITE_KEY).join(
        site_on_hand(snapshot), SKU_SITE_KEY, "left"
    )
    joined = lookup_join(
        site_stats.fillna({"on_hand_units": 0}),
        _supply_terms(sku_classes, catalog),
        "sku_id",
        derived=True,
    )
    return with_reorder_levels(joined, translate("abc_class", z)).select(
        *SKU_SITE_KEY,
        "abc_class",
        "avg_daily_demand",
        "stddev_daily_demand",
        "safety_stock_units",
        "reorder_point_units",
        "on_hand_units",
        _action("on_hand_units"),
    )


def excess_stock(
    points: DataFrame,
    catalog: DataFrame,
    snapshot: DataFrame,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Return catalog SKUs stocked above their order-up-to level, with the excess valued at cost.

    SKUs without a policy get a target of 0 and the status ``dead``. SKUs with an incomplete policy cannot be
    evaluated and are excluded.
    """
    targets = points.select(
        "sku_id",
        target_level_hundredths(cover_days).alias("level"),
        lit(True).alias("has_policy"),
    )
    target = greatest("level", lit(0))
    excess = col("on_hand_units") * 100 - target
    return (
        network_on_hand(snapshot)
        .join(catalog.select("sku_id", "category", "unit_cost"), "sku_id")
        .join(targets, "sku_id", "left")
        .where((isnull("has_policy") | isnotnull("level")) & (excess > 0))
        .select(
            "sku_id",
            "category",
            "on_hand_units",
            (target / 100).alias("target_units"),
            (excess / 100).alias("excess_units"),
            (excess * col("unit_cost") / 100).alias("excess_value"),
            when(target == 0, "dead").otherwise("overstocked").alias("status"),
        )
    )
