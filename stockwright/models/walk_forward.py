"""Walk-forward backtest of the full planning loop, using only the data available at each decision point.

At the start of each week, the model is refitted, SKUs are reclassified and safety stock is recalculated. Sites
start from their recorded stock and order against the forecast, in proportion to their own past demand.

Some sites report zero-demand days and others omit them. Missing days are treated as zero demand, so both kinds
of site get the same plans, and stock and open orders carry forward through weeks with no rows.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    flatten,
    greatest,
    inline_outer,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from stockwright.functions.dates import (
    WEEK,
    last_complete_week,
    week_start,
    window_start,
)
from stockwright.functions.measures import percent, total, totals, wmape
from stockwright.functions.weekdays import aggregate_by_weekday
from stockwright.models.linear import LinearDemandLearner
from stockwright.models.training import Forecaster, Learner
from stockwright.operators import replay
from stockwright.operators.baselines import forecast_moving_average
from stockwright.operators.demand import STATS_DAYS, daily_demand, weekly_demand
from stockwright.operators.features import FEATURE_TABLE_COLUMNS, history_features
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.periods import latest_date
from stockwright.operators.policy import EXTRA_COVER_DAYS
from stockwright.operators.policy_history import reorder_points_on
from stockwright.operators.promotions import with_planned_promotions
from stockwright.operators.revenue import REVENUE_DAYS
from stockwright.session import run_concurrently
from stockwright.sources.schemas import SKU_SITE_KEY, SKU_WEEK_KEY
from stockwright.sources.workspace import materialize

DEMAND_SHARE_WEEKS = 13
CATEGORY_CODES = 1000
OUTCOME_COLUMNS = [
    "demand_units",
    "actual_sold_units",
    "replay_sold_units",
    "ordered_units",
    "closing_stock_units",
]


def walk_forward_policy_backtest(
    sales: DataFrame,
    catalog: DataFrame,
    promotions: DataFrame,
    weeks: int = 12,
    learner: Learner = LinearDemandLearner(),
    as_of: date | None = None,
) -> DataFrame:
    """Return weekly forecast error and simulated vs. actual fill rate per ABC class for the last complete ``weeks``.

    A SKU is included once it has a reorder point and eight weeks have passed since its first demand. A site is
    included in every week after one in which it had demand, looking back up to 13 weeks before the backtest starts.
    """
    last_week = last_complete_week(as_of or latest_date(sales))
    origins = [last_week - offset * WEEK for offset in reversed(range(weeks))]
    plans = weekly_plans(sales, catalog, promotions, origins, learner)
    outcomes = replay_sites(
        lookup_join(site_weeks(sales, origins), plans, SKU_WEEK_KEY, derived=True)
    )
    return (
        outcomes.groupBy(*SKU_WEEK_KEY)
        .agg(*totals(*OUTCOME_COLUMNS))
        .join(plans, SKU_WEEK_KEY)
        .groupBy("week_start", "abc_class")
        .agg(
            count("*").alias("sku_count"),
            *totals("forecast_units"),
            wmape("demand_units", "forecast_units").alias("forecast_wmape_pct"),
            *totals(*OUTCOME_COLUMNS),
        )
        .withColumn(
            "fill_rate_before_pct", percent("actual_sold_units", "demand_units")
        )
        .withColumn("fill_rate_after_pct", percent("replay_sold_units", "demand_units"))
    )


def _with_prior_demand(weeks: DataFrame, name: str, series: list[str]) -> DataFrame:
    """Add trailing demand per series, excluding the current week. Used to compute a site's share of SKU demand."""
    prior_window = (
        Window.partitionBy(*series)
        .orderBy("first_day")
        .rangeBetween(-7 * DEMAND_SHARE_WEEKS, -7)
    )
    prior_demand = zeroifnull(
        F.sum(greatest("demand_units", lit(0))).over(prior_window)
    )
    return weeks.withColumn("first_day", unix_date("week_start")).withColumn(
        name, prior_demand
    )


def _fill_missing_days(
    sales: DataFrame, cutoffs: list[date], last_day: date
) -> DataFrame:
    """Return daily totals per SKU, plus a row of zeros for each day from its first demand or sale to ``last_day``.

    Days before the earliest statistics window of ``cutoffs`` only affect weekly totals and the revenue windows. They
    are rolled up to the start of their week, or to the most recent revenue window start within that week.
    """
    daily_start = window_start(min(cutoffs), STATS_DAYS)
    day = col("date")
    revenue_starts = [window_start(cutoff, REVENUE_DAYS) for cutoff in cutoffs]
    rollup_date = greatest(
        week_start(), *[when(day >= start, lit(start)) for start in revenue_starts]
    )
    nonzero = sales.where("demand_units <> 0 OR sold_units <> 0").where(day <= last_day)
    daily = materialize(
        daily_demand(
            nonzero.withColumn(
                "date", when(day >= daily_start, day).otherwise(rollup_date)
            )
        )
    )
    first_day, end = F.min("date"), lit(last_day)
    week_starts = sequence(week_start(first_day), end, expr("INTERVAL 7 DAYS"))
    calendar = array_union(
        week_starts, sequence(greatest(first_day, lit(daily_start)), end)
    )
    sku_dates = daily.groupBy("sku_id").agg(
        first_day.alias("first_day"), calendar.alias("dates")
    )
    date_spine = sku_dates.select(
        "sku_id", "first_day", explode("dates").alias("date")
    ).where("date >= first_day")
    return (
        union_by_name([daily, date_spine.drop("first_day")])
        .fillna(0)
        .withColumn("is_promo_day", lit(0))
    )


def weekly_plans(
    sales: DataFrame,
    catalog: DataFrame,
    promotions: DataFrame,
    origins: list[date],
    learner: Learner,
) -> DataFrame:
    """Return the point-in-time forecast, ABC class, safety stock and supplier terms per SKU and week in ``origins``."""
    cutoffs = [origin - timedelta(days=1) for origin in origins]
    daily = _fill_missing_days(sales, cutoffs, origins[-1])
    weekly = materialize(with_planned_promotions(weekly_demand(daily), promotions))
    # Hash the categories: with ordinal encoding, one that only appears later could shift the codes of the others.
    encoded = history_features(weekly, catalog).withColumn(
        "category_enc", F.hash("category") % CATEGORY_CODES
    )
    features = materialize(encoded.select(FEATURE_TABLE_COLUMNS))
    recent = materialize(features.where(col("week_start") >= min(origins)))
    fitted = (
        learner.fit_before(features, origins)
        if isinstance(learner, LinearDemandLearner)
        else {}
    )
    jobs = [
        partial(_forecast_week, features, recent, origin, learner, fitted.get(origin))
        for origin in origins
    ]
    reorder_points, *forecasts = run_concurrently(
        sales.sparkSession, [partial(reorder_points_on, daily, catalog, cutoffs), *jobs]
    )
    return materialize(
        reorder_points.withColumn("week_start", date_add("as_of", 1))
        .select(
            *SKU_WEEK_KEY,
            "abc_class",
            "safety_stock_units",
            "supplier_lead_time_days",
            "moq_units",
        )
        .join(union_by_name(forecasts), SKU_WEEK_KEY)
        .join(
            _with_prior_demand(weekly, "sku_demand", ["sku_id"]).select(
                *SKU_WEEK_KEY, "sku_demand"
            ),
            SKU_WEEK_KEY,
        )
    ).where("safety_stock_units IS NOT NULL")


def _forecast_week(
    features: DataFrame,
    recent: DataFrame,
    origin: date,
    learner: Learner,
    fitted: Forecaster | None,
) -> DataFrame:
    """Forecast one week with a model trained on earlier weeks, falling back to the moving average if there are none."""
    train = features.where(col("week_start") < origin)
    test = recent.where(col("week_start") == origin)
    if not fitted and train.isEmpty():
        return test.select(
            *SKU_WEEK_KEY,
            greatest(forecast_moving_average(), lit(0.0)).alias("forecast_units"),
        )
    return (
        (fitted or learner.fit(train))
        .predict(test)
        .select(*SKU_WEEK_KEY, "forecast_units")
    )


def site_weeks(sales: DataFrame, origins: list[date]) -> DataFrame:
    """Return daily demand, actual sales, and prior demand and stock per week in ``origins`` and previously seen SKU-site."""
    prior_window = (
        Window.partitionBy(*SKU_SITE_KEY)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stock_date = when(isnotnull("closing_stock_units"), col("date"))
    weekly_actuals = materialize(
        sales.where(
            col("date").between(
                origins[0] - DEMAND_SHARE_WEEKS * WEEK, origins[-1] + timedelta(days=6)
            )
        )
        .groupBy(*SKU_SITE_KEY, week_start().alias("week_start"))
        .agg(
            array(aggregate_by_weekday(F.sum, col("demand_units"))).alias("days"),
            *totals("demand_units"),
            total("sold_units").alias("actual_sold_units"),
            max_by("closing_stock_units", stock_date).alias("stock"),
        )
    )
    week_spine = (
        weekly_actuals.where("demand_units <> 0")
        .groupBy(*SKU_SITE_KEY)
        .agg(F.min("week_start").alias("first_week"))
        .withColumn("week_start", explode(lit(origins)))
    )
    return (
        weekly_actuals.join(week_spine, [*SKU_SITE_KEY, "week_start"], "full")
        .fillna(0, ["demand_units", "actual_sold_units"])
        .withColumn("days", coalesce("days", lit([0] * 7)))
        .transform(_with_prior_demand, "site_demand", SKU_SITE_KEY)
        .withColumn(
            "stock",
            greatest(last("stock", ignorenulls=True).over(prior_window), lit(0)),
        )
        .where("week_start > first_week")
    )


def replay_sites(site_plans: DataFrame) -> DataFrame:
    """Simulate ``OUTCOME_COLUMNS`` per SKU, site and week from :func:`site_weeks` joined to :func:`weekly_plans`.

    Each site starts with its recorded stock and no open orders. It reorders when no order is open and stock falls
    to its share of safety stock plus forecast lead-time demand. It orders up to that level plus 14 more days of
    forecast demand, subject to the minimum order quantity.
    """
    site_share = least(zeroifnull(try_divide("site_demand", "sku_demand")), lit(1.0))
    daily_forecast = col("forecast_units") / 7
    lead_time = col("supplier_lead_time_days").cast("long")
    reorder_point = daily_forecast * lead_time + col("safety_stock_units")
    plan = struct(
        unix_date("week_start").cast("long").alias("first_day"),
        col("stock").alias("opening"),
        (site_share * reorder_point).alias("trigger"),
        ceil(site_share * (reorder_point + daily_forecast * EXTRA_COVER_DAYS)).alias(
            "target"
        ),
        zeroifnull("moq_units").alias("minimum"),
        lead_time.alias("lead_time"),
    )
    week_struct = struct(
        "week_start", "days", "demand_units", "actual_sold_units", plan.alias("plan")
    )
    replay_udf = arrow_udf(replay.weekly_targets, replay.WEEKLY_SCHEMA)
    return (
        site_plans.groupBy(*SKU_SITE_KEY)
        .agg(sort_array(collect_list(week_struct)).alias("week"))
        .withColumn("outcome", replay_udf(flatten("week.days"), "week.plan"))
        .select(*SKU_SITE_KEY, inline_outer(arrays_zip("week", "outcome")))
        .selectExpr(
            *SKU_SITE_KEY,
            "week.week_start",
            "week.demand_units",
            "week.actual_sold_units",
            "outcome.sold AS replay_sold_units",
            "outcome.ordered AS ordered_units",
            "outcome.stock AS closing_stock_units",
        )
    )
