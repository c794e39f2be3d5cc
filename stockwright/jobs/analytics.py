"""Analytics stage: compute demand statistics, ABC classes, reorder policy and fill rates from sales, catalog and stock."""

from pyspark.sql import DataFrame

from stockwright.operators import classes, demand, policy, service, summary
from stockwright.operators.policy import PolicySettings
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.schemas import cast_decimals_to_double
from stockwright.sources.workspace import materialize

# For each published result, the column summed as a control total to compare runs.
CONTROL_COLUMNS = {
    "demand_stats": "avg_daily_demand",
    "abc_classification": "revenue_12m",
    "abc_summary": "total_revenue",
    "reorder_points": "reorder_point_units",
    "reorder_actions": "suggested_order_qty",
    "fill_rate_by_class": "total_sold_units",
    "network_fill_rate": "total_demand",
    "worst_fill_rate": "fill_rate_pct",
}
# Analysts' SQL queries depend on these view names.
VIEWS = {
    "v_daily_demand_by_sku": "daily_demand",
    "v_sku_demand_stats_90d": "demand_stats",
    "v_sku_revenue_12m": "sku_revenue",
    "v_abc_classification": "abc_classification",
    "v_reorder_points": "reorder_points",
    "v_reorder_action_list": "reorder_actions",
    "v_fill_rate_by_class": "fill_rate_by_class",
}


def analyze(
    inputs: Inputs, settings: PolicySettings = PolicySettings()
) -> dict[str, DataFrame]:
    """Return all analytics results keyed by name. The published results share a single scan of the sales table."""
    sales, catalog = inputs.sales, inputs.catalog
    sku_summary = materialize(
        summary.sku_summary(
            sales, inputs.as_of, settings.stats_days, settings.revenue_days
        )
    )
    stats = summary.demand_stats_from_summary(sku_summary)
    revenue = summary.revenue_from_summary(sku_summary, catalog)
    classified = materialize(classes.abc_classification(revenue, settings.cuts))
    reorder_points = materialize(
        policy.reorder_points(stats, classified, catalog, settings.z)
    )
    actions = policy.reorder_actions(
        reorder_points, inputs.snapshot, settings.cover_days
    )
    return {
        "daily_demand": demand.daily_demand(sales),
        "demand_stats": stats,
        "sku_revenue": classified.select(revenue.columns),
        "abc_classification": classified.orderBy("revenue_rank", "sku_id"),
        "abc_summary": classes.abc_summary(classified).orderBy("abc_class"),
        "reorder_points": reorder_points,
        "reorder_actions": policy.due_first(actions),
        "fill_rate_by_class": service.fill_rate_by_class(
            sku_summary, classified
        ).orderBy("abc_class"),
        "network_fill_rate": service.network_fill_rate(sku_summary),
        "worst_fill_rate": service.worst_fill_rate(sku_summary, classified),
    }


def register_views(analysis: dict[str, DataFrame]) -> None:
    """Create or replace the temporary views in ``VIEWS`` from the output of :func:`analyze`."""
    for view_name, result_name in VIEWS.items():
        cast_decimals_to_double(analysis[result_name]).createOrReplaceTempView(
            view_name
        )


def run_analytics(
    inputs: Inputs, results: Results, settings: PolicySettings = PolicySettings()
) -> None:
    """Register the views and publish the results listed in ``CONTROL_COLUMNS``."""
    analysis = analyze(inputs, settings)
    register_views(analysis)
    results.publish(**{name: analysis[name] for name in CONTROL_COLUMNS})
