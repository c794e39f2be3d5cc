"""Compare a planner's custom policy settings against the defaults."""

from functools import partial

from pyspark.sql import DataFrame

from stockwright.jobs.analytics import run_analytics
from stockwright.jobs.automation import publish_alerts
from stockwright.jobs.forecasting import run_baseline_forecasting
from stockwright.operators.alerts import order_quantities, reorder_alerts
from stockwright.operators.policy import (
    PolicySettings,
    compare_actions,
    policy_from_sales,
    reorder_actions,
)
from stockwright.session import run_concurrently
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results


def publish_policy(inputs: Inputs, results: Results, settings: PolicySettings) -> None:
    """Publish analytics and alerts for ``settings``. Uses the moving-average forecast, so no model is trained."""
    stages = partial(run_analytics, settings=settings), run_baseline_forecasting
    run_concurrently(
        inputs.spark, [partial(stage, inputs, results) for stage in stages]
    )
    publish_alerts(inputs, results, settings)


def run_policy_trial(
    inputs: Inputs, results: Results, settings: PolicySettings
) -> DataFrame:
    """Run :func:`publish_policy` and return a comparison of its reorder actions with the default policy's."""
    compute_default_policy = partial(
        policy_from_sales, inputs.sales, inputs.catalog, inputs.as_of
    )
    default_points, _ = run_concurrently(
        inputs.spark,
        [compute_default_policy, partial(publish_policy, inputs, results, settings)],
    )
    default_actions = reorder_actions(default_points, inputs.snapshot)
    return compare_actions(
        results.read("reorder_actions"), results.read("reorder_alerts"), default_actions
    )


def run_cover_trial(
    inputs: Inputs, results: Results, settings: PolicySettings
) -> DataFrame:
    """Run :func:`publish_policy` and return order quantities and urgencies for the custom and default cover settings.

    Both sides share the reorder points and the forecast, so they differ only by the days of cover, the extra days
    and the critical fraction, and the comparison needs no additional scan of the sales.
    """
    publish_policy(inputs, results, settings)
    points = results.read("reorder_points")
    forecast = results.read("next_week_forecast")
    snapshot = inputs.snapshot
    trial_orders = order_quantities(
        results.read("reorder_actions"), results.read("reorder_alerts")
    )
    default_orders = order_quantities(
        reorder_actions(points, snapshot),
        reorder_alerts(points, snapshot, forecast, inputs.catalog),
    )
    default_exprs = [
        f"{name} AS default_{name}"
        for name in ("cover_order_qty", "forecast_order_qty", "urgency")
    ]
    return trial_orders.join(
        default_orders.selectExpr("sku_id", *default_exprs), "sku_id"
    )
