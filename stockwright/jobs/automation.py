"""Automation stage: detect anomalies, and compute alerts and policy impact from the published policy and forecast."""

import logging
from functools import partial

from stockwright.models.anomalies import (
    ANOMALY_SORT_COLUMNS,
    anomaly_rate,
    find_anomalies,
)
from stockwright.operators.alerts import (
    alert_message,
    most_urgent_first,
    reorder_alerts,
    urgency_counts,
)
from stockwright.operators.backtest import (
    backtest_inputs,
    backtest_reorder_point,
    recent_series,
)
from stockwright.operators.demand import weekly_demand
from stockwright.operators.impact import policy_impact
from stockwright.operators.policy import PolicySettings
from stockwright.session import run_concurrently
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.workspace import materialize

log = logging.getLogger(__name__)


def publish_anomalies(inputs: Inputs, results: Results) -> None:
    """Publish anomalous SKU-weeks in ascending score order, along with the overall anomaly rate."""
    weekly = materialize(weekly_demand(inputs.sales))
    anomalies = materialize(find_anomalies(weekly, inputs.catalog))
    results.publish(
        demand_anomalies=anomalies.sort(ANOMALY_SORT_COLUMNS),
        anomaly_rate=anomaly_rate(anomalies, weekly),
    )


def publish_alerts(
    inputs: Inputs, results: Results, settings: PolicySettings = PolicySettings()
) -> None:
    """Publish each SKU's alert and message, most urgent first, along with counts per urgency level."""
    reorder_points = results.read("reorder_points")
    forecast = results.read("next_week_forecast")
    alert_params = settings.extra_days, settings.critical_fraction
    alerts = materialize(
        reorder_alerts(
            reorder_points, inputs.snapshot, forecast, inputs.catalog, *alert_params
        )
    )
    results.publish(
        reorder_alerts=most_urgent_first(alerts).withColumn(
            "alert_message", alert_message()
        ),
        urgency_counts=urgency_counts(alerts),
    )


def publish_impact(inputs: Inputs, results: Results) -> None:
    """Publish a comparison of the actual fill rate and the policy's backtested fill rate over the last 12 weeks."""
    reorder_points = results.read("reorder_points")
    backtest = backtest_reorder_point(
        backtest_inputs(recent_series(inputs.sales, as_of=inputs.as_of), reorder_points)
    )
    results.publish(
        policy_impact=policy_impact(inputs.sales, backtest, as_of=inputs.as_of)
    )


def run_automation(
    inputs: Inputs, results: Results, settings: PolicySettings = PolicySettings()
) -> None:
    """Run the independent anomaly, alert and impact tasks concurrently, then log summary metrics."""
    tasks = (
        publish_anomalies,
        partial(publish_alerts, settings=settings),
        publish_impact,
    )
    run_concurrently(inputs.spark, [partial(task, inputs, results) for task in tasks])
    log.info("anomalies: %s", results.read("anomaly_rate").first().asDict())
    log.info(
        "SKUs per urgency: %s",
        {
            row.urgency: row.sku_count
            for row in results.read("urgency_counts").collect()
        },
    )
