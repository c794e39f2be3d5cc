"""Supply plan job: compute each site's transfers and purchases from stock, open orders and transfer lanes."""

from stockwright.operators.classes import abc_classification
from stockwright.operators.orders import open_orders
from stockwright.operators.policy import PolicySettings, site_reorder_points
from stockwright.operators.revenue import sku_revenue
from stockwright.operators.supply import lane_transfers, site_positions, supply_plan
from stockwright.sources.inputs import Inputs
from stockwright.sources.results import Results
from stockwright.sources.workspace import materialize


def run_supply_plan(
    inputs: Inputs, results: Results, settings: PolicySettings = PolicySettings()
) -> None:
    """Publish ``open_orders``, ``stock_transfers`` and ``supply_plan``, replacing any previous results."""
    sales = inputs.sales
    catalog = inputs.catalog
    snapshot = inputs.snapshot
    as_of = inputs.as_of
    classified = abc_classification(
        sku_revenue(sales, catalog, settings.revenue_days, as_of), settings.cuts
    )
    reorder_points = site_reorder_points(
        sales, classified, catalog, snapshot, settings.stats_days, as_of, settings.z
    )
    reorder_points = materialize(reorder_points)
    order_book = materialize(
        open_orders(inputs.orders, reorder_points, snapshot, as_of)
    )
    positions = site_positions(reorder_points, order_book, catalog)
    transfers = materialize(
        lane_transfers(positions, inputs.read("transfer_lanes"), settings.cover_days)
    )
    plan = supply_plan(positions, transfers, as_of, settings.cover_days)
    results.publish(open_orders=order_book, stock_transfers=transfers, supply_plan=plan)
