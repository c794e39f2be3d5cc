"""Vectorized daily inventory simulation for the policy backtests.

Each day's stock depends on earlier orders, which window functions cannot express, and Spark's ``aggregate``
would interpret the step once per pair and day. These functions run inside Spark tasks on a batch of
SKU-site pairs and advance all of them by one day at a time.

Every day follows the same sequence: receive due orders, fill demand from stock, decide whether to reorder.
Unmet demand is lost, not back-ordered.
"""

import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEVER_SENTINEL = np.iinfo(np.int64).max
TOTALS_SCHEMA = "sold long, stock long, orders long"
WEEKLY_SCHEMA = "array<struct<sold: long, ordered: long, stock: long>>"
# Approximate limit on days per slice. Bounds memory, as a replay stores several values per pair and day.
MAX_DAYS_PER_SLICE = 2**20


class DemandBatch:
    """Daily demand series, one per SKU-site pair, flattened into one array. Null marks a day with no sales row."""

    def __init__(self, series: pa.ListArray):
        daily_demand = series.flatten()
        self.lengths = series.value_lengths().to_numpy()
        self.units = daily_demand.fill_null(0).to_numpy()
        self._recorded = daily_demand.is_valid().to_numpy(zero_copy_only=False)
        self._starts = np.cumsum(self.lengths) - self.lengths

    def days(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each day's offset from the series start, its indices in ``units`` and a mask of pairs with a record."""
        for day in range(self.lengths.max(initial=0)):
            day_idx = self._starts + np.minimum(day, self.lengths - 1)
            yield day, day_idx, self._recorded[day_idx] & (day < self.lengths)


def _fields(plan: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [plan.field(name).to_numpy() for name in names]


def _replay_in_slices(policy: Callable) -> Callable:
    """Run ``policy`` on slices of a batch so working memory does not grow with batch size or history length."""

    @wraps(policy)
    def wrapper(series: pa.Array, plan: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(series.value_lengths().to_numpy()) // MAX_DAYS_PER_SLICE
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            len(series),
        ]
        return pa.concat_arrays(
            [
                policy(series[start:end], plan[start:end])
                for start, end in pairwise(boundaries)
            ]
        )

    return wrapper


@_replay_in_slices
def reorder_point(series: pa.Array, plan: pa.Array) -> pa.Array:
    """Simulate a reorder-point policy and return one ``TOTALS_SCHEMA`` struct per pair.

    One ``lot`` is ordered on any recorded day with stock at or below ``trigger`` and no open order.
    Stock and sales are fixed-point values, scaled by ``ticks`` per unit of demand.
    """
    demand = DemandBatch(series)
    stock, reorder_level, lot_size, lead_time, scale = _fields(
        plan, "opening", "trigger", "lot", "lead_time", "ticks"
    )
    sold = np.zeros_like(stock)
    orders = np.zeros_like(stock)
    due_day = np.full_like(stock, NEVER_SENTINEL)
    for day, day_idx, has_record in demand.days():
        has_arrived = has_record & (due_day <= day)
        stock = stock + lot_size * has_arrived
        due_day = np.where(has_arrived, NEVER_SENTINEL, due_day)
        sold_today = np.minimum(demand.units[day_idx] * scale, stock) * has_record
        stock = stock - sold_today
        sold = sold + sold_today
        should_reorder = (
            has_record & (due_day == NEVER_SENTINEL) & (stock <= reorder_level)
        )
        orders = orders + should_reorder
        due_day = np.where(should_reorder, day + lead_time, due_day)
    return pa.StructArray.from_arrays(
        [sold, stock, orders], ["sold", "stock", "orders"]
    )


@_replay_in_slices
def periodic_review(series: pa.Array, plan: pa.Array) -> pa.Array:
    """Simulate a periodic-review policy and return one ``TOTALS_SCHEMA`` struct per pair.

    Every ``period`` days from ``first_review``, the inventory position (stock plus open orders) is raised to
    ``target``. Only ``target`` is scaled by ``ticks`` per unit. Goods are received in the morning, so an order
    never arrives before the next day.
    """
    demand = DemandBatch(series)
    stock, target, scale, moq = _fields(plan, "opening", "target", "ticks", "minimum")
    lead_time, next_review, period = _fields(
        plan, "lead_time", "first_review", "period"
    )
    sold, orders, on_order = np.zeros((3, len(stock)), dtype=np.int64)
    deliveries = np.zeros_like(demand.units)
    transit_days = np.maximum(lead_time, 1)
    for day, day_idx, _ in demand.days():
        is_active = day < demand.lengths
        received = deliveries[day_idx] * is_active
        sold_today = np.minimum(demand.units[day_idx], stock + received) * is_active
        stock = stock + received - sold_today
        sold = sold + sold_today
        on_order = on_order - received

        is_review_day = is_active & (next_review == day)
        shortfall = target - (stock + on_order) * scale
        should_reorder = is_review_day & (shortfall > 0)
        quantity = (
            np.maximum(np.rint(shortfall / scale).astype(np.int64), moq)
            * should_reorder
        )
        arrives_in_horizon = should_reorder & (day + transit_days < demand.lengths)
        deliveries[(day_idx + transit_days)[arrives_in_horizon]] = quantity[
            arrives_in_horizon
        ]
        orders = orders + should_reorder
        on_order = on_order + quantity
        next_review = next_review + period * is_review_day
    return pa.StructArray.from_arrays(
        [sold, stock, orders], ["sold", "stock", "orders"]
    )


def weekly_targets(series: pa.Array, weeks: pa.Array) -> pa.Array:
    """Simulate a min-max policy with weekly parameters and return one ``WEEKLY_SCHEMA`` array per pair.

    Stock at or below ``trigger`` is replenished to ``target`` if there is no open order. ``weeks`` holds one
    plan per seven days of ``series``. Each plan has its own calendar ``first_day``, so weeks need not be
    consecutive. A pair starts with the ``opening`` stock of its first week.
    """
    demand = DemandBatch(series)
    plans = weeks.flatten()
    first_day, opening, reorder_level, target = _fields(
        plans, "first_day", "opening", "trigger", "target"
    )
    moq, lead_time = _fields(plans, "minimum", "lead_time")
    sold, ordered, closing = np.zeros((3, len(plans)), dtype=np.int64)
    stock, incoming, due_day = 0, 0, NEVER_SENTINEL
    for day, day_idx, _ in demand.days():
        week = day_idx // 7
        is_active = day < demand.lengths
        date = first_day[week] + day % 7
        stock = stock + incoming * (due_day <= date) if day else opening[week]
        due_day = np.where(due_day <= date, NEVER_SENTINEL, due_day)
        sold_today = np.minimum(demand.units[day_idx], stock)
        stock = stock - sold_today
        should_reorder = (
            (due_day == NEVER_SENTINEL)
            & (stock <= reorder_level[week])
            & (stock < target[week])
        )
        quantity = np.maximum(target[week] - stock, moq[week]) * should_reorder
        incoming = np.where(should_reorder, quantity, incoming)
        due_day = np.where(should_reorder, date + lead_time[week], due_day)
        sold[week] += sold_today * is_active
        ordered[week] += quantity * is_active
        closing[week[is_active]] = stock[is_active]
    results = pa.StructArray.from_arrays(
        [sold, ordered, closing], ["sold", "ordered", "stock"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *demand.lengths // 7], dtype=np.int32), results
    )
