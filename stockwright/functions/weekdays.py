"""Conditional aggregates by day of week within a planning week.

Using these on sales grouped by SKU, site and week replaces a day-level ``groupBy`` or ``distinct``,
with one seventh as many groups and one seventh as many rows passed downstream.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, bit_or, col, expr, when, zeroifnull

DAYS = range(7)
# Day index within the planning week (Tuesday = 0). Day 5 of the Unix epoch was a Tuesday.
_DAY_OF_WEEK_SQL = "pmod(unix_date(date) - 5, 7)"


def aggregate_by_weekday(
    agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Apply ``agg_func`` to ``value`` for each day of the week, in order. Days with no rows are null."""
    return [agg_func(when(expr(f"{_DAY_OF_WEEK_SQL} = {day}"), value)) for day in DAYS]


def by_day(column: str) -> Column:
    """Collect a column's seven daily values for one SKU and site into an array, deduplicating re-sent rows."""
    return array(aggregate_by_weekday(F.max, col(column))).alias(column)


def deduplicated_sum(value: Column) -> Column:
    """Return the weekly sum for one SKU and site, deduplicating re-sent rows and treating null as 0."""
    return reduce(add, map(zeroifnull, aggregate_by_weekday(F.max, value)))


def weekday_bitmask(condition: Column) -> Column:
    """Return a bitmask with bit ``d`` set if any row on day ``d`` of the week satisfies ``condition``."""
    return bit_or(
        when(condition, expr(f"shiftleft(1, {_DAY_OF_WEEK_SQL})")).otherwise(0)
    )


def count_days_where(condition: Column) -> Column:
    """Count the days of the week on which any row satisfies ``condition``."""
    return bit_count(weekday_bitmask(condition))
