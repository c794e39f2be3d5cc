"""Aggregate and ratio expressions shared across the analyses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
    zeroifnull,
)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(column))


def totals(*columns: str) -> list[Column]:
    """Apply :func:`total` to each column, preserving its name."""
    return [total(column).alias(column) for column in columns]


def sums(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. The sum is null for empty or all-null input."""
    return [F.sum(column).alias(column) for column in columns]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def wmape(actual: str, predicted: str) -> Column:
    """Compute weighted MAPE: total absolute error as a percentage of total absolute demand.

    Unlike unweighted MAPE, this aggregate stays finite when some weeks have little or no demand.
    """
    return percent(F.sum(F.abs(col(actual) - col(predicted))), F.sum(F.abs(actual)))


def translate(column: str, mapping: Mapping[str, float]) -> Column:
    """Look up the column's value in ``mapping``, returning null for unmapped values."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), col(column))
