"""Exact division and rounding helpers.

Rounded values are used downstream in comparisons such as "stock <= reorder point", so a tie rounded the
wrong way by floating-point error can change an order. These helpers use integer arithmetic until the
final step and return the double nearest to the correctly rounded decimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    nullifzero,
    rint,
    signum,
    sqrt,
    try_divide,
)

WIDE_DECIMAL = "decimal(38,0)"


def to_scaled_integer(column: str, places: int) -> Column:
    """Scale a value with at most ``places`` decimals to an integer, e.g. 12.34 at 2 places becomes 1234."""
    return rint(col(column) * 10**places).cast("long")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient truncated toward zero, or null if the denominator is zero."""
    return call_function("div", numerator, nullifzero(denominator))


def divide_half_up(numerator: Column, denominator: Column | int, places: int) -> Column:
    """Divide two integers or decimals and round to ``places`` decimals, with ties away from zero."""
    scale_factor = 10 ** (places + 1)
    scaled_quotient = integer_divide(
        numerator * Decimal(scale_factor), lit(denominator)
    )
    return F.round(scaled_quotient, -1) / scale_factor


def percent_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded as in :func:`divide_half_up`."""
    return divide_half_up(numerator * Decimal(100), denominator, places)


def divide_half_even(
    numerator: Column, denominator: Column | int, places: int
) -> Column:
    """Divide two integers and round to ``places`` decimals, with ties to even.

    For integers below 2**52, a single floating-point division produces a tie if and only if the exact
    quotient is a tie. Adding 0.0 normalizes negative zero.
    """
    scale_factor = 10.0**places
    return (
        rint(try_divide(numerator * scale_factor, lit(denominator))) / scale_factor
        + 0.0
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, with ties to even."""
    return divide_half_even(value, 1, places)


def sqrt_floor_plus_ceil(value: Column) -> Column:
    """Return ``floor(sqrt(value)) + ceil(sqrt(value))`` for an integer column.

    Half of the result compares to every integer the same way as the exact root, so it can replace the root
    when rounding to integer or coarser precision.
    """
    floor_sqrt = floor(sqrt(value))
    return 2 * floor_sqrt + signum(
        value - floor_sqrt.cast(WIDE_DECIMAL) * floor_sqrt
    ).cast("long")
