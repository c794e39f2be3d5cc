"""Tests that rounding matches arbitrary-precision arithmetic, especially on ties."""

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from stockwright.functions.exact import (
    divide_half_even,
    divide_half_up,
    sqrt_floor_plus_ceil,
)
from tests.tables import make_dataframe


@pytest.mark.parametrize("places", [0, 1, 2])
@pytest.mark.parametrize(
    ("divide", "mode"),
    [(divide_half_up, ROUND_HALF_UP), (divide_half_even, ROUND_HALF_EVEN)],
)
def test_division_matches_decimal_rounding(spark, divide, mode, places):
    numerators = [*range(-210, 211), 1005, 2675, 10**12 + 5]
    pairs = make_dataframe(
        spark,
        "a long, b long",
        [(a, b) for a in numerators for b in (-8, 2, 3, 7, 20, 200, 1000)],
    )
    for a, b, actual in pairs.select(
        "a", "b", divide(col("a"), col("b"), places)
    ).collect():
        assert actual == float(
            (Decimal(a) / b).quantize(Decimal(10) ** -places, mode)
        ), (a, b)
        assert str(actual) != "-0.0"


@pytest.mark.parametrize("divide", [divide_half_up, divide_half_even])
def test_division_returns_null_for_zero_divisor_or_null_operand(spark, divide):
    pairs = make_dataframe(
        spark, "a long, b long", [(1, 0), (0, 0), (None, 1), (1, None)]
    )
    assert {
        row[0] for row in pairs.select(divide(col("a"), col("b"), 1)).collect()
    } == {None}


def test_sqrt_is_exact_near_perfect_squares_beyond_double_precision(spark):
    inputs = [
        root * root + offset
        for root in (1, 2, 1000, 2**26 + 1, 10**12 + 1, 10**15 - 1)
        for offset in (-1, 0, 1)
    ]
    df = make_dataframe(spark, "n decimal(38,0)", [(Decimal(n),) for n in inputs])
    for n, actual in df.select("n", sqrt_floor_plus_ceil(col("n"))).collect():
        floor_root = math.isqrt(int(n))
        assert actual == 2 * floor_root + (floor_root * floor_root != n)
