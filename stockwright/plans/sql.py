"""SQL fragments shared across queries."""

LAST_DAY = "(SELECT max(date) FROM daily_sales)"
FIRST_DAY = "(SELECT min(date) FROM daily_sales)"
WEEK_START = "(date_trunc('week', date - 1)::DATE + 1)"
SALES_COLUMNS = "date, sku_id, fc_id, day_of_week, is_promo_day, demand_units, sold_units, lost_sales_units, closing_stock_units"
DISTINCT_SALES = f"SELECT DISTINCT {SALES_COLUMNS} FROM daily_sales"


def trailing_sales_sql(days: int, as_of: str = LAST_DAY) -> str:
    """Build a query for sales in the trailing window ending on ``as_of``, inclusive."""
    return (
        f"SELECT * FROM daily_sales WHERE date BETWEEN {as_of} - {days - 1} AND {as_of}"
    )


def total(expr: str) -> str:
    """Build a BIGINT sum expression that returns 0 for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def divide_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two integers and rounds to ``scale`` decimal places, with ties away from zero."""
    num = f"(({numerator})::HUGEINT * {10**scale})"
    denom = f"nullif(({denominator})::HUGEINT, 0)"
    return f"(sign({num}) * sign({denom}) * ((2 * abs({num}) + abs({denom})) // (2 * abs({denom}))) / {10**scale})"


def divide_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides an integer by a positive integer and rounds half to even at ``scale`` decimal places."""
    num = f"(({numerator})::HUGEINT * {10**scale})"
    denom = f"({denominator})"
    floor = f"(abs({num}) // {denom})"
    return f"(sign({num}) * ({floor} + (2 * (abs({num}) % {denom}) + {floor} % 2 > {denom})::INT) / {10**scale})"


def scaled_integer_sql(expr: str, scale: int) -> str:
    """Build SQL that converts a value with at most ``scale`` decimal places to an integer scaled by ``10**scale``."""
    return f"round({expr} * {10**scale})::HUGEINT"
