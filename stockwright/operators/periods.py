"""Trailing windows and calendar columns.

Window bounds are collected once and used as literals to enable predicate pushdown.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, month, weekday, weekofyear

from stockwright.functions.dates import week_start, window_start

# Placeholder date for empty tables. The value is arbitrary because any window over them returns no rows.
FALLBACK_DATE = date(1970, 1, 1)


def date_span(df: DataFrame, column: str = "date") -> tuple[date, date]:
    """Return the earliest and latest dates in the table."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return min_date or FALLBACK_DATE, max_date or FALLBACK_DATE


def latest_date(df: DataFrame, column: str = "date") -> date:
    """Return the latest date in the table."""
    return date_span(df, column)[1]


def trailing_window(df: DataFrame, days: int, as_of: date | None = None) -> DataFrame:
    """Filter to the ``days`` days ending on ``as_of``, which defaults to the table's latest date."""
    as_of = as_of or latest_date(df)
    return df.where(col("date").between(window_start(as_of, days), as_of))


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Collect the distinct dates to the driver. The result is small, with at most one entry per calendar day."""
    return [day for (day,) in df.select(column).distinct().collect()]


def is_in_dates(dates: Iterable[date]) -> Column:
    """Build a predicate that checks whether a row's date is in ``dates``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"date IN ({date_literals})" if date_literals else "false")


def filter_by_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter to the given dates. Unlike a range filter, this also prunes the partitions between them."""
    return df.where(is_in_dates(dates))


def calendar_features(
    df: DataFrame, column: str = "date", first_day: date | None = None
) -> DataFrame:
    """Add weekday (Monday is 0), weekend flag, days since ``first_day``, week start, ISO week and month."""
    first_day = first_day or date_span(df, column)[0]
    return df.withColumns(
        {
            "weekday": weekday(column),
            "is_weekend": weekday(column) >= 5,
            "day_index": datediff(column, lit(first_day)),
            "week_start": week_start(column),
            "week_of_year": weekofyear(column),
            "month": month(column),
        }
    )
