"""Date helpers for the planning calendar. Weeks run from Tuesday to Monday."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, next_day, trunc

WEEK = timedelta(days=7)


def week_start(date_col: Column | str = "date") -> Column:
    """Return the Tuesday on or before the given date."""
    return date_sub(next_day(date_col, "TUE"), 7)


def month_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def last_monday(as_of: date) -> date:
    """Return the Monday on or before ``as_of``, which is the end of the latest complete week."""
    return as_of - timedelta(days=as_of.weekday())


def last_complete_week(as_of: date) -> date:
    """Return the start date of the latest week that ends on or before ``as_of``."""
    return window_start(last_monday(as_of), 7)


def window_start(end_date: date, days: int) -> date:
    """Return the start date of a window of ``days`` days ending on ``end_date`` (inclusive)."""
    return end_date - timedelta(days=days - 1)
