"""Date keys, month labels and date/timestamp literals."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofmonth, expr, month, trunc, year


def open_end_date() -> Column:
    """Return the sentinel end date for an open-ended period."""
    return expr("DATE '9999-12-31'")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year-month label such as ``2026-07``."""
    return date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month. Cheaper to group by than the year-month label."""
    return trunc(date_col, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp:%Y-%m-%d %H:%M:%S.%f}'")
