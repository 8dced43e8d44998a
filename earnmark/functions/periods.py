"""Date and time expressions. Timestamps are wall-clock times with no time zone conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.functions import ColumnOrName, as_column


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the system time zone."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: date) -> Column:
    """Return a timestamp literal independent of the session time zone. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def within_days(timestamp: ColumnOrName, start: ColumnOrName, days: int) -> Column:
    """Check whether ``timestamp`` is in the half-open interval ``[start, start + days)``."""
    timestamp = as_column(timestamp)
    start = as_column(start)
    return (timestamp >= start) & (timestamp < start + F.make_dt_interval(F.lit(days)))


def format_order_date(timestamp: ColumnOrName) -> Column:
    return F.date_format(F.to_date(timestamp), "MM/dd/yyyy")
