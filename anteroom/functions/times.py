"""Date and time expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.expr(f"bigint(floor(CAST({end} - {start} AS decimal(24, 6))))")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
