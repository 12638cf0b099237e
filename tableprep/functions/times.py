"""Time-zone-independent timestamp arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC, so results do not depend on the
session or system time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch(), timestamp)


def from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def start_of_year(year: int) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")
