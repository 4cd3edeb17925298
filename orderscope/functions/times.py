"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, month, trunc, year

from orderscope.functions.numbers import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return wall-clock seconds from `start` to `end`. The result may be fractional or negative."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)
