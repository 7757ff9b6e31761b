"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.logic import as_column


def day_of(moment: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(moment).cast("date")


def truncate_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(moment), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from start to end, ignoring time of day: 23:59 to 00:01 is one day."""
    return F.datediff(day_of(end), day_of(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact wall-clock seconds from start to end."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def extract_date_parts(date: Column | str) -> dict[str, Column]:
    """Extract the year, quarter, month, day, ISO week and day of week (0 is Sunday)."""
    parts = {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "week": F.weekofyear(date),
        "dow": F.dayofweek(date) - 1,
    }
    return {name: part.cast("smallint") for name, part in parts.items()}
