"""Date arithmetic on timezone-naive values. Results do not depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def to_month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(to_day(column), "month")


def days_between(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``, so 23:59 to 00:01 is one day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def days_to_ship() -> Column:
    """Return the calendar days from order to shipment, or null if either date is null."""
    return days_between(F.col("order_date"), F.col("shipped_date"))


def is_open_on(as_of_date: date) -> Column:
    """Check if an order had been placed, but not shipped, by the end of ``as_of_date``."""
    next_day = as_of_date + timedelta(days=1)
    is_unshipped = F.col("shipped_date").isNull() | ~is_before_day(
        "shipped_date", next_day
    )
    return is_before_day("order_date", next_day) & is_unshipped


def is_before_day(column: str, cutoff_date: date) -> Column:
    """Check if a naive timestamp is before ``cutoff_date``. Supports predicate pushdown."""
    return F.col(column) < F.lit(cutoff_date).cast("timestamp_ntz")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date`` inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day {end_date} lies before the first day {start_date}"
        )
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for malformed or invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp as yyyy-MM-dd HH:mm:ss.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)
