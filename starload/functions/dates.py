"""Date and time expressions. Timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, trunc, year


def format_iso_date(day: Column) -> Column:
    """Format a date as zero-padded ``YYYY-MM-DD``, dropping any time component."""
    return day.cast("date").cast("string")


def month_of(day: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(day, "month")


def month_number(day: str) -> Column:
    """Return a month index counted from year 0, so subtracting two gives the difference in calendar months."""
    return year(day) * 12 + month(day)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")
