"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date formats used in exports, mapped to their parse_date patterns. Earlier entries take precedence on ties.
DATE_FORMATS = {
    "iso": None,
    "month_first": "M/d/yyyy",
    "day_first": "d/M/yyyy",
    "year_first": "yyyy/MM/dd",
    "month_name": "d MMM yyyy",
}


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return whole days from ``start`` to ``end``: negative if ``end`` is earlier, null if either is null."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds, including fractions, between two ``TIMESTAMP_NTZ`` values."""
    return (end - start).cast("decimal(18,6)")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month. This is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as its calendar quarter, e.g. ``2024-Q1``."""
    return F.date_format(date_col, "yyyy-'Q'Q")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for month arithmetic and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), month_index(end) - month_index(start))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` using ``pattern`` (``yyyy-MM-dd`` by default). Return null for invalid dates."""
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))
