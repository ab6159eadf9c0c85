"""Number formatting for chart labels.

Values are cast to decimal and rounded half to even, which also avoids negative zero. The thousands separator
is a comma and the decimal separator is a period, regardless of locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _round_half_even(value: Column, scale: int) -> Column:
    return F.bround(value.cast("decimal(38,10)"), scale)


def count_label(count: Column) -> Column:
    """Format a count, e.g. ``60,000``."""
    return F.format_number(count, 0)


def days_label(days: Column) -> Column:
    """Format a duration in whole days, e.g. ``12 days``."""
    return F.concat(_round_half_even(days, 0).cast("string"), F.lit(" days"))


def dollars_label(amount: Column) -> Column:
    """Format an amount in whole dollars, e.g. ``$1,234`` or ``$-1,234``."""
    return F.concat(F.lit("$"), F.format_number(_round_half_even(amount, 0), 0))


def average_rate_label(rate: Column) -> Column:
    """Format an average percentage, e.g. ``Avg 55.6%``."""
    return F.concat(F.lit("Avg "), _round_half_even(rate, 1).cast("string"), F.lit("%"))
