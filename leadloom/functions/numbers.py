"""Expressions for rounding, ratios and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.schemas import MONEY, MONEY_TOTAL

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def safe_divide(part: Column, whole: Column) -> Column:
    """Divide ``part`` by ``whole`` as doubles. Return null if ``whole`` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def exact_product(amount: Column, count: Column) -> Column:
    """Multiply ``amount`` by ``count`` as a high-precision decimal, so cross-multiplied ratios compare exactly."""
    return amount * count.cast("decimal(20,0)")


def round_to_tenth(value: Column) -> Column:
    """Round a double to one decimal place, half to even, e.g. 6.25 to 6.2."""
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(value * 10) / 10 + 0.0


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``."""
    return safe_divide(part * 100, whole)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place. Dividing first affects how some ties round."""
    return round_to_tenth(safe_divide(part, whole) * 100)


def count_or_zero(count: Column | str) -> Column:
    """Return ``count`` as a long, replacing null with zero."""
    return F.coalesce(count, F.lit(0)).cast("long")


def money_or_zero(amount: Column | str) -> Column:
    """Return ``amount`` as ``MONEY_TOTAL``, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or zero if there are none."""
    return money_or_zero(F.sum(amount))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal string as an amount, rounded half up to cents. Return null for any other input."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(MONEY))


def normalize_decimal_string(text: Column) -> Column:
    """Strip the redundant sign and zeros from a decimal string of any length, e.g. ``+01.50`` becomes ``1.5``."""
    unpadded = F.regexp_replace(text, r"^(?:\+|(-))?0*(?=[0-9])", "$1")
    trimmed = F.when(
        text.contains("."), F.rtrim(F.rtrim(unpadded, F.lit("0")), F.lit("."))
    ).otherwise(unpadded)
    return F.regexp_replace(trimmed, r"^-0\z", "0")
