"""Parsers for manually entered spreadsheet cells."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from leadloom.functions.text import normalize_text
from leadloom.schemas import TEXT

# Values parsed as false after trimming and lowercasing.
FALSE_TOKENS = ("", "false", "f", "no", "n", "0")


class FlagReading(Enum):
    """How a text cell is parsed as a boolean."""

    LEXICAL = "lexical"
    """Blank cells and ``FALSE_TOKENS`` are false; all other values are true."""

    TRUTHY = "truthy"
    """Use string truthiness: only an empty cell is false, so ``FALSE`` is true."""


def to_flag(
    cell: Column, reading: FlagReading = FlagReading.LEXICAL, cell_type: DataType = TEXT
) -> Column:
    """Parse the cell as a non-null boolean. Booleans keep their value; numbers are true unless 0 or NaN."""
    if isinstance(cell_type, BooleanType):
        is_set = cell
    elif isinstance(cell_type, NumericType):
        is_set = (cell != 0) & ~F.isnan(cell)
    elif reading is FlagReading.TRUTHY:
        is_set = cell != ""
    else:
        is_set = ~normalize_text(cell).isin(*FALSE_TOKENS)
    return F.coalesce(is_set, F.lit(False))


def leading_int(cell: Column) -> Column:
    """Extract the leading integer, e.g. 45 from ``45.9`` or `` 45 yrs``, or null if absent or it overflows 32 bits."""
    digits = F.regexp_extract(cell.cast("string"), r"^\s*([+-]?[0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")
