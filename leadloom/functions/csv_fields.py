"""RFC 4180 parsing of individual CSV lines.

Spark's ``from_csv`` needs the column order in advance and tolerates malformed quoting. Column order varies
between uploads and malformed lines must be quarantined, so fields are extracted with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in CRM exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear in the line length and avoid stack overflows.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving their quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(field: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Return ``field``, or null if it matches one of the missing-value ``tokens``."""
    return F.when(~field.isin(*tokens), field) if tokens else field
