"""Date format inference for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import DATE_FORMATS, parse_date


def infer_date_styles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the date format (``style``) that parses the most values per group and ``column_name``; null if none parse.

    ``filled`` counts the non-empty values, and ``unreadable`` counts those that fail to parse in that format.
    Values are deduplicated before parsing.
    """
    value_counts = (
        df.unpivot(list(by), list(columns), "column_name", "cell")
        .groupBy(*by, "column_name", "cell")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    parsed_dates = [
        parse_date(F.col("cell"), pattern) for pattern in DATE_FORMATS.values()
    ]
    parsed_counts = F.array(
        *[count_where(parsed_date.isNotNull()) for parsed_date in parsed_dates]
    )
    max_parsed = F.array_max(parsed_counts)
    non_empty = count_where(F.col("cell") != "")
    best_style = F.element_at(
        F.lit(list(DATE_FORMATS)),
        F.array_position(parsed_counts, max_parsed).cast("int"),
    )
    return value_counts.groupBy(*by, "column_name").agg(
        F.when(max_parsed > 0, best_style).alias("style"),
        non_empty.alias("filled"),
        (non_empty - max_parsed).alias("unreadable"),
    )


def parse_date_with_style(value: Column, style: Column) -> Column:
    """Parse ``value`` using the date format named by ``style``, returning null if parsing fails."""
    return F.coalesce(
        *[
            F.when(style == name, parse_date(value, pattern))
            for name, pattern in DATE_FORMATS.items()
        ]
    )
