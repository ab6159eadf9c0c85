"""Exact quantiles per group, computed from a histogram so that no task holds all of a group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.ordered import with_window_columns, group_sum, running_sum
from leadloom.workspace import materialize


def ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *aggs: Column,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group and non-null value, with its ``frequency``, ``last_rank`` and ``group_size``.

    ``aggs`` are additional aggregates per value. Set ``few_values`` when the column's cardinality does not grow
    with the data (e.g. whole days); each group's histogram is then ranked with a regular window.
    """
    histogram = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("frequency"), *aggs)
    )
    frequency = F.col("frequency")
    if few_values:
        window = Window.partitionBy(*keys)
        return histogram.withColumns(
            {
                "last_rank": F.sum(frequency).over(window.orderBy(column)),
                "group_size": F.sum(frequency).over(window),
            }
        )
    return with_window_columns(
        materialize(histogram),
        keys,
        [column],
        last_rank=running_sum(frequency),
        group_size=group_sum(frequency),
    )


def value_at_rank(column: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at the 1-based ``rank`` in ascending order."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(column)))


def interpolated_quantile(column: str, probability: float) -> Column:
    """Aggregate a ranked histogram to the linearly interpolated value at index ``probability * (n - 1)``."""
    index = (F.col("group_size") - 1) * probability
    lower = value_at_rank(column, F.floor(index) + 1).cast("double")
    upper = value_at_rank(column, F.ceil(index) + 1).cast("double")
    return lower + (upper - lower) * F.max(index - F.floor(index))
