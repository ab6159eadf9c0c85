"""Post-process aggregated chart data with one row per month, stage, office or catalogue product.

These operators process all rows in a single task. For tables that grow with data volume, see
:mod:`leadloom.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.numbers import rounded_percent


def complete_domain(counts: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Return one row per label, with nulls for missing labels. Rows whose key is not in ``labels`` are dropped."""
    domain = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(key)
    )
    return domain.join(counts.where(F.col(key).isin(*labels)), key, "left")


def sort_with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.select(position.alias("position"), "*").orderBy("position")


def sort_by_labels(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``labels``, sort them in label order and prepend the label's 1-based ``position``."""
    position = F.array_position(F.lit(list(labels)), F.col(key)).cast("int")
    matched = df.select(position.alias("position"), "*").where(F.col("position") > 0)
    return matched.repartition(1).sortWithinPartitions("position")


def with_share(df: DataFrame, measure: str) -> DataFrame:
    """Add ``share_pct``: each row's percentage of the measure's total, to one decimal, or null if the total is 0."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn("share_pct", rounded_percent(F.col(measure), total))
