"""Small relational building blocks."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def project(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and apply ``renames``."""
    return df.select(*columns).withColumnsRenamed(dict(renames or {}))


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(
        reduce(
            operator.and_, [F.col(name).isNotNull() for name in columns], F.lit(True)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conditional_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    predicate: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Count the ``total`` rows and the ``matches`` of ``predicate`` per group, optionally weighted by ``weight``."""
    weight = F.lit(1) if weight is None else weight
    return df.groupBy(*keys).agg(
        F.sum(weight).alias("total"),
        F.sum(F.when(predicate, weight).otherwise(0)).alias("matches"),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. With partial aggregation, each task shuffles one row per key."""
    return _one_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``. With partial aggregation, each task shuffles one row per key."""
    return _one_per_key(df, keys, order, F.max_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_fn: Callable
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(payload, F.struct(*order)).alias("_chosen")
    )
    return deduplicated.select(
        *[name if name in keys else f"_chosen.{name}" for name in df.columns]
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter that references it. It cannot
    do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
