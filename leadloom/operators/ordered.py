"""Running sums, totals, lag and lead over ordered groups of any size.

A window function processes each group in a single task, which does not scale when one account has a third of all
deals or when the whole table is one group. This module range-partitions large groups into slices at sampled
boundaries. The window runs within each slice, and a summary table with one row per slice supplies the carry from
the other slices. Sampling only affects load balancing: results are exact for any choice of boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import with_column_evaluated_once
from leadloom.operators.sizes import fits_broadcast, ensure_size_estimate
from leadloom.session import parallelism
from leadloom.workspace import materialize_with_metrics

SLICES_PER_TASK = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_SLICE = "_slice"


@dataclass(frozen=True)
class GroupWindowFunction:
    """A window function decomposed into steps that can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    """Evaluates the function over the rows of one slice."""

    summary: Callable[[Column], Column]
    """Aggregates a slice into the summary that other slices need, given each row's sort key."""

    across_slices: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry from the summaries of the other slices."""

    combine: Callable[[Column, Column], Column]
    """Combines the within-slice value and the carry (null if there is none) into the final value."""


def _add_carry(own: Column, received: Column) -> Column:
    return own + F.coalesce(received, F.lit(0))


def _coalesce_with_carry(own: Column, received: Column) -> Column:
    return F.coalesce(own, received)["value"]


def running_sum(value: Column) -> GroupWindowFunction:
    """Return the sum of a non-null ``value`` up to and including the current row."""
    return GroupWindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda sort_key: F.sum(value),
        lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        _add_carry,
    )


def position() -> GroupWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> GroupWindowFunction:
    """Return the sum of a non-null ``value`` over the whole group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return GroupWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        lambda sort_key: F.sum(value),
        lambda subtotal, window: F.sum(subtotal).over(window.rowsBetween(*full_frame))
        - subtotal,
        _add_carry,
    )


def lag(value: Column) -> GroupWindowFunction:
    """Return ``value`` from the previous row, or null for the first row."""
    # Wrap the value in a struct to distinguish a null value from a missing row.
    wrapped = F.struct(value.alias("value"))
    return GroupWindowFunction(
        lambda window: F.lag(wrapped).over(window),
        lambda sort_key: F.max_by(wrapped, sort_key),
        lambda last_value, window: F.lag(last_value).over(window),
        _coalesce_with_carry,
    )


def lead(value: Column) -> GroupWindowFunction:
    """Return ``value`` from the next row, or null for the last row."""
    wrapped = F.struct(value.alias("value"))
    return GroupWindowFunction(
        lambda window: F.lead(wrapped).over(window),
        lambda sort_key: F.min_by(wrapped, sort_key),
        lambda first_value, window: F.lead(first_value).over(window),
        _coalesce_with_carry,
    )


class OrderedGroups:
    """A skew-tolerant window partitioned by ``keys`` and sorted ascending by ``order``, then by ``tie_break``.

    Only exact duplicate rows may tie on both. Slice boundaries use ``order`` alone, so put large values in
    ``tie_break``. Without keys, the whole table is one group. The constructor samples ``df`` to detect large
    groups; the instance can then annotate that DataFrame or any other with a similar distribution.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        tie_break: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._order = [*order, *tie_break]
        self._point = F.struct(*keys, *order)
        self._group = F.xxhash64(*keys) if keys else F.lit(0)

        boundaries = _sample_slice_boundaries(
            df.select(self._point.alias("point"), self._group.alias("group"))
        )
        materialized, metrics = materialize_with_metrics(
            boundaries, groups=F.first(F.to_json("cuts.group"))
        )
        boundaries_per_group = Counter(json.loads(metrics["groups"]))
        # A group with at most one boundary is no larger than two slices, so it is not split.
        self._large_groups = [
            group for group, count in boundaries_per_group.items() if count > 1
        ]
        self._cut_count = boundaries_per_group.total()
        # A scalar subquery sends the boundaries to the tasks once; a literal would be duplicated throughout the plan.
        self._cuts = materialized.select("cuts.point").scalar()

    def annotate(self, df: DataFrame, **functions: GroupWindowFunction) -> DataFrame:
        """Add one column per function. Large groups are read twice, so materialize expensive inputs first."""
        if not self._large_groups:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: fn.combine(fn.within_slice(group_window), F.lit(None))
                    for name, fn in functions.items()
                }
            )

        sliced = self.with_slice(df)
        # Safe to broadcast: one row per slice of a large group, so fewer than 2 * MAX_SLICES rows.
        carries = F.broadcast(self._carried(sliced, functions))
        joined = sliced.join(
            carries, F.struct(*self._keys, _SLICE) == F.col("_into"), "left"
        )
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
        results = {
            name: fn.combine(fn.within_slice(slice_window), F.col("_carried")[name])
            for name, fn in functions.items()
        }
        return joined.withColumns(results).drop(_SLICE, "_into", "_carried")

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries below the row for large groups, and null for other groups."""
        slice_index = F.col(_SLICE)
        sliced = df.withColumn(_SLICE, F.when(self._group.isin(self._large_groups), 0))
        # Unroll the binary search so that it stays within whole-stage codegen.
        for power in reversed(range(self._cut_count.bit_length())):
            is_past_boundary = (
                F.get(self._cuts, slice_index + (2**power - 1)) < self._point
            )
            sliced = sliced.withColumn(
                _SLICE,
                F.when(is_past_boundary, slice_index + 2**power).otherwise(slice_index),
            )
        # Prevent the optimizer from inlining the search steps into each other when it traces a join key.
        return with_column_evaluated_once(sliced, _SLICE, slice_index)

    def _carried(
        self, sliced: DataFrame, functions: dict[str, GroupWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self._order)
        summaries = (
            sliced.where(self._group.isin(self._large_groups))
            .groupBy(*self._keys, _SLICE)
            .agg(
                F.struct(
                    *[
                        fn.summary(sort_key).alias(name)
                        for name, fn in functions.items()
                    ]
                ).alias("_summary")
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = [
            fn.across_slices(F.col("_summary")[name], window).alias(name)
            for name, fn in functions.items()
        ]
        return summaries.select(
            F.struct(*self._keys, _SLICE).alias("_into"),
            F.struct(*carry_cols).alias("_carried"),
        )


def _sample_slice_boundaries(sort_keys: DataFrame) -> DataFrame:
    """Return one array of evenly spaced rows from a sorted sample, sized by cluster parallelism, not data volume."""
    sample_size = (
        min(SLICES_PER_TASK * parallelism(sort_keys.sparkSession), MAX_SLICES)
        * SAMPLES_PER_SLICE
    )
    sampled = sort_keys.sample(
        min(1.0, sample_size / max(sort_keys.count(), 1)), seed=0
    )
    sorted_sample = F.sort_array(F.collect_list(F.struct(*sort_keys.columns)))
    return sampled.agg(
        F.filter(
            sorted_sample, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        ).alias("cuts")
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: GroupWindowFunction,
) -> DataFrame:
    """Add one column per function to ``df``; see :class:`OrderedGroups`."""
    return OrderedGroups(df, keys, order).annotate(df, **functions)


def with_rank(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the global rank by a non-null ``value``, as in SQL ``RANK``. Ties are ranked once per value to avoid skew."""
    if fits_broadcast(df):
        return df.withColumn(name, F.rank().over(Window.orderBy(value)).cast("long"))
    with_value = df.withColumn("_value", value)
    value_counts = with_value.groupBy("_value").count()
    cumulative_counts = with_window_columns(
        value_counts, [], ["_value"], through=running_sum(F.col("count"))
    )
    ranks = cumulative_counts.select(
        "_value", (F.col("through") - F.col("count") + 1).alias(name)
    )
    return lookup_join(with_value, ensure_size_estimate(ranks), ["_value"]).drop(
        "_value"
    )
