"""Partition documents into size-balanced shards of similar documents, using a k-d tree over their metadata.

Each node covers a range of shard ids. At each level, every node is split on its widest dimension at the exact
weighted median, which is computed with a distributed running sum. Only metadata is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leadloom.llm.columns import utf8_bytes
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordered import with_window_columns, position, running_sum
from leadloom.workspace import materialize, materialize_with_metrics, temporary_tables

DIMENSIONS = ("lang", "source", "n_chars")
# Above these fractions of a shard, a duplicate group or single text is heavy: it would skew a split if on the median.
HEAVY_GROUP_SHARE = 0.01
HEAVY_TEXT_SHARE = 0.05


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign ``documents`` to shards of about ``target_bytes`` each, or to a given number of equal-sized ``shards``.

    Returns ``doc_id``, ``size`` (the text's UTF-8 length plus one separator byte), ``text_crc32``, ``shard`` and
    ``slot`` (the row's zero-based position in its shard, ordered by id). A dimension's width in a node is the
    fraction of its global range, or of its distinct values if it is not numeric, that the node covers.

    Identical texts share a shard, using the metadata of their smallest id, unless their total size exceeds a shard.
    Ties in a dimension are broken by a hash of the text, so one value may span many shards. Null text is treated as
    empty, and null ids and dimensions sort first. Duplicate rows each get a slot. Other columns are ignored. With
    fewer texts than shards some shards stay empty, and empty input produces empty output.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target_bytes or a number of shards"
        )
    dtypes = [documents.schema[name].dataType for name in dimensions]
    axes = [
        _Axis(f"axis_{i}", isinstance(dtype, NumericType))
        for i, dtype in enumerate(dtypes)
    ]
    metadata_df = documents.select(
        "doc_id",
        (F.length(utf8_bytes("text")) + 1).cast("long").alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64(utf8_bytes("text")).alias("content"),
        F.monotonically_increasing_id().alias("serial"),
        *[axis.of(F.col(name)) for axis, name in zip(axes, dimensions)],
    )
    with temporary_tables(documents.sparkSession) as persist_result:
        rows, metrics = materialize_with_metrics(metadata_df, bytes=F.sum("size"))
        total_bytes = metrics["bytes"] or 0
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))
        rows = _with_unit(rows, total_bytes / shards)
        first_row = F.min(F.struct("doc_id", *[axis.name for axis in axes]))
        heavy_share = F.when(F.count("*") > 1, HEAVY_GROUP_SHARE).otherwise(
            HEAVY_TEXT_SHARE
        )
        units = rows.groupBy("unit").agg(
            F.sum("size").alias("weight"),
            (F.sum("size") > heavy_share * total_bytes / shards).alias("is_heavy"),
            *[first_row[axis.name].alias(axis.name) for axis in axes],
        )
        leaves = _build_kd_tree(units, axes, shards)
        assigned_df = materialize(
            lookup_join(rows.drop(*[axis.name for axis in axes]), leaves, ["unit"])
        )
        ranked_df = with_window_columns(
            assigned_df, ["shard"], ["doc_id", "content", "unit"], place=position()
        )
        return persist_result(
            ranked_df.select(
                "doc_id",
                "size",
                "text_crc32",
                "shard",
                (F.col("place") - 1).alias("slot"),
            )
        )


@dataclass(frozen=True)
class _Axis:
    """A split dimension, aliased to avoid collisions with input column names."""

    name: str
    is_numeric: bool

    def of(self, value: Column) -> Column:
        return value.cast("double" if self.is_numeric else "string").alias(self.name)

    def extent(self) -> Column:
        """Return an aggregate expression for the spread of the values, which is 0 if they are all equal."""
        value = F.col(self.name)
        if not self.is_numeric:
            return (F.approx_count_distinct(F.xxhash64(value)) - 1).cast("double")
        finite_value = F.when(F.abs(value) < math.inf, value)
        return F.coalesce(F.max(finite_value) - F.min(finite_value), F.lit(0.0))


def _with_unit(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Add the ``unit`` assignment key: one per group of identical texts, or per row if the group exceeds a shard."""
    oversized_df = (
        df.groupBy("content")
        .agg(F.sum("size").alias("oversize"))
        .where(F.col("oversize") > shard_bytes)
    )
    unit = F.when(F.isnull("oversize"), F.col("content")).otherwise(
        F.xxhash64("content", "serial")
    )
    return (
        lookup_join(df, materialize(oversized_df), ["content"])
        .withColumn("unit", unit)
        .drop("oversize")
    )


def _build_kd_tree(units: DataFrame, axes: Sequence[_Axis], shards: int) -> DataFrame:
    """Return the ``shard`` of each ``unit``. During the build, ``shard`` is the first of its node's ``span`` shards."""
    root_df = units.withColumns({"shard": F.lit(0), "span": F.lit(shards)})
    units, extents = materialize_with_metrics(
        root_df, **{axis.name: axis.extent() for axis in axes}
    )
    # Break ties in width by splitting on the dimension listed first.
    widths = [
        F.struct(
            (axis.extent() / max(extents[axis.name], 1e-300)).alias("width"),
            F.lit(-i).alias("priority"),
        )
        for i, axis in enumerate(axes)
    ]
    widest_axis = -F.array_max(F.array(*widths))["priority"]
    for level in range((shards - 1).bit_length()):
        node_stats = units.groupBy("shard").agg(
            widest_axis.alias("widest"), F.sum("weight").alias("total")
        )
        units_with_stats = lookup_join(
            units, materialize(node_stats), ["shard"], "inner"
        )
        units = materialize(
            _split_at_medians(units_with_stats, axes, level).select(*units.columns)
        )
    return units.select("unit", "shard")


def _split_at_medians(units: DataFrame, axes: Sequence[_Axis], level: int) -> DataFrame:
    def get_widest_axis_value(numeric: bool) -> Column:
        missing = F.lit(None).cast("double" if numeric else "string")
        return F.array(
            *[
                F.col(axis.name) if axis.is_numeric == numeric else missing
                for axis in axes
            ]
        )[F.col("widest")]

    # Sort heavy units to either end to keep them away from the median.
    heavy_side = F.pmod(F.xxhash64("unit", F.lit(level)), 2) * 2 - 1
    keyed_df = units.withColumns(
        {
            "end": F.when(F.col("is_heavy"), heavy_side).otherwise(0),
            "number": get_widest_axis_value(numeric=True),
            "label": get_widest_axis_value(numeric=False),
        }
    )
    sort_keys = ["end", "number", "label", "unit"]
    cumulative_df = with_window_columns(
        keyed_df, ["shard"], sort_keys, through=running_sum(F.col("weight"))
    )
    # An odd number of shards splits unevenly, so divide the bytes in the same proportion.
    left_span = F.ceil(F.col("span") / 2).cast("int")
    goes_left = (
        F.col("through") - F.col("weight") / 2
        <= F.col("total") / F.col("span") * left_span
    )
    return cumulative_df.withColumns(
        {
            "shard": F.when(goes_left, F.col("shard")).otherwise(
                F.col("shard") + left_span
            ),
            "span": F.when(goes_left, left_span).otherwise(F.col("span") - left_span),
        }
    )
