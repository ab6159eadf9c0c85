"""Size estimation for broadcast and repartitioning decisions. These affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from leadloom.operators.relational import named
from leadloom.session import parallelism
from leadloom.workspace import materialize

# Spark reads files below this size with only one or two tasks, regardless of the number of cores.
FEW_TASKS_BYTES = 16 * 2**20
# Minimum compressed input size that justifies a separate task for expensive processing.
TASK_BYTES = 48 * 2**10
# Fixed in-memory size of each row and each value, excluding string and array contents.
SLOT_BYTES = 8
MAX_CACHED_SIZES = 1024

_size_cache: dict[tuple, int] = {}


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a scan, and a conservative estimate for derived plans."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measured_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame estimated to be small. Results are cached by plan and input files."""
    cache_key = (
        df.sparkSession.sparkContext.applicationId,
        df.semanticHash(),
        estimated_bytes(df),
    )
    cache_key += (hash(frozenset(df.inputFiles())),)
    size = _size_cache.get(cache_key)
    if size is None:
        size = df.coalesce(1).agg(total_bytes(df)).first()[0]
        if len(_size_cache) >= MAX_CACHED_SIZES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the in-memory size of ``df``."""
    row_bytes = sum(
        (_value_bytes(named(field.name), field.dataType) for field in df.schema),
        F.lit(SLOT_BYTES),
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(0),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, (ArrayType, MapType)):
        content_bytes = F.size(value) * SLOT_BYTES + F.octet_length(
            value.cast("string")
        )
    else:
        content_bytes = F.lit(0)
    return SLOT_BYTES + F.coalesce(content_bytes, F.lit(0))


def get_broadcast_threshold(df: DataFrame) -> int:
    """The ``spark.sql.autoBroadcastJoinThreshold`` of the table's session, in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` given its estimate, which can be far too low for compressed files."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated and measured sizes are both within ``max_bytes`` (default: broadcast threshold)."""
    max_bytes = get_broadcast_threshold(df) if max_bytes is None else max_bytes
    return estimated_bytes(df) <= max_bytes and _measured_bytes(df) <= max_bytes


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` with a size estimate that is reliable for join planning.

    Spark estimates an aggregate to be about as large as its input. Unless that estimate is already small,
    materialize the DataFrame so that a small result is broadcast and the other side of the join is not shuffled.
    """
    return df if is_estimated_broadcastable(df) else materialize(df)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row processing if most cores would otherwise be idle.

    This applies to small tables and to streams, whose micro-batches have few files. Large tables are not shuffled.
    """
    num_tasks = parallelism(df.sparkSession)
    if df.isStreaming:
        return df.repartition(num_tasks)
    size = estimated_bytes(df)
    return (
        df.repartition(min(num_tasks, size // TASK_BYTES))
        if 2 * TASK_BYTES <= size < FEW_TASKS_BYTES
        else df
    )
