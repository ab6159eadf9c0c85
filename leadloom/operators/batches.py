"""Split a log into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.schemas import TIME


def split_by_time(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of equal duration by a non-null, timezone-naive timestamp column."""
    min_ts, max_ts = df.agg(F.min(column), F.max(column)).first()
    if min_ts is None:
        return []
    timestamp = F.col(column)
    starts = [
        F.lit((min_ts + (max_ts - min_ts) * i / num_batches).isoformat()).cast(TIME)
        for i in range(num_batches)
    ]
    bounded_batches = [
        df.where((timestamp >= start) & (timestamp < end))
        for start, end in zip(starts, starts[1:])
    ]
    return [*bounded_batches, df.where(timestamp >= starts[-1])]
