"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from leadloom.operators.sizes import fits_broadcast, is_estimated_broadcastable
from leadloom.session import parallelism

# A key is hot if it exceeds both a quarter of the average rows per task and this fraction of all rows, which
# caps the number of hot keys at 1,000.
MIN_HOT_KEY_SHARE = 0.001
# Keys with fewer rows than this are not worth salting, regardless of their share.
MIN_ROWS_PER_SALT = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table``; ``how`` is left, inner, left_semi or left_anti.

    The table is broadcast if its measured size is at most ``broadcast_bytes`` (default: the session's threshold).
    Otherwise both sides are shuffled, each hot key of ``rows`` is salted across tasks, and its matching rows in
    ``table`` are replicated for every salt. Detecting hot keys takes an extra pass over the keys of ``rows``, so
    materialize ``rows`` first if it is expensive to compute.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps rows of its left side only, so it cannot be a {how} join"
        )
    if fits_broadcast(table, broadcast_bytes):
        return rows.join(F.broadcast(table), list(keys), how)
    if is_estimated_broadcastable(rows) and fits_broadcast(rows.select(*keys)):
        return lookup_few(rows, table, keys, how)

    num_salts = _salt_counts(
        rows, keys, share=max(0.25 / parallelism(rows.sparkSession), MIN_HOT_KEY_SHARE)
    )
    salted = rows.withColumn("_salt", F.pmod(_salt_hash(rows, keys), num_salts))
    salts = F.sequence(F.lit(0), num_salts - 1)
    return salted.join(
        _with_shuffle_hint(table.withColumn("_salt", F.explode(salts))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def lookup_few(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_join` when the keys of ``rows`` are known to be small enough to broadcast.

    There are too few rows for skew to matter, and a broadcast semi-join prunes most of the table before the shuffle.
    """
    pruned_table = table.join(F.broadcast(rows.select(*keys)), list(keys), "left_semi")
    return rows.join(_with_shuffle_hint(pruned_table), list(keys), how)


def _salt_counts(rows: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return the number of salts a key needs so that none gets more than ``share`` of the rows (1 for most keys)."""
    key_hash = F.xxhash64(*keys)
    max_hot_keys = math.ceil(1 / share)
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(max_hot_keys), F.lit(4 * max_hot_keys)
    )
    total_rows, key_counts = rows.agg(F.count("*"), top_keys).first()
    rows_per_salt = max(share * total_rows, MIN_ROWS_PER_SALT)
    hot_keys = {
        hashed: math.ceil(count / rows_per_salt)
        for hashed, count in key_counts
        if count > rows_per_salt
    }
    salt_map = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"),
        F.lit(list(hot_keys.values())).cast("array<int>"),
    )
    return F.when(key_hash.isin(list(hot_keys)), salt_map[key_hash]).otherwise(1)


def _with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to an oversized table if Spark's size estimate would make it broadcastable."""
    return table.hint("merge") if is_estimated_broadcastable(table) else table


def _salt_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash a row's partition id and its first numeric or string non-key column, which is usually its id.

    Unlike a random salt, this is deterministic across task retries. The partition id distributes duplicate rows,
    and the column distributes rows from the same partition.
    """
    scalar_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return F.hash(
        F.spark_partition_id(),
        *[F.col(f"`{name}`") for name in scalar_columns if name not in keys][:1],
    )


def hot_key_hashes(rows: DataFrame, keys: Sequence[str], share: float) -> list[int]:
    """Return up to ``1 / share`` key hashes (``xxhash64``), including every key with over ``share`` of the rows."""
    return (
        rows.select(F.xxhash64(*keys).alias("key")).freqItems(["key"], share).first()[0]
    )
