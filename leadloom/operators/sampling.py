"""Reproducible random samples of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.ordered import with_window_columns, group_sum, position


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows from each stratum, rounded up, and add ``stratum_size``.

    Rows are ranked by a hash of the seed and their unique ``key``, and the lowest hashes are selected, so the
    sample does not depend on row order or partitioning.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key))
    ranked = with_window_columns(
        hashed,
        [stratum],
        ["_lot", key],
        _place=position(),
        stratum_size=group_sum(F.lit(1)),
    )
    return ranked.where((F.col("_place") - 1) * one_in < F.col("stratum_size")).drop(
        "_lot", "_place"
    )
