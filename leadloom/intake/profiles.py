"""Normalization of raw intake sheet rows into typed client profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.cells import FlagReading, leading_int, to_flag
from leadloom.operators.relational import named, union_all
from leadloom.schemas import FLAG_CELLS, INTAKE_SHEET, get_extra_columns

FEED, SWEEP = "feed", "sweep"


def union_feed_and_sweeps(feed: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Union both sources with an ``origin`` and a ``read_at`` timestamp. Accepts two batch or two streaming DataFrames."""
    return union_all(
        df.select(F.lit(origin).alias("origin"), "*").withColumnRenamed(
            timestamp_column, "read_at"
        )
        for origin, df, timestamp_column in (
            (FEED, feed, "polled_at"),
            (SWEEP, sweeps, "swept_at"),
        )
    )


def deduplicate_items(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on all columns, since redelivered items are exact copies."""
    return feed.distinct()


def get_latest_sweep(sweeps: DataFrame) -> DataFrame:
    """Return the rows of the latest sweep, which is the current snapshot of the sheet."""
    return sweeps.where(F.col("swept_at") == sweeps.agg(F.max("swept_at")).scalar())


def normalize(
    raw: DataFrame, flag_mode: FlagReading = FlagReading.LEXICAL
) -> DataFrame:
    """Parse the age as an integer and the flags as booleans. Missing flags default to false; other columns pass through."""
    flags = {
        name: (
            to_flag(F.col(name), flag_mode, raw.schema[name].dataType)
            if name in raw.columns
            else F.lit(False)
        )
        for name in FLAG_CELLS
    }
    return raw.withColumns({"age": leading_int(F.col("age")), **flags})


def version_digest(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 digest of a sheet row's number and all its raw cells. Null and empty values hash differently."""
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*INTAKE_SHEET.names, *map(named, get_extra_columns(columns)))
            ),
            256,
        )
    )
