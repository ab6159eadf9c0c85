"""Parallel reading of large CSV files whose quoted fields may contain line breaks.

Spark reads each multiline CSV file in a single task, since a task starting mid-file cannot tell whether it is inside
a quoted field. The quote parity of the preceding splits determines this, provided the quoting follows RFC 4180.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from leadloom import paths
from leadloom.operators.joins import lookup_join
from leadloom.session import parallelism
from leadloom.workspace import materialize, new_temp_dir, temporary_tables

_QUOTED = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",\r]*+)'
_RECORD = rf"\A\uFEFF?+(?:{_FIELD},)*+{_FIELD}\r?\z"
_RECORD_START = rf'\A\uFEFF?+(?:{_FIELD},)*+(?:{_FIELD}\r?|"{_QUOTED})\z'


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` is more than twice Spark's input split size."""
    sizes = paths.file_sizes(spark, path)
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        sum(sizes) / spark.sparkContext.defaultParallelism,
        sql_conf.filesOpenCostInBytes(),
    )
    return max(sizes, default=0) > 2 * min(
        bytes_per_core, sql_conf.filesMaxPartitionBytes()
    )


def has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Return whether every line is a complete, correctly quoted record. The check scans splits in parallel."""
    return (
        spark.read.text(path)
        .where(F.col("value").contains('"') & ~F.col("value").rlike(_RECORD))
        .count()
        == 0
    )


def is_well_quoted(spark: SparkSession, path: str) -> bool:
    """Return whether quotes open only at the start of a field and close only at its end, making quote parity reliable.

    Parity gives the correct quote state up to a file's first malformed line, so that line is always detected.
    """
    line = F.col("value")
    lines = _read_numbered_lines(spark, path).where(line.contains('"'))
    line_checks = lines.select(
        "file",
        "split",
        "line",
        _has_odd_quotes().cast("int").alias("odd"),
        line.rlike(_RECORD_START).alias("fits_outside"),
        F.concat(F.lit('"'), line).rlike(_RECORD_START).alias("fits_inside"),
    )

    def is_valid(window: WindowSpec, starts_in_quotes: bool) -> Column:
        in_quotes = (
            F.sum("odd").over(window) - F.col("odd") + int(starts_in_quotes)
        ) % 2 == 1
        return F.when(in_quotes, F.col("fits_inside")).otherwise(F.col("fits_outside"))

    split_window = Window.partitionBy("file", "split").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("split")
    with_validity = line_checks.withColumns(
        {
            "outside": is_valid(split_window, False),
            "inside": is_valid(split_window, True),
        }
    )
    splits = with_validity.groupBy("file", "split").agg(
        F.sum("odd").alias("odd"),
        F.bool_and("outside").alias("fits_outside"),
        F.bool_and("inside").alias("fits_inside"),
    )
    return (
        splits.select(is_valid(file_window, False).alias("fits"))
        .where(~F.col("fits"))
        .count()
        == 0
    )


def split_at_record_boundaries(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> str:
    """Copy the files at ``path`` into record-aligned chunks, one per split with a header, and return their directory."""
    output_dir = new_temp_dir(spark)
    with temporary_tables(spark):
        lines = materialize(_read_numbered_lines(spark, path))
        splits = materialize(_find_record_starts(lines))
        chunk_id = F.when(
            F.col("line") >= F.col("record_start"), F.col("split")
        ).otherwise(F.col("earlier_piece"))
        chunk_lines = lookup_join(lines, splits, ["file", "split"], "inner").select(
            *lines.columns, chunk_id.alias("piece")
        )

        header = ",".join('"' + name.replace('"', '""') + '"' for name in columns)
        headers = splits.where(
            F.col("record_start").isNotNull() & (F.col("split") > 0)
        ).select(
            "file",
            F.lit(-1),
            F.lit(0),
            F.concat(F.lit(header), "carriage_return"),
            "split",
        )
        chunks = chunk_lines.union(headers).repartition(
            parallelism(spark), "file", "piece"
        )
        sorted_lines = chunks.sortWithinPartitions(
            "file", "piece", "split", "line"
        ).select("file", "piece", "value")
        sorted_lines.write.mode("append").partitionBy("file", "piece").text(output_dir)
    return output_dir


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def _has_odd_quotes() -> Column:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace(F.col("value"), F.lit('"'))
    )
    return quote_count % 2 == 1


def _find_record_starts(lines: DataFrame) -> DataFrame:
    """Find each split's first line that starts a record, if any, and the chunk that the preceding lines belong to."""
    splits = lines.groupBy("file", "split").agg(
        F.min("line").alias("first_line"),
        F.min(F.when(_has_odd_quotes(), F.col("line"))).alias("first_odd_line"),
        F.count_if(_has_odd_quotes()).alias("odd_lines"),
        F.min_by(F.col("value").endswith("\r"), "line").alias("has_return"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_in_quotes = F.sum("odd_lines").over(preceding_window) % 2 == 1
    record_start = F.when(starts_in_quotes, F.col("first_odd_line") + 1).otherwise(
        F.col("first_line")
    )
    return splits.withColumn("record_start", record_start).select(
        "file",
        "split",
        "record_start",
        F.max(F.when(F.col("record_start").isNotNull(), F.col("split")))
        .over(preceding_window)
        .alias("earlier_piece"),
        # The parser detects a file's line ending from its first line.
        F.when(F.first("has_return").over(file_window), "\r")
        .otherwise("")
        .alias("carriage_return"),
    )
