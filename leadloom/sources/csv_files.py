"""Lossless reading and writing of CSV files with a header."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    NumericType,
    StructField,
    StructType,
)

from leadloom import paths
from leadloom.functions.csv_fields import MISSING_TOKENS, null_if_missing
from leadloom.functions.dates import parse_date
from leadloom.functions.numbers import DECIMAL_PATTERN, normalize_decimal_string
from leadloom.operators.sizes import repartition_for_parallelism
from leadloom.schemas import LONG
from leadloom.sources import csv_splits

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Two reader defaults lose data: a quoted empty field is read as null, and NUL acts as an escape inside quotes.
# Set both options to a Unicode noncharacter, which should never appear in the data.
_NONCHARACTER = chr(0xFFFF)
_LOSSLESS_OPTIONS = {
    "nullValue": _NONCHARACTER,
    "charToEscapeQuoteEscaping": _NONCHARACTER,
}
_LONG_DIGITS = 18
_DECIMAL_DIGITS = 38
_NUMERIC_TEXT_METADATA = {"kind": "number"}


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of UTF-8 CSV files, each with a header."""
    repartition_for_parallelism(df).write.options(**_DIALECT).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, multiline: bool = True, needed: Iterable[str] = ()
) -> DataFrame:
    """Read all columns of a CSV file or directory as raw strings. Raise if any ``needed`` column is missing.

    Large files are read in parallel. This requires a scan for line breaks within fields (skipped with
    ``multiline=False``) and a temporary copy if any are found. In files with CRLF line endings, Spark's parser
    normalizes CRLF within a field to LF. If the quoting violates RFC 4180, such as an inch mark in an
    unquoted field, the read falls back to one task per file, as for small files.
    """
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"No CSV file or folder at {path}")

    def read(location: str, schema: StructType | None = None, **options) -> DataFrame:
        return spark.read.options(
            **_DIALECT, **_LOSSLESS_OPTIONS, enforceSchema=False, **options
        ).csv(location, schema)

    raw_df = read(path, multiLine=multiline)
    missing_cols = [name for name in needed if name not in raw_df.columns]
    if missing_cols:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing_cols)}")
    if not multiline or not csv_splits.has_large_file(spark, path):
        return raw_df
    if csv_splits.has_one_record_per_line(spark, path):
        return read(path, raw_df.schema)
    if not csv_splits.is_well_quoted(spark, path):
        return raw_df
    chunks_dir = csv_splits.split_at_record_boundaries(spark, path, raw_df.columns)
    return read(chunks_dir, raw_df.schema, multiLine=True, recursiveFileLookup=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_tokens: tuple[str, ...] = (),
    date_pattern: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV and cast it to ``schema``, matching columns by header name. Values that fail to cast become null."""
    raw_df = read_csv_text(spark, path, multiline, needed=schema.names)

    def cast_field(field: StructField) -> Column:
        value = null_if_missing(raw_df[field.name], missing_tokens)
        if isinstance(field.dataType, DateType):
            return parse_date(value, date_pattern)
        return value.try_cast(field.dataType)

    return raw_df.select(*[cast_field(field).alias(field.name) for field in schema])


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV, inferring a column as numeric if all its non-null values are decimal numbers, and string otherwise.

    Spark's schema inference supports only one null token and reads money as floating point, so this uses one
    aggregation over all rows to find the exact type of each column. Numbers that exceed Spark's maximum decimal
    precision are kept as normalized strings, so equal numbers compare equal; see :func:`is_numeric_field`.
    """
    raw_df = read_csv_text(spark, path, multiline)
    # Header names may contain dots or backticks, so use positional names until the final select.
    positional_df = raw_df.toDF(*[f"c{index}" for index in range(len(raw_df.columns))])
    values = [
        null_if_missing(F.col(name), missing_tokens) for name in positional_df.columns
    ]
    column_stats = positional_df.agg(
        *[_numeric_stats(value) for value in values]
    ).first()
    return positional_df.select(
        *map(_cast_to_inferred_type, values, column_stats, raw_df.columns)
    )


def is_numeric_field(field: StructField) -> bool:
    """Return whether :func:`read_csv_inferred` inferred the column as numeric."""
    return (
        isinstance(field.dataType, NumericType)
        or field.metadata == _NUMERIC_TEXT_METADATA
    )


def _numeric_stats(value: Column) -> Column:
    return F.struct(
        F.bool_and(value.rlike(DECIMAL_PATTERN)).alias("numeric"),
        F.max(F.length(F.substring_index(value, ".", 1))).alias("whole_digits"),
        F.max(F.length(F.split_part(value, F.lit("."), F.lit(2)))).alias("decimals"),
    )


def _cast_to_inferred_type(value: Column, shape: Row, name: str) -> Column:
    if not shape.numeric:
        return value.alias(name)
    precision = shape.whole_digits + shape.decimals
    if precision > _DECIMAL_DIGITS:
        return normalize_decimal_string(value).alias(
            name, metadata=_NUMERIC_TEXT_METADATA
        )
    fits_long = shape.decimals == 0 and precision <= _LONG_DIGITS
    return value.cast(
        LONG if fits_long else DecimalType(precision, shape.decimals)
    ).alias(name)
