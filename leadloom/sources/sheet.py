"""Reading and writing of intake sheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.relational import named
from leadloom.schemas import (
    CELLS,
    INTAKE_SHEET,
    LONG,
    TEXT,
    get_extra_columns,
    build_schema,
)
from leadloom.sources.csv_files import read_csv_text, write_csv

SHEET_FORMATS = ("csv", "json")


def export_sheet(sheet: DataFrame, path: str, file_format: str) -> None:
    """Write the sheet to a new directory, as CSV with a header or as JSON Lines with null fields omitted."""
    _check_format(file_format)
    export_df = sheet.select(
        *INTAKE_SHEET.names, *map(named, get_extra_columns(sheet.columns))
    )
    if file_format == "csv":
        write_csv(export_df, path)
    else:
        export_df.write.json(path, ignoreNullFields=True)


def read_sheet(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read an exported sheet with its cells as raw strings, or null if missing. Row numbers come from the files.

    The standard columns come first, followed by any extra columns in file order.
    """
    _check_format(file_format)
    if file_format == "json":
        schema = build_schema(
            INTAKE_SHEET, **dict.fromkeys(_find_extra_json_keys(spark, path), TEXT)
        )
        return spark.read.json(path, schema, mode="FAILFAST")
    raw_df = read_csv_text(spark, path, needed=INTAKE_SHEET.names)
    extra_cols = [
        named(name) for name in raw_df.columns if name not in INTAKE_SHEET.names
    ]
    return raw_df.select(F.col("row_number").try_cast(LONG), *CELLS, *extra_cols)


def _find_extra_json_keys(spark: SparkSession, path: str) -> list[str]:
    keys = spark.read.text(path).select(
        F.posexplode(F.json_object_keys("value")).alias("place", "key")
    )
    # Omitted null fields shift later keys left, so order keys by their maximum observed position.
    key_positions = (
        keys.where(~F.col("key").isin(INTAKE_SHEET.names))
        .groupBy("key")
        .agg(F.max("place"))
        .collect()
    )
    return [
        key for _, key in sorted((position, key) for key, position in key_positions)
    ]


def empty_cells_as_null(sheet: DataFrame) -> DataFrame:
    """Replace empty strings in ``CELLS`` with null, since spreadsheets treat empty and missing cells the same."""
    return sheet.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in CELLS})


def _check_format(file_format: str) -> None:
    if file_format not in SHEET_FORMATS:
        raise ValueError(
            f"A sheet comes as {' or '.join(SHEET_FORMATS)}, not as {file_format}"
        )
