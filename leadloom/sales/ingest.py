"""CSV ingestion for deals (with quarantine or date format inference) and dimensions (with schema inference)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import paths, schemas
from leadloom.functions.csv_fields import null_if_missing, split_fields, unquote
from leadloom.functions.dates import parse_date
from leadloom.functions.numbers import parse_money
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import union_all, with_column_evaluated_once
from leadloom.operators.sizes import is_estimated_broadcastable, ensure_size_estimate
from leadloom.schemas import LONG, TEXT, build_schema
from leadloom.session import map_concurrently
from leadloom.sources.csv_files import is_numeric_field, read_csv, read_csv_inferred
from leadloom.sources.date_styles import parse_date_with_style, infer_date_styles
from leadloom.sources.outputs import publish
from leadloom.sources.stores import BatchLog
from leadloom.workspace import materialize, temporary_tables

DIMENSIONS = ("sales_teams", "products", "accounts")
LINE_KEY = ["file_name", "line_no"]
LOADED_DEALS = build_schema(build_schema(file_name=TEXT, line_no=LONG), schemas.DEALS)
QUARANTINED_LINES = build_schema(schemas.DEAL_CSV_LINES, reason=TEXT)

_PARSERS = {
    "engage_date": parse_date,
    "close_date": parse_date,
    "close_value": parse_money,
}


def parse_deal_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed deal columns, setting ``reason`` if it cannot be parsed.

    Line 1 of each file is its header, with columns in any order. Headers are joined onto the lines without
    shuffling the lines, so even a single large file is parsed in parallel across all tasks.
    """
    text, fields = F.col("line_text"), F.col("fields")
    data_lines = lines.where((F.col("line_no") != 1) & (text != ""))
    tokenized = with_column_evaluated_once(
        lookup_join(data_lines, ensure_size_estimate(_headers(lines)), ["file_name"]),
        "fields",
        split_fields(text),
    )
    reason = (
        F.when(F.col("header_width").isNull(), "no readable header")
        .when(fields.isNull(), "broken quoting")
        .when(F.size(fields) > F.col("header_width"), "more fields than the header")
    )

    def parse(name: str) -> Column:
        field = null_if_missing(F.col(name))
        return _PARSERS[name](field) if name in _PARSERS else field

    names = schemas.DEALS.names
    raw_cols = [
        unquote(F.get(fields, F.col("places")[name] - 1)).alias(name) for name in names
    ]
    return tokenized.select(
        *lines.columns, reason.alias("reason"), *raw_cols
    ).withColumns({n: parse(n) for n in names})


def _headers(lines: DataFrame) -> DataFrame:
    """Return each file's column count and the 1-based position of each deal column (0 if absent)."""
    header_lines = lines.where((F.col("line_no") == 1) & (F.col("line_text") != ""))
    headers = with_column_evaluated_once(
        header_lines, "names", F.transform(split_fields(F.col("line_text")), unquote)
    )
    indices = [
        F.array_position("names", name).cast("int").alias(name)
        for name in schemas.DEALS.names
    ]
    return headers.select(
        "file_name",
        F.array_size("names").alias("header_width"),
        F.struct(*indices).alias("places"),
    )


class DealUploads:
    """Loads uploads into a typed deal table and a quarantine table, both stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.deals = BatchLog(spark, f"{folder}/deals", LOADED_DEALS)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINED_LINES)

    def load(self, lines: DataFrame) -> None:
        """Append only lines not yet in either table, so loads are idempotent and safe to retry if interrupted."""
        existing_keys = union_all(
            table.read().select(*LINE_KEY) for table in (self.deals, self.quarantine)
        )
        if not is_estimated_broadcastable(existing_keys):
            # Filter to files in this batch to avoid shuffling the entire upload history.
            existing_keys = lookup_join(
                existing_keys,
                ensure_size_estimate(lines.select("file_name").distinct()),
                ["file_name"],
                "left_semi",
            )
        with temporary_tables(lines.sparkSession):
            new_lines = materialize(
                parse_deal_lines(lines).join(existing_keys, LINE_KEY, "left_anti")
            )
            is_valid = F.col("reason").isNull()
            for table, df in (
                (self.deals, new_lines.where(is_valid)),
                (self.quarantine, new_lines.where(~is_valid)),
            ):
                table.append(table.last_batch_id() + 1, df)

    def statuses(self) -> DataFrame:
        """Return every stored line with its ``status`` (loaded or quarantined) and, if loaded, its deal columns."""
        loaded = self.deals.read().select(
            *LINE_KEY, F.lit("loaded").alias("status"), *schemas.DEALS.names
        )
        quarantined = self.quarantine.read().select(
            *LINE_KEY, F.lit("quarantined").alias("status")
        )
        return union_all([loaded, quarantined])


def load_deal_exports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load every ``<upload>.csv`` in ``input_dir``, inferring the date format per upload and column.

    Publishes and returns ``deals``, the typed rows of all uploads with the date formats used to parse them, and
    ``date_styles``, the inferred format and the non-empty and unparseable value counts per upload and column.
    """

    def read_upload(path: str) -> DataFrame:
        upload_name = F.lit(path.rpartition("/")[2].removesuffix(".csv")).alias(
            "upload"
        )
        return read_csv(spark, path, schemas.dates_as_text(schemas.DEALS)).select(
            upload_name, "*"
        )

    upload_paths = paths.glob_paths(spark, f"{input_dir}/*.csv")
    if not upload_paths:
        raise FileNotFoundError(f"No CSV file or folder in {input_dir}")
    raw_deals = union_all(map_concurrently(spark, read_upload, upload_paths))
    report = publish(
        infer_date_styles(raw_deals, schemas.DEAL_DATES, by=["upload"]),
        f"{output_dir}/date_styles",
    )

    style_cols = {name: name.replace("_date", "_style") for name in schemas.DEAL_DATES}
    styles = report.groupBy("upload").agg(
        *[
            F.max(F.when(F.col("column_name") == name, F.col("style"))).alias(style)
            for name, style in style_cols.items()
        ]
    )
    parsed_deals = lookup_join(raw_deals, styles, ["upload"]).withColumns(
        {
            name: parse_date_with_style(F.col(name), F.col(style))
            for name, style in style_cols.items()
        }
    )
    return publish(parsed_deals, f"{output_dir}/deals"), report


def load_dimensions(
    spark: SparkSession, csv_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Load each named CSV table into ``<output_dir>/<name>`` with an inferred schema and profile its columns."""

    def load_dimension(name: str) -> DataFrame:
        df = publish(read_csv_inferred(spark, csv_paths[name]), f"{output_dir}/{name}")
        return profile_columns(df).select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, load_dimension, csv_paths))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``kind`` (number or text) and its exact row, null and distinct counts."""
    renamed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit("number" if is_numeric_field(field) else "text").alias("kind"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column)).alias("n_null"),
            F.count_distinct(column).alias("n_distinct"),
        )
        for field, column in zip(df.schema, renamed.columns)
    ]
    return renamed.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
