"""Plans for intake sheet ingestion, normalization and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.cells import FlagReading, leading_int, to_flag
from leadloom.intake import quality, sweeps
from leadloom.intake.profiles import (
    union_feed_and_sweeps,
    deduplicate_items,
    get_latest_sweep,
    normalize,
)
from leadloom.operators.relational import union_all
from leadloom.plans import sql
from leadloom.schemas import CELLS, FLAG_CELLS
from leadloom.sources.sheet import (
    SHEET_FORMATS,
    empty_cells_as_null,
    export_sheet,
    read_sheet,
)
from leadloom.sources.tables import Tables
from leadloom.streaming.intake import RawIntake
from leadloom.workspace import new_run_dir


def scan_intake_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the latest sheet snapshot through CSV and JSON Lines and union the results."""
    sheet = get_latest_sweep(Tables(spark, data_dir)["intake_sweeps"])
    run_dir = new_run_dir(spark, "sheet")
    for file_format in SHEET_FORMATS:
        export_sheet(sheet, f"{run_dir}/{file_format}", file_format)
    sheets = union_all(
        read_sheet(spark, f"{run_dir}/{file_format}", file_format).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format in SHEET_FORMATS
    )
    return empty_cells_as_null(sheets)


SCAN_INTAKE_SNAPSHOT_SQL = f"""
SELECT unnest(['csv', 'json']) AS file_format, row_number, nullif(COLUMNS({list(CELLS)}), '') FROM {sql.LATEST_SWEEP}
"""


def stream_intake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a landing directory partitioned by week, then stream it into the raw intake table."""
    landing = Tables(spark, new_run_dir(spark, "landing"))
    feed = Tables(spark, data_dir)["intake_feed"].withColumn(
        "week", F.trunc(F.col("polled_at").cast("date"), "week")
    )
    feed.write.partitionBy("week").parquet(landing.path("intake_feed"))
    return RawIntake(spark, new_run_dir(spark, "raw-feed")).drain(landing)


STREAM_INTAKE_FEED_SQL = "SELECT * FROM intake_feed"


def stream_scheduled_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all full sheet snapshots into the raw sweep table in one scheduled run."""
    return RawIntake(spark, new_run_dir(spark, "raw-sweeps"), "intake_sweeps").drain(
        Tables(spark, data_dir)
    )


STREAM_SCHEDULED_SWEEP_SQL = "SELECT * FROM intake_sweeps"


def union_intake_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feed and sweep rows, keeping duplicates."""
    tables = Tables(spark, data_dir)
    return union_feed_and_sweeps(tables["intake_feed"], tables["intake_sweeps"])


UNION_INTAKE_FEEDS_SQL = f"SELECT * FROM {sql.READINGS}"


def normalize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all feed and sweep rows into typed profiles."""
    return normalize(union_intake_feeds(spark, data_dir))


NORMALIZE_PROFILES_SQL = f"SELECT * FROM {sql.profiles_sql(sql.READINGS)}"


def fn_parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw age value with its parsed integer."""
    years = leading_int(F.col("age"))
    return union_intake_feeds(spark, data_dir).select(
        "origin", "item_id", "age", years.alias("years")
    )


FN_PARSE_INT_SQL = (
    f"SELECT origin, item_id, age, {sql.AGE} AS years FROM {sql.READINGS}"
)


def fn_to_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flag columns and parse each value in both lexical and truthy modes."""
    flags = union_intake_feeds(spark, data_dir).unpivot(
        ["origin", "item_id"], list(FLAG_CELLS), "flag", "cell"
    )
    return flags.withColumns(
        {mode.value: to_flag(F.col("cell"), mode) for mode in FlagReading}
    )


FN_TO_FLAG_SQL = f"""
SELECT origin, item_id, flag, cell, {sql.parse_flag_sql("cell")} AS lexical, coalesce(cell <> '', false) AS truthy
FROM {sql.READINGS} UNPIVOT INCLUDE NULLS (cell FOR flag IN (has_children, owns_property, has_business))
"""


def flag_reading_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads whose flags, and possibly urgency, change when any non-empty value is parsed as true."""
    return quality.compare_flag_parsing_modes(
        get_latest_sweep(Tables(spark, data_dir)["intake_sweeps"])
    )


_TRUTHY_SHEET = f"""(
    SELECT * REPLACE ({", ".join(f"({flag} <> '')::VARCHAR AS {flag}" for flag in FLAG_CELLS)}) FROM {sql.LATEST_SWEEP}
)"""
FLAG_READING_DIFFERENCES_SQL = f"""
SELECT row_number,
    flatten([{", ".join(f"if(truthy.{flag} <> lexical.{flag}, ['{flag}'], [])" for flag in FLAG_CELLS)}])
        AS differing_flags,
    truthy.urgency_flag AS truthy_urgency, lexical.urgency_flag AS lexical_urgency
FROM {sql.triage_sql(_TRUTHY_SHEET)} AS truthy JOIN {sql.triage_sql(sql.LATEST_SWEEP)} AS lexical USING (row_number)
WHERE len(differing_flags) > 0
"""


def intake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and irregular intake values by source, day and column."""
    tables = Tables(spark, data_dir)
    return quality.cell_quality_report(
        union_feed_and_sweeps(
            deduplicate_items(tables["intake_feed"]), tables["intake_sweeps"]
        )
    )


INTAKE_QUALITY_REPORT_SQL = f"""
WITH classes AS (
    SELECT origin, read_at::DATE AS read_date, column_name, CASE
        WHEN cell IS NULL THEN 'null'
        WHEN {sql.trim_sql("cell")} = '' THEN 'blank'
        WHEN column_name = 'age' THEN if(regexp_full_match(cell, '[0-9]{{1,3}}'), 'plain', 'irregular')
        WHEN column_name IN ('name', 'marital_status') THEN if(cell = {sql.trim_sql("cell")}, 'plain', 'irregular')
        ELSE if(lower(cell) IN ('true', 'false'), 'plain', 'irregular') END AS class
    FROM (SELECT DISTINCT * FROM {sql.READINGS}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({sql.CELLS}))
)
SELECT origin, read_date, column_name, count(*) AS n_items,
    count(*) FILTER (class = 'null') AS n_null, count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'plain') AS n_plain, count(*) FILTER (class = 'irregular') AS n_irregular
FROM classes GROUP BY ALL
"""


def duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leads in the latest snapshot so each person is triaged and contacted only once."""
    return quality.find_duplicate_leads(
        get_latest_sweep(Tables(spark, data_dir)["intake_sweeps"])
    )


DUPLICATE_LEADS_SQL = rf"""
SELECT *, min(row_number) OVER person AS first_row_number, count(*) OVER person AS group_size
FROM (
    SELECT row_number, lower(regexp_replace({sql.trim_sql("name")}, '[\t-\r ]+', ' ', 'g')) AS name_key, {sql.AGE} AS age
    FROM {sql.LATEST_SWEEP}
)
WHERE name_key <> '' AND age IS NOT NULL
WINDOW person AS (PARTITION BY name_key, age)
QUALIFY group_size > 1
"""


def reconcile_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads in the latest snapshot that are missing from the polled feed, such as bulk uploads."""
    tables = Tables(spark, data_dir)
    return sweeps.find_missed_leads(tables["intake_sweeps"], tables["intake_feed"])


RECONCILE_MISSED_ROWS_SQL = f"""
SELECT row_number, min(swept_at) OVER same_row AS first_swept_at, count(*) OVER same_row AS sweeps_seen, {sql.CELLS}
FROM intake_sweeps ANTI JOIN intake_feed USING (row_number)
WINDOW same_row AS (PARTITION BY row_number)
QUALIFY swept_at = (SELECT max(swept_at) FROM intake_sweeps)
"""


def sweep_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive sheet snapshots to build a change log of added, edited and removed leads."""
    return sweeps.detect_sheet_changes(Tables(spark, data_dir)["intake_sweeps"])


_EDITED_CELLS = ", ".join(
    f"if(later.{cell} IS DISTINCT FROM earlier.{cell}, ['{cell}'], [])"
    for cell in CELLS
)
SWEEP_SNAPSHOT_DIFF_SQL = f"""
WITH calendar AS (
    SELECT swept_at, lead(swept_at) OVER (ORDER BY swept_at) AS next_at FROM intake_sweeps GROUP BY swept_at
),
earlier AS (
    SELECT next_at AS swept_at, row_number, item_id, {sql.CELLS}
    FROM intake_sweeps JOIN calendar USING (swept_at) WHERE next_at IS NOT NULL
)
SELECT swept_at, row_number,
    CASE WHEN earlier.item_id IS NULL THEN 'added' WHEN later.item_id IS NULL THEN 'removed' ELSE 'edited' END
        AS change_type,
    if(change_type = 'edited', flatten([{_EDITED_CELLS}]), []) AS changed_columns
FROM intake_sweeps AS later FULL JOIN earlier USING (swept_at, row_number)
WHERE change_type <> 'edited' OR len(changed_columns) > 0
"""
