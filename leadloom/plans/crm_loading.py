"""Plans for CRM data ingestion and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.plans import sql
from leadloom.sales import quality
from leadloom.sales.ingest import DIMENSIONS, DealUploads, load_dimensions
from leadloom.session import map_concurrently
from leadloom.sources.csv_files import read_csv, read_csv_inferred, write_csv
from leadloom.sources.tables import Tables
from leadloom.workspace import new_run_dir

_MISSING = "('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
_NUMERAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _export_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    path = f"{new_run_dir(spark, 'export')}/{table}.csv"
    write_csv(Tables(spark, data_dir)[table], path)
    return path


def scan_csv_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deals to CSV and read them back with typed date and decimal columns."""
    return read_csv(spark, _export_csv(spark, data_dir, "deals"), schemas.DEALS)


SCAN_CSV_DATES_SQL = "SELECT * FROM deals"


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts to CSV and read them back with schema inference."""
    return read_csv_inferred(spark, _export_csv(spark, data_dir, "accounts"))


SCAN_CSV_INFERRED_SQL = rf"SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN {_MISSING} THEN COLUMNS(*) END FROM accounts"


def ingest_dimension_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales team, product and account dimensions from CSV with inferred types and profile each column."""
    csv_paths = map_concurrently(
        spark, lambda table: _export_csv(spark, data_dir, table), DIMENSIONS
    )
    return load_dimensions(
        spark, dict(zip(DIMENSIONS, csv_paths)), new_run_dir(spark, "dimensions")
    )


INGEST_DIMENSION_CSV_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
    if(bool_and(regexp_full_match(value, {_NUMERAL})), 'number', 'text') AS kind,
    count(*) AS n_rows, count(*) - count(value) AS n_null,
    if(kind = 'number', count(DISTINCT try_cast(value AS DECIMAL(38, 10))), count(DISTINCT value)) AS n_distinct
FROM (SELECT CASE WHEN {column}::VARCHAR NOT IN {_MISSING} THEN {column}::VARCHAR END AS value FROM {table})
""" for table in DIMENSIONS for column in schemas.TABLES[table].names)


def ingest_deal_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw deal uploads into a typed table and quarantine malformed lines."""
    uploads = DealUploads(spark, new_run_dir(spark, "uploads"))
    uploads.load(Tables(spark, data_dir)["deal_csv_lines"])
    return uploads.statuses()


INGEST_DEAL_CSV_SQL = f"""
WITH lines AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM deal_csv_lines WHERE line_text <> ''
),
judged AS (
    SELECT body.file_name, body.line_no, header.fields AS names,
        if(len(body.fields) <= len(header.fields), 'loaded', 'quarantined') AS status,
        [CASE WHEN status = 'loaded' AND field NOT IN {_MISSING} THEN field END FOR field IN body.fields] AS cells
    FROM lines AS body LEFT JOIN lines AS header ON header.file_name = body.file_name AND header.line_no = 1
    WHERE body.line_no <> 1
),
named AS (
    SELECT file_name, line_no, status,
        {", ".join(f"cells[list_position(names, '{name}')] AS {name}" for name in schemas.DEALS.names)}
    FROM judged
)
SELECT * REPLACE (
    if(try_cast(engage_date AS DATE)::VARCHAR = engage_date AND length(engage_date) = 10,
       try_cast(engage_date AS DATE), NULL) AS engage_date,
    if(try_cast(close_date AS DATE)::VARCHAR = close_date AND length(close_date) = 10,
       try_cast(close_date AS DATE), NULL) AS close_date,
    if(regexp_full_match(close_value, {_NUMERAL}), try_cast(close_value AS DECIMAL(18, 2)), NULL) AS close_value
) FROM named
"""


def crm_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per data quality check, the deals that the dashboard would silently drop, duplicate or misreport."""
    tables = Tables(spark, data_dir)
    return quality.quality_report(
        tables["deals"],
        tables["sales_teams"],
        tables["products"],
        tables["accounts"],
        new_run_dir(spark, "quality"),
    )


CRM_QUALITY_REPORT_SQL = f"""
WITH {sql.ENRICHED},
listed AS (
    SELECT *,
        (SELECT count(*) FROM sales_teams WHERE sales_agent = deals.sales_agent) AS agent_rows,
        (SELECT count(*) FROM catalogue WHERE product_key = {sql.PRODUCT_KEY}) AS product_rows,
        (SELECT count(*) FROM accounts WHERE account = deals.account) AS account_rows
    FROM deals
),
counts AS (
    SELECT count(*) AS checked,
        count(*) FILTER (deal_stage IS NULL OR deal_stage NOT IN {sql.STAGES}) AS unknown_stage,
        count(*) FILTER (agent_rows = 0) AS unmatched_agent,
        count(*) FILTER (product_rows = 0) AS unmatched_product,
        count(*) FILTER (account_rows = 0) AS unmatched_account,
        count(*) FILTER (agent_rows > 1) AS repeated_agent,
        count(*) FILTER (product_rows > 1) AS repeated_product,
        count(*) FILTER (account_rows > 1) AS repeated_account,
        count(*) FILTER ({sql.IS_CLOSED} AND close_date IS NULL) AS closed_without_close_date,
        count(*) FILTER ({sql.IS_CLOSED} AND engage_date IS NULL) AS closed_without_engage_date,
        count(*) FILTER (close_date < engage_date) AS close_before_engage,
        count(*) FILTER (deal_stage = 'Won' AND close_value IS NULL) AS won_without_value,
        count(*) FILTER (close_value < 0) AS negative_value
    FROM listed
)
SELECT check_name, failed, checked FROM counts UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (checked))))
"""


def product_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product spelling used on deals and how it maps to the catalogue."""
    tables = Tables(spark, data_dir)
    return quality.product_spelling_audit(tables["deals"], tables["products"])


PRODUCT_SPELLING_AUDIT_SQL = f"""
WITH {sql.ENRICHED}
SELECT product, product_key, deals, count(product_name) AS catalogue_rows,
    CASE WHEN bool_or(product_name = product) THEN 'exact' WHEN catalogue_rows > 0 THEN 'normalized' ELSE 'none' END
        AS match_kind,
    if(match_kind = 'exact', product, min(product_name)) AS product_name
FROM (SELECT product, {sql.PRODUCT_KEY} AS product_key, count(*) AS deals FROM deals GROUP BY product)
LEFT JOIN catalogue USING (product_key)
GROUP BY product, product_key, deals
"""


def unmatched_account_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known account for each unmatched or misspelled account name on a deal."""
    tables = Tables(spark, data_dir)
    return quality.account_suggestions(tables["deals"], tables["accounts"])
