"""Schema definitions for the CRM and intake tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
# Money is decimal so that sums do not depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def dates_as_text(schema: StructType) -> StructType:
    """Return ``schema`` with date fields typed as strings, for files whose dates are parsed in a later step."""
    return build_schema(
        **{
            field.name: TEXT if field.dataType == DATE else field.dataType
            for field in schema
        }
    )


DEAL_DATES = ("engage_date", "close_date")
DEAL_FIELDS = build_schema(
    sales_agent=TEXT,
    product=TEXT,
    account=TEXT,
    deal_stage=TEXT,
    engage_date=DATE,
    close_date=DATE,
    close_value=MONEY,
)
DEALS = build_schema(build_schema(opportunity_id=TEXT), DEAL_FIELDS)
SALES_TEAMS = build_schema(sales_agent=TEXT, manager=TEXT, regional_office=TEXT)
PRODUCTS = build_schema(product=TEXT, series=TEXT, sales_price=MONEY)
ACCOUNTS = build_schema(
    account=TEXT,
    sector=TEXT,
    year_established=INT,
    revenue=MONEY,
    employees=INT,
    office_location=TEXT,
    subsidiary_of=TEXT,
)
DEAL_CHANGES = build_schema(
    build_schema(
        change_id=LONG,
        opportunity_id=TEXT,
        changed_at=TIME,
        received_at=TIME,
        is_deleted=FLAG,
    ),
    DEAL_FIELDS,
)
DEAL_CSV_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

# Raw, user-entered columns of the intake sheet.
FLAG_CELLS = ("has_children", "owns_property", "has_business")
CELLS = ("name", "age", "marital_status", *FLAG_CELLS)
RAW_CELLS = build_schema(**dict.fromkeys(CELLS, TEXT))
INTAKE_SHEET = build_schema(build_schema(row_number=LONG), RAW_CELLS)
INTAKE_FEED = build_schema(
    build_schema(item_id=LONG, row_number=LONG, polled_at=TIME), RAW_CELLS
)
INTAKE_SWEEPS = build_schema(
    build_schema(item_id=LONG, row_number=LONG, swept_at=TIME), RAW_CELLS
)
# Ingestion metadata columns added when a poll or sweep reads a sheet row.
READING_COLUMNS = ("item_id", "origin", "polled_at", "swept_at", "read_at")


def get_extra_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns outside the intake sheet schema, excluding ingestion metadata if ``item_id`` is present."""
    standard_cols = [
        *INTAKE_SHEET.names,
        *(READING_COLUMNS if "item_id" in columns else ()),
    ]
    return [name for name in columns if name not in standard_cols]


TRIAGE_RESULT = build_schema(
    client_name=TEXT,
    recommended_instruments=TEXT_LIST,
    rationale=TEXT,
    urgency_flag=TEXT,
)
MODEL_REPLIES = build_schema(
    reply_id=LONG,
    item_id=LONG,
    attempt=INT,
    requested_at=TIME,
    model_name=TEXT,
    latency_ms=INT,
    prompt_tokens=INT,
    completion_tokens=INT,
    error_message=TEXT,
    raw_response=TEXT,
)
REVIEW_MESSAGES = build_schema(
    message_id=LONG,
    item_id=LONG,
    reviewer=TEXT,
    sent_at=TIME,
    received_at=TIME,
    message_text=TEXT,
    edited_urgency=TEXT,
    edited_instruments=TEXT_LIST,
)

TABLES = {
    "deals": DEALS,
    "sales_teams": SALES_TEAMS,
    "products": PRODUCTS,
    "accounts": ACCOUNTS,
    "deal_changes": DEAL_CHANGES,
    "deal_csv_lines": DEAL_CSV_LINES,
    "intake_feed": INTAKE_FEED,
    "intake_sweeps": INTAKE_SWEEPS,
    "model_replies": MODEL_REPLIES,
    "review_messages": REVIEW_MESSAGES,
}
