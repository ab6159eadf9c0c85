"""Tests for the side outputs that jobs write for manual follow-up, in addition to their return value."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from leadloom import schemas
from leadloom.intake.approvals import apply_decisions_and_publish
from leadloom.intake.rules import triage
from leadloom.sales.quality import quality_report
from leadloom.sources.outputs import current_folder, read_output
from leadloom.sources.tables import Tables
from tests.comparing import assert_rows_equal


def test_failing_deals_are_written_once_with_failed_checks(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    jan_1 = date(2024, 1, 1)
    jan_2 = date(2024, 1, 2)
    deals = [
        ("sound", "Cy", "so lo", "Big Co", "Won", jan_1, jan_2, Decimal(5)),
        ("doubled", "Ada", "AX Pro", "Big Co", "Engaging", jan_1, None, None),
        ("backwards", "Cy", "Solo", None, "Won", jan_2, jan_1, None),
    ]
    dimensions = tables["sales_teams"], tables["products"], tables["accounts"]
    quality_report(
        spark.createDataFrame(deals, schemas.DEALS), *dimensions, str(tmp_path)
    )
    assert_rows_equal(
        read_output(spark, f"{tmp_path}/failing_deals").select(
            "opportunity_id", "failed_checks"
        ),
        [
            ("doubled", ["repeated_agent", "repeated_product"]),
            (
                "backwards",
                ["unmatched_account", "close_before_engage", "won_without_value"],
            ),
        ],
    )


def test_first_review_decision_moves_result_from_pending_to_released(spark, tmp_path):
    now = datetime(2024, 7, 1)
    later = datetime(2025, 7, 1)
    items = spark.createDataFrame(
        [(n, n, now, "Ann", "30", *[None] * 4) for n in (1, 2)], schemas.INTAKE_FEED
    )
    # The chat messages are synthetic test data.
    non_decision = (1, 1, "Kim", now, now, "Will look later", "urgent", None)
    edit = (2, 1, "Kim", later, later, "Approved", "High", None)
    tied_approval = (3, 1, "Lou", later, later, "Approved", None, None)

    def read_gate_partition(gate: str):
        folder = current_folder(spark, f"{tmp_path}/results")
        return spark.read.parquet(f"{folder}/gate={gate}").select(
            "item_id", "status", "urgency_flag"
        )

    apply_decisions_and_publish(
        triage(items),
        spark.createDataFrame([non_decision], schemas.REVIEW_MESSAGES),
        str(tmp_path),
    )
    assert_rows_equal(
        read_gate_partition("pending"), [(1, "pending", "Low"), (2, "pending", "Low")]
    )
    messages = spark.createDataFrame(
        [tied_approval, non_decision, edit], schemas.REVIEW_MESSAGES
    )
    apply_decisions_and_publish(triage(items), messages, str(tmp_path))
    assert_rows_equal(read_gate_partition("pending"), [(2, "pending", "Low")])
    assert_rows_equal(read_gate_partition("released"), [(1, "edited", "High")])
    released = (
        read_output(spark, f"{tmp_path}/results").where("gate = 'released'").first()
    )
    assert (released.client_name, released.rationale) == (
        "Ann",
        triage(items).first().rationale,
    )
