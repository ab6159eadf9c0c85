"""Tests that loads and merges are idempotent and order-independent."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.cli import main
from leadloom.intake.leads import LeadTable
from leadloom.intake.profiles import union_feed_and_sweeps
from leadloom.operators.batches import split_by_time
from leadloom.plans.catalogue import PLANS
from leadloom.sales.changes import DealStateTable, MonthlyKpis
from leadloom.sales.ingest import DealUploads
from leadloom.sources.stores import BatchLog, KeyedTable
from leadloom.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_deal_merge_handles_out_of_order_and_duplicate_changes(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    state_table = DealStateTable(spark, str(tmp_path))
    state_table.load(tables["deals"])
    batches = split_by_time(tables["deal_changes"], "changed_at", 3)
    for batch_id, changes_df in enumerate([*reversed(batches), tables["deal_changes"]]):
        state_table.merge(batch_id, changes_df)
    assert state_table.movements(3).isEmpty()
    assert_matches_sql(state_table.current(), PLANS["merge_deal_changes"].sql, odd_dir)


def test_merge_updates_only_affected_months(spark, tmp_path):
    def make_deal_fields(month: int) -> tuple:
        return None, None, None, "Won", None, date(2024, month, 1), Decimal(10)

    monthly_kpis = MonthlyKpis(spark, str(tmp_path))
    now = datetime(2024, 7, 1)
    monthly_kpis.load(
        spark.createDataFrame(
            [("moved", *make_deal_fields(1)), ("kept", *make_deal_fields(2))],
            schemas.DEALS,
        )
    )
    for _ in range(2):
        monthly_kpis.merge(
            0,
            spark.createDataFrame(
                [(1, "moved", now, now, False, *make_deal_fields(3))],
                schemas.DEAL_CHANGES,
            ),
        )
    assert_rows_equal(
        monthly_kpis.table.changed_by(0).select("close_month"),
        [("2024-01",), ("2024-03",)],
    )
    assert_rows_equal(
        monthly_kpis.current(),
        [(month, 1, 1, 100.0, 10) for month in ("2024-02", "2024-03")],
    )


def test_small_batch_uses_one_lookup_and_prunes_snapshot_files(
    spark, odd_dir, tmp_path, opened_files, monkeypatch
):
    tables = Tables(spark, odd_dir)
    monthly_kpis = MonthlyKpis(spark, str(tmp_path))
    lookups = []
    monthly_kpis.load(tables["deals"])
    changes = (
        tables["deal_changes"]
        .join(tables["deals"], "opportunity_id", "left_semi")
        .take(1)
    )
    original_versions = KeyedTable.versions
    monkeypatch.setattr(
        KeyedTable,
        "versions",
        lambda table, keys: lookups.append(table) or original_versions(table, keys),
    )
    monthly_kpis.merge(
        0,
        spark.createDataFrame(
            changes, tables["deal_changes"].select(*changes[0].asDict()).schema
        ),
    )
    assert len(lookups) == 1
    assert sum("/deals/snapshots/" in file for file in opened_files) == 1
    assert len(list(tmp_path.glob("deals/snapshots/**/*.parquet"))) == 8


def test_lead_upsert_handles_out_of_order_and_duplicate_batches(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    lead_table = LeadTable(spark, str(tmp_path))
    early_df, middle_df, late_df = split_by_time(
        union_feed_and_sweeps(tables["intake_feed"], tables["intake_sweeps"]),
        "read_at",
        3,
    )
    for batch_df in (late_df, early_df, middle_df, early_df):
        lead_table.merge(batch_df)
    assert_matches_sql(
        lead_table.current(), PLANS["upsert_current_triage"].sql, odd_dir
    )


def test_upload_load_is_idempotent_and_records_quarantine_reasons(
    spark, odd_dir, tmp_path, no_broadcasts
):
    lines_df = Tables(spark, odd_dir)["deal_csv_lines"]
    uploads = DealUploads(spark, str(tmp_path))
    for batch_df in (lines_df.where("line_no < 10"), lines_df):
        uploads.load(batch_df)
    main(["load-uploads", f"{odd_dir}/deal_csv_lines.parquet", str(tmp_path)])
    assert_matches_sql(uploads.statuses(), PLANS["ingest_deal_csv"].sql, odd_dir)
    expected_reasons = {
        ",,,,,,,,": "more fields than the header",
        'i,"cut off': "broken quoting",
        "q,Ada": "no readable header",
    }
    quarantined_df = uploads.quarantine.read().where(
        F.col("line_text").isin(*expected_reasons)
    )
    assert_rows_equal(
        quarantined_df.select("line_text", "reason"), expected_reasons.items()
    )


def test_upload_is_parsed_once_for_both_output_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_files = []
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda table, batch_id, df: input_files.append(df.inputFiles()),
    )
    DealUploads(spark, str(tmp_path)).load(Tables(spark, odd_dir)["deal_csv_lines"])
    assert input_files[0] == input_files[1] and not any(
        "deal_csv_lines" in file for file in input_files[0]
    )
