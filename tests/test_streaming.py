"""The always-on jobs give the same result however their input arrives and however often they stop."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from leadloom import schemas
from leadloom.cli import main
from leadloom.inference.backends import ClientBackend, ReplayBackend
from leadloom.inference.clients import Completion
from leadloom.plans.catalogue import PLANS
from leadloom.sources.stores import TotalsTable
from leadloom.sources.tables import Tables
from leadloom.streaming import intake, monitoring, sales
from tests.comparing import assert_rows_equal, run_sql
from tests.odd_tables import generate_edge_case_rows, write_rows

ROWS = generate_edge_case_rows()
INTAKE_TABLES = ("intake_feed", "intake_sweeps")
# Each job with the tables that it streams and the plan whose SQL states its final result.
JOBS = [
    (intake.RawIntake, ("intake_feed",), "stream_intake_feed"),
    (intake.RuleTriage, INTAKE_TABLES, "stream_triage"),
    (intake.SweepTriage, ("intake_sweeps",), "scheduled_sweep"),
    (intake.VersionTriage, INTAKE_TABLES, "stream_triage_deduplicated"),
    (intake.AuditTrail, ("intake_feed",), "audit_trail_sink"),
    (intake.CurrentLeads, INTAKE_TABLES, "upsert_current_triage"),
    (intake.ModelTriage, INTAKE_TABLES, "stream_triage_with_model"),
    (monitoring.ModelHealth, ("model_replies",), "stream_model_health"),
    (
        monitoring.ReviewDeadlines,
        ("intake_feed", "review_messages"),
        "stream_review_deadline",
    ),
    (sales.LiveDeals, ("deal_changes",), "merge_deal_changes"),
    (sales.LiveFunnel, ("deal_changes",), "stream_stage_volume"),
    (sales.LiveMonthlyKpis, ("deal_changes",), "incremental_kpi_refresh"),
    (sales.RegionalKpis, ("deals",), "stream_regional_kpis"),
]


@pytest.fixture
def landing(spark, tmp_path):
    return Tables(spark, str(tmp_path / "landing"))


def write_landing_file(landing: Tables, table: str, rows: list[tuple]) -> None:
    folder = Path(landing.path(table))
    write_rows(
        folder / f"{len(list(folder.glob('*')))}.parquet", schemas.TABLES[table], rows
    )


def remove_last_commit(folder: Path) -> None:
    """Leave the checkpoint as a stop would after a batch was stored but before that was recorded."""
    last = max(folder.glob("checkpoint/commits/[0-9]"))
    for file in last.parent.glob(f"*{last.name}*"):
        file.unlink()


def assert_final_output_matches(job, plan: str, odd_dir: str) -> None:
    columns, expected = run_sql(
        f"SELECT COLUMNS(lambda name: name <> 'batch_id') FROM ({PLANS[plan].sql})",
        odd_dir,
    )
    assert_rows_equal(job.read().select(*columns), expected)


def check_restarts(
    spark, job_type: type, sources: tuple[str, ...], plan: str, odd_dir: str, root: Path
) -> None:
    folder = root / job_type.__name__
    static = Tables(spark, odd_dir)
    landing = Tables(spark, f"{folder}-landing")
    extras = {
        intake.ModelTriage: [ReplayBackend(static["model_replies"])],
        sales.RegionalKpis: [static["sales_teams"]],
    }

    def restarted():
        return job_type(spark, str(folder), *extras.get(job_type, []))

    if "deals" not in sources:
        write_landing_file(landing, "deals", ROWS["deals"])
    for part in range(3):
        for table in sources:
            write_landing_file(landing, table, ROWS[table][part::3])
        restarted().drain(landing)
        if part == 1:
            remove_last_commit(folder)
    job = restarted()
    job.drain(landing)
    if job_type is monitoring.ReviewDeadlines:
        job.close()
    assert_final_output_matches(job, plan, odd_dir)


@pytest.mark.parametrize(
    ("job_type", "sources", "plan"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_shuffled_arrivals_restarts_and_replays(
    side_by_side, odd_dir, tmp_path, job_type, sources, plan
):
    side_by_side(partial(check_restarts, odd_dir=odd_dir, root=tmp_path))


def test_a_stop_between_the_ledger_and_its_summary_loses_nothing(
    spark, odd_dir, landing, tmp_path, monkeypatch
):
    write_landing_file(landing, "deals", ROWS["deals"])
    write_landing_file(landing, "deal_changes", ROWS["deal_changes"])
    job = sales.LiveFunnel(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(TotalsTable, "add")
        job.drain(landing)
    assert job.read().count() > 0
    job.drain(landing)
    assert_final_output_matches(job, "stream_stage_volume", odd_dir)


def test_a_running_job_picks_up_new_files_and_keeps_its_state_on_disk(
    spark, landing, tmp_path
):
    first, second = sorted(set(ROWS["intake_feed"]))[:2]
    write_landing_file(landing, "intake_feed", [first, first])
    trail = intake.AuditTrail(spark, str(tmp_path / "job"))
    query = trail.start(landing, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_landing_file(landing, "intake_feed", [first, second])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        trail.read().select("item_id", "batch_id"), [(first[0], 0), (second[0], 1)]
    )
    settings = json.loads(
        (tmp_path / "job/checkpoint/offsets/0").read_text().splitlines()[1]
    )["conf"]
    assert "RocksDB" in settings["spark.sql.streaming.stateStore.providerClass"]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_alerts_follow_the_clock_and_a_late_arrival_withdraws_one(
    spark, landing, tmp_path
):
    job = monitoring.ReviewDeadlines(spark, str(tmp_path / "job"))

    def hour(number: int) -> datetime:
        return datetime(2024, 7, 1) + timedelta(hours=number)

    def overdue_after(
        polls: dict[int, int], approvals: list[tuple[int, int, int]]
    ) -> set[int]:
        write_landing_file(
            landing,
            "intake_feed",
            [(item, item, hour(at), *[None] * 6) for item, at in polls.items()],
        )
        # The approvals are made up for the test.
        messages = [
            (n, n, "Kim", hour(sent), hour(came), "Approved", None, None)
            for n, sent, came in approvals
        ]
        write_landing_file(landing, "review_messages", messages)
        return {row.item_id for row in job.drain(landing).collect()}

    assert overdue_after({1: 0, 2: 0, 3: 0}, [(3, 24, 24), (4, 24, 24)]) == set()
    assert overdue_after({4: 1, 5: 30}, []) == {1, 2}
    assert overdue_after({}, [(1, 23, 31), (2, 25, 31)]) == {2}
    job.close()
    assert {row.item_id for row in job.read().collect()} == {2, 5}


def test_the_command_line_drains_a_job_file_by_file(spark, odd_dir, landing, tmp_path):
    for table in INTAKE_TABLES:
        for part in range(2):
            write_landing_file(landing, table, ROWS[table][part::2])
    options = [
        "--drain",
        "--files-per-batch",
        "1",
        "--replay",
        f"{odd_dir}/model_replies.parquet",
    ]
    main(["stream", "model-triage", landing.folder, str(tmp_path / "job"), *options])
    job = intake.ModelTriage(spark, str(tmp_path / "job"), backend=None)
    assert job.accepted.batch_ids() == [0, 1]
    assert_final_output_matches(job, "stream_triage_with_model", odd_dir)


def test_the_command_line_passes_the_flag_reading_to_a_job(spark, landing, tmp_path):
    write_landing_file(
        landing,
        "intake_sweeps",
        [(1, 2, datetime(2024, 7, 8), "Ann", "30", None, None, None, "FALSE")],
    )
    main(
        [
            "stream",
            "sweep-triage",
            landing.folder,
            str(tmp_path / "job"),
            "--drain",
            "--flags",
            "truthy",
        ]
    )
    assert (
        intake.SweepTriage(spark, str(tmp_path / "job")).read().first().urgency_flag
        == "High"
    )


def test_a_batch_of_deadlines_opens_no_more_files_as_the_job_runs_on_and_leaves_no_tables(
    spark, landing, tmp_path, opened_files, monkeypatch
):
    for day in range(9):
        noon = datetime(2024, 7, 1 + day, 12)
        write_landing_file(
            landing,
            "intake_feed",
            [(10 * day + n, n, noon, *[None] * 6) for n in range(2)],
        )
        # The approvals are made up for the test.
        write_landing_file(
            landing,
            "review_messages",
            [(day, 10 * day, "Kim", noon, noon, "Approved", None, None)],
        )
    process = monitoring.ReviewDeadlines.process
    opened = []

    def counting(job, rows, batch_id):
        opened_files.clear()
        process(job, rows, batch_id)
        opened.append(sum("temporary-" not in file for file in opened_files))

    def temporary_tables() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("leadloom/temporary-*")
        )

    before = temporary_tables()
    monkeypatch.setattr(monitoring.ReviewDeadlines, "process", counting)
    options = ["--drain", "--close", "--files-per-batch", "1"]
    main(["stream", "review-deadlines", landing.folder, f"{tmp_path}/job", *options])
    assert len(opened) == 9 and 0 < opened[8] <= opened[3]
    assert temporary_tables() == before
    alerts = monitoring.ReviewDeadlines(spark, f"{tmp_path}/job").read()
    assert_rows_equal(alerts.select("item_id"), [(10 * day + 1,) for day in range(9)])


def test_the_model_gets_one_first_attempt_per_row_version_across_restarts(
    spark, landing, tmp_path
):
    def client(system_message: str, prompt: str) -> Completion:
        (
            tmp_path
            / f"{uuid.uuid4()}.{'retry' if 'Reply again' in prompt else 'first'}"
        ).touch()
        return Completion("a reply that is made up, and invalid")

    folder = tmp_path / "job"
    for part in range(2):
        for table in INTAKE_TABLES:
            write_landing_file(landing, table, ROWS[table][part::2])
        results = intake.ModelVersionTriage(
            spark, str(folder), ClientBackend(client, tasks=1)
        ).drain(landing)
        if part == 0:
            remove_last_commit(folder)
    versions = len(
        {(row[1], *row[3:]) for table in INTAKE_TABLES for row in ROWS[table]}
    )
    assert (
        results.count()
        == len(list(tmp_path.glob("*.first")))
        == len(list(tmp_path.glob("*.retry")))
        == versions
    )
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert (
        state.select("key.*").dtypes == [("identity", "binary")]
        and "string" not in state.schema.simpleString()
    )
