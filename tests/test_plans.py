"""Tests comparing each plan's output with its reference SQL query."""

from __future__ import annotations

from functools import partial

import pytest

from leadloom.cli import main
from leadloom.plans.catalogue import PLANS
from leadloom.sources.outputs import read_output
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables

WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def check_plan(session, name: str, data_dir: str, broadcast_limit: str = "10m") -> None:
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    assert_matches_sql(PLANS[name].run(session, data_dir), PLANS[name].sql, data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(side_by_side, sample_dir, name):
    side_by_side(partial(check_plan, data_dir=sample_dir))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    side_by_side, odd_dir, name
):
    side_by_side(partial(check_plan, data_dir=odd_dir, broadcast_limit="-1"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(side_by_side, empty_dir, name):
    side_by_side(partial(check_plan, data_dir=empty_dir))


@pytest.mark.parametrize("name", [name for name in PLANS if name not in WITH_SQL])
def test_plans_without_sql_handle_empty_tables(spark, empty_dir, name):
    assert not any(
        value for row in PLANS[name].run(spark, empty_dir).collect() for value in row
    )


def test_cli_lists_plans_and_writes_result(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    main(["run", "kpi_headline", odd_dir, str(tmp_path)])
    assert_matches_sql(
        read_output(spark, str(tmp_path)), PLANS["kpi_headline"].sql, odd_dir
    )


def test_cli_passes_dates_only_to_plans_that_accept_them(spark, odd_dir, tmp_path):
    main(["run", "open_deal_aging", odd_dir, str(tmp_path), "--as-of", "2025-01-01"])
    reference_sql = PLANS["open_deal_aging"].sql.replace("2024-06-30", "2025-01-01")
    assert_matches_sql(read_output(spark, str(tmp_path)), reference_sql, odd_dir)
    with pytest.raises(SystemExit, match="takes no such date"):
        main(["run", "kpi_headline", odd_dir, str(tmp_path), "--as-of", "2025-01-01"])


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="No table at .*deals.parquet"):
        main(["run", "kpi_headline", str(tmp_path), str(tmp_path / "out")])
