"""Tests for the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import re

import pytest

from leadloom.plans.catalogue import PLANS


@pytest.fixture
def explain(spark, sample_dir, capsys):
    def get_physical_plan(name: str) -> str:
        PLANS[name].run(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_enrichment_does_not_shuffle_deals(explain):
    plan = explain("enrich_deals")
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE)) == 2
    assert not re.search(r"\bExchange", plan)


def test_enrichment_uses_salted_join_when_dimensions_cannot_be_broadcast(
    explain, no_broadcasts
):
    plan = explain("enrich_deals")
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(sales_agent#\d+, _salt", plan)


def test_metric_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain("kpi_monthly_win_rate")
    assert re.search(r"PushedFilters: .*In\(deal_stage, \[Lost,Won\]\)", plan)
    assert (
        "ReadSchema: struct<sales_agent:string,product:string,deal_stage:string,close_date:date>"
        in plan
    )


def test_usage_report_prunes_raw_response_column(explain):
    assert "raw_response" not in explain("model_usage_report")


def test_reply_is_parsed_once_even_when_filtered(explain):
    plan = explain("triage_vocabulary_check")
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)


def test_top_accounts_applies_partial_limit_before_shuffle(explain):
    assert re.search(r"row_number\(\), 10, Partial", explain("top_accounts_by_region"))


@pytest.mark.parametrize(
    "name", ["account_repeat_wins", "account_revenue_concentration", "review_queue"]
)
def test_large_ordered_groups_are_shuffled_by_slice(explain, name):
    main_plan = explain(name).partition("===== Subqueries =====")[0]
    last_shuffle = re.findall(r"Arguments: (.*), ENSURE_REQUIREMENTS", main_plan)[-1]
    assert "_slice" in last_shuffle


def test_python_udf_receives_only_rejected_replies_near_size_limit(explain):
    plan = explain("validate_responses")
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)
    (udf_call,) = re.findall(
        r"^\(\d+\) ArrowEvalPython\n.*\nArguments: (.*)", plan, re.MULTILINE
    )
    assert re.search(
        r"CASE WHEN \(\(_is_rejected#\d+ AND \(octet_length\(raw_response#\d+\) >= 990",
        udf_call,
    )


def test_validated_replies_are_materialized_before_lookup_join(explain, no_broadcasts):
    assert "from_json(" not in explain("reply_content_checks")


@pytest.mark.parametrize(
    "name",
    [
        "normalize_profiles",
        "render_prompts",
        "open_deals_by_day",
        "sweep_snapshot_diff",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(explain, name):
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", explain(name))
