"""Plans for lawyer review of the triage results for polled items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.inference import review
from leadloom.inference.backends import ReplayBackend
from leadloom.intake import approvals
from leadloom.intake.profiles import deduplicate_items
from leadloom.intake.rules import triage
from leadloom.plans import sql
from leadloom.sources.tables import Tables
from leadloom.streaming.monitoring import ReviewDeadlines
from leadloom.workspace import new_run_dir

_VERDICTS = f"""
verdicts AS (
    SELECT *, if(edited_urgency IN ('High', 'Medium', 'Low'), edited_urgency, NULL) AS new_urgency,
        CASE WHEN edited_instruments IS NOT NULL OR new_urgency IS NOT NULL THEN 'edited'
             WHEN lower({sql.trim_sql("message_text")}) = 'approved' THEN 'approved' END AS verdict
    FROM review_messages WHERE verdict IS NOT NULL
),
decisions AS (FROM verdicts QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sent_at, message_id) = 1)"""


def _proposals(tables: Tables) -> DataFrame:
    return triage(deduplicate_items(tables["intake_feed"]))


def approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first lawyer approval or edit to each triage result, leaving undecided results pending."""
    tables = Tables(spark, data_dir)
    results = approvals.apply_decisions_and_publish(
        _proposals(tables), tables["review_messages"], new_run_dir(spark, "gate")
    )
    return results.drop("client_name", "rationale")


APPROVAL_GATE_SQL = f"""
WITH {_VERDICTS}
SELECT item_id, row_number, coalesce(verdict, 'pending') AS status, reviewer, sent_at AS decided_at,
    coalesce(edited_instruments, recommended_instruments) AS recommended_instruments,
    coalesce(new_urgency, urgency_flag) AS urgency_flag
FROM {sql.triage_sql(sql.FEED_ITEMS)} LEFT JOIN decisions USING (item_id)
"""


def model_results_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate model advice on lawyer review and flag decisions that differ from the model or rule-based advice."""
    tables = Tables(spark, data_dir)
    backend = ReplayBackend(tables["model_replies"])
    run_dir = new_run_dir(spark, "model-gate")
    return review.gate_model_advice(
        tables["intake_feed"], tables["review_messages"], backend, run_dir
    )


def _as_set_sql(list_expr: str) -> str:
    return f"list_sort(list_distinct({list_expr}))"


def _proposal_changed_sql(table_alias: str) -> str:
    instruments = f"{table_alias}.recommended_instruments"
    return f"""if(verdict IS NULL, NULL, coalesce(new_urgency <> {table_alias}.urgency_flag, false)
        OR {_as_set_sql(f"coalesce(edited_instruments, {instruments})")} <> {_as_set_sql(instruments)})"""


_ADVICE = f"""{sql.VALIDATED_REPLIES}, {_VERDICTS},
advice AS (
    FROM calls WHERE is_valid AND attempt IN (1, 2) QUALIFY attempt = min(attempt) OVER (PARTITION BY item_id)
)"""

MODEL_RESULTS_APPROVAL_SQL = f"""
WITH {_ADVICE}
SELECT by_rules.item_id, row_number, if(is_valid, coalesce(verdict, 'pending'), 'invalid') AS status, reviewer,
    sent_at AS decided_at, advice.client_name,
    coalesce(edited_instruments, advice.recommended_instruments) AS recommended_instruments, rationale,
    coalesce(new_urgency, advice.urgency_flag) AS urgency_flag,
    {_proposal_changed_sql("advice")} AS model_changed, {_proposal_changed_sql("by_rules")} AS rules_changed
FROM {sql.triage_sql(sql.FEED_ITEMS)} AS by_rules
LEFT JOIN advice ON advice.item_id = by_rules.item_id
LEFT JOIN decisions ON decisions.item_id = advice.item_id
"""


def instrument_edit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model version by the instruments that lawyers keep, remove or add."""
    tables = Tables(spark, data_dir)
    return review.instrument_edit_report(
        tables["intake_feed"], tables["model_replies"], tables["review_messages"]
    )


INSTRUMENT_EDIT_REPORT_SQL = f"""
WITH {_ADVICE},
cases AS (
    SELECT model_name, count(*) OVER (PARTITION BY model_name) AS decided, recommended_instruments AS proposed,
        {_as_set_sql("coalesce(edited_instruments, recommended_instruments)")} AS settled
    FROM advice JOIN decisions USING (item_id) SEMI JOIN intake_feed USING (item_id)
)
SELECT model_name, instrument, decided, count(*) FILTER (instrument IN proposed AND instrument IN settled) AS kept,
    count(*) FILTER (instrument NOT IN settled) AS removed, count(*) FILTER (instrument NOT IN proposed) AS added,
    kept / nullif(kept + removed, 0) AS precision, kept / nullif(kept + added, 0) AS recall
FROM (SELECT *, unnest(list_distinct(proposed || settled)) AS instrument FROM cases)
GROUP BY model_name, instrument, decided
"""


def lead_advice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each current lead has lawyer-released advice for its latest profile, or where it is blocked."""
    tables = Tables(spark, data_dir)
    return review.advice_coverage(
        tables["intake_feed"],
        tables["intake_sweeps"],
        tables["model_replies"],
        tables["review_messages"],
    )


LEAD_ADVICE_COVERAGE_SQL = f"""
WITH {_ADVICE},
leads AS (SELECT row_number, swept_at, [{sql.CELLS}] AS standing FROM {sql.LATEST_SWEEP}),
ranked AS (
    SELECT row_number, item_id, read_at, origin = 'feed' AND verdict IS NOT NULL AS is_released,
        [{sql.CELLS}] IS NOT DISTINCT FROM standing AS is_current,
        CASE WHEN is_released THEN if(is_current, 1, 2) WHEN is_current THEN if(origin = 'feed', 3, 4) END AS step,
        coalesce(if(is_released, new_urgency, NULL), urgency_flag) AS urgency_flag
    FROM {sql.READINGS} JOIN leads USING (row_number) JOIN advice USING (item_id) LEFT JOIN decisions USING (item_id)
    WHERE read_at <= swept_at AND step IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_number ORDER BY step, read_at DESC, item_id DESC) = 1
)
SELECT row_number, coalesce(['released', 'outdated', 'awaiting_review', 'sweep_only'][step], 'untriaged') AS status,
    item_id, urgency_flag
FROM leads LEFT JOIN ranked USING (row_number)
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads awaiting a lawyer's decision, most urgent first, then oldest first."""
    tables = Tables(spark, data_dir)
    return approvals.review_queue(_proposals(tables), tables["review_messages"])


REVIEW_QUEUE_SQL = f"""
WITH {_VERDICTS}
SELECT row_number() OVER (ORDER BY list_position(['High', 'Medium', 'Low'], urgency_flag), polled_at, item_id)
        AS position,
    item_id, row_number, polled_at, urgency_flag
FROM {sql.triage_sql(sql.FEED_ITEMS)} ANTI JOIN verdicts USING (item_id)
"""


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lawyer's turnaround time and edit count for triage results."""
    tables = Tables(spark, data_dir)
    return approvals.review_turnaround(tables["intake_feed"], tables["review_messages"])


REVIEW_TURNAROUND_SQL = f"""
WITH {_VERDICTS}
SELECT reviewer, count(*) AS decisions, count(*) FILTER (verdict = 'edited') AS edits,
    quantile_cont(epoch(sent_at - polled_at), 0.5) AS median_wait_s,
    quantile_cont(epoch(sent_at - polled_at), 0.9) AS p90_wait_s
FROM {sql.FEED_ITEMS} JOIN decisions USING (item_id) GROUP BY reviewer
"""


def stream_review_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lead and reply streams to completion and return items with no lawyer decision within 24 hours."""
    job = ReviewDeadlines(spark, new_run_dir(spark, "deadlines"))
    job.drain(Tables(spark, data_dir))
    job.close()
    return job.read()


STREAM_REVIEW_DEADLINE_SQL = f"""
WITH {_VERDICTS}
SELECT *
FROM (SELECT item_id, row_number, polled_at, polled_at + INTERVAL 24 HOURS AS deadline FROM {sql.FEED_ITEMS}) AS items
ANTI JOIN verdicts ON verdicts.item_id = items.item_id AND sent_at BETWEEN polled_at AND deadline
"""


def triage_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% audit sample of polled items, stratified by urgency."""
    return approvals.sample_for_audit(_proposals(Tables(spark, data_dir)))
