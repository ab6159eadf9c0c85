"""Audits of the model's logged replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.inference import audits
from leadloom.intake.profiles import union_feed_and_sweeps, deduplicate_items
from leadloom.intake.rules import INSTRUMENTS, triage
from leadloom.plans import sql
from leadloom.sources.tables import Tables
from leadloom.streaming.monitoring import ModelHealth
from leadloom.workspace import new_run_dir

_ALL_ITEMS = f"(SELECT DISTINCT * FROM {sql.READINGS})"


def _all_items(tables: Tables) -> DataFrame:
    return union_feed_and_sweeps(
        deduplicate_items(tables["intake_feed"]), tables["intake_sweeps"]
    )


def triage_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hallucinated or misspelled instrument names, which schema validation does not catch."""
    return audits.check_vocabulary(Tables(spark, data_dir)["model_replies"])


TRIAGE_VOCABULARY_CHECK_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT reply_id, item_id,
    [name FOR name, place IN recommended_instruments
     IF name NOT IN {INSTRUMENTS} AND list_position(recommended_instruments, name) = place] AS unknown_instruments,
    len(unknown_instruments) = 0 AS in_vocabulary
FROM replies WHERE is_valid
"""


def reply_content_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check valid replies for a matching client name, 1-3 sentences and a non-empty list of unique instruments."""
    tables = Tables(spark, data_dir)
    return audits.check_content(tables["model_replies"], tables["intake_feed"])


REPLY_CONTENT_CHECKS_SQL = rf"""
WITH {sql.VALIDATED_REPLIES}
SELECT reply_id, item_id,
    coalesce(lower({sql.trim_sql("client_name")}) = lower({sql.trim_sql("name")}), false) AS name_matches,
    len([piece FOR piece IN regexp_extract_all(rationale, '(?s).*?([.?!][\t-\r ]|$)') IF {sql.trim_sql("piece")} <> ''])
        ::INTEGER AS sentences,
    len(recommended_instruments)::INTEGER AS instruments,
    (instruments - len(list_distinct(recommended_instruments)))::INTEGER AS repeated_instruments,
    name_matches AND sentences BETWEEN 1 AND 3 AND instruments > 0 AND repeated_instruments = 0 AS passes
FROM replies JOIN {sql.FEED_ITEMS} USING (item_id) WHERE is_valid
"""


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model-assigned urgency with rule-based urgency for each model version."""
    tables = Tables(spark, data_dir)
    return audits.rule_agreement_report(
        tables["model_replies"], triage(_all_items(tables))
    )


MODEL_RULE_AGREEMENT_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT model_name, items.urgency_flag AS rule_urgency, replies.urgency_flag AS model_urgency, count(*) AS replies,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, items.urgency_flag) AS share
FROM replies JOIN {sql.triage_sql(_ALL_ITEMS)} AS items USING (item_id) WHERE is_valid
GROUP BY model_name, rule_urgency, model_urgency
"""


def model_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether repeated triage of an unchanged profile produced consistent recommendations."""
    tables = Tables(spark, data_dir)
    return audits.consistency_report(tables["model_replies"], _all_items(tables))


MODEL_CONSISTENCY_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT row_number, min(item_id) AS first_item_id, count(*) AS answers, count(DISTINCT urgency_flag) AS urgencies,
    count(DISTINCT list_sort(list_distinct(recommended_instruments))) AS instrument_sets,
    urgencies = 1 AND instrument_sets = 1 AS is_consistent
FROM {_ALL_ITEMS} JOIN answers USING (item_id)
GROUP BY row_number, {sql.CELLS} HAVING count(*) > 1
"""


def model_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily model calls, failures, token usage and latency to track the cost of sweeps and retries."""
    tables = Tables(spark, data_dir)
    intake_df = union_feed_and_sweeps(tables["intake_feed"], tables["intake_sweeps"])
    return audits.usage_report(tables["model_replies"], intake_df)


MODEL_USAGE_REPORT_SQL = """
SELECT requested_at::DATE AS call_date, model_name,
    CASE WHEN item_id IN (SELECT item_id FROM intake_feed) THEN 'feed'
         WHEN item_id IN (SELECT item_id FROM intake_sweeps) THEN 'sweep' ELSE 'unknown' END AS origin,
    count(*) AS calls, count(DISTINCT item_id) AS items, count(*) FILTER (attempt > 1) AS retries,
    count(error_message) AS failed, coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
    sum(if(attempt > 1, coalesce(prompt_tokens, 0)::BIGINT + coalesce(completion_tokens, 0), 0))::BIGINT
        AS retry_tokens,
    avg(latency_ms) AS avg_latency_ms
FROM (SELECT DISTINCT * FROM model_replies)
GROUP BY call_date, model_name, origin
"""


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor model failure and invalid-reply rates over one-hour sliding windows to detect outages."""
    return ModelHealth(spark, new_run_dir(spark, "model-health")).drain(
        Tables(spark, data_dir)
    )


STREAM_MODEL_HEALTH_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT time_bucket(INTERVAL 15 MINUTES, requested_at) - to_minutes(minutes_back) AS window_start, model_name,
    count(*) AS calls, count(error_message) AS failed,
    count(*) FILTER (error_message IS NULL AND NOT is_valid) AS invalid, (failed + invalid) / count(*) AS bad_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM replies)
GROUP BY window_start, model_name
"""
