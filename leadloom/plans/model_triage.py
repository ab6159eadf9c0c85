"""LLM triage plans. They replay logged replies and make no live model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.inference import batch
from leadloom.inference.backends import ReplayBackend
from leadloom.inference.calls import (
    ModelCalls,
    build_audit_trail,
    repair_logged_replies,
)
from leadloom.inference.prompts import build_profile_prompt, with_prompt
from leadloom.inference.validation import validate
from leadloom.intake.profiles import (
    FEED,
    SWEEP,
    union_feed_and_sweeps,
    deduplicate_items,
    get_latest_sweep,
)
from leadloom.operators.batches import split_by_time
from leadloom.operators.relational import named
from leadloom.plans import sql
from leadloom.schemas import get_extra_columns
from leadloom.sources.outputs import publish
from leadloom.sources.tables import Tables
from leadloom.streaming.intake import ModelTriage, ModelVersionTriage
from leadloom.workspace import new_run_dir


def _build_feed_requests(tables: Tables) -> DataFrame:
    return with_prompt(deduplicate_items(tables["intake_feed"].drop("polled_at")))


def _build_replay_model(tables: Tables) -> ModelCalls:
    return ModelCalls(
        ReplayBackend(tables["model_replies"]), new_run_dir(tables.spark, "calls")
    )


def fn_row_to_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a prompt from each raw sweep row, without normalization."""
    sweeps_df = Tables(spark, data_dir, whole_rows=True)["intake_sweeps"]
    prompt = build_profile_prompt(
        [named(col_name) for col_name in get_extra_columns(sweeps_df.columns)]
    )
    return sweeps_df.select("item_id", prompt.alias("prompt"))


FN_ROW_TO_PROMPT_SQL = f"SELECT item_id, {sql.PROMPT} AS prompt FROM intake_sweeps"


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the model prompt for each feed item."""
    return _build_feed_requests(Tables(spark, data_dir)).select(
        "item_id", "row_number", "prompt"
    )


RENDER_PROMPTS_SQL = f"SELECT item_id, row_number, {sql.PROMPT} AS prompt FROM {sql.profiles_sql(sql.FEED_ITEMS)}"


def model_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the model once per feed item and return the raw reply or error."""
    calls = _build_replay_model(Tables(spark, data_dir)).send(
        render_prompts(spark, data_dir)
    )
    return calls.select("item_id", "row_number", "raw_response", "error_message")


MODEL_INFER_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT item_id, row_number, raw_response, if(reply_id IS NULL, 'no reply', error_message) AS error_message
FROM {sql.FEED_ITEMS} LEFT JOIN (FROM calls WHERE attempt = 1) USING (item_id)
"""


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate logged replies against the reply schema and parse the valid ones."""
    replies = (
        Tables(spark, data_dir)["model_replies"]
        .select("reply_id", "item_id", "raw_response")
        .distinct()
    )
    return validate(replies).select(
        "reply_id", "item_id", "is_valid", "errors", "output.*"
    )


VALIDATE_RESPONSES_SQL = f"""
WITH {sql.VALIDATED_REPLIES} SELECT reply_id, item_id, is_valid, errors, {sql.RESULT_FIELDS} FROM replies
"""


def repair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each invalid first attempt once and report whether the reply was repaired."""
    tables = Tables(spark, data_dir)
    return repair_logged_replies(tables["model_replies"], _build_replay_model(tables))


REPAIR_RESPONSES_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT item_id, first_reply_id, reply_id AS retry_reply_id,
    CASE is_valid WHEN true THEN 'repaired' WHEN false THEN 'still_invalid' ELSE 'no_reply' END AS outcome,
    {sql.RESULT_FIELDS}
FROM (SELECT item_id, reply_id AS first_reply_id FROM calls WHERE attempt = 1 AND NOT is_valid)
LEFT JOIN (FROM calls WHERE attempt = 2) USING (item_id)
"""


def inference_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an audit trail of all model calls for feed items: input, prompt, raw reply and parsed result."""
    tables = Tables(spark, data_dir)
    audit_df = publish(
        build_audit_trail(
            _build_replay_model(tables).ask(_build_feed_requests(tables))
        ),
        new_run_dir(spark, "evidence"),
    )
    return audit_df.select(
        "item_id", "attempt", "row_number", "input", "prompt", "raw_response", "output"
    )


INFERENCE_EVIDENCE_SQL = rf"""
WITH {sql.VALIDATED_REPLIES},
first_requests AS (
    SELECT item_id, 1 AS attempt, row_number, input, {sql.PROMPT} AS prompt
    FROM {sql.profiles_sql(f"(SELECT *, struct_pack({sql.CELLS}) AS input FROM {sql.FEED_ITEMS})")}
),
second_requests AS (
    SELECT item_id, 2, row_number, input,
        prompt || E'\n\n' || coalesce(
            E'Your last reply was:\n' || raw_response || E'\nIt failed these checks: '
                || array_to_string(errors, ', ') || '.',
            'Your last reply did not arrive.'
        ) || E'\n\nReply again with one valid JSON object only.'
    FROM first_requests LEFT JOIN calls USING (item_id, attempt) WHERE is_valid IS NOT true
)
SELECT requests.*, raw_response, if(is_valid, struct_pack({sql.RESULT_FIELDS}), NULL) AS output
FROM (FROM first_requests UNION ALL FROM second_requests) AS requests LEFT JOIN calls USING (item_id, attempt)
"""


def _last_call_sql(items: str, columns: str) -> str:
    """Build SQL selecting ``columns`` from ``items`` with each item's final result after at most two attempts."""
    return f"""
WITH {sql.VALIDATED_REPLIES}
SELECT {columns}, attempt AS attempts, coalesce(is_valid, false) AS is_valid, {sql.RESULT_FIELDS}
FROM (SELECT *, if(item_id IN (SELECT item_id FROM calls WHERE attempt = 1 AND is_valid), 1, 2) AS attempt FROM {items})
LEFT JOIN calls USING (item_id, attempt)
"""


def triage_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch triage on the latest snapshot: normalize, call the model, validate, retry once and write results."""
    tables = Tables(spark, data_dir)
    backend = ReplayBackend(tables["model_replies"])
    return batch.triage_with_model(
        get_latest_sweep(tables["intake_sweeps"]),
        new_run_dir(spark, "model-triage"),
        backend,
    )


TRIAGE_WITH_MODEL_SQL = _last_call_sql(sql.LATEST_SWEEP, "row_number, item_id")


def stream_triage_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming triage on feed and sweep rows: normalize, call the model, validate and retry once."""
    tables = Tables(spark, data_dir)
    return ModelTriage(
        spark,
        new_run_dir(spark, "model-triage"),
        ReplayBackend(tables["model_replies"]),
    ).drain(tables)


STREAM_TRIAGE_WITH_MODEL_SQL = _last_call_sql(
    sql.READINGS, "origin, item_id, row_number"
)


def stream_model_triage_deduplicated(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Run streaming triage on time-ordered batches, deduplicating by row version to avoid redundant model calls."""
    tables = Tables(spark, data_dir)
    landing = Tables(spark, new_run_dir(spark, "landing"))
    job = ModelVersionTriage(
        spark,
        new_run_dir(spark, "model-versions"),
        ReplayBackend(tables["model_replies"]),
    )
    intake_df = union_feed_and_sweeps(tables["intake_feed"], tables["intake_sweeps"])
    for batch_df in split_by_time(intake_df, "read_at", deliveries):
        for origin, table, time_col in (
            (FEED, "intake_feed", "polled_at"),
            (SWEEP, "intake_sweeps", "swept_at"),
        ):
            source_df = (
                batch_df.where(batch_df.origin == origin)
                .drop("origin")
                .withColumnRenamed("read_at", time_col)
            )
            source_df.write.mode("append").parquet(landing.path(table))
        job.drain(landing)
    return job.read()


_FIRST_READINGS = f"""(
    FROM {sql.READINGS}
    QUALIFY row_number() OVER (PARTITION BY row_number, {sql.CELLS} ORDER BY read_at, origin, item_id) = 1
)"""
STREAM_MODEL_TRIAGE_DEDUPLICATED_SQL = _last_call_sql(
    _FIRST_READINGS, "origin, item_id, row_number, read_at"
)
