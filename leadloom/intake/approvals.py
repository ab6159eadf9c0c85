"""Approval workflow for triage results: no result is released until a lawyer approves or edits it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import seconds_between
from leadloom.functions.text import normalize_text
from leadloom.intake.rules import URGENCIES, urgency_rank
from leadloom.operators.ordered import with_window_columns, position
from leadloom.operators.quantiles import interpolated_quantile, ranked_histogram
from leadloom.operators.relational import first_per_key, require
from leadloom.operators.sampling import stratified_sample
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize

APPROVED = "approved"
EDITED = "edited"
PENDING = "pending"


def parse_verdicts(messages: DataFrame) -> DataFrame:
    """Return the chat messages that edit or approve an item, with their ``status``. Supports streaming input.

    An edit replaces the instruments or sets a valid urgency; an approval is the word "approved". All other messages
    are dropped.
    """
    urgency = F.when(F.col("edited_urgency").isin(*URGENCIES), F.col("edited_urgency"))
    is_edit = F.col("edited_instruments").isNotNull() | urgency.isNotNull()
    status = F.when(is_edit, EDITED).when(
        normalize_text("message_text") == "approved", APPROVED
    )
    return require(
        messages.withColumns({"edited_urgency": urgency, "status": status}),
        "item_id",
        "status",
    )


def get_first_verdicts(messages: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest verdict for each item, which is the one that takes effect."""
    verdicts = parse_verdicts(messages).select(
        "item_id", "message_id", "sent_at", "status", "reviewer", *columns
    )
    return first_per_key(verdicts, ["item_id"], ["sent_at", "message_id"])


def apply_decisions(
    proposals: DataFrame, messages: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Mark each triaged item as approved, edited or pending, and apply the lawyer's edits.

    ``extra_columns`` may reference the proposal's columns, ``edited_urgency`` and ``edited_instruments``.
    """
    return proposals.join(
        get_first_verdicts(messages, "edited_urgency", "edited_instruments"),
        "item_id",
        "left",
    ).select(
        "item_id",
        "row_number",
        F.coalesce("status", F.lit(PENDING)).alias("status"),
        "reviewer",
        F.col("sent_at").alias("decided_at"),
        "client_name",
        F.coalesce("edited_instruments", "recommended_instruments").alias(
            "recommended_instruments"
        ),
        "rationale",
        F.coalesce("edited_urgency", "urgency_flag").alias("urgency_flag"),
        *extra_columns,
    )


def is_released() -> Column:
    """Return whether a lawyer has approved or edited the result."""
    return F.col("status").isin(APPROVED, EDITED)


def apply_decisions_and_publish(
    proposals: DataFrame, messages: DataFrame, output_dir: str
) -> DataFrame:
    """Apply the lawyers' decisions and publish the results; see :func:`publish_by_review_status`."""
    return publish_by_review_status(apply_decisions(proposals, messages), output_dir)


def publish_by_review_status(results: DataFrame, output_dir: str) -> DataFrame:
    """Write reviewed results to ``<output_dir>/results/gate=released`` and the rest to ``gate=<status>``.

    All partitions come from a single write, so each result is always in exactly one of them. Returns all results.
    """
    gated = results.withColumn(
        "gate", F.when(is_released(), "released").otherwise(F.col("status"))
    )
    return publish(gated, f"{output_dir}/results", partition_by=("gate",)).drop("gate")


def review_queue(proposals: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the triaged items awaiting review, ranked by urgency and then by poll time, oldest first."""
    columns = ["item_id", "row_number", "polled_at", "urgency_flag"]
    reviewed_ids = parse_verdicts(messages).select("item_id").distinct()
    pending = materialize(
        proposals.select(*columns).join(reviewed_ids, "item_id", "left_anti")
    )
    ranked = pending.withColumn("priority", urgency_rank(F.col("urgency_flag")))
    queue = with_window_columns(
        ranked, keys=[], order=["priority", "polled_at", "item_id"], position=position()
    )
    return queue.select("position", *columns)


def review_turnaround(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each lawyer's decision and edit counts, and the exact median and 90th percentile wait times."""
    polls = feed.select("item_id", "polled_at").distinct()
    wait_seconds = seconds_between(F.col("polled_at"), F.col("sent_at"))
    wait_times = (
        get_first_verdicts(messages)
        .join(polls, "item_id")
        .withColumn("wait", wait_seconds)
    )
    return (
        ranked_histogram(
            wait_times,
            ["reviewer"],
            "wait",
            F.count_if(F.col("status") == EDITED).alias("edits"),
        )
        .groupBy("reviewer")
        .agg(
            F.sum("frequency").alias("decisions"),
            F.sum("edits").alias("edits"),
            interpolated_quantile("wait", 0.5).alias("median_wait_s"),
            interpolated_quantile("wait", 0.9).alias("p90_wait_s"),
        )
    )


def sample_for_audit(
    proposals: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of the distinct triaged items for audit, stratified by urgency."""
    items = materialize(proposals.select("item_id", "row_number", "urgency_flag"))
    return stratified_sample(items, "urgency_flag", "item_id", one_in, seed)
