"""Lawyer review of model advice: approval gating, evaluation metrics and lead coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.numbers import safe_divide
from leadloom.inference.backends import Backend
from leadloom.inference.calls import (
    ModelCalls,
    fingerprint_requests,
    get_final_attempts,
)
from leadloom.inference.prompts import with_prompt
from leadloom.inference.validation import get_logged_advice, filter_replies_for_items
from leadloom.intake.approvals import (
    apply_decisions,
    get_first_verdicts,
    is_released,
    publish_by_review_status,
)
from leadloom.intake.profiles import (
    FEED,
    union_feed_and_sweeps,
    deduplicate_items,
    get_latest_sweep,
    version_digest,
)
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, triage
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import last_per_key, require, union_all
from leadloom.schemas import LONG, TRIAGE_RESULT, build_schema
from leadloom.sources.outputs import publish
from leadloom.sources.stores import BatchLog
from leadloom.workspace import materialize, materialize_with_metrics

INVALID = "invalid"
ADVICE_SCHEMA = build_schema(item_id=LONG, output=TRIAGE_RESULT)
# Lead coverage statuses, ordered from best to worst.
COVERAGE_STATUSES = (
    "released",
    "outdated",
    "awaiting_review",
    "sweep_only",
    "untriaged",
)


def gate_model_advice(
    feed: DataFrame,
    messages: DataFrame,
    backend: Backend,
    output_dir: str,
    max_retries: int = 1,
    rules: TriageRules = DEFAULT_RULES,
) -> DataFrame:
    """Generate model advice for the polled items and release the results that a lawyer has approved or edited.

    Under ``output_dir``, ``results`` is partitioned into released, pending and invalid items, and ``edit_rates`` reports
    how many decisions changed the model's proposal and how many would have changed the rule-based one. ``advice``
    caches the proposals, so a rerun with more messages calls the model only for new items.
    """
    items = deduplicate_items(feed)
    rule_proposal = F.struct("urgency_flag", "recommended_instruments").alias(
        "by_rules"
    )
    proposals = (
        triage(items, rules)
        .select("item_id", "row_number", rule_proposal)
        .join(
            _get_or_generate_advice(items, backend, output_dir, max_retries, rules),
            "item_id",
        )
        .select("*", "output.*")
    )
    is_valid = F.col("output").isNotNull()
    change_flags = [
        _is_changed("output").alias("model_changed"),
        _is_changed("by_rules").alias("rules_changed"),
    ]
    invalid = proposals.where(~is_valid).select(
        "item_id", "row_number", F.lit(INVALID).alias("status")
    )
    review_results = apply_decisions(proposals.where(is_valid), messages, *change_flags)
    results = publish_by_review_status(union_all([review_results, invalid]), output_dir)
    publish(_edit_rates(results), f"{output_dir}/edit_rates")
    return results


def _get_or_generate_advice(
    items: DataFrame,
    backend: Backend,
    folder: str,
    max_retries: int,
    rules: TriageRules,
) -> DataFrame:
    advice_log = BatchLog(items.sparkSession, f"{folder}/advice", ADVICE_SCHEMA)
    new_requests = with_prompt(
        items.join(advice_log.read(), "item_id", "left_anti"), rules.flag_reading
    )
    requests, metrics = materialize_with_metrics(new_requests, count=F.count("*"))
    if metrics["count"]:
        model = ModelCalls(backend, f"{folder}/calls/{fingerprint_requests(requests)}")
        advice_log.append(
            advice_log.last_batch_id() + 1,
            get_final_attempts(model.ask(requests, max_retries)),
        )
    return advice_log.read().drop("batch_id")


def _instrument_set(instruments: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(instruments)))


def _is_changed(proposal_column: str) -> Column:
    """Return whether the decision changes the proposal's urgency or instrument set, or null if there is no decision."""
    urgency = F.col(f"{proposal_column}.urgency_flag")
    instruments = F.col(f"{proposal_column}.recommended_instruments")
    urgency_changed = F.coalesce("edited_urgency", urgency) != urgency
    instruments_changed = _instrument_set(
        F.coalesce("edited_instruments", instruments)
    ) != _instrument_set(instruments)
    return F.when(F.col("status").isNotNull(), urgency_changed | instruments_changed)


def _edit_rates(results: DataFrame) -> DataFrame:
    source_aggs = [
        F.struct(
            F.lit(source).alias("source"),
            F.count("*").alias("decided"),
            F.count_if(f"{source}_changed").alias("changed"),
        )
        for source in ("model", "rules")
    ]
    counts = (
        results.where(is_released())
        .agg(F.array(*source_aggs).alias("rates"))
        .select(F.inline("rates"))
    )
    return counts.withColumn("share", safe_divide(F.col("changed"), F.col("decided")))


def instrument_edit_report(
    feed: DataFrame, log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report how often lawyers kept, removed or added each instrument per model version, with precision and recall."""
    polled_ids = feed.select("item_id").distinct()
    verdicts = materialize(
        get_first_verdicts(messages, "edited_instruments").join(
            polled_ids, "item_id", "left_semi"
        )
    )
    reviewed_advice = (
        get_logged_advice(filter_replies_for_items(log, verdicts))
        .join(verdicts, "item_id")
        .select(
            "model_name",
            _instrument_set("recommended_instruments").alias("proposed"),
            _instrument_set(
                F.coalesce("edited_instruments", "recommended_instruments")
            ).alias("final"),
        )
    )
    # Also count every item under a null instrument to get each model's total in the same pass.
    instrument = F.explode(
        F.array_append(F.array_union("proposed", "final"), F.lit(None).cast("string"))
    )
    was_proposed, is_final = (
        F.array_contains(name, F.col("instrument")) for name in ("proposed", "final")
    )
    counts = materialize(
        reviewed_advice.withColumn("instrument", instrument)
        .groupBy("model_name", "instrument")
        .agg(
            F.count("*").alias("decided"),
            F.count_if(was_proposed & is_final).alias("kept"),
            F.count_if(~is_final).alias("removed"),
            F.count_if(~was_proposed).alias("added"),
        )
    )
    totals = counts.where(F.isnull("instrument")).select("model_name", "decided")
    true_positives = F.col("kept")
    return lookup_join(
        require(counts, "instrument").drop("decided"), totals, ["model_name"]
    ).select(
        *counts.columns,
        safe_divide(true_positives, true_positives + F.col("removed")).alias(
            "precision"
        ),
        safe_divide(true_positives, true_positives + F.col("added")).alias("recall"),
    )


def advice_coverage(
    feed: DataFrame, sweeps: DataFrame, log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each current lead's best ``status`` across its items so far, and the latest item with that status.

    Released advice covers either the current profile (``released``) or only an earlier one (``outdated``). Otherwise the
    current profile is ``awaiting_review``, has advice from a sweep but was never polled (``sweep_only``), or is ``untriaged``.
    """
    digest = version_digest(sweeps.columns)
    leads = materialize(
        get_latest_sweep(sweeps).select(
            "row_number", "swept_at", digest.alias("current_version")
        )
    )
    items = union_feed_and_sweeps(feed, sweeps).select(
        "origin", "item_id", "row_number", "read_at", digest.alias("version")
    )
    items_with_advice = materialize(
        items.distinct()
        .join(get_logged_advice(log).select("item_id", "urgency_flag"), "item_id")
        .join(
            get_first_verdicts(messages, "edited_urgency").select(
                "item_id", "status", "edited_urgency"
            ),
            "item_id",
            "left",
        )
    )
    is_polled = F.col("origin") == FEED
    is_current = F.col("version") == F.col("current_version")
    released = is_polled & F.col("status").isNotNull()
    rank = (
        F.when(released & is_current, 0)
        .when(released, 1)
        .when(is_current & is_polled, 2)
        .when(is_current, 3)
    )
    urgency = F.coalesce(F.when(released, F.col("edited_urgency")), "urgency_flag")
    candidates = (
        lookup_join(items_with_advice, leads, ["row_number"], "inner")
        .where((F.col("read_at") <= F.col("swept_at")) & rank.isNotNull())
        .select(
            "row_number",
            rank.alias("rank"),
            "read_at",
            "item_id",
            urgency.alias("urgency_flag"),
        )
    )
    best_per_lead = last_per_key(
        candidates, ["row_number"], [-F.col("rank"), "read_at", "item_id"]
    )
    status = F.coalesce(
        F.get(F.lit(list(COVERAGE_STATUSES)), "rank"), F.lit(COVERAGE_STATUSES[-1])
    ).alias("status")
    return leads.join(best_per_lead, "row_number", "left").select(
        "row_number", status, "item_id", "urgency_flag"
    )
