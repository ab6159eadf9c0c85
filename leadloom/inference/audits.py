"""Cost, quality and consistency audits of the model's logged advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.numbers import count_or_zero, safe_divide
from leadloom.functions.text import normalize_text, sentence_count
from leadloom.inference.validation import (
    get_first_valid_replies,
    filter_replies_for_items,
    get_valid_replies,
)
from leadloom.intake.profiles import FEED, SWEEP
from leadloom.intake.rules import URGENCIES, unknown_instruments
from leadloom.operators.joins import lookup_join
from leadloom.schemas import CELLS
from leadloom.workspace import materialize

MAX_SENTENCES = 3


def check_vocabulary(reply_log: DataFrame) -> DataFrame:
    """List invented or misspelled instrument names in each valid reply, which schema validation does not catch."""
    unknown_names = unknown_instruments("recommended_instruments").alias(
        "unknown_instruments"
    )
    checked_replies = (
        get_valid_replies(reply_log)
        .select("reply_id", "item_id", unknown_names)
        .distinct()
    )
    return checked_replies.withColumn(
        "in_vocabulary", F.size("unknown_instruments") == 0
    )


def check_content(reply_log: DataFrame, items: DataFrame) -> DataFrame:
    """Check the client name, rationale length and instrument list of each valid reply to ``items``."""
    instruments = F.col("recommended_instruments")
    reply_metrics = get_valid_replies(
        filter_replies_for_items(reply_log, items)
    ).select(
        "reply_id",
        "item_id",
        normalize_text("client_name").alias("named"),
        sentence_count("rationale").alias("sentences"),
        F.size(instruments).alias("instruments"),
        (F.size(instruments) - F.size(F.array_distinct(instruments))).alias(
            "repeated_instruments"
        ),
    )
    expected_names = items.select(
        "item_id", normalize_text("name").alias("name")
    ).distinct()
    name_matches = F.col("named").eqNullSafe(F.col("name"))
    is_valid_list = (F.col("instruments") > 0) & (F.col("repeated_instruments") == 0)
    return lookup_join(
        materialize(reply_metrics.distinct()), expected_names, ["item_id"], "inner"
    ).select(
        "reply_id",
        "item_id",
        name_matches.alias("name_matches"),
        "sentences",
        "instruments",
        "repeated_instruments",
        (
            name_matches & F.col("sentences").between(1, MAX_SENTENCES) & is_valid_list
        ).alias("passes"),
    )


def rule_agreement_report(reply_log: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Compute the urgency distribution of valid replies for each model version and rule-based urgency."""
    rule_urgencies = rule_results.select(
        "item_id", F.col("urgency_flag").alias("rule_urgency")
    )
    model_urgencies = (
        get_valid_replies(reply_log)
        .groupBy("item_id", "model_name", F.col("urgency_flag").alias("model_urgency"))
        .agg(F.count_distinct("reply_id").alias("replies"))
    )
    confusion_counts = (
        model_urgencies.join(rule_urgencies, "item_id")
        .groupBy("model_name", "rule_urgency", "model_urgency")
        .agg(F.sum("replies").alias("replies"))
    )
    window = Window.partitionBy("model_name", "rule_urgency")
    return confusion_counts.withColumn(
        "share", safe_divide(F.col("replies"), F.sum("replies").over(window))
    )


def consistency_report(reply_log: DataFrame, items: DataFrame) -> DataFrame:
    """Count the distinct urgencies and instrument sets for each unchanged profile answered more than once."""
    advice = get_first_valid_replies(
        reply_log, "urgency_flag", "recommended_instruments"
    )
    instrument_set = F.sort_array(F.array_distinct("recommended_instruments"))
    distinct_urgency_count = sum(
        F.bool_or(F.col("urgency_flag") == level).cast("long") for level in URGENCIES
    )
    profile_stats = (
        items.join(advice, "item_id")
        .groupBy("row_number", *CELLS)
        .agg(
            F.min("item_id").alias("first_item_id"),
            F.count("*").alias("answers"),
            distinct_urgency_count.alias("urgencies"),
            F.count_distinct(instrument_set).alias("instrument_sets"),
        )
    )
    repeated_profiles = profile_stats.where(F.col("answers") > 1).drop(*CELLS)
    return repeated_profiles.withColumn(
        "is_consistent", (F.col("urgencies") == 1) & (F.col("instrument_sets") == 1)
    )


def usage_report(reply_log: DataFrame, intake_records: DataFrame) -> DataFrame:
    """Aggregate calls, failures, tokens and latency by day, model and origin to show the cost of sweeps and retries."""
    is_retry = F.col("attempt") > 1
    prompt_tokens = count_or_zero("prompt_tokens")
    completion_tokens = count_or_zero("completion_tokens")
    count_aggs = {
        "calls": F.count("*"),
        "items": F.lit(1),
        "retries": F.count_if(is_retry),
        "failed": F.count("error_message"),
        "prompt_tokens": F.sum(prompt_tokens),
        "completion_tokens": F.sum(completion_tokens),
        "retry_tokens": F.sum(
            F.when(is_retry, prompt_tokens + completion_tokens).otherwise(0)
        ),
    }
    latency_aggs = {
        "latency_ms": F.sum("latency_ms"),
        "timed_calls": F.count("latency_ms"),
    }
    item_usage = (
        reply_log.drop("raw_response")
        .distinct()
        .groupBy(
            "item_id",
            F.col("requested_at").cast("date").alias("call_date"),
            "model_name",
        )
        .agg(
            *[
                agg_expr.alias(name)
                for name, agg_expr in (count_aggs | latency_aggs).items()
            ]
        )
    )
    item_origins = intake_records.groupBy("item_id").agg(
        F.bool_or(F.col("origin") == FEED).alias("polled")
    )
    origin = (
        F.when(F.col("polled"), FEED).when(~F.col("polled"), SWEEP).otherwise("unknown")
    )
    return (
        item_usage.join(item_origins, "item_id", "left")
        .groupBy("call_date", "model_name", origin.alias("origin"))
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            safe_divide(F.sum("latency_ms"), F.sum("timed_calls")).alias(
                "avg_latency_ms"
            ),
        )
    )
