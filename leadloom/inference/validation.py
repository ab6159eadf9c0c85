"""Validation of model replies against the reply schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.strict_json import (
    StrictJson,
    is_canonical_json,
    parse_with_checksum,
)
from leadloom.intake.results import find_invalid_fields
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import first_per_key, with_column_evaluated_once
from leadloom.operators.sizes import ensure_size_estimate, repartition_for_parallelism
from leadloom.schemas import TRIAGE_RESULT


def validate(replies: DataFrame) -> DataFrame:
    """Validate each ``raw_response``, adding ``is_valid``, ``errors`` and, for valid replies, the parsed ``output``.

    The errors are ``not_json``, ``not_object``, or the names of missing or invalid fields. Types are not coerced, so
    the number 5 is not a valid name. Extra keys are allowed. A reply nested roughly 10,000 levels deep cannot be
    validated and gets ``too_deep``.
    """
    reply = StrictJson(F.col("raw_response"), F.col("_sealed"))
    fast_result = F.col("_quick")
    is_canonical = F.col("_is_plain")
    result = F.col("_result")
    strict_result = F.struct(
        *[reply.member(field).alias(field.name) for field in TRIAGE_RESULT]
    )
    # Most replies are canonical JSON, so run the more expensive strict parse only on the rest.
    parsed = (
        repartition_for_parallelism(replies)
        .withColumn("_quick", F.from_json(reply.text, TRIAGE_RESULT))
        .withColumn(
            "_is_plain", is_canonical_json(reply.text, fast_result, TRIAGE_RESULT)
        )
        .withColumn("_sealed", F.when(~is_canonical, parse_with_checksum(reply.text)))
        .withColumn("_is_rejected", ~is_canonical & ~reply.is_json())
        .withColumn(
            "_reread", reply.second_opinion(TRIAGE_RESULT, F.col("_is_rejected"))
        )
        .withColumn(
            "_result",
            F.when(is_canonical, fast_result).otherwise(
                F.coalesce("_reread.members", strict_result)
            ),
        )
    )
    parse_error = (
        F.when(F.col("_reread").isNotNull(), F.col("_reread.fault"))
        .when(F.col("_is_rejected"), "not_json")
        .when(~is_canonical & ~reply.is_object(), "not_object")
    )
    errors = F.when(parse_error.isNull(), find_invalid_fields(result)).otherwise(
        F.array(parse_error)
    )
    is_valid = F.size("errors") == 0
    return with_column_evaluated_once(parsed, "errors", errors).select(
        *replies.columns,
        is_valid.alias("is_valid"),
        "errors",
        F.when(is_valid, result).alias("output"),
    )


def filter_replies_for_items(log: DataFrame, items: DataFrame) -> DataFrame:
    """Filter a reply log to the given ``items``. Filtering first avoids parsing unrelated replies."""
    return lookup_join(
        log,
        ensure_size_estimate(items.select("item_id").distinct()),
        ["item_id"],
        "left_semi",
    )


def get_valid_replies(log: DataFrame) -> DataFrame:
    """Return the valid rows of a reply log, with the four result fields as columns."""
    return validate(log).where("is_valid").select(*log.columns, "output.*")


def get_first_valid_replies(log: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of the first valid reply per ``item_id``, ordered by attempt and then arrival."""
    order_by = ["attempt", "reply_id"]
    return first_per_key(
        get_valid_replies(log).select("item_id", *order_by, *fields),
        ["item_id"],
        order_by,
    ).drop(*order_by)


def get_logged_advice(log: DataFrame, max_retries: int = 1) -> DataFrame:
    """Return the valid result per ``item_id`` that replaying the log would produce, with its ``model_name``."""
    eligible_attempts = log.where(F.col("attempt").between(1, max_retries + 1))
    calls = eligible_attempts.select(
        "item_id", "attempt", "reply_id", "model_name", "raw_response"
    )
    valid = get_valid_replies(
        first_per_key(calls, ["item_id", "attempt"], ["reply_id"])
    ).drop("reply_id", "raw_response")
    return first_per_key(valid, ["item_id"], ["attempt"]).drop("attempt")
