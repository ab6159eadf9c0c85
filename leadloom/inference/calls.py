"""Model inference with retries for invalid replies and a persisted audit trail."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import paths
from leadloom.inference.backends import COMPLETION_SCHEMA, Backend
from leadloom.inference.prompts import SYSTEM_MESSAGE, build_repair_prompt
from leadloom.inference.validation import validate
from leadloom.operators.relational import first_per_key, named, union_all
from leadloom.schemas import (
    FLAG,
    INT,
    LONG,
    TEXT,
    TEXT_LIST,
    TRIAGE_RESULT,
    build_schema,
)
from leadloom.sources.outputs import current_folders, folder_number, write_version
from leadloom.sources.stores import BatchLog
from leadloom.workspace import materialize, new_temp_dir, temporary_tables

_CALL_RESULT_SCHEMA = build_schema(
    build_schema(attempt=INT, reply_id=LONG),
    COMPLETION_SCHEMA,
    is_valid=FLAG,
    errors=TEXT_LIST,
    output=TRIAGE_RESULT,
)


@dataclass(frozen=True)
class ModelCalls:
    """Runs the model calls for one batch of requests, each with an ``item_id`` and a ``prompt``.

    Calls cost money and are non-deterministic, and Spark recomputes a DataFrame each time it is used. Every attempt
    is therefore persisted under ``folder`` with its validation result before it is read, and resending the same batch
    returns the stored replies. Large batches are checkpointed one bucket at a time, so a restarted run repeats only
    the interrupted bucket. The replies from all buckets are then validated in a single pass.
    """

    backend: Backend
    folder: str
    batch_id: int = 0
    system_message: str = SYSTEM_MESSAGE

    def send(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Call the model once per request and validate the replies, preserving the input columns."""
        spark = requests.sparkSession
        folder = f"{self.folder}/attempt_{attempt}/batch_{self.batch_id}"
        existing_paths = paths.glob_paths(spark, f"{folder}/buckets=*")
        num_buckets = (
            folder_number(existing_paths[0])
            if existing_paths
            else self._buckets_for(requests)
        )
        call_log = BatchLog(
            spark,
            f"{folder}/buckets={num_buckets}",
            build_schema(requests.schema, _CALL_RESULT_SCHEMA),
        )
        pending_buckets = range(call_log.last_batch_id() + 1, num_buckets)
        if pending_buckets:
            with temporary_tables(spark):
                completions = self._complete(
                    requests,
                    attempt,
                    pending_buckets,
                    f"{folder}/buckets={num_buckets}/replies",
                )
                call_log.append(
                    pending_buckets[-1],
                    validate(completions.withColumn("attempt", F.lit(attempt))),
                )
        return call_log.read().drop("batch_id")

    def _complete(
        self, requests: DataFrame, attempt: int, pending_buckets: range, folder: str
    ) -> DataFrame:
        """Return the replies for the trailing ``pending_buckets``, reusing any already stored in ``folder``."""
        if pending_buckets.stop == 1:
            return self.backend.complete(requests, self.system_message, attempt)
        spark = requests.sparkSession
        schema = build_schema(
            requests.schema, COMPLETION_SCHEMA, reply_id=LONG
        ).toNullable()
        typed_columns = [named(field.name).cast(field.dataType) for field in schema]
        missing_buckets = set(pending_buckets) - set(
            map(folder_number, current_folders(spark, f"{folder}/bucket=*"))
        )
        for bucket, bucket_requests in _iter_request_buckets(
            requests, pending_buckets.stop, missing_buckets
        ):
            completions = self.backend.complete(
                bucket_requests, self.system_message, attempt
            )
            write_version(
                completions.select(*typed_columns), f"{folder}/bucket={bucket}"
            )
        return spark.read.schema(schema).parquet(
            *current_folders(spark, f"{folder}/bucket=*").values()
        )

    def _buckets_for(self, requests: DataFrame) -> int:
        bucket_size = self.backend.calls_per_commit
        return max(1, math.ceil(requests.count() / bucket_size)) if bucket_size else 1

    def retry(self, calls: DataFrame, attempt: int) -> DataFrame:
        """Retry each invalid reply in ``calls`` with a repair prompt listing its validation errors."""
        prompt = build_repair_prompt(
            F.col("prompt"), F.col("raw_response"), F.col("errors")
        )
        return self.send(
            calls.where(~F.col("is_valid"))
            .withColumn("prompt", prompt)
            .drop(*_CALL_RESULT_SCHEMA.names),
            attempt,
        )

    def ask(self, requests: DataFrame, max_retries: int = 1) -> DataFrame:
        """Send the requests with retries and return all attempts. ``is_final`` marks each request's last attempt."""
        attempts = [self.send(requests)]
        for attempt in range(2, max_retries + 2):
            attempts.append(self.retry(attempts[-1], attempt))
        return union_all(attempts).withColumn(
            "is_final", F.col("is_valid") | (F.col("attempt") > max_retries)
        )


def _iter_request_buckets(
    requests: DataFrame, num_buckets: int, bucket_ids: Collection[int]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each non-empty bucket in ``bucket_ids`` with a DataFrame that reads only that bucket's files."""
    spark = requests.sparkSession
    folder = new_temp_dir(spark)
    bucketed = requests.withColumn(
        "_bucket", F.pmod(F.xxhash64("item_id"), num_buckets)
    ).repartition("_bucket")
    bucketed.write.mode("append").partitionBy("_bucket").parquet(folder)
    for path in sorted(
        paths.glob_paths(spark, f"{folder}/_bucket=*"), key=folder_number
    ):
        if folder_number(path) in bucket_ids:
            yield folder_number(path), spark.read.schema(requests.schema).parquet(path)


def fingerprint_requests(requests: DataFrame) -> str:
    """Return a deterministic fingerprint of the requests that is independent of row order."""
    row_hash = F.xxhash64("item_id", "prompt").cast("decimal(38,0)")
    count, hash_sum = requests.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def get_final_attempts(calls: DataFrame) -> DataFrame:
    """Return the last call for each request, with its number of ``attempts``."""
    return calls.where("is_final").withColumnRenamed("attempt", "attempts")


def build_audit_trail(calls: DataFrame) -> DataFrame:
    """Select each call's raw input, prompt, reply, parsed result, error and token usage."""
    audit_columns = [
        "item_id",
        "attempt",
        "row_number",
        "input",
        "prompt",
        "raw_response",
        "output",
    ]
    return calls.select(
        *audit_columns, "error_message", "prompt_tokens", "completion_tokens"
    )


def repair_logged_replies(log: DataFrame, model: ModelCalls) -> DataFrame:
    """Retry each item whose first logged reply is invalid, returning the ``outcome`` and any repaired result."""
    first_attempts = log.where(F.col("attempt") == 1).select(
        "item_id", "reply_id", "raw_response"
    )
    first_replies = validate(first_per_key(first_attempts, ["item_id"], ["reply_id"]))
    # The log does not store prompts, so the repair prompt quotes only the reply.
    invalid = materialize(first_replies.where(~F.col("is_valid"))).withColumns(
        {"first_reply_id": F.col("reply_id"), "prompt": F.lit(None).cast(TEXT)}
    )
    has_reply = F.col("reply_id").isNotNull() | F.col("raw_response").isNotNull()
    outcome = (
        F.when(F.col("is_valid"), "repaired")
        .when(has_reply, "still_invalid")
        .otherwise("no_reply")
    )
    return model.retry(invalid, attempt=2).select(
        "item_id",
        "first_reply_id",
        F.col("reply_id").alias("retry_reply_id"),
        outcome.alias("outcome"),
        "output.*",
    )
