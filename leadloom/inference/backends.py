"""Backends: whatever answers a table of prompts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.inference import clients
from leadloom.inference.clients import Client, complete_batches
from leadloom.operators.joins import lookup_few, lookup_join
from leadloom.operators.relational import first_per_key
from leadloom.operators.sizes import get_broadcast_threshold, total_bytes
from leadloom.schemas import INT, LONG, TEXT, build_schema
from leadloom.session import run_concurrently
from leadloom.workspace import materialize_for_application

COMPLETION_SCHEMA = build_schema(
    raw_response=TEXT, error_message=TEXT, prompt_tokens=INT, completion_tokens=INT
)
NO_REPLY = "no reply"

# The client code travels with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(clients)


class Backend(Protocol):
    """Answers prompts, one call per row."""

    calls_per_commit: int | None
    """About how many calls a stop may cost. ``None`` if calls are free to repeat."""

    def complete(
        self, requests: DataFrame, system_message: str, attempt: int
    ) -> DataFrame:
        """``requests``, which have an ``item_id`` and a ``prompt``, with a ``reply_id`` and a completion each.

        A call that fails sets ``error_message`` and does not raise, unless no call at all can succeed.
        """


@dataclass(frozen=True)
class ClientBackend:
    """Calls a live model from the executors, with at most ``tasks * threads`` calls in flight.

    A task that is lost runs again, so a prompt may be sent more than once while only one reply is kept. Live
    replies have no ``reply_id``. By default there is one task per core, since further ones would only wait.
    """

    client: Client
    tasks: int | None = None
    threads: int = 8
    calls_per_commit: int = 10_000

    def complete(
        self, requests: DataFrame, system_message: str, attempt: int
    ) -> DataFrame:
        client, threads = self.client, self.threads
        dealt_out = requests.repartition(
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        completed = dealt_out.mapInArrow(
            lambda batches: complete_batches(client, system_message, threads, batches),
            build_schema(requests.schema, COMPLETION_SCHEMA),
        )
        return completed.withColumn("reply_id", F.lit(None).cast(LONG))


@dataclass(frozen=True)
class ReplayBackend:
    """Answers from a log of earlier calls, to rerun or audit a job without paying for the model again.

    A call gets the first reply logged for its item and attempt, and fails with ``no reply`` if there is none. The log
    is read once, at the first call. After that a batch reads only the stored replies within its range of item ids.
    """

    log: DataFrame
    calls_per_commit = None

    def complete(
        self, requests: DataFrame, system_message: str, attempt: int
    ) -> DataFrame:
        extent = requests.agg(
            F.min("item_id"), F.max("item_id"), total_bytes(requests.select("item_id"))
        )
        (first, last, size), stored = run_concurrently(
            requests.sparkSession, extent.first, lambda: self._first_replies
        )
        logged = stored.where(
            (F.col("attempt") == attempt) & F.col("item_id").between(first, last)
        )
        join = lookup_few if size <= get_broadcast_threshold(requests) else lookup_join
        completed = join(requests, logged.drop("attempt"), ["item_id"])
        error = F.when(F.col("reply_id").isNull(), NO_REPLY).otherwise(
            F.col("error_message")
        )
        return completed.withColumn("error_message", error)

    @cached_property
    def _first_replies(self) -> DataFrame:
        call = ["attempt", "item_id"]
        replies = first_per_key(
            self.log.select(*call, "reply_id", *COMPLETION_SCHEMA.names),
            call,
            ["reply_id"],
        )
        return materialize_for_application(replies.sortWithinPartitions(*call))
