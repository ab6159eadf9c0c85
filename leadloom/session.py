"""Helpers for creating and configuring a Spark session and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader for all sessions, generated code is compiled once and reused by later batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("leadloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_JOB_SETTINGS, **(settings or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool and return the results in order. Suited to small Spark jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` and their Spark jobs concurrently, and return the results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
