"""Working directories and temporary tables on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadloom import paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='leadloom-')}"


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's files."""
    return f"{get_checkpoint_dir(spark)}/leadloom/{prefix}-{uuid.uuid4().hex}"


def new_temp_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing :func:`temporary_tables` block or the application exits."""
    temp_dir = new_run_dir(spark, "temporary")
    paths.make_temporary_folder(spark, temp_dir)
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once by writing it as Parquet to a directory from :func:`new_temp_dir` and reading it back.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column pruning and
    has size statistics, which Spark uses to choose broadcast joins.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_dir(spark)
    rows.write.mode("append").parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def materialize_for_application(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the application's lifetime, ignoring any enclosing :func:`temporary_tables` block."""
    return Context().run(materialize, rows)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a :func:`materialize` function bound to the outer scope, for results that must outlive the block.
    """
    outer_context, temp_dirs = copy_context(), []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            paths.remove_temporary_folder(spark, temp_dir)
