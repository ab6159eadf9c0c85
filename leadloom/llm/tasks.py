"""Run Python functions in Spark tasks over Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import leadloom
from leadloom import paths
from leadloom.workspace import new_run_dir

# Bytes of text a task processes at a time. The derived arrays use roughly 20 times as much memory.
CHUNK_BYTES = 2**20
# Fixed overhead added to each row's size, so that chunks of empty rows are also bounded.
ROW_BYTES = 256

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. No-op if it was already submitted as a zip file."""
    root = Path(leadloom.__file__).parent
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(root.rglob("*.py")):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_run_dir(spark, 'code')}/leadloom-tasks.zip"
        paths.write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(paths.qualify_path(spark, path))
        _shipped_to.add(spark.sparkContext.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    _ship_package(spark)
    # By default Spark sends 10,000 documents per batch, and both the JVM and the Python worker retain that memory.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def row_bytes(row: tuple) -> int:
    """Estimate the in-memory size of a row in bytes."""
    return ROW_BYTES + sum(
        len(value) for value in row if isinstance(value, (bytes, str, list))
    )


def iter_chunks(
    items: Iterable,
    target_size: int = CHUNK_BYTES,
    size: Callable[..., int] = row_bytes,
) -> Iterator[list]:
    """Split ``items`` into consecutive chunks, yielding each as soon as its size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples, converting one slice at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, step).columns]
            )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Rows are streamed, so partitions can be of any size."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(func(_iter_rows(batches))):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], arrow_schema
            )
        release_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Group ``df`` by its first column and call ``func`` per group with one tuple of values per remaining column.

    Each group is sorted by the second column and must be of bounded size. Many groups share an Arrow batch,
    which makes this much cheaper than ``applyInArrow`` when most groups are small.
    """

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            _, *columns = zip(*group)
            yield from func(*columns)

    partitioned_df = df.repartition(df.columns[0]).sortWithinPartitions(*df.columns[:2])
    return map_partitions(partitioned_df, process_groups, schema)


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[list], Iterable],
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a column of non-null strings or bytes, passing one list of values per call."""
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        chunks = iter_chunks(_iter_rows([pa.record_batch([values], ["value"])]))
        return pa.array(
            [result for chunk in chunks for result in func([row[0] for row in chunk])],
            arrow_type,
        )

    return F.arrow_udf(process_batch, return_type)(column)
