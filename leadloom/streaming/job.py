"""Base classes for streaming jobs, covering triggers, checkpoint recovery and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.relational import union_all
from leadloom.session import default_settings
from leadloom.sources.stores import BatchLog, KeyedTable
from leadloom.sources.tables import Tables
from leadloom.workspace import temporary_tables

DEFAULT_TRIGGER_INTERVAL = "1 minute"

# State is unbounded without a watermark, so it must be stored on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job over file-based source tables. Its output and checkpoint are stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self, tables: Tables) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Configure the writer for ``stream_df``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(
        self, tables: Tables, interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job, checking for new files every ``interval`` until stopped."""
        return self._launch(tables, processingTime=interval)

    def drain(self, tables: Tables) -> DataFrame:
        """Process all pending files, then stop and return the job's full output."""
        self._launch(tables, availableNow=True).awaitTermination()
        return self.read()

    def _launch(self, tables: Tables, **trigger_options) -> StreamingQuery:
        writer = self.sink(self.stream(tables)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.trigger(**trigger_options).start()


class ParquetAppendJob(StreamJob):
    """Appends each row of its stream exactly once to the Parquet table ``<folder>/rows``."""

    schema: StructType
    partition_by: tuple[str, ...] = ()

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.folder}/rows")
            .select(*self.schema.names)
        )


class ForeachBatchJob(StreamJob):
    """Calls :meth:`process` on each micro-batch, then cleans up any temporary tables it created."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a restart, the last batch may be replayed with the same ID and rows."""

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode("update").foreachBatch(self._run_batch)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.process(batch_df, batch_id)


class DeduplicatingJob(ForeachBatchJob):
    """Passes one row per deduplication key to :meth:`process`, in the batch where the key first appears.

    Seen keys are checkpointed; the rows themselves bypass the state store. ``dropDuplicates`` would shuffle every
    duplicate of a row to the same task, whereas partial aggregation collapses duplicates before the shuffle. The job
    therefore aggregates by key and treats a key as new if all its occurrences share one batch timestamp.
    """

    table: BatchLog | KeyedTable
    """The table that :meth:`process` writes last, used to detect batches that are already committed."""

    precedence: tuple[str, ...] = ()
    """Ordering columns that select the first row among a batch's duplicates, if they can differ."""

    @abstractmethod
    def identity(self, stream_df: DataFrame) -> Column:
        """Return a compact deduplication key."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the data to carry through deduplication. It must include the columns :meth:`identity` uses."""
        return stream_df

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        keys_df = stream_df.select(
            self.identity(stream_df).alias("identity"),
            F.current_timestamp().alias("batch_time"),
        )
        key_status_df = keys_df.groupBy("identity").agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        payload_df = self.prepare(stream_df).select(
            self.identity(stream_df).alias("identity"),
            F.struct("*").alias("row"),
            F.struct(F.lit(0), *self.precedence).alias("precedence"),
        )
        return super().sink(union_all([key_status_df.where("is_new"), payload_df]))

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The output is already committed, but Spark only commits state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        deduplicated_df = batch_df.groupBy("identity").agg(
            F.min_by("row", "precedence").alias("row"), F.max("is_new").alias("is_new")
        )
        super()._run_batch(deduplicated_df.where("is_new").select("row.*"), batch_id)
