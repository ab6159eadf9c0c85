"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom import paths, schemas
from leadloom.session import parallelism

BATCH_BYTES_PER_TASK = 256 * 2**20


@dataclass(frozen=True)
class Tables:
    """Reads the CRM and intake tables in ``folder``, each stored as a ``<name>.parquet`` file or directory.

    Streams process a backlog in size-limited micro-batches, so an interruption loses little work.
    ``files_per_batch`` sets that limit in files instead of bytes. With ``whole_rows``, the two intake tables also
    include any extra columns in their files, which requires schema inference.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    whole_rows: bool = False

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self._existing(name))

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing files, then any new files in its directory or subdirectories."""
        reader = self.spark.readStream.schema(self._schema(name)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * parallelism(self.spark)
            )
        if paths.is_file(self.spark, self.path(name)):
            # The file source requires a directory or glob, so pass a glob that matches only this file.
            return reader.parquet(self.path(f"{{{name}}}"))
        return reader.parquet(self._existing(name))

    def _schema(self, name: str) -> StructType:
        declared = schemas.TABLES[name]
        if not self.whole_rows or declared not in (
            schemas.INTAKE_FEED,
            schemas.INTAKE_SWEEPS,
        ):
            return declared
        options = {"recursiveFileLookup": True, "mergeSchema": True}
        if (
            not self.spark.read.schema(declared)
            .parquet(self._existing(name), **options)
            .inputFiles()
        ):
            return declared
        inferred = self.spark.read.parquet(self.path(name), **options).schema
        return schemas.build_schema(
            declared,
            **{
                col: inferred[col].dataType
                for col in schemas.get_extra_columns(inferred.names)
            },
        )

    def _existing(self, name: str) -> str:
        if not paths.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"No table at {self.path(name)}")
        return self.path(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins and unions with it."""
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
