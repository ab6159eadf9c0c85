"""Streaming jobs for lead ingestion and triage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.cells import FlagReading
from leadloom.inference.backends import Backend
from leadloom.inference.batch import ACCEPTED_SCHEMA, REJECTED_SCHEMA, combine_results
from leadloom.inference.calls import ModelCalls, get_final_attempts
from leadloom.inference.prompts import with_prompt
from leadloom.intake.leads import LeadTable
from leadloom.intake.profiles import union_feed_and_sweeps, version_digest
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, triage
from leadloom.schemas import (
    CELLS,
    INTAKE_SHEET,
    LONG,
    TABLES,
    TEXT,
    TIME,
    TRIAGE_RESULT,
    build_schema,
)
from leadloom.sources.stores import BatchLog
from leadloom.sources.tables import Tables
from leadloom.streaming.job import ParquetAppendJob, ForeachBatchJob, DeduplicatingJob
from leadloom.workspace import materialize


def _stream_readings(tables: Tables) -> DataFrame:
    return union_feed_and_sweeps(
        tables.stream("intake_feed"), tables.stream("intake_sweeps")
    )


class RawIntake(ParquetAppendJob):
    """Ingests every row from one intake source unchanged."""

    def __init__(self, spark: SparkSession, folder: str, source: str = "intake_feed"):
        super().__init__(spark, folder)
        self.source = source
        self.schema = TABLES[source]

    def stream(self, tables: Tables) -> DataFrame:
        return tables.stream(self.source)


class RuleTriage(ParquetAppendJob):
    """Applies rule-based triage to every feed and sweep row, without deduplication."""

    schema = build_schema(
        build_schema(origin=TEXT, item_id=LONG, row_number=LONG), TRIAGE_RESULT
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: TriageRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules

    def stream(self, tables: Tables) -> DataFrame:
        return triage(_stream_readings(tables), self.rules).select(*self.schema.names)


class SweepTriage(RuleTriage):
    """Re-triages every row of each full export (sweep) as a fallback for rows the feed misses.

    A scheduler calls :meth:`drain` after each export. Results are partitioned by sweep.
    """

    schema = build_schema(build_schema(swept_at=TIME, row_number=LONG), TRIAGE_RESULT)
    partition_by = ("swept_at",)

    def stream(self, tables: Tables) -> DataFrame:
        return triage(tables.stream("intake_sweeps"), self.rules).select(
            *self.schema.names
        )


class VersionTriage(DeduplicatingJob):
    """Triages each version of a sheet row once, so sweeps add only missed or edited rows.

    Each result is stored with its raw cell values.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TriageRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.table = BatchLog(
            spark, f"{folder}/results", build_schema(INTAKE_SHEET, TRIAGE_RESULT)
        )

    def stream(self, tables: Tables) -> DataFrame:
        return _stream_readings(tables)

    def identity(self, stream_df: DataFrame) -> Column:
        return version_digest(stream_df.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        triaged_df = triage(batch_df.withColumn("raw", F.struct(*CELLS)), self.rules)
        self.table.append(
            batch_id, triaged_df.select("row_number", "raw.*", *TRIAGE_RESULT.names)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class AuditTrail(DeduplicatingJob):
    """Writes exactly one permanent audit record of each feed item's rule-based triage, across replays and restarts.

    Each record includes the ``batch_id`` that wrote it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TriageRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        item_schema = build_schema(item_id=LONG, row_number=LONG, polled_at=TIME)
        self.table = BatchLog(
            spark, f"{folder}/records", build_schema(item_schema, TRIAGE_RESULT)
        )

    def stream(self, tables: Tables) -> DataFrame:
        return tables.stream("intake_feed")

    def identity(self, stream_df: DataFrame) -> Column:
        return F.col("item_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, triage(batch_df, self.rules))

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentLeads(ForeachBatchJob):
    """Maintains the current triage record for each lead."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TriageRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._leads = LeadTable(spark, f"{folder}/leads", rules)

    def stream(self, tables: Tables) -> DataFrame:
        return _stream_readings(tables)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._leads.merge(batch_df)

    def read(self) -> DataFrame:
        return self._leads.current()


class ModelTriage(ForeachBatchJob):
    """Applies model-based triage to every feed and sweep row, without deduplication.

    Under ``folder``, ``results`` holds valid results as JSON Lines, ``rejected`` holds rows still invalid after
    retries with their last response, and ``calls`` holds the call log. A replayed batch reuses its logged calls.
    """

    source = build_schema(origin=TEXT)
    """Schema of the source metadata stored with each row."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        backend: Backend,
        max_retries: int = 1,
        parsing_mode: FlagReading = FlagReading.LEXICAL,
    ):
        super().__init__(spark, folder)
        self.backend = backend
        self.max_retries = max_retries
        self.reading = parsing_mode
        self.accepted = BatchLog(
            spark,
            f"{folder}/results",
            build_schema(self.source, ACCEPTED_SCHEMA),
            file_format="json",
        )
        self.rejected = BatchLog(
            spark, f"{folder}/rejected", build_schema(self.source, REJECTED_SCHEMA)
        )

    def stream(self, tables: Tables) -> DataFrame:
        return _stream_readings(tables)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model_calls = ModelCalls(self.backend, f"{self.folder}/calls", batch_id)
        final_attempts_df = get_final_attempts(
            model_calls.ask(with_prompt(batch_df, self.reading), self.max_retries)
        )
        self.accepted.append(batch_id, final_attempts_df.where("is_valid"))
        self.rejected.append(batch_id, final_attempts_df.where("NOT is_valid"))

    def read(self) -> DataFrame:
        return combine_results(
            self.accepted.read(),
            self.rejected.read(),
            "origin",
            "item_id",
            "row_number",
            "attempts",
        )


class ModelVersionTriage(DeduplicatingJob, ModelTriage):
    """Applies model-based triage once per sheet row version, so sweeps call the model only for missed or edited rows.

    The first occurrence of each version is used. A version is never resubmitted, even if all responses were invalid.
    """

    source = build_schema(origin=TEXT, read_at=TIME)
    precedence = ("read_at", "origin", "item_id")

    @property
    def table(self) -> BatchLog:
        return self.rejected

    def identity(self, stream_df: DataFrame) -> Column:
        return version_digest(stream_df.columns)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(materialize(batch_df), batch_id)

    def read(self) -> DataFrame:
        columns = ("origin", "item_id", "row_number", "read_at", "attempts")
        return combine_results(self.accepted.read(), self.rejected.read(), *columns)
