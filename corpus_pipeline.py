"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every
stage except the last preserves the input schema. See each operator's docstring for how it handles null, empty
and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.decontamination import Decontaminator
from leadloom.llm.near_duplicates import NearDuplicateDetector
from leadloom.llm.plans import pack_with_checksums, read_table
from leadloom.llm.quality import drop_low_quality
from leadloom.llm.secret_scan import redact_secrets
from leadloom.operators.sizes import repartition_for_parallelism
from leadloom.workspace import temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return drop_low_quality(repartition_for_parallelism(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return NearDuplicateDetector().drop(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return Decontaminator().drop(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the document text. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into sequences of related documents."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
