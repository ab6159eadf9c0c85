"""Entry points that run each operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``conversations``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Tokenizer
files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable. Reports contain
checksums instead of payloads and token ids, so that two runs are quick to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import web_archives
from leadloom.llm.chat_windows import format_windows
from leadloom.llm.decontamination import Decontaminator
from leadloom.llm.kd_shards import assign_shards
from leadloom.llm.near_duplicates import NearDuplicateDetector
from leadloom.llm.quality import assess_quality
from leadloom.llm.retrieval_packing import RetrievalPacker
from leadloom.llm.secret_scan import PATTERNS, find_secrets
from leadloom.llm.token_shards import write_token_shards
from leadloom.llm.unigram_counts import UnigramVocabulary, count_tokens
from leadloom.operators.sizes import repartition_for_parallelism
from leadloom.workspace import new_run_dir

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKED_END_ID = 1
STORED_END_ID = 0
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(base_dir, filename)


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training windows with loss masks."""
    return format_windows(read_table(spark, data_dir, "conversations"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = UnigramVocabulary.from_file(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(
        repartition_for_parallelism(read_table(spark, data_dir, "documents")),
        vocabulary,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read them back, and report each one's payload size, digest and revisit target."""
    archives = web_archives.write_archives(
        read_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archives")
    )
    records = web_archives.read_records(
        web_archives.read_index(archives), payloads=False
    )
    return web_archives.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return NearDuplicateDetector().components(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per pattern, a digest of those spans, and all spans as ``kind:start:end``."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot. ``law`` names the metric used to balance the shards."""
    assigned_df = assign_shards(read_table(spark, data_dir, "documents"), shards=shards)
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every median, so a document's new shard cannot be predicted.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, with the matching benchmark items and their edit distances."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches_df = Decontaminator().find(
        repartition_for_parallelism(documents), benchmark
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        "matches",
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into 2,048-token sequences, returning each chunk with its token ids and their checksum."""
    packer = RetrievalPacker(
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir), PACKED_END_ID
    )
    return packer.pack(documents).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of related documents and return the layout, without token ids."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it passes the quality filter, and its quality probability."""
    return assess_quality(
        repartition_for_parallelism(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, read them back, and report each one's offset, length and checksum."""
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_run_dir(spark, "token-shards"),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
        STORED_END_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
