"""Store a tokenized corpus as wavelet-matrix shards ordered by ``doc_id``, with a manifest of shard offsets.

The same files serve as the training stream and as its index. See :mod:`leadloom.llm.wavelet_matrix` for the format.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import paths
from leadloom.llm import files
from leadloom.llm.columns import utf8_bytes
from leadloom.llm.encoding import BATCH_BYTES, broadcast_tokenizer, task_encoder
from leadloom.llm.ragged import RaggedArray
from leadloom.llm.tasks import iter_chunks, map_partitions
from leadloom.llm.wavelet_matrix import WaveletShard, write_shard
from leadloom.operators.ordered import with_window_columns, running_sum
from leadloom.session import parallelism
from leadloom.sources.outputs import publish, read_output
from leadloom.workspace import materialize

SHARD_TOKENS = 2**22
# Fixed overhead added to each document's token count, so that shards of empty documents are also bounded.
DOCUMENT_TOKENS = 16


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode every whole text with a ``tokenizer.json``, add ``end_id``, and write the ids in order of ``doc_id``.

    A shard is closed with the document that takes it to ``shard_tokens``, so none is split. Publishing
    ``<folder>/manifest`` makes the new shards current in one step.

    A null or empty text is just the end id. Rows without an id come last, and rows that share one are all written,
    ordered by a hash of their text. Other columns are ignored, and an empty table gives no shards.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    shard_folder = paths.qualify_path(spark, f"{folder}/shards")

    def tokenize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in iter_chunks(rows, BATCH_BYTES):
            doc_ids, texts = zip(*chunk)
            yield from zip(
                doc_ids, task_encoder(tokenizer.value).encode(texts, eos_token_id)
            )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shards = iter_chunks(
            tokenize_rows(rows),
            shard_tokens,
            lambda document: len(document[1]) + DOCUMENT_TOKENS,
        )
        for shard_index, shard in enumerate(shards):
            doc_ids, token_ids = zip(*shard)
            tokens = RaggedArray.from_lengths(
                np.concatenate(token_ids), [len(doc_tokens) for doc_tokens in token_ids]
            )
            path = files.task_attempt_path(shard_folder, ".wavelet")
            with files.create(path) as file:
                write_shard(file, doc_ids, tokens)
            yield TaskContext.get().partitionId(), shard_index, path, len(doc_ids), len(
                tokens.values
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie_break")]
    text_df = documents.select(
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("text"),
        F.xxhash64("text").alias("tie_break"),
    )
    sorted_df = (
        text_df.repartitionByRange(parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie_break")
    )
    shards_df = materialize(
        map_partitions(
            sorted_df,
            write_partition,
            "task int, part int, path string, n_documents long, n_tokens long",
        )
    )
    offsets_df = with_window_columns(
        shards_df, [], ["task", "part"], end=running_sum(F.col("n_tokens"))
    )
    manifest = offsets_df.select(
        "path",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "n_documents",
    )
    return TokenShards(publish(manifest, f"{folder}/manifest"))


@dataclass(frozen=True)
class TokenShards:
    """Query interface for token shards. Positions are token offsets from the start of the corpus.

    Columns named ``ids`` hold little-endian unsigned 32-bit integers.
    """

    manifest: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open the shards most recently written to ``folder``."""
        return cls(read_output(spark, f"{folder}/manifest"))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document."""

        def read_documents(shard: WaveletShard, shard_start: int) -> Iterator[tuple]:
            for doc_id, offset, token_ids in zip(
                shard.doc_ids, shard.doc_offsets.tolist(), shard.documents()
            ):
                yield doc_id, shard_start + offset, len(token_ids), token_ids.tobytes()

        return _query_shards(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the ``ids`` at positions ``[start, end)``, as one row per overlapping shard with its start offset."""

        def read_range(shard: WaveletShard, shard_start: int) -> Iterator[tuple]:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.n_tokens)
            )
            yield max(start, shard_start), shard.access(positions).tobytes()

        overlaps = F.greatest("start", F.lit(start)) < F.least(
            F.col("start") + F.col("n_tokens"), F.lit(end)
        )
        return _query_shards(
            self.manifest.where(overlaps), read_range, "start long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each of ``tokens`` in the corpus."""
        unique_tokens = sorted(set(tokens))
        shard_counts_df = _query_shards(
            self.manifest,
            lambda shard, _: [(token, shard.count(token)) for token in unique_tokens],
            "token long, n long",
        )
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: WaveletShard, shard_start: int) -> Iterator[tuple]:
            positions = shard.occurrences(token)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            offsets = positions - shard.doc_offsets[doc_indices]
            return zip(
                (shard_start + positions).tolist(),
                [shard.doc_ids[i] for i in doc_indices],
                offsets.tolist(),
            )

        return _query_shards(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )


def _query_shards(
    manifest: DataFrame,
    query: Callable[[WaveletShard, int], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    def query_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for path, shard_start in shards:
            with files.open_random_access(path) as file:
                yield from query(WaveletShard(file), shard_start)

    partitioned_df = manifest.select("path", "start").repartition(
        parallelism(manifest.sparkSession), "start"
    )
    return map_partitions(partitioned_df, query_partition, schema)
