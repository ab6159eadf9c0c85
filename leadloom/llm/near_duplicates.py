"""Cluster near-duplicate documents with a chosen-path similarity join over MinHash signatures.

1. Deduplicate documents with identical shingle sets, so that exact duplicates add no further cost.
2. Use the first level of the trees to find the sets that have neighbours. Sets that share most of their branches
   with one medoid are verified against it and labelled. This replaces all-pairs comparison within a dense node,
   and keeps the work linear in the size of a near-duplicate cluster.
3. Grow the trees until their nodes are small. Within each leaf, compare all signatures with different labels,
   and verify the resulting candidates.
4. Merge the labels and edges into connected components.

Every edge is verified on the full shingle sets, so there are no false positives. The full list of pairs is never
materialized: each task emits only enough edges to keep its documents connected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm import shingles
from leadloom.llm.chosen_path import ChosenPathForest, as_leaves
from leadloom.llm.columns import utf8_bytes
from leadloom.llm.components import connected_components
from leadloom.llm.key_filter import bloom_filtered_join
from leadloom.llm.tasks import iter_chunks, map_groups, map_partitions
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import first_per_key
from leadloom.operators.sizes import repartition_for_parallelism
from leadloom.workspace import materialize, materialize_with_metrics, temporary_tables

# Id tables up to this measured size are broadcast. For larger ones, a Bloom filter of the ids is broadcast instead.
ID_TABLE_BYTES = 64 * 2**20
# Minimum fraction of its first-level branches that a set must share with a cluster head to become a candidate.
MIN_COMMON_BRANCHES = 0.4


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a match. It applies to a pair exactly at the threshold in the
    densest part of the corpus, and is higher for all others. Words are split on ASCII whitespace, with A-Z lowercased.

    A text shorter than a shingle forms a single shingle. Texts that are null or have no words never match.
    Rows that share an id each get a result, and a match on any of them applies to the id. A row with a null id is
    grouped with its exact duplicates but adds no edges. Other columns are ignored. Empty input produces empty output.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 512

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 0
        ):
            raise ValueError(
                "The threshold must be in (0, 1], the recall in (0, 1), and the sizes positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``."""
        return self._verdicts(documents).drop("row_key")

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate, keeping one copy of the document with the smallest id in each cluster, with all its columns."""
        decisions = (
            self._verdicts(documents)
            .groupBy("row_key")
            .agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
        )
        duplicate_keys, metrics = materialize_with_metrics(
            decisions.where(~F.col("kept") | (F.col("n") > 1)).drop("n"),
            repeated=F.count_if("kept"),
        )
        keyed_df = documents.select(_row_key(), F.struct("*").alias("row"))
        deduped_df = bloom_filtered_join(
            keyed_df,
            duplicate_keys.select("row_key"),
            "row_key",
            "left_anti",
            ID_TABLE_BYTES,
        )
        if metrics["repeated"]:
            duplicates_df = bloom_filtered_join(
                keyed_df,
                duplicate_keys.where("kept").select("row_key"),
                "row_key",
                "inner",
                ID_TABLE_BYTES,
            )
            deduped_df = deduped_df.unionByName(
                first_per_key(
                    duplicates_df, ["row_key"], [F.xxhash64(F.to_json("row"))]
                )
            )
        return deduped_df.select("row.*")

    def _verdicts(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(
            F.col("doc_id").cast("long"), _row_key(), utf8_bytes("text").alias("text")
        )
        with temporary_tables(documents.sparkSession) as persist_result:
            schema = "doc_id long, row_key binary, n_shingles long, fingerprint binary, signature binary"
            sketches = materialize(
                map_partitions(repartition_for_parallelism(texts), self._sketch, schema)
            )
            deduped_df = (
                sketches.where(F.col("n_shingles") > 0)
                .groupBy("fingerprint")
                .agg(
                    F.min("doc_id").alias("doc_id"),
                    F.first("signature").alias("signature"),
                    F.count("*").alias("n"),
                )
                .where(F.col("doc_id").isNotNull())
            )
            distinct_sets, metrics = materialize_with_metrics(
                deduped_df, sets=F.count("*")
            )
            forest = ChosenPathForest.for_recall(
                self.threshold, self.recall, self.leaf_size, metrics["sets"]
            )
            edges = self._links(
                forest,
                distinct_sets.select("doc_id", "signature"),
                texts.drop("row_key"),
            )

            components_df = connected_components(edges).withColumnRenamed(
                "node", "doc_id"
            )
            component_lookup = (
                distinct_sets.join(components_df, "doc_id", "left")
                .where((F.col("n") > 1) | (F.col("component") < F.col("doc_id")))
                .select(
                    "fingerprint", F.coalesce("component", "doc_id").alias("component")
                )
            )
            component = F.coalesce("component", "doc_id")
            return persist_result(
                lookup_join(
                    sketches.drop("signature"),
                    materialize(component_lookup),
                    ["fingerprint"],
                ).select(
                    "doc_id",
                    "n_shingles",
                    component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept"),
                    "row_key",
                )
            )

    def _sketch(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in iter_chunks(rows):
            doc_ids, row_keys, texts = zip(*chunk)
            for doc_id, row_key, hashes in zip(
                doc_ids, row_keys, shingles.shingle_sets(texts, self.shingle_words)
            ):
                sketch = (
                    (xxhash.xxh3_128_digest(hashes), shingles.signature(hashes))
                    if len(hashes)
                    else (None, None)
                )
                yield doc_id, row_key, len(hashes), *sketch

    def _links(
        self, forest: ChosenPathForest, signatures: DataFrame, texts: DataFrame
    ) -> DataFrame:
        branches = forest.shared_branches(signatures)
        paths = branches.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
        members = materialize(signatures.join(paths, "doc_id"))
        sketches = members.select(
            "doc_id",
            F.substring("signature", 1, shingles.SIGNATURE_TOKENS).alias("sketch"),
        )
        labels = self._confirm(
            _group_around_medoids(forest, branches, sketches), texts
        ).toDF("doc_id", "label")

        node_assignments = members.join(labels, "doc_id", "left").select(
            "doc_id",
            F.coalesce("label", "doc_id").alias("label"),
            F.explode("nodes").alias("node"),
        )
        tiles = forest.tiles(forest.leaves(node_assignments, members))
        candidates = map_groups(
            tiles.join(sketches, "doc_id").select("tile", "doc_id", "label", "sketch"),
            partial(_find_candidate_groups, min_agreement=forest.min_agreement),
            "node long, doc_id long, label long",
        )
        groups = forest.tiles(as_leaves(candidates.distinct())).select(
            F.col("tile").alias("group"),
            F.col("doc_id").alias("rank"),
            "doc_id",
            "label",
        )
        return labels.union(self._confirm(groups, texts))

    def _confirm(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify each ``group`` on full shingle sets, linking each ``label`` to its component's first by ``rank``."""
        memberships = groups.groupBy("doc_id").agg(
            F.collect_list(F.struct("group", "rank", "label")).alias("groups")
        )
        candidate_texts = bloom_filtered_join(
            texts, materialize(memberships), "doc_id", "inner", ID_TABLE_BYTES
        )
        # Deduplicate rows with the same id and text, which would otherwise make the group size unbounded.
        members = candidate_texts.distinct().select(F.inline("groups"), "text")
        return materialize(
            map_groups(members, self._link_group, "label long, linked long")
        )

    def _link_group(
        self, ranks: Sequence[int], labels: Sequence[int], texts: Sequence[bytes]
    ) -> list[tuple]:
        labels = np.array(labels)
        chunks = iter_chunks(texts, size=len)
        shingle_sets = [
            hashes
            for chunk in chunks
            for hashes in shingles.shingle_sets(chunk, self.shingle_words)
        ]
        roots = shingles.component_roots(
            shingles.pairwise_similarity_mask(shingle_sets, self.threshold)
            | (labels[:, None] == labels)
        )
        return sorted(
            {
                edge
                for edge in zip(labels.tolist(), labels[roots].tolist())
                if edge[0] != edge[1]
            }
        )


def _row_key() -> Column:
    """Build a key that distinguishes rows with the same id but different texts."""
    return (
        F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))
        .cast("binary")
        .alias("row_key")
    )


def _group_around_medoids(
    forest: ChosenPathForest, branches: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Split each dense cluster into groups of bounded size, each with the cluster's medoid ranked first."""
    avg_node_size = F.avg("size").over(Window.partitionBy("doc_id"))
    heads = (
        branches.withColumn("crowding", avg_node_size)
        .groupBy("node")
        .agg(F.max(F.struct("crowding", F.col("doc_id").alias("head"))).alias("head"))
        .select("node", "head.*")
    )
    candidate_heads = lookup_join(
        branches.select("doc_id", "node"), materialize(heads), ["node"], "inner"
    )
    best_heads = (
        candidate_heads.repartition("doc_id")
        .groupBy("doc_id", "head", "crowding")
        .count()
        .where(F.col("count") >= MIN_COMMON_BRANCHES * forest.trees / forest.threshold)
        .groupBy("doc_id")
        .agg(F.max(F.struct("count", "head", "crowding")).alias("choice"))
    )
    # Each cluster member appears in many of its head's nodes, so their mean size bounds the cluster size.
    block = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("choice.crowding") / forest.leaf_size)
    )
    blocks = materialize(
        best_heads.join(sketches, "doc_id").select(
            F.xxhash64("choice.head", block).alias("group"),
            "doc_id",
            "choice.head",
            "sketch",
        )
    )
    block_medoids = map_groups(
        blocks, _find_medoid, "head long, closeness double, doc_id long"
    )
    medoids = block_medoids.groupBy("head").agg(
        F.max(F.struct("closeness", "doc_id"))["doc_id"].alias("centre")
    )
    joined_df = lookup_join(
        blocks.drop("sketch"), materialize(medoids), ["head"], "inner"
    )
    members = joined_df.select(
        "group", "centre", F.explode(F.array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    rank = F.when(F.col("doc_id") != F.col("centre"), F.col("doc_id"))
    return members.select(
        "group", rank.alias("rank"), "doc_id", F.col("doc_id").alias("label")
    )


def _find_medoid(
    doc_ids: Sequence[int], heads: Sequence[int], sketches: Sequence[bytes]
) -> Iterator[tuple]:
    avg_agreement = (
        shingles.pairwise_agreement_counts(sketches).sum(axis=1)
        - shingles.SIGNATURE_TOKENS
    ) / len(doc_ids)
    yield heads[0], float(avg_agreement.max()), doc_ids[avg_agreement.argmax()]


def _find_candidate_groups(
    doc_ids: Sequence[int],
    labels: Sequence[int],
    sketches: Sequence[bytes],
    min_agreement: int,
) -> Iterator[tuple]:
    """Yield the documents in a tile that are similar to one with a different label, grouped by connected component.

    Each group is keyed by its most frequent label, so that a label's candidates from all trees are verified together.
    """
    doc_ids = np.array(doc_ids)
    labels = np.array(labels)
    is_candidate = (shingles.pairwise_agreement_counts(sketches) >= min_agreement) & (
        labels[:, None] != labels
    )
    if not is_candidate.any():
        return
    roots = shingles.component_roots(is_candidate)
    for root in np.flatnonzero(np.bincount(roots) > 1):
        is_member = roots == root
        unique_labels, counts = np.unique(labels[is_member], return_counts=True)
        for doc_id, label in zip(
            doc_ids[is_member].tolist(), labels[is_member].tolist()
        ):
            yield int(unique_labels[counts.argmax()]), doc_id, label
