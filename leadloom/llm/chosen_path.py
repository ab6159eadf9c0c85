"""Trees for the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples MinHash signature positions, 1 / threshold on average, and routes each of its documents to one
child per position, keyed by the document's token at that position. Two documents at the threshold therefore share
one child on average and have a reasonable probability of sharing a full path, while dissimilar ones diverge early.
Independent trees raise that probability to the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.shingles import MORE_TOKEN_BYTES, SIGNATURE_TOKENS
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import union_all
from leadloom.workspace import materialize, materialize_with_metrics

# Assumed factor by which node size shrinks per level. Sets the depth needed to split the corpus into leaves.
SHRINKAGE = 2.5
# Fraction of the false negative budget allocated to signature filtering. The rest is allocated to the trees.
SCREEN_SHARE = 0.01

_DRAWS = 2**20


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters. A pair qualifies for verification if its signatures share ``min_agreement`` tokens."""

    threshold: float
    leaf_size: int
    depth: int
    trees: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, leaf_size: int, n_sets: int
    ) -> ChosenPathForest:
        """Return the smallest forest that achieves ``recall`` for pairs at ``threshold``, even at full depth."""
        depth = max(2, math.ceil(math.log(max(n_sets / leaf_size, 1), SHRINKAGE)))
        tokens = SIGNATURE_TOKENS
        pmf = [
            math.comb(tokens, n) * threshold**n * (1 - threshold) ** (tokens - n)
            for n in range(tokens + 1)
        ]
        min_agreement = sum(
            cdf <= SCREEN_SHARE * (1 - recall) for cdf in accumulate(pmf)
        )
        miss_probs = [
            1
            - _survival_probability(n / tokens, 1 / threshold, depth)
            * (n >= min_agreement)
            for n in range(tokens + 1)
        ]
        trees = next(
            n
            for n in count(1)
            if sum(p * miss**n for p, miss in zip(pmf, miss_probs)) <= 1 - recall
        )
        return cls(threshold, leaf_size, depth, trees, min_agreement)

    def shared_branches(self, sets: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``node`` and node ``size`` for all first-level nodes that contain multiple sets."""
        roots = sets.withColumn(
            "node", F.explode(F.sequence(F.lit(1), F.lit(self.trees)))
        )
        assignments = self.branch(roots)
        shared_nodes = (
            assignments.groupBy("node")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > 1)
        )
        return materialize(
            lookup_join(assignments, materialize(shared_nodes), ["node"], "inner")
        )

    def leaves(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        """Split the nodes in ``assignments`` (``doc_id``, ``label``, ``node``) until pairwise comparison is cheap.

        Documents with the same label are already connected and need not be compared. Single-label nodes are therefore
        pruned, and a node becomes a leaf once at most ``leaf_size`` documents differ from its most frequent label.
        """
        leaves_by_level = []
        for level in range(1, self.depth + 1):
            assignments = materialize(assignments)
            needs_split = (F.col("outsiders") > self.leaf_size) & F.lit(
                level < self.depth
            )
            nodes, metrics = materialize_with_metrics(
                _mixed_label_nodes(assignments), crowded=F.count_if(needs_split)
            )
            leaves_by_level.append(
                lookup_join(assignments, nodes.where(~needs_split), ["node"], "inner")
            )
            if not metrics["crowded"]:
                break
            to_split = lookup_join(
                assignments,
                nodes.where(needs_split).select("node"),
                ["node"],
                "left_semi",
            )
            paths = to_split.groupBy("doc_id", "label").agg(
                F.collect_list("node").alias("nodes")
            )
            sets = materialize(sets.select("doc_id", "signature").join(paths, "doc_id"))
            assignments = self.branch(
                sets.select(
                    "doc_id", "label", "signature", F.explode("nodes").alias("node")
                )
            )
        return union_all(leaves_by_level)

    def tiles(self, leaves: DataFrame) -> DataFrame:
        """Split each leaf into tiles (block pairs) so that any two documents with different labels share a tile.

        A small leaf is a single tile. Blocks contain about ``leaf_size`` documents, and blocks of the most frequent
        label are never paired with each other.
        """
        n_other_blocks = F.ceil(F.col("outsiders") / self.leaf_size)
        n_main_blocks = F.ceil(F.col("insiders") / self.leaf_size)
        has_main_label = F.col("label") == F.col("main_label")
        doc_hash = F.xxhash64("doc_id")
        block = F.when(
            has_main_label, n_other_blocks + F.pmod(doc_hash, n_main_blocks)
        ).otherwise(F.pmod(doc_hash, n_other_blocks))
        partners = F.sequence(
            F.lit(0),
            F.when(has_main_label, n_other_blocks).otherwise(
                n_other_blocks + n_main_blocks
            )
            - 1,
        )
        paired = leaves.select(
            "node",
            "doc_id",
            "label",
            block.alias("block"),
            F.explode(partners).alias("partner"),
        )
        tile = F.xxhash64(
            "node", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return paired.where(F.col("block") != F.col("partner")).select(
            tile.alias("tile"), "doc_id", "label"
        )

    def branch(self, assignments: DataFrame) -> DataFrame:
        """Replace each ``node`` with the child nodes selected by the row's ``signature``."""
        fanout = F.floor(
            1 / self.threshold + F.pmod(F.xxhash64("node"), _DRAWS) / _DRAWS
        )
        branches = assignments.withColumn(
            "choice", F.explode(F.sequence(F.lit(1), fanout))
        )
        token_index = F.pmod(F.xxhash64("node", "choice"), SIGNATURE_TOKENS).cast("int")
        prefix = F.substring("signature", token_index + 1, 1)
        suffix = F.substring(
            "signature",
            SIGNATURE_TOKENS + token_index * MORE_TOKEN_BYTES + 1,
            MORE_TOKEN_BYTES,
        )
        return branches.withColumn(
            "node", F.xxhash64("node", "choice", prefix, suffix)
        ).drop("choice", "signature")


def _survival_probability(
    similarity: float, branching_factor: float, depth: int
) -> float:
    """Return the probability that two signatures with this fraction of equal tokens share a ``depth``-step path."""
    min_fanout, p_extra_branch = divmod(branching_factor, 1)
    p_survival = 1.0
    for _ in range(depth):
        p_miss = 1 - similarity * p_survival
        p_survival = 1 - p_miss**min_fanout * (
            1 - p_extra_branch + p_extra_branch * p_miss
        )
    return p_survival


def as_leaves(assignments: DataFrame) -> DataFrame:
    """Convert ``assignments`` to the output schema of :meth:`ChosenPathForest.leaves` without splitting any node."""
    assignments = materialize(assignments)
    return lookup_join(
        assignments, materialize(_mixed_label_nodes(assignments)), ["node"], "inner"
    )


def _mixed_label_nodes(assignments: DataFrame) -> DataFrame:
    """Return multi-label nodes with their most frequent label and the document counts with and without it."""
    label_counts = assignments.groupBy("node", "label").count()
    nodes = label_counts.groupBy("node").agg(
        F.max(F.struct("count", "label"))["label"].alias("main_label"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return nodes.where(F.col("outsiders") > 0)
