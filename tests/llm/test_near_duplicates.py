"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from leadloom.llm import plans, shingles
from leadloom.llm.chosen_path import ChosenPathForest
from leadloom.llm.components import connected_components
from leadloom.llm.near_duplicates import NearDuplicateDetector
from leadloom.llm.words import odd_multipliers
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_random_strings,
    read_sample_rows,
    table,
    generate_words,
)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )


def find_connected_components(edges: list[tuple]) -> dict:
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    shingled_docs = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(
            [row for row in shingled_docs if row[0] is not None and row[1]], 2
        )
        if 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    labels = find_connected_components(edges)
    return [
        (
            doc_id,
            len(doc_shingles),
            labels.get(doc_id, doc_id),
            labels.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, doc_shingles in shingled_docs
    ]


def make_near_duplicate(words: list[str], seed: int, n_edits: int) -> str:
    rng, edited = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


def build_near_duplicate_corpus() -> list[tuple]:
    """Build exact duplicates, dense and sparse clusters, a long chain, a shared passage and borderline pairs."""
    chain = generate_words("chain", 500)
    passage = generate_words("passage", 60)
    texts = [" ".join(generate_words("copy", 40))] * 150 + [
        "Two WORDS",
        "two\n\twords ",
        "É",
        "é",
    ]
    texts += [
        make_near_duplicate(generate_words("dense", 200), n, n % 3) for n in range(120)
    ]
    texts += [
        make_near_duplicate(generate_words("loose", 100), n, 2 + n % 4)
        for n in range(120)
    ] + [" ".join(generate_words("loose", 100))]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 400, 10)]
    texts += [" ".join(passage + generate_words(n, 30)) for n in range(100)]
    texts += [
        " ".join(generate_words(("edge", n), size))
        for n in range(30)
        for size in (104, 79 - n % 2)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


def test_shingle_counts_and_similarity_match_python_sets(monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_AT_ONCE", 5)
    texts = generate_random_strings(
        ["a ", "A ", "b\n", "b", "\x00", "é ", "x" * 15, "\u00a0", " "], 150, longest=30
    )
    hashed = list(shingles.shingle_sets([text.encode() for text in texts], 5))
    reference = list(map(shingle_set, texts))
    assert list(map(len, hashed)) == list(map(len, reference))
    expected = [
        [bool(a & b) and 5 * len(a & b) >= len(a | b) for b in reference]
        for a in reference
    ]
    assert shingles.pairwise_similarity_mask(hashed, 0.2).tolist() == expected


def test_groups_match_brute_force_with_deep_trees(spark, no_broadcasts):
    rows = build_near_duplicate_corpus()
    assert_rows_equal(
        NearDuplicateDetector(leaf_size=16).components(documents(spark, rows)),
        deduplicate_brute_force(rows),
    )


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr("leadloom.llm.near_duplicates.ID_TABLE_BYTES", -1)
    rows = build_near_duplicate_corpus()
    docs = documents(spark, rows)
    deduplicated = NearDuplicateDetector().drop(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        row for row, result in zip(rows, deduplicate_brute_force(rows)) if result[-1]
    }
    assert_rows_equal(
        deduplicated.where("row = 'mine' AND row_key = 'mine'").select(
            "doc_id", "text"
        ),
        expected,
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        plans.near_duplicate_groups(spark, sample_dir), deduplicate_brute_force(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().drop(documents(spark, [])).isEmpty()


def test_pairs_at_threshold_collide_at_max_depth_with_expected_recall(spark):
    n_pairs = 1500
    forest = ChosenPathForest.for_recall(0.75, 0.9, leaf_size=10, n_sets=300)
    token_pools = odd_multipliers(99, n_pairs, 80)
    rows = [
        (n, shingles.signature(subset))
        for n, pool in enumerate(token_pools)
        for subset in (pool[:70], pool[10:])
    ]
    signatures = table(spark, rows, "pair long, tokens binary").select("pair", "tokens")
    assignments = signatures.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(forest.trees)))
    )
    for _ in range(forest.depth):
        assignments = forest.branch(
            assignments.withColumn("signature", F.col("tokens"))
        )
    n_colliding = (
        assignments.groupBy("pair", "node")
        .count()
        .where("count = 2")
        .select("pair")
        .distinct()
        .count()
    )
    assert forest.depth == 4 and 0.85 <= n_colliding / n_pairs < 0.99


def test_tiles_cover_cross_label_pairs_and_skip_main_label_self_join(spark):
    labels = [0] * 200 + list(range(1, 31))
    leaves = spark.createDataFrame(
        [(7, n, label, 0, 200, 30) for n, label in enumerate(labels)],
        "node long, doc_id long, label long, main_label long, insiders long, outsiders long",
    )
    tiled = ChosenPathForest(
        0.75, leaf_size=10, depth=2, trees=1, min_agreement=0
    ).tiles(leaves)
    tiles = [
        row[1] for row in tiled.groupBy("tile").agg(F.collect_set("doc_id")).collect()
    ]
    candidate_pairs = {pair for tile in tiles for pair in combinations(sorted(tile), 2)}
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(230), 2) if labels[a] != labels[b]
    }
    assert len(tiles) == 3 + 3 * 20 and max(map(len, tiles)) < 40


def test_connected_components_on_path_star_and_random_graphs(spark, no_broadcasts):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 400)), (5, 5)]
    edges += [(rng.randrange(500, 700), rng.randrange(700, 900)) for _ in range(200)]
    actual = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert_rows_equal(actual, find_connected_components(edges).items())
