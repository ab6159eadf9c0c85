"""Test decontamination against a dynamic-programming edit distance. Benchmark items and documents are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from leadloom.llm import plans
from leadloom.llm.cgk import WindowHasher, min_substring_edit_distance
from leadloom.llm.decontamination import Decontaminator, ItemIndex
from leadloom.llm.words import odd_multipliers
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    read_sample_rows,
    table,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def plain_closest_match(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def apply_random_edits(item: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["extra", edited[pos]]])
    return edited


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(min_length, 80))
            for min_length in (1, 0)
        )
        assert min_substring_edit_distance(pattern, text) == plain_closest_match(
            pattern, text
        )


def test_embedding_preserves_symbol_order_and_realigns_after_deletion():
    symbols = odd_multipliers(0, 61)
    shifted = np.delete(symbols, 3)
    hasher = WindowHasher(60, walks=200)
    start = np.array([0])
    end = np.array([60])
    (embedding,), (shifted_embedding,) = hasher.embed(
        symbols, start, end
    ), hasher.embed(shifted, start, end)
    emitted = [symbol for symbol in dict.fromkeys(embedding[0].tolist()) if symbol]
    assert emitted == symbols[: len(emitted)].tolist()
    assert (symbols[:60] != shifted).mean() > 0.9 and np.median(
        (embedding != shifted_embedding).mean(axis=1)
    ) < 0.1


def test_finds_edited_items_with_target_recall_and_exact_distance():
    rng = random.Random(0)
    items = [
        generate_words(("item", n), size)
        for n, size in enumerate([*range(8, 70), 130, 200] * 8)
    ]
    texts = []
    for n, item in enumerate(items):
        leak = apply_random_edits(item, len(item) // 5 + (n % 8 == 0) * 3, rng)
        texts.append(
            generate_words(n, rng.choice([0, 12]))
            + leak
            + generate_words(-n, rng.choice([0, 12]))
        )
    index = ItemIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], Decontaminator()
    )
    actual = index.search([" ".join(text) for text in texts])
    distances = map(plain_closest_match, items, texts)
    expected = [
        [(n, distance)] if distance <= len(items[n]) // 5 else []
        for n, distance in enumerate(distances)
    ]
    assert all(
        matches in (expected_matches, [])
        for matches, expected_matches in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= 0.99 * sum(map(len, expected)) > 400


@pytest.mark.parametrize("kind", ["missing", "added", "replaced", "scattered"])
def test_finds_all_items_with_max_allowed_edits(kind):
    rng = random.Random(0)
    items = [
        generate_words(("item", n), size)
        for n, size in enumerate([*range(8, 70), 130, 200] * 4)
    ]
    texts = []
    for n, item in enumerate(items):
        n_edits = len(item) // 5
        pos = rng.randrange(len(item) - n_edits + 1)
        leak = (
            item[:pos]
            + ["other"] * n_edits * (kind != "missing")
            + item[pos + n_edits * (kind != "added") :]
        )
        leak = apply_random_edits(item, n_edits, rng) if kind == "scattered" else leak
        texts.append(
            generate_words(n, rng.choice([0, 12]))
            + leak
            + generate_words(-n, rng.choice([0, 12]))
        )
    index = ItemIndex(
        [(n, " ".join(item)) for n, item in enumerate(items)], Decontaminator()
    )
    expected = [[match] for match in enumerate(map(plain_closest_match, items, texts))]
    assert index.search([" ".join(text) for text in texts]) == expected


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_edge_case_rows_and_multi_block_benchmark(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    long_text = generate_prose("long", 30_000)
    chinese = "天地玄黄宇宙洪荒日月盈昃"
    suffix = long_text[-200:].split(" ", 1)[1]
    items = [
        (1, generate_prose(1, 30)),
        (1, generate_prose(1, 30)),
        (1, generate_prose(1, 32)),
        (None, generate_prose(2, 20)),
        (3, suffix),
    ]
    items += [
        (4, None),
        (5, ""),
        (6, "too short"),
        (7, chinese),
        (8, "Die Straße ist naß, sagt er heute früh"),
    ]
    matches_by_text = {
        f"{generate_prose(3, 40)} {generate_prose(1, 30).upper().replace(' ', ' | ')} {generate_prose(2, 20)}": [
            (None, 0),
            (1, 0),
        ],
        f"前言：{chinese}。": [(7, 0)],
        "«DIE STRASSE IST NASS»\u00a0— SAGT ER HEUTE FRÜH": [(8, 0)],
        f"too short {generate_prose(1, 15)}": [(6, 0)],
        f"too long {generate_prose(1, 15)}": [],
    }
    docs = documents(spark, [*enumerate(matches_by_text), *EDGE_CASE_DOCUMENTS])
    decontaminator = Decontaminator(block_bytes=1500)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    edge_case_matches = [
        (doc_id, [(3, 0)] if text == long_text else [])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        decontaminator.find(docs, benchmark),
        [*enumerate(matches_by_text.values()), *edge_case_matches],
    )
    assert_rows_equal(
        decontaminator.drop(docs, benchmark),
        docs.where("doc_id IS NULL OR doc_id NOT IN (0, 1, 2, 3, 1003)"),
    )


def test_short_items_require_exact_match_and_common_phrases_are_ignored(spark, caplog):
    items = [
        (size, " ".join(generate_words(("short", size), size))) for size in range(1, 8)
    ]
    leaks = [(size, f"so {text.upper()}!") for size, text in items] + [
        (7, items[-1][1])
    ] * 150
    clean = [
        (8, items[-1][1].split(" ", 1)[1]),
        *((n, f"on the whole {n}") for n in range(10, 160)),
    ]
    docs = documents(spark, leaks + clean)
    benchmark = table(spark, [*items, (9, "On the whole")], ITEMS_SCHEMA)
    expected = [(size, [(size, 0)]) for size, _ in leaks] + [
        (doc_id, []) for doc_id, _ in clean
    ]
    assert_rows_equal(Decontaminator().find(docs, benchmark), expected)
    assert "Left out 1 of 8 short items as ordinary phrases: [9]" in caplog.text
    assert_rows_equal(
        Decontaminator(ordinary_share=1).drop(docs, benchmark).select("doc_id"), [(8,)]
    )


def test_item_does_not_match_across_document_boundaries():
    item = generate_words("split", 20)
    index = ItemIndex([(1, " ".join(item))], Decontaminator())
    assert index.search(
        [" ".join(item[:10]), " ".join(item[10:]), "", " ".join(item)]
    ) == [[], [], [], [(1, 0)]]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_prose(1, 30))]), ([(1, "text")], []), ([(1, "")], [(1, "")])],
)
def test_empty_inputs_produce_no_matches(spark, rows, items):
    actual = Decontaminator().find(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(actual, [(doc_id, []) for doc_id, _ in rows])


def test_sample_document_leaks_match_reference(spark, sample_dir):
    items = [
        (item_id, tokenize_words(text))
        for item_id, text in read_sample_rows(
            sample_dir, "benchmark", "item_id", "text"
        )
    ]
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        vocab = set(words)
        candidates = [
            (n, item)
            for n, item in items
            if sum(word not in vocab for word in item) <= len(item) // 5
        ]
        matches = [
            (n, distance)
            for n, item in candidates
            if (distance := plain_closest_match(item, words)) <= len(item) // 5
        ]
        expected.append((doc_id, bool(matches), len(matches), matches))
    assert any(row[1] for row in expected)
    assert_rows_equal(plans.benchmark_leaks(spark, sample_dir), expected)
