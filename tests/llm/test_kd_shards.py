"""Test that k-d shards cover every row, are balanced by byte size and form axis-aligned boxes in metadata space."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from leadloom.llm import plans
from leadloom.llm.kd_shards import assign_shards
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, read_sample_rows, table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars double"
)


def validate_and_group_by_shard(assignments, rows: list[tuple]) -> dict[int, list]:
    """Group assignments by shard, asserting that every input row is present and that slots are contiguous."""
    actual = assignments.collect()
    shards = defaultdict(list)
    payloads = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_rows_equal(
        [row[:3] for row in actual],
        [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in payloads],
    )
    for row in actual:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_grid_splits_into_quadrants_of_target_size(spark):
    rows = [(n, f"{n:04}", n % 32, n // 32 * 1000) for n in range(1024)]
    grid = table(spark, rows, "doc_id long, text string, x int, y int")
    shards = validate_and_group_by_shard(
        assign_shards(grid, ["x", "y"], target_bytes=1024 * 5 // 4), rows
    )
    quadrants = {
        shard: {(row.doc_id % 32 // 16, row.doc_id // 512) for row in shard_rows}
        for shard, shard_rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_shards_are_balanced_despite_skew_and_duplicates(spark, no_broadcasts):
    rng = random.Random(0)
    texts = (
        ["copy " * 40] * 1000
        + ["pair " * 30] * 200
        + [f"{n} " * rng.randrange(80) for n in range(1800)]
    )
    n_chars_values = [None, float("nan"), float("inf"), 1.0, 2.0, 3.0]
    rows = [
        (
            doc_id,
            text,
            *map(
                rng.choice,
                ([None, "en", "en", "de"], ["hot", str(doc_id)], n_chars_values),
            ),
        )
        for doc_id, text in [
            *enumerate(texts, 2000),
            *EDGE_CASE_DOCUMENTS[:5],
            *EDGE_CASE_DOCUMENTS[7:],
        ]
    ]
    shards = validate_and_group_by_shard(
        assign_shards(table(spark, rows, DOCUMENTS_SCHEMA), shards=5), rows
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(5)]
    assert len(shards) == 5 and max(shard_sizes) < 1.03 * min(shard_sizes)
    assert (
        sum(
            any(3000 <= (row.doc_id or 0) < 3200 for row in shard_rows)
            for shard_rows in shards.values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 100_000, None, None, None)]], ids=["empty", "one row"]
)
def test_fewer_rows_than_shards(spark, rows):
    assert set(
        validate_and_group_by_shard(
            assign_shards(table(spark, rows, DOCUMENTS_SCHEMA), shards=2), rows
        )
    ) <= {0, 1}


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="target_bytes"):
        assign_shards(table(spark, [], DOCUMENTS_SCHEMA))


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    shards = validate_and_group_by_shard(
        plans.balanced_shards(spark, sample_dir),
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
    )
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert len(shards) == 8 and max(shard_sizes) < 1.1 * min(shard_sizes)
    assignments = {
        (row.size, row.text_crc32, row.shard)
        for shard_rows in shards.values()
        for row in shard_rows
    }
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
