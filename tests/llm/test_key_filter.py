"""Test Bloom-filtered joins against regular joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadloom.llm.key_filter import KeyBloomFilter, bloom_filtered_join
from leadloom.workspace import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


def test_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, no_broadcasts
):
    df = spark.range(100_000)
    candidates, unmatched = KeyBloomFilter.of(
        materialize(df.where("id % 10 = 0")), "id"
    ).divide(df)
    assert candidates.where("id % 10 = 0").count() == 10_000
    assert 100_000 - unmatched.count() == candidates.count() < 10_900
    assert (
        "hashpartitioning"
        not in candidates._jdf.queryExecution().executedPlan().toString()
    )


def test_saturated_filter_respects_max_blocks_without_false_negatives(spark):
    keys = materialize(spark.range(5000))
    bloom_filter = KeyBloomFilter.of(keys, "id", max_blocks=2)
    assert bloom_filter.blocks.count() == 2 and bloom_filter.divide(keys)[1].isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [[], [None, 5, 5, 7, 1004, 2**63 - 1, 99_999]])
def test_bloom_filtered_join_matches_regular_join(spark, how, keys):
    rows = [
        *((n, "text") for n in range(200)),
        *[(7, "hot")] * 100,
        *EDGE_CASE_DOCUMENTS,
    ]
    left = documents(spark, rows).select("doc_id", "text")
    right = materialize(
        spark.range(1).select(
            F.posexplode(F.lit(keys).cast("array<long>")).alias("place", "doc_id")
        )
    )
    assert_rows_equal(
        bloom_filtered_join(left, right, "doc_id", how, broadcast_bytes=-1),
        left.join(right, "doc_id", how),
    )
