"""Tests comparing the generic operators with plain Spark or brute-force reference implementations."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadloom.operators import ordered
from leadloom.operators.batches import split_by_time
from leadloom.operators.hierarchy import find_roots, subtree_sums
from leadloom.operators.joins import lookup_join
from leadloom.operators.quantiles import interpolated_quantile, ranked_histogram
from leadloom.operators.sampling import stratified_sample
from leadloom.operators.sizes import fits_broadcast, is_estimated_broadcastable
from leadloom.session import default_settings
from leadloom.workspace import materialize
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows where the keys "hot" and null each account for about a third, with many ties in ``step``."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            rng.choice([None, 1, 1, 2]),
            n,
            value,
        )
        for n, value in enumerate(rng.choices([None, -5, 0, 3, 8, 100], k=3000))
    ]
    return spark.createDataFrame(
        rows, "key string, step int, id long, value long"
    ).repartition(8, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("k7", 4), ("unused", 5)],
        "key string, n int",
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_handles_small_input_and_large_lookup_table(spark, how):
    df = spark.range(-2, 6).select(
        F.nullif(F.floor(F.col("id") / 2), F.lit(0)).alias("key")
    )
    lookup_df = spark.range(2_000_000).select(
        F.floor(F.col("id") / 2).alias("key"), "id"
    )
    assert fits_broadcast(df) and not fits_broadcast(lookup_df)
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_keys_across_partitions(
    spark, skewed, no_broadcasts
):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, n int")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = (
            lookup_join(skewed, lookup_df, ["key"])
            .select("key", F.spark_partition_id())
            .collect()
        )
    for key in ("hot", None):
        assert (
            len(
                {
                    partition_id
                    for row_key, partition_id in key_partitions
                    if row_key == key
                }
            )
            > 2
        )


def test_salted_lookup_distributes_hot_key_from_single_input_partition(
    spark, no_broadcasts
):
    df = spark.range(3000, numPartitions=1).withColumn("key", F.least("id", F.lit(1)))
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        num_partitions = (
            lookup_join(df, spark.range(2).toDF("key"), ["key"])
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
    assert num_partitions > 3


def test_lookup_rows_are_replicated_only_for_hot_keys(spark, no_broadcasts):
    df = spark.range(3000).select(F.greatest("id", F.lit(1000)).alias("key"), "id")
    plan = (
        lookup_join(df, spark.range(3000).toDF("key"), ["key"])
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert set(re.findall(r" IN \((.*?)\) THEN", plan)) == {
        str(df.select(F.xxhash64("key")).first()[0])
    }


def test_highly_compressed_table_is_not_broadcast(spark, skewed, tmp_path):
    notes_df = spark.range(3000).select(
        F.lit("k7").alias("key"), F.repeat(F.lit("x"), 9000).alias("note")
    )
    notes_df.write.save(f"{tmp_path}/t")
    lookup_df = spark.read.load(f"{tmp_path}/t")
    assert (
        is_estimated_broadcastable(lookup_df)
        and not fits_broadcast(lookup_df)
        and fits_broadcast(lookup_df.select("key"))
    )
    assert (
        "Broadcast"
        not in lookup_join(skewed, lookup_df, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    "keys", [["key"], [], ["pair"]], ids=["hot groups", "one group", "tiny groups"]
)
def test_window_columns_match_native_window_functions(skewed, keys):
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    skewed = skewed.withColumn("pair", F.floor(F.col("id") / 2))
    window = Window.partitionBy(*keys).orderBy("step", "id")
    actual_df = ordered.with_window_columns(
        skewed,
        keys,
        ["step", "id"],
        place=ordered.position(),
        so_far=ordered.running_sum(amount),
        total=ordered.group_sum(amount),
        before=ordered.lag(value),
        after=ordered.lead(value),
    )
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy(*keys)),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    assert_rows_equal(actual_df, expected_df)


def test_skewed_groups_are_split_into_small_slices(skewed):
    sliced_df = ordered.OrderedGroups(skewed, ["key"], ["step", "id"]).with_slice(
        skewed
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] < 300
    )


def test_planning_stays_fast_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    start_time = time.monotonic()
    numbered_df = ordered.with_window_columns(
        session.range(300_000), [], ["id"], place=ordered.position()
    )
    assert numbered_df.where("place = id + 1").count() == 300_000
    assert time.monotonic() - start_time < 60


def test_ties_share_a_rank(skewed):
    non_null_df = skewed.where("value IS NOT NULL")
    expected_df = non_null_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    )
    for df in (non_null_df, materialize(non_null_df)):
        assert_rows_equal(ordered.with_rank(df, "rank", -F.col("value")), expected_df)


@pytest.mark.parametrize("few_values", [True, False])
def test_quantiles_match_numpy(skewed, few_values):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    values_by_key = {}
    for row in skewed.where("value IS NOT NULL").collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    histogram_df = ranked_histogram(skewed, ["key"], "value", few_values=few_values)
    actual_df = histogram_df.groupBy("key").agg(
        *[interpolated_quantile("value", p) for p in probabilities]
    )
    assert_rows_equal(
        actual_df,
        [
            (key, *np.quantile(values, probabilities).tolist())
            for key, values in values_by_key.items()
        ],
    )


def generate_parent_map(seed: int) -> dict[str, str | None]:
    """Generate a child-to-parent map with a deep chain, a star, a long cycle with a tail, and randomly linked nodes."""
    rng = random.Random(seed)
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(70)} | {
        "chain70": None,
        "hub": None,
    }
    parents |= {f"spoke{n}": "hub" for n in range(100)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 19}" for n in range(19)} | {
        "a_tail": "ring3"
    }
    random_nodes = [f"free{n}" for n in range(80)]
    candidate_parents = [*random_nodes, "ring0", None]
    return parents | {
        node: rng.choice([parent for parent in candidate_parents if parent != node])
        for node in random_nodes
    }


def get_ancestor_path(parents: dict, node: str) -> list[str]:
    path = [node]
    while parents.get(path[-1]) not in (None, *path):
        path.append(parents[path[-1]])
    return path


GRAPHS = {
    "mixed": generate_parent_map(0),
    "ring of two": {"a": "b", "b": "a"},
    "ring of eight": {f"n{n}": f"n{(n + 3) % 8}" for n in range(8)},
    "no links": {"a": None, "b": None},
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_roots_match_brute_force_traversal(spark, graph):
    parents = GRAPHS[graph] | {"orphan": "unlisted"}
    expected = []
    for node, parent in parents.items():
        path = get_ancestor_path(parents, node)
        root_and_depth = (
            (None, None) if parents.get(path[-1]) else (path[-1], len(path) - 1)
        )
        expected.append((node, parent, *root_and_depth))
    assert_rows_equal(
        find_roots(
            spark.createDataFrame(parents.items(), "node string, parent string")
        ),
        expected,
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_subtree_sums_match_brute_force_traversal(spark, graph):
    parents, expected = GRAPHS[graph], Counter()
    rows = [
        (node, parent, (-3) ** (n % 7) + n)
        for n, (node, parent) in enumerate(parents.items())
    ]
    for node, _, amount in rows:
        expected.update(dict.fromkeys(get_ancestor_path(parents, node), amount))
    sums_df = subtree_sums(
        spark.createDataFrame(rows, "node string, parent string, amount long"),
        ["amount"],
    )
    assert_rows_equal(sums_df.select("node", "amount"), expected.items())


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(4001).withColumn(
        "stratum", F.when(F.col("id") == 0, "one").when(F.col("id") <= 3000, "many")
    )
    sample = stratified_sample(df, "stratum", "id", one_in=20).collect()
    sample_counts = Counter((row.stratum, row.stratum_size) for row in sample)
    assert sample_counts == {("one", 1): 1, ("many", 3000): 150, (None, 1000): 50}
    assert abs(sum(0 < row.id <= 1500 for row in sample) - 75) <= 1.5 * math.sqrt(150)
    assert_rows_equal(
        stratified_sample(
            df.orderBy(F.desc("id")).repartition(3), "stratum", "id", one_in=20
        ),
        sample,
    )
    assert set(
        stratified_sample(df, "stratum", "id", one_in=20, seed=1).collect()
    ) != set(sample)


@pytest.mark.parametrize("microseconds", [[0], [0, 0, 1], range(0, 1000, 7)])
def test_time_batches_are_consecutive_and_complete(spark, microseconds):
    rows = [
        (datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n),)
        for n in microseconds
    ]
    batches = split_by_time(spark.createDataFrame(rows, "at timestamp_ntz"), "at", 3)
    assert [
        tuple(row) for batch_df in batches for row in sorted(batch_df.collect())
    ] == rows
