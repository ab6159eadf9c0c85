"""Test fuzzy name matching against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leadloom.operators.fuzzy import find_nearest_names
from leadloom.plans.crm_loading import unmatched_account_suggestions
from leadloom.sources.tables import Tables
from tests.comparing import assert_rows_equal


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, exiting early with ``max_distance + 1`` once it must exceed the limit."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def find_closest_match(
    text: str, candidates: dict[str, str], max_distance: int
) -> tuple:
    distance, name = min(
        (edit_distance(text, candidate, max_distance), name)
        for name, candidate in candidates.items()
    )
    return (name, distance) if distance <= max_distance else (None, None)


@pytest.mark.parametrize(
    ("max_distance", "pairs_per_bucket"), [(2, 10**6), (2, 4), (1, 4), (3, 200)]
)
def test_nearest_names_match_brute_force_regardless_of_bucket_splits(
    spark, max_distance, pairs_per_bucket
):
    rng = random.Random(max_distance)

    def generate_names(count: int, alphabet: str) -> dict[str, str]:
        stems = [
            "".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(count)
        ]
        names = [stem + rng.choice(["", "", " holdings", " holdngs"]) for stem in stems]
        return {name: name.lower() for name in names}

    candidates = generate_names(150, "abcAé🌿")
    queries = generate_names(200, "abcxyé🌿")
    actual_df = find_nearest_names(
        *[
            spark.createDataFrame(side.items(), "name string, text string")
            for side in (queries, candidates)
        ],
        max_distance,
        pairs_per_bucket,
    )
    expected = [
        (name, *find_closest_match(text, candidates, max_distance))
        for name, text in queries.items()
    ]
    assert_rows_equal(actual_df, [row for row in expected if row[1] is not None])


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_account_suggestions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    has_account = F.col("account").isNotNull()
    accounts = Tables(spark, data_dir)["accounts"].where(has_account).collect()
    candidates = {row.account: row.account.strip(" ").lower() for row in accounts}
    deal_counts = (
        Tables(spark, data_dir)["deals"]
        .where(has_account)
        .groupBy("account")
        .count()
        .collect()
    )
    expected = [
        (name, count, *find_closest_match(name.strip(" ").lower(), candidates, 2))
        for name, count in deal_counts
        if name not in candidates
    ]
    assert_rows_equal(unmatched_account_suggestions(spark, data_dir), expected)
