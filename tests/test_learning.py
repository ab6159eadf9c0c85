"""Tests for the ML models on held-out data, with metrics and baselines computed independently of the job reports."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.learning.deal_models import predict_cycles, predict_wins
from leadloom.learning.lead_models import classify_urgency, recommend_instruments
from leadloom.learning.segments import segment_accounts
from leadloom.plans import predictions, sql
from leadloom.plans.predictions import DEAL_CUTOFF, LEAD_CUTOFF
from leadloom.schemas import ACCOUNTS
from leadloom.sources.outputs import read_output
from leadloom.sources.tables import Tables
from tests.comparing import assert_rows_equal, run_sql

ANSWERED_ITEMS_SQL = f"""
WITH {sql.VALIDATED_REPLIES}
SELECT item_id, polled_at < '{LEAD_CUTOFF}', urgency_flag, recommended_instruments
FROM {sql.FEED_ITEMS} LEFT JOIN answers USING (item_id)
"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


@pytest.fixture
def has_signal(tables, sample_dir):
    """Return whether the data has signal. The edge-case tables are random, so no model can beat a baseline on them."""
    return tables.folder == sample_dir


def test_win_probabilities(tables, has_signal, tmp_path):
    _, reference_rows = run_sql(
        f"""
        SELECT opportunity_id, CASE WHEN {sql.IS_CLOSED} THEN deal_stage = 'Won' END,
            (count(*) FILTER (is_past AND deal_stage = 'Won') OVER same + 1) / (count(*) FILTER (is_past) OVER same + 2)
        FROM (SELECT *, coalesce({sql.IS_CLOSED} AND close_date < '{DEAL_CUTOFF}', false) AS is_past FROM deals)
        WINDOW same AS (PARTITION BY {sql.PRODUCT_KEY}) QUALIFY NOT is_past
        """,
        tables.folder,
    )
    dimensions = tables["sales_teams"], tables["products"], tables["accounts"]
    run = predict_wins(tables["deals"], *dimensions, DEAL_CUTOFF, str(tmp_path))
    assert_rows_equal(
        run.scores.select("opportunity_id"), [row[:1] for row in reference_rows]
    )
    scores = dict(run.scores.collect())
    assert all(0 < score < 1 for score in scores.values())

    held_out = [
        (is_won, scores[deal_id], win_rate)
        for deal_id, is_won, win_rate in reference_rows
        if is_won is not None
    ]
    log_loss, baseline_log_loss = (
        fmean(-math.log(row[n] if row[0] else 1 - row[n]) for row in held_out)
        for n in (1, 2)
    )
    assert_rows_equal(run.report, [(len(held_out), log_loss, baseline_log_loss)])
    assert log_loss <= 0.99 * baseline_log_loss or not has_signal


def test_sales_cycle_predictions(tables, has_signal, tmp_path):
    _, reference_rows = run_sql(
        f"""
        SELECT opportunity_id, days,
            coalesce(
                median(days) FILTER (is_past AND product IS NOT NULL) OVER (PARTITION BY {sql.PRODUCT_KEY}),
                median(days) FILTER (is_past) OVER ()
            )
        FROM (
            SELECT *, CASE WHEN deal_stage = 'Won' THEN close_date - engage_date END AS days,
                days IS NOT NULL AND close_date < '{DEAL_CUTOFF}' AS is_past
            FROM deals WHERE deal_stage IN ('Won', 'Engaging') AND engage_date IS NOT NULL
        )
        QUALIFY NOT is_past
        """,
        tables.folder,
    )
    run = predict_cycles(
        tables["deals"],
        tables["sales_teams"],
        tables["products"],
        DEAL_CUTOFF,
        str(tmp_path),
    )
    assert_rows_equal(
        run.scores.select("opportunity_id"), [row[:1] for row in reference_rows]
    )
    scores = dict(run.scores.collect())
    assert all(0 <= score < math.inf for score in scores.values())

    held_out = [
        (days, scores[deal_id], median)
        for deal_id, days, median in reference_rows
        if days is not None
    ]
    mae, baseline_mae = (
        fmean(abs(row[0] - row[n]) for row in held_out) for n in (1, 2)
    )
    assert_rows_equal(run.report, [(len(held_out), mae, baseline_mae)])
    assert mae <= baseline_mae or not has_signal


def test_deal_scores_ignore_post_cutoff_outcomes_and_row_order(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    deals_df = tables["deals"]
    is_future_win = (F.col("deal_stage") == "Won") & (
        F.col("close_date") >= F.lit(DEAL_CUTOFF)
    )
    overrides = {"deal_stage": "Engaging", "close_date": None, "close_value": None}
    masked_df = deals_df.withColumns(
        {
            name: F.when(is_future_win, overrides[name]).otherwise(F.col(name))
            for name in overrides
        }
    )
    for predict, table_names in [
        (predict_wins, ["products", "accounts"]),
        (predict_cycles, ["products"]),
    ]:
        dimensions = [tables[name] for name in ["sales_teams", *table_names]]
        original_scores, masked_scores = (
            predict(
                df, *dimensions, DEAL_CUTOFF, str(tmp_path / predict.__name__)
            ).scores.collect()
            for df in (deals_df, masked_df.repartition(5))
        )
        assert dict(original_scores) == dict(masked_scores)


def test_urgency_predictions(tables, has_signal, tmp_path):
    _, items = run_sql(ANSWERED_ITEMS_SQL, tables.folder)
    run = classify_urgency(
        tables["intake_feed"].distinct(),
        tables["model_replies"],
        LEAD_CUTOFF,
        str(tmp_path),
    )
    assert_rows_equal(
        run.scores.select("item_id"),
        [(item_id,) for item_id, is_past, *_ in items if not is_past],
    )
    predicted_labels = dict(run.scores.drop("row_number").collect())
    assert set(predicted_labels.values()) <= {"High", "Medium", "Low"}

    ((majority_class, _),) = Counter(
        label for _, is_past, label, _ in items if is_past and label
    ).most_common(1)
    held_out = [
        (label, predicted_labels[item_id])
        for item_id, is_past, label, _ in items
        if label and not is_past
    ]
    errors = sum(label != prediction for label, prediction in held_out)
    baseline_errors = sum(row[0] != majority_class for row in held_out)
    assert_rows_equal(
        run.report.agg(F.sum("held_out_items"), F.sum("errors")),
        [(len(held_out), errors)],
    )
    assert errors <= baseline_errors / 2 or not has_signal


def test_instrument_probabilities(tables, has_signal, tmp_path):
    _, items = run_sql(ANSWERED_ITEMS_SQL, tables.folder)
    train_labels = [
        set(labels) for _, is_past, _, labels in items if is_past and labels is not None
    ]
    test_labels = {
        item_id: labels for item_id, is_past, _, labels in items if not is_past
    }
    counts = Counter(name for labels in train_labels for name in labels)
    base_rates = {
        name: count / len(train_labels)
        for name, count in counts.items()
        if count * 50 >= len(train_labels)
    }

    run = recommend_instruments(
        tables["intake_feed"].distinct(),
        tables["model_replies"],
        LEAD_CUTOFF,
        str(tmp_path),
    )
    assert_rows_equal(
        run.scores.drop("probability"),
        [(item_id, name) for item_id in test_labels for name in base_rates],
    )
    scores = run.scores.collect()
    assert all(0 <= row.probability <= 1 for row in scores)

    held_out = [
        (name in test_labels[item_id], prob, base_rates[name])
        for item_id, name, prob in scores
        if test_labels[item_id] is not None
    ]
    mse, baseline_mse = (
        fmean((row[0] - row[n]) ** 2 for row in held_out) for n in (1, 2)
    )
    assert_rows_equal(
        run.report.agg(F.avg("squared_error"), F.avg("baseline_squared_error")),
        [(mse, baseline_mse)],
    )
    assert mse <= 0.7 * baseline_mse or not has_signal


def test_frequent_instrument_sets_match_brute_force_counts(spark, tables):
    _, baskets = run_sql(
        f"WITH {sql.VALIDATED_REPLIES} SELECT recommended_instruments FROM answers",
        tables.folder,
    )
    counts = Counter()
    for itemset, frequency in Counter(
        tuple(sorted(set(instruments))) for (instruments,) in baskets
    ).items():
        counts.update(
            {
                subset: frequency
                for size in range(len(itemset))
                for subset in combinations(itemset, size + 1)
            }
        )
    expected = [
        (itemset, len(itemset), n, n / len(baskets))
        for itemset, n in counts.items()
        if n * 20 >= len(baskets)
    ]
    assert_rows_equal(predictions.instrument_bundles(spark, tables.folder), expected)


def test_segments_are_compact_and_deterministic(spark, tables, has_signal, tmp_path):
    _, feature_rows = run_sql(
        """
        SELECT account, ln(max(revenue)), ln(max(employees)), max(year_established) AS founded
        FROM accounts WHERE account IS NOT NULL GROUP BY account
        HAVING max(revenue) > 0 AND max(employees) > 0 AND founded IS NOT NULL ORDER BY account
        """,
        tables.folder,
    )
    rows = sorted(segment_accounts(tables["accounts"], str(tmp_path)).collect())
    assert [row.account for row in rows] == [row[0] for row in feature_rows]

    features, segments = np.array([row[1:] for row in feature_rows]), np.array(
        [row.segment for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroid_distances = {
        n: np.linalg.norm(features - features[segments == n].mean(axis=0), axis=1)
        for n in set(segments)
    }
    assigned_distances = np.array(
        [centroid_distances[segment][i] for i, segment in enumerate(segments)]
    )
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert (
        np.mean(assigned_distances <= np.min(list(centroid_distances.values()), axis=0))
        >= 0.97
    )
    assert (
        set(segments) == {1, 2, 3, 4, 5, 6} and np.mean(assigned_distances**2) <= 1
    ) or not has_signal

    sizes_df = read_output(spark, f"{tmp_path}/centres").select("segment", "accounts")
    assert_rows_equal(sizes_df, Counter(segments.tolist()).items())
    assert_rows_equal(
        segment_accounts(tables["accounts"].repartition(7), str(tmp_path)), rows
    )


def test_identical_accounts_form_one_segment(spark, tmp_path):
    accounts_df = spark.createDataFrame(
        [(name, None, 2000, None, 5, None, None) for name in "abc"], ACCOUNTS
    )
    segmented_df = segment_accounts(
        accounts_df.withColumn("revenue", F.lit(3)), str(tmp_path)
    )
    assert_rows_equal(segmented_df, [(name, 1, 0.0) for name in "abc"])
