"""Models trained on past LLM replies, so that new leads can be scored without calling the LLM.

Both models train on the answered items polled before a cutoff and score all items polled on or after it. Features
come only from the normalized columns and never include the client's name.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.inference.validation import (
    get_first_valid_replies,
    filter_replies_for_items,
)
from leadloom.intake.profiles import normalize
from leadloom.intake.rules import URGENCIES
from leadloom.learning.nested_means import OVERALL, NestedMeans
from leadloom.learning.runs import ModelRun, finish_run
from leadloom.operators.relational import require
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize, materialize_with_metrics

URGENCY_MODEL = NestedMeans(
    {
        "chances": {
            "has_business": 1,
            "age_band": 2,
            "owns_property": 8,
            "is_married": 4,
            "has_children": 8,
        }
    }
)
INSTRUMENT_MODEL = NestedMeans(
    {
        "chances": {
            "has_business": 1,
            "owns_property": 1,
            "has_children": 2,
            "age_band": 3,
            "is_married": 8,
        }
    }
)
YEARS_PER_BAND = 5


def classify_urgency(
    items: DataFrame, reply_log: DataFrame, cutoff: date, output_dir: str
) -> ModelRun:
    """Set each test item's ``predicted_urgency`` to the level that the LLM most often assigned to similar profiles.

    The report counts errors for each urgency that the LLM actually assigned and compares them with a
    majority-class baseline.
    """
    train_df, test_df = _train_test_split(items, reply_log, "urgency_flag", cutoff)
    label = F.col("urgency_flag")
    targets = [(label == level).cast("int") for level in URGENCIES]
    URGENCY_MODEL.fit(require(train_df, "urgency_flag"), targets, f"{output_dir}/model")
    estimates = URGENCY_MODEL.score(
        test_df, f"{output_dir}/model", fallback=[0.0] * len(URGENCIES)
    )

    def argmax_urgency(probs_col: str) -> Column:
        return F.element_at(
            F.lit(list(URGENCIES)),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )

    predictions = [
        argmax_urgency("chances").alias("predicted_urgency"),
        argmax_urgency(OVERALL).alias("commonest"),
    ]
    scores = publish(
        estimates.select("item_id", "row_number", *predictions, label),
        f"{output_dir}/scores",
    )
    report = (
        require(scores, "urgency_flag")
        .groupBy(label)
        .agg(
            F.count("*").alias("held_out_items"),
            F.count_if(F.col("predicted_urgency") != label).alias("errors"),
            F.count_if(F.col("commonest") != label).alias("baseline_errors"),
        )
    )
    return finish_run(scores.drop("commonest", "urgency_flag"), report, output_dir)


def recommend_instruments(
    items: DataFrame,
    reply_log: DataFrame,
    cutoff: date,
    output_dir: str,
    min_percent: int = 2,
) -> ModelRun:
    """Predict, for each test item, the ``probability`` that the LLM recommends each instrument.

    Names in fewer than ``min_percent`` percent of the training replies are treated as noise and not scored. The report
    compares each instrument's mean squared error with a baseline that uses its overall frequency.
    """
    train_df, test_df = _train_test_split(
        items, reply_log, "recommended_instruments", cutoff
    )
    train_df = require(train_df, "recommended_instruments")
    recommended = F.col("recommended_instruments")
    instruments = _frequent_instrument_names(train_df, min_percent)
    targets = [F.array_contains(recommended, name).cast("int") for name in instruments]
    INSTRUMENT_MODEL.fit(train_df, targets, f"{output_dir}/model")
    estimates = INSTRUMENT_MODEL.score(
        test_df, f"{output_dir}/model", fallback=[0.0] * len(instruments)
    )

    per_instrument = F.arrays_zip(
        F.lit(instruments).cast("array<string>").alias("instrument"),
        F.col("chances").alias("probability"),
        F.col(OVERALL).alias("share"),
    )
    scored = estimates.select("item_id", recommended, F.inline(per_instrument))
    label = F.array_contains(recommended, F.col("instrument")).cast("int")
    scores = publish(
        scored.withColumn("was_listed", label).drop("recommended_instruments"),
        f"{output_dir}/scores",
    )
    report = (
        require(scores, "was_listed")
        .groupBy("instrument")
        .agg(
            F.count("*").alias("held_out_items"),
            F.avg((F.col("probability") - F.col("was_listed")) ** 2).alias(
                "squared_error"
            ),
            F.avg((F.col("share") - F.col("was_listed")) ** 2).alias(
                "baseline_squared_error"
            ),
        )
    )
    return finish_run(
        scores.select("item_id", "instrument", "probability"), report, output_dir
    )


def find_frequent_instrument_sets(
    reply_log: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Find instrument sets in at least ``min_percent`` percent of replies, as candidates for standard packages."""
    itemsets = get_first_valid_replies(reply_log, "recommended_instruments").select(
        F.array_distinct("recommended_instruments").alias("items")
    )
    baskets, metrics = materialize_with_metrics(itemsets, size=F.count("*"))
    # FP-growth applies minSupport in floating point, so lower it slightly and then filter on exact integer counts.
    frequent = (
        FPGrowth(minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    )
    return frequent.where(F.col("freq") * 100 >= min_percent * metrics["size"]).select(
        F.sort_array("items").alias("instruments"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / metrics["size"]).alias("support"),
    )


def _train_test_split(
    items: DataFrame, reply_log: DataFrame, label_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Join the features of the distinct items to their reply's ``label_col``, if any, and split at ``cutoff``."""
    features = normalize(items).select(
        "item_id",
        "row_number",
        (F.col("polled_at").cast("date") < F.lit(cutoff)).alias("is_past"),
        F.floor(F.col("age") / YEARS_PER_BAND).alias("age_band"),
        (F.col("marital_status") == "Married").alias("is_married"),
        "has_children",
        "owns_property",
        "has_business",
    )
    dataset = materialize(
        features.join(
            get_first_valid_replies(
                filter_replies_for_items(reply_log, items), label_col
            ),
            "item_id",
            "left",
        )
    )
    return dataset.where("is_past"), dataset.where("NOT is_past")


def _frequent_instrument_names(train_df: DataFrame, min_percent: int) -> list[str]:
    """Return the sorted instrument names that appear in at least ``min_percent`` percent of replies.

    The collected list is bounded by ``100 / min_percent`` times the average number of names per reply.
    """
    mentions = train_df.select(
        F.explode(F.array_distinct("recommended_instruments")).alias("name")
    )
    frequent = (
        mentions.groupBy("name")
        .count()
        .where(F.col("count") * 100 >= min_percent * train_df.count())
    )
    return sorted(row["name"] for row in frequent.collect())
