"""Machine learning plans that train on historical deals, accounts and LLM replies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadloom.intake.profiles import deduplicate_items
from leadloom.learning import deal_models, lead_models
from leadloom.learning.segments import segment_accounts
from leadloom.sources.tables import Tables
from leadloom.workspace import new_run_dir

# Train/test split dates: models are trained on data before the cutoff and evaluated on the rest.
DEAL_CUTOFF = date(2024, 1, 1)
LEAD_CUTOFF = date(2024, 8, 1)


def win_probability_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEAL_CUTOFF
) -> DataFrame:
    """Train on deals closed before the cutoff and predict win probability for open and later deals."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "win-model")
    return deal_models.predict_wins(
        tables["deals"],
        tables["sales_teams"],
        tables["products"],
        tables["accounts"],
        cutoff,
        run_dir,
    ).scores


def days_to_close_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEAL_CUTOFF
) -> DataFrame:
    """Predict days to close for open and post-cutoff deals, training on earlier wins' product, price and agent."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "cycle-model")
    return deal_models.predict_cycles(
        tables["deals"], tables["sales_teams"], tables["products"], cutoff, run_dir
    ).scores


def urgency_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = LEAD_CUTOFF
) -> DataFrame:
    """Predict the urgency the LLM would assign to each new lead, training on its past replies."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "urgency-model")
    items = deduplicate_items(tables["intake_feed"])
    return lead_models.classify_urgency(
        items, tables["model_replies"], cutoff, run_dir
    ).scores


def instrument_recommender(
    spark: SparkSession, data_dir: str, cutoff: date = LEAD_CUTOFF
) -> DataFrame:
    """Predict the probability that the LLM recommends each instrument for each new lead."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "instrument-model")
    items = deduplicate_items(tables["intake_feed"])
    return lead_models.recommend_instruments(
        items, tables["model_replies"], cutoff, run_dir
    ).scores


def instrument_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of LLM-recommended instruments as candidates for standard packages."""
    return lead_models.find_frequent_instrument_sets(
        Tables(spark, data_dir)["model_replies"]
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by size and age for territory and quota planning."""
    return segment_accounts(
        Tables(spark, data_dir)["accounts"], new_run_dir(spark, "segments")
    )
