"""Models that predict deal win probability and sales cycle length.

A deal's estimate is the overall estimate plus the effects of up to three entities: product, agent and account. Effects
are fitted on one row per entity, so the deals are read once for aggregation and once for scoring.

Both models train on deals closed before a cutoff and score the rest. The stage, close date and value of a
scored deal are used only for evaluation, never as features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.learning.nested_means import OVERALL, NestedMeans
from leadloom.learning.runs import ModelRun, finish_run
from leadloom.operators.joins import lookup_join
from leadloom.operators.quantiles import interpolated_quantile, ranked_histogram
from leadloom.operators.relational import require, union_all
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.sales.deals import (
    cycle_days,
    is_closed,
    is_engaging,
    is_won,
    with_product_key,
)
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize

# Entities with few deals are shrunk toward their parent group (a price band, a manager's team or a sector).
WIN_MODEL = NestedMeans(
    {
        "kin": {"role": 1, "family": 30, "member": 20},
        "size": {"role": 1, "size_band": 300},
    }
)
# Cycle lengths differ severalfold between price bands, so bands get a low prior weight.
CYCLE_MODEL = NestedMeans(
    {"kin": {"role": 1, "family": "if(role = 'product_key', 2, 60)", "member": 20}}
)
# Keeps probabilities strictly between 0 and 1, however imbalanced the training labels are.
MAX_LOG_ODDS = 12.0


def predict_wins(
    deals: DataFrame,
    teams: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    cutoff: date,
    output_dir: str,
) -> ModelRun:
    """Predict the ``win_probability`` of every deal not closed before ``cutoff``.

    Effects are additive in log odds. The report compares the log loss on deals closed on or after the cutoff with
    a baseline that uses each product's historical win rate.
    """
    is_train = is_closed() & (F.col("close_date") < F.lit(cutoff))
    labelled = with_product_key(deals).withColumn(
        "label", F.when(is_train, is_won().cast("int"))
    )
    dimensions = {
        "product_key": _product_features(products),
        "sales_agent": _agent_features(teams),
        "account": _account_features(accounts),
    }
    predictions = _fit_and_predict(
        labelled, dimensions, WIN_MODEL, _log_odds, 0.5, f"{output_dir}/model"
    )
    scored = predictions.select(
        "opportunity_id",
        (
            1 / (1 + F.exp(-_clamp(F.col("estimate"), -MAX_LOG_ODDS, MAX_LOG_ODDS)))
        ).alias("win_probability"),
        "product_key",
        F.when(is_closed(), is_won()).alias("was_won"),
    )
    scores = publish(scored, f"{output_dir}/scores")
    report = _evaluate_win_model(scores, require(labelled, "label"))
    return finish_run(
        scores.select("opportunity_id", "win_probability"), report, output_dir
    )


def predict_cycles(
    deals: DataFrame,
    teams: DataFrame,
    products: DataFrame,
    cutoff: date,
    output_dir: str,
) -> ModelRun:
    """Compute ``predicted_days`` from engagement to close for deals in negotiation or won on or after ``cutoff``.

    Effects are additive on a log scale, which targets the median and limits the influence of outliers. The report
    compares the mean absolute error on held-out wins with a baseline that uses each product's median.
    """
    engaged = require(deals.where(is_won() | is_engaging()), "engage_date").withColumn(
        "days", cycle_days()
    )
    is_train = is_won() & (F.col("close_date") < F.lit(cutoff))
    # If the close date precedes the engage date, assume the two were swapped.
    log_days = F.log1p(F.abs("days")).cast("decimal(8,6)")
    labelled = with_product_key(engaged).withColumn("label", F.when(is_train, log_days))
    dimensions = {
        "product_key": _product_features(products),
        "sales_agent": _agent_features(teams),
    }
    predictions = _fit_and_predict(
        labelled, dimensions, CYCLE_MODEL, lambda mean: mean, 0.0, f"{output_dir}/model"
    )
    scored = predictions.select(
        "opportunity_id",
        F.greatest(F.expm1("estimate"), F.lit(0.0)).alias("predicted_days"),
        "product_key",
        F.when(is_won(), F.col("days")).alias("actual_days"),
    )
    scores = publish(scored, f"{output_dir}/scores")
    report = _evaluate_cycle_model(scores, require(labelled, "label"))
    return finish_run(
        scores.select("opportunity_id", "predicted_days"), report, output_dir
    )


def _product_features(products: DataFrame) -> DataFrame:
    bands = (
        with_product_key(products)
        .groupBy("product_key")
        .agg(_log2_bucket(F.max("sales_price")).alias("family"))
    )
    return bands.withColumn("member", F.col("product_key"))


def _agent_features(teams: DataFrame) -> DataFrame:
    return (
        teams.groupBy("sales_agent")
        .agg(F.min("manager").alias("family"))
        .withColumn("member", F.col("sales_agent"))
    )


def _account_features(accounts: DataFrame) -> DataFrame:
    """Return sector and size features only, since most accounts have too few deals for a per-account effect."""
    size_band = _log2_bucket(F.max("employees"))
    return accounts.groupBy("account").agg(
        F.min("sector").alias("family"), size_band.alias("size_band")
    )


def _log2_bucket(amount: Column) -> Column:
    """Return ``floor(log2(amount))`` as a string, or null if the amount is not positive."""
    return F.floor(F.log2(amount)).cast("string")


def _fit_and_predict(
    deals: DataFrame,
    dimensions: Mapping[str, DataFrame],
    model: NestedMeans,
    link_fn: Callable[[Column], Column],
    fallback: float,
    model_path: str,
) -> DataFrame:
    """Fit ``model`` on the deals that have a ``label`` and return the rest with an ``estimate`` from the saved model.

    ``dimensions`` maps each join key in ``deals`` to that entity's feature table. The estimate is on the scale of
    ``link_fn``, where effects are additive, and equals ``link_fn(fallback)`` if no deal has a label.
    """
    entity_keys = [
        F.struct(F.lit(key).alias("role"), F.col(key).alias("party"))
        for key in dimensions
    ]
    label_stats = (
        deals.select(F.inline(F.array(*entity_keys)), "label")
        .groupBy("role", "party")
        .agg(
            F.count("label").alias("labelled_deals"),
            F.coalesce(F.sum("label"), F.lit(0)).alias("label_sum"),
        )
    )
    features = union_all(
        dimensions[key].withColumnRenamed(key, "party").withColumn("role", F.lit(key))
        for key in dimensions
    )
    entities = materialize(label_stats.join(features, ["role", "party"], "left"))
    model.fit(
        entities.where("labelled_deals > 0"),
        [F.col("label_sum")],
        model_path,
        weight=F.col("labelled_deals"),
    )

    # Each entity contributes an equal share of the overall estimate, plus its deviations from it.
    overall = link_fn(F.col(OVERALL)[0])
    contribution = sum(
        (link_fn(F.col(chain)[0]) - overall for chain in model.chains),
        overall / len(dimensions),
    )
    contributions = materialize(
        model.score(entities, model_path, [fallback]).select(
            "role", "party", contribution.alias("part")
        )
    )
    predictions = deals.where(F.col("label").isNull()).withColumn(
        "estimate", F.lit(0.0)
    )
    for key in dimensions:
        lookup_df = contributions.where(F.col("role") == key).select(
            F.col("party").alias(key), "part"
        )
        joined = _null_safe_lookup_join(predictions, lookup_df, key)
        predictions = joined.withColumn(
            "estimate", F.col("estimate") + F.col("part")
        ).drop("part")
    return predictions


def _null_safe_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, wrapping it in a struct so that null keys match each other."""
    join_key = F.struct(key).alias("_key")
    return lookup_join(
        df.select("*", join_key),
        ensure_size_estimate(lookup_df.select("*", join_key).drop(key)),
        ["_key"],
    ).drop("_key")


def _evaluate_win_model(scores: DataFrame, train_df: DataFrame) -> DataFrame:
    def log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(F.when(F.col("was_won"), probability).otherwise(1 - probability))
        )

    win_rates = train_df.groupBy("product_key").agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("rate")
    )
    return _null_safe_lookup_join(
        require(scores, "was_won"), win_rates, "product_key"
    ).agg(
        F.count("*").alias("held_out_deals"),
        log_loss(F.col("win_probability")).alias("log_loss"),
        log_loss(F.coalesce("rate", F.lit(0.5))).alias("baseline_log_loss"),
    )


def _evaluate_cycle_model(scores: DataFrame, train_df: DataFrame) -> DataFrame:
    def compute_medians(*keys: str) -> DataFrame:
        histogram = ranked_histogram(train_df, keys, "days", few_values=True)
        return histogram.groupBy(*keys).agg(
            interpolated_quantile("days", 0.5).alias("median")
        )

    actual = F.col("actual_days")
    baseline = F.coalesce("median", F.lit(compute_medians().first()["median"]))
    return lookup_join(
        require(scores, "actual_days"),
        ensure_size_estimate(compute_medians("product_key")),
        ["product_key"],
    ).agg(
        F.count("*").alias("held_out_deals"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("mean_error_days"),
        F.avg(F.abs(actual - baseline)).alias("baseline_mean_error_days"),
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _log_odds(probability: Column) -> Column:
    clamped = _clamp(probability, 1e-9, 1 - 1e-9)
    return F.log(clamped / (1 - clamped))
