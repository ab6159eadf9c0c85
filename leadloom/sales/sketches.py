"""Approximate aggregations using fixed-size sketches, for metrics whose exact computation would shuffle every deal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_label, month_start
from leadloom.functions.numbers import count_or_zero
from leadloom.operators.joins import hot_key_hashes
from leadloom.operators.relational import require, union_all
from leadloom.sales.deals import inner_join_office, with_product_key, filter_won_deals
from leadloom.schemas import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096
VALUE_PERCENTILES = (50, 90, 99)


def buyer_sketches(deals: DataFrame) -> DataFrame:
    """Count ``wins`` and build a mergeable HyperLogLog ``sketch`` of buyer accounts per product and close month."""
    return (
        with_product_key(filter_won_deals(deals, "account", "product", "close_date"))
        .groupBy("product_key", month_start("close_date").alias("close_month"))
        # Hash the account name first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("wins"),
            F.hll_sketch_agg(F.xxhash64("account"), HLL_PRECISION).alias("sketch"),
        )
        .withColumn("close_month", month_label("close_month"))
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and month, per product, per month and overall.

    A null grouping key marks a rolled-up dimension.
    """
    measures = [
        count_or_zero(F.sum("wins")).alias("wins"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts"),
    ]
    keys = ["product_key", "close_month"]
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(*measures)
    return union_all([grouped, sketches.agg(*measures)])


def deal_value_quantiles(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate percentiles of won deal values per office and month. Each is an actual value, not interpolated."""
    # Sketch integer cents because doubles would lose precision on the largest amounts.
    cents = (F.col("close_value") * 100).cast("long")
    ranks = F.lit([p / 100 for p in VALUE_PERCENTILES])
    quantiles = (
        inner_join_office(filter_won_deals(deals, "close_date", "close_value"), teams)
        .groupBy("regional_office", month_start("close_date").alias("month"))
        .agg(
            F.count("*").alias("deals"),
            F.kll_sketch_get_quantile_bigint(
                F.kll_sketch_agg_bigint(cents, KLL_SIZE), ranks
            ).alias("cents"),
        )
    )
    percentile_cols = [
        (F.col("cents")[i].cast("decimal(20,0)") / 100).cast(MONEY).alias(f"p{p}")
        for i, p in enumerate(VALUE_PERCENTILES)
    ]
    return quantiles.select(
        "regional_office",
        month_label("month").alias("close_month"),
        "deals",
        *percentile_cols,
    )


def heavy_hitter_accounts(deals: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return accounts with at least ``1 / share_denominator`` of the deals that have a non-null account.

    A Misra-Gries summary yields at most ``2 * share_denominator`` candidates, and a second pass counts only those.
    """
    account_deals = require(deals, "account")
    is_candidate = F.xxhash64("account").isin(
        hot_key_hashes(account_deals, ["account"], share=0.5 / share_denominator)
    )
    counts = account_deals.groupBy(
        F.when(is_candidate, F.col("account")).alias("account")
    ).agg(F.count("*").alias("approx_deals"))
    with_total = counts.withColumn(
        "total_deals", F.sum("approx_deals").over(Window.partitionBy())
    )
    return require(with_total, "account").where(
        F.col("approx_deals") * share_denominator >= F.col("total_deals")
    )
