"""Sales cycle duration metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, month_label, month_index, month_start
from leadloom.functions.numbers import safe_divide, sum_money
from leadloom.operators.joins import lookup_join
from leadloom.operators.quantiles import interpolated_quantile, ranked_histogram
from leadloom.operators.relational import require
from leadloom.sales.deals import (
    filter_closed_deals,
    cycle_days,
    is_closed,
    is_engaging,
    with_product_key,
    filter_won_deals,
)

PERCENTILES = (25, 50, 75, 90)


def cohort_close_timing(deals: DataFrame) -> DataFrame:
    """Aggregate won deals by engagement month and close month, with the cumulative share of each cohort closed."""
    cohort_totals = (
        filter_won_deals(deals, "engage_date", "close_date")
        .groupBy(
            month_start("engage_date").alias("engaged"),
            month_start("close_date").alias("closed"),
        )
        .agg(F.count("*").alias("deals"), sum_money("close_value").alias("revenue"))
    )
    window = Window.partitionBy("engaged")
    return cohort_totals.select(
        month_label("engaged").alias("engage_month"),
        month_label("closed").alias("close_month"),
        (month_index("closed") - month_index("engaged")).alias("months_after"),
        "deals",
        "revenue",
        safe_divide(
            F.sum("deals").over(window.orderBy("closed")), F.sum("deals").over(window)
        ).alias("cumulative_share"),
    )


def cycle_percentiles(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact days-to-close percentiles per product in ``products``, separately for won and lost deals."""
    keys = ["product_key", "deal_stage"]
    durations = with_product_key(
        filter_closed_deals(deals, "engage_date", "close_date")
    ).withColumn("days", cycle_days())
    percentiles = (
        ranked_histogram(durations, keys, "days", few_values=True)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("deals"),
            F.min("days").alias("min_days"),
            *[
                interpolated_quantile("days", p / 100).alias(f"p{p}")
                for p in PERCENTILES
            ],
            F.max("days").alias("max_days"),
        )
    )
    return lookup_join(
        percentiles,
        with_product_key(products).select("product_key"),
        ["product_key"],
        "left_semi",
    )


def close_time_survival(deals: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier probability that a deal is ``still_open`` after each duration, per product.

    Deals still in negotiation are right-censored at ``as_of``; excluding them would underestimate cycle length.
    """
    duration = F.when(is_closed(), cycle_days()).otherwise(
        days_between("engage_date", F.lit(as_of))
    )
    durations = (
        with_product_key(require(deals, "product").where(is_closed() | is_engaging()))
        .where(duration >= 0)
        .groupBy("product_key", duration.alias("duration_days"))
        .agg(F.count("*").alias("ending"), F.count_if(is_closed()).alias("closes"))
    )
    window = Window.partitionBy("product_key")
    at_risk = F.sum("ending").over(window.orderBy(F.desc("duration_days")))
    risk_table = durations.select(
        "product_key", "duration_days", at_risk.alias("at_risk"), "closes"
    ).where("closes > 0")
    conditional_survival = 1 - safe_divide(F.col("closes"), F.col("at_risk"))
    return risk_table.withColumn(
        "still_open",
        F.product(conditional_survival).over(window.orderBy("duration_days")),
    )
