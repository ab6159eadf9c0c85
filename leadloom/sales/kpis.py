"""The dashboard's five metrics and headline KPIs.

All are computed from *facts*: rows with additive measures. :func:`deal_facts` returns one fact row per enriched
deal, which is sufficient for a single metric. :func:`aggregate_facts` pre-aggregates these into a few thousand
rows that yield identical metrics, so the whole dashboard needs only one pass over the deals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import month_label, month_start
from leadloom.functions.display import (
    average_rate_label,
    count_label,
    days_label,
    dollars_label,
)
from leadloom.functions.numbers import (
    count_or_zero,
    safe_divide,
    round_to_tenth,
    rounded_percent,
    sum_money,
)
from leadloom.operators.charts import (
    complete_domain,
    sort_by_labels,
    sort_with_position,
    with_share,
)
from leadloom.operators.relational import conditional_counts, require, union_all
from leadloom.sales.deals import (
    STAGES,
    filter_closed_deals,
    is_closed,
    is_won,
    with_catalogue_name,
    with_product_key,
    filter_won_deals,
)

FACT_DIMENSIONS = ("deal_stage", "month", "regional_office", "product_key")
FACT_MEASURES = ("deals", "revenue", "timed_deals", "days")


def deal_facts(enriched_deals: DataFrame) -> DataFrame:
    """Return one fact row per enriched deal. ``timed_deals`` counts the deals that contribute to ``days``."""
    return with_product_key(enriched_deals).select(
        "deal_stage",
        month_start("close_date").alias("month"),
        "regional_office",
        "product_key",
        F.lit(1).alias("deals"),
        F.col("close_value").alias("revenue"),
        F.col("days_to_close").isNotNull().cast("int").alias("timed_deals"),
        F.col("days_to_close").alias("days"),
    )


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per stage, month, office and product."""
    return facts.groupBy(*FACT_DIMENSIONS).agg(
        *[F.sum(name).alias(name) for name in FACT_MEASURES]
    )


def stage_volume(facts: DataFrame) -> DataFrame:
    """Count deals per stage in funnel order (metric 1). The result always has exactly the four known stages."""
    counts = complete_domain(
        facts.groupBy("deal_stage").agg(F.sum("deals").alias("deals")),
        "deal_stage",
        STAGES,
    )
    return sort_by_labels(
        counts.withColumn("deals", count_or_zero("deals")), "deal_stage", STAGES
    )


def monthly_win_rate(facts: DataFrame) -> DataFrame:
    """Compute the percentage of closed deals that were won, per close month (metric 2)."""
    counts = conditional_counts(
        filter_closed_deals(facts, "month"), ["month"], is_won(), weight=F.col("deals")
    )
    rates = counts.select(
        month_label("month").alias("close_month"),
        F.col("total").alias("deals"),
        F.col("matches").alias("wins"),
        rounded_percent(F.col("matches"), F.col("total")).alias("win_rate"),
    )
    return sort_with_position(rates, "close_month")


def won_by_region(facts: DataFrame) -> DataFrame:
    """Count won deals per office, sorted by ascending count, with each office's share (metric 3)."""
    counts = _aggregate_by_region(
        filter_won_deals(facts), F.sum("deals").alias("deals")
    )
    return sort_with_position(with_share(counts, "deals"), "deals", "region")


def revenue_by_region(facts: DataFrame) -> DataFrame:
    """Sum won revenue per office, with each office's share."""
    return with_share(
        _aggregate_by_region(
            filter_won_deals(facts, "revenue"), sum_money("revenue").alias("revenue")
        ),
        "revenue",
    )


def _aggregate_by_region(facts: DataFrame, measure: Column) -> DataFrame:
    return (
        require(facts, "regional_office")
        .groupBy(F.col("regional_office").alias("region"))
        .agg(measure)
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Sum won revenue per close month (metric 4). Months where every deal value is null are omitted."""
    sums = (
        filter_won_deals(facts, "month", "revenue")
        .groupBy("month")
        .agg(sum_money("revenue").alias("revenue"))
    )
    return sort_with_position(
        sums.select(month_label("month").alias("close_month"), "revenue"), "close_month"
    )


def avg_days_to_close(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean sales cycle of won deals per catalogue product, shortest first (metric 5)."""
    agg_exprs = [F.sum("days").alias("days"), F.sum("timed_deals").alias("timed_deals")]
    by_key = filter_won_deals(facts, "days").groupBy("product_key").agg(*agg_exprs)
    by_name = (
        with_catalogue_name(by_key, products).groupBy("product_name").agg(*agg_exprs)
    )
    avg_days = round_to_tenth(safe_divide(F.col("days"), F.col("timed_deals")))
    return sort_with_position(
        by_name.select("product_name", avg_days.alias("avg_days")),
        "avg_days",
        "product_name",
    )


def totals(facts: DataFrame) -> DataFrame:
    """Return a single row with ``total_deals`` across all stages and ``won_count``."""
    counts = conditional_counts(facts, [], is_won(), weight=F.col("deals"))
    return counts.select(
        count_or_zero("total").alias("total_deals"),
        count_or_zero("matches").alias("won_count"),
    )


def headline_kpis(facts: DataFrame) -> DataFrame:
    """Return a single row with the totals and the count and unweighted mean of the rounded monthly win rates."""
    # Deals excluded from the monthly rates are grouped under a null month, so one pass computes all four KPIs.
    win_rate_month = F.when(is_closed(), F.col("month")).alias("rated_month")
    counts = conditional_counts(
        facts, [win_rate_month], is_won(), weight=F.col("deals")
    )
    win_rate = F.when(
        F.col("rated_month").isNotNull(),
        rounded_percent(F.col("matches"), F.col("total")),
    )
    # Use integer tenths so the result does not depend on summation order.
    rate_tenths = F.rint(win_rate * 10).cast("long")
    return counts.agg(
        count_or_zero(F.sum("total")).alias("total_deals"),
        count_or_zero(F.sum("matches")).alias("won_count"),
        F.count(rate_tenths).alias("months"),
        safe_divide(F.sum(rate_tenths), F.count(rate_tenths) * 10).alias(
            "avg_win_rate"
        ),
    )


def metric_table(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Union the five metrics into one chart-ready table.

    Each metric reads ``facts``, so it should be pre-aggregated and materialized.
    """
    metrics = [
        (stage_volume(facts), "deal_stage", "deals"),
        (monthly_win_rate(facts), "close_month", "win_rate"),
        (won_by_region(facts), "region", "deals"),
        (monthly_revenue(facts), "close_month", "revenue"),
        (avg_days_to_close(facts, products), "product_name", "avg_days"),
    ]
    return union_all(
        df.select(
            F.lit(metric_no).alias("metric_no"),
            "position",
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for metric_no, (df, label_col, value_col) in enumerate(metrics, start=1)
    )


def display_labels(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Format the ``display`` label for each value shown beside the charts.

    ``facts`` should be pre-aggregated and materialized.
    """
    headline_labels = headline_kpis(facts).select(
        count_label(F.col("total_deals")).alias("total_deals"),
        count_label(F.col("won_count")).alias("won_count"),
        average_rate_label(F.col("avg_win_rate")).alias("avg_win_rate"),
    )
    labels_by_kind = {
        "days": avg_days_to_close(facts, products).select(
            "product_name", days_label(F.col("avg_days"))
        ),
        "revenue": monthly_revenue(facts).select(
            "close_month", dollars_label(F.col("revenue"))
        ),
        "headline": headline_labels.unpivot(
            [], headline_labels.columns, "subject", "display"
        ),
    }
    return union_all(
        df.toDF("subject", "display").select(F.lit(kind).alias("kind"), "*")
        for kind, df in labels_by_kind.items()
    )
