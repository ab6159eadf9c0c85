"""Account-level metrics. Deals can be heavily skewed by account, so each account's deals are spread across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, quarter_label
from leadloom.functions.numbers import money_or_zero, percent, safe_divide, sum_money
from leadloom.operators.ordered import (
    with_window_columns,
    group_sum,
    position,
    lag,
    running_sum,
)
from leadloom.operators.relational import require
from leadloom.sales.deals import (
    filter_closed_deals,
    inner_join_office,
    is_won,
    filter_won_deals,
    won_revenue,
)
from leadloom.schemas import MONEY_TOTAL
from leadloom.workspace import materialize


def sector_performance(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute win rate and revenue per account sector and country.

    Each closed deal is counted once, even if it has no match in ``accounts``.
    """
    account_totals = (
        filter_closed_deals(deals)
        .groupBy("account")
        .agg(
            F.count("*").alias("deals"),
            F.count_if(is_won()).alias("wins"),
            won_revenue().alias("revenue"),
        )
    )
    account_lookup = (
        require(accounts, "account")
        .groupBy("account")
        .agg(
            F.min("sector").alias("sector"),
            F.min("office_location").alias("office_location"),
        )
    )
    return (
        account_totals.join(account_lookup, "account", "left")
        .groupBy("sector", "office_location")
        .agg(
            F.count("account").alias("accounts"),
            F.sum("deals").alias("deals"),
            F.sum("wins").alias("wins"),
            percent(F.sum("wins"), F.sum("deals")).alias("win_rate"),
            sum_money("revenue").alias("revenue"),
        )
    )


def top_accounts_by_region(
    deals: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` accounts by won revenue per office and quarter, breaking ties by name."""
    account_totals = (
        inner_join_office(
            filter_won_deals(deals, "account", "close_date", "close_value"), teams
        )
        .groupBy(
            "regional_office",
            F.trunc("close_date", "quarter").alias("quarter"),
            "account",
        )
        .agg(F.count("*").alias("wins"), F.sum("close_value").alias("revenue"))
    )
    # Spark optimizes the row_number filter into a per-group limit that each task applies before the shuffle.
    rank_window = Window.partitionBy("regional_office", "quarter").orderBy(
        F.desc("revenue"), "account"
    )
    ranked = account_totals.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    return ranked.select(
        "regional_office",
        quarter_label("quarter").alias("close_quarter"),
        "position",
        "account",
        "wins",
        "revenue",
    )


def revenue_concentration(deals: DataFrame) -> DataFrame:
    """Rank all accounts by won revenue, with cumulative revenue and its share of the total."""
    account_totals = (
        filter_won_deals(deals, "account", "close_value")
        .groupBy("account")
        .agg(F.count("*").alias("wins"), F.sum("close_value").alias("revenue"))
    )
    revenue = F.col("revenue")
    ranked = with_window_columns(
        materialize(account_totals).withColumn("largest_first", -revenue),
        keys=[],
        order=["largest_first", "account"],
        position=position(),
        so_far=running_sum(revenue),
        overall=group_sum(revenue),
    )
    return ranked.select(
        "account",
        "position",
        "wins",
        "revenue",
        F.col("so_far").cast(MONEY_TOTAL).alias("cumulative_revenue"),
        safe_divide(F.col("so_far"), F.col("overall")).alias("cumulative_share"),
    )


def repeat_wins(deals: DataFrame) -> DataFrame:
    """Number each account's won deals chronologically to distinguish new from repeat business."""
    history = with_window_columns(
        filter_won_deals(deals, "account", "close_date"),
        keys=["account"],
        order=["close_date", "opportunity_id"],
        win_no=position(),
        previous_close=lag(F.col("close_date")),
        so_far=running_sum(money_or_zero("close_value")),
    )
    return history.select(
        "opportunity_id",
        "account",
        "close_date",
        "win_no",
        days_between("previous_close", "close_date").alias("days_since_previous"),
        F.col("so_far").cast(MONEY_TOTAL).alias("lifetime_revenue"),
    )
