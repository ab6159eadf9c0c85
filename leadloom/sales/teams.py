"""Sales performance metrics by agent, manager and office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_label, month_index, month_start
from leadloom.functions.numbers import (
    count_or_zero,
    exact_product,
    money_or_zero,
    percent,
    safe_divide,
    sum_money,
)
from leadloom.operators.ordered import with_rank
from leadloom.operators.relational import require, union_all
from leadloom.sales.deals import (
    filter_closed_deals,
    cycle_days,
    inner_join_office,
    is_closed,
    is_won,
    won_revenue,
)
from leadloom.workspace import materialize

ROLLUP_LEVELS = {
    "manager": ("regional_office", "manager"),
    "office": ("regional_office",),
    "total": (),
}


def _performance_aggregates() -> list[Column]:
    return [
        F.count_if(is_closed()).alias("closed"),
        F.count_if(is_won()).alias("wins"),
        won_revenue().alias("revenue"),
    ]


def agent_scorecard(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute dashboard metrics and revenue rank for every agent who has deals or is on the roster."""
    agent_metrics = (
        require(deals, "sales_agent")
        .groupBy("sales_agent")
        .agg(
            F.count("*").alias("deals"),
            *_performance_aggregates(),
            F.avg(F.when(is_won(), cycle_days())).alias("avg_days"),
        )
    )
    roster = (
        require(teams, "sales_agent")
        .select("sales_agent", F.lit(True).alias("listed"))
        .distinct()
    )
    scorecards = agent_metrics.join(roster, "sales_agent", "full").select(
        "sales_agent",
        F.col("listed").isNotNull().alias("on_roster"),
        *[count_or_zero(name).alias(name) for name in ("deals", "closed", "wins")],
        percent(F.col("wins"), F.col("closed")).alias("win_rate"),
        money_or_zero("revenue").alias("revenue"),
        "avg_days",
    )
    return with_rank(materialize(scorecards), "revenue_rank", -F.col("revenue"))


def team_rollup(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up closed deals, wins, revenue and revenue per agent to manager, office and grand total levels."""
    agent_metrics = (
        filter_closed_deals(deals)
        .groupBy("sales_agent")
        .agg(*_performance_aggregates())
    )
    with_teams = agent_metrics.join(
        teams.select("sales_agent", "regional_office", "manager"), "sales_agent", "left"
    )
    rollup = union_all(
        with_teams.groupBy(*keys)
        .agg(
            F.count_distinct("sales_agent").alias("agents"),
            count_or_zero(F.sum("closed")).alias("closed"),
            count_or_zero(F.sum("wins")).alias("wins"),
            sum_money("revenue").alias("revenue"),
        )
        .select(F.lit(level).alias("level"), "*")
        for level, keys in ROLLUP_LEVELS.items()
    )
    return rollup.withColumn(
        "revenue_per_agent", safe_divide(F.col("revenue"), F.col("agents"))
    )


def kpi_cube(enriched_deals: DataFrame) -> DataFrame:
    """Compute win rate, revenue and sales cycle of closed deals for all eight grouping sets of month, office and series.

    ``rolled_up`` is the grouping ID bitmask (month = 4, office = 2, series = 1), which distinguishes a rolled-up
    dimension from a null value.
    """
    won_cycle_days = F.when(is_won(), F.col("days_to_close"))
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    pre_aggregated = (
        filter_closed_deals(enriched_deals)
        .groupBy(month_start("close_date").alias("month"), "regional_office", "series")
        .agg(
            *_performance_aggregates(),
            F.sum(won_cycle_days).alias("days"),
            F.count(won_cycle_days).alias("timed_deals"),
        )
        .withColumn("close_month", month_label("month"))
    )
    cube = pre_aggregated.cube("close_month", "regional_office", "series").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("closed").alias("deals"),
        F.sum("wins").alias("wins"),
        percent(F.sum("wins"), F.sum("closed")).alias("win_rate"),
        sum_money("revenue").alias("revenue"),
        safe_divide(F.sum("days"), F.sum("timed_deals")).alias("avg_days"),
    )
    return cube.select(
        "rolled_up", *[name for name in cube.columns if name != "rolled_up"]
    )


def win_rate_stability(
    deals: DataFrame, teams: DataFrame, trailing_months: int = 3
) -> DataFrame:
    """Compute each office's trailing win rate and each month's z-score against the office's overall win rate."""
    monthly_counts = (
        inner_join_office(filter_closed_deals(deals, "close_date"), teams)
        .groupBy("regional_office", month_start("close_date").alias("month"))
        .agg(F.count("*").alias("deals"), F.count_if(is_won()).alias("wins"))
    )
    office_window = Window.partitionBy("regional_office")
    trailing_window = office_window.orderBy(month_index("month")).rangeBetween(
        1 - trailing_months, 0
    )
    n, wins = F.col("deals"), F.col("wins")
    total_deals = F.sum(n).over(office_window)
    total_wins = F.sum(wins).over(office_window)
    baseline_rate = safe_divide(total_wins, total_deals)
    excess_wins = safe_divide(
        exact_product(wins, total_deals) - exact_product(total_wins, n), total_deals
    )
    return monthly_counts.select(
        "regional_office",
        month_label("month").alias("close_month"),
        "deals",
        "wins",
        percent(
            F.sum(wins).over(trailing_window), F.sum(n).over(trailing_window)
        ).alias("trailing_win_rate"),
        safe_divide(excess_wins, F.sqrt(n * baseline_rate * (1 - baseline_rate))).alias(
            "z_score"
        ),
    )
