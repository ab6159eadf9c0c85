"""Open deal workload, aging and revenue forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, date_range, month_label
from leadloom.functions.numbers import (
    count_or_zero,
    money_or_zero,
    safe_divide,
    sum_money,
)
from leadloom.operators.joins import lookup_join
from leadloom.operators.quantiles import ranked_histogram, value_at_rank
from leadloom.operators.relational import last_per_key, require
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.sales.changes import CHANGE_ORDER
from leadloom.sales.deals import (
    cycle_days,
    inner_join_office,
    is_closed,
    is_engaging,
    is_won,
    with_product_key,
    filter_won_deals,
)
from leadloom.workspace import materialize


def _filter_worked_deals(deals: DataFrame) -> DataFrame:
    """Keep deals that were open for at least one day, from engage date (inclusive) to close date (exclusive), if any."""
    closed_after_engagement = is_closed() & (F.col("close_date") > F.col("engage_date"))
    return require(deals, "engage_date").where(is_engaging() | closed_after_engagement)


def _daily_open_counts(worked_deals: DataFrame, owner_col: str) -> DataFrame:
    """Count ``opened``, ``closed`` and still-open deals per owner for each ``day`` with an event.

    Each deal emits at most two events regardless of its duration, and each window partition has at most one row per day.
    """
    events = F.array(
        F.struct(F.col("engage_date").alias("day"), F.lit(True).alias("opens")),
        F.struct(
            F.when(is_closed(), F.col("close_date")).alias("day"),
            F.lit(False).alias("opens"),
        ),
    )
    daily_counts = (
        require(worked_deals.select(owner_col, F.inline(events)), "day")
        .groupBy(owner_col, "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    running_window = Window.partitionBy(owner_col).orderBy("day")
    return daily_counts.withColumn(
        "open_deals", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def open_deals_by_day(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Count opened, closed and open deals per office and day, over a date spine shared by all offices."""
    office_window = Window.partitionBy("regional_office").orderBy("day")
    global_window = Window.partitionBy()
    day = F.col("day")
    calendar_date = F.col("calendar_date")
    # Fill date gaps: each event day covers the days until the next, and an office's first also covers all earlier days.
    intervals = _daily_open_counts(
        inner_join_office(_filter_worked_deals(deals), teams), "regional_office"
    ).withColumns(
        {
            "first": F.when(
                F.lag(day).over(office_window).isNull(), F.min(day).over(global_window)
            ).otherwise(day),
            "last": F.coalesce(
                F.date_sub(F.lead(day).over(office_window), 1),
                F.max(day).over(global_window),
            ),
        }
    )
    return intervals.withColumn(
        "calendar_date", F.explode(date_range("first", "last"))
    ).select(
        "regional_office",
        "calendar_date",
        *[
            F.when(calendar_date == day, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ],
        F.when(calendar_date >= day, F.col("open_deals"))
        .otherwise(0)
        .alias("open_deals"),
    )


def agent_peak_workload(deals: DataFrame) -> DataFrame:
    """Return each agent's peak daily count of open deals and the first date it was reached."""
    return (
        _daily_open_counts(
            require(_filter_worked_deals(deals), "sales_agent"), "sales_agent"
        )
        .groupBy("sales_agent")
        .agg(
            F.sum("opened").alias("deals"),
            F.max("open_deals").alias("peak_open"),
            F.min_by("day", F.struct(-F.col("open_deals"), "day")).alias("peak_date"),
        )
    )


def open_deal_aging(deals: DataFrame, as_of: date, percentile: int = 90) -> DataFrame:
    """Compute each engaging deal's age, flagging it overdue above the ``percentile`` of its product's won sales cycles."""
    won_deals = with_product_key(
        filter_won_deals(deals, "product", "engage_date", "close_date")
    ).withColumn("days", cycle_days())
    thresholds = (
        ranked_histogram(won_deals, ["product_key"], "days", few_values=True)
        .groupBy("product_key")
        .agg(
            value_at_rank("days", F.ceil(F.col("group_size") * percentile / 100)).alias(
                "limit_days"
            )
        )
    )
    engaging_deals = with_product_key(
        require(deals.where(is_engaging()), "engage_date")
    )
    age = days_between("engage_date", F.lit(as_of))
    return lookup_join(
        engaging_deals, ensure_size_estimate(thresholds), ["product_key"]
    ).select(
        "opportunity_id",
        "sales_agent",
        "product_key",
        age.alias("age_days"),
        "limit_days",
        F.coalesce(age > F.col("limit_days"), F.lit(False)).alias("is_overdue"),
    )


def open_revenue_forecast(deals: DataFrame, start: date) -> DataFrame:
    """Forecast wins and revenue from engaging deals, per product and month from ``start`` onward.

    Each deal is projected using its product's historical mean sales cycle, win rate and mean won value.
    Products without that history are excluded.
    """
    won_value = F.when(is_won(), F.col("close_value"))
    won_cycle_days = F.when(is_won(), cycle_days())
    # Group closed deals under a null date, so one pass yields both the historical metrics and the open deals per day.
    aggregated = (
        with_product_key(require(deals, "product").where(is_closed() | is_engaging()))
        .groupBy(
            "product_key",
            F.when(is_engaging(), F.col("engage_date")).alias("engaged_on"),
        )
        .agg(
            F.count("*").alias("deals"),
            safe_divide(F.count_if(is_won()), F.count_if(is_closed())).alias(
                "win_share"
            ),
            safe_divide(F.sum(won_value), F.count(won_value)).alias("mean_value"),
            F.floor(F.avg(won_cycle_days)).cast("int").alias("cycle"),
        )
    )
    history_cols = ("win_share", "mean_value", "cycle")
    with_history = aggregated.withColumns(
        {
            name: F.max(name).over(Window.partitionBy("product_key"))
            for name in history_cols
        }
    )
    expected_close = F.greatest(F.date_add("engaged_on", "cycle"), F.lit(start))
    expected_wins = F.sum("deals") * F.max("win_share")
    return (
        require(with_history, "engaged_on", *history_cols)
        .groupBy("product_key", month_label(expected_close).alias("expected_month"))
        .agg(
            F.sum("deals").alias("open_deals"),
            expected_wins.alias("expected_wins"),
            (expected_wins * F.max("mean_value")).alias("expected_revenue"),
        )
    )


def forecast_backtest(deals: DataFrame, changes: DataFrame, start: date) -> DataFrame:
    """Compare the forecast with the actual wins and revenue of the same deals, per product and month.

    Each deal is attributed to its product at forecast time. ``realized_share`` is the product's cumulative actual
    revenue divided by its total expected revenue.
    """
    forecast = materialize(
        open_revenue_forecast(deals, start).withColumnRenamed("expected_month", "month")
    )
    engaging_deals = with_product_key(
        require(deals.where(is_engaging()), "engage_date", "product")
    )
    outcomes = changes.select(
        "opportunity_id",
        *CHANGE_ORDER,
        "is_deleted",
        "deal_stage",
        "close_date",
        "close_value",
    )
    latest_outcomes = last_per_key(outcomes, ["opportunity_id"], CHANGE_ORDER).where(
        ~F.col("is_deleted")
    )
    actuals = (
        filter_won_deals(latest_outcomes, "close_date")
        .join(engaging_deals.select("opportunity_id", "product_key"), "opportunity_id")
        .groupBy("product_key", month_label("close_date").alias("month"))
        .agg(
            F.count("*").alias("actual_wins"),
            sum_money("close_value").alias("actual_revenue"),
        )
        .join(forecast, "product_key", "left_semi")
    )
    comparison = forecast.join(actuals, ["product_key", "month"], "full").select(
        "product_key",
        "month",
        *[
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("expected_wins", "expected_revenue")
        ],
        count_or_zero("actual_wins").alias("actual_wins"),
        money_or_zero("actual_revenue").alias("actual_revenue"),
    )
    product_window = Window.partitionBy("product_key")
    running_revenue = F.sum("actual_revenue").over(product_window.orderBy("month"))
    return comparison.withColumn(
        "realized_share",
        safe_divide(running_revenue, F.sum("expected_revenue").over(product_window)),
    )
