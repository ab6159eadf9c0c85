"""Individual dashboard transformations, for tracing a metric back to its source deals.

Counts by stage and month are computed before any join, to expose fan-out from duplicate sales team and catalogue rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import month_label, month_start
from leadloom.functions.display import days_label, dollars_label
from leadloom.functions.numbers import count_or_zero, rounded_percent
from leadloom.operators.charts import (
    complete_domain,
    sort_by_labels,
    sort_with_position,
)
from leadloom.operators.relational import conditional_counts, project, require
from leadloom.plans import dashboard, sql
from leadloom.sales import deals
from leadloom.sources.tables import Tables


def _load_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["deals"]


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select deal columns and rename them to the short names used by the charts."""
    renames = {"sales_agent": "agent", "deal_stage": "stage", "close_value": "revenue"}
    return project(_load_deals(spark, data_dir), ["opportunity_id", *renames], renames)


PROJECT_RENAME_SQL = """
SELECT opportunity_id, sales_agent AS agent, deal_stage AS stage, close_value AS revenue FROM deals
"""


def filter_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals."""
    return deals.filter_won_deals(_load_deals(spark, data_dir))


FILTER_WON_SQL = "SELECT * FROM deals WHERE deal_stage = 'Won'"


def filter_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed deals, which form the win-rate denominator."""
    return deals.filter_closed_deals(_load_deals(spark, data_dir))


FILTER_CLOSED_SQL = f"SELECT * FROM deals WHERE {sql.IS_CLOSED}"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals with a non-null close date and value, as required for monthly revenue."""
    return require(_load_deals(spark, data_dir), "close_date", "close_value")


FILTER_NOT_NULL_SQL = (
    "SELECT * FROM deals WHERE close_date IS NOT NULL AND close_value IS NOT NULL"
)


def join_team_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deals to sales teams to add the agent's regional office."""
    tables = Tables(spark, data_dir)
    joined_df = deals.with_office(tables["deals"], tables["sales_teams"])
    return joined_df.select("opportunity_id", "sales_agent", "regional_office")


JOIN_TEAM_REGION_SQL = """
SELECT opportunity_id, sales_agent, regional_office FROM deals LEFT JOIN sales_teams USING (sales_agent)
"""


def join_product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deals to the catalogue to add the product series."""
    tables = Tables(spark, data_dir)
    return deals.with_series(tables["deals"], tables["products"]).select(
        "opportunity_id", "product", "series"
    )


JOIN_PRODUCT_SERIES_SQL = f"""
WITH {sql.ENRICHED}
SELECT opportunity_id, product, series FROM deals LEFT JOIN catalogue ON product_key = {sql.PRODUCT_KEY}
"""


def join_canonical_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join deals to the catalogue to add the canonical product name."""
    tables = Tables(spark, data_dir)
    joined_df = deals.with_catalogue_name(
        deals.with_product_key(tables["deals"]), tables["products"]
    )
    return joined_df.select("opportunity_id", "product", "product_name")


JOIN_CANONICAL_PRODUCT_SQL = f"""
WITH {sql.ENRICHED}
SELECT opportunity_id, product, product_name FROM deals JOIN catalogue ON product_key = {sql.PRODUCT_KEY}
"""


def fn_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the product join key for each deal."""
    return deals.with_product_key(_load_deals(spark, data_dir)).select(
        "opportunity_id", "product", "product_key"
    )


FN_JOIN_KEY_SQL = (
    f"SELECT opportunity_id, product, {sql.PRODUCT_KEY} AS product_key FROM deals"
)


def fn_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from engagement to close for each deal."""
    return _load_deals(spark, data_dir).select(
        "opportunity_id", deals.cycle_days().alias("days_to_close")
    )


FN_DAYS_BETWEEN_SQL = (
    "SELECT opportunity_id, close_date - engage_date AS days_to_close FROM deals"
)


def fn_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each deal's close date as the month label used by the charts."""
    return _load_deals(spark, data_dir).select(
        "opportunity_id", month_label("close_date").alias("close_month")
    )


FN_MONTH_LABEL_SQL = (
    f"SELECT opportunity_id, {sql.CLOSE_MONTH} AS close_month FROM deals"
)


def fn_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each deal's value and sales cycle length as dashboard labels."""
    return _load_deals(spark, data_dir).select(
        "opportunity_id",
        dollars_label(F.col("close_value")).alias("value_label"),
        days_label(deals.cycle_days()).alias("cycle_label"),
    )


FN_DISPLAY_LABELS_SQL = """
SELECT opportunity_id,
    format('${:,}', if(abs(close_value) % 2 = 0.5, trunc(close_value), round(close_value))::BIGINT) AS value_label,
    (close_date - engage_date) || ' days' AS cycle_label
FROM deals
"""


def group_conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed deals (``total``) and won deals (``matches``) per agent."""
    return conditional_counts(
        filter_closed(spark, data_dir), ["sales_agent"], deals.is_won()
    )


GROUP_CONDITIONAL_COUNTS_SQL = f"""
SELECT sales_agent, count(*) AS total, {sql.WINS} AS matches FROM deals WHERE {sql.IS_CLOSED} GROUP BY sales_agent
"""


def fn_percent_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's win rate using the dashboard's rounding rules."""
    win_rate = rounded_percent(F.col("matches"), F.col("total"))
    return group_conditional_counts(spark, data_dir).select(
        "sales_agent", win_rate.alias("win_rate")
    )


FN_PERCENT_ROUND_SQL = f"""
SELECT sales_agent, {sql.rounded_percent_sql("matches", "total")} AS win_rate FROM ({GROUP_CONDITIONAL_COUNTS_SQL})
"""


def join_complete_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals for the four stages, returning null for empty stages and dropping unknown ones."""
    counts = (
        _load_deals(spark, data_dir)
        .groupBy("deal_stage")
        .agg(F.count("*").alias("deals"))
    )
    return complete_domain(counts, "deal_stage", deals.STAGES)


def fn_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals for the four stages, filling null counts with zero."""
    return join_complete_domain(spark, data_dir).withColumn(
        "deals", count_or_zero("deals")
    )


def sort_by_stage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the deal counts for the four stages in funnel order."""
    return sort_by_labels(fn_fill_zero(spark, data_dir), "deal_stage", deals.STAGES)


SORT_BY_STAGE_ORDER_SQL = f"""
SELECT position, deal_stage, count(opportunity_id) AS deals
FROM {sql.STAGE_ORDER} LEFT JOIN deals USING (deal_stage)
GROUP BY ALL
"""
FN_FILL_ZERO_SQL = f"SELECT deal_stage, deals FROM ({SORT_BY_STAGE_ORDER_SQL})"
JOIN_COMPLETE_DOMAIN_SQL = (
    f"SELECT deal_stage, nullif(deals, 0) AS deals FROM ({SORT_BY_STAGE_ORDER_SQL})"
)


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed deals per month, in chronological order."""
    closed_df = deals.filter_closed_deals(_load_deals(spark, data_dir), "close_date")
    counts = closed_df.groupBy(month_start("close_date").alias("month")).count()
    return sort_with_position(
        counts.select(month_label("month"), "count").toDF("close_month", "deals"),
        "close_month",
    )


SORT_BY_MONTH_SQL = f"""
SELECT (row_number() OVER (ORDER BY close_month))::INTEGER AS position, close_month, count(*) AS deals
FROM (SELECT {sql.CLOSE_MONTH} AS close_month FROM deals WHERE {sql.IS_CLOSED} AND close_date IS NOT NULL)
GROUP BY close_month
"""


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort offices by ascending won deal count, matching the dashboard order."""
    return dashboard.kpi_won_by_region(spark, data_dir).select(
        "position", "region", "deals"
    )


SORT_BY_MEASURE_SQL = (
    f"SELECT position, region, deals FROM ({dashboard.KPI_WON_BY_REGION_SQL})"
)


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's percentage of won deals, as shown on the dashboard."""
    return dashboard.kpi_won_by_region(spark, data_dir).select(
        "region", "deals", "share_pct"
    )


REGION_SHARE_SQL = (
    f"SELECT region, deals, share_pct FROM ({dashboard.KPI_WON_BY_REGION_SQL})"
)
