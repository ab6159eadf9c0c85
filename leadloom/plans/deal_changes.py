"""Change data capture (CDC) plans for current deal state and history since the CRM export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.batches import split_by_time
from leadloom.plans import sql
from leadloom.plans.timing import EXPORT_DATE, OPEN_REVENUE_FORECAST_SQL
from leadloom.sales import history, workload
from leadloom.sales.changes import DealStateTable, DealSummary, MonthlyKpis, OfficeKpis
from leadloom.sources.outputs import publish
from leadloom.sources.tables import Tables
from leadloom.streaming.sales import LiveFunnel
from leadloom.workspace import new_run_dir

_VERSIONS = """
versions AS (
    SELECT *, false AS is_deleted FROM deals UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM deal_changes
)"""
_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"
_STAGED_CHANGES = f"(SELECT DISTINCT * FROM deal_changes WHERE NOT is_deleted AND deal_stage IN {sql.STAGES})"
_TIMELINE = "(PARTITION BY opportunity_id ORDER BY changed_at, change_id)"


def _apply_change_batches(
    target: DealStateTable | DealSummary, tables: Tables, batches: int
) -> DataFrame:
    target.load(tables["deals"])
    for batch_id, changes in enumerate(
        split_by_time(tables["deal_changes"], "received_at", batches)
    ):
        target.merge(batch_id, changes)
    return target.current()


def merge_deal_changes(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge CRM inserts, updates and deletes into the exported deals snapshot."""
    return _apply_change_batches(
        DealStateTable(spark, new_run_dir(spark, "deals")),
        Tables(spark, data_dir),
        batches,
    )


MERGE_DEAL_CHANGES_SQL = f"""
WITH {_VERSIONS}
SELECT * EXCLUDE (is_deleted) RENAME (change_id AS last_change_id, changed_at AS last_changed_at)
FROM versions QUALIFY row_number() OVER (PARTITION BY opportunity_id {_NEWEST_FIRST}) = 1 AND NOT is_deleted
"""


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally update monthly win rate and revenue from batches of deal changes."""
    return _apply_change_batches(
        MonthlyKpis(spark, new_run_dir(spark, "monthly-kpis")),
        Tables(spark, data_dir),
        batches,
    )


INCREMENTAL_KPI_REFRESH_SQL = f"""
SELECT {sql.CLOSE_MONTH} AS close_month, count(*) AS deals, {sql.WINS} AS wins,
    {sql.rounded_percent_sql(sql.WINS, "count(*)")} AS win_rate, {sql.WON_REVENUE} AS revenue
FROM ({MERGE_DEAL_CHANGES_SQL}) WHERE {sql.IS_CLOSED} AND close_date IS NOT NULL
GROUP BY close_month
"""


def regional_kpis_with_changes(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Incrementally update each office's monthly win rate and revenue as deals change or move between offices."""
    tables = Tables(spark, data_dir)
    office_kpis = OfficeKpis(
        spark, new_run_dir(spark, "office-kpis"), tables["sales_teams"]
    )
    return _apply_change_batches(office_kpis, tables, batches)


REGIONAL_KPIS_WITH_CHANGES_SQL = f"""
SELECT regional_office, {sql.CLOSE_MONTH} AS close_month, count(*) AS deals, {sql.WINS} AS wins,
    {sql.rounded_percent_sql(sql.WINS, "count(*)")} AS win_rate, {sql.WON_REVENUE} AS revenue
FROM ({MERGE_DEAL_CHANGES_SQL}) JOIN sales_teams USING (sales_agent)
WHERE {sql.IS_CLOSED} AND close_date IS NOT NULL AND regional_office IS NOT NULL
GROUP BY regional_office, close_month
"""


def revenue_forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Compare the revenue forecast at the export date with the same deals' actual revenue in later months."""
    tables = Tables(spark, data_dir)
    return workload.forecast_backtest(
        tables["deals"], tables["deal_changes"], start=as_of + timedelta(days=1)
    )


REVENUE_FORECAST_BACKTEST_SQL = f"""
WITH forecast AS (SELECT * RENAME (expected_month AS month) FROM ({OPEN_REVENUE_FORECAST_SQL})),
counted AS (
    SELECT opportunity_id, {sql.PRODUCT_KEY} AS product_key FROM deals
    WHERE deal_stage = 'Engaging' AND engage_date IS NOT NULL AND product_key IN (SELECT product_key FROM forecast)
),
actual AS (
    SELECT product_key, {sql.CLOSE_MONTH} AS month, count(*) AS wins, {sql.WON_REVENUE} AS revenue
    FROM ({MERGE_DEAL_CHANGES_SQL}) JOIN counted USING (opportunity_id)
    WHERE deal_stage = 'Won' AND close_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(actual_revenue) OVER (one_key ORDER BY month) / nullif(sum(expected_revenue) OVER one_key, 0)
    AS realized_share
FROM (
    SELECT product_key, month, coalesce(expected_wins, 0) AS expected_wins,
        coalesce(expected_revenue, 0) AS expected_revenue, coalesce(wins, 0) AS actual_wins,
        coalesce(revenue, 0) AS actual_revenue
    FROM forecast FULL JOIN actual USING (product_key, month)
)
WINDOW one_key AS (PARTITION BY product_key)
"""


def stream_stage_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deal counts per agent and stage from the change stream."""
    return LiveFunnel(spark, new_run_dir(spark, "funnel")).drain(
        Tables(spark, data_dir)
    )


STREAM_STAGE_VOLUME_SQL = f"""
SELECT sales_agent, deal_stage, count(*) AS deals
FROM ({MERGE_DEAL_CHANGES_SQL}) WHERE deal_stage IN {sql.STAGES} GROUP BY ALL
"""


def deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each deal's stage and owner history as an SCD Type 2 table."""
    return publish(
        history.stage_history(Tables(spark, data_dir)["deal_changes"]),
        new_run_dir(spark, "stage-history"),
    )


DEAL_STAGE_HISTORY_SQL = f"""
WITH turns AS (
    FROM (SELECT DISTINCT * FROM deal_changes)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER {_TIMELINE}
        OR deal_stage IS DISTINCT FROM lag(deal_stage) OVER {_TIMELINE}
        OR sales_agent IS DISTINCT FROM lag(sales_agent) OVER {_TIMELINE}
)
SELECT opportunity_id, count(*) FILTER (NOT is_deleted) OVER {_TIMELINE} AS version_no, deal_stage, sales_agent,
    changed_at AS valid_from, lead(changed_at) OVER {_TIMELINE} AS valid_to, valid_to IS NULL AS is_current
FROM turns QUALIFY NOT is_deleted
"""


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage transitions and average time in the previous stage to identify funnel bottlenecks."""
    return history.stage_transitions(Tables(spark, data_dir)["deal_changes"])


STAGE_TRANSITIONS_SQL = f"""
WITH spells AS (FROM {_STAGED_CHANGES} QUALIFY deal_stage IS DISTINCT FROM lag(deal_stage) OVER {_TIMELINE}),
steps AS (
    SELECT opportunity_id, deal_stage AS from_stage, lead(deal_stage) OVER {_TIMELINE} AS to_stage,
        epoch(lead(changed_at) OVER {_TIMELINE} - changed_at) / 86400 AS days
    FROM spells
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT opportunity_id) AS deals,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share, avg(days) AS avg_days
FROM steps WHERE to_stage IS NOT NULL GROUP BY from_stage, to_stage
"""


def stage_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate win probability per product and open stage from observed stage transitions."""
    return history.stage_win_chance(Tables(spark, data_dir)["deal_changes"])


STAGE_WIN_CHANCE_SQL = f"""
WITH steps AS (
    SELECT {sql.PRODUCT_KEY} AS product_key, deal_stage, lead(deal_stage) OVER {_TIMELINE} AS to_stage
    FROM {_STAGED_CHANGES}
),
exits AS (
    SELECT product_key, deal_stage, count(*) AS moves, avg((to_stage = 'Won')::INTEGER) AS wins,
        avg((to_stage IN ('Prospecting', 'Engaging'))::INTEGER) AS crosses
    FROM steps WHERE deal_stage IN ('Prospecting', 'Engaging') AND to_stage <> deal_stage AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT here.product_key, here.deal_stage, here.moves,
    coalesce(
        (here.wins + here.crosses * coalesce(there.wins, 0))
            / nullif(1 - here.crosses * coalesce(there.crosses, 0), 0),
        0
    ) AS win_chance
FROM exits AS here
LEFT JOIN exits AS there ON there.product_key = here.product_key AND there.deal_stage <> here.deal_stage
"""


def stage_volume_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per stage as of each month end."""
    tables = Tables(spark, data_dir)
    return history.month_end_stage_volume(tables["deals"], tables["deal_changes"])


STAGE_VOLUME_MONTH_END_SQL = f"""
WITH {_VERSIONS},
calendar AS (
    SELECT strftime(
        unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)), '%Y-%m'
    ) AS as_of_month
    FROM deal_changes
),
states AS (
    FROM calendar JOIN versions ON coalesce(strftime(changed_at, '%Y-%m'), '') <= as_of_month
    QUALIFY row_number() OVER (PARTITION BY as_of_month, opportunity_id {_NEWEST_FIRST}) = 1 AND NOT is_deleted
)
SELECT as_of_month, deal_stage, count(opportunity_id) AS deals
FROM (FROM calendar, {sql.STAGE_ORDER}) LEFT JOIN states USING (as_of_month, deal_stage)
GROUP BY ALL
"""
