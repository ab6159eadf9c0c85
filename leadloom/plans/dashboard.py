"""Plans for the sales dashboard and its individual KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import sql
from leadloom.sales import kpis
from leadloom.sales.dashboard import publish_dashboard, publish_metrics
from leadloom.sales.deals import enrich, won_cycles
from leadloom.session import map_concurrently
from leadloom.sources.csv_files import write_csv
from leadloom.sources.tables import Tables
from leadloom.workspace import materialize, new_run_dir


def enrich_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deals with office, product series, days to close and close month, as the base table for all metrics."""
    tables = Tables(spark, data_dir)
    return enrich(tables["deals"], tables["sales_teams"], tables["products"])


ENRICH_DEALS_SQL = f"WITH {sql.ENRICHED} SELECT * FROM enriched"


def _load_deal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.deal_facts(enrich_deals(spark, data_dir))


def won_deal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won deals with their sales cycle length and canonical product name."""
    tables = Tables(spark, data_dir)
    return won_cycles(tables["deals"], tables["products"])


WON_DEAL_CYCLES_SQL = f"""
WITH {sql.ENRICHED}
SELECT opportunity_id, product_name, close_date - engage_date AS days_to_close, close_value AS revenue
FROM deals JOIN catalogue ON product_key = {sql.PRODUCT_KEY}
WHERE deal_stage = 'Won' AND days_to_close IS NOT NULL
"""


def kpi_stage_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals in each of the four stages, in funnel order."""
    return kpis.stage_volume(_load_deal_facts(spark, data_dir))


KPI_STAGE_VOLUME_SQL = f"""
WITH {sql.ENRICHED}
SELECT position, deal_stage, count(opportunity_id) AS deals
FROM {sql.STAGE_ORDER} LEFT JOIN enriched USING (deal_stage)
GROUP BY ALL
"""


def kpi_monthly_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of closed deals that were won in each month."""
    return kpis.monthly_win_rate(_load_deal_facts(spark, data_dir))


KPI_MONTHLY_WIN_RATE_SQL = f"""
WITH {sql.ENRICHED}
SELECT (row_number() OVER (ORDER BY close_month))::INTEGER AS position, close_month, count(*) AS deals,
    {sql.WINS} AS wins, {sql.rounded_percent_sql(sql.WINS, "count(*)")} AS win_rate
FROM enriched WHERE {sql.IS_CLOSED} AND close_month IS NOT NULL
GROUP BY close_month
"""


def kpi_won_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of won deals per regional office."""
    return kpis.won_by_region(_load_deal_facts(spark, data_dir))


KPI_WON_BY_REGION_SQL = f"""
WITH {sql.ENRICHED}
SELECT (row_number() OVER (ORDER BY count(*), regional_office))::INTEGER AS position, regional_office AS region,
    count(*) AS deals, {sql.rounded_percent_sql("count(*)", "sum(count(*)) OVER ()")} AS share_pct
FROM enriched WHERE deal_stage = 'Won' AND regional_office IS NOT NULL
GROUP BY regional_office
"""


def kpi_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from won deals by close month."""
    return kpis.monthly_revenue(_load_deal_facts(spark, data_dir))


KPI_MONTHLY_REVENUE_SQL = f"""
WITH {sql.ENRICHED}
SELECT (row_number() OVER (ORDER BY close_month))::INTEGER AS position, close_month, {sql.WON_REVENUE} AS revenue
FROM enriched WHERE deal_stage = 'Won' AND close_month IS NOT NULL AND close_value IS NOT NULL
GROUP BY close_month
"""


def kpi_avg_days_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank catalogue products by the average days to close of their won deals."""
    return kpis.avg_days_to_close(
        _load_deal_facts(spark, data_dir), Tables(spark, data_dir)["products"]
    )


KPI_AVG_DAYS_TO_CLOSE_SQL = f"""
WITH {sql.ENRICHED},
means AS (
    SELECT product_name, {sql.round_sql("sum(days_to_close)::DOUBLE / count(*)")} AS avg_days
    FROM enriched JOIN catalogue ON product_key = {sql.PRODUCT_KEY}
    WHERE deal_stage = 'Won' AND days_to_close IS NOT NULL
    GROUP BY product_name
)
SELECT (row_number() OVER (ORDER BY avg_days, product_name))::INTEGER AS position, * FROM means
"""


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: total deals, won deals and average monthly win rate."""
    return kpis.headline_kpis(_load_deal_facts(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's total and won deal counts."""
    return kpis.totals(_load_deal_facts(spark, data_dir))


def kpi_avg_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win-rate chart's average line: the unweighted mean of the monthly rates, not the pooled rate."""
    return kpi_headline(spark, data_dir).select("months", "avg_win_rate")


KPI_TOTALS_SQL = f"WITH {sql.ENRICHED} SELECT count(*) AS total_deals, {sql.WINS} AS won_count FROM enriched"
KPI_AVG_WIN_RATE_SQL = f"""
SELECT count(*) AS months, sum((win_rate * 10)::BIGINT) / (10 * count(*)) AS avg_win_rate
FROM ({KPI_MONTHLY_WIN_RATE_SQL})
"""
KPI_HEADLINE_SQL = (
    f"SELECT * FROM ({KPI_TOTALS_SQL}) POSITIONAL JOIN ({KPI_AVG_WIN_RATE_SQL})"
)


def kpi_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dashboard KPIs as chart labels."""
    facts = materialize(kpis.aggregate_facts(_load_deal_facts(spark, data_dir)))
    return kpis.display_labels(facts, Tables(spark, data_dir)["products"])


KPI_DISPLAY_LABELS_SQL = f"""
WITH headline AS ({KPI_HEADLINE_SQL})
SELECT 'days' AS kind, product_name AS subject, round_even(avg_days, 0)::BIGINT || ' days' AS display
FROM ({KPI_AVG_DAYS_TO_CLOSE_SQL})
UNION ALL
SELECT 'revenue', close_month, format('${{:,}}', if(abs(revenue) % 2 = 0.5, trunc(revenue), round(revenue))::BIGINT)
FROM ({KPI_MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'headline', 'total_deals', format('{{:,}}', total_deals) FROM headline
UNION ALL SELECT 'headline', 'won_count', format('{{:,}}', won_count) FROM headline
UNION ALL
SELECT 'headline', 'avg_win_rate', format('Avg {{:.1f}}%', round_even(round(avg_win_rate * 10, 8), 0) / 10)
FROM headline
"""


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regional office's won revenue and share of the total."""
    return kpis.revenue_by_region(_load_deal_facts(spark, data_dir))


REVENUE_BY_REGION_SQL = f"""
WITH {sql.ENRICHED}
SELECT regional_office AS region, {sql.WON_REVENUE} AS revenue,
    {sql.rounded_percent_sql("sum(close_value)", "sum(sum(close_value)) OVER ()")} AS share_pct
FROM enriched WHERE deal_stage = 'Won' AND regional_office IS NOT NULL AND close_value IS NOT NULL
GROUP BY regional_office
"""


def sales_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job end to end: export the CRM tables to CSV, read them back and publish the five metrics."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "dashboard")
    table_names = ("deals", "sales_teams", "products")
    map_concurrently(
        spark,
        lambda name: write_csv(tables[name], f"{run_dir}/export/{name}.csv"),
        table_names,
    )
    return publish_dashboard(spark, f"{run_dir}/export", run_dir).metrics


def sink_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five metrics as one chart-ready table, directly from the typed tables."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "dashboard")
    return publish_metrics(
        tables["deals"], tables["sales_teams"], tables["products"], run_dir
    ).metrics


SALES_KPI_DASHBOARD_SQL = SINK_KPI_TABLES_SQL = f"""
SELECT 1 AS metric_no, position, deal_stage AS label, deals::DOUBLE AS value FROM ({KPI_STAGE_VOLUME_SQL})
UNION ALL SELECT 2, position, close_month, win_rate FROM ({KPI_MONTHLY_WIN_RATE_SQL})
UNION ALL SELECT 3, position, region, deals FROM ({KPI_WON_BY_REGION_SQL})
UNION ALL SELECT 4, position, close_month, revenue FROM ({KPI_MONTHLY_REVENUE_SQL})
UNION ALL SELECT 5, position, product_name, avg_days FROM ({KPI_AVG_DAYS_TO_CLOSE_SQL})
"""
