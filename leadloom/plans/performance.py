"""Sales performance plans that extend the dashboard with team, product and pricing breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import sql
from leadloom.sales import pricing, sketches, teams
from leadloom.sales.deals import enrich
from leadloom.sources.tables import Tables
from leadloom.streaming.sales import RegionalKpis
from leadloom.workspace import new_run_dir


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs and revenue rank for each sales agent."""
    tables = Tables(spark, data_dir)
    return teams.agent_scorecard(tables["deals"], tables["sales_teams"])


AGENT_SCORECARD_SQL = f"""
SELECT sales_agent, coalesce(sales_agent IN (SELECT sales_agent FROM sales_teams), false) AS on_roster,
    count(opportunity_id) AS deals, count(*) FILTER ({sql.IS_CLOSED}) AS closed, {sql.WINS} AS wins,
    100 * wins / nullif(closed, 0) AS win_rate, {sql.WON_REVENUE} AS revenue, {sql.WON_DAYS} AS avg_days,
    rank() OVER (ORDER BY {sql.WON_REVENUE} DESC) AS revenue_rank
FROM (SELECT sales_agent FROM deals UNION SELECT sales_agent FROM sales_teams) LEFT JOIN deals USING (sales_agent)
WHERE sales_agent IS NOT NULL
GROUP BY sales_agent
"""


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales metrics by office and manager, including revenue per agent, for headcount and quota planning."""
    tables = Tables(spark, data_dir)
    return teams.team_rollup(tables["deals"], tables["sales_teams"])


TEAM_ROLLUP_SQL = f"""
SELECT CASE grouping(regional_office, manager) WHEN 0 THEN 'manager' WHEN 1 THEN 'office' ELSE 'total' END AS level,
    regional_office, manager, count(DISTINCT sales_agent) AS agents, count(*) AS closed, {sql.WINS} AS wins,
    {sql.WON_REVENUE} AS revenue, revenue::DOUBLE / nullif(agents, 0) AS revenue_per_agent
FROM deals LEFT JOIN sales_teams USING (sales_agent)
WHERE {sql.IS_CLOSED}
GROUP BY ROLLUP (regional_office, manager)
"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of win rate, revenue and sales cycle length by month, office and product series."""
    tables = Tables(spark, data_dir)
    return teams.kpi_cube(
        enrich(tables["deals"], tables["sales_teams"], tables["products"])
    )


KPI_CUBE_SQL = f"""
WITH {sql.ENRICHED}
SELECT grouping(close_month, regional_office, series)::INTEGER AS rolled_up, close_month, regional_office, series,
    count(*) AS deals, {sql.WINS} AS wins, 100 * wins / count(*) AS win_rate, {sql.WON_REVENUE} AS revenue,
    {sql.WON_DAYS} AS avg_days
FROM enriched WHERE {sql.IS_CLOSED}
GROUP BY CUBE (close_month, regional_office, series) HAVING count(*) > 0
"""

_OFFICE_MONTHS = f"""(
    SELECT regional_office, {sql.CLOSE_MONTH} AS close_month, date_trunc('month', close_date) AS month_start,
        count(*) AS deals, {sql.WINS} AS wins, {sql.WON_REVENUE} AS revenue
    FROM deals JOIN sales_teams USING (sales_agent)
    WHERE {sql.IS_CLOSED} AND close_date IS NOT NULL AND regional_office IS NOT NULL
    GROUP BY ALL
)"""


def win_rate_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each office's trailing win rate and monthly z-score against its overall win rate."""
    tables = Tables(spark, data_dir)
    return teams.win_rate_stability(tables["deals"], tables["sales_teams"])


WIN_RATE_STABILITY_SQL = f"""
SELECT regional_office, close_month, deals, wins,
    100 * sum(wins) OVER recent / sum(deals) OVER recent AS trailing_win_rate,
    (wins - deals * usual) / nullif(sqrt(deals * usual * (1 - usual)), 0) AS z_score
FROM (
    SELECT *, sum(wins) OVER office / sum(deals) OVER office AS usual
    FROM {_OFFICE_MONTHS} WINDOW office AS (PARTITION BY regional_office)
)
WINDOW recent AS (PARTITION BY regional_office ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING)
"""


def stream_regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each office's monthly win rate and revenue from the stream of deal files."""
    tables = Tables(spark, data_dir)
    return RegionalKpis(
        spark, new_run_dir(spark, "regional-kpis"), tables["sales_teams"]
    ).drain(tables)


STREAM_REGIONAL_KPIS_SQL = f"""
SELECT regional_office, close_month, deals, wins, {sql.rounded_percent_sql("wins", "deals")} AS win_rate, revenue
FROM {_OFFICE_MONTHS}
"""


def price_cycle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between product list price and average days to close."""
    tables = Tables(spark, data_dir)
    return pricing.price_cycle_correlation(tables["deals"], tables["products"])


PRICE_CYCLE_CORRELATION_SQL = f"""
WITH {sql.ENRICHED},
points AS (
    SELECT sales_price::DOUBLE AS price, avg(close_date - engage_date) AS days
    FROM deals JOIN catalogue ON product_key = {sql.PRODUCT_KEY}
    WHERE deal_stage = 'Won' AND close_date - engage_date IS NOT NULL AND sales_price IS NOT NULL
    GROUP BY product_name, sales_price
)
SELECT count(*) AS n_products,
    CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT days) > 1 THEN corr(days, price) END AS correlation,
    CASE WHEN count(DISTINCT price) > 1 THEN 1000 * regr_slope(days, price) END AS days_per_1000_dollars
FROM points
"""


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare won revenue with list price per agent and product to detect discounting."""
    tables = Tables(spark, data_dir)
    return pricing.price_realization(tables["deals"], tables["products"])


PRICE_REALIZATION_SQL = f"""
WITH prices AS (
    SELECT {sql.PRODUCT_KEY} AS product_key, max(sales_price) AS list_price
    FROM products WHERE sales_price > 0 GROUP BY ALL
)
SELECT sales_agent, product_key, list_price, count(*) AS deals,
    count(*) FILTER (close_value < list_price) AS below_list, {sql.WON_REVENUE} AS revenue,
    100 * revenue::DOUBLE / sum(list_price)::DOUBLE AS realization_pct
FROM deals JOIN prices ON product_key = {sql.PRODUCT_KEY}
WHERE deal_stage = 'Won' AND close_value IS NOT NULL
GROUP BY sales_agent, product_key, list_price
"""


def revenue_growth_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's month-over-month revenue change into deal volume and deal value effects."""
    return pricing.revenue_growth_split(Tables(spark, data_dir)["deals"])


REVENUE_GROWTH_SPLIT_SQL = f"""
WITH wins AS (
    SELECT {sql.PRODUCT_KEY} AS product_key, date_trunc('month', close_date) AS month_start, close_value
    FROM deals
    WHERE deal_stage = 'Won' AND product IS NOT NULL AND close_date IS NOT NULL AND close_value IS NOT NULL
),
calendar AS (
    SELECT product_key, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM wins GROUP BY product_key
),
months AS (
    SELECT product_key, strftime(month_start, '%Y-%m') AS close_month, count(close_value) AS deals,
        coalesce(sum(close_value), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN wins USING (product_key, month_start)
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER product)::DECIMAL(28, 2) AS revenue_change,
    (deals - lag(deals) OVER product) * lag(revenue::DOUBLE / nullif(deals, 0)) OVER product AS volume_effect,
    (revenue * lag(deals) OVER product - deals * lag(revenue) OVER product)::DOUBLE
        / nullif(lag(deals) OVER product, 0) AS value_effect
FROM months WINDOW product AS (PARTITION BY product_key ORDER BY close_month)
"""


def approx_deal_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of won deal value per office and month."""
    tables = Tables(spark, data_dir)
    return sketches.deal_value_quantiles(tables["deals"], tables["sales_teams"])
