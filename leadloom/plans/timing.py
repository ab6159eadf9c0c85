"""Plans for sales cycle duration and open deal workload."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import sql
from leadloom.sales import cycles, workload
from leadloom.sources.tables import Tables

# Snapshot date of the deals export.
EXPORT_DATE = date(2024, 6, 30)


def cohort_close_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate won deals by engagement cohort and close month to help estimate a new cohort's timing."""
    return cycles.cohort_close_timing(Tables(spark, data_dir)["deals"])


COHORT_CLOSE_TIMING_SQL = f"""
SELECT *, sum(deals) OVER (cohort ORDER BY close_month) / sum(deals) OVER cohort AS cumulative_share
FROM (
    SELECT strftime(engage_date, '%Y-%m') AS engage_month, {sql.CLOSE_MONTH} AS close_month,
        date_diff('month', engage_date, close_date)::INTEGER AS months_after, count(*) AS deals,
        {sql.WON_REVENUE} AS revenue
    FROM deals WHERE deal_stage = 'Won' AND engage_date IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ALL
)
WINDOW cohort AS (PARTITION BY engage_month)
"""


def days_to_close_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact days-to-close percentiles per product, separately for won and lost deals."""
    tables = Tables(spark, data_dir)
    return cycles.cycle_percentiles(tables["deals"], tables["products"])


DAYS_TO_CLOSE_PERCENTILES_SQL = f"""
SELECT product_key, deal_stage, count(*) AS deals, min(days) AS min_days,
    quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75,
    quantile_cont(days, 0.9) AS p90, max(days) AS max_days
FROM (SELECT {sql.PRODUCT_KEY} AS product_key, deal_stage, close_date - engage_date AS days FROM deals)
WHERE {sql.IS_CLOSED} AND days IS NOT NULL AND product_key IN (SELECT {sql.PRODUCT_KEY} FROM products)
GROUP BY product_key, deal_stage
"""


def close_time_survival(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate each product's time-to-close survival curve, treating deals in negotiation as right-censored."""
    return cycles.close_time_survival(Tables(spark, data_dir)["deals"], as_of)


CLOSE_TIME_SURVIVAL_SQL = f"""
WITH spans AS (
    SELECT {sql.PRODUCT_KEY} AS product_key, {sql.IS_CLOSED} AS has_closed,
        if(has_closed, close_date, DATE '{EXPORT_DATE}') - engage_date AS duration_days
    FROM deals WHERE deal_stage IN ('Engaging', 'Won', 'Lost') AND product IS NOT NULL AND duration_days >= 0
),
steps AS (
    SELECT product_key, duration_days,
        (SELECT count(*) FROM spans WHERE product_key = step.product_key AND duration_days >= step.duration_days)
            AS at_risk,
        count(*) AS closes
    FROM spans AS step WHERE has_closed GROUP BY product_key, duration_days
)
SELECT *, product(1 - closes / at_risk) OVER (PARTITION BY product_key ORDER BY duration_days) AS still_open FROM steps
"""

_WORKED = f"""
worked AS (
    SELECT sales_agent, engage_date, if(deal_stage = 'Engaging', NULL, close_date) AS closed_on
    FROM deals
    WHERE engage_date IS NOT NULL AND (deal_stage = 'Engaging' OR ({sql.IS_CLOSED} AND close_date > engage_date))
)"""


def open_deals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open deals per office and day."""
    tables = Tables(spark, data_dir)
    return workload.open_deals_by_day(tables["deals"], tables["sales_teams"])


OPEN_DEALS_BY_DAY_SQL = f"""
WITH {_WORKED},
placed AS (SELECT * FROM worked JOIN sales_teams USING (sales_agent) WHERE regional_office IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(engage_date), max(coalesce(closed_on, engage_date)), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM placed
)
SELECT regional_office, calendar_date,
    count(*) FILTER (engage_date = calendar_date) AS opened, count(*) FILTER (closed_on = calendar_date) AS closed,
    count(*) FILTER (engage_date <= calendar_date AND coalesce(calendar_date < closed_on, true)) AS open_deals
FROM placed, calendar
GROUP BY regional_office, calendar_date
"""


def agent_peak_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's peak number of concurrently open deals as a capacity indicator."""
    return workload.agent_peak_workload(Tables(spark, data_dir)["deals"])


AGENT_PEAK_WORKLOAD_SQL = f"""
WITH {_WORKED}
SELECT sales_agent, count(*) AS deals,
    count(*) FILTER (engage_date <= peak_date AND coalesce(peak_date < closed_on, true)) AS peak_open, peak_date
FROM worked JOIN (SELECT DISTINCT sales_agent, engage_date AS peak_date FROM worked) USING (sales_agent)
GROUP BY sales_agent, peak_date
QUALIFY row_number() OVER (PARTITION BY sales_agent ORDER BY peak_open DESC, peak_date) = 1
"""


def open_deal_aging(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return deals in negotiation, flagging those older than the product's p90 days to close for won deals."""
    return workload.open_deal_aging(Tables(spark, data_dir)["deals"], as_of)


OPEN_DEAL_AGING_SQL = f"""
WITH keyed AS (SELECT *, {sql.PRODUCT_KEY} AS product_key, close_date - engage_date AS days FROM deals),
limits AS (
    SELECT product_key, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS limit_days
    FROM keyed WHERE deal_stage = 'Won' AND days IS NOT NULL GROUP BY product_key
)
SELECT opportunity_id, sales_agent, product_key, DATE '{EXPORT_DATE}' - engage_date AS age_days, limit_days,
    coalesce(age_days > limit_days, false) AS is_overdue
FROM keyed LEFT JOIN limits USING (product_key)
WHERE deal_stage = 'Engaging' AND engage_date IS NOT NULL
"""


def open_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Forecast monthly revenue from deals in negotiation using each product's historical results."""
    return workload.open_revenue_forecast(
        Tables(spark, data_dir)["deals"], start=as_of + timedelta(days=1)
    )


OPEN_REVENUE_FORECAST_SQL = f"""
WITH history AS (
    SELECT {sql.PRODUCT_KEY} AS product_key, {sql.WINS} / count(*) AS win_share,
        avg(close_value) FILTER (deal_stage = 'Won') AS mean_value, floor({sql.WON_DAYS})::INTEGER AS cycle_days
    FROM deals WHERE {sql.IS_CLOSED} GROUP BY ALL
)
SELECT product_key, strftime(greatest(engage_date + cycle_days, DATE '{EXPORT_DATE}' + 1), '%Y-%m') AS expected_month,
    count(*) AS open_deals, open_deals * win_share AS expected_wins, expected_wins * mean_value AS expected_revenue
FROM deals JOIN history ON product_key = {sql.PRODUCT_KEY}
WHERE deal_stage = 'Engaging' AND engage_date IS NOT NULL AND mean_value IS NOT NULL AND cycle_days IS NOT NULL
GROUP BY product_key, expected_month, win_share, mean_value
"""
