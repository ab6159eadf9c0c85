"""Plans for customer segmentation, ownership hierarchies and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import sql
from leadloom.sales import accounts, ownership, sketches
from leadloom.sources.outputs import publish
from leadloom.sources.tables import Tables
from leadloom.workspace import new_run_dir


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate and revenue by customer sector and country."""
    tables = Tables(spark, data_dir)
    return accounts.sector_performance(tables["deals"], tables["accounts"])


SECTOR_PERFORMANCE_SQL = f"""
WITH markets AS (
    SELECT account, min(sector) AS sector, min(office_location) AS office_location FROM accounts GROUP BY account
)
SELECT sector, office_location, count(DISTINCT account) AS accounts, count(*) AS deals, {sql.WINS} AS wins,
    100 * wins / count(*) AS win_rate, {sql.WON_REVENUE} AS revenue
FROM deals LEFT JOIN markets USING (account)
WHERE {sql.IS_CLOSED}
GROUP BY sector, office_location
"""


def top_accounts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by won revenue for each regional office and quarter."""
    tables = Tables(spark, data_dir)
    return accounts.top_accounts_by_region(tables["deals"], tables["sales_teams"])


TOP_ACCOUNTS_BY_REGION_SQL = f"""
WITH sums AS (
    SELECT regional_office, strftime(close_date, '%Y-Q') || quarter(close_date) AS close_quarter, account,
        count(*) AS wins, {sql.WON_REVENUE} AS revenue
    FROM deals JOIN sales_teams USING (sales_agent)
    WHERE deal_stage = 'Won' AND COLUMNS(['regional_office', 'account', 'close_date', 'close_value']) IS NOT NULL
    GROUP BY ALL
)
SELECT regional_office, close_quarter,
    (row_number() OVER (PARTITION BY regional_office, close_quarter ORDER BY revenue DESC, account))::INTEGER
        AS position,
    account, wins, revenue
FROM sums QUALIFY position <= 10
"""


def account_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by won revenue with their cumulative share, to measure revenue concentration."""
    return accounts.revenue_concentration(Tables(spark, data_dir)["deals"])


ACCOUNT_REVENUE_CONCENTRATION_SQL = f"""
SELECT account, row_number() OVER best_first AS position, wins, revenue,
    (sum(revenue) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT account, count(*) AS wins, {sql.WON_REVENUE} AS revenue
    FROM deals WHERE deal_stage = 'Won' AND account IS NOT NULL AND close_value IS NOT NULL GROUP BY account
)
WINDOW best_first AS (ORDER BY revenue DESC, account)
"""


def account_repeat_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's won deals chronologically to distinguish new business from repeat business."""
    return accounts.repeat_wins(Tables(spark, data_dir)["deals"])


ACCOUNT_REPEAT_WINS_SQL = """
SELECT opportunity_id, account, close_date, row_number() OVER history AS win_no,
    close_date - lag(close_date) OVER history AS days_since_previous,
    (sum(coalesce(close_value, 0)) OVER history)::DECIMAL(28, 2) AS lifetime_revenue
FROM deals WHERE deal_stage = 'Won' AND account IS NOT NULL AND close_date IS NOT NULL
WINDOW history AS (PARTITION BY account ORDER BY close_date, opportunity_id)
"""

_OWNERSHIP = """
links AS (
    SELECT account, min(subsidiary_of) FILTER (subsidiary_of <> account) AS parent
    FROM accounts WHERE account IS NOT NULL GROUP BY account
),
companies AS (SELECT account AS company FROM links UNION SELECT parent FROM links WHERE parent IS NOT NULL),
reaches(member, company) AS (
    SELECT company, company FROM companies
    UNION
    SELECT member, parent FROM reaches JOIN links ON account = company WHERE parent IS NOT NULL
)"""


def account_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's ultimate parent company by traversing the ownership hierarchy."""
    return ownership.ultimate_parents(Tables(spark, data_dir)["accounts"])


ACCOUNT_ULTIMATE_PARENT_SQL = f"""
WITH RECURSIVE {_OWNERSHIP}
SELECT own.account, own.parent, min(company) FILTER (above.parent IS NULL) AS ultimate_parent,
    if(ultimate_parent IS NULL, NULL, count(*) - 1)::INTEGER AS depth, ultimate_parent IS NULL AS reaches_cycle
FROM links AS own JOIN reaches ON member = own.account LEFT JOIN links AS above ON above.account = company
GROUP BY own.account, own.parent
"""


def account_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up won revenue through the ownership hierarchy, so that each company's total includes its subsidiaries."""
    tables = Tables(spark, data_dir)
    return ownership.group_revenue(tables["accounts"], tables["deals"])


ACCOUNT_GROUP_REVENUE_SQL = f"""
WITH RECURSIVE {_OWNERSHIP}
SELECT company, count(DISTINCT member) AS members,
    coalesce(sum(close_value) FILTER (member = company), 0)::DECIMAL(28, 2) AS own_revenue,
    {sql.WINS} AS group_wins, {sql.WON_REVENUE} AS group_revenue
FROM reaches LEFT JOIN deals ON account = member AND deal_stage = 'Won'
GROUP BY company
"""


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buying accounts per product and month, merging the stored sketches for totals."""
    buyer_sketches = sketches.buyer_sketches(Tables(spark, data_dir)["deals"])
    return sketches.active_accounts(
        publish(buyer_sketches, new_run_dir(spark, "buyer-sketches"))
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least one in 500 deals, without computing a count for every account."""
    return sketches.heavy_hitter_accounts(Tables(spark, data_dir)["deals"])


APPROX_HEAVY_ACCOUNTS_SQL = """
SELECT account, count(*) AS approx_deals, (sum(count(*)) OVER ())::BIGINT AS total_deals
FROM deals WHERE account IS NOT NULL
GROUP BY account QUALIFY approx_deals * 500 >= total_deals
"""
