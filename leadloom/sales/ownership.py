"""Account ownership hierarchies and revenue rollups by corporate group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.numbers import count_or_zero, money_or_zero
from leadloom.operators.hierarchy import find_roots, subtree_sums
from leadloom.operators.relational import require, union_all
from leadloom.sales.deals import filter_won_deals
from leadloom.schemas import MONEY_TOTAL


def ownership_links(accounts: DataFrame) -> DataFrame:
    """Return one (``node``, ``parent``) edge per account.

    Self-references are ignored. If an account has multiple parents, the first by name is used.
    """
    parent = F.when(F.col("subsidiary_of") != F.col("account"), F.col("subsidiary_of"))
    return (
        require(accounts, "account")
        .groupBy(F.col("account").alias("node"))
        .agg(F.min(parent).alias("parent"))
    )


def ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Resolve each account's ultimate parent and depth, or set ``reaches_cycle`` if its parent chain has a cycle."""
    return find_roots(ownership_links(accounts)).select(
        F.col("node").alias("account"),
        "parent",
        F.col("root").alias("ultimate_parent"),
        F.col("depth").cast("int"),
        F.col("root").isNull().alias("reaches_cycle"),
    )


def group_revenue(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each company's own won revenue and the rollup including all its subsidiaries.

    Parent companies are included even if they have no row in ``accounts``.
    """
    edges = ownership_links(accounts)
    parents = require(edges, "parent").select(F.col("parent").alias("node"))
    sales = (
        filter_won_deals(deals, "account")
        .groupBy(F.col("account").alias("node"))
        .agg(F.count("*").alias("wins"), F.sum("close_value").alias("revenue"))
    )
    companies = (
        union_all([edges, parents]).groupBy("node").agg(F.max("parent").alias("parent"))
    )
    nodes = companies.join(sales, "node", "left").withColumns(
        {
            "members": F.lit(1).cast("long"),
            "wins": count_or_zero("wins"),
            "revenue": money_or_zero("revenue"),
        }
    )
    return subtree_sums(nodes, ["members", "wins", "revenue"]).select(
        F.col("node").alias("company"),
        "members",
        F.col("own.revenue").alias("own_revenue"),
        F.col("wins").alias("group_wins"),
        F.col("revenue").cast(MONEY_TOTAL).alias("group_revenue"),
    )
