"""Data quality checks for CRM records that the dashboard would silently drop, duplicate or misreport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.arrays import labels_where
from leadloom.functions.numbers import count_or_zero
from leadloom.operators.fuzzy import find_nearest_names
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require, with_column_evaluated_once
from leadloom.sales.deals import has_known_stage, is_closed, is_won, with_product_key
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize


def _failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each check. Requires the agent, product and account match count columns."""
    match_counts = {
        dimension: F.col(f"{dimension}_rows")
        for dimension in ("agent", "product", "account")
    }
    return {
        "unknown_stage": F.col("deal_stage").isNull() | ~has_known_stage(),
        **{
            f"unmatched_{dimension}": count.isNull()
            for dimension, count in match_counts.items()
        },
        **{
            f"repeated_{dimension}": count > 1
            for dimension, count in match_counts.items()
        },
        "closed_without_close_date": is_closed() & F.col("close_date").isNull(),
        "closed_without_engage_date": is_closed() & F.col("engage_date").isNull(),
        "close_before_engage": F.col("close_date") < F.col("engage_date"),
        "won_without_value": is_won() & F.col("close_value").isNull(),
        "negative_value": F.col("close_value") < 0,
    }


def failing_deals(
    deals: DataFrame, teams: DataFrame, products: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per deal that fails any check, with the check names in ``failed_checks``."""
    joined = with_product_key(deals)
    for dimension, dim_df, key in (
        ("agent", teams, "sales_agent"),
        ("product", with_product_key(products), "product_key"),
        ("account", accounts, "account"),
    ):
        joined = lookup_join(
            joined,
            dim_df.groupBy(key).agg(F.count("*").alias(f"{dimension}_rows")),
            [key],
        )
    checked_deals = with_column_evaluated_once(
        joined, "failed_checks", labels_where(_failure_conditions())
    )
    return checked_deals.where(F.size("failed_checks") > 0).select(
        *deals.columns, "failed_checks"
    )


def quality_report(
    deals: DataFrame,
    teams: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the failing deals to ``<output_dir>/failing_deals`` and count them per check."""
    failures = publish(
        failing_deals(deals, teams, products, accounts), f"{output_dir}/failing_deals"
    )
    counts = failures.agg(
        *[
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in _failure_conditions()
        ]
    )
    counts_by_check = counts.unpivot([], counts.columns, "check_name", "failed")
    return counts_by_check.withColumn("checked", deals.agg(F.count("*")).scalar())


def product_spelling_audit(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each product spelling in ``deals`` by its catalogue match: exact, normalized or none."""
    spellings = with_product_key(
        deals.groupBy("product").agg(F.count("*").alias("deals"))
    )
    by_key = (
        with_product_key(products)
        .groupBy("product_key")
        .agg(F.count("*").alias("catalogue_rows"), F.min("product").alias("normalized"))
    )
    by_spelling = products.select("product", F.col("product").alias("exact")).distinct()
    match_kind = F.when(F.col("exact").isNotNull(), "exact").when(
        F.col("normalized").isNotNull(), "normalized"
    )
    return lookup_join(
        lookup_join(spellings, by_key, ["product_key"]), by_spelling, ["product"]
    ).select(
        "product",
        "product_key",
        "deals",
        count_or_zero("catalogue_rows").alias("catalogue_rows"),
        match_kind.otherwise("none").alias("match_kind"),
        F.coalesce("exact", "normalized").alias("product_name"),
    )


def account_suggestions(
    deals: DataFrame, accounts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each unmatched account name to the closest known one, ignoring case and surrounding spaces."""
    deal_counts = (
        require(deals, "account").groupBy("account").agg(F.count("*").alias("deals"))
    )
    known_accounts = require(accounts, "account").select("account").distinct()
    unmatched = materialize(deal_counts.join(known_accounts, "account", "left_anti"))

    def normalize_names(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("account").alias("name"), F.lower(F.trim("account")).alias("text")
        )

    matches = find_nearest_names(
        normalize_names(unmatched), normalize_names(known_accounts), max_distance
    )
    return unmatched.join(
        matches.withColumnsRenamed({"name": "account", "nearest": "suggestion"}),
        "account",
        "left",
    )
