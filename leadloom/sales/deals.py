"""Shared deal definitions and the denormalized deal table used by the dashboard.

A deal moves from Prospecting to Engaging to Won or Lost. Stages and agents are matched exactly, products by
:func:`~leadloom.functions.text.join_key`. The roster and the catalogue are maintained manually, and a duplicate
key in either duplicates the deal on join; :mod:`leadloom.sales.quality` reports these cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, month_label
from leadloom.functions.numbers import sum_money
from leadloom.functions.text import join_key
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import project, require

PROSPECTING, ENGAGING, WON, LOST = STAGES = ("Prospecting", "Engaging", "Won", "Lost")


def is_won() -> Column:
    """Return whether the deal was won."""
    return F.col("deal_stage") == WON


def is_closed() -> Column:
    """Return whether the deal is closed (won or lost)."""
    return F.col("deal_stage").isin(WON, LOST)


def is_engaging() -> Column:
    """Return whether the deal is in the Engaging stage."""
    return F.col("deal_stage") == ENGAGING


def has_known_stage() -> Column:
    """Return whether the deal stage is one of ``STAGES``."""
    return F.col("deal_stage").isin(*STAGES)


def cycle_days() -> Column:
    """Return the days from engagement to close. Prospecting time is excluded because the CRM has no date for it."""
    return days_between("engage_date", "close_date")


def won_revenue() -> Column:
    """Return an aggregate expression for the total value of won deals, or zero if there are none."""
    return sum_money(F.when(is_won(), F.col("close_value")))


def filter_won_deals(deals: DataFrame, *required_cols: str) -> DataFrame:
    """Return won deals with non-null values in all ``required_cols``."""
    return require(deals.where(is_won()), *required_cols)


def filter_closed_deals(deals: DataFrame, *required_cols: str) -> DataFrame:
    """Return won and lost deals with non-null values in all ``required_cols``."""
    return require(deals.where(is_closed()), *required_cols)


def with_product_key(df: DataFrame) -> DataFrame:
    """Add ``product_key``, a normalized join key shared by spelling variants of a product."""
    return df.withColumn("product_key", join_key("product"))


def with_office(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the agent's ``regional_office``, or null if the agent is not on the roster."""
    return lookup_join(
        deals, teams.select("sales_agent", "regional_office"), ["sales_agent"]
    )


def inner_join_office(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the agent's ``regional_office``, dropping deals whose agent has none."""
    offices = require(teams, "regional_office").select("sales_agent", "regional_office")
    return lookup_join(deals, offices, ["sales_agent"], "inner")


def with_series(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_key`` and ``series``. The series is null if the product is not in the catalogue."""
    series = with_product_key(products).select("product_key", "series")
    return lookup_join(with_product_key(deals), series, ["product_key"])


def with_catalogue_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join the catalogue on ``product_key``, adding its spelling of the product as ``product_name``."""
    product_names = project(
        with_product_key(products),
        ["product_key", "product"],
        {"product": "product_name"},
    )
    return lookup_join(df, product_names, ["product_key"], "inner")


def enrich(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``regional_office``, ``series``, ``days_to_close`` and ``close_month`` to every deal."""
    return with_series(with_office(deals, teams), products).select(
        *deals.columns,
        "regional_office",
        "series",
        cycle_days().alias("days_to_close"),
        month_label("close_date").alias("close_month"),
    )


def won_cycles(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalogue name, sales cycle length and revenue for each won deal of a catalogue product."""
    won_deals = with_product_key(filter_won_deals(deals, "engage_date", "close_date"))
    return with_catalogue_name(won_deals, products).select(
        "opportunity_id",
        "product_name",
        cycle_days().alias("days_to_close"),
        F.col("close_value").alias("revenue"),
    )
