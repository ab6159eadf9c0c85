"""Data quality checks for values entered in the intake sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.arrays import labels_where
from leadloom.functions.cells import FlagReading, leading_int, to_flag
from leadloom.functions.text import name_key, trim_whitespace
from leadloom.intake.profiles import normalize
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, with_optional_columns
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.schemas import CELLS, FLAG_CELLS

CELL_CLASSES = ("null", "blank", "plain", "irregular")


def cell_quality_report(items: DataFrame) -> DataFrame:
    """Count null, blank, plain and irregular cells per origin, day and column. Expects deduplicated ``items``."""
    classified = items.select(
        "origin",
        F.col("read_at").cast("date").alias("read_date"),
        *[_classify_cell(column).alias(column) for column in CELLS],
    )
    column_aggs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_items"),
            *[
                F.count_if(F.col(column) == cell_class).alias(f"n_{cell_class}")
                for cell_class in CELL_CLASSES
            ],
        )
        for column in CELLS
    ]
    daily_counts = classified.groupBy("origin", "read_date").agg(
        F.array(*column_aggs).alias("tallies")
    )
    return daily_counts.select("origin", "read_date", F.inline("tallies"))


def _classify_cell(name: str) -> Column:
    cell, trimmed = F.col(name), trim_whitespace(name)
    if name == "age":
        is_well_formed = cell.rlike(r"^[0-9]{1,3}\z")
    elif name in FLAG_CELLS:
        is_well_formed = F.lower(cell).isin("true", "false")
    else:
        is_well_formed = cell == trimmed
    return (
        F.when(cell.isNull(), "null")
        .when(trimmed == "", "blank")
        .when(is_well_formed, "plain")
        .otherwise("irregular")
    )


def find_duplicate_leads(sheet: DataFrame) -> DataFrame:
    """Return the rows that have the same name (ignoring case and spacing) and age as another row."""
    match_keys = ["name_key", "age"]
    keyed = sheet.select(
        "row_number",
        name_key("name").alias("name_key"),
        leading_int(F.col("age")).alias("age"),
    )
    candidates = require(keyed.where(F.col("name_key") != ""), "age")
    duplicate_groups = (
        candidates.groupBy(*match_keys)
        .agg(
            F.min("row_number").alias("first_row_number"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    return lookup_join(
        keyed, ensure_size_estimate(duplicate_groups), match_keys, "inner"
    ).select(*keyed.columns, "first_row_number", "group_size")


def compare_flag_parsing_modes(
    sheet: DataFrame, rules: TriageRules = DEFAULT_RULES
) -> DataFrame:
    """Return the leads whose flags change when any non-empty cell counts as true, with the urgency under each mode."""
    lexical_struct = F.struct(
        *[to_flag(F.col(flag), FlagReading.LEXICAL).alias(flag) for flag in FLAG_CELLS]
    )
    lexical_flags = {flag: F.col("lexical")[flag] for flag in FLAG_CELLS}
    truthy_profiles = normalize(
        with_optional_columns(sheet).withColumn("lexical", lexical_struct),
        FlagReading.TRUTHY,
    ).withColumns(
        {
            "differing_flags": labels_where(
                {flag: F.col(flag) != lexical_flags[flag] for flag in FLAG_CELLS}
            ),
            "truthy_urgency": rules.urgency(),
        }
    )
    return (
        truthy_profiles.where(F.size("differing_flags") > 0)
        .withColumns(lexical_flags)
        .select(
            "row_number",
            "differing_flags",
            "truthy_urgency",
            rules.urgency().alias("lexical_urgency"),
        )
    )
