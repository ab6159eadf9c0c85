"""Deal stage history and funnel transition metrics derived from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import (
    month_label,
    month_start,
    month_range,
    seconds_between,
)
from leadloom.functions.numbers import safe_divide
from leadloom.functions.text import join_key
from leadloom.operators.ordered import OrderedGroups, lead, lag, running_sum
from leadloom.operators.relational import last_per_key, require, union_all
from leadloom.sales.changes import CHANGE_ORDER
from leadloom.sales.deals import ENGAGING, PROSPECTING, STAGES, WON, has_known_stage

SECONDS_PER_DAY = 86_400


def _build_timelines(
    changes: DataFrame, *columns: str
) -> tuple[OrderedGroups, DataFrame]:
    """Return the changes grouped by deal in chronological order, and the deduplicated changes with ``columns``."""
    timelines = OrderedGroups(changes, ["opportunity_id"], CHANGE_ORDER)
    return (
        timelines,
        changes.select("opportunity_id", *CHANGE_ORDER, *columns).distinct(),
    )


def _filter_valid_stage_changes(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("is_deleted") & has_known_stage())


def stage_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each deal's stage and agent. A deletion closes the current version."""
    timelines, deduped = _build_timelines(
        changes, "is_deleted", "deal_stage", "sales_agent"
    )
    state = F.struct("is_deleted", "deal_stage", "sales_agent")
    state_changes = timelines.annotate(deduped, before=lag(state)).where(
        ~state.eqNullSafe(F.col("before"))
    )
    versions = timelines.annotate(
        state_changes,
        version_no=running_sum((~F.col("is_deleted")).cast("int")),
        valid_to=lead(F.col("changed_at")),
    )
    return versions.where(~F.col("is_deleted")).select(
        "opportunity_id",
        "version_no",
        "deal_stage",
        "sales_agent",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def stage_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions per stage pair, including backward ones, with the mean days spent in the source stage."""
    timelines, deduped = _build_timelines(
        _filter_valid_stage_changes(changes), "deal_stage"
    )
    stage = F.col("deal_stage")
    stage_entries = timelines.annotate(deduped, from_stage=lag(stage)).where(
        ~stage.eqNullSafe(F.col("from_stage"))
    )
    transitions = require(
        timelines.annotate(stage_entries, since=lag(F.col("changed_at"))), "from_stage"
    )
    counts = transitions.groupBy("from_stage", stage.alias("to_stage")).agg(
        F.count("*").alias("moves"),
        F.count_distinct("opportunity_id").alias("deals"),
        F.sum(seconds_between(F.col("since"), F.col("changed_at"))).alias("seconds"),
    )
    return counts.select(
        "from_stage",
        "to_stage",
        "moves",
        "deals",
        safe_divide(
            F.col("moves"), F.sum("moves").over(Window.partitionBy("from_stage"))
        ).alias("share"),
        safe_divide(F.col("seconds"), F.col("moves") * SECONDS_PER_DAY).alias(
            "avg_days"
        ),
    )


def stage_win_chance(changes: DataFrame) -> DataFrame:
    """Estimate the win probability per product and open stage, assuming historical transition rates hold.

    The observed transitions form a Markov chain with two open stages, so its two equations are solved in closed form.
    """
    timelines, deduped = _build_timelines(
        _filter_valid_stage_changes(changes), "deal_stage", "product"
    )
    with_prev_state = timelines.annotate(
        deduped, before=lag(F.struct("deal_stage", "product"))
    )
    from_stage = F.col("before.deal_stage")
    to_stage = F.col("deal_stage")

    def count_exits(stage: str, other_stage: str) -> Column:
        return F.struct(
            F.count_if(from_stage == stage).alias("all"),
            F.count_if((from_stage == stage) & (to_stage == WON))
            .cast("double")
            .alias("won"),
            F.count_if((from_stage == stage) & (to_stage == other_stage))
            .cast("double")
            .alias("across"),
        ).alias(stage)

    def compute_win_probability(stage: str, other_stage: str) -> Column:
        exits = F.col(stage)
        other_exits = F.col(other_stage)
        # Treat a stage with no outgoing transitions as if its only transition were to Lost.
        other_total = F.greatest(other_exits["all"], F.lit(1.0))
        numerator = exits["won"] * other_total + exits["across"] * other_exits["won"]
        denominator = (
            exits["all"] * other_total - exits["across"] * other_exits["across"]
        )
        probability = F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))
        return F.struct(
            F.lit(stage).alias("deal_stage"),
            exits["all"].alias("moves"),
            probability.alias("win_chance"),
        )

    stage_pairs = ((PROSPECTING, ENGAGING), (ENGAGING, PROSPECTING))
    return (
        require(with_prev_state.where(from_stage != to_stage), "before.product")
        .groupBy(join_key("before.product").alias("product_key"))
        .agg(*[count_exits(*pair) for pair in stage_pairs])
        .select(
            "product_key",
            F.inline(
                F.array(*[compute_win_probability(*pair) for pair in stage_pairs])
            ),
        )
        .where(F.col("moves") > 0)
    )


def month_end_stage_volume(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Count deals per stage as of the end of each month covered by the change log."""
    month, stage = F.col("month"), F.col("deal_stage")
    updates = changes.select(
        "opportunity_id",
        month_start(F.col("changed_at").cast("date")).alias("month"),
        F.when(~F.col("is_deleted"), stage).alias("deal_stage"),
        *CHANGE_ORDER,
    )
    # Rows from the export have a null month, so they sort first. From here on, a deal has at most one row per month.
    states = union_all(
        [
            last_per_key(updates, ["opportunity_id", "month"], CHANGE_ORDER),
            deals.select("opportunity_id", "deal_stage"),
        ]
    )
    transitions = states.withColumn(
        "before", F.lag(stage).over(Window.partitionBy("opportunity_id").orderBy(month))
    )
    net_changes = transitions.groupBy(month).agg(
        *[
            (F.count_if(stage == name) - F.count_if(F.col("before") == name)).alias(
                name
            )
            for name in STAGES
        ]
    )
    month_window = Window.orderBy(month)
    running_totals = net_changes.select(
        month,
        F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month).alias(
            "holds_through"
        ),
        *[F.sum(name).over(month_window).alias(name) for name in STAGES],
    )
    gap_filled = require(running_totals, "month").withColumn(
        "month", F.explode(month_range(month, "holds_through"))
    )
    snapshots = gap_filled.select(month_label(month).alias("as_of_month"), *STAGES)
    return snapshots.unpivot("as_of_month", list(STAGES), "deal_stage", "deals")
