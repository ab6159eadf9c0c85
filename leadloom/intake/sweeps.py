"""Feed reconciliation and change detection using sweeps (full snapshots of the sheet)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.arrays import labels_where
from leadloom.intake.profiles import get_latest_sweep
from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.schemas import CELLS


def find_missed_leads(sweeps: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return leads in the latest sweep whose ``row_number`` is not in ``delivered``, with their first-seen time."""
    sweep_stats = sweeps.groupBy("row_number").agg(
        F.min("swept_at").alias("first_swept_at"),
        F.count_distinct("swept_at").alias("sweeps_seen"),
    )
    missed = sweep_stats.join(
        delivered.select("row_number").distinct(), "row_number", "left_anti"
    )
    return missed.join(
        get_latest_sweep(sweeps).select("row_number", *CELLS), "row_number"
    )


def detect_sheet_changes(sweeps: DataFrame) -> DataFrame:
    """Return the leads added, edited or removed between consecutive sweeps, with their ``changed_columns``.

    A lead has at most one row per sweep, so a single shuffle by lead is enough to compare consecutive rows.
    """
    swept_at = F.col("swept_at")
    sweep_window = Window.orderBy("swept_at")
    sweep_times = (
        sweeps.select("swept_at")
        .distinct()
        .withColumns(
            {
                "sweep_before": F.lag(swept_at).over(sweep_window),
                "sweep_after": F.lead(swept_at).over(sweep_window),
            }
        )
    )
    lead_window = Window.partitionBy("row_number").orderBy("swept_at")
    history = lookup_join(
        sweeps, ensure_size_estimate(sweep_times), ["swept_at"]
    ).withColumns(
        {
            "continues": F.lag(swept_at).over(lead_window) == F.col("sweep_before"),
            "vanishes": ~F.lead(swept_at)
            .over(lead_window)
            .eqNullSafe(F.col("sweep_after")),
            "before": F.lag(F.struct(*CELLS)).over(lead_window),
        }
    )
    in_prev_sweep = F.coalesce("continues", F.lit(False))
    edits = labels_where(
        {
            cell: in_prev_sweep & ~F.col(cell).eqNullSafe(F.col("before")[cell])
            for cell in CELLS
        }
    )

    def build_event(timestamp: Column, change_type: Column, columns: Column) -> Column:
        return F.struct(
            timestamp.alias("swept_at"),
            "row_number",
            change_type.alias("change_type"),
            columns.alias("changed_columns"),
        )

    upsert_event = build_event(
        swept_at,
        F.when(~in_prev_sweep, "added").when(F.size(edits) > 0, "edited"),
        edits,
    )
    delete_event = build_event(
        F.col("sweep_after"), F.when(F.col("vanishes"), "removed"), labels_where({})
    )
    return require(
        history.select(F.inline(F.array(upsert_event, delete_event))), "change_type"
    )
