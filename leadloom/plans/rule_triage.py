"""Rule-based triage plans for on-demand, scheduled and streaming runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.intake import rules
from leadloom.intake.batch import publish_results, triage_sheet
from leadloom.intake.leads import LeadTable
from leadloom.intake.profiles import (
    union_feed_and_sweeps,
    deduplicate_items,
    get_latest_sweep,
)
from leadloom.operators.batches import split_by_time
from leadloom.plans import sql
from leadloom.schemas import CELLS
from leadloom.sources.sheet import export_sheet
from leadloom.sources.tables import Tables
from leadloom.streaming.intake import AuditTrail, RuleTriage, SweepTriage, VersionTriage
from leadloom.workspace import new_run_dir


def _load_current_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_sweep(Tables(spark, data_dir)["intake_sweeps"])


def triage_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the urgency flag for each lead in the current sheet."""
    sheet = get_latest_sweep(Tables(spark, data_dir, whole_rows=True)["intake_sweeps"])
    return rules.triage(sheet).select("row_number", "urgency_flag")


TRIAGE_URGENCY_SQL = (
    f"SELECT row_number, urgency_flag FROM {sql.triage_sql(sql.LATEST_SWEEP)}"
)


def triage_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended legal instruments for each lead in the current sheet."""
    return rules.triage(_load_current_sheet(spark, data_dir)).select(
        "row_number", "recommended_instruments"
    )


TRIAGE_INSTRUMENTS_SQL = f"SELECT row_number, recommended_instruments FROM {sql.triage_sql(sql.LATEST_SWEEP)}"


def instrument_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current leads by urgency and recommended legal instrument to plan drafting work."""
    return rules.instrument_demand(rules.triage(_load_current_sheet(spark, data_dir)))


INSTRUMENT_DEMAND_SQL = f"""
SELECT urgency_flag, instrument, count(*) AS leads
FROM (SELECT urgency_flag, unnest(recommended_instruments) AS instrument FROM {sql.triage_sql(sql.LATEST_SWEEP)})
GROUP BY ALL
"""


def _rationale_sql(source: str) -> str:
    """Build a subquery that triages ``source`` and adds the reasons and rationale columns."""
    return f"""(
    SELECT *, [fact[1] FOR fact IN facts] AS reasons,
        'The plan reflects that the client '
            || concat_ws(' and ', nullif(array_to_string([fact[2] FOR fact IN facts[:-2]], ', '), ''), facts[-1][2])
            || '.' AS rationale
    FROM (
        SELECT *, coalesce(nullif(flatten([
            if(age >= 65, [['senior', 'is a senior of 65 or more']], []),
            if(age BETWEEN 45 AND 64, [['midlife', 'is in midlife']], []),
            if(age IS NULL, [['unknown_age', 'is of unknown age']], []),
            if(has_business, [['business', 'runs a business']], []),
            if(owns_property, [['property', 'owns property']], []),
            if(marital_status = 'Married' AND owns_property,
               [['married_with_property', 'is married with property to pass on']], []),
            if(has_children AND marital_status <> 'Married', [['unmarried_parent', 'is an unmarried parent']], [])
        ]), []), [['straightforward', 'has a straightforward profile']]) AS facts
        FROM {sql.triage_sql(source)}
    )
)"""


def triage_rationale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triage reason codes and a one-sentence rationale for each polled item."""
    triaged = rules.triage(deduplicate_items(Tables(spark, data_dir)["intake_feed"]))
    return triaged.select("item_id", "row_number", "reasons", "rationale")


TRIAGE_RATIONALE_SQL = f"SELECT item_id, row_number, reasons, rationale FROM {_rationale_sql(sql.FEED_ITEMS)}"


def triage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full intake job without an LLM: export the current sheet, triage the files and write the results."""
    run_dir = new_run_dir(spark, "triage")
    export_sheet(_load_current_sheet(spark, data_dir), f"{run_dir}/sheet", "json")
    return triage_sheet(spark, f"{run_dir}/sheet", run_dir)


TRIAGE_BATCH_SQL = (
    f"SELECT row_number, {sql.RESULT_FIELDS} FROM {_rationale_sql(sql.LATEST_SWEEP)}"
)


def sink_triage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write triage results for all polled items as JSON Lines under an ``output`` key and read them back."""
    results = rules.triage(deduplicate_items(Tables(spark, data_dir)["intake_feed"]))
    return publish_results(results, new_run_dir(spark, "triage"))


SINK_TRIAGE_JSON_SQL = (
    f"SELECT row_number, {sql.RESULT_FIELDS} FROM {_rationale_sql(sql.FEED_ITEMS)}"
)


def scheduled_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fallback job that re-triages every row of every full sheet snapshot."""
    results = SweepTriage(spark, new_run_dir(spark, "sweep-triage")).drain(
        Tables(spark, data_dir)
    )
    return results.select(
        "swept_at", "row_number", "recommended_instruments", "urgency_flag"
    )


SCHEDULED_SWEEP_SQL = f"""
SELECT swept_at, row_number, recommended_instruments, urgency_flag FROM {sql.triage_sql("intake_sweeps")}
"""


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming rule-based triage on the feed and sweeps, producing one result per input record."""
    return RuleTriage(spark, new_run_dir(spark, "rule-triage")).drain(
        Tables(spark, data_dir)
    )


STREAM_TRIAGE_SQL = f"SELECT origin, item_id, row_number, {sql.RESULT_FIELDS} FROM {_rationale_sql(sql.READINGS)}"


def stream_triage_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming triage deduplicated by sheet row version, so sweeps add only missed or edited rows."""
    results = VersionTriage(spark, new_run_dir(spark, "version-triage")).drain(
        Tables(spark, data_dir)
    )
    return results.select("row_number", *CELLS, "urgency_flag")


_ROW_VERSIONS = f"(SELECT DISTINCT row_number, {sql.CELLS}, struct_pack({sql.CELLS}) AS cells FROM {sql.READINGS})"
STREAM_TRIAGE_DEDUPLICATED_SQL = (
    f"SELECT row_number, cells.*, urgency_flag FROM {sql.triage_sql(_ROW_VERSIONS)}"
)


def audit_trail_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every triaged item to the audit trail idempotently, so replays and restarts create no duplicates."""
    records = AuditTrail(spark, new_run_dir(spark, "audit-trail")).drain(
        Tables(spark, data_dir)
    )
    return records.select(
        "item_id", "row_number", "polled_at", "client_name", "urgency_flag", "batch_id"
    )


# Assumes the feed is small enough to fit in a single micro-batch.
AUDIT_TRAIL_SINK_SQL = f"""
SELECT item_id, row_number, polled_at, client_name, urgency_flag, 0::BIGINT AS batch_id
FROM {sql.triage_sql(sql.FEED_ITEMS)}
"""


def upsert_current_triage(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert feed and sweep rows in batches and return the latest triage record for each lead."""
    tables = Tables(spark, data_dir)
    lead_table = LeadTable(spark, new_run_dir(spark, "leads"))
    for batch in split_by_time(
        union_feed_and_sweeps(tables["intake_feed"], tables["intake_sweeps"]),
        "read_at",
        batches,
    ):
        lead_table.merge(batch)
    return lead_table.current()


UPSERT_CURRENT_TRIAGE_SQL = f"""
SELECT row_number, origin, item_id, min(read_at) OVER (PARTITION BY row_number) AS first_read_at,
    read_at AS last_read_at, client_name, urgency_flag
FROM {sql.triage_sql(sql.READINGS)}
QUALIFY row_number() OVER (PARTITION BY row_number ORDER BY read_at DESC, origin = 'sweep' DESC, item_id DESC) = 1
"""
