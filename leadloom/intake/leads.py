"""One current triage record per lead, upserted from items that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.intake.profiles import SWEEP
from leadloom.intake.rules import DEFAULT_RULES, TriageRules, triage
from leadloom.operators.relational import union_all
from leadloom.schemas import LONG, TEXT, TIME, build_schema
from leadloom.sources.stores import KeyedTable

LEAD_SCHEMA = build_schema(
    row_number=LONG,
    origin=TEXT,
    item_id=LONG,
    first_read_at=TIME,
    last_read_at=TIME,
    client_name=TEXT,
    urgency_flag=TEXT,
)


class LeadTable:
    """Stores the triage result for each lead's latest item. Leads are never deleted."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TriageRules = DEFAULT_RULES
    ):
        self._table = KeyedTable(spark, path, LEAD_SCHEMA, ["row_number"])
        self._rules = rules

    def merge(self, items: DataFrame) -> None:
        """Upsert a batch of feed and sweep items. Late or duplicate items never overwrite newer data."""
        read_at = F.col("read_at")
        triaged = triage(items, self._rules).withColumns(
            {"first_read_at": read_at, "last_read_at": read_at}
        )
        merged = _deduplicate_leads(
            union_all([triaged.select(*LEAD_SCHEMA.names), self._table.versions(items)])
        )
        self._table.upsert(self._table.next_batch_id(), merged)

    def current(self) -> DataFrame:
        """Return the current record for each lead."""
        return self._table.read()


def _deduplicate_leads(records: DataFrame) -> DataFrame:
    """Return each lead's latest record with its earliest ``first_read_at``, preferring sweep records on ties."""
    recency = F.struct("last_read_at", F.col("origin") == SWEEP, "item_id")
    latest = F.max_by(
        F.struct("origin", "item_id", "last_read_at", "client_name", "urgency_flag"),
        recency,
    )
    leads = records.groupBy("row_number").agg(
        F.min("first_read_at").alias("first_read_at"), latest.alias("newest")
    )
    return leads.select("row_number", "first_read_at", "newest.*")
