"""Change data capture (CDC): apply CRM inserts, updates and deletes to the deal table and its aggregates.

Changes can be late, out of order or duplicated. A deal's state is its latest change by ``changed_at``,
then ``change_id``, and any change takes precedence over the initial snapshot.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.functions.dates import month_label, month_start
from leadloom.functions.numbers import rounded_percent, sum_money
from leadloom.operators.relational import union_all
from leadloom.sales.deals import (
    filter_closed_deals,
    has_known_stage,
    inner_join_office,
    is_won,
)
from leadloom.schemas import (
    DEAL_FIELDS,
    DEALS,
    FLAG,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIME,
    build_schema,
)
from leadloom.sources.stores import KeyedTable, TotalsTable

CHANGE_ORDER = ("changed_at", "change_id")
MONTHLY_SUMS = build_schema(
    close_month=TEXT, deals=LONG, wins=LONG, revenue=MONEY_TOTAL
)


class DealStateTable:
    """Persisted state of every deal, limited to ``fields``.

    Deleted deals are kept as tombstones so that a late-arriving older change cannot restore them. Each change is stored
    with its before image in ``replaced``, so deltas can be computed without another table lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str] = tuple(DEAL_FIELDS.names),
    ):
        self._fields = list(fields)
        deal_schema = StructType([DEALS[name] for name in fields])
        self._state = build_schema(
            deal_schema, last_change_id=LONG, last_changed_at=TIME, is_deleted=FLAG
        )
        schema = build_schema(
            build_schema(opportunity_id=TEXT), self._state, replaced=deal_schema
        )
        self._table = KeyedTable(spark, path, schema, ["opportunity_id"])

    def load(self, deals: DataFrame) -> None:
        """Load the initial snapshot. No-op if the table is already initialized."""
        null_columns = dict.fromkeys(
            ["last_change_id", "last_changed_at", "replaced"], F.lit(None)
        )
        self._table.load(deals.withColumns(null_columns | {"is_deleted": F.lit(False)}))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert each deal's latest change if it is newer than the stored state."""
        if self._table.has(batch_id):
            return
        incoming = changes.withColumnsRenamed(
            {name: f"last_{name}" for name in CHANGE_ORDER}
        )
        is_stored = F.col("batch_id").isNotNull().alias("is_stored")
        order_key = F.struct("last_changed_at", "last_change_id", is_stored)
        latest_state = F.max_by(F.struct(*self._state.names, is_stored), order_key)
        before_image = F.max_by(
            F.when(~F.col("is_deleted"), F.struct(*self._fields)), "batch_id"
        )
        merged = (
            union_all(
                [
                    incoming.select("opportunity_id", *self._state.names),
                    self._table.versions(changes),
                ]
            )
            .groupBy("opportunity_id")
            .agg(latest_state.alias("newest"), before_image.alias("replaced"))
            .select("opportunity_id", "newest.*", "replaced")
        )
        self._table.upsert(batch_id, merged.where(~F.col("is_stored")))

    def current(self) -> DataFrame:
        """Return non-deleted deals with the ID and timestamp of their latest change."""
        existing = self._table.read().where(~F.col("is_deleted"))
        return existing.select(
            "opportunity_id", *self._fields, "last_change_id", "last_changed_at"
        )

    def movements(self, batch_id: int) -> DataFrame:
        """Return the latest batch's deltas: before images with ``sign`` -1 and after images with +1."""
        after_image = F.when(~F.col("is_deleted"), F.struct(*self._fields))
        deltas = F.array(
            F.col("replaced").withField("sign", F.lit(-1)),
            after_image.withField("sign", F.lit(1)),
        )
        return (
            self._table.changed_by(batch_id)
            .select(F.inline(deltas))
            .where(F.col("sign").isNotNull())
        )


class DealSummary(ABC):
    """Incrementally maintained aggregates over current deals. Each batch rewrites only the affected rows."""

    fields: tuple[str, ...]
    keys: tuple[str, ...]
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = DealStateTable(spark, f"{folder}/deals", self.fields)
        self.table = TotalsTable(spark, f"{folder}/summary", self.schema, self.keys)

    @abstractmethod
    def sums(self, signed_deals: DataFrame) -> DataFrame:
        """Aggregate deals into rows matching ``schema``, weighting each deal by ``sign``."""

    def load(self, deals: DataFrame) -> None:
        """Load the initial snapshot. No-op if the summary is already initialized."""
        self._ledger.load(deals)
        self.table.load(self.sums(deals.withColumn("sign", F.lit(1))))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch of changes. If interrupted between the state and summary writes, a retry completes it."""
        if not self.table.has(batch_id):
            self._ledger.merge(batch_id, changes)
            self.table.add(batch_id, self.sums(self._ledger.movements(batch_id)))

    def current(self) -> DataFrame:
        """Return the summary rows with a positive deal count."""
        return self.table.read().where(F.col("deals") > 0)


def monthly_sums(signed_deals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate closed deals, wins and won revenue by ``keys`` and close month, weighting each deal by ``sign``."""
    sign = F.col("sign")
    totals = (
        filter_closed_deals(signed_deals, "close_date")
        .groupBy(*keys, month_start("close_date").alias("close_month"))
        .agg(
            F.sum(sign).alias("deals"),
            F.sum(F.when(is_won(), sign).otherwise(0)).alias("wins"),
            sum_money(F.when(is_won(), sign * F.col("close_value"))).alias("revenue"),
        )
    )
    return totals.withColumn("close_month", month_label("close_month"))


def with_win_rate(totals: DataFrame) -> DataFrame:
    """Add the dashboard's rounded ``win_rate`` to monthly totals, before the ``revenue`` column."""
    win_rate = rounded_percent(F.col("wins"), F.col("deals"))
    return totals.select(
        *totals.drop("revenue").columns, win_rate.alias("win_rate"), "revenue"
    )


class MonthlyKpis(DealSummary):
    """Win rate and revenue per close month. Past months are restated as their deals change."""

    fields = ("deal_stage", "close_date", "close_value")
    keys = ("close_month",)
    schema = MONTHLY_SUMS

    def sums(self, signed_deals: DataFrame) -> DataFrame:
        return monthly_sums(signed_deals)

    def current(self) -> DataFrame:
        return with_win_rate(super().current())


class OfficeKpis(MonthlyKpis):
    """Win rate and revenue per office and close month. A reassigned deal is attributed to its new agent's office."""

    fields = ("sales_agent", *MonthlyKpis.fields)
    keys = ("regional_office", "close_month")
    schema = build_schema(build_schema(regional_office=TEXT), MONTHLY_SUMS)

    def __init__(self, spark: SparkSession, folder: str, teams: DataFrame):
        super().__init__(spark, folder)
        self._teams = teams

    def sums(self, signed_deals: DataFrame) -> DataFrame:
        return monthly_sums(
            inner_join_office(
                filter_closed_deals(signed_deals, "close_date"), self._teams
            ),
            "regional_office",
        )


class AgentFunnel(DealSummary):
    """Deal counts per agent and stage."""

    fields = keys = ("sales_agent", "deal_stage")
    schema = build_schema(sales_agent=TEXT, deal_stage=TEXT, deals=LONG)

    def sums(self, signed_deals: DataFrame) -> DataFrame:
        return (
            signed_deals.where(has_known_stage())
            .groupBy(*self.keys)
            .agg(F.sum("sign").alias("deals"))
        )
