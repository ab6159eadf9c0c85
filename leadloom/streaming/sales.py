"""Streaming jobs that incrementally update deals and sales metrics from CRM files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sales.changes import (
    MONTHLY_SUMS,
    AgentFunnel,
    DealStateTable,
    MonthlyKpis,
    monthly_sums,
    with_win_rate,
)
from leadloom.sales.deals import filter_closed_deals, inner_join_office
from leadloom.schemas import TEXT, build_schema
from leadloom.sources.stores import TotalsTable
from leadloom.sources.tables import Tables
from leadloom.streaming.job import ForeachBatchJob


class LiveDeals(ForeachBatchJob):
    """Loads the exported deals table and applies CRM change events as they arrive."""

    table_type: type = DealStateTable

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = self.table_type(spark, f"{folder}/table")

    def stream(self, tables: Tables) -> DataFrame:
        self._table.load(tables["deals"])
        return tables.stream("deal_changes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._table.current()


class LiveFunnel(LiveDeals):
    """Updates each agent's funnel as deals are created, moved between stages, reassigned and deleted."""

    table_type = AgentFunnel


class LiveMonthlyKpis(LiveDeals):
    """Maintains monthly win rate and revenue, restating past months when their deals change."""

    table_type = MonthlyKpis


class RegionalKpis(ForeachBatchJob):
    """Updates each office's monthly win rate and revenue as files of new deals arrive.

    The running totals are the only state, so late-arriving deals are always counted.
    """

    def __init__(self, spark: SparkSession, folder: str, teams_df: DataFrame):
        super().__init__(spark, folder)
        self._teams = teams_df
        schema = build_schema(build_schema(regional_office=TEXT), MONTHLY_SUMS)
        self._sums = TotalsTable(
            spark, f"{folder}/metrics", schema, ["regional_office", "close_month"]
        )

    def stream(self, tables: Tables) -> DataFrame:
        # Spark does not push column pruning through foreachBatch, so select the required columns here.
        return filter_closed_deals(tables.stream("deals")).select(
            "sales_agent", "deal_stage", "close_date", "close_value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = inner_join_office(batch_df, self._teams).withColumn(
            "sign", F.lit(1)
        )
        self._sums.add(batch_id, monthly_sums(enriched_df, "regional_office"))

    def read(self) -> DataFrame:
        return with_win_rate(self._sums.read())
