"""Streaming jobs that monitor for model outages and missed legal review deadlines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import paths
from leadloom.functions.numbers import safe_divide
from leadloom.inference.validation import validate
from leadloom.intake.approvals import parse_verdicts
from leadloom.operators.relational import require, union_all
from leadloom.schemas import FLAG, LONG, TEXT, TIME, build_schema
from leadloom.sources.stores import BatchLog, KeyedTable, TotalsTable
from leadloom.sources.tables import Tables, create_empty_df
from leadloom.streaming.job import ForeachBatchJob, DeduplicatingJob
from leadloom.workspace import materialize_with_metrics

HEALTH_WINDOW_SCHEMA = build_schema(
    window_start=TIME, model_name=TEXT, calls=LONG, failed=LONG, invalid=LONG
)
ALERT_SCHEMA = build_schema(
    item_id=LONG, row_number=LONG, polled_at=TIME, deadline=TIME
)
# An item's review status as of some point before its deadline. ``due`` is the deadline in epoch microseconds.
DEADLINE_STATUS_SCHEMA = build_schema(ALERT_SCHEMA, due=LONG, is_met=FLAG)

_MICROSECOND = timedelta(microseconds=1)
_MICROSECONDS_PER_HOUR = timedelta(hours=1) // _MICROSECOND
_MIN_TIMESTAMP_MICROS = -(2**62)


class ModelHealth(DeduplicatingJob):
    """Counts deduplicated calls, failures and invalid responses per model over sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._window = F.window("requested_at", window, slide)
        self.table = TotalsTable(
            spark,
            f"{folder}/windows",
            HEALTH_WINDOW_SCHEMA,
            ["window_start", "model_name"],
        )

    def stream(self, tables: Tables) -> DataFrame:
        return tables.stream("model_replies")

    def identity(self, stream_df: DataFrame) -> Column:
        return F.col("reply_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Validate responses first, so two flags per call are shuffled instead of the response text."""
        is_failed = F.col("error_message").isNotNull()
        flags = [
            is_failed.alias("failed"),
            (~is_failed & ~F.col("is_valid")).alias("invalid"),
        ]
        return validate(stream_df).select(
            "reply_id", "requested_at", "model_name", *flags
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch of new calls to the window counts. Windows are readable immediately and never close."""
        counts_df = batch_df.groupBy(self._window.alias("period"), "model_name").agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failed"),
            F.count_if("invalid").alias("invalid"),
        )
        self.table.add(
            batch_id,
            counts_df.withColumn("window_start", F.col("period.start")).drop("period"),
        )

    def read(self) -> DataFrame:
        """Return all windows with ``bad_share``, the fraction of calls that failed or were invalid."""
        return self.table.read().withColumn(
            "bad_share", safe_divide(F.col("failed") + F.col("invalid"), F.col("calls"))
        )


class ReviewDeadlines(ForeachBatchJob):
    """Raises an alert for each item with no lawyer verdict sent within ``review_sla`` of its poll time.

    The job's clock is the latest arrival time on either stream, and an item is evaluated once the clock passes its
    deadline. A verdict that was sent on time but arrives late retracts the alert. A watermarked stream-stream join
    cannot do this, because it evicts the state for rows it has emitted.

    Per-batch cost does not grow over time. Items are matched to verdicts in Spark's state store, which emits only
    the keys updated by each batch. Items that are not yet due are stored in a table partitioned by deadline hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        review_sla: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._allowed = review_sla
        self._clock = BatchLog(spark, f"{folder}/clock", build_schema(now=LONG))
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            build_schema(ALERT_SCHEMA, is_raised=FLAG),
            ["item_id"],
        )

    def stream(self, tables: Tables) -> DataFrame:
        """Aggregate verdicts to just the first and last send time per item and SLA-length period.

        An item's review window spans at most two consecutive periods, so the item is assigned to both.
        """

        def to_period(col_name: str) -> Column:
            period_micros = max(self._allowed // _MICROSECOND, 1)
            return F.floor(
                _to_epoch_micros(col_name).cast("decimal(19,0)") / period_micros
            ).cast(LONG)

        feed_df = tables.stream("intake_feed")
        messages_df = parse_verdicts(tables.stream("review_messages"))
        both_periods = F.explode(
            F.array(to_period("polled_at"), to_period("polled_at") + 1)
        ).alias("period")
        items_df = feed_df.select(
            "item_id",
            "row_number",
            "polled_at",
            both_periods,
            _to_epoch_micros("polled_at").alias("came"),
        )
        verdicts_df = messages_df.select(
            "item_id",
            "sent_at",
            to_period("sent_at").alias("period"),
            _to_epoch_micros("received_at").alias("came"),
        )
        agg_exprs = [
            F.max(col_name).alias(col_name)
            for col_name in ("row_number", "polled_at", "came")
        ]
        return (
            union_all([items_df, verdicts_df])
            .groupBy("item_id", "period")
            .agg(
                *agg_exprs,
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently update alerts for items that arrive, receive a verdict or become due in this batch."""
        updates_df, metrics = materialize_with_metrics(
            batch_df, latest=F.coalesce(F.max("came"), F.lit(_MIN_TIMESTAMP_MICROS))
        )
        if self._clock.has(batch_id):
            return
        previous_time = self._now()
        now = max(previous_time, metrics["latest"])

        deadline = F.col("polled_at") + F.lit(self._allowed)
        first_on_time, last_on_time = (
            F.col(col).between(F.col("polled_at"), deadline)
            for col in ("first_sent", "last_sent")
        )
        status_df = (
            require(updates_df, "polled_at")
            .groupBy("item_id", "row_number", "polled_at", deadline.alias("deadline"))
            .agg(
                (F.count_if(first_on_time | last_on_time) > 0).alias("is_met"),
                F.count("*").alias("periods"),
            )
            # Both periods are needed to rule out an on-time verdict.
            .where(F.col("is_met") | (F.col("periods") == 2))
            .select(
                *ALERT_SCHEMA.names, _to_epoch_micros("deadline").alias("due"), "is_met"
            )
        )
        self._judge(
            union_all([status_df, self._waiting(previous_time, now)]),
            now,
            known_until=previous_time,
        )
        pending_df = status_df.where(F.col("due") >= now).withColumn(
            "hour", F.floor(F.col("due") / _MICROSECONDS_PER_HOUR)
        )
        pending_df.hint("rebalance", "hour").write.mode("append").partitionBy(
            "hour"
        ).parquet(f"{self.folder}/waiting")
        self._clock.append(
            batch_id,
            self.spark.range(1, numPartitions=1).select(F.lit(now).alias("now")),
        )

    def close(self) -> None:
        """Evaluate the remaining items that are not yet due. Call this once both streams have ended."""
        now = self._now()
        max_time = -_MIN_TIMESTAMP_MICROS
        self._judge(self._waiting(now, max_time), max_time, known_until=now)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read().where("is_raised").drop("is_raised")

    def _now(self) -> int:
        clock_row = self._clock.read(self._clock.last_batch_id()).first()
        return clock_row.now if clock_row else _MIN_TIMESTAMP_MICROS

    def _waiting(self, start: int, end: int) -> DataFrame:
        """Read the statuses pending as of ``start`` whose deadline falls in ``[start, end)``."""
        max_due = min(end, start + self._allowed // _MICROSECOND)
        hour_dirs = [
            f"{self.folder}/waiting/hour={hour}"
            for hour in range(
                start // _MICROSECONDS_PER_HOUR, max_due // _MICROSECONDS_PER_HOUR + 1
            )
        ]
        existing_dirs = [
            hour_dir for hour_dir in hour_dirs if paths.exists(self.spark, hour_dir)
        ]
        if not existing_dirs:
            return create_empty_df(self.spark, DEADLINE_STATUS_SCHEMA)
        status_df = self.spark.read.schema(DEADLINE_STATUS_SCHEMA).parquet(
            *existing_dirs, recursiveFileLookup=True
        )
        return status_df.where((F.col("due") >= start) & (F.col("due") < end))

    def _judge(self, status_df: DataFrame, now: int, known_until: int) -> None:
        """Raise alerts for overdue items and retract alerts for items reviewed on time.

        Items polled after ``known_until`` cannot have an alert yet, so they need no retraction.
        """
        alerts_df = status_df.groupBy(*ALERT_SCHEMA.names, "due").agg(
            (~F.bool_or("is_met")).alias("is_raised")
        )
        needs_upsert = F.when(F.col("is_raised"), F.col("due") < now).otherwise(
            _to_epoch_micros("polled_at") <= known_until
        )
        self._alerts.upsert(self._alerts.next_batch_id(), alerts_df.where(needs_upsert))


def _to_epoch_micros(col_name: str) -> Column:
    """Convert a timezone-naive timestamp column to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast(TIME), col_name)
