"""Tables written in atomic, idempotent batches, so replayed or interrupted batches are safe.

Each batch is written to its own directory and becomes visible only once Spark commits the write. Committed batches
are never modified or deleted, but are periodically compacted into a larger directory that is read instead.
This keeps the number of directories to list and read small as the table grows. Each table supports one writer at a
time, which must write batches in ascending order.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom import paths
from leadloom.operators.relational import last_per_key, union_all
from leadloom.operators.sizes import estimated_bytes, ensure_size_estimate, total_bytes
from leadloom.schemas import LONG, build_schema
from leadloom.session import parallelism
from leadloom.sources.outputs import current_folders, folder_number, write_version
from leadloom.sources.tables import create_empty_df
from leadloom.workspace import materialize, materialize_with_metrics

# Batch ID of the initial load. Streaming batch IDs start at 0.
INITIAL_LOAD = -1
BATCHES_PER_COMPACTION = 32
# A snapshot is rewritten only when the accumulated changes reach this fraction of its size.
REWRITE_SHARE = 0.25
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 8
# Number of hash slots. The bucket count is a power of two, so a key's slot determines its bucket.
SLOTS = 2**20
# Maximum size of the lookup keys in a single broadcast.
KEY_BYTES = 32 * 2**20

_ANY = "*"
_LAYOUT = ("buckets", "bucket")


class _Generation(NamedTuple):
    """A committed write covering a table's batches up to and including batch ID ``through``."""

    number: int = 0
    through: int = INITIAL_LOAD - 1
    folder: str | None = None


class _Generations:
    """Generations numbered consecutively from 1, so the latest can be found without a full directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def get(self, number: int) -> _Generation | None:
        for output_path, folder in current_folders(
            self._spark, f"{self._path}/generation={number}/through=*"
        ).items():
            return _Generation(number, folder_number(output_path), folder)
        return None

    def newest(self) -> _Generation:
        upper = 1
        while self.get(upper):
            upper *= 2
        first_missing = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda number: not self.get(number),
        )
        return self.get(first_missing - 1) if first_missing > 1 else _Generation()

    def add(self, through: int, df: DataFrame, **write_options) -> None:
        write_version(
            df,
            f"{self._path}/generation={self.newest().number + 1}/through={through}",
            **write_options,
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema.toNullable()]
    )


class BatchLog:
    """An append-only table with tiered compaction, merging ``fold_every`` directories into one at each tier."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        fold_every: int = BATCHES_PER_COMPACTION,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = file_format
        self._fold_every = max(fold_every, 2)
        self._folds = _Generations(spark, f"{path}/folded")

    def batch_ids(self) -> list[int]:
        """Return the IDs of batches committed since the last compaction, in ascending order."""
        return sorted(self._recent(self._folds.newest()))

    def last_batch_id(self) -> int:
        """Return the latest committed batch ID, or ``INITIAL_LOAD`` if there is none."""
        compaction = self._folds.newest()
        return max(INITIAL_LOAD, compaction.through, *self._recent(compaction))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        compaction = self._folds.newest()
        return batch_id <= compaction.through or bool(
            self._recent(compaction, batch_id)
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        latest = self._folds.newest()
        recent = self._recent(latest)
        if batch_id <= latest.through or batch_id in recent:
            return
        if len(recent) >= self._fold_every:
            cutoff = latest.number + 1 - self._span(latest.number + 1)
            to_merge = [
                compaction
                for compaction in self._live_folds(latest)
                if compaction.number > cutoff
            ]
            self._folds.add(
                max(recent),
                self._load(latest, recent, to_merge).hint("rebalance"),
                file_format=self._format,
            )
            latest = self._folds.newest()
        batch_path = f"{self._recent_path(latest)}/batch_id={batch_id}"
        write_version(
            _cast_to_schema(df, self._schema), batch_path, file_format=self._format
        )

    def read(self, batch_id: int | str = _ANY) -> DataFrame:
        """Read all committed batches, or only the given one, including the ``batch_id`` column."""
        latest = self._folds.newest()
        is_recent = batch_id != _ANY and batch_id > latest.through
        df = self._load(
            latest,
            self._recent(latest, batch_id),
            [] if is_recent else list(self._live_folds(latest)),
        )
        return (
            df
            if batch_id == _ANY or is_recent
            else df.where(F.col("batch_id") == batch_id)
        )

    def _recent_path(self, compaction: _Generation) -> str:
        return f"{self._path}/after_fold_{compaction.number}"

    def _recent(
        self, compaction: _Generation, batch_id: int | str = _ANY
    ) -> dict[int, str]:
        committed = current_folders(
            self._spark, f"{self._recent_path(compaction)}/batch_id={batch_id}"
        )
        return {
            folder_number(batch_path): folder
            for batch_path, folder in committed.items()
        }

    def _span(self, number: int) -> int:
        """Return how many generations compaction ``number`` covers, including itself."""
        return (
            1
            if number % self._fold_every
            else self._fold_every * self._span(number // self._fold_every)
        )

    def _live_folds(self, latest: _Generation) -> Iterator[_Generation]:
        number = latest.number
        while number:
            yield self._folds.get(number)
            number -= self._span(number)

    def _load(
        self,
        latest: _Generation,
        recent: dict[int, str],
        compactions: list[_Generation],
    ) -> DataFrame:
        schema = build_schema(self._schema, batch_id=LONG)
        sources = [
            (list(recent.values()), {"basePath": self._recent_path(latest)}),
            (
                [compaction.folder for compaction in compactions],
                {"recursiveFileLookup": True},
            ),
        ]
        dfs = [
            self._spark.read.load(dirs, self._format, schema, **options)
            for dirs, options in sources
            if dirs
        ]
        return (
            union_all(df.select(*schema.names) for df in dfs)
            if dfs
            else create_empty_df(self._spark, schema)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key. Null is a valid key.

    Each batch stores only its changed rows, which are merged with the latest snapshot on read. Every
    ``batches_per_compaction`` batches, the changes are compacted into one directory or, if large enough, into a
    new snapshot. Both are bucketed and sorted by key, so a lookup scans only the buckets containing its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._batches_per_compaction = batches_per_compaction
        self._slot = F.pmod(F.xxhash64(*keys), SLOTS)
        self._snapshots = _Generations(spark, f"{path}/snapshots")
        self._folded = _Generations(spark, f"{path}/folded")

    def load(self, df: DataFrame) -> None:
        """Write ``df`` (one row per key) as the initial snapshot. No-op if the table has already been written to."""
        if not self.has(INITIAL_LOAD):
            self._add_bucketed(self._snapshots, INITIAL_LOAD, df)

    def next_batch_id(self) -> int:
        """Return the ID following the latest committed batch."""
        return max(self._reached(), INITIAL_LOAD) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self._reached()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key). No-op if this batch or a later one is already committed."""
        snapshot, compacted, changelog = self._parts()
        uncompacted_ids = changelog.batch_ids()
        if batch_id <= max(snapshot.through, compacted.through, *uncompacted_ids):
            return
        if len(uncompacted_ids) >= self._batches_per_compaction:
            self._compact(uncompacted_ids[-1])
            *_, changelog = self._parts()
        changelog.append(batch_id, df)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by ``batch_id``, which must be the latest batch."""
        *_, changelog = self._parts()
        return changelog.read(batch_id).drop("batch_id")

    def read(self) -> DataFrame:
        """Return all current rows. Only changed rows need to be deduplicated."""
        snapshot_df, changes_df = self._stored_rows()
        unchanged_df = self._match_keys(
            snapshot_df,
            ensure_size_estimate(changes_df.select(*self._keys)),
            "left_anti",
        )
        return unchanged_df.drop("batch_id").unionByName(self._newest(changes_df))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``."""
        return self._newest(self.versions(lookup_df))

    def replaced_by(self, batch_id: int) -> DataFrame:
        """Return the previous version of each row updated by ``batch_id``, which must be the latest batch."""
        return self._newest(
            self.versions(self.changed_by(batch_id)).where(F.col("batch_id") < batch_id)
        )

    def versions(self, lookup_df: DataFrame) -> DataFrame:
        """Return row versions for the keys in ``lookup_df`` from the latest snapshot onward, with their ``batch_id``.

        The keys are broadcast and joined to the matching buckets to avoid shuffling the table. Keys that exceed the
        broadcast limit are split by hash into chunks, each joined only to its own buckets.
        """
        keys_df = _cast_to_schema(
            lookup_df, StructType([self._schema[key] for key in self._keys])
        )
        num_buckets = max(map(self._bucket_count, self._parts()[:2]))
        size_bytes, slots = keys_df.agg(
            total_bytes(keys_df), F.collect_set(self._slot % num_buckets)
        ).first()
        if size_bytes <= KEY_BYTES:
            return self._match_keys(
                union_all(self._stored_rows(slots)), F.broadcast(keys_df), "left_semi"
            )
        keys_df, metrics = materialize_with_metrics(
            keys_df.distinct(), size=total_bytes(keys_df)
        )
        num_chunks = _next_power_of_two(metrics["size"] / KEY_BYTES)

        def lookup_chunk(chunk_id: int) -> DataFrame:
            chunk_slots = [
                slot
                for slot in slots
                if (slot - chunk_id) % min(num_chunks, num_buckets) == 0
            ]
            chunk_keys_df = F.broadcast(
                keys_df.where(self._slot % num_chunks == chunk_id)
            )
            return materialize(
                self._match_keys(
                    union_all(self._stored_rows(chunk_slots)),
                    chunk_keys_df,
                    "left_semi",
                )
            )

        return union_all(map(lookup_chunk, range(num_chunks)))

    def _parts(self) -> tuple[_Generation, _Generation, BatchLog]:
        """Return the latest snapshot, the changes compacted since then, and the uncompacted changelog."""
        snapshot = self._snapshots.newest()
        compacted = self._folded.newest()
        path = f"{self._path}/changes/since_{max(snapshot.through, compacted.through, INITIAL_LOAD)}"
        changelog = BatchLog(
            self._spark, path, self._schema, fold_every=self._batches_per_compaction + 1
        )
        return (
            snapshot,
            compacted if compacted.through > snapshot.through else _Generation(),
            changelog,
        )

    def _reached(self) -> int:
        snapshot, compacted, changelog = self._parts()
        return max(snapshot.through, compacted.through, *changelog.batch_ids())

    def _stored_rows(
        self, slots: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the latest snapshot and all later changes, pruning buckets by ``slots`` if given."""
        snapshot, compacted, changelog = self._parts()
        changes_df = changelog.read()
        if compacted.folder:
            changes_df = changes_df.unionByName(self._read_bucketed(compacted, slots))
        return self._read_bucketed(snapshot, slots), changes_df

    def _add_bucketed(
        self, generations: _Generations, through: int, df: DataFrame
    ) -> None:
        num_buckets = self._buckets_for(df)
        bucketed_df = _cast_to_schema(df, self._schema).withColumns(
            {"buckets": F.lit(num_buckets), "bucket": self._slot % num_buckets}
        )
        repartitioned_df = bucketed_df.repartition(
            min(num_buckets, parallelism(self._spark)), "bucket"
        )
        generations.add(
            through,
            repartitioned_df.sortWithinPartitions(*_LAYOUT, *self._keys),
            partition_by=_LAYOUT,
        )

    def _buckets_for(self, df: DataFrame) -> int:
        return min(
            _next_power_of_two(max(df.count() / BUCKET_ROWS, MIN_BUCKETS)), SLOTS
        )

    def _bucket_count(self, generation: _Generation) -> int:
        partition_dirs = (
            paths.glob_paths(self._spark, f"{generation.folder}/buckets=*")
            if generation.folder
            else []
        )
        return max(map(folder_number, partition_dirs), default=1)

    def _read_bucketed(
        self, generation: _Generation, slots: Collection[int] | None
    ) -> DataFrame:
        num_buckets = self._bucket_count(generation)
        bucket_glob = (
            _ANY
            if slots is None
            else "{" + ",".join({str(slot % num_buckets) for slot in slots}) + "}"
        )
        pattern = f"{generation.folder}/buckets={num_buckets}/bucket={bucket_glob}"
        bucket_dirs = (
            paths.glob_paths(self._spark, pattern) if generation.folder else []
        )
        if not bucket_dirs:
            return create_empty_df(
                self._spark, build_schema(self._schema, batch_id=LONG)
            )
        df = self._spark.read.schema(self._schema).parquet(
            *bucket_dirs, recursiveFileLookup=True
        )
        return df.withColumn("batch_id", F.lit(generation.through).cast(LONG))

    def _compact(self, through_batch_id: int) -> None:
        snapshot_df, changes_df = self._stored_rows()
        if estimated_bytes(changes_df) >= REWRITE_SHARE * estimated_bytes(snapshot_df):
            self._add_bucketed(self._snapshots, through_batch_id, self.read())
        else:
            self._add_bucketed(self._folded, through_batch_id, self._newest(changes_df))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self._keys, ["batch_id"]).drop("batch_id")

    def _match_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        right_df = keys.toDF(*[f"_other_{key}" for key in self._keys])
        return df.join(
            right_df,
            [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in self._keys],
            how,
        )


def _next_power_of_two(minimum: float) -> int:
    return 2 ** math.ceil(math.log2(max(minimum, 1)))


class TotalsTable(KeyedTable):
    """A keyed table whose non-key columns are running totals. It is small and read in full."""

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add the deltas, which may be negative. They are evaluated once, and only affected keys are rewritten."""
        is_delta = F.isnull("batch_id")

        def build_total(col_name: str) -> Column:
            current_total = F.coalesce(F.max_by(col_name, "batch_id"), F.lit(0))
            return (current_total + F.sum(F.when(is_delta, F.col(col_name)))).alias(
                col_name
            )

        agg_exprs = [
            build_total(col_name)
            for col_name in self._schema.names
            if col_name not in self._keys
        ]
        combined_df = union_all([*self._stored_rows(), deltas_df])
        totals_df = combined_df.groupBy(*self._keys).agg(
            *agg_exprs, F.bool_or(is_delta).alias("_affected")
        )
        self.upsert(batch_id, totals_df.where("_affected"))

    def _buckets_for(self, df: DataFrame) -> int:
        return 1
