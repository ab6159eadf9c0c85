"""Hierarchical target encoding for categorical features: each group's mean is shrunk toward its parent's estimate.

A *chain* such as (manager, agent) is a hierarchy of columns from coarse to fine. Its estimate starts at the overall
mean and, at each level, is blended with the mean of the row's group, weighted by group size
(Micci-Barreca, SIGKDD Explorations 2001). An unseen agent therefore gets the estimate for the manager's team. Null is
treated as its own category.

The model is a table of counts and sums from one aggregation. It is never collected to the driver, so it supports any
number of groups. The sums are exact, so scores are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from leadloom import paths
from leadloom.operators.joins import lookup_join
from leadloom.schemas import LONG, TEXT_LIST, build_schema
from leadloom.sources.outputs import current_folder, write_version
from leadloom.sources.tables import create_empty_df

OVERALL = "overall"
_GROUP_STATS_SCHEMA = build_schema(
    group=TEXT_LIST, examples=LONG, sums=ArrayType(DoubleType())
)


@dataclass(frozen=True)
class NestedMeans:
    """Specification of a hierarchical target encoding model.

    A chain maps each of its columns to a prior weight, the pseudo-count given to the parent level's estimate.
    The weight is a constant or a SQL expression over the scored row.
    """

    chains: Mapping[str, Mapping[str, float | str]]

    def fit(
        self,
        train_df: DataFrame,
        targets: Sequence[Column],
        path: str,
        weight: Column | None = None,
    ) -> None:
        """Fit the means of non-null integer or decimal ``targets`` and save the model to ``path``.

        For pre-aggregated rows, ``weight`` is the number of examples and ``targets`` are their sums.
        """
        count = (F.lit(1) if weight is None else weight).alias("examples")
        names = [f"target_{i}" for i in range(len(targets))]
        features = list(
            dict.fromkeys(column for chain in self.chains.values() for column in chain)
        )
        levels = {
            OVERALL: [],
            **{
                level: columns
                for name in self.chains
                for level, columns in self._levels(name)
            },
        }
        group_keys = [
            F.struct(F.lit(level).alias("level"), _group(columns).alias("group"))
            for level, columns in levels.items()
        ]
        model = (
            train_df.select(
                *features,
                count,
                *[target.alias(name) for target, name in zip(targets, names)],
            )
            .select(F.inline(F.array(*group_keys)), "examples", *names)
            .groupBy("level", "group")
            .agg(
                F.sum("examples").alias("examples"),
                F.array(*map(F.sum, names)).cast("array<double>").alias("sums"),
            )
        )
        # Partition by level so that small levels are broadcast regardless of the size of the others.
        write_version(model, path, partition_by=("level",))

    def score(self, df: DataFrame, path: str, fallback: Sequence[float]) -> DataFrame:
        """Add estimates from the model saved at ``path``: one array column per chain and one named ``overall``.

        ``fallback`` provides the estimate for each target if the training set was empty.
        """
        spark = df.sparkSession
        indices = range(len(fallback))
        model_dir = current_folder(spark, path)
        totals = _read_group_stats(spark, model_dir, OVERALL).first()
        overall = [
            F.lit(totals.sums[i] / totals.examples if totals else fallback[i])
            for i in indices
        ]
        estimates, joined = {OVERALL: overall}, df
        for name, chain in self.chains.items():
            estimates[name] = overall
            for level, columns in self._levels(name):
                group_stats = _read_group_stats(spark, model_dir, level).select(
                    "group", F.struct("examples", "sums").alias(level)
                )
                joined = lookup_join(
                    joined.withColumn("group", _group(columns)), group_stats, ["group"]
                )
                prior_weight = F.expr(str(chain[columns[-1]]))
                estimates[name] = [
                    _smoothed_mean(F.col(level), i, estimates[name][i], prior_weight)
                    for i in indices
                ]
        estimate_cols = [
            F.array(*values).cast("array<double>").alias(name)
            for name, values in estimates.items()
        ]
        return joined.select(*df.columns, *estimate_cols)

    def _levels(self, chain_name: str) -> list[tuple[str, list[str]]]:
        columns = list(self.chains[chain_name])
        return [
            (f"{chain_name}_{column}", columns[: depth + 1])
            for depth, column in enumerate(columns)
        ]


def _group(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(column).cast("string") for column in columns]).cast(
        TEXT_LIST
    )


def _read_group_stats(spark: SparkSession, path: str, level: str) -> DataFrame:
    partition_dir = f"{path}/level={level}"
    if not paths.exists(spark, partition_dir):
        return create_empty_df(spark, _GROUP_STATS_SCHEMA)
    return spark.read.schema(_GROUP_STATS_SCHEMA).parquet(partition_dir)


def _smoothed_mean(
    stats: Column, target_index: int, prior: Column, prior_weight: Column
) -> Column:
    """Shrink one target's group mean toward ``prior`` by ``prior_weight``. Return ``prior`` if ``stats`` is null."""
    total = F.coalesce(stats["sums"][target_index], F.lit(0))
    count = F.coalesce(stats["examples"], F.lit(0))
    return (total + prior * prior_weight) / (count + prior_weight)
