"""Distributed connected components using alternating large-star and small-star steps."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.workspace import materialize, materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest id reachable from it.

    Each step connects a node's neighbours to the smallest of them, until every component is a star. The number of
    steps is logarithmic in component size, and the edge count never increases. A node's neighbours are only ever
    aggregated, so high-degree nodes do not overload a single task.
    """
    src, dst = map(F.col, pairs.columns)
    edges = pairs.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    for step in cycle([_large_star, _small_star]):
        edges = materialize(edges.distinct())
        is_unconverged = (F.col("lower") > 0) & (F.col("degree") > 1)
        nodes, metrics = materialize_with_metrics(
            _neighbourhood_stats(edges), unsettled=F.count_if(is_unconverged)
        )
        if not metrics["unsettled"]:
            return nodes.select("node", F.col("smallest").alias("component"))
        edges = step(edges, nodes)


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"),
        F.count_if(F.col("low") < F.col("node")).alias("lower"),
        F.count("*").alias("degree"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_ids = nodes.select(F.col("node").alias("low"), "smallest")
    return lookup_join(edges, min_ids, ["low"], "inner").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_ids = nodes.select(F.col("node").alias("high"), "smallest")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_ids, ["high"], "inner").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )
