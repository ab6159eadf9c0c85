"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping, so a chain of depth d takes about log2(d) iterations, each of which writes one
row per active node. The transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.relational import require, union_all
from leadloom.operators.sizes import ensure_size_estimate
from leadloom.workspace import materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Add the node's ``root`` and its ``depth`` below that root to each (``node``, ``parent``) row.

    Nodes must be unique. A node with a null parent is a root, and so is a parent that has no row. Both new
    columns are null for a node that is on a cycle or leads into one.
    """
    state = edges.select(
        "node",
        "parent",
        F.coalesce("parent", "node").alias("ancestor"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.col("parent").isNull().alias("at_root"),
    )
    resolved, prev_unresolved_count = [], None
    while True:
        state, metrics = materialize_with_metrics(
            state, climbing=F.count_if(~F.col("at_root"))
        )
        all_nodes = union_all([state, *resolved])
        # Each iteration resolves at least one node as long as any unresolved node can reach a root.
        if metrics["climbing"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["climbing"]
        resolved.append(state.where("at_root"))
        state = _advance_ancestors(state.where("NOT at_root"), all_nodes)
    at_root = F.col("at_root")
    return all_nodes.select(
        "node",
        "parent",
        F.when(at_root, F.col("ancestor")).alias("root"),
        F.when(at_root, F.col("depth")).alias("depth"),
    )


def _advance_ancestors(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    return _with_ancestor_state(unresolved, all_nodes, "depth", "at_root").select(
        "node",
        "parent",
        F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.at_root", F.lit(True)).alias("at_root"),
    )


def _with_ancestor_state(df: DataFrame, state: DataFrame, *columns: str) -> DataFrame:
    """Add an ``onward`` struct containing the ancestor's own ``ancestor`` and its ``columns``."""
    ancestor_state = state.select(
        F.col("node").alias("ancestor"), F.struct("ancestor", *columns).alias("onward")
    )
    return lookup_join(df, ancestor_state, ["ancestor"])


def subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each ``node`` and all its descendants.

    Nodes must be unique, and every non-null ``parent`` must have its own row. Each node is counted once, even on
    cycles. The ``own`` struct holds the node's own measures.

    After k iterations a node holds the sums of the nodes fewer than 2^k edges below it, the ``ancestor`` 2^k edges
    above it, and the ``smallest`` node id on that path. Each iteration propagates the sums to that ancestor. A node
    that receives nothing is complete. Once the set of receiving nodes stops changing, it contains exactly the nodes
    on cycles, and ``smallest`` converges to one label per cycle.
    """
    state = nodes.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.col("node").alias("smallest"),
        F.struct(*measures).alias("own"),
        *measures,
        F.lit(True).alias("received"),
        F.lit(False).alias("renamed"),
    )
    is_active = F.col("received") | F.col("ancestor").isNotNull()
    finished, prev_receiving_count = [], None
    while True:
        state, metrics = materialize_with_metrics(
            state,
            receiving=F.count_if("received"),
            renamed=F.count_if(F.col("received") & F.col("renamed")),
        )
        if metrics["receiving"] in (0, prev_receiving_count) and not metrics["renamed"]:
            break
        prev_receiving_count = metrics["receiving"]
        finished.append(state.where(~is_active))
        state = _propagate_sums(state.where(is_active), measures)
    non_cycle_nodes = union_all([state.where("NOT received"), *finished]).select(
        "node", "own", *measures
    )
    return (
        non_cycle_nodes.unionByName(_cycle_sums(state, measures))
        if metrics["receiving"]
        else non_cycle_nodes
    )


def _propagate_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    sums = F.struct(*[F.sum(name).alias(name) for name in measures])
    incoming_sums = (
        require(state, "ancestor")
        .groupBy(F.col("ancestor").alias("node"))
        .agg(sums.alias("handed"))
    )
    with_ancestors = _with_ancestor_state(state, state, "smallest")
    min_label = F.least("smallest", "onward.smallest")
    return with_ancestors.join(incoming_sums, "node", "left").select(
        "node",
        F.col("onward.ancestor").alias("ancestor"),
        min_label.alias("smallest"),
        "own",
        *[
            (F.col(name) + F.coalesce(F.col("handed")[name], F.lit(0))).alias(name)
            for name in measures
        ],
        F.col("handed").isNotNull().alias("received"),
        (min_label != F.col("smallest")).alias("renamed"),
    )


def _cycle_sums(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign the same total to all nodes on a cycle, since any node that leads into it reaches all of them."""
    contributors = _with_ancestor_state(require(state, "ancestor"), state, "smallest")
    totals = contributors.groupBy(F.col("onward.smallest").alias("smallest")).agg(
        *[F.sum(F.col("own")[name]).alias(name) for name in measures]
    )
    cycle_nodes = state.where("received").select("node", "own", "smallest")
    return lookup_join(cycle_nodes, ensure_size_estimate(totals), ["smallest"]).select(
        "node", "own", *measures
    )
