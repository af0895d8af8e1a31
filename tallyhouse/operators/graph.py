"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized to shared storage. This truncates the lineage, limits recomputation after an
executor failure to one pass, and lets Spark detect when a join side is small enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.money import or_zero
from tallyhouse.operators.keyed import union_by_name
from tallyhouse.operators.skew import HotKeys
from tallyhouse.storage.scratch import Scratch, materialize

_ITERATIONS_PER_PASS = 10


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree (`links`) and representative (`leader`): itself or a neighbour, by random priority."""

    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), "left", "right"
    )
    representative = F.min(least(priority("left"), priority("right")))["node"]
    return endpoints.groupBy("node").agg(
        representative.alias("leader"), count("*").alias("links")
    )


def _replace_with_representatives(
    df: DataFrame, node_col: str, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    lookup_df = representatives.select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    joined = replace(hot_keys, key=[node_col]).join(
        df, lookup_df, struct(*df.columns), "left"
    )
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return normalized.filter(col("left") != col("right")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a (`left`, `right`) edge to another with its `component`, identified by a member node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each pass maps every node to a
    representative and relabels the edges. The graph shrinks by a constant factor per pass, so even
    a long chain needs only O(log n) passes, and the edge count never grows.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, passes = scratch.materialize(_deduplicate_edges(edges)), []
        while not passes or not edges.isEmpty():
            representatives = scratch.materialize(
                _select_representatives(edges, seed=len(passes))
            )
            hot_keys = HotKeys.of(representatives, ["node"], weight="links")
            contracted = _replace_with_representatives(
                _replace_with_representatives(edges, "left", representatives, hot_keys),
                "right",
                representatives,
                hot_keys,
            )
            edges = scratch.materialize(_deduplicate_edges(contracted))
            passes.append((representatives, hot_keys))
        components, _ = passes.pop()
        for representatives, hot_keys in reversed(passes):
            components = _replace_with_representatives(
                representatives, "leader", components, hot_keys
            )
        return materialize(components.select("node", col("leader").alias("component")))


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (`share`) from node id `number` to node id `next`."""
    sources = nodes.select(col("node").alias("source"), "number", "outflow")
    targets = nodes.select(col("node").alias("target"), col("number").alias("next"))
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .select("number", "next", transition_weight)
    )


def _error_bound(node_count: int, damping: float) -> Column:
    """Return an aggregate that bounds the relative error of any node's visits against their converged value.

    Residuals (`miss`) of at most e imply an error of at most e. That is too strict for a node with many
    visits, so a residual proportional to them is also allowed: it decays within `horizon` iterations at any size.
    """
    horizon = (
        1 + math.log((1 - damping) / max(node_count, 1), damping) + 1 / (1 - damping)
    )
    scaled_residual = F.max(F.abs("miss") / (1 + col("before") / horizon))
    return least(
        F.max(F.abs("miss")),
        when(scaled_residual < 1, 2 * scaled_residual / (1 - scaled_residual)),
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges. Scores sum to 1.

    Both inputs should be materialized. Solves visits = 1 + damping * (incoming visits), then
    normalizes the visits into scores. The residuals of this equation bound the error, so
    convergence is checked rather than assumed after a fixed number of iterations.
    """
    with Scratch(nodes.sparkSession) as scratch:
        weights = union_by_name(
            [nodes.select("node"), edges.select(col("source").alias("node"), "weight")]
        )
        outflows = weights.groupBy("node").agg(
            or_zero(F.sum("weight")).alias("outflow")
        )
        # Iterations join on numeric ids instead of names. Materialize the ids to keep them stable.
        nodes = scratch.materialize(
            outflows.withColumn("number", monotonically_increasing_id())
        )
        transitions = scratch.materialize(
            _compute_transition_weights(edges, nodes, damping)
        )
        restarts = nodes.select("number", lit(1.0).alias("visits"))

        def compute_contributions(visits: DataFrame) -> DataFrame:
            contribution = (col("share") * col("visits")).alias("visits")
            return union_by_name(
                [
                    restarts,
                    transitions.join(visits, "number").select(
                        col("next").alias("number"), contribution
                    ),
                ]
            )

        # Initializing visits in proportion to node weight starts much closer to the solution than uniform values.
        node_count, total_outflow = nodes.agg(count("*"), F.sum("outflow")).first()
        visits_per_weight = node_count * damping / (1 - damping) / (total_outflow or 1)
        visits = nodes.select(
            "number", (1 + col("outflow") * visits_per_weight).alias("visits")
        )
        while True:
            for _ in range(_ITERATIONS_PER_PASS):
                visits = (
                    compute_contributions(visits)
                    .groupBy("number")
                    .agg(F.sum("visits").alias("visits"))
                )
            visits = scratch.materialize(visits)
            grouped = union_by_name(
                [
                    compute_contributions(visits),
                    visits.withColumnRenamed("visits", "before"),
                ]
            ).groupBy("number")
            residuals = grouped.agg(
                (F.sum("visits") - F.sum("before")).alias("miss"),
                F.sum("before").alias("before"),
            )
            total_visits, net_residual, error = residuals.agg(
                F.sum("before"), F.sum("miss"), _error_bound(node_count, damping)
            ).first()
            if not node_count or error <= relative_error / (2 + relative_error):
                score = (col("visits") / lit(total_visits)).alias("score")
                return materialize(nodes.join(visits, "number").select("node", score))
            # Error in the total decays most slowly, and rescaling removes it in one step.
            visits = visits.withColumn(
                "visits", col("visits") * (node_count / (node_count - net_residual))
            )
