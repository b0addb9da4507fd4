"""Iterative graph algorithms.

Each iteration is materialized, so at most one is recomputed after an executor failure.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.operators.joins import SALT, HotKeys, is_small, lookup
from rulebatch.sources.scratch import (
    materialize,
    materialize_with_measure,
    scratch_scope,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges with ``high > low``.

    The minimum node has no row of its own. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never
    grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    with scratch_scope() as scope:
        links, changed = materialize(links.select("high", "low").distinct()), True
        while changed:
            links, changed = _contracted(links.drop("moved"))
            scope.clear(links)
        return scope.keep(links).drop("moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank ``score`` column to ``nodes``.

    Nodes need an ``id``. Edges need ``source``, ``target`` and a ``share`` weight that sums to 1
    per source. Dangling nodes distribute their score uniformly. Scores always sum to 1, so any
    mass not propagated along an edge is split evenly across all nodes.
    """
    n_nodes = max(nodes.count(), 1)
    # Zero-weight self-loops keep nodes without incoming edges in every iteration.
    self_loops = nodes.selectExpr("id AS source", "id AS target", "0.0D AS share")
    hot_keys = HotKeys.of(edges, ["source"])
    join_keys = ["source", SALT]
    salted_edges = hot_keys.spread(edges.unionByName(self_loops), "target")
    if not is_small(salted_edges):
        # Partition and sort once to avoid reshuffling the edges in each iteration.
        salted_edges = salted_edges.repartition(*join_keys).sortWithinPartitions(
            *join_keys
        )
    with scratch_scope() as scope, ExitStack() as cleanup:
        cleanup.callback(salted_edges.persist().unpersist)
        inflows = nodes.select(F.col("id").alias("target"))
        score = F.lit(1 / n_nodes)
        for _ in range(iterations):
            scores = inflows.select(
                F.col("target").alias("source"), score.alias("score")
            )
            contributions = salted_edges.join(
                hot_keys.repeat(scores), join_keys
            ).groupBy("target")
            inflows, total_flow = materialize_with_measure(
                contributions.agg(F.sum(F.col("share") * F.col("score")).alias("flow")),
                F.sum("flow"),
            )
            score = (1 - damping * (total_flow or 0.0)) / n_nodes + damping * F.col(
                "flow"
            )
            scope.clear(inflows)
        scores = scope.keep(inflows).select(
            F.col("target").alias("id"), score.alias("score")
        )
    return nodes.join(scores, "id")


def _contracted(links: DataFrame) -> tuple[DataFrame, int]:
    """Run one large-star and one small-star step, returning the edges and how many changed."""
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")
    min_by_low = _min_neighbours(links).withColumnRenamed("high", "low")
    large_star = lookup(links, min_by_low, ["low"], "left", spread_by="high").select(
        high,
        F.coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )
    min_by_high = _min_neighbours(large_star)
    small_star = lookup(
        large_star, min_by_high, ["high"], spread_by="low", keys_from=links
    ).groupBy(
        F.when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
    )
    changed = F.bool_or(F.col("moved") | (low != min_neighbour)).alias("moved")
    return materialize_with_measure(small_star.agg(changed), F.count_if("moved"))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))
