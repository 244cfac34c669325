"""Graph algorithms that take a logarithmic number of iterations, checkpointing after each one.

Many nodes may point to the same root, which skews the join key. Each pointer join is therefore
either a broadcast with a known row count or has no aggregate on either side, which allows adaptive
query execution (AQE) to split skewed partitions.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import (
    materialize,
    materialize_iteration,
    materialize_with_metrics,
)

# Pointer jumps per iteration; three reduce every path to a quarter of its length. The joins reuse
# one side, so this is cheaper than running twice as many iterations.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the minimum node in its component.

    Root nodes have no row of their own. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
    neighbors are only aggregated, never collected into adjacency lists.
    """
    current_edges = (
        edges.select(
            F.greatest(source, target).alias("high"),
            F.least(source, target).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    for iteration in itertools.count(1):
        # The edges and minimum neighbors share one shuffle and one checkpoint, which also computes
        # the counts.
        degree = F.col("degree")
        state, (count, n_unconverged) = materialize_with_metrics(
            current_edges.unionByName(
                _find_min_neighbors(current_edges), allowMissingColumns=True
            ),
            F.count(degree),
            F.count_if(degree > 1),
            pass_no=iteration,
        )
        current_edges = state.filter(degree.isNull()).drop("degree")
        # The graph has converged to stars once every node with a smaller neighbor has degree 1.
        if not n_unconverged:
            return current_edges.toDF("node", "root")
        current_edges = _small_star(
            _large_star(current_edges, state.filter(degree.isNotNull()), count), count
        )


def find_roots(pointers: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add the ``root`` of each node in a forest and the number of ``hops`` to reach it.

    Roots are their own parents and there must be no other cycles. Pointer jumping multiplies the
    distance covered in each iteration, and nodes that have reached a root are no longer updated.
    """
    is_root = F.col(node_col) == F.col(parent_col)
    paths = materialize(
        pointers.withColumns(
            {
                "root": F.col(parent_col),
                "hops": (~is_root).cast("int"),
                "_arrived": is_root,
            }
        )
    )
    for iteration in itertools.count(1):
        unresolved = paths.filter(~F.col("_arrived"))
        if unresolved.isEmpty():
            break
        ancestors = paths.select(
            F.col(node_col).alias("root"),
            F.struct("root", "hops", "_arrived").alias("_ahead"),
        )
        for _ in range(_POINTER_JUMPS):
            unresolved = unresolved.join(ancestors, "root").select(
                *pointers.columns,
                "_ahead.root",
                (F.col("hops") + F.col("_ahead.hops")).alias("hops"),
                "_ahead._arrived",
            )
        paths = materialize_iteration(
            paths.filter("_arrived").unionByName(unresolved), iteration
        )
    return paths.drop("_arrived")


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    """Find the minimum neighbor of each node that has a smaller neighbor.

    Returns the node as ``high``, its minimum neighbor as ``low``, and the node's ``degree``.
    """
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("high"), "low")
    return (
        endpoints.groupBy("high")
        .agg(F.min("low").alias("low"), F.count("*").alias("degree"))
        .filter(F.col("low") < F.col("high"))
    )


def _large_star(
    edges: DataFrame, min_neighbors: DataFrame, n_non_roots: int
) -> DataFrame:
    """Repeatedly replace each edge's ``low`` endpoint with its minimum neighbor, if smaller."""
    pointers = min_neighbors.select("high", "low").toDF("low", "lowest")
    for _ in range(_POINTER_JUMPS):
        edges = edges.join(broadcast_if_small(pointers, n_non_roots), "low", "left")
        edges = edges.select("high", F.coalesce("lowest", "low").alias("low"))
    return edges


def _small_star(edges: DataFrame, n_non_roots: int) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(broadcast_if_small(min_neighbors, n_non_roots), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()
