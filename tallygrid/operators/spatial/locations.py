"""Distance-based density and clustering.

The input is a table of distinct integer locations with ``x``, ``y`` and ``point_count``, as
returned by ``location_counts``. The number of locations within a radius is therefore bounded,
regardless of the number of points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.functions.numbers import int_div
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import sum_point_counts
from tallygrid.operators.spatial.nearby import (
    assign_blocks,
    partition_by_region,
    join_nearby,
    squared_distance,
    replicate_to_nearby_blocks,
)
from tallygrid.plans.graphs import connected_components
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import materialize, materialize_with_metrics


def location_density(locations: DataFrame, radius: int = 5) -> DataFrame:
    """Add ``nearby_count``: the point count within ``radius``, including the location itself."""
    locations, [count] = materialize_with_metrics(locations, F.count("*"))
    partitioned, candidates = partition_by_region(locations, radius, count)
    return _count_nearby(
        assign_blocks(partitioned, radius),
        replicate_to_nearby_blocks(candidates, radius),
        radius,
        by=["task"],
    )


def location_clusters(
    locations: DataFrame,
    grid: Grid = DEFAULT_GRID,
    radius: int = 5,
    min_points: int = 5,
    one_in: int = 100_000,
) -> DataFrame:
    """Cluster the locations with DBSCAN, adding ``kind`` and ``cluster_id``.

    A location is ``core`` if at least ``min_points`` points, and at least ``1 / one_in`` of all
    points, lie within ``radius`` of it. Each connected component of nearby cores forms a cluster,
    identified by the lowest cell id of its cores on a grid of cell size 1. A non-core location near
    a core is a ``border`` and takes the lowest cluster id within the radius. All other locations
    are ``noise`` and have a null ``cluster_id``.
    """
    locations = materialize(locations)
    cores = _cluster_cores(
        _find_cores(locations, radius, min_points, one_in), grid, radius
    )
    cluster_id = F.min("near_cluster_id")
    kind = (
        F.when(F.min(squared_distance()) == 0, "core")
        .when(cluster_id.isNotNull(), "border")
        .otherwise("noise")
    )
    return (
        join_nearby(
            assign_blocks(locations, radius),
            replicate_to_nearby_blocks(cores, radius),
            radius,
            "left",
        )
        .groupBy("block", "x", "y", "point_count")
        .agg(kind.alias("kind"), cluster_id.alias("cluster_id"))
        .drop("block")
    )


def _find_cores(
    locations: DataFrame, radius: int, min_points: int, one_in: int
) -> DataFrame:
    """Return ``x`` and ``y`` of the core locations.

    A block can contain a core only if the points replicated to it reach the threshold, so sparse
    blocks are pruned before the join. Each point is replicated to four blocks, so at most
    ``4 * one_in`` blocks qualify.
    """
    # All locations in a tile replicate to the same blocks, so pre-aggregate by tile origin.
    tile_origin = [
        (F.col(name) - F.col(name) % (2 * radius)).alias(name) for name in ("x", "y")
    ]
    tiles = materialize(
        locations.groupBy(tile_origin).agg(F.sum("point_count").alias("point_count"))
    )
    threshold = max(min_points, sum_point_counts(tiles) / one_in)
    dense_blocks = broadcast_if_small(
        replicate_to_nearby_blocks(tiles, radius)
        .groupBy(F.col("near_block").alias("id"))
        .agg(F.sum("near_point_count").alias("points"))
        .filter(F.col("points") >= threshold),
        max_rows=4 * one_in,
    )
    densities = _count_nearby(
        assign_blocks(locations, radius).join(
            dense_blocks, F.col("block") == F.col("id"), "semi"
        ),
        replicate_to_nearby_blocks(locations, radius).join(
            dense_blocks, F.col("near_block") == F.col("id"), "semi"
        ),
        radius,
    )
    return densities.filter(F.col("nearby_count") >= threshold).select("x", "y")


def _cluster_cores(cores: DataFrame, grid: Grid, radius: int) -> DataFrame:
    """Add ``cluster_id`` to the core locations.

    All cores in a square tile whose diagonal is within the radius are connected, so the graph
    needs only one node per tile. The node id is the lowest core id in the tile.
    """
    x, y = F.col("x"), F.col("y")
    tile_side = math.isqrt(radius * radius // 2) + 1
    tile_window = Window.partitionBy(int_div(x, tile_side), int_div(y, tile_side))
    node = F.min(grid.with_cell_size(1).cell_at(x, y)).over(tile_window)
    cores = materialize(cores.withColumn("node", node))
    core_pairs = join_nearby(
        assign_blocks(cores, radius), replicate_to_nearby_blocks(cores, radius), radius
    )
    edges = core_pairs.filter(F.col("near_node") < F.col("node"))
    return cores.join(
        connected_components(edges, "node", "near_node"), "node", "left"
    ).select(x, y, F.coalesce("root", "node").alias("cluster_id"))


def _count_nearby(
    locations: DataFrame, candidates: DataFrame, radius: int, by: Sequence[str] = ()
) -> DataFrame:
    # The join output is partitioned by these keys, so also grouping by them avoids a shuffle.
    partition_keys = by or ["block"]
    return (
        join_nearby(locations, candidates, radius, by=by)
        .groupBy(*partition_keys, "x", "y", "point_count")
        .agg(F.sum("near_point_count").alias("nearby_count"))
        .drop(*partition_keys)
    )
