"""k-nearest neighbours at any distance, and the local outlier factor (Breunig et al., 2000).

The input is a table of distinct integer locations, as returned by ``location_counts``.

Most outlier factors depend only on nearby locations, so the input is partitioned into tiles with a
replicated margin. After that single shuffle, each tile scores the locations it can resolve locally.

The remaining locations use an iterative search that expands the radius until they have enough
neighbours. These query locations are sparse at the scale of the previous radius, so any location
is in range of only a few, and each pass produces a linear number of pairs. By the time the radius
covers much of the grid, the remaining queries are few enough to broadcast, so no large block is
shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.operators.spatial.nearby import (
    assign_blocks,
    join_nearby,
    squared_distance,
    replicate_to_nearby_blocks,
)
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import materialize, materialize_with_metrics, write_table

_TILE_SIDE = 512
_TILE_MARGIN = 48
_INITIAL_RADIUS = 2
_RADIUS_GROWTH = 4


def location_outliers(locations: DataFrame, k: int = 5) -> DataFrame:
    """Add ``k_distance``, ``neighbor_count`` and ``outlier_factor`` to every location.

    The reachability distance to a neighbour is the greater of the distance to it and its
    ``k_distance``. A location's density is the inverse of its mean reachability distance. The
    outlier factor is the mean density of its neighbours divided by its own: about 1 in a uniform
    region and much higher for an outlier. ``point_count`` does not affect the score. The result is
    empty unless there are more than ``k`` locations.
    """
    _validate_k(k)
    scored = write_table(_score_in_tiles(locations.select("x", "y", "point_count"), k))
    resolved = scored.where("outlier_factor IS NOT NULL")
    unresolved_knn = nearest_neighbors(
        scored, k, searching=scored.where("outlier_factor IS NULL")
    )
    neighbor_keys = unresolved_knn.select(F.inline("neighbors")).selectExpr(
        "near_x AS x", "near_y AS y"
    )
    resolved_neighbors = materialize(
        resolved.join(
            broadcast_if_small(neighbor_keys, neighbor_keys.count()), ["x", "y"], "semi"
        )
    )
    mean_reach_distance = F.avg(F.greatest("distance", "near_k_distance"))
    densities = materialize(
        _join_neighbor_values(unresolved_knn, resolved_neighbors, "k_distance")
        .groupBy("x", "y", "point_count", "k_distance")
        .agg(
            (1 / mean_reach_distance).alias("density"),
            F.collect_list(F.struct("near_x", "near_y")).alias("neighbors"),
        )
    )
    return resolved.drop("density").unionByName(
        _join_neighbor_values(densities, resolved_neighbors, "density")
        .groupBy("x", "y", "point_count", "k_distance")
        .agg(
            F.count("*").cast("int").alias("neighbor_count"),
            F.avg(F.col("near_density") / F.col("density")).alias("outlier_factor"),
        )
    )


def nearest_neighbors(
    locations: DataFrame, k: int, searching: DataFrame | None = None
) -> DataFrame:
    """Add ``k_distance`` (the distance to the ``k``-th nearest neighbour) and ``neighbors``.

    ``neighbors`` lists ``near_x``, ``near_y`` and ``distance`` for all other locations within
    ``k_distance``, so ties can produce more than ``k`` entries. The result is empty unless there
    are more than ``k`` locations.

    ``searching`` restricts the query to a subset of the locations. Both DataFrames are then read
    repeatedly, so they should be materialized.
    """
    _validate_k(k)
    columns = ["x", "y", "point_count"]
    if searching is None:
        searching = locations = materialize(locations.select(columns))
    searching = searching.select(columns)
    radius = _INITIAL_RADIUS
    results = []
    pending_count = searching.count()
    is_complete = F.size("neighbors") >= k
    has_enough_locations = pending_count > k or locations.count() > k
    while True:
        nearest = _find_neighbors_within_radius(
            locations, searching, pending_count, radius, k
        )
        nearest, [pending_count] = materialize_with_metrics(
            nearest, F.count_if(~is_complete), pass_no=len(results) + 1
        )
        results.append(nearest.where(is_complete))
        if not (pending_count and has_enough_locations):
            return reduce(DataFrame.union, results)
        searching = nearest.where(~is_complete).select(columns)
        radius *= _RADIUS_GROWTH


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")


def _score_in_tiles(locations: DataFrame, k: int) -> DataFrame:
    """Add ``k_distance``, ``neighbor_count``, ``density`` and ``outlier_factor``.

    The outlier factor is null if it could depend on locations beyond the tile's margin. A tile
    holds at most one row per integer position, regardless of skew in the points.
    """
    side, margin = _TILE_SIDE, _TILE_MARGIN
    # Pad with a second, empty margin so that neighbour lookups stay within the raster bounds.
    width = side + 4 * margin
    dx, dy = np.mgrid[-margin : margin + 1, -margin : margin + 1]
    sq_distances = dx * dx + dy * dy
    offsets = dx * width + dy
    rings = [
        (np.sqrt(n), offsets[sq_distances == n])
        for n in np.unique(sq_distances)[1:]
        if n <= margin**2
    ]

    def score_tile(tile_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.select(["x", "y", "point_count"])
        table = table.sort_by([("x", "ascending"), ("y", "ascending")])
        origin = np.array(
            [[tile_index.as_py() * side - 2 * margin] for tile_index in tile_key]
        )
        coords = np.stack([table["x"].to_numpy(), table["y"].to_numpy()]) - origin
        # Radius around each location for which this tile has complete data.
        coverage_radius = np.minimum(coords, width - 1 - coords).min(axis=0) - margin
        raster_idx = coords[0] * width + coords[1]
        num_rows = len(table)
        raster = np.full(width * width, -1, np.int32)
        pending = np.arange(num_rows)
        raster[raster_idx] = pending

        k_distance = np.full(num_rows, np.nan)
        counts = np.zeros(num_rows, np.int32)
        edges = []
        for distance, ring in rings:
            matches = raster[raster_idx[pending, None] + ring]
            num_matches = (matches >= 0).sum(axis=1)
            edges.append(
                (
                    pending.repeat(num_matches),
                    matches[matches >= 0],
                    np.full(num_matches.sum(), distance),
                )
            )
            counts[pending] += num_matches
            is_complete = counts[pending] >= k
            k_distance[pending[is_complete]] = distance
            pending = pending[~is_complete]
            if num_rows <= k or not len(pending):
                break

        # Mark unresolved distances as NaN, which propagates to all dependent values.
        k_distance[k_distance > coverage_radius] = np.nan
        divisor = np.where(np.isnan(k_distance), np.nan, counts)
        src, dst, distances = map(np.concatenate, zip(*edges))
        density = 1 / (
            np.bincount(src, np.maximum(distances, k_distance[dst]), num_rows) / divisor
        )
        factor = np.bincount(src, density[dst] / density[src], num_rows) / divisor
        metrics = [
            pa.array(v, from_pandas=True) for v in (k_distance, counts, density, factor)
        ]
        return pa.table([*table.columns, *metrics], schema.names).filter(
            coverage_radius >= margin
        )

    null_double = F.lit(None).cast("double")
    schema = locations.withColumns(
        {
            "k_distance": null_double,
            "neighbor_count": null_double.cast("int"),
            "density": null_double,
            "outlier_factor": null_double,
        }
    ).schema
    for axis in "xy":
        first, last = (
            F.floor((F.col(axis).cast("long") + m) / side) for m in (-margin, margin)
        )
        locations = locations.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first, last))
        )
    return locations.groupBy("tile_x", "tile_y").applyInArrow(score_tile, schema)


def _find_neighbors_within_radius(
    locations: DataFrame, searching: DataFrame, query_count: int, radius: int, k: int
) -> DataFrame:
    """Find the nearest neighbours within ``radius``, if any, of each location in ``searching``.

    ``query_count`` is the row count of ``searching``.
    """
    targets = assign_blocks(locations.select("x", "y"), radius)
    queries = replicate_to_nearby_blocks(searching, radius)
    # The queries are on the replicated side of the join, so swap the near_ prefix between sides.
    pairs = join_nearby(targets, queries, radius, visitor_count=query_count).select(
        *(F.col(f"near_{name}").alias(name) for name in searching.columns),
        *(F.col(axis).alias(f"near_{axis}") for axis in "xy"),
        F.sqrt(squared_distance()).alias("distance"),
    )
    # Each location matches itself at rank 1, which preserves its row if it has no neighbours.
    rank = F.rank().over(Window.partitionBy("x", "y").orderBy("distance"))
    neighbor = F.when(F.col("distance") > 0, F.struct("near_x", "near_y", "distance"))
    return (
        pairs.withColumn("place", rank)
        .where(F.col("place") <= k + 1)
        .groupBy(*searching.columns)
        .agg(
            F.max("distance").alias("k_distance"),
            F.collect_list(neighbor).alias("neighbors"),
        )
    )


def _join_neighbor_values(
    locations: DataFrame, resolved: DataFrame, column: str
) -> DataFrame:
    """Return a row per location and neighbour, with the neighbour's value as ``near_<column>``.

    Neighbours are looked up in both ``locations`` and ``resolved``. In the plane, a location is a
    neighbour of at most ``6 * k`` others, so the join keys are not skewed.
    """
    neighbor_cols = [F.col(c).alias(f"near_{c}") for c in ("x", "y", column)]
    values = locations.select(neighbor_cols).union(resolved.select(neighbor_cols))
    edges = locations.select("*", F.inline("neighbors")).drop("neighbors")
    return edges.join(values.hint("merge"), ["near_x", "near_y"])
