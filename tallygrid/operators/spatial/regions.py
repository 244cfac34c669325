"""Group adjacent cells into regions of arbitrary shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.bands import GridBands
from tallygrid.operators.spatial.cells import sum_point_counts
from tallygrid.operators.spatial.neighbors import expand_neighborhood
from tallygrid.plans.graphs import connected_components, find_roots
from tallygrid.plans.joins import salted_join
from tallygrid.plans.scratch import materialize


def dense_regions(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, factor: float = 2
) -> DataFrame:
    """Find connected components of cells with at least ``factor`` times the mean count.

    Returns one row per dense cell, with ``region_id`` (the region's lowest cell id),
    ``region_cells`` and ``region_points``.
    """
    counts = materialize(counts)
    dense_cells = counts.filter(
        F.col("point_count") >= sum_point_counts(counts) * factor / grid.cell_count
    )
    edges = (
        expand_neighborhood(dense_cells, grid)
        .filter(F.col("neighbor_id") < F.col("cell_id"))
        .join(dense_cells.select(F.col("cell_id").alias("neighbor_id")), "neighbor_id")
    )
    roots = connected_components(edges, "cell_id", "neighbor_id").toDF(
        "cell_id", "root"
    )
    members = dense_cells.join(roots, "cell_id", "left").select(
        "cell_id", F.coalesce("root", "cell_id").alias("region_id"), "point_count"
    )
    regions = members.groupBy("region_id").agg(
        F.count("*").alias("region_cells"), F.sum("point_count").alias("region_points")
    )
    return salted_join(members, regions, "region_id").select(
        "cell_id", "region_id", "region_cells", "region_points"
    )


def density_basins(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Assign each occupied cell to a local density peak by steepest-ascent hill climbing.

    Ties are broken by ascending cell id, which prevents cycles. Returns one row per occupied cell,
    with ``peak_id``, ``move_count`` and ``basin_points``, the total point count of all cells
    assigned to the same peak.
    """
    densest_id = F.min(F.struct((-F.col("point_count")).alias("rank"), "cell_id"))[
        "cell_id"
    ]
    own_count = F.max(
        F.when(F.col("neighbor_id") == F.col("cell_id"), F.col("point_count"))
    )
    bands = GridBands(grid, margin=1)
    edges = bands.trim(
        expand_neighborhood(bands.split(counts), grid)
        .groupBy("neighbor_id", *bands.keys)
        .agg(densest_id.alias("next_id"), own_count.alias("point_count"))
        .withColumnRenamed("neighbor_id", "cell_id")
        .filter(F.col("point_count").isNotNull())
    )
    peak_assignments = find_roots(edges, "cell_id", "next_id").withColumnsRenamed(
        {"root": "peak_id", "hops": "move_count"}
    )
    basins = peak_assignments.groupBy("peak_id").agg(
        F.sum("point_count").alias("basin_points")
    )
    return salted_join(peak_assignments, basins, "peak_id").select(
        "cell_id", "peak_id", "move_count", "basin_points"
    )
