"""Summarise the spatial distribution of points with k-means cluster centres."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.learning.kmeans import fit_clusters
from tallygrid.operators.spatial.cells import location_counts
from tallygrid.plans.scratch import materialize


def fit_point_centers(
    points_df: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 16
) -> DataFrame:
    """Fit ``k`` centres with k-means and return each with its point count and squared error.

    Centres are numbered from west to east. Iterations run over distinct locations weighted by
    point count, so the input is scanned once. Centres are initialised on a uniform lattice, and
    the final error never exceeds that of the lattice.
    """
    centers_per_axis = math.isqrt(k)
    midpoints = [(i + 0.5) / centers_per_axis for i in range(centers_per_axis)]
    initial_centers = [
        (x * grid.width, y * grid.height) for x in midpoints for y in midpoints
    ]
    locations_df = materialize(location_counts(points_df, grid))
    weight = F.col("point_count")
    row_id = F.struct("x", "y")
    clusters = fit_clusters(
        locations_df, ["x", "y"], weight, row_id, k, initial_centers
    )
    columns = {
        "center_no": pa.array(range(1, len(clusters) + 1), pa.int32()),
        "center_x": pa.array([cluster.center[0] for cluster in clusters], pa.float64()),
        "center_y": pa.array([cluster.center[1] for cluster in clusters], pa.float64()),
        "point_count": pa.array([cluster.weight for cluster in clusters], pa.int64()),
        "squared_error": pa.array(
            [cluster.squared_error for cluster in clusters], pa.float64()
        ),
    }
    return points_df.sparkSession.createDataFrame(pa.table(columns))
