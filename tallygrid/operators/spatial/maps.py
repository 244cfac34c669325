"""Multi-resolution and smoothed density maps for visualization."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.bands import GridBands
from tallygrid.operators.spatial.cells import cell_counts_by_size
from tallygrid.operators.spatial.neighbors import expand_neighborhood

ZOOM_LEVELS = (5, 10, 20, 100, 500, 2500, 10_000)


def density_pyramid(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    cell_sizes: Sequence[int] = ZOOM_LEVELS,
) -> DataFrame:
    """Return ``point_count`` for the occupied cells at every ``cell_size``.

    Each size must divide the next. ``parent_id`` is the enclosing cell at the next size, or null
    at the largest size.
    """
    sizes = sorted(set(cell_sizes))
    for size, parent_size in pairwise(sizes):
        grid.with_cell_size(size).require_nesting([parent_size])
    size = F.col("cell_size")
    next_size = F.create_map(*map(F.lit, chain(*pairwise([*sizes, None]))))[size]
    parent_id = grid.with_cell_size(size).parent_id(
        F.col("cell_id"), F.col("next_size")
    )
    return (
        cell_counts_by_size(points, grid, sizes)
        .withColumn("next_size", next_size)
        .select("cell_size", "cell_id", parent_id.alias("parent_id"), "point_count")
    )


def smoothed_density(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, steps: int = 10
) -> DataFrame:
    """Smooth the counts into a ``density`` by iterative diffusion, preserving the total.

    In each step, every cell retains half of its value and distributes the rest equally among its
    neighbours. Cells that the diffusion does not reach are omitted.
    """
    if steps < 0:
        raise ValueError(f"steps must not be negative, got {steps}")
    initial = counts.select(
        "cell_id", F.col("point_count").cast("double").alias("density")
    )
    if grid.cell_count == 1:
        return initial
    bands = GridBands(grid, margin=steps)
    cell_id = F.col("cell_id")
    neighbor_id = F.col("neighbor_id")
    half_density = F.col("density") / 2
    share = half_density / grid.neighbor_count(cell_id)
    contribution = F.when(neighbor_id == cell_id, half_density).otherwise(
        F.col("share")
    )
    cells = bands.split(initial)
    for remaining_steps in reversed(range(steps)):
        cells = (
            expand_neighborhood(cells.withColumn("share", share), grid)
            .filter(bands.holds(neighbor_id, margin=remaining_steps))
            .groupBy(*bands.keys, neighbor_id.alias("cell_id"))
            .agg(F.sum(contribution).alias("density"))
        )
    return bands.trim(cells)
