"""From points to counts per cell.

Coordinates are truncated toward zero. Points that are then off the grid are skipped, or fail the
job if it is ``strict``. Repeated points all count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.checks import require_condition
from tallygrid.functions.numbers import truncate
from tallygrid.grid import DEFAULT_GRID, Grid


def filter_points_on_grid(
    points: DataFrame, grid: Grid = DEFAULT_GRID, *, strict: bool = False
) -> DataFrame:
    """The points that lie on the grid, unchanged."""
    keep = grid.contains(F.col("x"), F.col("y"))
    if strict:
        keep = require_condition(
            keep, F.format_string("point off the grid: (%s, %s)", "x", "y")
        )
    return points.filter(keep)


def cell_id_or_null(grid: Grid) -> Column:
    """A point's ``cell_id``, null off the grid; grouping by it also counts the skipped points."""
    x, y = F.col("x"), F.col("y")
    return F.when(grid.contains(x, y), grid.cell_at(x, y)).alias("cell_id")


def assign_cells(
    points: DataFrame, grid: Grid = DEFAULT_GRID, *, strict: bool = False
) -> DataFrame:
    """Add ``cell_row``, ``cell_col`` and ``cell_id`` to every point of the grid."""
    row = grid.row_at(F.col("y"))
    col = grid.col_at(F.col("x"))
    return filter_points_on_grid(points, grid, strict=strict).withColumns(
        {
            "cell_row": row.cast("int"),
            "cell_col": col.cast("int"),
            "cell_id": grid.cell_id(row, col),
        }
    )


def cell_counts(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    by: Sequence[str] = (),
    *,
    strict: bool = False
) -> DataFrame:
    """``cell_id`` and ``point_count`` of the occupied cells, separately for each ``by`` group."""
    cells = assign_cells(points, grid, strict=strict)
    return cells.groupBy(*by, "cell_id").agg(F.count("*").alias("point_count"))


def location_counts(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``x``, ``y`` and ``point_count`` of the occupied whole-number locations."""
    return (
        filter_points_on_grid(points, grid)
        .groupBy(truncate(F.col("x")).alias("x"), truncate(F.col("y")).alias("y"))
        .agg(F.count("*").alias("point_count"))
    )


def cell_counts_by_size(
    points: DataFrame, grid: Grid, cell_sizes: Sequence[int]
) -> DataFrame:
    """``point_count`` of the occupied cells at every ``cell_size``.

    The points are counted once, in the largest cells that nest in all the sizes. Every size is
    summed from those counts.
    """
    base = grid.with_cell_size(math.gcd(*cell_sizes))
    base.require_nesting(cell_sizes)
    return (
        cell_counts(points, base)
        .withColumn("cell_size", F.explode(F.lit(sorted(set(cell_sizes)))))
        .groupBy(
            "cell_size",
            base.parent_id(F.col("cell_id"), F.col("cell_size")).alias("cell_id"),
        )
        .agg(F.sum("point_count").alias("point_count"))
    )


def sum_point_counts(counts: DataFrame) -> int:
    """The sum of ``point_count``. This runs a job, so ``counts`` should be materialized."""
    return counts.agg(F.zeroifnull(F.sum("point_count"))).first()[0]
