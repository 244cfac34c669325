"""Compute each cell's density relative to its neighbours from per-cell counts.

The grid is sparse: only occupied cells and their neighbours have rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import to_float32
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.bands import GridBands
from tallygrid.plans.scratch import materialize


def expand_neighborhood(
    cells: DataFrame, grid: Grid, rows: int = 1, cols: int = 1
) -> DataFrame:
    """Emit a row per cell and ``neighbor_id`` within ``rows`` and ``cols``, including itself."""
    cell_id = F.col("cell_id")
    row_offset = F.col("_down")
    col_offset = F.col("_right")
    return (
        cells.withColumns({"_row": grid.row_of(cell_id), "_col": grid.col_of(cell_id)})
        .withColumn("_down", F.explode(F.sequence(F.lit(-rows), F.lit(rows))))
        .withColumn("_right", F.explode(F.sequence(F.lit(-cols), F.lit(cols))))
        .filter(grid.has_cell(F.col("_row") + row_offset, F.col("_col") + col_offset))
        .select(
            *cells.columns,
            (cell_id + row_offset * grid.cols + col_offset).alias("neighbor_id"),
        )
    )


def expand_neighbors(
    cells: DataFrame, grid: Grid = DEFAULT_GRID, south_cutoff: int | None = None
) -> DataFrame:
    """Emit a row per cell and ``neighbor_id`` that shares an edge or corner with it.

    Cells with an id of ``south_cutoff`` or more exclude the row below, to match legacy reports.
    """
    cell_id = F.col("cell_id")
    neighbor_id = F.col("neighbor_id")
    pairs = expand_neighborhood(cells, grid).filter(neighbor_id != cell_id)
    if south_cutoff is None:
        return pairs
    is_below = grid.row_of(neighbor_id) > grid.row_of(cell_id)
    return pairs.filter((cell_id < south_cutoff) | ~is_below)


def neighbor_edges(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one row per occupied cell and neighbour, with ``neighbor_points`` (0 if empty)."""
    counts = materialize(counts.select("cell_id", "point_count"))
    return (
        expand_neighbors(counts, grid)
        .join(counts.toDF("neighbor_id", "neighbor_points"), "neighbor_id", "left")
        .select(
            "cell_id",
            "neighbor_id",
            F.zeroifnull("neighbor_points").alias("neighbor_points"),
        )
    )


def scatter_counts(
    counts: DataFrame,
    grid: Grid = DEFAULT_GRID,
    by: Sequence[str] = (),
    rows: int = 1,
    cols: int = 1,
) -> DataFrame:
    """Emit each count as ``own`` for its cell and as ``other`` for every neighbour in range."""
    own_count = F.when(
        F.col("neighbor_id") == F.col("cell_id"), F.col("point_count")
    ).otherwise(0)
    return expand_neighborhood(counts, grid, rows, cols).select(
        *by,
        F.col("neighbor_id").alias("cell_id"),
        own_count.alias("own"),
        (F.col("point_count") - own_count).alias("other"),
    )


def neighborhood_totals(
    counts: DataFrame,
    grid: Grid = DEFAULT_GRID,
    radius: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``point_count`` and ``neighbor_sum`` for cells with a point within ``radius`` cells.

    For a radius above 1, the sum is computed in separate row and column passes, so the fan-out is
    linear in the radius rather than quadratic.
    """
    if radius < 1:
        raise ValueError(f"radius must be positive, got {radius}")
    bands = GridBands(grid, radius, by)

    def aggregate_counts(scattered: DataFrame) -> DataFrame:
        return scattered.groupBy(*bands.keys, "cell_id").agg(
            F.sum("own").alias("point_count"), F.sum("other").alias("neighbor_sum")
        )

    cells = bands.split(counts)
    if radius == 1:
        return bands.trim(aggregate_counts(scatter_counts(cells, grid, bands.keys)))
    row_sums = aggregate_counts(
        scatter_counts(cells, grid, bands.keys, rows=0, cols=radius)
    )
    scattered_sums = scatter_counts(
        row_sums, grid, [*bands.keys, "neighbor_sum"], rows=radius, cols=0
    )
    return bands.trim(
        aggregate_counts(
            scattered_sums.withColumn("other", F.col("other") + F.col("neighbor_sum"))
        )
    )


def count_neighbors(
    cells: DataFrame, grid: Grid = DEFAULT_GRID, radius: int = 1
) -> DataFrame:
    """Add ``neighbor_count``, which includes empty neighbours and so depends only on position."""
    return cells.withColumn(
        "neighbor_count", grid.neighbor_count(F.col("cell_id"), radius)
    )


def drop_isolated_cells(totals: DataFrame) -> DataFrame:
    """Drop cells with no occupied neighbours, since they cannot be scored."""
    return totals.filter(F.col("neighbor_sum") > 0)


def isolated_cells(totals: DataFrame) -> DataFrame:
    """Return occupied cells that cannot be scored because all their neighbours are empty."""
    return totals.filter(F.col("neighbor_sum") == 0).drop("neighbor_sum")


def relative_density(
    totals: DataFrame,
    grid: Grid = DEFAULT_GRID,
    radius: int = 1,
    *,
    float32: bool = False,
) -> DataFrame:
    """Add ``neighbor_count`` and ``score``: a cell's count divided by the mean of its neighbours.

    Isolated cells are dropped and empty cells score 0. The score is a single division of exact
    integers, so equal fractions tie. With ``float32``, all operands and both quotients are 32-bit
    floats, to match legacy reports.
    """
    point_count = F.col("point_count")
    neighbor_sum = F.col("neighbor_sum")
    neighbor_count = F.col("neighbor_count")
    if float32:
        mean = to_float32(to_float32(neighbor_sum) / neighbor_count)
        score = to_float32(F.try_divide(to_float32(point_count), mean))
    else:
        score = F.try_divide(point_count * neighbor_count, neighbor_sum)
    return count_neighbors(drop_isolated_cells(totals), grid, radius).withColumn(
        "score", score
    )
