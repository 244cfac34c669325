"""Rank cells by relative density and report on the hotspots and their neighbours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import format_fraction
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import (
    assign_cells,
    cell_counts,
    cell_counts_by_size,
    location_counts,
)
from tallygrid.operators.spatial.neighbors import (
    expand_neighbors,
    neighborhood_totals,
    relative_density,
)
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.ranking import top_k
from tallygrid.plans.scratch import materialize

TOP_CELLS = 100


def score_cells(
    counts: DataFrame,
    grid: Grid = DEFAULT_GRID,
    radius: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute relative density scores across the grid from per-cell counts."""
    return relative_density(neighborhood_totals(counts, grid, radius, by), grid, radius)


def top_cells(
    scores: DataFrame, k: int = TOP_CELLS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` cells by score in each ``by`` group, with their rank as ``place``.

    Ties are broken by ascending cell id.
    """
    return top_k(scores, k, [F.desc("score"), "cell_id"], by)


def hotspots(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS, radius: int = 1
) -> DataFrame:
    """Return the ``k`` cells with the most points relative to the cells within ``radius``.

    The output columns are ``cell_id``, ``point_count``, ``neighbor_sum``, ``neighbor_count``,
    ``score`` and ``place``.
    """
    return top_cells(score_cells(cell_counts(points, grid), grid, radius), k)


def neighbor_scores(
    hotspot_cells: DataFrame,
    scores: DataFrame,
    grid: Grid = DEFAULT_GRID,
    k: int = TOP_CELLS,
    south_cutoff: int | None = None,
) -> DataFrame:
    """Join ``hotspot_cells`` (at most ``k`` rows) to their neighbours in ``scores``.

    Adds ``neighbor_id``, ``neighbor_score`` and ``neighbor_fraction``, which holds the exact
    ``numerator`` and ``denominator`` of that score.
    """
    pairs = expand_neighbors(hotspot_cells, grid, south_cutoff)
    score_lookup = scores.select(
        F.col("cell_id").alias("neighbor_id"),
        F.col("score").alias("neighbor_score"),
        F.struct(
            (F.col("point_count") * F.col("neighbor_count")).alias("numerator"),
            F.col("neighbor_sum").alias("denominator"),
        ).alias("neighbor_fraction"),
    )
    return broadcast_if_small(pairs, max_rows=8 * k).join(score_lookup, "neighbor_id")


def hotspot_surroundings(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Return :func:`neighbor_scores` for the hotspots, computing the cell scores only once."""
    scores = materialize(score_cells(cell_counts(points, grid), grid))
    return neighbor_scores(top_cells(scores, k), scores, grid, k)


def collect_neighbors(pairs: DataFrame, score_text: Column | None = None) -> DataFrame:
    """Aggregate the output of :func:`neighbor_scores` into one row per cell.

    ``neighbors`` lists the (at most eight) ids and scores by ascending id, and ``report`` formats
    them as ``{id:score};{id:score}``. ``score_text`` overrides the score formatting.
    """
    if score_text is None:
        score_text = F.col("neighbor_score").cast("string")
    entry = F.format_string("{%s:%s}", "neighbor_id", score_text).alias("entry")
    entries = F.sort_array(F.collect_list(F.struct("neighbor_id", entry)))
    return pairs.groupBy("cell_id").agg(
        F.sort_array(F.collect_list(F.struct("neighbor_id", "neighbor_score"))).alias(
            "neighbors"
        ),
        F.array_join(entries["entry"], ";").alias("report"),
    )


def hotspot_neighbors(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS, decimals: int = 4
) -> DataFrame:
    """Return a ``report`` of each hotspot's neighbour scores, truncated to ``decimals`` places."""
    pairs = hotspot_surroundings(points, grid, k)
    fraction = F.col("neighbor_fraction")
    score_text = format_fraction(
        fraction["numerator"], fraction["denominator"], decimals
    )
    return collect_neighbors(pairs, score_text).select(
        "cell_id", F.size("neighbors").alias("scored_neighbors"), "report"
    )


def hotspots_by_cell_size(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    cell_sizes: Sequence[int] = (10, 20, 50, 100, 500),
    k: int = TOP_CELLS,
) -> DataFrame:
    """Return the hotspots at each ``cell_size`` to show their sensitivity to grid resolution."""
    counts = cell_counts_by_size(points, grid, cell_sizes)
    scores = score_cells(
        counts, grid.with_cell_size(F.col("cell_size")), by=["cell_size"]
    )
    return top_cells(scores, k, by=["cell_size"])


def hotspots_per_block(
    points: DataFrame, grid: Grid = DEFAULT_GRID, block_cells: int = 50, k: int = 5
) -> DataFrame:
    """Return the top ``k`` cells in each square block of ``block_cells`` cells per side.

    ``block_id`` is row-major, like the cell ids. Scores include neighbours in adjacent blocks.
    """
    block_size = grid.cell_size * block_cells
    grid.require_nesting([block_size])
    block_id = grid.parent_id(F.col("cell_id"), block_size).cast("int")
    scores = score_cells(cell_counts(points, grid), grid).withColumn(
        "block_id", block_id
    )
    return top_cells(scores, k, by=["block_id"])


def hotspot_profiles(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Summarize each occupied hotspot's point distribution and most frequent location.

    A ``top_count`` close to ``point_count`` indicates duplicates of one location rather than a
    cluster. The points are scanned twice so that only the hotspots' locations are shuffled.
    """
    hotspot_ids = broadcast_if_small(
        hotspots(points, grid, k).select("cell_id"), max_rows=k
    )
    locations = location_counts(
        assign_cells(points, grid).join(hotspot_ids, "cell_id", "left_semi"), grid
    )
    x = F.col("x")
    y = F.col("y")
    count = F.col("point_count")
    top_location = F.min(F.struct((-count).alias("rank"), x, y))
    return locations.groupBy(grid.cell_at(x, y).alias("cell_id")).agg(
        F.sum(count).alias("point_count"),
        F.count("*").alias("location_count"),
        (F.sum(x * count) / F.sum(count)).alias("mean_x"),
        (F.sum(y * count) / F.sum(count)).alias("mean_y"),
        top_location["x"].alias("top_x"),
        top_location["y"].alias("top_y"),
        F.max(count).alias("top_count"),
    )


def hotspot_significance(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, min_z: float = 1.96
) -> DataFrame:
    """Return cells with a significantly high neighbourhood count, using Getis-Ord Gi*.

    ``local_sum`` covers the cell and its neighbours. ``z_score`` standardizes it using the mean and
    standard deviation of all cells, including empty ones. A uniform grid produces no rows.
    """
    if min_z < 0:
        raise ValueError(f"min_z must not be negative, got {min_z}")
    counts, n = materialize(counts), grid.cell_count
    # Decimals keep the variance exact where squared counts would overflow 64 bits.
    count = F.col("point_count").cast("decimal(19, 0)")
    scaled_variance = (F.sum(count * count) * n - F.sum(count) * F.sum(count)).cast(
        "double"
    )
    moments = F.struct(
        (F.sum("point_count") / n).alias("mean"),
        (F.sqrt(scaled_variance) / n).alias("sd"),
    )

    window_size = grid.neighbor_count(F.col("cell_id")).cast("double") + 1
    local_sum = F.col("point_count") + F.col("neighbor_sum")
    z_score = F.try_divide(
        local_sum - window_size * F.col("moments.mean"),
        F.col("moments.sd")
        * F.sqrt(F.try_divide(window_size * (n - window_size), F.lit(n - 1))),
    )
    return (
        neighborhood_totals(counts, grid)
        .withColumn("moments", counts.agg(moments).scalar())
        .select("cell_id", local_sum.alias("local_sum"), z_score.alias("z_score"))
        .filter(F.col("z_score") > min_z)
    )
