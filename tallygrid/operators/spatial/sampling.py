"""Random sampling of points for previews and plots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import truncate
from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import (
    assign_cells,
    cell_counts,
    filter_points_on_grid,
    sum_point_counts,
)
from tallygrid.plans.joins import BROADCAST_ROW_LIMIT
from tallygrid.plans.ranking import top_k
from tallygrid.plans.scratch import materialize
from tallygrid.sources.points import generate_points


def sampled_cell_counts(
    points: DataFrame, grid: Grid = DEFAULT_GRID, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Return a ``count_estimate`` for every cell, including empty ones, from a Bernoulli sample.

    Each row is sampled with probability ``1 / one_in``, independently of any duplicates.
    """
    sample = (
        filter_points_on_grid(points, grid).select("x", "y").sample(1 / one_in, seed)
    )
    zero_counts = points.sparkSession.range(1, grid.cell_count + 1).select(
        "id", F.lit(0)
    )
    return (
        assign_cells(sample, grid)
        .select("cell_id", F.lit(one_in).alias("weight"))
        .union(zero_counts)
        .groupBy("cell_id")
        .agg(F.sum("weight").alias("count_estimate"))
    )


def sample_points_per_cell(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    per_cell: int = 5,
    seed: int = 0,
    shortlist: float | None = None,
) -> DataFrame:
    """Sample up to ``per_cell`` points from each cell, uniformly and without replacement.

    The ``weight`` of a cell's samples sums to its point count. Each point gets a random sort key
    and the lowest keys are selected. If the counts are small enough to broadcast, each cell is
    pre-filtered to about ``shortlist`` candidates before ranking. If that leaves any cell with too
    few samples, all points are ranked instead.
    """
    counts = materialize(cell_counts(points, grid))
    n = F.col("point_count")
    sample_size = F.least(n, F.lit(per_cell))
    keyed_points = assign_cells(points, grid).select(
        "cell_id",
        truncate(F.col("x")).alias("x"),
        truncate(F.col("y")).alias("y"),
        F.rand(seed).alias("ticket"),
    )

    def select_samples(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, per_cell, ["ticket"], by=["cell_id"])

    columns = [
        "cell_id",
        F.col("place").alias("draw_no"),
        "x",
        "y",
        (n / sample_size).alias("weight"),
    ]
    if grid.cell_count <= BROADCAST_ROW_LIMIT:
        is_candidate = F.col("ticket") * n <= (shortlist or 2 * per_cell + 30)
        samples = materialize(
            select_samples(
                keyed_points.join(F.broadcast(counts), "cell_id").filter(is_candidate)
            )
        )
        if samples.count() == counts.agg(F.zeroifnull(F.sum(sample_size))).first()[0]:
            return samples.select(columns)
    return select_samples(keyed_points).join(counts, "cell_id").select(columns)


def uniform_baseline(
    points: DataFrame, grid: Grid = DEFAULT_GRID, seed: int = 0
) -> DataFrame:
    """Return each cell's observed ``point_count`` and a random baseline, ``uniform_count``.

    The baseline distributes the same number of points uniformly. Scoring it shows how high a
    hotspot can score by chance at this data volume.
    """
    observed = materialize(cell_counts(points, grid))
    generated = generate_points(
        points.sparkSession, sum_point_counts(observed), grid, seed
    )
    uniform = cell_counts(generated, grid).withColumnRenamed(
        "point_count", "uniform_count"
    )
    return observed.join(uniform, "cell_id", "full").fillna(0)
