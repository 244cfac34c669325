"""Build the hotspot ranking and neighbour score reports from point text files."""

from dataclasses import dataclass
from time import sleep, strftime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.jobs.errors import report_skipped
from tallygrid.operators.spatial.cells import cell_id_or_null
from tallygrid.operators.spatial.neighbors import neighborhood_totals, relative_density
from tallygrid.operators.spatial.ranking import (
    TOP_CELLS,
    collect_neighbors,
    neighbor_scores,
    top_cells,
)
from tallygrid.plans.scratch import materialize, materialize_with_metrics
from tallygrid.sources import filesystem
from tallygrid.sources.points import parse_points
from tallygrid.sources.reports import parse_pairs, write_pairs
from tallygrid.sources.text import read_lines

# Downstream consumers expect one folder per start time, with a subfolder for each report.
TIMESTAMP_FORMAT = "%Y.%m.%d.%H.%M.%S"
RANKING_FOLDER = "P2_B"
NEIGHBORS_FOLDER = "P2_C"
# Legacy reports omit the southern neighbours of cells with this id or higher.
LEGACY_SOUTH_CUTOFF = 24950


@dataclass(frozen=True)
class HotspotRun:
    """A run's output folder and its count of malformed or out-of-bounds lines."""

    folder: str
    skipped_lines: int


def run_hotspot_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    grid: Grid = DEFAULT_GRID,
    k: int = TOP_CELLS,
    *,
    strict: bool = False,
    as_written: bool = False,
    run_id: str | None = None,
) -> HotspotRun:
    """Write both reports to a new folder under ``output_path``, named by start time or ``run_id``.

    The ranking has a ``(cell,score)`` line per hotspot, by descending score. The neighbour report
    has a ``(cell,{neighbour:score};...)`` line for each. ``as_written`` reproduces legacy reports,
    whose scores are 32-bit floats and whose neighbour lists mostly omit the row below.
    """
    run_dir = f"{output_path}/{run_id or _next_unused_timestamp(spark, output_path)}"
    filesystem.require_absent(spark, run_dir)

    # This is the only scan of the input. Skipped lines are grouped under a null cell id.
    points = parse_points(read_lines(spark, input_path))
    is_skipped = F.col("cell_id").isNull()
    cell_counts, (skipped_count,) = materialize_with_metrics(
        points.groupBy(cell_id_or_null(grid)).agg(F.count("*").alias("point_count")),
        F.zeroifnull(F.sum(F.when(is_skipped, F.col("point_count")))),
    )
    report_skipped(skipped_count, strict=strict)

    totals = neighborhood_totals(cell_counts.filter(~is_skipped), grid)
    scores = materialize(relative_density(totals, grid, float32=as_written))
    hotspots = materialize(top_cells(scores, k).select("cell_id", "score"))
    write_pairs(
        hotspots,
        f"{run_dir}/{RANKING_FOLDER}",
        single_file=True,
        order_by=[F.desc("score"), "cell_id"],
    )
    neighbors = neighbor_scores(
        hotspots, scores, grid, k, LEGACY_SOUTH_CUTOFF if as_written else None
    )
    write_pairs(
        collect_neighbors(neighbors).select("cell_id", "report"),
        f"{run_dir}/{NEIGHBORS_FOLDER}",
        single_file=True,
        order_by=["cell_id"],
    )
    return HotspotRun(run_dir, skipped_count)


def read_hotspot_reports(
    spark: SparkSession, run_dir: str, *, as_written: bool = False
) -> DataFrame:
    """Read a run's reports as ``cell_id``, ``score``, ``neighbor_id`` and ``neighbor_score``."""
    score_type = "float" if as_written else "double"
    ranking = parse_pairs(
        read_lines(spark, f"{run_dir}/{RANKING_FOLDER}"), "cell_id", "score"
    )
    neighbors = parse_pairs(
        read_lines(spark, f"{run_dir}/{NEIGHBORS_FOLDER}"), "cell_id", "report"
    )
    score_map = F.str_to_map(F.translate("report", "{}", ""), F.lit(";"), F.lit(":"))
    return ranking.join(
        neighbors.select("cell_id", F.explode(score_map)), "cell_id"
    ).select(
        F.col("cell_id").cast("long"),
        F.col("score").cast(score_type),
        F.col("key").cast("long").alias("neighbor_id"),
        F.col("value").cast(score_type).alias("neighbor_score"),
    )


def _next_unused_timestamp(spark: SparkSession, output_path: str) -> str:
    """Return the current timestamp, waiting for the next second if its folder already exists."""
    while True:
        timestamp = strftime(TIMESTAMP_FORMAT)
        if not filesystem.exists(spark, f"{output_path}/{timestamp}"):
            return timestamp
        sleep(0.2)
