"""Daily hotspot analysis for points with a ``seen_at`` timestamp."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.cells import cell_counts
from tallygrid.operators.spatial.ranking import TOP_CELLS, score_cells, top_cells


def filter_points_by_date(points: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the points whose ``seen_at`` falls on any of the given dates."""
    dates = sorted(dates)
    if not dates:
        return points.filter(F.lit(False))
    # The enclosing timestamp range is pushed down to the scan; a date predicate alone would not be.
    seen_at = F.col("seen_at")
    time_type = points.schema["seen_at"].dataType
    start, end = (
        F.lit(day).cast(time_type) for day in (dates[0], dates[-1] + timedelta(days=1))
    )
    return points.filter(
        (seen_at >= start) & (seen_at < end) & F.to_date(seen_at).isin(dates)
    )


def daily_cell_counts(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return ``point_count`` per ``seen_on`` date and occupied cell, skipping null timestamps."""
    dated = points.filter(F.col("seen_at").isNotNull()).withColumn(
        "seen_on", F.to_date("seen_at")
    )
    return cell_counts(dated, grid, by=["seen_on"])


def daily_scores(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Score cells independently for each date, processing all dates in one pass."""
    return score_cells(daily_cell_counts(points, grid), grid, by=["seen_on"])


def daily_hotspots(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Return the top ``k`` hotspots for each date."""
    return top_cells(daily_scores(points, grid), k, by=["seen_on"])


def hotspot_persistence(
    points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = TOP_CELLS
) -> DataFrame:
    """Summarize when and for how long each cell ranks among the daily top ``k`` occupied cells.

    Returns ``top_days``, ``first_day``, ``last_day`` and ``longest_run`` of consecutive dates.
    Cells that never reach the top ``k`` are omitted.
    """
    occupied = daily_scores(points, grid).filter(F.col("point_count") > 0)
    # Gaps and islands: a cell has at most one row per date, so the date minus the row number is
    # constant across consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("cell_id").orderBy("seen_on"))
    runs = (
        top_cells(occupied, k, by=["seen_on"])
        .withColumn("run", F.date_sub("seen_on", row_number))
        .groupBy("cell_id", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("seen_on").alias("first_day"),
            F.max("seen_on").alias("last_day"),
        )
    )
    return runs.groupBy("cell_id").agg(
        F.sum("days").cast("int").alias("top_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("days").cast("int").alias("longest_run"),
    )
