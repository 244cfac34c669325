"""Spatial result tables that consumers read one partition at a time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygrid.grid import DEFAULT_GRID, Grid
from tallygrid.operators.spatial.maps import density_pyramid
from tallygrid.operators.spatial.ranking import TOP_CELLS
from tallygrid.operators.spatial.timeline import daily_hotspots, filter_points_by_date
from tallygrid.sources.store import PartitionedTable


class DailyHotspotTable:
    """Daily hotspot rankings, partitioned by date."""

    _SCHEMA = (
        "seen_on DATE, cell_id BIGINT, place INT, point_count BIGINT, score DOUBLE"
    )
    _COLUMNS = ("seen_on", "cell_id", "place", "point_count", "score")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: Grid = DEFAULT_GRID,
        k: int = TOP_CELLS,
    ) -> None:
        self._table = PartitionedTable(spark, path, self._SCHEMA, "seen_on")
        self._grid = grid
        self._k = k

    def backfill(
        self, points: DataFrame, dates: Collection[date] | None = None
    ) -> None:
        """Recompute and overwrite only the partitions for ``dates`` (default: all in ``points``)."""
        if dates is not None:
            points = filter_points_by_date(points, dates)
        rankings = daily_hotspots(points, self._grid, self._k).select(*self._COLUMNS)
        self._table.replace(rankings, dates or ())

    def read(self) -> DataFrame:
        return self._table.read().select(*self._COLUMNS)


def store_density_pyramid(
    points: DataFrame, path: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Write counts for all zoom levels to a new table partitioned by cell size, and return it."""
    pyramid = density_pyramid(points, grid)
    pyramid.write.partitionBy("cell_size").parquet(path)
    return (
        points.sparkSession.read.schema(pyramid.schema)
        .parquet(path)
        .select(pyramid.columns)
    )
