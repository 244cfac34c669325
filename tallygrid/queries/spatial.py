"""Queries on the ``points`` table, over the default grid of 500 by 500 cells."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.grid import Grid
from tallygrid.jobs.maps import DailyHotspotTable, store_density_pyramid
from tallygrid.operators.spatial import (
    cells,
    locations,
    maps,
    neighbors,
    outliers,
    ranking,
    regions,
    sampling,
    surges,
    timeline,
)
from tallygrid.plans.scratch import get_path_or_scratch
from tallygrid.sources.tables import read_table

_RANKING_COLUMNS = ("cell_id", "place", "point_count", "score")


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each in-bounds point to its grid cell for later drill-down."""
    return cells.assign_cells(_read_points(spark, data_dir).select("x", "y"))


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each occupied cell."""
    return cells.cell_counts(_read_points(spark, data_dir))


def expand_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edge from every occupied cell to each neighbour, with the neighbour's count."""
    return neighbors.neighbor_edges(cell_counts(spark, data_dir))


def scatter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupied cell's contribution to its own count and to adjacent neighbour sums."""
    return neighbors.scatter_counts(cell_counts(spark, data_dir))


def count_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each occupied cell's neighbours: 3 in a corner, 5 on a border, otherwise 8."""
    return neighbors.count_neighbors(cell_counts(spark, data_dir))


def neighborhood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's point count, neighbour sum and number of neighbours."""
    return neighbors.count_neighbors(_load_neighborhood_totals(spark, data_dir))


def drop_isolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbourhood totals, excluding isolated cells, which cannot be scored."""
    return neighbors.drop_isolated_cells(_load_neighborhood_totals(spark, data_dir))


def isolated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells that have no score because all their neighbours are empty."""
    return neighbors.isolated_cells(_load_neighborhood_totals(spark, data_dir))


def relative_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all the relative density scores used to rank hotspots."""
    return _load_cell_scores(spark, data_dir).select("cell_id", "score")


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring cells, with the three components of each score."""
    return ranking.top_cells(_load_cell_scores(spark, data_dir))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 cells that are densest relative to their neighbours."""
    return ranking.hotspots(_read_points(spark, data_dir)).select(*_RANKING_COLUMNS)


def neighbor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hotspot and scored neighbour."""
    neighbor_pairs = ranking.hotspot_surroundings(_read_points(spark, data_dir))
    return neighbor_pairs.select("cell_id", "neighbor_id", "neighbor_score")


def collect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hotspot with its neighbours' scores at full precision."""
    return ranking.collect_neighbors(neighbor_scores(spark, data_dir)).drop("neighbors")


def hotspot_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hotspot with its neighbours' scores to four decimal places."""
    return ranking.hotspot_neighbors(_read_points(spark, data_dir))


def hotspots_fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots at full resolution, where each of 100 million locations is a cell."""
    return ranking.hotspots(_read_points(spark, data_dir), Grid(cell_size=1)).select(
        *_RANKING_COLUMNS
    )


def hotspots_by_cell_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots at five cell sizes to show their sensitivity to grid resolution."""
    return ranking.hotspots_by_cell_size(_read_points(spark, data_dir)).select(
        "cell_size", *_RANKING_COLUMNS
    )


def hotspots_wide_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hotspots with a neighbourhood radius of five cells to also detect wide hotspots."""
    hotspots_df = ranking.hotspots(_read_points(spark, data_dir), radius=5)
    return hotspots_df.select(
        "cell_id", "place", "point_count", "neighbor_count", "score"
    )


def hotspots_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring cells in each of 100 map blocks."""
    hotspots_df = ranking.hotspots_per_block(_read_points(spark, data_dir))
    return hotspots_df.select("block_id", "cell_id", "place", "score")


def hotspot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hotspot's point distribution to distinguish clusters from repeated locations."""
    return ranking.hotspot_profiles(_read_points(spark, data_dir))


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhoods with a statistically significant excess of points."""
    return ranking.hotspot_significance(cell_counts(spark, data_dir))


def daily_hotspots(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the daily hotspot ranking table and return its contents."""
    table = DailyHotspotTable(spark, get_path_or_scratch(spark, store))
    table.backfill(_read_points(spark, data_dir))
    return table.read()


def hotspot_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cell's days in the daily top 100 to separate persistent and transient hotspots."""
    return timeline.hotspot_persistence(_read_points(spark, data_dir))


def cell_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with a surge in activity, with each surge's start and end dates."""
    return surges.cell_surges(_read_points(spark, data_dir))


def density_pyramid(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store cell counts at seven zoom levels for a heat map and return the stored table."""
    return store_density_pyramid(
        _read_points(spark, data_dir), get_path_or_scratch(spark, store)
    )


def smoothed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the cell counts with ten iterations of diffusion to neighbouring cells."""
    return maps.smoothed_density(cell_counts(spark, data_dir))


def dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cells that each have at least twice the mean count."""
    return regions.dense_regions(cell_counts(spark, data_dir))


def density_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each occupied cell to a local density peak by hill climbing."""
    return regions.density_basins(cell_counts(spark, data_dir))


def location_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points within distance 5 of each occupied location."""
    return locations.location_density(_load_location_counts(spark, data_dir))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the occupied locations with DBSCAN, labelling each as core, border or noise."""
    return locations.location_clusters(_load_location_counts(spark, data_dir))


def location_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's density with that of its five nearest neighbours to find outliers."""
    return outliers.location_outliers(_load_location_counts(spark, data_dir))


def sampled_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a preview map of 100 by 100 cells from a 10% sample of the points."""
    return sampling.sampled_cell_counts(
        _read_points(spark, data_dir), Grid(cell_size=100)
    )


def sample_points_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five weighted points per cell for plotting."""
    return sampling.sample_points_per_cell(_read_points(spark, data_dir))


def uniform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cell counts with a baseline of the same number of uniformly generated points."""
    return sampling.uniform_baseline(_read_points(spark, data_dir))


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _load_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.location_counts(_read_points(spark, data_dir))


def _load_neighborhood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighborhood_totals(cell_counts(spark, data_dir))


def _load_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_cells(cell_counts(spark, data_dir))
