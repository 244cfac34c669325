import random
from collections import Counter, defaultdict
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallygrid import Grid
from tallygrid.operators.spatial import (
    cells,
    locations,
    maps,
    neighbors,
    ranking,
    regions,
)
from tallygrid.queries import spatial as spatial_queries
from tallygrid.queries.spatial_sql import NEIGHBOR_SCORES
from tests.helpers import (
    create_points_df,
    collect_sorted_rows,
    get_shuffle_write_bytes,
    fetch_sql_rows,
)
from tests.samples import POINTS

# Tall grids span several bands; the last two are a single column and a single row.
EDGE_CASE_GRIDS = [Grid(14, 140, 2), Grid(1, 50, 1), Grid(60, 3, 3)]


@pytest.fixture(scope="module")
def sample_scores(spark):
    return ranking.score_cells(cells.cell_counts(create_points_df(spark, POINTS)))


def create_counts_df(spark, counts):
    return spark.createDataFrame(
        list(counts.items()), "cell_id BIGINT, point_count BIGINT"
    )


def random_counts(grid, max_count=4):
    rng = random.Random(grid.height)
    occupied_cells = rng.sample(range(1, grid.cell_count + 1), grid.cell_count // 4)
    return Counter({cell: rng.randint(1, max_count) for cell in occupied_cells})


def get_neighbor_cells(grid, cell, radius=1):
    row, col = divmod(cell - 1, grid.cols)
    return [
        r * grid.cols + c + 1
        for r, c in product(range(grid.rows), range(grid.cols))
        if 0 < max(abs(r - row), abs(c - col)) <= radius
    ]


@pytest.mark.parametrize("sizes", [(0, 10, 5), (10, 10, 0), (10, 12, 5), (-10, 10, 5)])
def test_grid_rejects_invalid_dimensions(sizes):
    with pytest.raises(ValueError, match="must be"):
        Grid(*sizes)


def test_zoom_levels_must_nest(spark):
    with pytest.raises(ValueError, match="size 20 do not nest in size 50"):
        maps.density_pyramid(create_points_df(spark, POINTS), cell_sizes=[10, 20, 50])


def test_cells_are_numbered_from_top_left(spark):
    expected = {
        (1, 10_000): 1,
        (20, 9981): 1,
        (21, 9981): 2,
        (20, 9980): 501,
        (20.9, 9980.9): 501,
        (10_000.5, 10_000): 500,
        (1, 1): 249_501,
        (10_000, 1): 250_000,
    }
    assigned_df = cells.assign_cells(create_points_df(spark, expected), strict=True)
    assert [row.cell_id for row in assigned_df.collect()] == list(expected.values())


@pytest.mark.parametrize("x", [0.5, 10_001.0, -1.0, 3e9, nan, inf, None])
def test_out_of_bounds_point_is_dropped_or_raises_in_strict_mode(spark, x):
    points_df = spark.createDataFrame([(x, 5.0), (5.0, 5.0)], "x FLOAT, y FLOAT")
    assert cells.assign_cells(points_df).count() == 1
    with pytest.raises(SparkRuntimeException, match="point off the grid"):
        cells.assign_cells(points_df, strict=True).count()


def test_ranking_excludes_isolated_cells_and_allows_empty_cells(sample_scores):
    assert sample_scores.count() == 38
    assert ranking.top_cells(sample_scores, k=5).collect() == [
        (249_001, 2, 4, 5, 2.5, 1),
        (249_002, 1, 5, 8, 1.6, 2),
        (249_501, 2, 4, 3, 1.5, 3),
        (249_502, 1, 5, 5, 1.0, 4),
        (2, 0, 1, 5, 0.0, 5),
    ]


@pytest.mark.parametrize(
    ("cutoff", "pair_count", "report"),
    [
        (None, 106, "{248501:0.0};{248502:0.0};{249002:1.6};{249501:1.5};{249502:1.0}"),
        (24_950, 78, "{248501:0.0};{248502:0.0};{249002:1.6}"),
    ],
)
def test_neighbor_reports(sample_scores, cutoff, pair_count, report):
    top_df = ranking.top_cells(sample_scores)
    pairs_df = ranking.neighbor_scores(top_df, sample_scores, south_cutoff=cutoff)
    rows_by_cell = {
        row.cell_id: row for row in ranking.collect_neighbors(pairs_df).collect()
    }
    assert len(rows_by_cell) == 38
    assert sum(len(row.neighbors) for row in rows_by_cell.values()) == pair_count
    assert rows_by_cell[249_001].report == report


def test_south_cutoff_is_inclusive(spark):
    pairs_df = neighbors.expand_neighbors(
        spark.range(24_949, 24_951).toDF("cell_id"), Grid(), 24_950
    )
    assert collect_sorted_rows(pairs_df.groupBy("cell_id").count()) == [
        (24_949, 8),
        (24_950, 5),
    ]


def test_neighbor_reports_preserve_score_precision(spark, data_dir):
    parsed_scores = [
        (cell_id, int(neighbor_id), float(score))
        for cell_id, report in collect_sorted_rows(
            spatial_queries.collect_neighbors(spark, data_dir)
        )
        for neighbor_id, score in (
            entry[1:-1].split(":") for entry in report.split(";")
        )
    ]
    assert parsed_scores == fetch_sql_rows(data_dir, NEIGHBOR_SCORES)


@pytest.mark.parametrize("grid", EDGE_CASE_GRIDS)
@pytest.mark.parametrize("radius", [1, 2, 7])
def test_scores_match_brute_force(spark, grid, radius):
    counts, expected = random_counts(grid), []
    for cell in range(1, grid.cell_count + 1):
        neighbor_cells = get_neighbor_cells(grid, cell, radius)
        if total := sum(counts[neighbor] for neighbor in neighbor_cells):
            point_count = counts[cell]
            expected.append(
                (
                    cell,
                    point_count,
                    total,
                    len(neighbor_cells),
                    point_count * len(neighbor_cells) / total,
                )
            )
    assert (
        collect_sorted_rows(
            ranking.score_cells(create_counts_df(spark, counts), grid, radius)
        )
        == expected
    )


def test_legacy_scores_match_float32_arithmetic(spark):
    grid = Grid(60, 60, 1)
    totals_df = neighbors.neighborhood_totals(
        create_counts_df(spark, random_counts(grid, 10**8)), grid
    )
    for _, point_count, total, num_neighbors, score in neighbors.relative_density(
        totals_df, grid, float32=True
    ).collect():
        assert score == float(
            np.float32(point_count) / (np.float32(total) / np.float32(num_neighbors))
        )


def test_uniform_grid_scores_one_and_has_no_significant_hotspots(spark):
    grid = Grid(5, 40, 1)
    counts_df = create_counts_df(spark, dict.fromkeys(range(1, 201), 10**13 + 1))
    assert Counter(
        row.score for row in ranking.score_cells(counts_df, grid).collect()
    ) == {1.0: 200}
    assert ranking.hotspot_significance(counts_df, grid, min_z=0).isEmpty()


@pytest.mark.parametrize("grid", EDGE_CASE_GRIDS)
def test_smoothing_matches_brute_force(spark, grid):
    counts = values = random_counts(grid)
    neighbors_by_cell = {
        cell: get_neighbor_cells(grid, cell) for cell in range(1, grid.cell_count + 1)
    }
    for _ in range(4):
        previous_values = values
        values = defaultdict(float)
        for cell, value in previous_values.items():
            values[cell] += value / 2
            for neighbor in neighbors_by_cell[cell]:
                values[neighbor] += value / 2 / len(neighbors_by_cell[cell])
    smoothed_rows = maps.smoothed_density(
        create_counts_df(spark, counts), grid, steps=4
    ).collect()
    assert len(smoothed_rows) == len(values)
    assert dict(smoothed_rows) == pytest.approx(values, rel=1e-12)


def test_smoothing_preserves_count_on_single_cell_grid(spark):
    assert collect_sorted_rows(
        maps.smoothed_density(create_counts_df(spark, {1: 3}), Grid(5, 5, 5))
    ) == [(1, 3.0)]


def test_dense_regions_connect_diagonally_without_wraparound(spark):
    # Cell 10 ends a row and cell 11 starts the next. The mean count is 1, so cell 50 is not dense.
    counts_df = create_counts_df(spark, {10: 2, 11: 2, 22: 3, 13: 92, 50: 1})
    assert collect_sorted_rows(regions.dense_regions(counts_df, Grid(10, 10, 1))) == [
        (10, 10, 1, 2),
        (11, 11, 3, 97),
        (13, 11, 3, 97),
        (22, 11, 3, 97),
    ]


def test_density_basins_break_ties_by_lowest_cell_id(spark):
    counts_df = create_counts_df(
        spark, {**dict.fromkeys(range(1, 41), 2), 41: 1, 42: 3}
    )
    plateau_rows = [(cell, 1, cell - 1, 80) for cell in range(1, 41)]
    basins_df = regions.density_basins(counts_df, Grid(1, 50, 1))
    assert collect_sorted_rows(basins_df) == [
        *plateau_rows,
        (41, 42, 1, 4),
        (42, 42, 0, 4),
    ]


@pytest.mark.parametrize("radius", [1, 5, 7, 100])
def test_density_matches_brute_force_across_regions(spark, monkeypatch, radius):
    monkeypatch.setattr("tallygrid.operators.spatial.nearby._LOCATIONS_PER_TASK", 100)
    rng = random.Random(radius)
    axis_values = [*range(-8, 8), *range(140, 168), *range(295, 325)]
    counts = Counter(
        (rng.choice(axis_values), rng.choice(axis_values)) for _ in range(1500)
    )
    coordinates = np.array(list(counts))
    weights = np.array(list(counts.values()))
    densities = (
        ((coordinates[:, None] - coordinates) ** 2).sum(axis=2) <= radius**2
    ) @ weights
    rows = [(*location, count) for location, count in counts.items()]
    locations_df = spark.createDataFrame(rows, "x INT, y INT, point_count BIGINT")
    expected = sorted((*row, density) for row, density in zip(rows, densities.tolist()))
    assert (
        collect_sorted_rows(locations.location_density(locations_df, radius))
        == expected
    )


def test_density_skips_null_coordinates_and_counts_duplicate_rows(spark):
    rows = [
        (None, 1, 9),
        (1, None, 9),
        (154, 1, 2),
        (154, 1, 2),
        (156, 1, None),
        (900, 9, None),
    ]
    locations_df = spark.createDataFrame(rows, "x INT, y INT, point_count BIGINT")
    expected = [(154, 1, 2, 8), (156, 1, None, 4), (900, 9, None, None)]
    assert (
        collect_sorted_rows(
            locations.location_density(locations_df.withColumn("task", F.lit("extra")))
        )
        == expected
    )
    assert locations.location_density(locations_df.limit(0)).isEmpty()


def test_density_avoids_per_block_shuffle_amplification(spark):
    locations_df = spark.range(100_000).selectExpr(
        "int(id % 10000 + 1) AS x",
        "int(pmod(hash(id), 10000) + 1) AS y",
        "1L AS point_count",
    )
    initial_bytes = get_shuffle_write_bytes(spark)
    locations_df.repartition("x", "y").write.format("noop").mode("append").save()
    single_shuffle_bytes = get_shuffle_write_bytes(spark) - initial_bytes
    locations.location_density(locations_df).write.format("noop").mode("append").save()
    assert (
        get_shuffle_write_bytes(spark) - initial_bytes - single_shuffle_bytes
        < 3 * single_shuffle_bytes
    )


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_clusters_match_brute_force(spark, radius):
    rng = random.Random(radius)
    grid_size = 18 * radius
    points = [
        (rng.randint(1, grid_size), rng.randint(1, grid_size)) for _ in range(300)
    ]
    counts = Counter(points)
    neighborhoods = {
        (x, y): [(a, b) for a, b in counts if (x - a) ** 2 + (y - b) ** 2 <= radius**2]
        for x, y in counts
    }
    core_labels = {
        p: grid_size * (grid_size - p[1]) + p[0]
        for p in counts
        if sum(map(counts.get, neighborhoods[p])) >= 5
    }

    def get_min_label(point):
        return min(
            (
                core_labels[neighbor]
                for neighbor in neighborhoods[point]
                if neighbor in core_labels
            ),
            default=None,
        )

    while (
        propagated_labels := {point: get_min_label(point) for point in core_labels}
    ) != core_labels:
        core_labels = propagated_labels
    expected = [
        (
            *p,
            n,
            "core" if p in core_labels else "border" if get_min_label(p) else "noise",
            get_min_label(p),
        )
        for p, n in sorted(counts.items())
    ]
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    grid = Grid(grid_size, grid_size, 1)
    locations_df = cells.location_counts(create_points_df(spark, points), grid)
    assert (
        collect_sorted_rows(locations.location_clusters(locations_df, grid, radius))
        == expected
    )


def test_hotspots_are_invariant_to_repartitioning_and_duplicating_input(
    spark, awkward_dir
):
    points_df = spark.read.parquet(f"{awkward_dir}/points.parquet")
    duplicated_df = points_df.union(points_df).repartition(13, F.rand(1))
    expected_df, actual_df = (
        ranking.hotspots(df).select("cell_id", "score")
        for df in (points_df, duplicated_df)
    )
    assert expected_df.collect() == actual_df.collect()
