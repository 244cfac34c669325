"""Tests for temporal surge detection and spatial outlier detection."""

import math
import random
from collections import Counter
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from tallygrid.operators.spatial import nearby
from tallygrid.operators.spatial.cells import location_counts
from tallygrid.operators.spatial.outliers import location_outliers
from tallygrid.operators.spatial.surges import cell_surges
from tests.helpers import create_points_df, collect_sorted_rows, get_shuffle_write_bytes


def brute_force_outliers(points, k):
    counts = sorted(Counter(points).items())
    locations = np.array([location for location, _ in counts])
    distances = np.sqrt(((locations[:, None] - locations) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    k_distance = np.sort(distances)[:, k - 1]
    is_neighbor = distances <= k_distance[:, None]
    density = 1 / np.maximum(distances, k_distance).mean(axis=1, where=is_neighbor)
    n_neighbors = is_neighbor.sum(axis=1)
    outlier_factor = is_neighbor @ density / n_neighbors / density
    return np.column_stack(
        [locations, [n for _, n in counts], k_distance, n_neighbors, outlier_factor]
    )


def collect_outliers(spark, points, k=5):
    return collect_sorted_rows(
        location_outliers(location_counts(create_points_df(spark, points)), k)
    )


@pytest.mark.usefixtures("many_partitions")
def test_outlier_factors_match_brute_force_on_skewed_data(spark, monkeypatch):
    # Lower the limit so that early passes use shuffle joins and later passes use broadcast joins.
    monkeypatch.setattr(nearby, "BROADCAST_ROW_LIMIT", 400)
    rng = random.Random(3)
    square = list(product(range(1, 21), repeat=2))
    line = [(x, 700) for x in range(100, 400, 7)]
    scattered = [(rng.randint(1, 3000), rng.randint(1, 3000)) for _ in range(400)]
    points = [*square, *line, *scattered, *[(5, 5)] * 500, (60, 10), (10_000, 10_000)]
    np.testing.assert_allclose(
        collect_outliers(spark, points), brute_force_outliers(points, 5)
    )


def test_dense_cluster_spanning_four_tiles_is_scored_without_shuffling_neighbors(spark):
    points = random.Random(5).sample(list(product(range(440, 590), repeat=2)), 4000)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    np.testing.assert_allclose(
        collect_outliers(spark, points), brute_force_outliers(points, 5)
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 150 * len(points)


def test_outlier_factors_match_brute_force_with_neighbors_beyond_tile_margin(spark):
    rng = random.Random(7)
    points = [(rng.randint(200, 1200), rng.randint(200, 1200)) for _ in range(2000)]
    np.testing.assert_allclose(
        collect_outliers(spark, points), brute_force_outliers(points, 5)
    )


def test_includes_all_neighbors_tied_at_k_distance(spark):
    cross = [(5, 5), (4, 5), (6, 5), (5, 4), (5, 6)]
    assert (5, 5, 1, 1.0, 4, 1.0) in collect_outliers(spark, cross, k=1)


@pytest.mark.parametrize("n_locations, n_rows", [(0, 0), (5, 0), (6, 6)])
def test_outlier_detection_requires_more_than_k_locations(spark, n_locations, n_rows):
    assert (
        len(collect_outliers(spark, [(x + 1, 1) for x in range(n_locations)] * 3))
        == n_rows
    )


def test_surge_ties_are_broken_by_earliest_date(spark):
    def make_rows(x, day, count):
        return [(float(x), 10_000.0, day and datetime(2025, 3, day, 23, 59))] * count

    # All points on March 1 and 9 fall in cell 1; all points on March 4 and 5 fall in cell 2.
    rows = (
        make_rows(1, 1, 50)
        + make_rows(1, 9, 50)
        + make_rows(21, 4, 450)
        + make_rows(21, 5, 450)
        + make_rows(1, None, 99)
    )
    points_df = spark.createDataFrame(rows, "x FLOAT, y FLOAT, seen_at TIMESTAMP_NTZ")
    tied_score = pytest.approx(50 * math.log(50 / 5) + 50 * math.log(50 / 95))
    two_day_score = pytest.approx(900 * math.log(900 / 810))
    assert collect_sorted_rows(cell_surges(points_df)) == [
        (1, date(2025, 3, 1), date(2025, 3, 1), 50, 5.0, tied_score),
        (2, date(2025, 3, 4), date(2025, 3, 5), 900, 810.0, two_day_score),
    ]
