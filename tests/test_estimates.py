"""Tests that sketches and samples stay within their error bounds relative to exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallygrid import Grid
from tallygrid.operators.spatial.sampling import sample_points_per_cell
from tallygrid.operators.text.sketches import approx_frequent_words, vocabulary_sketches
from tallygrid.queries import (
    spatial,
    spatial_sql,
    text,
    text_sql,
    transactions,
    transactions_sql,
)
from tallygrid.sources.points import generate_points
from tallygrid.sources.tables import read_table
from tests.helpers import create_points_df, collect_sorted_rows, fetch_sql_rows


def words_per_file(data_dir):
    counts_by_file = defaultdict(Counter, {None: Counter()})
    for name, word, count in fetch_sql_rows(data_dir, text_sql.WORD_COUNTS_PER_FILE):
        if word:
            counts_by_file[name][word] = count
            counts_by_file[None][word] += count
    return counts_by_file


def fetch_valid_points(data_dir):
    return [(x, y) for x, y, _ in fetch_sql_rows(data_dir, spatial_sql.VALID_POINTS)]


def cell_of(point, size=20):
    return 10_000 // size * ((10_000 - point[1]) // size) + (point[0] - 1) // size + 1


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_frequent_words(rows, exact_counts):
    total = exact_counts.total()
    assert {w for w, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for word, estimate, total_words in rows:
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 4000
        assert total_words == total


def test_vocabulary_estimates(spark, data_dir):
    expected = {
        name: (c.total(), approx_count(len(c)))
        for name, c in words_per_file(data_dir).items()
    }
    rows = collect_sorted_rows(text.approx_vocabulary_size(spark, data_dir))
    assert len(rows) == len(expected)
    assert {row[0]: row[1:] for row in rows} == expected


def test_sketch_size_is_bounded_for_large_vocabulary(spark):
    lines_df = spark.range(500_000).selectExpr("'a' AS file_name", "string(id) AS line")
    assert len(vocabulary_sketches(lines_df).first().sketch) < 17_000


def test_frequent_words(spark, data_dir):
    rows = collect_sorted_rows(text.approx_frequent_words(spark, data_dir))
    assert_frequent_words(rows, words_per_file(data_dir)[None])


@pytest.mark.parametrize("tasks", [1, 40])
def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, tasks):
    row_id = F.col("id")
    word = F.when(row_id % 1000 == 0, "enough").when(row_id % 2002 == 1, "too-rare")
    lines_df = spark.range(600_000, numPartitions=tasks).select(
        word.otherwise(F.hex(row_id))
    )
    exact_counts = Counter(lines_df.toArrow()[0].to_pylist())
    assert_frequent_words(
        collect_sorted_rows(approx_frequent_words(lines_df.toDF("line"))), exact_counts
    )


def test_quantile_estimates_are_within_half_a_percentile(spark, data_dir):
    groups = defaultdict(list)
    for n_items, total in fetch_sql_rows(data_dir, transactions_sql.FINITE_TOTALS):
        groups[n_items].append(total)
    rows = collect_sorted_rows(transactions.approx_basket_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (g, p) for g in groups for p in (10, 25, 50, 75, 90, 99)
    ]
    for n_items, pct, n, estimate in rows:
        lower_rank = bisect_left(groups[n_items], estimate)
        upper_rank = bisect_right(groups[n_items], estimate)
        assert n == len(groups[n_items])
        assert lower_rank < upper_rank
        assert lower_rank <= n * (pct + 0.5) / 100
        assert upper_rank >= n * (pct - 0.5) / 100


def test_active_customer_estimates(spark, data_dir):
    customers_by_day = defaultdict(list)
    for day, customer in fetch_sql_rows(data_dir, transactions_sql.DATED_BUYERS):
        customers_by_day[day].append(customer)

    def rolling_distinct_count(last_day, days):
        return approx_count(
            len(
                {
                    c
                    for n in range(days)
                    for c in customers_by_day.get(last_day - timedelta(n), [])
                }
            )
        )

    expected = [
        (day, len(ids), rolling_distinct_count(day, 1), rolling_distinct_count(day, 7))
        for day, ids in customers_by_day.items()
    ]
    assert (
        collect_sorted_rows(transactions.approx_active_customers(spark, data_dir))
        == expected
    )


def test_sampled_counts_cover_every_cell_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        cell_of(point, 100) for point in fetch_valid_points(data_dir)
    )
    rows = collect_sorted_rows(spatial.sampled_cell_counts(spark, data_dir))
    assert [cell for cell, _ in rows] == list(range(1, 10_001))
    totals = (exact_counts.total(), sum(estimate for _, estimate in rows))
    for n, estimate in [
        *((exact_counts[cell], estimate) for cell, estimate in rows),
        totals,
    ]:
        assert estimate in range(0, 10 * n + 1, 10)
        assert abs(estimate - n) <= 20 * math.sqrt(n) + 40


def test_sample_is_subset_of_input_and_weights_preserve_cell_counts(spark, data_dir):
    points = fetch_valid_points(data_dir)
    rows = collect_sorted_rows(spatial.sample_points_per_cell(spark, data_dir))
    assert Counter(row[2:4] for row in rows) <= Counter(points)
    assert all(cell_of(row[2:4]) == row[0] for row in rows)
    assert [(cell, draw, weight) for cell, draw, _, _, weight in rows] == [
        (cell, draw + 1, n / min(n, 5))
        for cell, n in sorted(Counter(map(cell_of, points)).items())
        for draw in range(min(n, 5))
    ]


def test_sampling_is_uniform_within_each_cell(spark):
    offsets = [1] * 10 + list(range(2, 12))
    points_df = create_points_df(
        spark, [(20 * col + x, 1) for x in offsets for col in range(500)]
    )
    sample_counts = Counter(
        row.x % 20 for row in sample_points_per_cell(points_df).collect()
    )
    assert sample_counts == pytest.approx(
        {o: 125 * offsets.count(o) for o in offsets}, rel=0.08, abs=40
    )


@pytest.mark.parametrize("shortlist", [0.5, None])
def test_candidate_prefilter_does_not_change_sample(spark, awkward_dir, shortlist):
    points_df = read_table(spark, awkward_dir, "points")
    unfiltered_sample = collect_sorted_rows(
        sample_points_per_cell(points_df, shortlist=math.inf)
    )
    assert (
        collect_sorted_rows(sample_points_per_cell(points_df, shortlist=shortlist))
        == unfiltered_sample
    )


def test_sampling_supports_grid_too_large_to_broadcast(spark):
    sample_df = sample_points_per_cell(
        create_points_df(spark, [(1, 10_000)] * 3), Grid(cell_size=1), 2
    )
    assert collect_sorted_rows(sample_df) == [
        (1, 1, 1, 10_000, 1.5),
        (1, 2, 1, 10_000, 1.5),
    ]


def test_uniform_baseline_generates_as_many_points_as_observed(spark, data_dir):
    observed = Counter(map(cell_of, fetch_valid_points(data_dir)))
    uniform = Counter(map(cell_of, generate_points(spark, observed.total()).collect()))
    expected = [
        (cell, observed[cell], uniform[cell]) for cell in sorted(observed | uniform)
    ]
    assert collect_sorted_rows(spatial.uniform_baseline(spark, data_dir)) == expected
