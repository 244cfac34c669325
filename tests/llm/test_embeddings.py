import math
from unittest.mock import patch

import numpy as np
import pytest

from tallygrid.llm import queries, queries_sql
from tallygrid.llm.embeddings import dedup
from tallygrid.llm.embeddings.codes import Quantizer, l2_normalize
from tallygrid.llm.embeddings.dedup import IndexSettings, find_near_duplicate_vectors
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.samples import find_connected_components

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def make_vectors_at_cosine(unit_vectors, cosines, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, n, roots[i], roots[i] == i)
        for i, n in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_estimates_are_unbiased_over_rotations_and_within_error_bounds():
    rng = np.random.default_rng(0)
    centroid, query = l2_normalize(rng.normal(size=(2, 64)))[:, None]
    cosines = np.array([[0.0], [0.5], [0.9]])
    indexed_vectors = make_vectors_at_cosine(np.repeat(query, 3, axis=0), cosines, rng)
    errors, bounds = [], []
    for quantizer in (Quantizer(centroid, seed) for seed in range(400)):
        quantized_query = quantizer.round_queries(query)
        codes = quantizer.encode(indexed_vectors, [0, 0, 0])
        estimate, bound = quantizer.estimate(quantized_query, 0, codes, 3.0)
        errors.append(estimate[0] - cosines[:, 0])
        bounds.append(bound[0])
    assert (
        abs(np.mean(errors, axis=0)) < 4 * np.std(errors, axis=0) / math.sqrt(400)
    ).all()
    assert np.mean(np.abs(errors) > bounds) < 0.005


@pytest.mark.parametrize("length", [63, 64, 256])
def test_error_bounds_retain_threshold_pairs_and_prune_unrelated_pairs(length):
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.normal(size=(1000, length)))
    quantizer = Quantizer.fit(originals, n_cells=1)
    codes = quantizer.encode(
        make_vectors_at_cosine(originals, 0.9, rng), np.zeros(1000, int)
    )
    estimates, bounds = quantizer.estimate(
        quantizer.round_queries(originals), 0, codes, 3.0
    )
    is_candidate = estimates + bounds >= 0.9
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() < 1100


@pytest.mark.parametrize("length", [2, 63, 64, 768])
@pytest.mark.parametrize("confidence", [0.0, 3.0])
def test_shortlist_includes_all_queries_whose_upper_bound_meets_threshold(
    length, confidence
):
    rng = np.random.default_rng(7)
    originals = l2_normalize(rng.normal(size=(1500, length)))
    quantizer = Quantizer.fit(originals, n_cells=1)
    indexed_vectors = make_vectors_at_cosine(
        originals[::10], rng.uniform(0.5, 1, (150, 1)), rng
    )
    operands = (
        quantizer.round_queries(originals),
        0,
        quantizer.encode(indexed_vectors, np.zeros(150, int)),
    )
    upper_bounds = np.add(*quantizer.estimate(*operands, confidence)).max(axis=1)
    for threshold in upper_bounds[::70]:
        assert quantizer.shortlist(*operands, confidence, threshold)[
            upper_bounds >= threshold
        ].all()
    assert quantizer.shortlist(*operands, confidence, 0.9).sum() < 200 or length == 2


def test_query_is_shuffled_once_per_bucket(spark):
    rng = np.random.default_rng(8)
    originals = l2_normalize(rng.normal(size=(800, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.95, rng)])
    edge_case_rows = [(None, vectors[0].tolist()), (1600, None), (1600, [])]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *edge_case_rows], SCHEMA)
    with patch.object(dedup, "map_tiles", wraps=dedup.map_tiles) as map_tiles:
        result = find_near_duplicate_vectors(df, settings=IndexSettings(probes=40))
    unmatched_rows = [(1600, 0, 1600, True)] * 2
    assert collect_sorted_rows(result) == [
        (None, 0, None, True),
        *brute_force_dedup(vectors),
        *unmatched_rows,
    ]
    # Each vector is indexed once and probes all 40 cells, which are grouped into three buckets.
    assert map_tiles.call_args_list[0].args[0].count() == 4 * len(vectors)


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_dense_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(120, 24)))
    cluster = make_vectors_at_cosine(
        np.repeat(originals[:1], 90, axis=0), rng.uniform(0.88, 1, (90, 1)), rng
    )
    chain = [originals[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.91, rng))
    vectors = rng.permutation(
        np.vstack([originals, cluster * 5, *chain, *[cluster[:3]] * 20])
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(df, settings=IndexSettings(tile_rows=16))
    assert collect_sorted_rows(result) == brute_force_dedup(vectors)


def test_buckets_tiled_on_both_sides_count_each_pair_once(spark):
    vectors = np.random.default_rng(9).normal(size=(400, 5))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(
        df, settings=IndexSettings(probes=1, tile_rows=2)
    )
    assert collect_sorted_rows(result) == brute_force_dedup(vectors)


def test_few_probes_give_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    neighbors = make_vectors_at_cosine(
        originals, rng.uniform(0.89, 0.92, (2000, 1)), rng
    )
    vectors = np.vstack([originals, neighbors])
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(
        df, settings=IndexSettings(probes=4, sample_rows=500)
    )
    actual_counts, expected_counts = (
        np.array(rows)[:, 1]
        for rows in (collect_sorted_rows(result), brute_force_dedup(vectors))
    )
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.93 * expected_counts.sum()


def test_finds_all_pairs_in_near_duplicate_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.normal(size=(3, 64)))
    cluster = make_vectors_at_cosine(np.repeat(originals[:1], 1300, axis=0), 0.999, rng)
    vectors = rng.permutation(np.vstack([originals, cluster]))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == brute_force_dedup(
        vectors
    )


def test_finds_borderline_pairs_across_cells_with_one_probe_and_small_sample(spark):
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.normal(size=(500, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.9001, rng)])
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(
        df, settings=IndexSettings(probes=1, sample_rows=40)
    )
    assert collect_sorted_rows(result) == brute_force_dedup(vectors)


@pytest.mark.parametrize("length", [2, 3, 8, 64])
@pytest.mark.parametrize("threshold", [0.1, 0.9, 0.999])
def test_probes_cover_every_similar_pair_in_at_least_one_direction(length, threshold):
    rng = np.random.default_rng(6)
    originals = l2_normalize(rng.normal(size=(600, length)))
    unit_vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals, threshold, rng)]
    )
    quantizer = Quantizer.fit(originals[:200], n_cells=40)
    assigned_cells, probe_mask = quantizer.cells_to_ask(
        unit_vectors, quantizer.radii(unit_vectors), threshold, 1
    )
    is_pair_probed = probe_mask[:, assigned_cells]
    assert (is_pair_probed | is_pair_probed.T)[
        unit_vectors @ unit_vectors.T >= threshold - 1e-12
    ].all()
    assert not probe_mask.all() or threshold < 0.9


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (2, [3.0, 4.0]),
    ]
    rows += [
        (None, [3.0, 4.0]),
        (3, [-3.0, -4.0]),
        (4, [3.0, 4.0, 0.0]),
        (5, [2.0]),
        (6, [7.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS vector", "0 AS kept")
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, settings=IndexSettings(sample_rows=2))
    ) == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((i, 0, i, True) for i in range(10, 22)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_sample_data_matches_reference_sql(spark, sample_dir):
    result = queries.embedding_groups(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.EMBEDDING_GROUPS)
