import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallygrid.llm import queries, queries_sql
from tallygrid.llm.minhash import candidates
from tallygrid.llm.minhash.dedup import drop_near_duplicates, find_near_duplicates
from tallygrid.llm.minhash.sketches import (
    Banding,
    Similarity,
    difference_lower_bounds,
    build_parity_map,
)
from tests.helpers import assert_matches_sql, recorded_plans, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_prose,
    word,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Yield copies of a text with 1-5 words replaced, so many pairs are near the threshold."""
    rng = random.Random(seed)
    for _ in range(count):
        words = generate_prose(seed).split()
        for position in rng.sample(range(len(words)), rng.randint(1, 5)):
            words[position] = word(rng)
        yield " ".join(words)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_groups_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tallygrid.plans.joins.BROADCAST_ROW_LIMIT", 0)
    chain = [make_number_text(start, start + 100) for start in range(0, 100, 10)]
    at_threshold = [make_number_text(500, 509), make_number_text(500, 508)]
    below_threshold = [make_number_text(600, 608), make_number_text(600, 607)]
    long_pair = [generate_prose(9, 20_000), generate_prose(9, 19_000).upper()]
    texts = [
        *generate_near_duplicates(0, 150),
        *generate_near_duplicates(1, 8),
        *chain,
        *at_threshold,
        *below_threshold,
        *long_pair,
    ]
    texts += EDGE_CASE_TEXTS * 2 + [generate_prose(2)] * 60
    random.Random(0).shuffle(texts)
    docs_df = documents(spark, enumerate(texts, -5), "kept", "bucket", "root")
    assert collect_sorted_rows(
        find_near_duplicates(docs_df, tile_rows=16)
    ) == brute_force_dedup(enumerate(texts, -5))


def test_second_pass_alone_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(candidates, "_PARTNERS_PER_DIRECTION", 0)
    rows = list(enumerate(generate_near_duplicates(3, 40)))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), tile_rows=4)
    ) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, generate_prose(0))] * 2 + [
        (2, generate_prose(0)),
        (2, generate_prose(1)),
        (3, generate_prose(1) + " more"),
    ]
    rows += [(None, generate_prose(0)), (4, None), (5, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row", "place"))
    expected = [(None, generate_prose(0)), (1, generate_prose(0)), (4, None), (5, None)]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "extra", "extra") for row in expected
    ]


@pytest.mark.parametrize("sample_sets", [1, 10])
def test_groups_and_edge_case_rows_are_independent_of_skew_sample_size(
    spark, monkeypatch, sample_sets
):
    monkeypatch.setattr(candidates, "_SKEW_SAMPLE_SETS", sample_sets)
    rows = [*enumerate([*generate_near_duplicates(4, 30), None, ""])]
    edge_case_rows = [
        (None, rows[0][1]),
        (40, make_number_text(0, 50)),
        (40, make_number_text(100, 150)),
    ]
    edge_case_rows += [(41, make_number_text(100, 151))] * 2
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows + edge_case_rows))
    ) == [
        (None, len(shingles(rows[0][1])), None, True),
        *brute_force_dedup(rows),
        *[(40, 46, 40, True)] * 2,
        *[(41, 47, 40, False)] * 2,
    ]


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)


@pytest.mark.parametrize("shared", [30, 50, 80])
def test_lsh_miss_rate_matches_theoretical_probability(shared):
    starts = range(0, 200_000, 100)
    texts = [
        make_number_text(start, start + size)
        for start in starts
        for size in (100, shared)
    ]
    keys = Banding().half_keys(
        *Similarity(shingle_words=1).hashed_sets(pa.array(texts))
    )
    keys = np.array(keys.to_pylist())
    miss_rate = np.mean((keys[0::2] == keys[1::2]).sum(axis=1) < 2)
    expected = Banding().miss_probability(shared / 100)
    standard_error = np.sqrt(expected * (1 - expected) / len(starts))
    assert miss_rate == pytest.approx(expected, abs=0.001 + 4 * standard_error)


def test_parity_maps_never_overestimate_symmetric_difference():
    texts = [
        make_number_text(start, stop)
        for start in (0, 3, 20)
        for stop in (25, 36, 37, 70, 300)
    ]
    offsets, hashes = Similarity().hashed_sets(pa.array(texts))
    parity_maps = np.array(
        [
            build_parity_map(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ],
        object,
    )
    exact_differences = np.array(
        [[len(shingles(a) ^ shingles(b)) for b in texts] for a in texts]
    )
    assert (
        difference_lower_bounds(parity_maps, parity_maps) <= exact_differences
    ).all()


def test_parity_maps_prune_pair_just_below_threshold():
    offsets, hashes = Similarity(1).hashed_sets(
        pa.array([make_number_text(0, 400), make_number_text(0, 300)])
    )
    parity_maps = np.array(
        [
            build_parity_map(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ],
        object,
    )
    assert not Similarity().allows(
        difference_lower_bounds(parity_maps, parity_maps)[0, 1], 700
    )


def test_sets_with_only_one_common_half_key_do_not_share_a_bucket(spark):
    rows = [(n, bytes([n]), [7, 100 + n // 2, 200 + n]) for n in range(10)]
    rows += [(n, bytes([n]), [8, 9, 10]) for n in range(10, 15)]
    sets_df = spark.createDataFrame(
        rows, "doc_id LONG, fingerprint BINARY, half_keys ARRAY<LONG>"
    )
    buckets_df = (
        candidates.find_bucket_members(sets_df)
        .groupBy("bucket")
        .agg(F.collect_list("doc_id"))
    )
    expected = [*([n, n + 1] for n in range(0, 10, 2)), [10, 11, 12, 13, 14]]
    assert sorted(sorted(ids) for _, ids in buckets_df.collect()) == expected


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_half_keys_are_exploded_and_shuffled_once(spark):
    rows = [(n, bytes([n]), [7, 100 + n // 2, 200 + n]) for n in range(10)]
    sets_df = spark.createDataFrame(
        rows, "doc_id LONG, fingerprint BINARY, half_keys ARRAY<LONG>"
    )
    with recorded_plans(spark) as plans:
        candidates.find_bucket_members(sets_df)
    [plan] = [plan for plan in plans if "posexplode(half_keys" in plan]
    assert "SortMergeJoin" not in plan
    assert re.search(r"hashpartitioning\(key#\w+, salt", plan)


def test_redundant_half_keys_yield_fewer_table_keys_and_same_candidate_pairs(
    spark, monkeypatch
):
    rows = [
        (n, bytes([n]), [n // 3, *range(10 + n // 2, 60, 10), 70 + n % 4])
        for n in range(12)
    ]
    sets_df = spark.createDataFrame(
        rows, "doc_id LONG, fingerprint BINARY, half_keys ARRAY<LONG>"
    )

    def run_candidate_search(sample_sets):
        monkeypatch.setattr(candidates, "_SKEW_SAMPLE_SETS", sample_sets)
        with patch.object(
            candidates, "write_table", wraps=candidates.write_table
        ) as write_table_spy:
            members = candidates.find_bucket_members(sets_df).collect()
        pairs = {
            (a.doc_id, b.doc_id)
            for a in members
            for b in members
            if a.bucket == b.bucket
        }
        return pairs, write_table_spy.call_args_list[0].args[0].count()

    # Keys that repeat in the sample are never treated as redundant, so all table keys are built.
    pairs, unpruned_key_count = run_candidate_search(sample_sets=len(rows))
    assert unpruned_key_count == 28 * len(rows)
    assert run_candidate_search(sample_sets=1) == (pairs, 10 * len(rows))
