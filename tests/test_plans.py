import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallygrid.plans.graphs import connected_components, find_roots
from tallygrid.plans.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, salted_join
from tallygrid.plans.ranking import add_global_row_number, top_k
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import (
    materialize,
    materialize_iteration,
    create_scratch_folder,
)
from tests.helpers import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(num_rows):
    """Generate (key, position, amount) rows with one hot key and some null keys."""
    rng = random.Random(num_rows)
    keys = ["hot"] * 12 + [None, None, "a", "b", "c", "z"]
    return [
        (rng.choice(keys), i, rng.randrange(-3, 9))
        for i in rng.sample(range(10**6), num_rows)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(rows, "key STRING, position INT, amount INT")


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_per_group(spark, k):
    rows = generate_skewed_rows(3000)
    ranks = Counter()
    expected = set()
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        ranks[row[0]] += 1
        if ranks[row[0]] <= k:
            expected.add((*row, ranks[row[0]]))
    top_df = top_k(
        create_df(spark, rows), k, [F.desc("amount"), "position"], by=["key"]
    )
    assert Counter(collect_sorted_rows(top_df)) == Counter(expected)


def test_top_k_returns_all_rows_when_fewer_than_k_and_rejects_zero(spark):
    assert collect_sorted_rows(top_k(spark.range(2), 5, [F.desc("id")])) == [
        (0, 2),
        (1, 1),
    ]
    with pytest.raises(ValueError, match="k must be positive"):
        top_k(spark.range(2), 0, ["id"])


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_global_row_numbers_follow_sort_order_across_partitions(spark, count):
    rows = generate_skewed_rows(count)
    numbered_df = add_global_row_number(
        create_df(spark, rows), [F.desc("amount"), "position"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, by):
    rows = generate_skewed_rows(2000)
    group_totals = Counter()
    cumulative_sums = {}
    for row in sorted(rows, key=lambda row: row[1]):
        group_totals[row[: len(by)]] += row[2]
        cumulative_sums[row] = group_totals[row[: len(by)]]
    result_df = running_totals(
        create_df(spark, rows), {"sum": F.col("amount")}, ["position"], by
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (*r, cumulative_sums[r], group_totals[r[: len(by)]]) for r in rows
    )
    assert result_df.filter("key = 'hot'").rdd.glom().filter(bool).count() > 1


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_salted_join_matches_inner_join_and_reduces_skew(spark):
    skewed_df = create_df(spark, generate_skewed_rows(2000))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], ["key", "n"]
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", rows_per_salt=50)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < joined_df.count() / 2


def test_broadcast_hint_applies_only_within_row_limit(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, BROADCAST_ROW_LIMIT) is not df
    assert broadcast_if_small(df, BROADCAST_ROW_LIMIT + 1) is df


def test_connected_components_match_flood_fill(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(3000)),
        *pairwise(rng.sample(range(10_000, 10_500), 500)),
        *((29_999, leaf) for leaf in range(20_000, 20_500)),
        *(
            (rng.randrange(30_000, 31_000), rng.randrange(30_000, 31_000))
            for _ in range(600)
        ),
        *((5, 5), (-1, -1), (2, 1), (1, 2)),
    ]
    neighbors, roots = defaultdict(set), {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(neighbors):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier.extend(neighbors[node])
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_find_roots_resolves_long_parent_chains(spark):
    chain = [(node, min(node + 1, 1500)) for node in range(1501)]
    parents_df = spark.createDataFrame(
        [*chain, (-1, -1), (-2, -1), (-3, 700)], ["node", "parent"]
    )
    roots_df = find_roots(parents_df, "node", "parent").drop("parent")
    expected_off_chain = [(-3, 1500, 801), (-2, -1, 1), (-1, -1, 0)]
    assert collect_sorted_rows(roots_df) == expected_off_chain + [
        (node, 1500, 1500 - node) for node in range(1501)
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 10
    assert create_scratch_folder(spark, "trial").startswith(f"file:{checkpoint_dir}/")
    assert create_scratch_folder(spark, "trial") != create_scratch_folder(
        spark, "trial"
    )


def test_size_estimates_stay_bounded_in_iterative_self_joins(spark, capsys):
    df = spark.range(100)
    for iteration in range(1, 9):
        df = materialize_iteration(df.join(df, "id"), iteration)
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert df.count() == 100


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=mock_context, conf={}), "trial"
        )
