import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrid.llm.packing.knapsack import find_best_configurations
from tallygrid.llm.packing.planning import lower_bound, plan_sequences
from tallygrid.llm.packing.sequences import (
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from tallygrid.llm.queries import WORD_TOKENIZER, packed_pieces
from tallygrid.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_rows

TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def pack_without_padding(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert ([piece.offset for piece in sequence], length <= capacity) == (
            offsets,
            True,
        )
    return sequences


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("seed", range(8))
def test_pricing_finds_highest_value_configuration_for_each_longest_piece(seed):
    rng, capacity = np.random.default_rng(seed), 12
    supply = np.zeros(capacity + 1, int)
    prices = np.append(0, rng.random(capacity))
    used_lengths = np.sort(rng.choice(np.arange(1, capacity + 1), 5, replace=False))
    supply[used_lengths] = rng.integers(1, 7, 5)
    best_values = defaultdict(float)
    for copies in map(np.array, product(*(range(supply[n] + 1) for n in used_lengths))):
        if 0 < copies @ used_lengths <= capacity:
            longest = used_lengths[copies > 0].max()
            best_values[longest] = max(
                best_values[longest], copies @ prices[used_lengths]
            )
    lengths, copies = find_best_configurations(supply, prices, capacity)
    assert (prices[lengths] * copies).sum(axis=1) == pytest.approx(
        [best_values[n] for n in used_lengths]
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11 + 1]), min_size=1, max_size=24
    )
)
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    planned_counts = Counter()
    plan = plan_sequences(demand)
    for configuration, count in plan.items():
        assert sum(length * copies for length, copies in configuration) <= len(counts)
        planned_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert [planned_counts[length] for length in range(len(demand))] == demand.tolist()
    assert plan.total() >= lower_bound(demand)


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 200), (20, 130), (50, 100), (5, 40)]
)
def test_plan_is_no_worse_than_best_fit_decreasing(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 1500)
    plan = plan_sequences(np.bincount(lengths, minlength=201))
    assert plan.total() <= best_fit_decreasing(lengths.tolist(), 200)


def test_plan_is_optimal_for_best_fit_decreasing_worst_case():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert best_fit_decreasing(lengths, 100) == 110
    assert plan_sequences(np.bincount(lengths, minlength=101)).total() == 90


@pytest.mark.usefixtures("many_partitions")
def test_packing_preserves_pieces_for_edge_case_rows_and_skewed_lengths(spark):
    rows = [
        *make_edge_case_rows(),
        (60, "a " * 63),
        (61, "a " * 64),
        *((n, "a b c") for n in range(100, 900)),
    ]
    packed_df = pack_documents(
        documents(spark, rows, "length", "offset"),
        TOKENIZER_PATH,
        end_id=0,
        capacity=64,
    )
    pieces = packed_df.collect()
    actual = Counter((*piece[:4], bytes(piece.token_ids)) for piece in pieces)
    assert actual == Counter(expected_pieces(rows, 64))
    sequences = pack_without_padding(pieces, 64)
    assembled = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        n: b"".join(p.token_ids for p in sequence) for n, sequence in sequences.items()
    }


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, end_id=0).isEmpty()
    with pytest.raises(ValueError, match="no length between"):
        assign_to_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = expected_pieces(zip(table["doc_id"], table["text"]), 2048)
    pieces = packed_pieces(spark, sample_dir).collect()
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        len(pack_without_padding(pieces, 2048))
        <= sum(p.length for p in pieces) // 2048 + 2
    )
