import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallygrid.llm.merge_dropout import (
    decode_pieces,
    encode_pieces,
    is_skipped,
    load_model,
)
from tallygrid.llm.queries import PIECE_MODEL, dropout_pieces
from tallygrid.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
)

TOKENIZER_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The last three texts are each a single segment, long enough to exercise the heap-based merge.
TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    generate_prose(0),
    "a" * 99,
    " " * 70,
    "international" * 9,
]


def encode(texts, dropout, key=0):
    model = load_model(REFERENCE_TOKENIZER.serialized_model_proto())
    keys = np.full(len(texts), key)
    return model.encode(pa.array(texts, pa.string()), keys, dropout)


def reference_encode(text, dropout, key):
    """Encode with naive BPE-dropout, rescanning the whole text for merges at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", SPACE_MARK)))
    skipped_merges = set()
    while candidates := [
        (
            -REFERENCE_TOKENIZER.get_score(REFERENCE_TOKENIZER[left + right]),
            i,
            (position, left, right),
        )
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if REFERENCE_TOKENIZER[left + right] > 258
        and (position, left, right) not in skipped_merges
    ]:
        _, i, (position, left, right) = min(candidates)
        if is_skipped(
            *np.array(
                [
                    [key + position],
                    [REFERENCE_TOKENIZER[left]],
                    [REFERENCE_TOKENIZER[right]],
                ]
            ),
            dropout,
        )[0]:
            skipped_merges.add((position, left, right))
        else:
            symbols[i : i + 2] = [(position, left + right)]
    symbol_pieces = (
        [s] if REFERENCE_TOKENIZER[s] else [f"<0x{b:02X}>" for b in s.encode()]
        for _, s in symbols
    )
    return [REFERENCE_TOKENIZER[piece] for pieces in symbol_pieces for piece in pieces]


def test_ids_match_sentencepiece_without_dropout():
    texts = [
        text for text in ["", *TEXTS, generate_prose(1, 5000)] if SPACE_MARK not in text
    ]
    assert encode(texts, 0).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_encoder(dropout):
    texts = [text for text in TEXTS if SPACE_MARK not in text]
    expected = [reference_encode(text, dropout, 77) for text in texts]
    assert encode(texts, dropout, 77).to_pylist() == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1), st.floats(0, 1))
def test_any_segmentation_decodes_to_original_text(texts, dropout):
    decoded = load_model(REFERENCE_TOKENIZER.serialized_model_proto()).decode(
        encode(texts, dropout)
    )
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_higher_dropout_yields_more_pieces_decodable_by_sentencepiece():
    encodings = [
        encode([generate_prose(0)], dropout)[0].as_py() for dropout in (0, 0.2, 0.6, 1)
    ]
    assert sorted({len(ids) for ids in encodings}) == [len(ids) for ids in encodings]
    assert set(REFERENCE_TOKENIZER.decode(encodings)) == {generate_prose(0)}


def test_edge_case_rows_round_trip_and_ids_depend_on_seed_not_partitioning(spark):
    docs_df = documents(spark, make_edge_case_rows(), "key", "piece_ids", "decoded")
    baseline = collect_sorted_rows(
        decode_pieces(encode_pieces(docs_df, TOKENIZER_PATH), TOKENIZER_PATH)
    )
    assert [(row[0], row[3]) for row in baseline] == collect_sorted_rows(
        docs_df.select("doc_id", "text").fillna("")
    )
    assert collect_sorted_rows(
        encode_pieces(docs_df.repartition(5), TOKENIZER_PATH)
    ) == [row[:3] for row in baseline]
    assert collect_sorted_rows(encode_pieces(docs_df, TOKENIZER_PATH, seed=1)) != [
        row[:3] for row in baseline
    ]


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark):
    id_lists = [
        None,
        [1, None, REFERENCE_TOKENIZER["a"], 2],
        [REFERENCE_TOKENIZER["<0xFF>"]],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "n INT, piece_ids ARRAY<INT>"
    )
    decoded = [
        row[2] for row in collect_sorted_rows(decode_pieces(encoded_df, TOKENIZER_PATH))
    ]
    assert decoded == ["", "a", "\N{REPLACEMENT CHARACTER}"]


def test_handles_empty_input_and_rejects_invalid_dropout(spark):
    assert encode_pieces(documents(spark, []), TOKENIZER_PATH).isEmpty()
    with pytest.raises(ValueError, match="dropout"):
        encode_pieces(documents(spark, []), TOKENIZER_PATH, dropout=2)


def test_sample_round_trips_without_shuffle(spark, sample_dir):
    result_df = dropout_pieces(spark, sample_dir).select("round_trip")
    assert set(collect_sorted_rows(result_df)) == {(True,)}
    assert "Exchange" not in get_executed_plan(result_df)
