import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallygrid.llm.queries import WORD_TOKENIZER, token_file_digests
from tallygrid.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from tallygrid.llm.token_files import read_token_files, write_token_files
from tallygrid.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
)

TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_reference_bytes(text):
    ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def make_small_token_file(id_bytes=2):
    stream = io.BytesIO()
    writer = SeekableWriter(stream, id_bytes)
    for doc_id, ids in [(3, [1, 2, 3]), (8, [256**id_bytes - 1] * 500), (None, [7])]:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_for_any_text(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    latin_text = st.text(
        st.characters(max_codepoint=0x17F) | st.sampled_from(" .,!'sA")
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | latin_text | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1
        )
    )
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode(pa.array(texts), end_id=9)
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 9] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_file_is_seekable_and_zstandard_compatible(id_bytes):
    content = make_small_token_file(id_bytes)
    max_id = 256**id_bytes - 1
    reader = SeekableReader(io.BytesIO(content), len(content))
    assert (reader.doc_ids, reader.token_offsets.tolist()) == (
        [3, 8, None],
        [0, 3, 503, 504],
    )
    assert [reader.ids(frame).tolist() for frame in (2, 0)] == [[7], [1, 2, 3]]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == [
        1,
        2,
        3,
        *[max_id] * 500,
        7,
    ]


def test_corrupt_file_never_returns_wrong_ids():
    def read_file(content):
        reader = SeekableReader(io.BytesIO(content), len(content))
        frames = [reader.ids(frame).tolist() for frame in range(3)]
        return reader.doc_ids, reader.token_offsets.tolist(), frames

    # Deliberately corrupt the file: flip a bit in each byte in turn, and truncate at every length.
    original = make_small_token_file()
    flipped = [
        original[:i] + bytes([original[i] ^ 0x10]) + original[i + 1 :]
        for i in range(len(original))
    ]
    for corrupted in [
        *flipped,
        *(original[:length] for length in range(len(original))),
    ]:
        try:
            assert read_file(corrupted) == read_file(original)
        except CorruptFileError:
            continue


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_are_written_in_order_across_files(spark, tmp_path):
    path = str(tmp_path / "a b%20c")
    rows = make_edge_case_rows()
    docs_df = documents(spark, reversed(rows), "file", "start")
    manifest_df = write_token_files(
        docs_df, path, TOKENIZER_PATH, end_id=1, tokens_per_file=300
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    expected = {(doc_id, encode_reference_bytes(text)) for doc_id, text in rows}
    assert {(row.doc_id, bytes(row.token_ids)) for row in stored_rows} == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert manifest_df.count() == len(list(Path(path).glob("*.zst"))) > 3


def test_doc_id_lookup_reads_only_requested_frames(spark, output):
    write_token_files(
        documents(spark, [(n, generate_prose(n)) for n in range(9)]),
        output,
        TOKENIZER_PATH,
        end_id=1,
    )
    # Deliberately corrupt the frame for document 0.
    file = min(Path(output).glob("*.zst"))
    file.write_bytes(bytes(20) + file.read_bytes()[20:])
    result_df = read_token_files(spark, output, doc_ids=[5, 1, 99]).select(
        "doc_id", "token_ids"
    )
    assert collect_sorted_rows(result_df) == [
        (n, encode_reference_bytes(generate_prose(n))) for n in (1, 5)
    ]
    with pytest.raises(PythonException, match="frame 0"):
        read_token_files(spark, output, doc_ids=[0]).collect()


def test_writes_empty_corpus_and_rejects_overwrite(spark, output):
    assert write_token_files(
        documents(spark, []), output, TOKENIZER_PATH, end_id=1
    ).isEmpty()
    assert read_token_files(spark, output).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), output, TOKENIZER_PATH, end_id=1)


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    encoded = [encode_reference_bytes(text) for text in table["text"].to_pylist()]
    lengths = [len(ids) // 4 for ids in encoded]
    columns = table["doc_id"].to_pylist(), accumulate(lengths, initial=0), lengths
    expected = list(zip(*columns, map(zlib.crc32, encoded)))
    assert collect_sorted_rows(token_file_digests(spark, sample_dir)) == expected
