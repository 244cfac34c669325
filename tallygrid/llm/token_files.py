"""Store a corpus as a folder of compressed token files with random access to documents.

The files use the :mod:`tallygrid.llm.seekable` format and are sorted by ascending ``doc_id``. The
Parquet table ``manifest`` lists them. It is written last, so a folder without it is incomplete.
Tasks access the folder through Arrow's file systems: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.batches import (
    Columns,
    chunks,
    document_texts,
    map_batches,
    rows,
    iter_run_bounds,
)
from tallygrid.llm.seekable import SeekableReader, SeekableWriter
from tallygrid.llm.tokenizing import Encoder, broadcast_encoder
from tallygrid.plans.running import running_totals
from tallygrid.plans.scratch import write_table
from tallygrid.sources import filesystem

_MANIFEST_SCHEMA = (
    "file STRING, n_documents LONG, n_tokens LONG, first_doc_id LONG, last_doc_id LONG"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 26,
) -> DataFrame:
    """Encode every text, append ``end_id``, write the ids to a new folder and return its manifest.

    Files roll over at the first document boundary at or after ``tokens_per_file`` tokens. A null or
    empty text is encoded as just ``end_id``. All rows are written, including duplicates. Rows with
    the same ``doc_id`` are ordered by text hash, and null ids sort last. Empty input produces an
    empty manifest.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent:
    they write the same bytes.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"end_id must fit 32 unsigned bits, got {end_id}")
    spark = docs.sparkSession
    filesystem.require_absent(spark, path)
    folder = filesystem.qualify_path(spark, path)
    load_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = load_encoder()
        id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        documents = _encode_documents(batches, encoder, end_id)
        for file_idx, first_doc in enumerate(documents):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_idx:06d}.zst"
            remaining_docs = chain([first_doc], documents)
            writer = _write_file(
                f"{folder}/{name}", remaining_docs, id_bytes, tokens_per_file
            )
            non_null_ids = [
                doc_id for doc_id in writer.doc_ids if doc_id is not None
            ] or [None]
            yield [name], [len(writer.doc_ids)], [writer.n_tokens], non_null_ids[
                :1
            ], non_null_ids[-1:]

    sorted_docs = document_texts(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    files = write_table(map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA))
    totals = running_totals(files, {"tokens": F.col("n_tokens")}, order=["file"])
    start = F.col("running_tokens") - F.col("n_tokens")
    return write_table(
        totals.select(*files.columns, start.alias("start")), f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id, start, n_tokens, token_ids``, optionally filtered by ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``token_ids`` holds little-endian
    unsigned 32-bit integers. Files are pruned by their ``doc_id`` range, and only the requested
    frames are decompressed. A corrupt frame fails the read.
    """
    folder = filesystem.qualify_path(spark, path)
    target_ids = None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name, min_id, max_id, file_start in rows(batches):
            if target_ids is None:
                yield from _read_file(f"{folder}/{name}", file_start, None)
            elif min_id is not None:
                ids_in_range = target_ids[
                    target_ids.searchsorted(min_id) : target_ids.searchsorted(
                        max_id, "right"
                    )
                ]
                if len(ids_in_range):
                    yield from _read_file(
                        f"{folder}/{name}", file_start, set(ids_in_range.tolist())
                    )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start LONG").parquet(
        f"{path}/manifest"
    )
    files = manifest.select("file", "first_doc_id", "last_doc_id", "start")
    return map_batches(
        files.repartitionByRange(max(1, files.count()), "file"),
        read_partition,
        "doc_id LONG, start LONG, n_tokens LONG, token_ids BINARY",
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for chunk in chunks(batches, "text", 4 << 20):
        offsets, ids = encoder.encode(chunk["text"], end_id)
        yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _write_file(
    uri: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    id_bytes: int,
    max_tokens: int,
) -> SeekableWriter:
    fs, path = _resolve_uri(uri)
    parent, _, name = path.rpartition("/")
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        writer = SeekableWriter(stream, id_bytes)
        for doc_id, ids in documents:
            writer.add(doc_id, ids)
            if writer.n_tokens >= max_tokens:
                break
        writer.finish()
    fs.move(temp_path, path)
    return writer


def _read_file(
    uri: str, file_start: int, target_ids: set[int] | None
) -> Iterator[Columns]:
    fs, path = _resolve_uri(uri)
    with fs.open_input_file(path) as stream:
        reader = SeekableReader(stream, stream.size())
        frames = np.flatnonzero(
            [target_ids is None or doc_id in target_ids for doc_id in reader.doc_ids]
        )
        starts = reader.token_offsets[frames]
        ends = reader.token_offsets[frames + 1]
        for low, high in iter_run_bounds(starts // _TOKENS_PER_BATCH):
            yield (
                [reader.doc_ids[frame] for frame in frames[low:high]],
                file_start + starts[low:high],
                ends[low:high] - starts[low:high],
                [reader.ids(frame).tobytes() for frame in frames[low:high]],
            )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Hadoop leaves characters such as spaces unescaped, whereas Arrow expects them percent-encoded.
    """
    return FileSystem.from_uri(quote(uri, safe="/:@"))
