"""Shuffle integer records through Spark in compressed batches.

Shuffling one row per token would take several times the size of the text. Instead, each task sorts
a batch of records by destination shard and emits one packed row per shard. A batch is an int64
matrix with one column per record and one row per field.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallygrid.llm.batches import Columns, map_batches, rows, iter_run_bounds

RECORDS_PER_BATCH = 1 << 19
_MATRIX_HEADER = struct.Struct("<BI")


@dataclass(frozen=True)
class Records:
    """Record matrices produced lazily by applying ``read`` to each partition of ``source``."""

    source: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

    @classmethod
    def of_table(cls, df: DataFrame) -> "Records":
        """Create records from a DataFrame of longs and doubles. Doubles are bit-cast to int64."""

        def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return np.stack(
                [column.to_numpy().view(np.int64) for column in batch.columns]
            )

        return cls(df, lambda batches: coalesce_matrices(map(to_matrix, batches)))

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> "Records":
        """Apply ``func`` to each matrix within the same task."""
        read = self.read
        return Records(self.source, lambda batches: map(func, read(batches)))

    def to_rows(
        self, convert: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the columns that ``convert`` returns for each matrix."""
        read = self.read
        return map_batches(
            self.source, lambda batches: map(convert, read(batches)), schema
        )

    def send(
        self,
        route: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        kind: int = 0,
    ):
        """Pack records by destination shard for :func:`map_shards`.

        ``route`` takes a matrix and returns the shard ids and their corresponding records.
        """

        def pack_by_shard(matrix: np.ndarray) -> Columns:
            shard_ids, records = route(matrix)
            # A secondary sort on the first field significantly improves compression.
            sort_idx = row_keys([shard_ids, records[0]]).argsort()
            shard_ids = shard_ids[sort_idx]
            bounds = list(iter_run_bounds(shard_ids))
            payloads = [
                pack(records.take(sort_idx[start:stop], axis=1))
                for start, stop in bounds
            ]
            return (
                [shard_ids[start] for start, _ in bounds],
                [kind] * len(payloads),
                payloads,
            )

        return self.to_rows(pack_by_shard, "shard INT, kind INT, pack BINARY")


def map_shards(
    packed_dfs: Sequence[DataFrame],
    n_shards: int,
    func: Callable[[Iterator[tuple[int, Iterator[np.ndarray]]]], Iterable[np.ndarray]],
) -> Records:
    """Repartition by shard and apply ``func`` to each, with one task per shard.

    ``func`` receives ``(kind, matrices)`` pairs in ascending order of kind.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, shard_rows in groupby(rows(batches), itemgetter(0)):
            by_kind = groupby(shard_rows, itemgetter(1))
            yield from func(
                (kind, (unpack(row[2]) for row in group)) for kind, group in by_kind
            )

    partitioned_df = reduce(DataFrame.union, packed_dfs).repartitionById(
        n_shards, "shard"
    )
    return Records(
        partitioned_df.sortWithinPartitions("shard", "kind"), process_partition
    )


def coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small matrices into batches of about :data:`RECORDS_PER_BATCH` records."""
    buffer, n_records = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_records += matrix.shape[1]
        if n_records >= RECORDS_PER_BATCH:
            batch = np.hstack(buffer)
            buffer = []
            n_records = 0
            yield batch
    if n_records:
        yield np.hstack(buffer)


def pack(matrix: np.ndarray) -> bytes:
    """Compress each byte plane of each field separately, omitting leading zero bytes."""
    fields = np.ascontiguousarray(matrix, "<i8").view("<u8")
    widths = [
        (max_val.bit_length() + 7) // 8
        for max_val in fields.max(axis=1, initial=0).tolist()
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * fields.shape[1]
    )
    parts = [_MATRIX_HEADER.pack(*fields.shape), bytes(widths)]
    for field, width in zip(fields.view(np.uint8), widths):
        for byte_idx in range(width):
            parts.append(stream.compress(field[byte_idx::8].tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a matrix serialized by :func:`pack`."""
    n_fields, n_records = _MATRIX_HEADER.unpack_from(packed)
    widths = packed[_MATRIX_HEADER.size : _MATRIX_HEADER.size + n_fields]
    body = packed[_MATRIX_HEADER.size + n_fields :]
    decompressed = zstandard.ZstdDecompressor().decompress(body)
    planes = iter(np.frombuffer(decompressed, np.uint8).reshape(sum(widths), n_records))
    matrix = np.zeros((n_fields, n_records), "<i8")
    for field, width in zip(matrix.view(np.uint8), widths):
        for byte_idx in range(width):
            field[byte_idx::8] = next(planes)
    return matrix


def row_keys(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Encode non-negative fields as one integer key per record, preserving order and equality."""
    keys = np.zeros(len(fields[0]), np.int64)
    for field in fields:
        base = int(field.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += field
    return keys


def look_up(
    table: np.ndarray, queries: np.ndarray, default: Sequence[int]
) -> np.ndarray:
    """Match queries on the table's leading fields; return the remaining fields or ``default``."""
    key_width = len(queries)
    n_records = table.shape[1]
    keys = row_keys(np.hstack([table[:key_width], queries]))
    match_idx = pd.Index(keys[:n_records]).get_indexer(keys[n_records:])
    return np.column_stack([table[key_width:], default]).take(match_idx, axis=1)
