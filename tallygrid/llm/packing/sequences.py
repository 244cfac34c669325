"""Split tokenized documents into pieces and pack them into sequences."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrid.llm.batches import (
    Columns,
    binary_array,
    chunks,
    document_texts,
    map_batches,
    lengths_to_offsets,
    lengths_to_indices,
)
from tallygrid.llm.packing.planning import Configuration, plan_sequences
from tallygrid.llm.tokenizing import WORD_CACHE_SIZE, broadcast_encoder
from tallygrid.plans.ranking import add_global_row_number
from tallygrid.plans.scratch import write_table


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Pack documents by applying :func:`tokenize_into_pieces`, then :func:`assign_to_sequences`."""
    return assign_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, end_id, capacity), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of up to ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``. Only documents longer than ``capacity`` are
    split, into full pieces plus any remainder. ``token_ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only ``end_id``. Duplicate rows and
    null ``doc_id`` values are preserved.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    load_encoder = broadcast_encoder(
        docs.sparkSession, tokenizer_path, remembered_words
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks(batches, "text", 4 << 20):
            offsets, ids = load_encoder().encode(chunk["text"], end_id)
            doc_idx, piece_idx = lengths_to_indices(-(-np.diff(offsets) // capacity))
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            doc_ids = chunk["doc_id"].take(doc_idx)
            yield doc_ids, piece_idx, piece_idx * capacity, np.diff(
                bounds
            ), binary_array(bounds, ids)

    schema = "doc_id LONG, piece INT, start LONG, length LONG, token_ids BINARY"
    return map_batches(document_texts(docs), tokenize_partition, schema)


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in rows with ``doc_id, piece, length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Only the
    length histogram is collected to the driver. Pieces are ranked by length in a range-partitioned
    sort, which also spreads skewed lengths across partitions, and the n-th piece is assigned to the
    plan's n-th slot. Ties are broken by hash to avoid packing adjacent input rows into the same
    sequence. Empty input returns an empty result.
    """
    staged = write_table(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in staged.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    slots = staged.sparkSession.sparkContext.broadcast(
        Slots.of_plan(plan_sequences(histogram))
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield *batch["row"].flatten(), *slots.value.locate(
                batch["place"].to_numpy() - 1
            )

    sort_keys = ["row.length", F.xxhash64("row.doc_id", "row.piece")]
    ranked = add_global_row_number(staged.select(F.struct("*").alias("row")), sort_keys)
    assignment_schema = StructType.fromDDL("sequence_id LONG, offset LONG")
    return map_batches(
        ranked, assign_slots, StructType([*staged.schema, *assignment_schema])
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Group pieces by ``sequence_id`` into ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class Slots(NamedTuple):
    """A packing plan's slots, sorted by length, with one run per configuration and length."""

    first_slot: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    copies: np.ndarray

    @classmethod
    def of_plan(cls, plan: Counter[Configuration]) -> "Slots":
        """Build slots from a plan, numbering each configuration's sequences consecutively."""
        runs, sequence_id = [], 0
        for configuration, count in plan.items():
            offset = 0
            for length, copies in configuration:
                runs.append((length, sequence_id, offset, copies, count * copies))
                offset += length * copies
            sequence_id += count
        *fields, run_lengths = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(lengths_to_offsets(run_lengths), *fields)

    def locate(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's sequence id and token offset within that sequence."""
        run = self.first_slot.searchsorted(slots, "right") - 1
        sequence, copy = np.divmod(slots - self.first_slot[run], self.copies[run])
        return (
            self.first_sequence[run] + sequence,
            self.first_offset[run] + copy * self.length[run],
        )
