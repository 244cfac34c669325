"""SentencePiece byte-pair encoding (BPE) with seeded merge dropout and lossless decoding.

Encoding starts from single characters. A priority queue holds every adjacent symbol pair that forms
a piece, ordered by highest score and then leftmost position. Each popped candidate is either
merged, which enqueues the two new pairs, or dropped, as in Provilkov et al., "BPE-Dropout" (2020).
The decision comes from a hash of the seed, the document and the candidate, so segmentation is
deterministic regardless of partitioning or task retries.
"""

import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallygrid.llm.batches import (
    chunks,
    document_texts,
    list_array,
    map_batches,
    map_column,
    lengths_to_offsets,
)
from tallygrid.llm.hashing import hash_rows

_SPACE_MARK = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max
_TOMBSTONE = -1
# Segments up to this length are merged in vectorized batches; longer ones each use a heap.
_MAX_VECTORIZED_LENGTH = 48
_PROBE_TEXT = "  Ｔhe ﬁrst\tprobe,  reconsidered internationally: é 12 "


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each document, skipping each merge with probability ``dropout``.

    Returns ``doc_id, text, piece_ids`` for every row. Without dropout the ids match SentencePiece,
    except that a literal U+2581 is encoded as bytes so that it does not decode to a space. Null
    text is treated as empty and produces no ids. Rows with the same ``doc_id`` (including null) and
    text get the same ids, so vary ``seed`` per epoch.

    Requires a BPE model with byte fallback and no text normalization.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, got {dropout}")
    model = _broadcast_model(docs, model_path)

    def encode(batches):
        for chunk in chunks(batches, "text"):
            ids = load_model(model.value).encode(
                chunk["text"], chunk["key"].to_numpy(), dropout
            )
            yield chunk["doc_id"], chunk["text"], ids

    keyed = document_texts(docs).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    return map_batches(keyed, encode, "doc_id LONG, text STRING, piece_ids ARRAY<INT>")


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` to text, adding or replacing the ``decoded`` column.

    Null arrays, null ids and control pieces produce no text. Invalid UTF-8 bytes become U+FFFD.
    """
    model = _broadcast_model(encoded_df, model_path)
    ids_df = encoded_df.withColumn("decoded", F.coalesce("piece_ids", F.array()))
    decoded_df = map_column(
        ids_df,
        "decoded",
        lambda ids: [load_model(model.value).decode(ids)],
        "decoded BINARY",
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def is_skipped(
    salts: np.ndarray, left: np.ndarray, right: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of merges to drop. Each salt is the document key plus the pair's position."""
    pair_keys = left.astype(np.int64) << 32 | right
    return hash_rows(salts, pair_keys) >> np.uint64(11) < np.uint64(dropout * (1 << 53))


class PieceModel:
    """A SentencePiece model's merge rules and vocabulary, stored as lookup arrays."""

    def __init__(self, serialized: bytes):
        sp = SentencePieceProcessor(model_proto=serialized)
        # The first id past the vocabulary is a sentinel for characters that need byte fallback.
        self._unknown = sp.get_piece_size()
        self._byte_ids = np.full(256, -1, np.int32)
        piece_bytes, vocab = [b""] * self._unknown, {}
        for i in range(self._unknown):
            piece = sp.id_to_piece(i).replace(_SPACE_MARK, " ")
            if sp.is_byte(i):
                piece_bytes[i] = bytes.fromhex(piece[3:5])
                self._byte_ids[piece_bytes[i][0]] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                piece_bytes[i], vocab[piece] = piece.encode(), i
        self._spellings = pa.array(piece_bytes, pa.binary())

        chars = [piece for piece in vocab if len(piece) == 1]
        self._letter_ids = np.full(0x110000, self._unknown, np.int32)
        self._letter_ids[[ord(char) for char in chars]] = [
            vocab[char] for char in chars
        ]
        merges = [
            (vocab[piece[:split]], vocab[piece[split:]], i)
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.unique(
            [-sp.get_score(i) for i in merged.tolist()], return_inverse=True
        )[1]
        # A lookup miss returns -1, which indexes the trailing _NO_MERGE_RANK entry.
        self._merges = pd.Index(self._pair(left, right))
        self._merged = merged
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        bigrams = {pair for piece in vocab for pair in zip(piece, piece[1:])}
        bigram_ids = [
            (vocab[a], vocab[b]) for a, b in bigrams if a in vocab and b in vocab
        ]
        self._bonds = pd.Index(
            self._pair(*np.array(bigram_ids, np.int32).reshape(-1, 2).T)
        )

        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)
        if (self._byte_ids < 0).any() or probe_ids[0].as_py() != sp.encode(_PROBE_TEXT):
            raise ValueError(
                "a BPE model with byte fallback and without normalisation is needed"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, seeding dropout with one integer key per text."""
        prefixed = [text and f" {text}" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed], np.int64)
        offsets = lengths_to_offsets(lengths)
        codepoints = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._letter_ids[codepoints]
        salts = np.repeat(keys - offsets[:-1], lengths) + np.arange(len(codepoints))

        # A merge cannot span a character bigram that appears in no piece. Splitting at those
        # boundaries gives segments (mostly words) that can be merged independently.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._bonds.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        for size in np.flatnonzero(np.bincount(sizes[sizes > 1])).tolist():
            batch_starts = starts[sizes == size]
            if size <= _MAX_VECTORIZED_LENGTH:
                idx = batch_starts[:, None] + np.arange(size)
                symbols[idx] = self._merge_in_lockstep(
                    symbols[idx], salts[batch_starts], dropout
                )
            else:
                for segment in (slice(start, start + size) for start in batch_starts):
                    self._merge_by_heap(symbols[segment], salts[segment], dropout)
        return self._with_byte_fallback(symbols, codepoints, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to UTF-8 bytes, stripping the leading space added by encoding."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        pieces = list_array(offsets, self._spellings.take(ids.flatten()).fill_null(b""))
        return pc.replace_substring_regex(pc.binary_join(pieces, b""), r"\A ", "")

    def _merge_in_lockstep(
        self, segments: np.ndarray, salts: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Apply merges to a batch of segments, processing each one's best candidate per step.

        Candidates are indexed by the position of their left symbol. Each segment is padded with a
        sentinel that never merges, which also serves as the left neighbor of the next segment.
        """
        count = len(segments)
        width = segments.shape[1] + 1
        symbols = np.pad(
            segments, ((0, 0), (0, 1)), constant_values=self._unknown
        ).ravel()
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        merge_indices = self._find(symbols, np.roll(symbols, -1))
        pending_ranks = self._ranks[merge_indices]
        active = np.arange(count)
        while len(active):
            column = (
                pending_ranks.reshape(count, width).take(active, axis=0).argmin(axis=1)
            )
            has_candidate = pending_ranks[active * width + column] != _NO_MERGE_RANK
            active = active[has_candidate]
            column = column[has_candidate]
            left = active * width + column
            right = next_pos[left]
            pending_ranks[left] = _NO_MERGE_RANK
            accepted = ~is_skipped(
                salts[active] + column, symbols[left], symbols[right], dropout
            )
            left, right = left[accepted], right[accepted]
            symbols[left], symbols[right] = (
                self._merged[merge_indices[left]],
                _TOMBSTONE,
            )
            pending_ranks[right] = _NO_MERGE_RANK
            successor = next_pos[right]
            next_pos[left], prev_pos[successor] = successor, left
            for first, second in ((prev_pos[left], left), (left, successor)):
                merge_indices[first] = matches = self._find(
                    symbols[first], symbols[second]
                )
                pending_ranks[first] = self._ranks[matches]
        return symbols.reshape(count, width)[:, :-1]

    def _merge_by_heap(
        self, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ) -> None:
        """Apply merges to one long segment in place, using a heap for O(n log n) time."""
        size, heap = len(symbols), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair(left: int) -> int:
            return int(symbols[left]) * (self._unknown + 1) + int(
                symbols[next_pos[left]]
            )

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < size
                and (pair := get_pair(left)) in self._merges
            ):
                merge_idx = self._merges.get_loc(pair)
                heapq.heappush(
                    heap, (int(self._ranks[merge_idx]), left, pair, merge_idx)
                )

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, pair, merge_idx = heapq.heappop(heap)
            right = next_pos[left]
            if right == size or get_pair(left) != pair:
                continue
            if is_skipped(salts[[left]], symbols[[left]], symbols[[right]], dropout)[0]:
                continue
            symbols[left], symbols[right] = self._merged[merge_idx], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)

    def _with_byte_fallback(
        self, symbols: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        unknown = np.flatnonzero(symbols == self._unknown)
        widths = (symbols != _TOMBSTONE).astype(np.int64)
        widths[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[unknown], "right"
        )
        ids = np.repeat(symbols, widths)
        utf8 = codepoints[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return list_array(lengths_to_offsets(widths)[offsets], ids)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get_indexer(self._pair(left, right))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._unknown + 1) + right


@lru_cache(maxsize=1)
def load_model(serialized: bytes) -> PieceModel:
    """Load a model from the contents of a ``.model`` file, caching it per process."""
    return PieceModel(serialized)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    serialized = Path(model_path).read_bytes()
    load_model(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)
