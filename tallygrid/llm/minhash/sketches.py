"""Shingle sets and the compact sketches that are shuffled in place of the full text."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallygrid.llm.batches import (
    list_array,
    lengths_to_offsets,
    find_run_starts,
    lengths_to_indices,
)
from tallygrid.llm.hashing import hash_rows
from tallygrid.llm.words import split_words

MAX_COLLECTIONS = 1024


@dataclass(frozen=True)
class Similarity:
    """Shingle size and Jaccard similarity threshold for near-duplicate matching.

    A text's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lowercasing. A
    shorter text forms a single shingle. Two non-empty sets match if their Jaccard similarity is at
    least ``threshold``, compared using exact arithmetic.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingle_words must be positive and threshold in (0, 1], got {self}"
            )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def allows(
        self, difference: np.ndarray | int, total: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the Jaccard threshold.

        ``difference`` is the size of their symmetric difference and ``total`` is the sum of their
        sizes.
        """
        numerator, denominator = self._fraction.as_integer_ratio()
        return denominator * (total - difference) >= numerator * (total + difference)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the shingle set as unhashed word tuples."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        n_pad = self.shingle_words - 1
        vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
        # Zero-pad each text so that texts shorter than the shingle size still produce one shingle.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], n_pad), 0
        )
        counts = np.maximum(words.lengths - n_pad, words.lengths > 0)
        text_indices, positions = lengths_to_indices(counts)
        starts = words.offsets[text_indices] + text_indices * n_pad + positions
        hashes = hash_rows(*(padded[starts + i] for i in range(self.shingle_words)))
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_indices = find_run_starts(text_indices, hashes)
        return distinct_indices.searchsorted(offsets), hashes[distinct_indices]


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding, based on Andoni and Indyk (2006) and Christiani (2017).

    Each shingle set gets one half key per small collection of minhashes, and every pair of half
    keys forms the key of one LSH table. The defaults give 276 tables of 8 minhashes each from only
    96 minhashes, whereas independent bands would need 2,208.
    """

    collections: int = 24
    hashes_per_collection: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            not 2 <= self.collections <= MAX_COLLECTIONS
            or self.hashes_per_collection < 1
        ):
            raise ValueError(
                f"2 to {MAX_COLLECTIONS} non-empty collections are needed, got {self}"
            )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key.

        With the defaults, this false negative rate is 6e-5 at a similarity of 0.8.
        """
        p_collision = similarity**self.hashes_per_collection
        n_others = self.collections - 1
        return (1 - p_collision) ** n_others * (1 + n_others * p_collision)

    def half_keys(self, offsets: np.ndarray, hashes: np.ndarray) -> pa.ListArray:
        """Compute one half key per collection for each set. Empty sets get no keys."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        perm_ids = np.arange(self.hashes_per_collection * self.collections)
        # The hashes are already random, so an odd multiplier is a sufficient permutation.
        multipliers = (
            hash_rows(perm_ids, np.full_like(perm_ids, self.seed)).astype(np.uint32) | 1
        )
        values = hashes.astype(np.uint32) | 1
        minhashes = np.stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        minhashes = minhashes.reshape(
            self.hashes_per_collection, self.collections, len(starts)
        )
        collection_ids = np.broadcast_to(
            np.arange(self.collections)[:, None], minhashes.shape[1:]
        )
        keys = hash_rows(collection_ids, *minhashes).view(np.int64)
        return list_array(
            lengths_to_offsets(is_nonempty * self.collections), keys.T.ravel()
        )


def build_parity_map(hashes: np.ndarray) -> bytes:
    """Build a bitmap where each bit is the parity of the number of shingles that hash to it.

    Uses two to four bits per shingle, with a minimum width of 64 bits.
    """
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    slots = (hashes >> np.uint64(32)).astype(np.int64) % width
    return np.packbits(np.bincount(slots, minlength=width) & 1).tobytes()


def difference_lower_bounds(
    left_maps: np.ndarray, right_maps: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on the symmetric difference size for every pair of parity maps.

    Shared shingles cancel under XOR, so each differing bit implies an unshared shingle (Sandes et
    al., "Bitmap Filter", 2020). The wider map is XOR-folded to match, which preserves the bound.
    """
    differences = np.empty((len(left_maps), len(right_maps)), np.int64)
    right_groups = _group_by_width(right_maps)
    for left_rows, left in _group_by_width(left_maps):
        for right_rows, right in right_groups:
            width = min(left.shape[1], right.shape[1])
            right_bits = _xor_fold(right, width)
            for row, left_bits in zip(left_rows, _xor_fold(left, width)):
                differences[row, right_rows] = np.bitwise_count(
                    left_bits ^ right_bits
                ).sum(axis=1)
    return differences


def _group_by_width(maps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    widths = np.fromiter(map(len, maps), np.int64)
    groups = (np.flatnonzero(widths == width) for width in set(widths.tolist()))
    return [
        (g, np.frombuffer(b"".join(maps[g]), np.uint64).reshape(len(g), -1))
        for g in groups
    ]


def _xor_fold(maps: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(maps.reshape(len(maps), -1, width), axis=1)
