"""Skew-aware assignment of n-grams to shards.

A context's n-grams are co-located with its backoff weight, so one shard can score both seen and
unseen next words. Contexts made of frequent words are split into buckets by the next word. N-grams
made of frequent words are also replicated across buckets to balance lookups. No sequence is more
frequent than its rarest word, so word ids alone determine the number of splits.
"""

from dataclasses import dataclass

import numpy as np

from tallygrid.llm.batches import lengths_to_indices
from tallygrid.llm.hashing import hash_rows
from tallygrid.llm.katz.corpus import WordCounts

_PIECES_PER_SHARD = 4


@dataclass(frozen=True)
class Placement:
    """A sharding plan. Word ``i`` has ``splits[i]`` buckets; rarer words use the last entry."""

    n_shards: int
    splits: np.ndarray

    @classmethod
    def plan(cls, word_counts: WordCounts, n_shards: int) -> "Placement":
        """Split each word into buckets, targeting at most a quarter of an average shard each."""
        n_buckets = n_shards * _PIECES_PER_SHARD
        counts = word_counts.of(
            np.arange(1, min(word_counts.n_distinct, n_buckets) + 1)
        )
        splits = np.ceil(counts / max(1, word_counts.n_tokens) * n_buckets).clip(
            1, n_shards
        )
        # Spread the unknown word across all shards: it may be a hot key during scoring, and it has
        # no stored n-grams to replicate.
        return cls(n_shards, np.array([n_shards, *splits[splits > 1], 1], np.int64))

    def home(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the primary shard of each n-gram, where its counts are aggregated."""
        return self._shard(ngrams[:-1], ngrams[-1])

    def any_copy(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard of one replica of each n-gram, selected by ``salts``."""
        return self._shard(ngrams[:-1], ngrams[-1] + salts % self._ways(ngrams))

    def every_copy(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id and n-gram index for every replica of each n-gram."""
        ngram_idx, replica = lengths_to_indices(self._ways(ngrams))
        return (
            self._shard(ngrams[:-1, ngram_idx], ngrams[-1, ngram_idx] + replica),
            ngram_idx,
        )

    def every_piece(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id and context index for every bucket of each context."""
        context_idx, bucket = lengths_to_indices(self._ways(contexts))
        return self._shard(contexts[:, context_idx], bucket), context_idx

    def _ways(self, words: np.ndarray) -> np.ndarray:
        return self.splits.take(words, mode="clip").min(axis=0)

    def _shard(self, contexts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        context_hash = (hash_rows(*contexts) >> np.uint64(2)).view(np.int64)
        return (context_hash + bucket % self._ways(contexts)) % self.n_shards
