"""Packed model storage for contexts ending in a word whose occurrences fit in one shard.

Backing off drops a context's first word, so its last word, the anchor, is the same at every order
and can serve as the partition key. A shard that holds all the highest-order n-grams of its anchors
can derive their counts and backoff weights at all orders, so each token needs only one shuffle for
counting and one for scoring.

Each record holds its context in reverse order, followed by the predicted word. Sorting therefore
makes records with the same context contiguous at every order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, lengths_to_offsets, rows, find_run_starts
from tallygrid.llm.katz.corpus import Corpus, WordCounts
from tallygrid.llm.katz.discounts import MAX_DISCOUNTED_COUNT, Discounts
from tallygrid.llm.katz.shards import (
    Records,
    map_shards,
    coalesce_matrices,
    pack,
    row_keys,
    unpack,
)
from tallygrid.plans.scratch import write_table

# Sections are processed sequentially, so only one section's shuffle files are on disk at a time.
_MAX_SECTIONS = 3
_COUNTS, _WINDOWS = range(2)


@dataclass(frozen=True)
class Section:
    """Packed n-gram counts, range-partitioned by anchor.

    Shard ``i`` has one row covering the anchors in ``[bounds[i], bounds[i + 1])``.
    """

    shards: DataFrame
    bounds: np.ndarray
    word_counts: WordCounts

    @classmethod
    def count(cls, corpus: Corpus, order: int, bounds: np.ndarray) -> "Section":
        """Count the training n-grams whose anchors fall within ``bounds``."""
        word_counts = corpus.vocabulary.counts

        def count_shard(
            kinds: Iterator[tuple[int, Iterator[np.ndarray]]],
        ) -> list[np.ndarray]:
            return [
                _count_duplicates(np.hstack(list(matrices))) for _, matrices in kinds
            ]

        def to_row(ngrams: np.ndarray) -> Columns:
            n_bins = MAX_DISCOUNTED_COUNT + 2
            spectra = [
                np.bincount(counts[counts < n_bins], minlength=n_bins).tolist()
                for _, _, counts, _ in _count_levels(ngrams, word_counts.n_distinct + 1)
            ]
            return (
                _get_shard_ids(bounds, ngrams[0, :1]),
                [_COUNTS],
                [pack(ngrams)],
                [spectra],
            )

        windows = corpus.windows(
            order, training_only=True, anchors=range(bounds[0], bounds[-1])
        )
        packed_df = windows.map(lambda w: w[:order]).send(
            partial(_route_by_anchor, bounds, order)
        )
        schema = "shard INT, kind INT, pack BINARY, spectra ARRAY<ARRAY<LONG>>"
        counts_df = map_shards([packed_df], len(bounds) - 1, count_shard).to_rows(
            to_row, schema
        )
        return cls(write_table(counts_df), bounds, word_counts)

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return len(self.bounds) - 1

    def spectrum(self, k: int) -> dict[int, int]:
        """Return the ``k``-gram counts of counts needed to estimate discounts."""
        exploded_df = self.shards.select(F.posexplode(F.col("spectra")[k - 2]))
        return dict(exploded_df.groupBy("pos").sum("col").collect())

    def log_probabilities(
        self, corpus: Corpus, discounts: Sequence[Discounts]
    ) -> Records:
        """Return the document serial number and log10 probability of each token after an anchor."""
        order, bounds = len(discounts) + 1, self.bounds
        windows = corpus.windows(order, anchors=range(bounds[0], bounds[-1]))
        packed_df = windows.send(partial(_route_by_anchor, bounds, order), _WINDOWS)
        score_fn = partial(_score_shard, self.word_counts, discounts)
        return map_shards(
            [self.shards.drop("spectra"), packed_df], self.n_shards, score_fn
        )

    def tables(self, discounts: Sequence[Discounts]) -> tuple[DataFrame, DataFrame]:
        """Return the n-gram and context tables for the highest order covered by ``discounts``."""
        word_counts = self.word_counts
        base = self.word_counts.n_distinct + 1

        def decode_shard(records: np.ndarray) -> tuple[Columns, Columns]:
            words = []
            for level in _estimate_levels(records, word_counts, discounts):
                words = [
                    level.contexts % base,
                    *(word[level.contexts // base] for word in words),
                ]
            ngrams = [
                *(word[level.ngrams // base] for word in words),
                level.ngrams % base,
            ]
            return [*ngrams, level.counts, level.lower], [
                *words,
                level.totals,
                level.backoffs,
            ]

        unpacked = Records(
            self.shards.select("pack"), lambda b: (unpack(p) for (p,) in rows(b))
        )
        *context_fields, word_field = (
            f"w{i + 1} LONG" for i in range(len(discounts) + 1)
        )
        ngram_schema = ", ".join(
            [*context_fields, word_field, "count LONG", "lower DOUBLE"]
        )
        context_schema = ", ".join([*context_fields, "total LONG", "backoff DOUBLE"])
        return (
            unpacked.to_rows(lambda records: decode_shard(records)[0], ngram_schema),
            unpacked.to_rows(lambda records: decode_shard(records)[1], context_schema),
        )


@dataclass(frozen=True)
class _ShardLevel:
    """A shard's model parameters for one order. ``contexts`` and ``ngrams`` are sorted keys."""

    contexts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    ngrams: np.ndarray
    counts: np.ndarray
    lower: np.ndarray
    probabilities: np.ndarray


def count_sections(corpus: Corpus, order: int, n_shards: int) -> tuple[Section, ...]:
    """Count n-grams for all anchors whose frequency does not exceed the average shard size."""
    word_counts = corpus.vocabulary.counts
    counts = word_counts.counts
    n_words = word_counts.n_words
    shard_size = max(1, math.ceil(word_counts.n_tokens / n_shards))
    token_offsets = lengths_to_offsets(counts * n_words)
    splits = np.arange(
        token_offsets[np.count_nonzero(counts > shard_size)],
        word_counts.n_tokens,
        shard_size,
    )
    if order < 2 or not len(splits):
        return ()
    bins = token_offsets.searchsorted(splits, "right") - 1
    start_ids = (
        lengths_to_offsets(n_words)[bins]
        + (splits - token_offsets[bins]) // counts[bins]
        + 1
    )
    bounds = np.append(start_ids, word_counts.n_distinct + 1)
    n_cores = corpus.blocks.sparkSession.sparkContext.defaultParallelism
    groups = np.array_split(
        np.arange(len(splits)), min(_MAX_SECTIONS, math.ceil(len(splits) / n_cores))
    )
    return tuple(
        Section.count(corpus, order, bounds[group[0] : group[-1] + 2])
        for group in groups
    )


def _get_shard_ids(bounds: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return bounds.searchsorted(anchors, "right") - 1


def _route_by_anchor(
    bounds: np.ndarray, order: int, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    records = np.vstack([windows[order - 2 :: -1], windows[order - 1 :]])
    return _get_shard_ids(bounds, records[0]), records


def _count_duplicates(records: np.ndarray) -> np.ndarray:
    """Return the sorted distinct records with a count field appended."""
    # Subtract the minimum so that more fields fit in a 64-bit key.
    keys = row_keys([records[0] - records[0].min(), *records[1:]])
    sort_idx = keys.argsort()
    starts = find_run_starts(keys[sort_idx])
    return np.vstack(
        [records.take(sort_idx[starts], axis=1), np.diff(starts, append=len(keys))]
    )


def _count_levels(records: np.ndarray, base: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield context keys, n-gram keys, counts and each record's n-gram index for orders >= 2.

    Keys are encoded as ``context_idx * base + word_id``, where the word extends the context.
    """
    *history, words, weights = records
    context_idx = np.zeros(len(words), np.int64)
    for prev_words in history:
        context_idx = context_idx * base + prev_words
        starts = find_run_starts(context_idx)
        contexts = context_idx[starts]
        context_idx = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(words))
        )
        ngrams = context_idx * base + words
        ngram_idx = np.arange(len(words))
        if prev_words is not history[-1]:
            ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
        yield contexts, ngrams, np.bincount(ngram_idx, weights).astype(
            np.int64
        ), ngram_idx


def _estimate_levels(
    records: np.ndarray, word_counts: WordCounts, discounts: Sequence[Discounts]
) -> Iterator[_ShardLevel]:
    base = word_counts.n_distinct + 1
    prev_probs = None
    for discount, (contexts, ngrams, counts, ngram_idx) in zip(
        discounts, _count_levels(records, base)
    ):
        if prev_probs is None:
            lower_probs = word_counts.probability(ngrams % base)
        else:
            lower_probs = np.empty(len(ngrams))
            lower_probs[ngram_idx] = prev_probs
        totals, backoffs, probs = _estimate_probabilities(
            ngrams // base, counts, lower_probs, discount
        )
        yield _ShardLevel(
            contexts, totals, backoffs, ngrams, counts, lower_probs, probs
        )
        prev_probs = probs[ngram_idx]


def _estimate_probabilities(
    context_idx: np.ndarray,
    counts: np.ndarray,
    lower_probs: np.ndarray,
    discounts: Discounts,
) -> tuple[np.ndarray, ...]:
    """Return each context's total and backoff weight, and each n-gram's probability."""
    losses = discounts.loss(counts)
    leftover_mass = np.bincount(context_idx, losses)
    pseudocount = leftover_mass == 0
    totals = np.bincount(context_idx, counts).astype(np.int64) + pseudocount
    unseen_mass = np.maximum(1 - np.bincount(context_idx, lower_probs), math.ulp(1.0))
    return (
        totals,
        (leftover_mass + pseudocount) / totals / unseen_mass,
        (counts - losses) / totals[context_idx],
    )


def _score_shard(
    word_counts: WordCounts,
    discounts: Sequence[Discounts],
    kinds: Iterator[tuple[int, Iterator[np.ndarray]]],
) -> Iterator[np.ndarray]:
    base, levels = word_counts.n_distinct + 1, []
    for kind, matrices in kinds:
        if kind == _COUNTS:
            levels = [
                (level.contexts, level.backoffs, level.ngrams, level.probabilities)
                for level in _estimate_levels(next(matrices), word_counts, discounts)
            ]
            continue
        for windows in coalesce_matrices(matrices):
            # Sort the windows to improve CPU cache locality during binary search.
            *history, words, serials = windows.take(
                row_keys(windows[:2]).argsort(), axis=1
            )
            token_probs = word_counts.probability(words)
            context_idx = 0
            for prev_words, (contexts, backoffs, ngrams, ngram_probs) in zip(
                history, levels
            ):
                context_idx = _find(contexts, context_idx * base + prev_words)
                ngram_idx = _find(ngrams, context_idx * base + words)
                token_probs *= np.where(context_idx < 0, 1, backoffs[context_idx])
                token_probs = np.where(
                    ngram_idx < 0, token_probs, ngram_probs[ngram_idx]
                )
            yield np.stack([serials, np.log10(token_probs).view(np.int64)])


def _find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted keys, or -1 if it is missing.

    A key built from index -1 is negative, so misses propagate to subsequent lookups.
    """
    indices = keys.searchsorted(queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, -1)
