"""Katz backoff over word n-grams.

    P(w | h) = (c(h w) - loss(c(h w))) / total(h)    if ``h w`` was seen,
             = backoff(h) * P(w | h')                otherwise.

``h'`` is ``h`` without its first word. ``backoff(h)`` is the probability mass left over from
discounting, divided by the mass that ``P(. | h')`` assigns to words not seen after ``h``. Every
distribution thus sums to one over the vocabulary and a single unknown word, which receives the
leftover unigram mass. If there is no leftover mass, a pseudocount of one is added to the total, so
no probability is ever zero. N-grams are not pruned.

Most contexts end in a word whose occurrences fit in one shard. These are stored in packed sections
that evaluate all orders in a single pass. Contexts ending in a more frequent word are stored as
rows, which are distributed across shards and queried one order at a time.

A saved model is a directory of Parquet tables covering both: ``vocabulary``, plus
``ngrams/order=k`` and ``contexts/order=k`` for each k >= 2, each with as many part files as needed.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, find_run_starts
from tallygrid.llm.hashing import hash_rows
from tallygrid.llm.katz.corpus import Corpus, Vocabulary, WordCounts, index_corpus
from tallygrid.llm.katz.discounts import MAX_DISCOUNTED_COUNT, Discounts
from tallygrid.llm.katz.packed import Section, count_sections
from tallygrid.llm.katz.placement import Placement
from tallygrid.llm.katz.shards import (
    Records,
    map_shards,
    coalesce_matrices,
    look_up,
    row_keys,
)
from tallygrid.plans.scratch import write_table
from tallygrid.sources import filesystem

SHARD_TOKENS = 2_000_000

_NGRAMS, _CONTEXTS, _WINDOWS = range(3)
# An unseen context has no n-grams, so its total is a placeholder and its backoff weight is 1.
_UNSEEN_CONTEXT = (1, int(np.float64(1).view(np.int64)))


@dataclass(frozen=True)
class NgramLevel:
    """The tables for one order: ``w1..wk, count, lower`` and ``w1..w(k-1), total, backoff``.

    ``lower`` is the probability of the n-gram's last word at the next lower order.
    """

    order: int
    ngrams: DataFrame
    contexts: DataFrame
    discounts: Discounts


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model: a vocabulary with unigram counts, plus the higher-order levels.

    Each context is stored either in ``row_levels`` or in one of the ``sections``.
    """

    vocabulary: Vocabulary
    row_levels: tuple[NgramLevel, ...] = ()
    sections: tuple[Section, ...] = ()

    @classmethod
    def fit(
        cls,
        corpus: Corpus,
        order: int,
        path: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "KatzModel":
        """Fit a model on the corpus's training rows, optionally saving it to a new ``path``."""
        if order < 1:
            raise ValueError(f"order must be positive, got {order}")
        if path:
            write_table(corpus.vocabulary.words, f"{path}/vocabulary")
        model = cls(corpus.vocabulary)
        placement = model._placement(corpus, shard_tokens)
        model = replace(
            model, sections=count_sections(corpus, order, placement.n_shards)
        )
        while model.order < order:
            level = model._fit_next_level(corpus, placement)
            model = replace(model, row_levels=(*model.row_levels, level))
        if path:
            for level in model.levels:
                write_table(level.ngrams, f"{path}/ngrams/order={level.order}")
                write_table(level.contexts, f"{path}/contexts/order={level.order}")
            filesystem.make_empty_file(corpus.blocks.sparkSession, f"{path}/_SUCCESS")
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model saved by :meth:`fit`."""
        if not filesystem.exists(spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"no complete model at {path}")
        levels = []
        for order in range(2, 2 + len(filesystem.list_names(spark, f"{path}/ngrams"))):
            ngrams_df = spark.read.parquet(f"{path}/ngrams/order={order}")
            contexts_df = spark.read.parquet(f"{path}/contexts/order={order}")
            levels.append(
                NgramLevel(
                    order, ngrams_df, contexts_df, _estimate_discounts(ngrams_df)
                )
            )
        return cls(Vocabulary(spark.read.parquet(f"{path}/vocabulary")), tuple(levels))

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.row_levels) + 1

    @property
    def levels(self) -> tuple[NgramLevel, ...]:
        """The union of the row-based and packed tables for each order >= 2."""
        levels, discounts = [], []
        for level in self.row_levels:
            discounts = [*discounts, level.discounts]
            parts = [
                (level.ngrams, level.contexts),
                *(s.tables(discounts) for s in self.sections),
            ]
            ngrams_df, contexts_df = (
                reduce(DataFrame.union, dfs) for dfs in zip(*parts)
            )
            levels.append(replace(level, ngrams=ngrams_df, contexts=contexts_df))
        return tuple(levels)

    def score(self, docs: DataFrame, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per document."""
        corpus = index_corpus(docs, is_training=False, vocabulary=self.vocabulary)
        return self.score_corpus(corpus, shard_tokens).drop("is_training")

    def score_corpus(
        self, corpus: Corpus, shard_tokens: int = SHARD_TOKENS
    ) -> DataFrame:
        """Score a corpus already indexed with this model's vocabulary. See :meth:`score`."""
        placement = self._placement(corpus, shard_tokens)
        windows = corpus.windows(self.order, anchors=self._row_anchors)
        evaluated = self._evaluate(windows, self.order, placement)
        log_probs = evaluated.map(
            partial(_log_probabilities, self.vocabulary.counts, self.order)
        )
        partial_scores = [
            write_table(_sum_document_scores(log_probs, placement.n_shards))
        ]
        discounts = [level.discounts for level in self.row_levels]
        for section in self.sections:
            log_probs = section.log_probabilities(corpus, discounts)
            partial_scores.append(
                write_table(_sum_document_scores(log_probs, section.n_shards))
            )
        total_score = F.sum("score").alias("score")
        scores_df = (
            reduce(DataFrame.union, partial_scores).groupBy("serial").agg(total_score)
        )
        train_tokens = (
            F.lit(self.vocabulary.counts.n_tokens).cast("long").alias("train_tokens")
        )
        scored_docs_df = corpus.documents().join(scores_df, "serial")
        return scored_docs_df.select(
            "doc_id",
            "is_training",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
        )

    @property
    def _row_anchors(self) -> range | None:
        """Anchors (last context words) outside all sections: unknown and most frequent words."""
        return range(self.sections[0].bounds[0]) if self.sections else None

    def _placement(self, corpus: Corpus, shard_tokens: int) -> Placement:
        counts = self.vocabulary.counts
        sc = corpus.blocks.sparkSession.sparkContext
        min_shards = math.ceil(max(corpus.n_tokens, counts.n_tokens) / shard_tokens)
        return Placement.plan(counts, max(min_shards, sc.defaultParallelism))

    def _evaluate(self, windows: Records, width: int, placement: Placement) -> Records:
        """Evaluate windows (``width`` words plus a payload field) at each level, lowest first.

        Each level is one step of the backoff recursion: a window is shuffled to the shard holding
        its trailing n-gram, which attaches the probability at that order as an extra field.
        """
        for level in self.row_levels:
            k = level.order
            packed_dfs = [
                Records.of_table(level.ngrams.drop("lower")).send(
                    partial(_route_to_all_replicas, placement.every_copy, k), _NGRAMS
                ),
                Records.of_table(level.contexts).send(
                    partial(_route_to_all_replicas, placement.every_piece, k - 1),
                    _CONTEXTS,
                ),
                windows.send(
                    partial(_route_to_one_replica, placement, width, k), _WINDOWS
                ),
            ]
            backoff_fn = partial(
                _apply_backoff, self.vocabulary.counts, level.discounts, width, k
            )
            windows = map_shards(packed_dfs, placement.n_shards, backoff_fn)
        return windows

    def _fit_next_level(self, corpus: Corpus, placement: Placement) -> NgramLevel:
        k = self.order + 1
        word_counts = self.vocabulary.counts
        word_cols = [f"w{i + 1}" for i in range(k)]

        def merge_shard(
            kinds: Iterator[tuple[int, Iterator[np.ndarray]]],
        ) -> list[np.ndarray]:
            return [
                _merge_counts(k, np.hstack(list(matrices))) for _, matrices in kinds
            ]

        def to_columns(records: np.ndarray) -> Columns:
            return [
                *records[: k + 1],
                _get_window_probabilities(word_counts, k, records),
            ]

        windows = corpus.windows(k, training_only=True, anchors=self._row_anchors)
        counts = windows.map(_count_windows)
        packed_df = self._evaluate(counts, k, placement).send(
            lambda r: (placement.home(r[:k]), r)
        )
        schema = ", ".join(
            [*(f"{col} LONG" for col in word_cols), "count LONG", "lower DOUBLE"]
        )
        merged_df = map_shards([packed_df], placement.n_shards, merge_shard).to_rows(
            to_columns, schema
        )
        ngrams_df = write_table(merged_df)
        discounts = _estimate_discounts(
            ngrams_df, *(s.spectrum(k) for s in self.sections)
        )
        contexts_df = _compute_backoff_weights(ngrams_df, word_cols[:-1], discounts)
        return NgramLevel(k, ngrams_df, write_table(contexts_df), discounts)


def score_documents(
    docs: DataFrame,
    is_training: Column | bool = True,
    order: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Fit a model on the rows where ``is_training`` is true, then score every row.

    Returns ``doc_id, is_training, n_tokens, n_known, train_tokens, base_score, score``. ``score``
    is the log10 probability of the full text, including its end token, and ``base_score`` is the
    same under a unigram model with add-one smoothing. ``shard_tokens`` bounds task memory, at
    about 100 bytes per token.

    Null or empty text is treated as a single end token. Duplicate rows are each counted and scored,
    and a null ``doc_id`` is preserved. Without training rows, every token is out of vocabulary and
    every score is 0. Empty input produces an empty result.
    """
    corpus = index_corpus(docs, is_training)
    model = KatzModel.fit(corpus, order, shard_tokens=shard_tokens)
    return model.score_corpus(corpus, shard_tokens)


def _estimate_discounts(
    ngrams_df: DataFrame, *other_spectra: dict[int, int]
) -> Discounts:
    rare_df = ngrams_df.where(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
    spectrum = dict(rare_df.groupBy("count").agg(F.count("*")).collect())
    return Discounts.estimate(sum(map(Counter, other_spectra), Counter(spectrum)))


def _compute_backoff_weights(
    ngrams_df: DataFrame, context_cols: list[str], discounts: Discounts
) -> DataFrame:
    discount_idx = F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")
    sums_df = ngrams_df.groupBy(*context_cols).agg(
        F.sum("count").alias("seen"),
        F.sum(F.lit(list(discounts.losses))[discount_idx]).alias("freed"),
        F.sum("lower").alias("covered"),
    )
    pseudocount = (F.col("freed") == 0).cast("long")
    total = F.col("seen") + pseudocount
    unseen_mass = F.greatest(1 - F.col("covered"), F.lit(math.ulp(1.0)))
    backoff = (F.col("freed") + pseudocount) / total / unseen_mass
    return sums_df.select(*context_cols, total.alias("total"), backoff.alias("backoff"))


def _get_window_probabilities(
    word_counts: WordCounts, width: int, windows: np.ndarray
) -> np.ndarray:
    """Return the probability field if present, otherwise the last word's unigram probability."""
    if len(windows) > width + 1:
        return windows[-1].view(np.float64)
    return word_counts.probability(windows[width - 1])


def _apply_backoff(
    word_counts: WordCounts,
    discounts: Discounts,
    width: int,
    k: int,
    kinds: Iterator[tuple[int, Iterator[np.ndarray]]],
) -> Iterator[np.ndarray]:
    """Update the probabilities of one shard's windows from order ``k - 1`` to order ``k``."""
    tables = dict.fromkeys((_NGRAMS, _CONTEXTS), np.empty((k + 1, 0), np.int64))
    for kind, matrices in kinds:
        if kind != _WINDOWS:
            tables[kind] = np.hstack(list(matrices))
            continue
        for windows in coalesce_matrices(matrices):
            ngrams = windows[width - k : width]
            (counts,) = look_up(tables[_NGRAMS], ngrams, [0])
            totals, backoffs = look_up(tables[_CONTEXTS], ngrams[:-1], _UNSEEN_CONTEXT)
            probability = np.where(
                counts > 0,
                (counts - discounts.loss(counts)) / totals,
                backoffs.view(np.float64)
                * _get_window_probabilities(word_counts, width, windows),
            )
            yield np.vstack([windows[: width + 1], probability.view(np.int64)])


def _route_to_all_replicas(
    destinations, n_words: int, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids, record_idx = destinations(records[:n_words])
    return shard_ids, records.take(record_idx, axis=1)


def _route_to_one_replica(
    placement: Placement, width: int, k: int, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        placement.any_copy(windows[width - k : width], windows[0] + windows[width]),
        windows,
    )


def _count_windows(windows: np.ndarray) -> np.ndarray:
    """Return the distinct windows with their occurrence counts."""
    windows[-1] = 1
    return _merge_counts(len(windows) - 1, windows)


def _merge_counts(width: int, records: np.ndarray) -> np.ndarray:
    keys = row_keys(records[:width])
    sort_idx = keys.argsort()
    starts = find_run_starts(keys[sort_idx])
    merged = records.take(sort_idx[starts], axis=1)
    merged[width] = np.add.reduceat(records[width, sort_idx], starts)
    return merged


def _log_probabilities(
    word_counts: WordCounts, width: int, windows: np.ndarray
) -> np.ndarray:
    log_probs = np.log10(_get_window_probabilities(word_counts, width, windows))
    return np.stack([windows[width], log_probs.view(np.int64)])


def _sum_document_scores(log_probs: Records, n_shards: int) -> DataFrame:
    """Sum log probabilities per document, returning ``serial, score``.

    A document's tokens may be on any shard, so partial sums are shuffled in packed batches.
    """

    def sum_by_doc(records: np.ndarray) -> np.ndarray:
        doc_idx, serials = pd.factorize(records[0])
        return np.stack(
            [serials, np.bincount(doc_idx, records[1].view(np.float64)).view(np.int64)]
        )

    def sum_shard(
        kinds: Iterator[tuple[int, Iterator[np.ndarray]]],
    ) -> list[np.ndarray]:
        return [sum_by_doc(np.hstack(list(matrices))) for _, matrices in kinds]

    packed_df = log_probs.map(sum_by_doc).send(
        lambda r: (hash_rows(r[0]).view(np.int64) % n_shards, r)
    )
    totals = map_shards([packed_df], n_shards, sum_shard)
    return totals.to_rows(
        lambda r: (r[0], r[1].view(np.float64)), "serial LONG, score DOUBLE"
    )
