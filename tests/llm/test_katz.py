import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.llm import queries, queries_sql
from tallygrid.llm.katz.corpus import WordCounts, index_corpus
from tallygrid.llm.katz.discounts import Discounts
from tallygrid.llm.katz.model import KatzModel, score_documents
from tallygrid.llm.katz.placement import Placement
from tallygrid.llm.katz.shards import pack, row_keys, unpack
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tests.llm.samples import documents, make_edge_case_rows

END, UNKNOWN = b"", b" "


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatz:
    """In-memory reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.windows(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.losses = {
            n: Discounts.estimate(histogram).losses
            for n, histogram in counts_of_counts.items()
        }

    def windows(self, text):
        padded = [END] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), w)
            for i, w in enumerate(tokenize(text))
        ]

    @cache
    def total_and_backoff(self, context):
        counts = self.followers[context]
        losses = self.losses[len(context)]
        discounted_mass = sum(losses[min(count, 6)] for count in counts.values())
        total = counts.total() + (not discounted_mass)
        unseen_mass = 1 - sum(
            self.probability(context[1:], word) for word in counts if context
        )
        return total, (discounted_mass or 1) / total / unseen_mass

    def probability(self, context, word):
        if context not in self.followers:
            return self.probability(context[1:], word)
        total, backoff = self.total_and_backoff(context)
        if count := self.followers[context][word]:
            return (count - self.losses[len(context)][min(count, 6)]) / total
        return backoff * self.probability(context[1:], word) if context else backoff

    def score(self, text):
        return sum(
            math.log10(self.probability(*window)) for window in self.windows(text)
        )


def generate_skewed_rows():
    """Generate synthetic documents skewed towards one frequent word and one frequent bigram."""
    rng = random.Random(0)
    phrases = ["hot pair", *(f"w{n}" for n in range(120))]
    weights = [3, *(1 / n for n in range(1, 121))]
    texts = (
        " ".join(rng.choices(phrases, weights, k=rng.randrange(30))) for _ in range(90)
    )
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_across_many_shards(spark, order):
    rows = [*generate_skewed_rows(), *make_edge_case_rows(long_words=0)]
    docs_df = documents(spark, rows, "score", "is_training")
    result_df = score_documents(
        docs_df, F.col("doc_id") % 3 != 0, order, shard_tokens=200
    )
    reference = ReferenceKatz(
        [text for i, text in rows if i is not None and i % 3], order
    )
    expected = sorted((i or 0, reference.score(text)) for i, text in rows)
    actual = sorted((row.doc_id or 0, row.score) for row in result_df.collect())
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_saved_model_is_normalised_and_scores_unseen_texts(spark, output):
    KatzModel.fit(
        index_corpus(documents(spark, generate_skewed_rows())), order=3, path=output
    )
    model = KatzModel.load(spark, output)
    reference = ReferenceKatz([text for _, text in generate_skewed_rows()], order=3)
    vocabulary = model.vocabulary.words.sort("word_id").collect()
    words = [UNKNOWN, *(row.word.encode() for row in vocabulary)]
    distributions = {(): np.array([reference.probability((), word) for word in words])}
    for level in model.levels:
        totals = {}
        for *context, total, backoff in level.contexts.collect():
            totals[tuple(context)] = total
            distributions[tuple(context)] = backoff * distributions[tuple(context[1:])]
        for *context, word, count, _ in level.ngrams.collect():
            discounted_count = count - level.discounts.loss(count)
            distributions[tuple(context)][word] = (
                discounted_count / totals[tuple(context)]
            )
    probabilities = np.array(list(distributions.values()))
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-12)
    assert probabilities.min() > 0

    texts = ["hot pair never seen w3", "hot " * 20_000]
    scores = model.score(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.n_known for row in scores] == [4, 20_001]
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_trigram_scoring_limits_shuffle_bytes_per_token(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(500)]
    rows = [(i, " ".join(rng.choices(words, k=1000))) for i in range(100)]
    bytes_before = get_shuffle_write_bytes(spark)
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") < 90, order=3
    ).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 25 * sum(
        row.n_tokens for row in scores
    )
    reference = ReferenceKatz([text for _, text in rows[:90]], order=3)
    expected = {i: reference.score(text) for i, text in rows}
    assert {row.doc_id: row.score for row in scores} == pytest.approx(
        expected, rel=1e-9
    )


def test_handles_empty_training_set_and_empty_input(spark):
    result_df = score_documents(documents(spark, [(1, "a b")]), is_training=False)
    assert collect_sorted_rows(result_df) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, [])).isEmpty()


def test_sample_base_scores_match_sql(spark, sample_dir):
    scores_df = score_documents(
        queries.read_table(spark, sample_dir, "documents"), order=1
    )
    base_scores_df = scores_df.select(
        "doc_id", "n_tokens", "train_tokens", "base_score"
    )
    assert_matches_sql(base_scores_df, sample_dir, queries_sql.UNIGRAM_BASE_SCORES)


def test_query_trains_on_all_but_held_out_fold(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    texts = {
        r.doc_id: r.text
        for r in queries.read_table(spark, sample_dir, "documents").collect()
    }
    reference = ReferenceKatz([texts[row.doc_id] for row in train_rows], order=3)
    assert [r.score for r in rows] == pytest.approx(
        [reference.score(texts[r.doc_id]) for r in rows]
    )


def test_query_uses_two_words_of_context(spark, tmp_path):
    held_out_ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2]
    train_ids = [i for i in range(100) if i not in held_out_ids]
    # Every bigram in the two held-out texts is equally frequent in the training set.
    rows = [
        *zip(train_ids, ["a x b", "c x d"] * 10),
        *zip(held_out_ids, ["a x b", "a x d"]),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    seen, unseen = scores_df.filter("held_out").sort("doc_id").collect()
    assert seen.score > unseen.score + 0.5


def test_discounts_match_katz_formula_and_sum_to_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    losses = Discounts.estimate(counts_of_counts).losses
    assert 1 - losses[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert sum(
        losses[r] * counts_of_counts[r] for r in counts_of_counts
    ) == pytest.approx(counts_of_counts[1])
    assert Discounts.estimate({2: 5}).losses == (0, 0.5, 0.5, 0.5, 0.5, 0.5, 0)


def test_hot_word_is_balanced_across_shards():
    rng = np.random.default_rng(0)
    ids = np.where(rng.random(200_000) < 0.5, 1, rng.integers(2, 10_002, 200_000))
    placement = Placement.plan(
        WordCounts(np.array([100_000, 10]), np.array([1, 10_000]), 2), 50
    )
    shards = placement.any_copy(
        np.stack([ids[:-1], ids[1:]]), np.arange(len(ids) - 1) // 100
    )
    assert np.bincount(shards).max() < 1.2 * len(ids) / 50


def test_pack_and_row_keys_support_ids_of_any_size():
    matrix = np.random.default_rng(0).choice([0, 1, 255, 2**40, 2**41], size=(4, 300))
    for records in (matrix, -matrix, matrix * 0):
        assert (unpack(pack(records)) == records).all()
    assert matrix.T[row_keys(matrix).argsort()].tolist() == sorted(matrix.T.tolist())
