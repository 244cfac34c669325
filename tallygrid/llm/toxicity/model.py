"""Estimate the probability that a document is toxic from the weights of its abusive clauses."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import Columns, document_texts, map_column
from tallygrid.llm.filtering import filter_by_text
from tallygrid.llm.sampling import bounded_sample
from tallygrid.llm.toxicity.learning import learn_insults
from tallygrid.llm.toxicity.lexicon import SEED_INSULTS, ClauseScorer
from tallygrid.plans.joins import broadcast_if_small
from tallygrid.plans.scratch import write_table

THRESHOLD = 0.3

# Without labels, one targeted insult or threat is toxic, as are two bare insults, but not just one.
_PRIOR_COEFFICIENTS = (-2.0, 4.0, 0.0)
_PRIOR_STRENGTH = 1.0
_PRIOR_LEAK, _PRIOR_DOCUMENTS = 0.01, 20
_TYPICAL_WORDS = 300
_FIT_STEPS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon and a logistic model that converts clause weights into a toxicity score.

    ``leak`` is the baseline score for text with no matched clause. Above that baseline, the score
    is a logistic function of the log total clause weight and the log word count.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS.split(), 1.0)
    )
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    leak: float = _PRIOR_LEAK

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_labelled: int = 20_000,
        max_terms: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the lexicon and logistic model on a sample of at most ``max_labelled`` documents.

        ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Null IDs and labels are ignored.
        Identical texts are deduplicated and treated as toxic if any copy is labelled toxic.
        Returns the default model if there are no labels.
        """
        labelled_df = _sample_labelled_docs(docs_df, labels_df, max_labelled)
        model = cls(learn_insults(labelled_df, max_terms))
        scored_table = (
            model._score(labelled_df).select("weight", "n_words", "toxic").toArrow()
        )
        sorted_table = scored_table.sort_by(
            [(name, "ascending") for name in scored_table.column_names]
        )
        weights, n_words, is_toxic = (
            column.to_numpy() for column in sorted_table.columns
        )
        has_match = weights > 0
        unmatched_labels = is_toxic[~has_match]
        leak = (unmatched_labels.sum() + _PRIOR_LEAK * _PRIOR_DOCUMENTS) / (
            len(unmatched_labels) + _PRIOR_DOCUMENTS
        )
        features = _build_features(weights[has_match], n_words[has_match])
        return replace(
            model,
            coefficients=_fit_logistic_regression(features, is_toxic[has_match]),
            leak=leak,
        )

    def score(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id, score, predicted, n_clauses, weight, worst_clause`` for each row.

        The score depends only on the row's full text. ``predicted`` is 1 for scores at or above
        ``threshold``. Null or empty text gets no clauses, a null ``worst_clause`` and the minimum
        score. Duplicate rows and null IDs are preserved, and empty input gives an empty result.
        """
        predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
        scored_df = self._score(document_texts(docs_df))
        return scored_df.select(
            "doc_id", "score", predicted, "n_clauses", "weight", "worst_clause"
        )

    def keep_clean(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs_df`` to rows that score below ``threshold``, preserving all columns."""
        return filter_by_text(
            docs_df, lambda chunk: self._score_chunk(chunk)[0] < threshold
        )

    def _score(self, texts_df: DataFrame) -> DataFrame:
        schema = "score DOUBLE, n_clauses LONG, weight DOUBLE, n_words LONG, worst_clause STRING"
        return map_column(texts_df, "text", self._score_chunk, schema)

    def _score_chunk(self, chunk: pa.Array) -> Columns:
        scorer = ClauseScorer(self.insults)
        texts = chunk.to_pylist()
        matches = [list(scorer.matches(text)) for text in texts]
        weights = np.array(
            [sum(weight for _, weight in clauses) for clauses in matches], float
        )
        n_words = np.array([text.count(" ") + text.count("\n") + 1 for text in texts])
        probabilities = np.zeros(len(texts))
        has_match = weights > 0
        features = _build_features(weights[has_match], n_words[has_match])
        probabilities[has_match] = _logistic(features @ self.coefficients)
        worst_clauses = [
            max(clauses, key=itemgetter(1))[0] if clauses else None
            for clauses in matches
        ]
        scores = 1 - (1 - self.leak) * (1 - probabilities)
        return scores, list(map(len, matches)), weights, n_words, worst_clauses


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    unique_labels_df = (
        labels_df.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels_df = bounded_sample(unique_labels_df, "doc_id", max_rows)
    texts_df = write_table(
        document_texts(docs_df)
        .join(broadcast_if_small(sampled_labels_df, max_rows), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Resample if needed: IDs that map to multiple texts can push the row count above max_rows.
    return (
        texts_df
        if texts_df.count() <= max_rows
        else bounded_sample(texts_df, "text", max_rows)
    )


def _build_features(weights: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(weights)), np.log(weights), np.log(n_words / _TYPICAL_WORDS)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization toward the prior coefficients.

    Updates use Böhning's bound on the Hessian, so they never overshoot.
    """
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(coefficients))
    )
    for _ in range(_FIT_STEPS):
        penalty_gradient = _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        residuals = is_toxic - _logistic(features @ coefficients)
        coefficients += inv_hessian_bound @ (features.T @ residuals - penalty_gradient)
    return tuple(coefficients.tolist())
