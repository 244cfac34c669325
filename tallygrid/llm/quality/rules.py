"""Heuristic labeling rules, and document quality scoring and filtering based on their votes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.batches import document_texts
from tallygrid.llm.filtering import drop_rejected
from tallygrid.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from tallygrid.llm.quality.measures import measure_texts
from tallygrid.plans.scratch import write_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The model is fitted on the counts of all vote patterns, of which there are at most 3 ** n_rules.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling rule with two SQL predicates on the text measures. Abstains if neither matches."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("noise", "n_noisy_words > 0.2 * n_words", "n_noisy_words < 0.02 * n_words"),
    Rule("capitals", "n_upper_words > 0.5 * n_words", "n_upper_words < 0.1 * n_words"),
    Rule(
        "letters", "n_letter_words < 0.8 * n_words", "n_letter_words > 0.95 * n_words"
    ),
    Rule(
        "function_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    Rule(
        "top_word",
        "top_word_count > 0.2 * n_words + 2",
        "top_word_count < 0.1 * n_words",
    ),
    # Vocabulary grows sublinearly with text length (Heaps' law), so use power-law thresholds.
    Rule(
        "variety",
        "n_distinct_words < pow(n_words, 0.65)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_dup_lines < 0.1 * (n_lines - 1)",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.2 * (n_lines - 1)",
        "n_ended_lines > 0.7 * n_lines",
    ),
)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score every row, returning ``doc_id``, the text measures and four additional columns.

    ``votes`` has one vote per rule. ``quality`` is the posterior probability of a good document
    under a label model fitted to the votes on all rows. ``base_failed`` flags texts that fail the
    baseline length or repetition check. ``kept`` is true for the remaining rows whose quality is
    at least ``min_probability``.

    A null or empty text has no words and fails the baseline check. Duplicate rows are each counted
    and returned, null ``doc_id`` values are preserved, and empty input returns an empty result.
    """
    return _score_texts(document_texts(docs), rules, min_probability)


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows :func:`score_quality` marks ``kept``, preserving all columns."""
    return drop_rejected(
        docs,
        lambda texts: _score_texts(texts, rules, min_probability).filter(
            ~F.col("kept")
        ),
    )


def fit_votes(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows, e.g. to inspect rule accuracies."""
    pattern_counts = sorted(map(tuple, votes_df.groupBy("votes").count().collect()))
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, n_rules)
    return fit_label_model(votes, np.array([count for _, count in pattern_counts]))


def _score_texts(
    texts: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, got {len(rules)}"
        )
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = write_table(measure_texts(texts).withColumn("votes", votes))
    model = fit_votes(votes_df, len(rules))

    log_odds = F.lit(model.prior_log_odds)
    for i, (bad_weight, good_weight) in enumerate(
        zip(model.evidence(BAD), model.evidence(GOOD))
    ):
        log_odds += F.lit([float(bad_weight), 0.0, float(good_weight)])[
            F.col("votes")[i] - BAD
        ]
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {"quality": 1 / (1 + F.exp(-log_odds)), "base_failed": failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )
