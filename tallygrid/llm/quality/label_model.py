"""Estimate each rule's accuracy from agreement between rules, without ground-truth labels.

Implements the model of Dawid and Skene (1979): votes are conditionally independent given a
document's latent class. Each rule has a separate accuracy per class, because a rule that targets
one kind of low-quality text is not expected to detect the other kinds.
"""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Priors for the fraction of good documents and for the accuracy of a non-abstaining rule on bad and
# good documents. They are weighted as a fixed fraction of the corpus, and keep the two classes from
# changing meaning when the corpus contains only one of them.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = np.array([[0.5], [0.99]])
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class LabelModel:
    """Class prior and per-rule accuracy on bad (row 0) and good (row 1) documents."""

    good_share: float
    accuracy: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each rule's log-likelihood ratio for a ``GOOD`` or ``BAD`` vote.

        Abstentions do not contribute to the log odds.
        """
        tnr, tpr = self.accuracy
        return np.log(tpr / (1 - tnr) if vote == GOOD else (1 - tpr) / tnr)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good document for each row of votes."""
        log_odds = self.prior_log_odds + sum(
            (votes == v) @ self.evidence(v) for v in (BAD, GOOD)
        )
        return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> LabelModel:
    """Fit by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``.

    Empty input returns the prior. A rule that performs worse than chance gets zero weight; its
    votes are never inverted.
    """
    weights = counts / max(1, counts.sum())
    model = LabelModel(
        _PRIOR_GOOD_SHARE, np.repeat(_PRIOR_ACCURACY, votes.shape[1], axis=1)
    )
    for _ in range(max_iterations):
        good_weights = weights * model.posterior(votes)
        bad_weights = weights - good_weights
        correct_votes = np.stack(
            [bad_weights @ (votes == BAD), good_weights @ (votes == GOOD)]
        )
        total_votes = np.stack([bad_weights, good_weights]) @ (votes != ABSTAIN)
        accuracy = (correct_votes + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_WEIGHT
        )
        accuracy[0] = np.maximum(accuracy[0], 1 - accuracy[1])
        good_share = (good_weights.sum() + _PRIOR_WEIGHT * _PRIOR_GOOD_SHARE) / (
            weights.sum() + _PRIOR_WEIGHT
        )
        delta = max(
            abs(good_share - model.good_share), np.abs(accuracy - model.accuracy).max()
        )
        model = LabelModel(float(good_share), accuracy)
        if delta < tolerance:
            break
    return model
