"""Weak supervision label model that estimates rule accuracy from agreement alone (after Dawid and Skene, 1979).

Each document has a latent label, good or bad. Rules are conditionally independent given that label, and each has its
own probabilities of voting good, voting bad or abstaining. Expectation-maximisation fits these probabilities to the
frequency of each vote combination in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1

# Fitting stores one count per vote combination; this limit allows at most 531,441 combinations.
MAX_RULES = 12

# Priors: the (bad, abstain, good) vote probabilities for bad and for good documents, and the fraction of good
# documents. They are weighted as a pseudo-count of documents per class. This keeps a small or entirely clean corpus
# from being forced into two classes, and has less influence as the corpus grows.
_PRIOR_VOTE_PROBS = np.array([[0.40, 0.30, 0.30], [0.01, 0.19, 0.80]])
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_DOCUMENTS = 50

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """`chances[label, rule, vote + 1]` is the probability of a vote given a bad (0) or good (1) document."""

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, votes: Column, num_rules: int) -> LabelModel:
        """Fit the model to the `votes` array column. Only the count of each combination is collected to the driver."""
        if not 0 < num_rules <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")
        count_rows = sorted(df.groupBy(votes.alias("votes")).count().collect())
        combinations = np.array([row["votes"] for row in count_rows], int).reshape(
            -1, num_rules
        )
        return cls.from_counts(
            combinations, np.array([row["count"] for row in count_rows], float)
        )

    @classmethod
    def from_counts(cls, combinations: np.ndarray, counts: np.ndarray) -> LabelModel:
        one_hot = np.eye(3)[combinations + 1]
        prior = np.repeat(_PRIOR_VOTE_PROBS[:, None], combinations.shape[1], axis=1)
        model = cls(_PRIOR_GOOD_FRACTION, prior)
        for _ in range(_MAX_ITERATIONS):
            log_odds = model.prior_log_odds + np.einsum(
                "crv,rv->c", one_hot, model.evidence
            )
            good_counts = counts * np.exp(-np.logaddexp(0, -log_odds))
            vote_counts = (
                np.einsum(
                    "kc,crv->krv",
                    np.stack([counts - good_counts, good_counts]),
                    one_hot,
                )
                + _PRIOR_DOCUMENTS * prior
            )
            good_fraction = (
                good_counts.sum() + _PRIOR_DOCUMENTS * _PRIOR_GOOD_FRACTION
            ) / (counts.sum() + _PRIOR_DOCUMENTS)
            model, prev_model = (
                cls(
                    float(good_fraction),
                    vote_counts / vote_counts.sum(axis=2, keepdims=True),
                ),
                model,
            )
            if (
                np.abs(model.chances - prev_model.chances).max()
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratio (good versus bad) for each rule and vote."""
        return np.log(self.chances[1] / self.chances[0])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint_probs = (
            self.chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct_probs = joint_probs[0, :, BAD + 1] + joint_probs[1, :, GOOD + 1]
        return correct_probs / (
            correct_probs + joint_probs[1, :, BAD + 1] + joint_probs[0, :, GOOD + 1]
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        terms = (
            lit(log_ratios.tolist())[votes[rule_idx] + 1]
            for rule_idx, log_ratios in enumerate(self.evidence)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))
