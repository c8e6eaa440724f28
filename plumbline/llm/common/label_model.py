"""Estimate the accuracy of noisy labellers from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Weight of the prior, in rows. Stabilises the fit on small samples.
_PRIOR_PSEUDOCOUNT = 20.0
# Lower bound on a labeller's sensitivity plus specificity: every labeller is assumed to be
# better than chance.
_MIN_LIKELIHOOD_RATIO = 1.1
_MAX_ACCURACY = 0.999
_STEPS, _SETTLED = 200, 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LabelModel:
    """Model of labellers that vote +1, -1 or 0 (abstain), independently given the true class.

    The first class is positive and the rest are negative subclasses. ``shares`` holds the class
    priors, and ``accuracies`` holds each labeller's per-class accuracy when it does not abstain.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return self._memberships(votes)[0]

    def fitted(
        self, votes: np.ndarray, counts: np.ndarray, symmetric: bool = False
    ) -> Self:
        """Fit to vote patterns and their counts by expectation-maximisation, with this model as prior.

        A ``symmetric`` fit fixes the class priors and learns one accuracy per labeller across all
        classes, which is all that is identifiable for a labeller that only ever votes one way.
        """
        model, posteriors = self, self._memberships(votes)
        for _ in range(_STEPS):
            model = self._likeliest(votes, counts * posteriors, symmetric)
            previous = posteriors
            posteriors = model._memberships(votes)
            if np.abs(posteriors - previous).max(initial=0) < _SETTLED:
                break
        return model

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        """E-step: compute the posterior probability of each class for each row of votes."""
        positive_prob = np.vstack([self.accuracies[:1], 1 - self.accuracies[1:]])
        log_likelihood = (
            np.log(positive_prob) @ (votes > 0).T
            + np.log(1 - positive_prob) @ (votes < 0).T
        )
        joint = self.shares[:, None] * np.exp(log_likelihood)
        return joint / joint.sum(axis=0)

    def _likeliest(
        self, votes: np.ndarray, expected_counts: np.ndarray, symmetric: bool
    ) -> Self:
        """M-step: estimate the model from the expected row counts per class and vote pattern."""

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
        ) -> np.ndarray:
            return (successes + _PRIOR_PSEUDOCOUNT * prior) / (
                trials + _PRIOR_PSEUDOCOUNT
            )

        correct_votes = np.vstack(
            [expected_counts[:1] @ (votes > 0), expected_counts[1:] @ (votes < 0)]
        )
        total_votes = expected_counts @ (votes != 0)
        if symmetric:
            accuracies = estimate_rate(
                correct_votes.sum(axis=0), total_votes.sum(axis=0), self.accuracies
            )
            return LabelModel(
                self.shares,
                np.clip(accuracies, _MIN_LIKELIHOOD_RATIO / 2, _MAX_ACCURACY),
            )
        sensitivity, *specificities = estimate_rate(
            correct_votes, total_votes, self.accuracies
        )
        sensitivity = np.clip(sensitivity, _MIN_LIKELIHOOD_RATIO / 2, _MAX_ACCURACY)
        accuracies = np.vstack(
            [
                sensitivity,
                np.clip(
                    specificities, _MIN_LIKELIHOOD_RATIO - sensitivity, _MAX_ACCURACY
                ),
            ]
        )
        return LabelModel(
            estimate_rate(
                expected_counts.sum(axis=1), expected_counts.sum(), self.shares
            ),
            accuracies,
        )
