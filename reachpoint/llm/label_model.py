"""A generative label model that estimates voter accuracies and dependencies between voters.

Each voter (labelling function) either fires or abstains. Conditioned on the latent label, votes
follow a tree in which each voter depends on at most one other, which avoids double-counting
correlated voters (Chow and Liu, 1968; Ratner et al., 2016). Expectation maximisation fits the tree
and its probabilities to the vote pattern counts. Labelled rows guide the fit but are optional.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_PASSES, _PASSES_PER_TREE = 200, 25
# Pseudocount, split between labels by frequency, that keeps probabilities strictly between 0 and 1.
_SMOOTHING = 1.0
# This many votes on unlabelled rows give roughly the same evidence as one vote on a labelled row.
_UNLABELLED_PER_LABEL = 200


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of votes conditioned on a binary label.

    `rates[label, j, v]` is the probability that voter j fires given that `parents[j]` voted v.
    A root voter is its own parent, with equal rates for both values of v. `accuracies[j]` is the
    probability of label 1 given that voter j fires, and `correlations` holds the pairwise voter
    correlations conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior_accuracies: np.ndarray,
    ) -> Self:
        """Fit to `counts[i]` rows with binary `votes[i]` and label `labels[i]` (NaN if unknown).

        The influence of `prior_accuracies` decreases as a voter's vote count grows. If both labels
        are present, the total weight of the unlabelled rows is capped at that of the labelled rows,
        regardless of corpus size.
        """
        labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        evidence = np.where(labelled, weights, weights / _UNLABELLED_PER_LABEL) @ votes
        prior_weight = np.where(
            labelled, 0, 1 / (1 + (votes * evidence).max(axis=1, initial=0))
        )
        if (
            len(set(labels[labelled])) == 2
            and weights[~labelled].sum() > weights[labelled].sum()
        ):
            weights[~labelled] *= weights[labelled].sum() / weights[~labelled].sum()
        posterior = np.where(
            labelled, labels, (votes * prior_accuracies).max(axis=1, initial=0)
        )
        prior_probs = 1 - (1 - votes * prior_accuracies).prod(axis=1)
        # Lower the dependency threshold gradually: early on, weak dependencies would explain away
        # the voter agreement that identifies the label. Return the best model across all stages.
        models = []
        for step in range(_PASSES):
            smoothed = posterior + votes.any(axis=1) * prior_weight * (
                prior_probs - posterior
            )
            soft_counts = np.stack([1 - smoothed, smoothed]) * weights
            models.append(
                cls._maximize(
                    votes, soft_counts, weakest=0.5 * 0.3 ** (step // _PASSES_PER_TREE)
                )
            )
            posterior = np.where(labelled, labels, models[-1].posterior(votes))
        candidates = models[_PASSES_PER_TREE - 1 :: _PASSES_PER_TREE]
        return max(candidates, key=lambda model: model._merit(votes, weights, labels))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_negative, log_positive = self._log_chances(votes)
        return sigmoid(log_positive - log_negative)

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of votes."""
        rates = self.rates[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)

    def _merit(
        self, votes: np.ndarray, weights: np.ndarray, labels: np.ndarray
    ) -> float:
        """Return the observed-data log-likelihood minus a BIC penalty for each dependency."""
        log_joint = np.where(labels == [[1], [0]], -np.inf, self._log_chances(votes))
        n_dependencies = (self.parents != np.arange(len(self.parents))).sum()
        return weights @ np.logaddexp(*log_joint) - n_dependencies * _bic_penalty(
            weights
        )

    @classmethod
    def _maximize(
        cls, votes: np.ndarray, soft_counts: np.ndarray, weakest: float
    ) -> Self:
        """Run the M-step, given that `soft_counts[label, i]` rows have that label and `votes[i]`.

        Dependencies with a gain below `weakest` times the maximum gain are pruned.
        """
        priors = (soft_counts.sum(axis=1) + [0.9, 0.1]) / (soft_counts.sum() + 1)
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        joint = np.einsum(
            "yn,nia,njb->yijab", soft_counts, one_hot, one_hot, optimize=True
        )
        joint += (_SMOOTHING * priors / 4).reshape(2, 1, 1, 1, 1)
        totals = joint.sum(axis=(3, 4), keepdims=True)
        marginal_i = joint.sum(axis=4, keepdims=True)
        marginal_j = joint.sum(axis=3, keepdims=True)
        gain = (joint * np.log(joint * totals / (marginal_i * marginal_j))).sum(
            axis=(0, 3, 4)
        )
        np.fill_diagonal(gain, 0)
        parents = _maximum_spanning_forest(
            gain - max(_bic_penalty(soft_counts), weakest * gain.max(initial=0))
        )

        voters = np.arange(votes.shape[1])
        fire_rates = (marginal_i / totals)[:, voters, voters, 1, 0]
        conditional_rates = (joint / marginal_i)[:, parents, voters][..., 1]
        rates = np.where(
            (parents == voters)[:, None], fire_rates[..., None], conditional_rates
        )
        residuals = (joint - marginal_i * marginal_j / totals) / totals
        covariance = np.tensordot(priors, residuals[..., 1, 1], 1)
        std = np.sqrt(priors @ (fire_rates * (1 - fire_rates)))
        accuracies = priors[1] * fire_rates[1] / (priors @ fire_rates)
        return cls(
            priors[1], parents, rates, accuracies, covariance / np.outer(std, std)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _bic_penalty(weights: np.ndarray) -> float:
    """Return the Bayesian information criterion penalty for a dependency's two parameters."""
    return np.log(weights.sum() + 2)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return node parents in a maximum spanning forest of the positive edges (Prim's algorithm)."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
