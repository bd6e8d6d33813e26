"""A generative label model for noisy, correlated binary labelling functions, or LFs (after Ratner et al., 2016).

Conditioned on the class, the LFs form a tree in which each depends on one parent (Chow and Liu, 1968), so redundant
LFs are not double-counted. Expectation-maximisation learns the class balance, the tree structure and each LF's firing
rates from the frequency of each vote pattern. Ground-truth labels anchor the model but are optional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.llm.linear import sigmoid

ROUNDS = 50
MIN_MUTUAL_INFORMATION = (
    1e-3  # threshold for treating two LFs as dependent, in nats per item
)

_PSEUDOCOUNT = 0.01


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, a, j, b]`` is the joint probability of class ``y``, LF ``i`` voting ``a`` and ``j`` voting ``b``.

    ``parents`` holds the index of each LF's parent; an LF with no parent points to itself.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        items: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        """Fit the model to rows of ``votes`` (0 or 1 per LF), weighted by the counts in ``items``.

        ``labels`` holds 0, 1 or NaN for unlabelled rows, and ``initial_probs`` the initial probabilities of class 1.
        The total weight of unlabelled items is capped at that of labelled items, so the classes stay aligned with the
        labels.
        """
        labelled = ~np.isnan(labels)
        if labelled.any():
            items = np.where(
                labelled,
                items,
                items * min(1, items[labelled].sum() / max(items[~labelled].sum(), 1)),
            )
        num_lfs, probs = votes.shape[1], np.where(labelled, labels, initial_probs)
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(np.float64)
        )
        for _ in range(ROUNDS):
            counts = (
                np.stack(
                    [
                        one_hot.T * (items * prob) @ one_hot
                        for prob in (1 - probs, probs)
                    ]
                )
                + _PSEUDOCOUNT
            )
            joint = counts.reshape(2, num_lfs, 2, num_lfs, 2) / (
                items.sum() + 8 * _PSEUDOCOUNT
            )
            model = cls(joint, _build_dependency_tree(joint))
            probs = np.where(labelled, labels, model.posterior(votes))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        marginals = _compute_marginals(self.joint)
        log_odds = np.full(len(votes), np.log(self.balance / (1 - self.balance)))
        for lf, parent in enumerate(self.parents):
            lf_votes = votes[:, lf]
            parent_votes = votes[:, parent]
            if parent == lf:
                likelihood = marginals[:, lf, lf_votes] / marginals[:, lf].sum(
                    axis=1, keepdims=True
                )
            else:
                likelihood = (
                    self.joint[:, lf, lf_votes, parent, parent_votes]
                    / marginals[:, parent, parent_votes]
                )
            log_odds += np.log(likelihood[1] / likelihood[0])
        return sigmoid(log_odds)

    @property
    def balance(self) -> float:
        """The prior probability of class 1."""
        return float(_compute_marginals(self.joint)[1, 0].sum())

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability of class 1 given that it fires."""
        firing_probs = _compute_marginals(self.joint)[:, :, 1]
        return firing_probs[1] / firing_probs.sum(axis=0)

    def recalls(self) -> np.ndarray:
        """Return each LF's recall: the probability that it fires given class 1."""
        return _compute_marginals(self.joint)[1, :, 1] / self.balance

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs after conditioning on the class."""
        firing_probs = _compute_marginals(self.joint)[:, :, 1]
        priors = np.array([1 - self.balance, self.balance])
        covariance = (
            self.joint[:, :, 1, :, 1]
            - firing_probs[:, :, None] * firing_probs[:, None] / priors[:, None, None]
        ).sum(0)
        variance = (firing_probs - firing_probs**2 / priors[:, None]).sum(axis=0)
        np.fill_diagonal(covariance, variance)
        return covariance / np.sqrt(np.outer(variance, variance))


def _compute_marginals(joint: np.ndarray) -> np.ndarray:
    """Return the marginal distribution over class and vote for each LF."""
    return joint[:, :, :, 0].sum(axis=3)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest weighted by class-conditional mutual information."""
    marginals = _compute_marginals(joint)
    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / marginals[:, 0].sum(axis=1)
    )
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
    parents = np.arange(len(mutual_info))
    unvisited = np.ones(len(mutual_info), bool)
    best_weights = np.full(len(mutual_info), MIN_MUTUAL_INFORMATION)
    while unvisited.any():
        lf = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[lf] = False
        improved = unvisited & (mutual_info[lf] > best_weights)
        parents[improved], best_weights[improved] = lf, mutual_info[lf, improved]
    return parents
