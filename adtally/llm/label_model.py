"""A generative label model for weak supervision, based on data programming (Ratner et al., 2016).

Each labelling function (LF) fires with a probability that depends on a latent label. To avoid
double-counting LFs with correlated errors, each may also depend on one parent LF, along the tree
that maximizes their conditional mutual information (Chow and Liu, 1968). The tree and the
probabilities are fitted by expectation-maximization (EM).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 50
_PSEUDO_COUNT = 0.05
_MIN_LABELLED_SHARE = 0.25
# A parent must explain at least this fraction of an LF's conditional entropy given the label.
_MIN_DEPENDENCE = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of LF votes given a latent binary label.

    ``joint[label, j, k, a, b]`` is the joint probability of the label, LF j voting ``a`` and LF k
    voting ``b``. LFs are indexed from 1. Index 0 is a dummy root that never fires and is the parent
    of LFs that depend on no other.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model to distinct rows of binary ``votes`` with frequencies ``counts``.

        ``labels`` is 0 or 1 for labelled rows and NaN otherwise. Known labels are held fixed and
        upweighted so that they anchor the latent label regardless of corpus size.
        """
        is_labelled = ~np.isnan(labels)
        labelled_weight = max(
            1, _MIN_LABELLED_SHARE * counts.sum() / max(counts[is_labelled].sum(), 1)
        )
        weights = np.where(is_labelled, labelled_weight, 1) * counts

        def run_em(posteriors: np.ndarray) -> Self:
            for _ in range(_ITERATIONS):
                model = cls._likeliest(
                    votes, weights, np.where(is_labelled, labels, posteriors)
                )
                posteriors = model.posterior(votes)
            return model

        def log_likelihood(model: Self) -> float:
            log_negative, log_positive = model._log_chances(votes)
            log_labelled = np.where(labels == 1, log_positive, log_negative)
            return weights @ np.where(
                is_labelled, log_labelled, np.logaddexp(log_negative, log_positive)
            )

        # EM can mistake a group of correlated LFs for the label, so restart it from each LF's votes.
        initial_posteriors = [
            np.minimum(votes.sum(axis=1) / 3, 1) ** 2,
            *votes.T[votes.any(axis=0)],
        ]
        return max(map(run_em, initial_posteriors), key=log_likelihood)

    @classmethod
    def _likeliest(
        cls, votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
    ) -> Self:
        votes = np.pad(votes, ((0, 0), (1, 0)))
        one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
        label_weights = np.stack([1 - posteriors, posteriors]) * weights
        joint = (
            np.einsum("ln,nja,nkb->ljkab", label_weights, one_hot, one_hot)
            + _PSEUDO_COUNT
        )
        joint /= joint[:, 0, 0].sum()
        marginal_product = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        mutual_info = joint * np.log(
            joint * joint.sum((3, 4), keepdims=True) / marginal_product
        )
        mutual_info = mutual_info.sum((0, 3, 4))
        mutual_info[0] = _MIN_DEPENDENCE * mutual_info.diagonal()
        return cls(joint, _maximum_spanning_tree(mutual_info))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_probs = self._log_chances(votes)
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(votes.shape[1])
        parents = self.parents[1:]
        joint_with_parent = self.joint[:, lf_indices + 1, parents]
        log_conditionals = np.log(
            joint_with_parent / joint_with_parent.sum(2, keepdims=True)
        )
        parent_votes = np.pad(votes, ((0, 0), (1, 0)))[:, parents]
        log_priors = np.log(self.joint[:, 0, 0].sum((1, 2)))
        return np.c_[log_priors] + log_conditionals[
            :, lf_indices, votes, parent_votes
        ].sum(2)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated precision of each LF: the probability of label 1 given that it fires."""
        fire_probs = self.joint[:, 1:, 0, 1].sum(-1)
        return fire_probs[1] / fire_probs.sum(0)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix of the LFs, conditional on each label."""
        conditional = (self.joint / self.joint.sum((3, 4), keepdims=True))[:, 1:, 1:]
        p_j = conditional[..., 1, :].sum(-1)
        p_k = conditional[..., 1].sum(-1)
        return (conditional[..., 1, 1] - p_j * p_k) / np.sqrt(
            p_j * (1 - p_j) * p_k * (1 - p_k)
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = divmod(int(cut_weights.argmax()), len(weights))
        parents[child], in_tree[child] = parent, True
    return parents
