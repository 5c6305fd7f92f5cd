"""A generative label model that combines noisy votes into probabilistic labels.

Each voter (labelling function) fires with a probability conditioned on the latent label and on one
other voter. These dependencies form a tree, chosen by mutual information (Chow and Liu, 1968), so
that correlated voters are not double-counted. Expectation-maximisation fits the tree and the
probabilities from the counts of vote patterns. Known labels are used but not required.
"""

from dataclasses import dataclass

import numpy as np

from vacanta.llm.learning import sigmoid

_PRIOR_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with tree-structured voter dependencies.

    ``joint[y, i, j, a, b]`` is the probability that voters i and j vote a and b given label y.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        voters = np.arange(len(self.parents))
        parent_joint = self.joint[:, voters, self.parents]
        probs = parent_joint / parent_joint.sum(axis=2, keepdims=True)
        is_root = self.parents == voters
        probs[:, is_root] = parent_joint[:, is_root].sum(axis=3, keepdims=True)
        loglik_neg, loglik_pos = np.log(probs)[
            :, voters, votes, votes[:, self.parents]
        ].sum(axis=2)
        return sigmoid(loglik_pos - loglik_neg + np.log(self.prior / (1 - self.prior)))

    @property
    def firing(self) -> np.ndarray:
        """The probability that each voter fires, given each label."""
        return self.joint[:, :, 0, 1].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 given that it fires."""
        false_positive, true_positive = self.firing * [[1 - self.prior], [self.prior]]
        return true_positive / (false_positive + true_positive)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, given each label."""
        mean = self.firing[:, :, None]
        std = np.sqrt(mean * (1 - mean))
        return (self.joint[..., 1, 1] - mean * mean.mT) / (std * std.mT)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 100
) -> LabelModel:
    """Fit the model on distinct rows of ``votes``, each with a count and label (NaN if unknown)."""
    one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
    posteriors = np.where(np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels)
    for step in range(steps):
        expected_counts = np.stack([1 - posteriors, posteriors]) * counts
        joint = np.einsum(
            "yn,nia,njb->yijab", expected_counts, one_hot, one_hot, optimize=True
        )
        # Smooth in proportion to the class priors, so a voter that never fired has no influence.
        priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2)
        joint += 2 * _PRIOR_COUNT * priors[:, None, None, None, None]
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        model = LabelModel(priors[1], joint, _build_dependency_tree(joint, priors))
        posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
    return model


def _build_dependency_tree(joint: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree over mutual information.

    The root is its own parent.
    """
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    mutual_info = np.einsum("y,yijab->ij", priors, joint * np.log(joint / independent))
    parents = np.zeros(len(mutual_info), np.int64)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(~in_tree[:, None] & in_tree, mutual_info, -np.inf)
        child, parent = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
