"""Estimate the accuracy of heuristic labellers from their agreement, without ground truth.

Based on Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM
algorithm" (1979). The model needs only the count of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

JUNK, ABSTAIN, GOOD = 0, 1, 2

# Prior pseudo-counts. Rows are classes (junk, good); columns are votes (junk, abstain, good).
_VOTE_PRIOR = np.array([[0.4, 0.5, 0.1], [0.1, 0.5, 0.4]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    class_shares: np.ndarray
    """Class priors for junk and good documents."""
    vote_chances: np.ndarray
    """Conditional vote probabilities, indexed by labeller, class and vote."""

    def chance_of_good(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        labellers = np.arange(len(self.vote_chances))
        joint = (
            self.vote_chances[labellers, :, patterns].prod(axis=1) * self.class_shares
        )
        return joint[:, 1] / joint.sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeller, excluding abstentions."""
        joint = self.vote_chances * self.class_shares[:, None]
        return (joint[:, 0, JUNK] + joint[:, 1, GOOD]) / joint[:, :, [JUNK, GOOD]].sum(
            axis=(1, 2)
        )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation on vote patterns weighted by document ``counts``.

    Documents with no junk votes are clamped to the good class. This prevents label switching and
    keeps the model from splitting a clean corpus into two classes.
    """
    one_hot = np.eye(3)[patterns]
    n_junk = one_hot[:, :, JUNK].sum(axis=1)
    n_good = one_hot[:, :, GOOD].sum(axis=1)
    p_good = np.where(n_junk > 0, n_good / np.maximum(n_junk + n_good, 1), 1.0)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
        votes = np.einsum("pc,plv->lcv", expected_counts, one_hot) + _VOTE_PRIOR
        class_sizes = expected_counts.sum(axis=0) + 1
        model = LabelModel(
            class_sizes / class_sizes.sum(), votes / votes.sum(axis=2, keepdims=True)
        )
        prev_p_good = p_good
        p_good = np.where(n_junk > 0, model.chance_of_good(patterns), 1.0)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
            break
    return model
