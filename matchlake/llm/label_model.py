"""A generative model that infers probabilistic labels from noisy, correlated labeling functions.

As in data programming (Ratner et al., 2016), the true label is a latent variable that generates the
votes. Each labeling function (voter) may also depend on one other voter, so two redundant voters
carry about the same weight as one. The model is fitted by expectation maximization (EM) on vote
pattern counts, so its cost is independent of the number of documents.
"""

from dataclasses import dataclass, replace

import numpy as np

from matchlake.llm.examples import probability

ABSTAIN, WEAK, STRONG = LEVELS = range(3)
UNKNOWN = -1
# Initial probability of label 1, indexed by the highest vote.
_INITIAL_PROBABILITIES = np.array([0.01, 0.3, 0.9])
# Pseudocounts for every count table, by label and vote. They make a vote evidence for label 1.
_PRIOR_VOTES = np.array([[0.98, 0.019, 0.001], [0.8, 0.1, 0.1]])
_MAX_ITERATIONS = 500
_EPSILON = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Label model with conditional probabilities in ``tables[voter, label, parent's vote, vote]``.

    A voter without a parent has ``UNKNOWN`` in ``parents`` and uses the ``ABSTAIN`` row.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    # Precision of each voter: the probability of label 1 when it does not abstain.
    accuracies: np.ndarray | None = None
    # Pairwise conditional mutual information between voters given the label, in nats.
    dependence: np.ndarray | None = None

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes with label 0 and with label 1."""
        voters = np.arange(votes.shape[1])
        likelihoods = self.tables[
            voters, :, _get_parent_votes(votes, self.parents), votes
        ]
        return np.log(likelihoods).sum(axis=1) + np.log([1 - self.prior, self.prior])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_negative, log_positive = self.log_joint(votes).T
        return probability(log_positive - log_negative)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == UNKNOWN, ABSTAIN, votes[:, parents])


def _compute_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_voters = votes.shape[1]
    one_hot = np.eye(len(LEVELS))[votes].reshape(len(votes), num_voters * len(LEVELS))
    mutual_info = np.zeros((num_voters, num_voters))
    for weight in weights.T:
        joint = one_hot.T @ (one_hot * weight[:, None])
        marginal = weight @ one_hot
        expected = np.outer(marginal, marginal) / max(weight.sum(), 1e-12)
        terms = joint * np.log((joint + 1e-12) / (expected + 1e-12))
        mutual_info += terms.reshape(
            num_voters, len(LEVELS), num_voters, len(LEVELS)
        ).sum(axis=(1, 3))
    return mutual_info / max(weights.sum(), 1)


def _find_max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of positive gains (Prim)."""
    parents = np.full(len(gains), UNKNOWN)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents


def _fit_forest(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, parents: np.ndarray
) -> tuple[float, LabelModel]:
    """Run EM for a fixed dependency forest; return the BIC score (higher is better) and model."""
    one_hot, parent_one_hot = (
        np.eye(len(LEVELS))[v] for v in (votes, _get_parent_votes(votes, parents))
    )
    posterior = np.where(
        labels == UNKNOWN,
        _INITIAL_PROBABILITIES[votes.max(axis=1, initial=ABSTAIN)],
        labels,
    )
    for _ in range(_MAX_ITERATIONS):
        weights = np.column_stack([1 - posterior, posterior]) * counts[:, None]
        tables = (
            np.einsum("pl,pvg,pvc->vlgc", weights, parent_one_hot, one_hot)
            + _PRIOR_VOTES[:, None]
        )
        prior = (posterior @ counts + 1) / (counts.sum() + 2)
        model = LabelModel(prior, parents, tables / tables.sum(axis=3, keepdims=True))
        previous = posterior
        posterior = np.where(labels == UNKNOWN, model.posterior(votes), labels)
        if np.abs(posterior - previous) @ counts <= 1e-6 * counts.sum():
            break

    masked_log_joint = np.where(
        labels[:, None] == [1, 0], -np.inf, model.log_joint(votes)
    )
    penalty = (
        (len(LEVELS) - 1) ** 2 * np.log(counts.sum() + 2) * (parents != UNKNOWN).sum()
    )
    false_positives, true_positives = weights.T @ (votes != ABSTAIN)
    estimates = {
        "accuracies": (true_positives + 1) / (true_positives + false_positives + 2),
        "dependence": _compute_mutual_information(votes, weights),
    }
    return counts @ np.logaddexp(*masked_log_joint.T) - penalty, replace(
        model, **estimates
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct rows of ``votes``, weighted by their document ``counts``.

    ``labels`` holds each row's known label or ``UNKNOWN``; all rows may be unlabeled.

    Voters may agree because they are accurate or because they are correlated. To tell these apart,
    forests with increasing numbers of the strongest dependencies (Chow and Liu, 1968) are each
    fitted from scratch, and the best is kept. Dependencies are ranked first by mutual information,
    then by conditional mutual information under the best model so far.
    """
    best_fit = _fit_forest(votes, counts, labels, np.full(votes.shape[1], UNKNOWN))
    mutual_info = _compute_mutual_information(votes, counts[:, None])
    for _ in range(2):
        parents = _find_max_spanning_forest(mutual_info - _EPSILON)
        for threshold in mutual_info[parents != UNKNOWN, parents[parents != UNKNOWN]]:
            forest = _find_max_spanning_forest(mutual_info - threshold + _EPSILON)
            best_fit = max(
                best_fit,
                _fit_forest(votes, counts, labels, forest),
                key=lambda fit: fit[0],
            )
        mutual_info = best_fit[1].dependence
    return best_fit[1]
