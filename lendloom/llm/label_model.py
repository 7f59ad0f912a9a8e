"""A generative model that combines votes from noisy labeling functions into probabilistic labels.

Based on Ratner et al., "Data Programming" (2016). A document is either negative or in one of
several latent positive classes, since labeling functions (LFs) specialise: a lexicon for one
language does not fire on others. Given the class, each LF fires at its own rate and may depend on
one other LF. These dependencies form the tree with maximum conditional mutual information (Chow and
Liu, 1968), so correlated LFs are not double-counted. The model is fitted by expectation-maximisation
on the document count for each vote pattern.

Votes alone cannot distinguish a specialised LF from an inaccurate one. The number of positive
classes is therefore determined by the labelled examples, and is one if there are none.
"""

from dataclasses import dataclass

import numpy as np

# Priors, each with a pseudo-count of one document: the proportion of positives, and the rates at
# which an LF fires on negative and positive documents.
_PRIOR_CLASS_PROPORTION = 0.1
_PRIOR_FALSE_POSITIVE_RATE = 0.01
_PRIOR_TRUE_POSITIVE_RATE = 0.3
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Latent class 0 is the negative class.

    Attributes:
        shares: The proportion of documents in each latent class.
        parents: The index of the LF that each LF depends on, or its own index if it has no parent.
        rates: The probability that an LF fires, indexed by class, LF and parent vote.
        accuracies: The probability that an LF is correct when it fires (its precision).
        correlations: The within-class correlation matrix of the LFs.
    """

    shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of a binary vote matrix."""
        joint = self.likelihoods(votes)
        return 1 - joint[0] / joint.sum(axis=0)

    def likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each latent class and each row of votes."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        return self.shares[:, None] * np.where(votes, rates, 1 - rates).prod(axis=2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, weighted by their document ``counts``.

    ``known`` holds each pattern's ground-truth label, or NaN if it is unlabelled.
    """
    # Initialize assuming each vote is 75% accurate; the last LF to fire sets the latent class.
    positive_prob = np.where(np.isnan(known), 1 - 0.25 ** votes.sum(axis=1), known)
    last_fired_lf = (votes * np.arange(1, votes.shape[1] + 1)).max(axis=1)
    initial_class = np.where(
        np.isin(last_fired_lf, last_fired_lf[known == 1]), last_fired_lf, 0
    )
    positive_classes = np.union1d(initial_class, [0])
    posteriors = np.vstack(
        [
            1 - positive_prob,
            positive_prob * (initial_class == positive_classes[:, None]),
        ]
    )
    class_mask = np.vstack([known != 1, *[known != 0] * len(positive_classes)])
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(votes, counts * posteriors)
        joint = model.likelihoods(votes) * class_mask
        prev_posteriors = posteriors
        posteriors = joint / joint.sum(axis=0)
        if np.allclose(prev_posteriors, posteriors, atol=1e-6):
            break
    return model


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate model parameters from vote patterns and their per-class ``weights``."""
    lf_ids = np.arange(votes.shape[1])
    class_counts = weights.sum(axis=1)
    one_hot_votes = np.stack([1 - votes, votes], axis=2).reshape(
        len(votes), 2 * len(lf_ids)
    )
    # joint[k, i, a, j, b] is the weighted count in class k where LF i votes a and LF j votes b.
    joint = np.stack([(one_hot_votes.T * weight) @ one_hot_votes for weight in weights])
    joint = joint.reshape(len(class_counts), len(lf_ids), 2, len(lf_ids), 2)
    marginals = (weights @ one_hot_votes).reshape(len(class_counts), len(lf_ids), 2)
    independent_joint = np.einsum(
        "kia,kjb,k->kiajb", marginals, marginals, 1 / np.maximum(class_counts, 1e-9)
    )

    # Add a dependency only if its log-likelihood gain exceeds the BIC penalty.
    gains = (joint * np.log((joint + 1e-9) / (independent_joint + 1e-9))).sum(
        axis=(0, 2, 4)
    )
    parents = _find_max_spanning_forest(
        gains - len(class_counts) / 2 * np.log(class_counts.sum() + 2)
    )

    is_positive = np.arange(len(class_counts)) > 0
    prior_rates = np.where(
        is_positive, _PRIOR_TRUE_POSITIVE_RATE, _PRIOR_FALSE_POSITIVE_RATE
    )
    marginal_rates = (marginals[:, :, 1] + prior_rates[:, None]) / (
        class_counts[:, None] + 1
    )
    parent_joint = joint[:, parents, :, lf_ids, :].transpose(1, 0, 2, 3)
    conditional_rates = (parent_joint[..., 1] + marginal_rates[..., None]) / (
        parent_joint.sum(axis=3) + 1
    )
    rates = np.where(
        (parents == lf_ids)[:, None], marginal_rates[..., None], conditional_rates
    )

    class_probs = class_counts + np.where(
        is_positive,
        _PRIOR_CLASS_PROPORTION / len(class_counts),
        1 - _PRIOR_CLASS_PROPORTION,
    )
    class_probs /= class_probs.sum()
    accuracies = 1 - class_probs[0] * marginal_rates[0] / (class_probs @ marginal_rates)
    covariance = (joint - independent_joint)[:, :, 1, :, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        class_probs, parents, rates, accuracies, covariance / np.outer(std, std)
    )


def _find_max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the forest with maximum total gain, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
