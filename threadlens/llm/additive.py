"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits shallow trees to one feature at a time and sums them into a lookup
table per feature. The feature pairs that best explain the residuals then get interaction tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from threadlens.llm.boosting import (
    BINS,
    Binning,
    split_gains,
    histogram,
    leaf_step,
    residuals_and_hessians,
    prior_logit,
    sigmoid,
)

PAIR_BINS = 16

Term = tuple[int, ...]


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each example's index into the flattened table of a feature or feature pair."""
    if len(term) == 1:
        return bins[term[0]]
    row_bins, col_bins = bins[list(term)] // (BINS // PAIR_BINS)
    return row_bins * PAIR_BINS + col_bins


@dataclass(frozen=True)
class AdditiveModel:
    """Model whose log-odds are the intercept plus one cell per table, keyed by feature indices."""

    binning: Binning
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binning(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_cell_indices(bins, term)]
        return sigmoid(logits)


def _fit_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree of at most ``depth`` levels to one feature and return the Newton step per bin."""
    gains = split_gains(sums)[:-1]
    if depth == 0 or gains.max(initial=0) <= 0:
        return np.full(sums.shape[1], leaf_step(sums.sum(axis=1)))
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    return np.concatenate([_fit_feature_tree(child, depth - 1) for child in children])


def _fit_row_first_tree(sums: np.ndarray) -> np.ndarray:
    """Return the steps of the best tree that splits once by row, then each child by column."""
    cumulative = sums.cumsum(axis=1)
    gains = split_gains(sums.sum(axis=2))
    gains += split_gains(cumulative).max(axis=1) + split_gains(
        cumulative[:, -1:] - cumulative
    ).max(axis=1)
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    steps = [_fit_feature_tree(child.sum(axis=1), depth=1) for child in children]
    return np.repeat(steps, [child.shape[1] for child in children], axis=0)


def _fit_pair_tree(sums: np.ndarray) -> np.ndarray:
    trees = _fit_row_first_tree(sums), _fit_row_first_tree(sums.swapaxes(1, 2)).T
    return max(trees, key=lambda steps: (steps * sums[0]).sum())


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int = 40,
    pairs: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit all main effects and the top ``pairs`` interactions. An empty training set predicts 0.5."""
    binning = Binning.fit(features)
    intercept = prior_logit(labels)
    bins = binning(features)
    logits = np.full(len(labels), intercept)

    def boost(
        terms: list[Term], fit_tree: Callable, *shape: int
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(shape) for term in terms}
        cells = {term: _cell_indices(bins, term) for term in terms}
        for term in terms * cycles:
            steps = learning_rate * fit_tree(
                histogram(cells[term], residuals_and_hessians(labels, logits), *shape)
            )
            tables[term] += steps
            logits[:] += steps.ravel()[cells[term]]
        return tables

    tables = boost(
        [(feature,) for feature in range(len(bins))], _fit_feature_tree, BINS
    )
    gradient_stats = residuals_and_hessians(labels, logits)

    def interaction_gain(pair: Term) -> float:
        sums = histogram(
            _cell_indices(bins, pair), gradient_stats, PAIR_BINS, PAIR_BINS
        )
        return (_fit_pair_tree(sums) * sums[0]).sum()

    top_pairs = sorted(
        combinations(range(len(bins)), 2), key=interaction_gain, reverse=True
    )[:pairs]
    tables |= boost(top_pairs, _fit_pair_tree, PAIR_BINS, PAIR_BINS)
    return AdditiveModel(binning, intercept, tables)
