"""Gradient-boosted trees on binned features, with isotonic calibration of their log-odds."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from threadlens.llm.boosting import (
    BINS,
    Binning,
    split_gains,
    histogram,
    leaf_step,
    residuals_and_hessians,
    prior_logit,
)

CALIBRATION_FOLDS = 3


class Tree(NamedTuple):
    """A complete binary tree, storing each node's split feature and bin threshold per level.

    Bins up to and including the threshold go to the left child.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray


def _descend(
    bins: np.ndarray, nodes: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (bins[feature[nodes], np.arange(len(nodes))] > threshold[nodes])


def _predict_margins(trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    margins = np.zeros(bins.shape[1])
    for tree in trees:
        nodes = np.zeros(bins.shape[1], np.intp)
        for level in tree.levels:
            nodes = _descend(bins, nodes, *level)
        margins += tree.leaves[nodes]
    return margins


def _fit_boosted_trees(
    bins: np.ndarray, labels: np.ndarray, rounds: int, depth: int, learning_rate: float
) -> list[Tree]:
    trees = [Tree([], np.array([prior_logit(labels)]))]
    logits = _predict_margins(trees, bins)
    for _ in range(rounds):
        grad_stats, nodes, levels = (
            residuals_and_hessians(labels, logits),
            np.zeros(len(labels), np.intp),
            [],
        )
        for n_nodes in 2 ** np.arange(depth):
            histograms = [
                histogram(nodes * BINS + row, grad_stats, n_nodes, BINS) for row in bins
            ]
            gains = split_gains(np.stack(histograms, axis=2))
            levels.append(np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS))
            nodes = _descend(bins, nodes, *levels[-1])
        trees.append(
            Tree(
                levels,
                learning_rate * leaf_step(histogram(nodes, grad_stats, 2**depth)),
            )
        )
        logits += trees[-1].leaves[nodes]
    return trees


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each pool's mean margin and positive rate."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in np.column_stack(
        [counts, np.bincount(inverse, labels), values * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, positives, margin_sums = np.transpose(pools)
    return margin_sums / sizes, positives / sizes


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble with an isotonic calibration curve through (``margins``, ``shares``)."""

    binning: Binning
    trees: list[Tree]
    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.interp(
            _predict_margins(self.trees, self.binning(features)),
            self.margins,
            self.shares,
        )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
) -> CalibratedTrees:
    """Fit boosted trees on all examples and calibrate them on out-of-fold margins.

    With no examples, the model always predicts probability 0.
    """
    binning = Binning.fit(features)
    if not len(labels):
        return CalibratedTrees(binning, [], np.zeros(1), np.zeros(1))
    bins = binning(features)
    oof_margins = np.zeros(len(labels))
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        trees = _fit_boosted_trees(
            bins.compress(~held_out, axis=1),
            labels[~held_out],
            rounds,
            depth,
            learning_rate,
        )
        oof_margins[held_out] = _predict_margins(trees, bins[:, held_out])
    trees = _fit_boosted_trees(bins, labels, rounds, depth, learning_rate)
    return CalibratedTrees(binning, trees, *fit_isotonic(oof_margins, labels))
