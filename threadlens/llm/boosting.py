"""Shared helpers for the boosted classifiers: feature collection, binning and Newton steps."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.arrays import from_lists, to_lists
from threadlens.llm.tasks import Columns, map_chunks

BINS = 64
# Added to a leaf's Hessian sum to shrink the steps of leaves with few examples.
L2_PENALTY = 1.0


def collect_features(
    examples: DataFrame, extract_features: Callable[[pa.RecordBatch], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Featurise a bounded example set in Spark and collect features and labels in id order."""

    def featurise_chunk(chunk: pa.RecordBatch) -> Columns:
        features = extract_features(chunk)
        vectors = to_lists(features.ravel(), np.full(len(features), features.shape[1]))
        return {"doc_id": chunk["doc_id"], "label": chunk["label"], "features": vectors}

    features_df = map_chunks(
        examples, featurise_chunk, "doc_id long, label int, features array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    values, widths = from_lists(table["features"])
    return values.reshape(len(table), widths.max(initial=0)), np.asarray(
        table["label"], float
    )


@dataclass(frozen=True)
class Binning:
    """Edges that discretise each feature into at most ``BINS`` roughly equal-frequency bins."""

    edges: list[np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray) -> "Binning":
        edges = []
        for column in features.T:
            values = np.unique(column)
            lower_idx = np.arange(len(values) - 1)
            if len(values) > BINS:
                quantiles = np.quantile(
                    column, np.arange(1, BINS) / BINS, method="lower"
                )
                lower_idx = np.unique(
                    np.searchsorted(values, quantiles).clip(max=len(values) - 2)
                )
            edges.append((values[lower_idx] + values[lower_idx + 1]) / 2)
        return cls(edges)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices, with one row per feature."""
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]
        return np.array(bins, np.intp).reshape(len(self.edges), len(features))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def residuals_and_hessians(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return each example's residual and Hessian under the logistic loss, as two rows."""
    probs = sigmoid(logits)
    return np.array([labels - probs, probs * (1 - probs)])


def histogram(cells: np.ndarray, gradient_stats: np.ndarray, *shape: int) -> np.ndarray:
    """Sum the residuals and Hessians in each cell of a table of the given shape."""
    sums = [np.bincount(cells, stat, np.prod(shape)) for stat in gradient_stats]
    return np.reshape(sums, (2, *shape))


def leaf_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_PENALTY)


def leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * leaf_step(sums)


def split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin of the last axis, relative to no split."""
    left_sums = sums.cumsum(axis=-1)
    parent_sums = left_sums[..., -1:]
    return (
        leaf_gain(left_sums)
        + leaf_gain(parent_sums - left_sums)
        - leaf_gain(parent_sums)
    )
