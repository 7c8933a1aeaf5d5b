"""Vectorized inference of document-topic distributions, for use inside Spark tasks.

Implements the variational E-step of Hoffman, Blei and Bach (2010). Documents of similar length are
packed into dense blocks, one per column, so a single array operation updates thousands of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3
# Target sizes: bytes of documents buffered per task, and term-topic pairs per block.
CHUNK_BYTES = 16 << 20
BLOCK_SIZE = 1 << 16
# Approximate cost, in iterations, of repacking a document into a new block.
REGROUP_STEPS = 2
_MIN_LIKELIHOOD = 1e-100
_DIGAMMA_SERIES = (
    8191 / 98304,
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)
# Dropping a double's low bits maps it to one of 512 equal intervals between adjacent powers of two.
_PIECE_SHIFT = 43
# Below this range exp(digamma) underflows to 0, and no document's weight reaches the upper bound.
_FIRST_PIECE, _LAST_PIECE = np.array([2.0**-10, 2.0**50]).view(np.int64) >> _PIECE_SHIFT


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ln Gamma for positive inputs, matching MLlib to within 1e-12."""
    shifted, pair_product = x + 5.5, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    total = 0.0
    for coefficient in _DIGAMMA_SERIES:
        total += coefficient
        total *= inverse_square
    total += np.log(shifted)
    # Recurrence from x + 6 down to x: subtract 1 / x through 1 / (x + 5), paired from both ends.
    total -= (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Reproduce the error in MLlib's series (evaluated at 49 or above), as it affects the mixtures.
    correction = x - np.floor(x)
    correction += 49
    np.maximum(correction, x, out=correction)
    correction *= correction
    correction *= correction
    total -= np.divide(1 / 60, correction, out=correction)
    return total


@cache
def _digamma_cubics() -> np.ndarray:
    """Interpolate ``digamma`` with piecewise cubics, using four Chebyshev nodes per interval.

    Returns one row per interval with the coefficients of x^0 to x^3.
    """
    edges = (np.arange(_FIRST_PIECE, _LAST_PIECE + 2) << _PIECE_SHIFT).view(np.float64)
    nodes = (
        edges[:-1]
        + np.diff(edges) * np.sin(np.pi / 16 * np.arange(1, 8, 2)[:, None]) ** 2
    )
    coeffs = digamma(nodes)
    for order in (1, 2, 3):
        coeffs[order:] = np.diff(coeffs[order - 1 :], axis=0) / (
            nodes[order:] - nodes[:-order]
        )
    for order in (2, 1, 0):
        coeffs[order:-1] -= nodes[order] * coeffs[order + 1 :]
    return coeffs.T.copy()


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Interpolate ``exp(digamma(x))`` from a lookup table; the series is too slow per iteration."""
    intervals = x.view(np.int64) >> _PIECE_SHIFT
    intervals -= _FIRST_PIECE
    coeffs = _digamma_cubics().take(intervals, axis=0, mode="clip")
    total = coeffs[..., 3] * x
    for power in (2, 1):
        total += coeffs[..., power]
        total *= x
    total += coeffs[..., 0]
    return np.exp(total, out=total)


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log theta] for theta ~ Dirichlet(alpha), with one distribution per column."""
    return digamma(alpha) - digamma(alpha.sum(axis=0, keepdims=True))


def coalesce_batches(batches: Iterable[pa.StructArray]) -> Iterator[pa.StructArray]:
    """Concatenate consecutive batches of documents until they reach ``CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


@dataclass(frozen=True)
class _Block:
    """A dense block of documents, padded with zero weights. Axes are (topic, term, document)."""

    rows: np.ndarray
    term_ids: np.ndarray
    weights: np.ndarray
    likelihoods: np.ndarray

    def scaled_weights(self, topic_probs: np.ndarray) -> np.ndarray:
        """Divide each term's weight by its likelihood under ``topic_probs``."""
        normalizer = np.einsum("ktd,kd->td", self.likelihoods, topic_probs)
        normalizer += _MIN_LIKELIHOOD
        return np.divide(self.weights, normalizer, out=normalizer)

    def advance(self, topic_weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Update the block's columns of ``topic_weights`` in place and return unconverged rows."""
        current = topic_weights.take(self.rows, axis=1)
        active = np.ones(len(self.rows), bool)
        n_converged = wasted_steps = 0
        # Keep converged documents in the block until the wasted work costs as much as repacking.
        while wasted_steps < REGROUP_STEPS * (len(active) - n_converged):
            previous = current
            topic_probs = exp_digamma(current)
            current = np.einsum(
                "ktd,td->kd", self.likelihoods, self.scaled_weights(topic_probs)
            )
            current *= topic_probs
            current += prior[:, None]
            previous -= current
            changed = (
                np.abs(previous, out=previous).sum(axis=0) > len(prior) * TOLERANCE
            )
            (converged,) = (active & ~changed).nonzero()
            if len(converged):
                topic_weights[:, self.rows[converged]] = current.take(converged, axis=1)
                active[converged] = False
                n_converged += len(converged)
            wasted_steps += n_converged
        topic_weights[:, self.rows[active]] = current.compress(active, axis=1)
        return self.rows[active]


class _Chunk:
    """Sparse documents (``indices``, ``values``); ``rows`` indexes those with a nonzero weight."""

    def __init__(self, documents: pa.StructArray, term_weights: np.ndarray):
        self.likelihoods = np.exp(dirichlet_expectation(term_weights)).T.copy()
        self.term_ids = np.asarray(documents.field("indices").flatten(), np.intp)
        self.values = np.asarray(documents.field("values").flatten())
        self.lengths = np.asarray(documents.field("values").value_lengths(), np.intp)
        self.starts = np.cumsum(self.lengths) - self.lengths
        nonempty = np.flatnonzero(self.lengths)
        nonempty = nonempty[
            np.logical_or.reduceat(self.values != 0, self.starts[nonempty])
        ]
        self.rows = nonempty[np.argsort(-self.lengths[nonempty], kind="stable")]

    def blocks(self, rows: np.ndarray) -> Iterator[_Block]:
        """Split ``rows``, which must be sorted longest first, into blocks of up to ``BLOCK_SIZE``.

        A document that exceeds the limit gets its own block.
        """
        while len(rows):
            positions = np.arange(self.lengths[rows[0]])[:, None]
            n_docs = max(1, BLOCK_SIZE // (len(positions) * len(self.likelihoods)))
            block_rows, rows = rows[:n_docs], rows[n_docs:]
            offsets = self.starts[block_rows] + np.minimum(
                positions, self.lengths[block_rows] - 1
            )
            term_ids = self.term_ids.take(offsets)
            weights = self.values.take(offsets)
            weights *= positions < self.lengths[block_rows]
            yield _Block(
                block_rows, term_ids, weights, self.likelihoods.take(term_ids, axis=1)
            )

    def settle(self, prior: np.ndarray, init_weights: np.ndarray) -> np.ndarray:
        """Return a column of topic weights per document, from the iteration where it converged."""
        topic_weights, rows = (
            np.repeat(init_weights[:, None], len(self.lengths), axis=1),
            self.rows,
        )
        while len(rows):
            active_rows = [
                block.advance(topic_weights, prior) for block in self.blocks(rows)
            ]
            rows = np.concatenate(active_rows)
        return topic_weights


@dataclass(frozen=True)
class Topics:
    """Dirichlet parameters: term weights (one column per topic) and the document-topic prior."""

    term_weights: np.ndarray
    prior: np.ndarray

    def mixtures(
        self, documents: pa.StructArray, init_weights: np.ndarray
    ) -> np.ndarray:
        """Return one row of topic probabilities per document, or zeros if its vector is zero."""
        chunk = _Chunk(documents, self.term_weights)
        probs = np.zeros((len(documents), len(init_weights)))
        topic_weights = chunk.settle(self.prior, init_weights).take(chunk.rows, axis=1)
        probs[chunk.rows] = (topic_weights / topic_weights.sum(axis=0)).T
        return probs

    def evidence(
        self,
        documents: pa.StructArray,
        sample_counts: np.ndarray,
        init_weights: np.ndarray,
    ) -> np.ndarray:
        """Sum sufficient statistics over nonzero document vectors, weighted by ``sample_counts``.

        Each topic's column holds the expected weight of each term, followed by the sum of the
        topic's expected log probabilities and the document count.
        """
        n_terms, k = self.term_weights.shape
        chunk = _Chunk(documents, self.term_weights)
        stats = np.zeros((n_terms + 2, k))
        topic_weights = chunk.settle(self.prior, init_weights)
        for block in chunk.blocks(chunk.rows):
            log_probs = dirichlet_expectation(topic_weights.take(block.rows, axis=1))
            topic_probs = np.exp(log_probs)
            counts = sample_counts[block.rows]
            scaled = block.scaled_weights(topic_probs) * counts
            for topic_id in range(k):
                weights = topic_probs[topic_id] * scaled
                stats[:-2, topic_id] += np.bincount(
                    block.term_ids.ravel(), weights.ravel(), n_terms
                )
            stats[-2] += (log_probs * counts).sum(axis=1)
            stats[-1] += counts.sum()
        stats[:-2] *= chunk.likelihoods.T
        return stats
