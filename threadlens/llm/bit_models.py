"""Bit predictors and the mixer for a context-mixing model (Mahoney, 2005).

An *event* is a target byte and its preceding context, packed into a little-endian integer. Sorting
events therefore groups those that share the target byte and any shorter context. An event's *stem*
is the last three bytes of its context: the events of a stem hold all counts for its long contexts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from threadlens.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sum_by_key,
)
from threadlens.llm.words import read_bytes

# This byte never occurs in UTF-8. It pads the start of each text and marks its end.
BOUNDARY = 0xFF

_BYTES = np.arange(256)[:, None]
_POSITIONS = np.arange(8)
_BITS = (_BYTES >> 7 - _POSITIONS & 1).astype(np.int8)
# For each bit, the preceding bits of its byte, prefixed with a sentinel 1.
_BIT_PREFIXES = (256 | _BYTES) >> 8 - _POSITIONS

_STEM_BYTES = 3
_PRIOR = np.float32(0.3)
_GATING_ORDERS = 3
_CONFIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_GATES = 8 * (len(_CONFIDENCE_THRESHOLDS) + 1) ** _GATING_ORDERS
_REFINER_STEPS = 24
_LEARNING_RATE = 0.1


def byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an event for each byte and end-of-text marker, and the event count per text."""
    content, sizes = from_binaries(texts)
    stream = np.insert(content, sizes_to_offsets(sizes).repeat(order), BOUNDARY)
    starts = concat_ranges(sizes_to_offsets(sizes + order)[:-1], sizes + 1)
    return read_bytes(stream, starts, order + 1), sizes + 1


@dataclass(frozen=True)
class Contexts:
    """Contexts of the preceding 0 to ``order`` bytes. Long contexts include the full stem."""

    order: int

    @property
    def stem_bytes(self) -> int:
        return min(self.order, _STEM_BYTES)

    def predicted(self, events: np.ndarray) -> np.ndarray:
        return (events >> 8 * self.order).view(np.int64)

    def keys(self, events: np.ndarray, length: int) -> np.ndarray:
        """Return each event's ``length``-byte context, with the target byte in the low 8 bits."""
        context = (
            events.view(np.int64) >> 8 * (self.order - length) & (1 << 8 * length) - 1
        )
        return context << 8 | self.predicted(events)


@dataclass(frozen=True)
class ByteCounts:
    """Next-byte counts for contexts of one length, stored as sorted keys and cumulative sums.

    Bytes that share a bit prefix are contiguous, so a bit's count is the difference of two sums.
    """

    keys: np.ndarray
    running: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "ByteCounts":
        keys, counts = sum_by_key(keys, counts)
        return cls(keys, sizes_to_offsets(counts))

    def zeros_and_ones(self, keys: np.ndarray) -> np.ndarray:
        """Count zeros and ones at each of a key's eight bits, given its context and bit prefix."""
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros((2, 8, len(keys)), np.float32)
        low = self.keys.searchsorted(keys & -256)
        high = self.keys.searchsorted(keys | 255, "right")
        for position in range(8 if len(self.keys) else 0):
            bit = 128 >> position
            split_key = keys & -bit | bit
            is_one = keys & bit > 0
            # Most ranges contain only zeros or only ones, so they skip the binary search.
            has_zeros = self.keys.take(low, mode="clip") < split_key
            middle = np.where(has_zeros, high, low)
            mixed_ranges = np.flatnonzero(
                has_zeros & (self.keys.take(high - 1) >= split_key)
            )
            middle[mixed_ranges] = self.keys.searchsorted(split_key[mixed_ranges])
            counts[:, position] = np.diff(
                self.running.take([low, middle, high]), axis=0
            )
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.transpose(0, 2, 1).take(inverse, axis=1)


@dataclass(frozen=True)
class Predictors:
    """Exact, collision-free counts, indexed by context length starting at 0."""

    contexts: Contexts
    by_length: tuple[ByteCounts, ...]

    @classmethod
    def of_short(
        cls, contexts: Contexts, events: np.ndarray, counts: np.ndarray
    ) -> "Predictors":
        """Build predictors for contexts shorter than a stem. Alphabet size bounds their number."""
        lengths = range(contexts.stem_bytes)
        short_counts = (
            ByteCounts.of(contexts.keys(events, n), counts) for n in lengths
        )
        return cls(contexts, tuple(short_counts))

    def with_long(self, events: np.ndarray, counts: np.ndarray) -> "Predictors":
        """Return a copy with long contexts built from ``events``, which must cover whole stems."""
        lengths = range(self.contexts.stem_bytes, self.contexts.order + 1)
        long_counts = (
            ByteCounts.of(self.contexts.keys(events, n), counts) for n in lengths
        )
        return Predictors(
            self.contexts, (*self.by_length[: lengths.start], *long_counts)
        )

    def predict(
        self, events: np.ndarray, counted: bool
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each bit's log-odds per context and its gate, which encodes the bit position and
        the frequency of the longest contexts. If ``counted`` is set, use leave-one-out counts.
        """
        log_odds = []
        confidence = np.zeros((len(events), 8), np.uint8)
        for length in range(self.contexts.order, -1, -1):
            starts, sizes = find_runs(keys := self.contexts.keys(events, length))
            zeros, ones = self.by_length[length].zeros_and_ones(keys[starts])
            if counted:
                bits = _BITS.take(keys[starts] & 255, axis=0)
                zeros = (zeros - (1 - bits)).clip(0)
                ones = (ones - bits).clip(0)
            if len(log_odds) < _GATING_ORDERS:
                total = zeros + ones
                level = sum(
                    (total >= threshold).view(np.uint8)
                    for threshold in _CONFIDENCE_THRESHOLDS
                )
                confidence = confidence * (
                    len(_CONFIDENCE_THRESHOLDS) + 1
                ) + level.repeat(sizes, axis=0)
            log_odds.append(
                np.log((ones + _PRIOR) / (zeros + _PRIOR)).repeat(sizes, axis=0)
            )
        return log_odds, confidence + _POSITIONS * (_NUM_GATES // 8)


class Mixer:
    """Logistic mixer with per-gate weights and a refiner: a learned correction indexed by the
    quantised mixed log-odds and the bit prefix. Both are stored in the flat ``parameters`` array.
    """

    def __init__(self, predictors: Predictors, parameters: np.ndarray):
        self.predictors = predictors
        self.parameters = parameters.astype(np.float32)
        self._squared_gradients = np.full(len(parameters), 25.0)
        n_inputs = predictors.contexts.order + 1
        self._weights = self.parameters[: n_inputs * _NUM_GATES].reshape(
            n_inputs, _NUM_GATES
        )
        self._corrections = self.parameters[n_inputs * _NUM_GATES :]

    @staticmethod
    def initial_parameters(contexts: Contexts) -> np.ndarray:
        weights = np.arange(contexts.order + 1, 0, -1)
        return np.append(
            (weights / weights.sum()).repeat(_NUM_GATES), np.zeros(256 * _REFINER_STEPS)
        )

    def _mix(
        self, log_odds: list[np.ndarray], gates: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mixed = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self._weights, log_odds)
        )
        bucket = (
            (mixed + _REFINER_STEPS // 2).clip(0, _REFINER_STEPS - 1).astype(np.int32)
        )
        cells = (_BIT_PREFIXES * _REFINER_STEPS).take(targets, axis=0) + bucket
        return mixed + self._corrections.take(cells), cells

    def cost(self, events: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each event's target byte."""
        targets = self.predictors.contexts.predicted(events)
        refined, _ = self._mix(*self.predictors.predict(events, counted=False), targets)
        error_logits = (refined * (1 - 2 * _BITS).take(targets, axis=0)).clip(-30, 30)
        return np.log2(1 + np.exp(error_logits)).sum(axis=1, dtype=float)

    def learn(self, events: np.ndarray, counts: np.ndarray) -> None:
        """Take one AdaGrad step on the coding cost of events already counted by the predictors."""
        targets = self.predictors.contexts.predicted(events)
        log_odds, gates = self.predictors.predict(events, counted=True)
        refined, cells = self._mix(log_odds, gates, targets)
        errors = (
            _BITS.take(targets, axis=0) - (1 + np.tanh(refined / 2)) / 2
        ) * counts[:, None]
        gradient = np.concatenate(
            [
                np.bincount(gates.ravel(), (errors * logits).ravel(), _NUM_GATES)
                for logits in log_odds
            ]
            + [np.bincount(cells.ravel(), errors.ravel(), len(self._corrections))]
        )
        self._squared_gradients += gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
