"""Random number generation matching MLlib's LDA, so the same seed produces the same model."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

# MLlib scores with the default seed of its model class, regardless of the training seed.
SCORING_SEED = 1_421_925_485
_GAMMA_SHAPE = 100


def seed_sequence(seed: int) -> Iterator[int]:
    """Yield the same sequence as ``java.util.Random(seed).nextLong``."""
    state = seed ^ 0x5DEECE66D
    while True:
        number = 0
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            number = (number << 32) + ((state >> 16) ^ 2**31) - 2**31
        yield (number + 2**63) % 2**64 - 2**63


def _gamma_draws(seed: int) -> Iterator[float]:
    """Yield Marsaglia-Tsang gamma samples, using Box-Muller pairs from a Mersenne Twister."""
    rng = np.random.RandomState(divmod(seed % 2**64, 2**32))

    def sample_uniform() -> float:
        high, low = (rng.randint(2**32, size=2, dtype=np.uint32) >> 6).tolist()
        return (high << 26 | low) / 2**52

    d = _GAMMA_SHAPE - 1 / 3
    while True:
        angle = math.tau * sample_uniform()
        radius = math.sqrt(-2 * math.log(sample_uniform()))
        for x in (radius * math.cos(angle), radius * math.sin(angle)):
            v = (1 + x / math.sqrt(9 * d)) ** 3
            if math.log(sample_uniform()) < x * x / 2 + d * (1 - v + math.log(v)):
                yield d * v / _GAMMA_SHAPE


def initial_topic_weights(seed: int, k: int) -> np.ndarray:
    """Sample the ``k`` topic weights, each near 1, that initialize inference for a document."""
    return np.array(list(islice(_gamma_draws(seed), k)))
