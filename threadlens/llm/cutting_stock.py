"""A column-generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size go into one bin. The input is a histogram of
sizes, so the running time depends on the capacity rather than the number of items.
"""

import numpy as np

# The LP solver stops once it is within this relative gap of its lower bound.
OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 200
_EPSILON = 1e-7


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size. ``sizes`` must be ascending.

    All patterns come from a single unbounded-knapsack dynamic programming table.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, limit, "right")
        values = best_values[limit - sizes[:n_feasible]] + prices[:n_feasible]
        item = values.argmax()
        if values[item] > 0:
            best_values[limit], best_patterns[limit] = (
                values[item],
                best_patterns[limit - sizes[item]],
            )
            best_patterns[limit, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _find_fullest_pattern(
    sizes: list[int], supply: list[int], capacity: int
) -> list[int]:
    """Find the fullest pattern with the last size by bitset subset-sum, preferring large items."""
    free_space = capacity - sizes[-1]
    supply = [*supply[:-1], supply[-1] - 1]
    reachable = [1]
    for size, count in zip(sizes, supply):
        sums = reachable[-1]
        for _ in range(min(count, free_space // size)):
            sums |= sums << size
        reachable.append(sums & (2 << free_space) - 1)
    remaining = reachable.pop().bit_length() - 1
    pattern = []
    for size, count, sums in zip(sizes[::-1], supply[::-1], reachable[::-1]):
        count = min(count, remaining // size)
        while not sums >> remaining - count * size & 1:
            count -= 1
        remaining -= count * size
        pattern.append(count)
    pattern[0] += 1
    return pattern[::-1]


class _Basis:
    """A simplex basis: one pattern per size, their fractional bin counts and the basis inverse."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Build a greedy initial basis, using each pattern until one of its sizes runs out."""
        self.patterns = np.eye(len(sizes), dtype=np.int64)
        self.inverse = np.eye(len(sizes))
        # Perturb the demands to keep the simplex method from cycling.
        self.bins = demand - np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
        remaining = np.arange(len(sizes))
        while len(remaining):
            supply = np.ceil(self.bins[remaining]).clip(1, capacity).astype(int)
            pattern = np.zeros(len(sizes))
            pattern[remaining] = _find_fullest_pattern(
                sizes[remaining].tolist(), supply.tolist(), capacity
            )
            remaining = remaining[remaining != self.enter(pattern)]

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis by the minimum ratio test and return its index."""
        nonzero = np.flatnonzero(pattern)
        direction = (self.inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        candidates = np.flatnonzero(direction >= min(_EPSILON, direction.max()))
        leaving = candidates[(self.bins[candidates] / direction[candidates]).argmin()]
        pivot_row = self.inverse[leaving] / direction[leaving]
        step = self.bins[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self.inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
        self.bins -= step * direction
        self.inverse[leaving], self.bins[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        return leaving

    def holds(self, demand: np.ndarray) -> bool:
        return np.allclose(
            self.bins.clip(0) @ self.patterns, demand, rtol=1e-6, atol=0.01
        )


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method, with knapsack pricing to generate columns. Every intermediate
    basis is feasible, so the limit on pricing rounds may add bins but never drops items. If rounding
    errors make a basis infeasible, the previous one is returned.
    """
    basis = _Basis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        patterns = basis.patterns.copy()
        bins = basis.bins.copy()
        prices = basis.inverse.sum(axis=0)
        candidates = price_patterns(sizes, prices, capacity)
        lower_bound = max(
            lower_bound, bins.sum() / max(1, (candidates * prices).sum(axis=1).max())
        )
        candidates = np.minimum(candidates, demand)
        candidate_idx, size_idx = np.nonzero(candidates)
        gains = (candidates * prices).sum(axis=1) - 1
        item_counts = candidates[candidate_idx, size_idx]
        if gains.max() <= _EPSILON or bins.sum() <= max(
            lower_bound * (1 + OPTIMALITY_GAP), np.ceil(lower_bound - 0.01)
        ):
            break
        min_gain = max(_EPSILON, gains.max() / 100)
        for _ in candidates:
            if gains[entering := gains.argmax()] <= min_gain:
                break
            pivot_row = basis.inverse[basis.enter(candidates[entering])]
            gains -= gains[entering] * np.bincount(
                candidate_idx, item_counts * pivot_row[size_idx]
            )
        if not basis.holds(demand):
            break
    return patterns, bins


def plan_bins(
    histogram: dict[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Return patterns (items per size) with integer bin counts that cover the histogram exactly.

    The LP solution is rounded down, then up where enough items remain, and the process repeats on
    the residual demand.
    """
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes], np.int64)
    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        nonzero = np.flatnonzero(pattern)
        count = min(max_bins, int((demand[nonzero] // pattern[nonzero]).min()))
        if count > 0:
            demand[nonzero] -= count * pattern[nonzero]
            plan.append(
                (dict(zip(sizes[nonzero].tolist(), pattern[nonzero].tolist())), count)
            )

    while demand.any():
        sizes, demand = sizes[demand > 0], demand[demand > 0]
        patterns, bins = solve_lp_relaxation(sizes, demand, capacity)
        for pattern, count in zip(patterns, bins):
            allocate_bins(pattern, int(count + 0.01))
        fractions = bins - np.floor(bins + 0.01)
        for pattern_idx in np.argsort(-fractions, kind="stable"):
            if fractions[pattern_idx] >= min(0.5, fractions.max()):
                allocate_bins(patterns[pattern_idx], 1)
    return plan
