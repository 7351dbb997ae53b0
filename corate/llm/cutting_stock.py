"""Solve the cutting-stock problem on a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* is a multiset of lengths that fit in one sequence. The linear program chooses how often
to use each pattern so that the demand for every length is met in the fewest sequences. Its size
depends only on the number of distinct lengths, not on the number of items in the histogram.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

# The LP solver stops within this optimality gap: a relative term plus a number of sequences.
RELATIVE_GAP = 1e-5
ABSOLUTE_GAP = 0.25
# Duals oscillate between bases, so pricing smooths them towards the best known (Wentges, 1997).
SMOOTHING = 0.9
COLUMNS_PER_PRICING = 48
# Every basis is feasible, so reaching this iteration limit only results in more padding.
MAX_PRICINGS = 2000
EPSILON = 1e-9


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return patterns and their usage counts that exactly meet the ``demand`` for each length.

    The LP solution is rounded down, leaving a residual demand of less than one sequence per
    distinct length. Patterns with a fractional part of at least 0.5 are rounded up where the
    residual allows, and the rest is packed with best-fit decreasing.
    """
    remaining, plan = +Counter(demand), Counter()

    def apply_pattern(pattern: Pattern, count: int) -> None:
        length_counts = Counter(pattern)
        count = min(
            count, *(remaining[length] // n for length, n in length_counts.items())
        )
        plan[pattern] += count
        remaining.subtract({length: n * count for length, n in length_counts.items()})

    solution = solve_lp_relaxation(remaining, capacity)
    for pattern, amount in solution.items():
        apply_pattern(pattern, int(amount))
    for pattern in sorted(solution, key=lambda pattern: -(solution[pattern] % 1)):
        if solution[pattern] % 1 >= 0.5:
            apply_pattern(pattern, 1)
    plan.update(
        _best_fit_decreasing(sorted(remaining.elements(), reverse=True), capacity)
    )
    return dict(sorted((+plan).items(), reverse=True))


def solve_lp_relaxation(demand: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """Solve the LP relaxation using the revised simplex method with column generation."""
    if not demand:
        return {}
    lengths = np.array(sorted(demand))
    row_by_length = {length: row for row, length in enumerate(lengths.tolist())}
    # Perturb the demands to break pivot ties, which prevents cycling.
    counts = np.array([demand[length] for length in row_by_length], float)
    counts += np.random.default_rng(0).uniform(1e-7, 1e-6, len(counts))

    basis = [()] * len(lengths)
    basis_inv = np.eye(len(lengths))
    solution = counts.copy()

    def compute_direction(pattern: Pattern) -> np.ndarray:
        return basis_inv[:, [row_by_length[length] for length in pattern]].sum(axis=1)

    for pivot_length, pattern in _build_initial_basis(
        dict(zip(row_by_length, counts)), capacity
    ):
        _pivot(
            basis_inv, solution, compute_direction(pattern), row_by_length[pivot_length]
        )
        basis[row_by_length[pivot_length]] = pattern
    # The best known feasible duals (no pattern priced above 1) give a lower bound on the optimum.
    best_duals = lengths / capacity
    smoothing = SMOOTHING
    for _ in range(MAX_PRICINGS):
        if solution.sum() <= best_duals @ counts * (1 + RELATIVE_GAP) + ABSOLUTE_GAP:
            break
        duals = smoothing * best_duals + (1 - smoothing) * basis_inv.sum(axis=0)
        best_value, patterns = _solve_pricing_problem(lengths, duals, capacity)
        if duals @ counts / best_value > best_duals @ counts:
            best_duals = duals / best_value
        smoothing /= 2
        for pattern in patterns:
            direction = compute_direction(pattern)
            if direction.sum() > 1 + EPSILON:
                candidates = np.flatnonzero(direction > 100 * EPSILON)
                row = candidates[
                    np.argmin(solution[candidates] / direction[candidates])
                ]
                _pivot(basis_inv, solution, direction, row)
                basis[row], smoothing = pattern, SMOOTHING
    return {
        pattern: amount
        for pattern, amount in zip(basis, solution.tolist())
        if amount > 0
    }


def _build_initial_basis(
    remaining: dict[int, float], capacity: int
) -> Iterator[tuple[int, Pattern]]:
    """Yield one greedy longest-first pattern per length, each exhausting that length's demand."""
    while remaining:
        length_counts, space = Counter(), capacity
        for length in reversed(remaining):
            if length <= space:
                length_counts[length], space = divmod(space, length)
        amount, pivot_length = min(
            (remaining[length] / n, length) for length, n in length_counts.items()
        )
        remaining.update(
            {
                length: remaining[length] - amount * n
                for length, n in length_counts.items()
            }
        )
        del remaining[pivot_length]
        yield pivot_length, tuple(length_counts.elements())


def _solve_pricing_problem(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Return the maximum dual value of any pattern and a list of high-value patterns.

    The unbounded knapsack recurrence gives the optimal packing for every capacity, and hence the
    best pattern containing each length.
    """
    dual_by_length = np.zeros(capacity + 1)
    dual_by_length[lengths] = np.maximum(duals, 0)
    best_values = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        candidates = dual_by_length[space:0:-1] + best_values[:space]
        remainder = int(candidates.argmax())
        best_values[space], last_length[space] = (
            candidates[remainder],
            space - remainder,
        )

    def reconstruct_pattern(length: int) -> Pattern:
        pattern, space = [length], capacity - length
        while space:
            if dual_by_length[last_length[space]]:
                pattern.append(last_length[space])
            space -= last_length[space]
        return tuple(sorted(pattern, reverse=True))

    pattern_values = duals + best_values[capacity - lengths]
    top_indices = np.argsort(-pattern_values, kind="stable")[:COLUMNS_PER_PRICING]
    return best_values[capacity], [
        reconstruct_pattern(int(lengths[i])) for i in top_indices
    ]


def _pivot(
    basis_inv: np.ndarray, solution: np.ndarray, direction: np.ndarray, row: int
) -> None:
    """Pivot a column into the basis at ``row``, updating the inverse and solution in place."""
    factors = direction / direction[row]
    factors[row] -= 1 / direction[row]
    affected_rows = np.flatnonzero(np.abs(factors) > 1e-13)
    basis_inv[affected_rows] -= np.outer(factors[affected_rows], basis_inv[row])
    solution -= factors * solution[row]


def _best_fit_decreasing(lengths_desc: list[int], capacity: int) -> list[Pattern]:
    patterns: list[list[int]] = [[] for _ in lengths_desc]
    space = np.full(len(lengths_desc), capacity)
    for length in lengths_desc:
        best_bin = np.where(space >= length, space, capacity + 1).argmin()
        patterns[best_bin].append(length)
        space[best_bin] -= length
    return [tuple(pattern) for pattern in patterns if pattern]
