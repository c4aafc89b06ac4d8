"""Plan which piece lengths are packed together, using only the length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the window size, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout of ``(length, count)`` runs of pieces, shared by ``repeats`` sequences."""

    free: int
    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_patterns(
    histogram: np.ndarray, depth: int = 3, max_buckets: int = 256
) -> list[Pattern]:
    """Return patterns holding exactly ``histogram[n]`` pieces of each length ``n`` up to the window.

    Lengths are rounded up into at most ``max_buckets`` size buckets. Each combination of up to
    ``depth`` sizes that fills the window gets a repeat count, fitted to the histogram by
    non-negative least squares. The counts are rounded, and the remaining pieces are packed greedily.
    """
    window = len(histogram) - 1
    bucket_width = -(-window // max_buckets)
    n_buckets = window // bucket_width
    bucket_counts = (
        histogram[1 : n_buckets * bucket_width + 1]
        .reshape(n_buckets, bucket_width)
        .sum(axis=1)
    )
    strategies = [
        strategy
        for strategy in combinations(n_buckets, depth, n_buckets)
        if all(bucket_counts[size - 1] for size in strategy)
    ]
    packing_matrix = np.zeros((n_buckets, len(strategies)))
    for column, strategy in enumerate(strategies):
        np.add.at(packing_matrix[:, column], np.array(strategy) - 1, 1)
    # Weight residuals by length, since short leftover pieces fit anywhere.
    weights = np.arange(1, n_buckets + 1) / n_buckets
    repeats = np.rint(
        solve_non_negative(packing_matrix * weights[:, None], bucket_counts * weights)
    )
    remaining, patterns = histogram.tolist(), []
    for column in np.flatnonzero(repeats):
        patterns += _allocate_pieces(
            strategies[column], int(repeats[column]), bucket_width, remaining
        )
    return _pack_residuals(patterns, remaining)


def combinations(total: int, depth: int, max_size: int) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``depth`` parts.

    Parts are in non-increasing order and do not exceed ``max_size``.
    """
    if total == 0:
        yield ()
    elif depth > 0:
        for first in range(min(total, max_size), (total - 1) // depth, -1):
            yield from (
                (first, *rest) for rest in combinations(total - first, depth - 1, first)
            )


def solve_non_negative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to ``x >= 0`` (Lawson and Hanson, 1974).

    The solution has at most one positive entry per matrix row, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    tolerance = 1e-7 * np.abs(target).max(initial=1)
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max(initial=0) <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            gram = columns.T @ columns + 1e-12 * np.eye(len(active))
            unconstrained = np.linalg.solve(gram, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution[active] = unconstrained
                break
            steps = current[negative] / (current[negative] - unconstrained[negative])
            solution[active] = np.maximum(
                current + steps.min() * (unconstrained - current), 0
            )
            solution[active[negative[steps.argmin()]]] = 0
            active = np.delete(active, negative[steps.argmin()])
    return solution


def _allocate_pieces(
    strategy: tuple[int, ...], repeats: int, bucket_width: int, remaining: list[int]
) -> Iterator[Pattern]:
    """Expand bucketed sizes into exact-length patterns while enough pieces are available.

    Decrements ``remaining`` in place.
    """
    while repeats:
        selected = Counter()
        for size in strategy:
            lengths = range(size * bucket_width, (size - 1) * bucket_width, -1)
            longest = next(
                (length for length in lengths if remaining[length] > selected[length]),
                None,
            )
            if longest is None:
                return
            selected[longest] += 1
        n_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        for length, count in selected.items():
            remaining[length] -= n_sequences * count
        repeats -= n_sequences
        yield Pattern(
            len(remaining) - 1 - sum(selected.elements()),
            n_sequences,
            tuple(selected.items()),
        )


def _pack_residuals(patterns: list[Pattern], remaining: list[int]) -> list[Pattern]:
    """Pack the remaining pieces by best-fit decreasing. Each length adds at most two patterns."""
    window = len(remaining) - 1
    patterns = sorted([*patterns, Pattern(window, sum(remaining), ())])
    for length in range(window, 0, -1):
        while remaining[length]:
            best_fit = patterns.pop(
                bisect_left(patterns, length, key=lambda pattern: pattern.free)
            )
            count = min(best_fit.free // length, remaining[length])
            n_sequences = min(best_fit.repeats, remaining[length] // count)
            runs = (*best_fit.runs, (length, count))
            insort(patterns, Pattern(best_fit.free - count * length, n_sequences, runs))
            if n_sequences < best_fit.repeats:
                insort(
                    patterns, best_fit._replace(repeats=best_fit.repeats - n_sequences)
                )
            remaining[length] -= n_sequences * count
    return [pattern for pattern in patterns if pattern.runs]
