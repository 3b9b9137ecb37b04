"""Plan sequence packing with non-negative least squares (NNLS; Krell et al., 2021).

Planning uses only the length histogram, so its cost is roughly cubic in the window size and
independent of the corpus size. It is suitable for windows of up to a few thousand tokens.
"""

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """Placement of `count` pieces with the same phase and length, starting at rank `first_rank`.

    In the concatenation of all sequences, the first piece starts at token offset `base` and each
    subsequent piece starts `stride` tokens after the previous one.
    """

    phase: int
    length: int
    first_rank: int
    count: int
    base: int
    stride: int


def plan_layout(histograms: np.ndarray, min_fill: float) -> list[PlacementRun]:
    """Plan every piece's placement. Histogram bin n counts pieces of length n, up to the window.

    Combinations of up to three lengths that fill a window exactly are repeated according to the
    rounded NNLS solution. The remainder is packed greedily. Pieces whose sequence would still be
    less than `min_fill` full are concatenated, to be split later at window boundaries.

    Each histogram is one phase. Phases are consecutive and never share a sequence. They are solved
    jointly, and each gets a combination's repeats in proportion to its share of those lengths.
    """
    histograms = np.atleast_2d(histograms)
    total_counts = np.array([0, *histograms.sum(0)[1:]], float)
    window = len(total_counts) - 1
    combinations = _exact_fit_combinations(total_counts)
    weights = non_negative_least_squares(combinations, total_counts)
    solution = [
        ([length for length in combinations[index].tolist() if length], weights[index])
        for index in np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
    ]

    runs, offset = [], 0
    for phase, histogram in enumerate(histograms):
        share, next_rank = histogram / np.maximum(total_counts, 1), [0] * (window + 1)
        planned = [
            (lengths, round(weight * share[lengths].mean()))
            for lengths, weight in solution
        ]
        for lengths, repeats, stride in _packing_patterns(histogram, planned, min_fill):
            for i, length in enumerate(lengths):
                base = offset + sum(lengths[:i])
                runs.append(
                    PlacementRun(
                        phase, length, next_rank[length], repeats, base, stride
                    )
                )
                next_rank[length] += repeats
            offset += repeats * stride
        offset += -offset % window
    return runs


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve for the combination weights that best approximate the `target` length histogram.

    Length 0 marks an unused slot. The Lawson-Hanson active-set method selects no more combinations
    than there are lengths, which keeps the rounding error small. The inverse Gram matrix of the
    selected combinations is updated incrementally as they are added and removed. The solver stops
    when no combination would gain at least half a piece.
    """
    size = len(target)
    columns = np.ascontiguousarray(combinations.T)
    selected = np.zeros(0, int)
    weights = np.zeros(0)
    gram_inv = np.zeros((size, size))

    def count_lengths(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            columns[:, indices].ravel(), np.tile(repeats, len(columns)), size
        )
        return np.concatenate([[0.0], counts[1:]])

    rhs = target[columns].sum(0)
    tolerance = max(0.5, target.max() * 1e-6)
    for _ in range(4 * size if len(combinations) else 0):
        gains = (target - count_lengths(selected, weights))[columns].sum(0)
        gains[selected] = 0
        entering, k = gains.argmax(), len(selected)
        entering_counts = count_lengths(np.array([entering]), np.ones(1))
        cross_terms = entering_counts[columns[:, selected]].sum(0)
        direction = np.append(-gram_inv[:k, :k] @ cross_terms, 1)
        schur_complement = (
            entering_counts @ entering_counts + cross_terms @ direction[:k]
        )
        if gains[entering] < tolerance or schur_complement < 1e-9:
            break
        gram_inv[k, : k + 1] = gram_inv[: k + 1, k] = 0
        gram_inv[: k + 1, : k + 1] += np.outer(direction, direction / schur_complement)
        selected = np.append(selected, entering)
        weights = np.append(weights, 0)

        while (optimum := gram_inv[: k + 1, : k + 1] @ rhs[selected]).min() <= 0:
            # Move towards the unconstrained optimum until one weight reaches zero.
            steps = np.where(
                optimum <= 0, weights / np.maximum(weights - optimum, 1e-300), np.inf
            )
            leaving = steps.argmin()
            weights += steps[leaving] * (optimum - weights)
            block = gram_inv[: k + 1, : k + 1]
            block -= np.outer(block[leaving], block[leaving] / block[leaving, leaving])
            block[leaving] = block[k]
            block[:, leaving] = block[:, k]
            selected[leaving], weights[leaving] = selected[k], weights[k]
            selected = selected[:k]
            weights = weights[:k]
            k = k - 1
        weights = optimum
    return np.bincount(selected, weights, len(combinations))


def _exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """List all ways to fill a window exactly with up to three observed lengths, longest first."""
    window = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    shortest, middle = np.triu_indices(window // 2 + 1)
    candidates = np.column_stack([window - shortest - middle, middle, shortest])
    return candidates[(candidates[:, 0] >= middle) & is_present[candidates].all(1)]


def _packing_patterns(
    histogram: np.ndarray, planned: list[tuple[list[int], int]], min_fill: float
) -> Iterator[tuple[list[int], int, int]]:
    """Yield (lengths, repeats, stride) for planned patterns, greedy patterns, then leftovers."""
    window = len(histogram) - 1
    remaining = [0, *histogram[1:].tolist()]
    for lengths, repeats in planned:
        if consumed := _consume_combination(remaining, lengths, repeats):
            yield lengths, consumed, window

    leftovers = [0] * (window + 1)
    while lengths := _greedy_fill_window(remaining):
        consumed = _consume_combination(remaining, lengths, max(remaining))
        if sum(lengths) >= min_fill * window:
            yield lengths, consumed, window
        else:
            for length in lengths:
                leftovers[length] += consumed
    for length in np.flatnonzero(leftovers)[::-1].tolist():
        yield [length], leftovers[length], length


def _consume_combination(remaining: list[int], lengths: list[int], limit: int) -> int:
    """Subtract a combination from `remaining` up to `limit` times and return the repeat count."""
    repeats = min(
        limit, *(remaining[length] // lengths.count(length) for length in set(lengths))
    )
    for length in lengths:
        remaining[length] -= repeats
    return repeats


def _greedy_fill_window(remaining: list[int]) -> list[int]:
    """Fill one window by repeatedly picking the longest piece that still fits."""
    available = [length for length, count in enumerate(remaining) if count]
    lengths, capacity = [], len(remaining) - 1
    while num_fitting := bisect_right(available, capacity):
        length = available.pop(num_fitting - 1)
        repeats = min(remaining[length], capacity // length)
        lengths += [length] * repeats
        capacity -= length * repeats
    return lengths
