"""Choose packing patterns and their repeat counts from a histogram of piece lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and plan size
depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Above this capacity, adjacent lengths are bucketed to keep the number of patterns under 400,000.
_MAX_LENGTH_BUCKETS = 2048
_MAX_WORKING_SETS = 12
_STEPS_PER_WORKING_SET = 150


class PackingPattern(NamedTuple):
    """A sequence layout used `repeats` times, with its pieces listed in `contents` as (length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` pieces of each length n. The last index is the capacity.

    All patterns of up to three pieces that fill a sequence are fitted to the histogram by non-negative least
    squares. Repeat counts are rounded down, and the remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    bucket_width = -(-capacity // _MAX_LENGTH_BUCKETS)
    bucket_by_length = -(-np.arange(capacity + 1) // bucket_width)
    bucket_histogram = np.bincount(bucket_by_length, remaining)[
        : capacity // bucket_width + 1
    ]
    patterns = enumerate_full_patterns(bucket_histogram)
    repeats = np.floor(fit_repeats(patterns, bucket_histogram) + 0.01).astype(np.int64)

    plan, active = [], np.flatnonzero(repeats)
    for pattern_idx in active[np.argsort(-repeats[active], kind="stable")]:
        slot_ranges = [
            range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
            for bucket in patterns[:, pattern_idx].tolist()
            if bucket
        ]
        plan += _fill_sequences(slot_ranges, int(repeats[pattern_idx]), remaining)
    return plan + pack_by_best_fit(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per way to fill a sequence exactly with up to three observed lengths (0 is an empty slot)."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    columns = [np.zeros((3, 0), np.int64)]
    for longest in np.flatnonzero(is_present):
        middle = np.arange(
            (capacity - longest + 1) // 2, min(longest, capacity - longest) + 1
        )
        middle = middle[is_present[middle] & is_present[capacity - longest - middle]]
        columns.append(
            np.stack(
                [np.full_like(middle, longest), middle, capacity - longest - middle]
            )
        )
    return np.concatenate(columns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    The solution is sparse, so only a working set is optimized: active patterns plus the steepest candidates per length.
    """
    repeats = np.zeros(patterns.shape[1])
    for _ in range(_MAX_WORKING_SETS):
        active = np.flatnonzero(repeats)
        neg_gradient = _compute_residual(
            patterns[:, active], repeats[active], histogram
        )[patterns].sum(axis=0)
        candidates = np.flatnonzero(neg_gradient > 1e-6)
        if not len(candidates):
            break
        steepest_first = candidates[
            np.argsort(-neg_gradient[candidates], kind="stable")
        ]
        added = [
            steepest_first[np.unique(lengths, return_index=True)[1]]
            for lengths in patterns[:, steepest_first]
        ]
        working_set = np.union1d(active, np.concatenate(added))
        repeats[working_set] = _descend(
            patterns[:, working_set], repeats[working_set], histogram
        )
    return repeats


def pack_by_best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, filling identical sequences as a batch."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            bin_idx = bisect_left(bins, (length,))
            free_space, (contents, n_available) = (
                bins.pop(bin_idx)
                if bin_idx < len(bins)
                else (capacity, PackingPattern((), n_remaining))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_sequences = min(n_available, n_remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*contents, (length, per_sequence)), n_sequences),
                ),
            )
            if contents and n_sequences < n_available:
                insort(
                    bins,
                    (free_space, PackingPattern(contents, n_available - n_sequences)),
                )
            n_remaining -= n_sequences * per_sequence
    return [pattern for _, pattern in bins]


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, len(patterns)), len(histogram)
    )
    residual[0] = 0
    return residual


def _descend(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for patterns whose lengths are widely shared."""
    uses_per_length = np.bincount(patterns.ravel(), minlength=len(histogram))
    uses_per_length[0] = 0
    step_sizes = 1 / uses_per_length[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_STEPS_PER_WORKING_SET):
        neg_gradient = _compute_residual(patterns, lookahead, histogram)[patterns].sum(
            axis=0
        )
        previous = repeats
        repeats = np.maximum(0, lookahead + step_sizes * neg_gradient)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _fill_sequences(
    slot_ranges: list[range], repeats: int, remaining: np.ndarray
) -> list[PackingPattern]:
    """Fill up to `repeats` sequences with the longest piece in each slot's range, decrementing `remaining` in place."""
    patterns = []
    while repeats:
        chosen: Counter[int] = Counter()
        for lengths in slot_ranges:
            length = next((n for n in lengths if remaining[n] > chosen[n]), None)
            if length is None:
                return patterns
            chosen[length] += 1
        n_sequences = min(
            repeats,
            *(int(remaining[length]) // count for length, count in chosen.items())
        )
        for length, count in chosen.items():
            remaining[length] -= n_sequences * count
        patterns.append(PackingPattern(tuple(chosen.items()), n_sequences))
        repeats -= n_sequences
    return patterns
