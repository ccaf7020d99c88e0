"""T-occurrence search over inverted lists using the DivideSkip algorithm.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008). This
version uses weighted posting lists: a list's weight is the number of shingles that share that exact list.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

# Cost of probing a list relative to merging it. Determines how many lists are treated as long.
_PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]


def divide_skip(
    lists: Sequence[WeightedList],
    min_weight: int,
    next_candidate: Callable[[int], int | None] = lambda entry: entry,
) -> Iterator[tuple[int, int]]:
    """Yield (entry, total weight) in ascending order for each entry of the sorted lists that reaches `min_weight`.

    The longest lists, whose combined weight is below `min_weight`, are excluded from the merge. The rest are merged
    with a heap, and only entries that can still qualify are probed in the long lists. `next_candidate` returns the
    first candidate at or after a given entry, or None, so that the merge can skip ahead to it.
    """
    short_lists = sorted(
        (item for item in lists if item[0]), key=lambda item: len(item[0])
    )
    if not short_lists:
        return
    max_long_weight = min(
        min_weight - 1,
        min_weight / (_PROBE_COST * math.log2(len(short_lists[-1][0])) + 1),
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    for entry, weight in _merge_skip(
        short_lists, min_weight - long_weight, next_candidate
    ):
        weight += long_weight
        for entries, list_weight in reversed(long_lists):
            pos = bisect_left(entries, entry)
            if pos == len(entries) or entries[pos] != entry:
                weight -= list_weight
                if weight < min_weight:
                    break
        else:
            yield entry, weight


def _merge_skip(
    lists: Sequence[WeightedList],
    min_weight: int,
    next_candidate: Callable[[int], int | None],
) -> Iterator[tuple[int, int]]:
    """Run MergeSkip: pop list heads until they reach `min_weight`, then skip smaller entries, which cannot qualify."""
    heap = [(entries[0], list_idx, 0) for list_idx, (entries, _) in enumerate(lists)]
    heapify(heap)
    while True:
        popped, weight = [], 0
        while heap and (weight < min_weight or heap[0][0] == popped[-1][0]):
            popped.append(heappop(heap))
            weight += lists[popped[-1][1]][1]
        if weight < min_weight:
            return
        target = next_candidate(popped[-1][0])
        if target == popped[0][0]:
            yield target, weight
            target = next_candidate(target + 1)
        if target is None:
            return
        for _, list_idx, pos in popped:
            entries = lists[list_idx][0]
            pos = bisect_left(entries, target, pos)
            if pos < len(entries):
                heappush(heap, (entries[pos], list_idx, pos))


class ShingleSet(NamedTuple):
    """A shingle set's known `group`, its `size`, and the `keys` and `weights` of its posting lists."""

    group: int
    size: int
    keys: list[int]
    weights: list[int]


class ShardIndex:
    """An inverted index over a bounded number of sets that also tracks their connected components (groups)."""

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        self._lists: defaultdict[int, list[int]] = defaultdict(list)
        self._groups, self._sizes, self._listed = (
            np.zeros(0, np.int64) for _ in range(3)
        )

    def add(self, shingle_set: ShingleSet) -> None:
        """Add a set to the index."""
        for key in shingle_set.keys:
            self._lists[key].append(len(self._groups))
        self._groups = np.append(self._groups, shingle_set.group)
        self._sizes = np.append(self._sizes, shingle_set.size)
        self._listed = np.append(self._listed, sum(shingle_set.weights))

    def link(self, query: ShingleSet) -> list[int]:
        """Return the other groups that match the query, and merge them with its group under the smallest group id.

        One match per group is enough, so the search skips the group's remaining members. This keeps the run time
        linear in the size of a near-duplicate cluster.
        """
        required, is_candidate = self._requirements(query)
        is_candidate &= self._groups != query.group
        candidates = np.flatnonzero(is_candidate).tolist()
        matched_groups = []
        for set_idx, _ in self._search(query, required, candidates):
            matched_groups.append(int(self._groups[set_idx]))
            is_candidate &= self._groups != matched_groups[-1]
            candidates[:] = np.flatnonzero(is_candidate).tolist()
        if matched_groups:
            self._groups[np.isin(self._groups, [query.group, *matched_groups])] = min(
                query.group, *matched_groups
            )
        return matched_groups

    def partners(
        self, query: ShingleSet, min_group: int = 0
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (group, overlap, union size) for each set that matches the query and has a group >= `min_group`."""
        required, is_candidate = self._requirements(query)
        candidates = np.flatnonzero(is_candidate & (self._groups >= min_group)).tolist()
        for set_idx, overlap in self._search(query, required, candidates):
            yield int(self._groups[set_idx]), overlap, query.size + int(
                self._sizes[set_idx]
            ) - overlap

    def _requirements(self, query: ShingleSet) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's required overlap with the query, and whether both have enough list weight to reach it."""
        numerator, denominator = self._threshold.as_integer_ratio()
        required = -(
            -numerator * (query.size + self._sizes) // (numerator + denominator)
        )
        return required, np.minimum(self._listed, sum(query.weights)) >= required

    def _search(
        self, query: ShingleSet, required: np.ndarray, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, overlap) for each candidate that meets its required overlap.

        The caller may remove items from `candidates` during iteration.
        """
        if not candidates:
            return

        def next_candidate(set_idx: int) -> int | None:
            pos = bisect_left(candidates, set_idx)
            return candidates[pos] if pos < len(candidates) else None

        lists = [
            (self._lists[key], weight)
            for key, weight in zip(query.keys, query.weights)
            if key in self._lists
        ]
        for set_idx, overlap in divide_skip(
            lists, int(required[candidates].min()), next_candidate
        ):
            if overlap >= required[set_idx]:
                yield set_idx, overlap
