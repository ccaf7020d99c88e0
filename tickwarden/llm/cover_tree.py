"""Cover trees over unit vectors, with dual-tree traversal for range search.

Based on Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin et al., "Tree-Independent
Dual-Tree Algorithms" (2013). Node pairs are tested in batches, with one matrix product per batch.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tickwarden.llm.text_bytes import concat_ranges, mark_run_starts

# Bounds are widened by far more than their rounding errors, so that pruning never loses a pair.
TOLERANCE = 1e-9
_MAX_LEVELS = 12
_NODE_BATCH_SIZE = 256


def _min_cosine_at_level(level: int) -> float:
    """Return the minimum cosine between a node's centre and its points. The radius starts at 2 and halves per level."""
    return 1 - (2 / 2**level) ** 2 / 2


def build_cover_paths(points: np.ndarray, reach: float) -> np.ndarray:
    """Return the index of each point's node centre at every level, down to a radius of `reach / 4`.

    A point is assigned to the first child node that covers it, or becomes the centre of a new one. As a result,
    levels are nested and sibling centres are more than one radius apart.
    """
    paths = np.zeros(
        (
            min(_MAX_LEVELS, 1 + math.ceil(math.log2(8 / max(reach, TOLERANCE)))),
            len(points),
        ),
        np.int32,
    )
    points_f32 = points.astype(np.float32)
    for level in range(1, len(paths)):
        paths[level] = np.arange(len(points))
        by_node = np.argsort(paths[level - 1], kind="stable")
        starts = np.append(
            np.flatnonzero(mark_run_starts(paths[level - 1, by_node])), len(points)
        )
        for node in np.flatnonzero(np.diff(starts) > 1):
            members = by_node[starts[node] : starts[node + 1]]
            paths[level, members] = members[
                _greedy_cover(points_f32[members], _min_cosine_at_level(level))
            ]
    return paths


def _greedy_cover(points: np.ndarray, min_cosine: float) -> np.ndarray:
    centres = np.arange(len(points))
    is_unassigned = np.ones(len(points), dtype=bool)
    for start in range(0, len(points), _NODE_BATCH_SIZE):
        candidates = start + np.flatnonzero(
            is_unassigned[start : start + _NODE_BATCH_SIZE]
        )
        for centre, is_covered in zip(
            candidates, points[candidates] @ points.T >= min_cosine
        ):
            if is_unassigned[centre]:
                centres[is_covered & is_unassigned] = centre
                is_unassigned &= ~is_covered
                is_unassigned[centre] = False
    return centres


class CoverTree:
    """A cover tree built from `build_cover_paths` output, for finding points within `reach` of another tree's points.

    A point may represent a ball, with its radius given in `extents`. Covering radii are computed from the data.
    """

    def __init__(
        self,
        points: np.ndarray,
        paths: np.ndarray,
        reach: float,
        extents: np.ndarray | float = 0.0,
    ):
        levels = [*paths, np.arange(len(points))]
        self._leaves = np.lexsort(levels[::-1])
        starts = [
            np.flatnonzero(mark_run_starts(centres[self._leaves])) for centres in levels
        ]
        self._first_child = [
            np.searchsorted(children, np.append(parents, len(points)))
            for parents, children in pairwise(starts)
        ]
        self._bounds = []
        for centres, node_starts in zip(levels, starts):
            distances = np.zeros(len(points))
            non_centres = np.flatnonzero(centres != levels[-1])
            distances[non_centres] = np.linalg.norm(
                points[non_centres] - points[centres[non_centres]], axis=1
            )
            radii = (
                np.maximum.reduceat((distances + extents)[self._leaves], node_starts)
                + reach / 2
            )
            # Balls of radii r and s around unit vectors a and b overlap if a.b + r s + r^2 / 2 + s^2 / 2 >= 1. The
            # left side is the dot product of two of these rows after swapping the last two entries of one.
            columns = [
                points[centres[self._leaves[node_starts]]],
                radii,
                radii**2 / 2,
                np.ones(len(radii)),
            ]
            self._bounds.append(np.column_stack(columns))

    def close_pairs(
        self, other: "CoverTree"
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of (point indices in this tree, point indices in `other`, candidate pair mask).

        Every pair within `reach` is marked in exactly one block. The mask may include false positives.
        """
        root = np.zeros(1, np.int64)
        return self._descend(other, 0, root, root)

    def _descend(
        self,
        other: "CoverTree",
        level: int,
        query_nodes: np.ndarray,
        ref_nodes: np.ndarray,
    ) -> Iterator[tuple]:
        ref_bounds = other._bounds[level][ref_nodes]
        ref_bounds[:, -2:] = ref_bounds[:, :-3:-1].copy()
        # Nodes with similar radii have similar candidate counts, so traverse them in the same batch.
        query_nodes = query_nodes[
            np.argsort(self._bounds[level][query_nodes, -3], kind="stable")
        ]
        for nodes in np.split(
            query_nodes, range(_NODE_BATCH_SIZE, len(query_nodes), _NODE_BATCH_SIZE)
        ):
            overlaps = self._bounds[level][nodes] @ ref_bounds.T >= 1 - TOLERANCE
            rows = overlaps.any(axis=1)
            columns = overlaps.any(axis=0)
            if not rows.any():
                continue
            if level == len(self._first_child):
                yield self._leaves[nodes[rows]], other._leaves[
                    ref_nodes[columns]
                ], overlaps[np.ix_(rows, columns)]
            else:
                children = self._children(level, nodes[rows]), other._children(
                    level, ref_nodes[columns]
                )
                yield from self._descend(other, level + 1, *children)

    def _children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        offsets = self._first_child[level]
        return concat_ranges(offsets[nodes], offsets[nodes + 1] - offsets[nodes])


class CoverTreePartitioner:
    """Partitions points into cells: cover tree nodes with at least `least_points` sample points. Cell 0 is the root."""

    def __init__(self, sample: np.ndarray, reach: float, least_points: int):
        paths = build_cover_paths(sample, reach)
        cells = {(0, 0): 0}
        self._branches = []
        for level in range(1, len(paths)):
            for centre in np.flatnonzero(
                np.bincount(paths[level]) >= least_points
            ).tolist():
                self._branches.append(
                    (
                        len(cells),
                        cells[level - 1, paths[level - 1, centre]],
                        _min_cosine_at_level(level),
                    )
                )
                cells[level, centre] = len(cells)
        self.centres = sample[[centre for _, centre in cells]]

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the deepest cell reached by descending into the first child that covers it."""
        cells = np.zeros(len(points), np.int64)
        for child, parent, min_cosine in self._branches:
            candidates = np.flatnonzero(cells == parent)
            cells[
                candidates[points[candidates] @ self.centres[child] >= min_cosine]
            ] = child
        return cells
