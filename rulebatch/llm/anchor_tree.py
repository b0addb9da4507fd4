"""Search a block of vectors for many anchors, reusing score bounds between nearby anchors.

For a parent anchor p, a child a and any candidate c, |a.c - p.c| <= |a - p| |c|. Bounds on a
candidate's score therefore propagate from parent to child along a minimum spanning tree of the
anchors. A candidate is rescored only when its bounds overlap a target score window.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

import numpy as np

# Relative tolerance for rounding error in norms and bounds.
_TOLERANCE_FACTOR = 1 + 1e-9
# If the product of two norms is below this, every sum in the inner product is exact in float64.
_EXACT_FLOAT_LIMIT = 2.0**52
# Larger components are clipped to this for norms and distances. Such vectors are never pruned.
_LARGE_INT_THRESHOLD = 2**64

# An inclusive (min, max) range of target scores. Either bound may be infinite.
ScoreWindow = tuple[int | float, int | float]


@dataclass(frozen=True, eq=False)
class IntegerVectors:
    """Row vectors with integer components of 64 bits or more."""

    whole: np.ndarray

    @cached_property
    def doubles(self) -> np.ndarray:
        is_object_dtype = self.whole.dtype == object
        return (
            self.whole.clip(-_LARGE_INT_THRESHOLD, _LARGE_INT_THRESHOLD)
            if is_object_dtype
            else self.whole
        ).astype(float)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Upper bounds on the L2 norms."""
        return np.linalg.norm(self.doubles, axis=1) * _TOLERANCE_FACTOR


def minimum_spanning_tree(anchors: IntegerVectors) -> np.ndarray:
    """Return each anchor's parent (-1 for the root), computed with Prim's algorithm."""
    points = anchors.doubles
    sq_norms = np.vecdot(anchors.doubles, anchors.doubles)
    parents = np.full(len(points), -1, np.int32)
    min_sq_distances = np.full(len(points), inf)
    is_unvisited = np.ones(len(points), bool)
    current = 0
    for _ in range(len(points) - 1):
        is_unvisited[current], min_sq_distances[current] = False, inf
        sq_distances = sq_norms + sq_norms[current] - 2 * (points @ points[current])
        closer = np.flatnonzero(is_unvisited & (sq_distances < min_sq_distances))
        parents[closer], min_sq_distances[closer] = current, sq_distances[closer]
        current = min_sq_distances.argmin()
    return parents


@dataclass(frozen=True, eq=False)
class AnchorTree:
    """Anchors and their ``minimum_spanning_tree``."""

    anchors: IntegerVectors
    parents: np.ndarray

    def walk(
        self,
        candidates: IntegerVectors,
        windows: Sequence[Sequence[ScoreWindow]],
        is_eligible: Callable[[int], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor, the eligible candidates that may be in its windows, and their scores.

        Bounds loosen with each edge traversed and become exact again when the candidate is scored.
        """
        count = len(candidates.whole)
        max_norm = candidates.lengths.max()
        stack = [(0, np.full(count, -inf), np.full(count, inf))]
        while stack:
            anchor, lower, upper = stack.pop()
            margin = np.ceil(self._edges[anchor] * candidates.lengths)
            lower, upper = lower - margin, upper + margin
            overlaps = np.zeros(count, bool)
            for low, high in _merge_overlapping_windows(windows[anchor]):
                overlaps |= (upper >= low) & (lower <= high)
            anchor_norm = self.anchors.lengths[anchor]
            if any_exceeds_limit := anchor_norm * max_norm >= _EXACT_FLOAT_LIMIT:
                exceeds_limit = anchor_norm * candidates.lengths >= _EXACT_FLOAT_LIMIT
                overlaps |= exceeds_limit

            rows = np.flatnonzero(overlaps & is_eligible(anchor))
            vectors = (
                candidates.doubles
                if len(rows) == count
                else candidates.doubles.take(rows, 0)
            )
            scores = lower[rows] = upper[rows] = vectors @ self.anchors.doubles[anchor]
            scores = scores.clip(-_EXACT_FLOAT_LIMIT, _EXACT_FLOAT_LIMIT).astype(
                np.int64
            )
            if any_exceeds_limit:
                scores = scores.astype(object)
                weights = self.anchors.whole[anchor].astype(object)
                scores[exceeds_limit[rows]] = (
                    candidates.whole[rows[exceeds_limit[rows]]] @ weights
                )
                lower[exceeds_limit], upper[exceeds_limit] = -inf, inf
            yield anchor, rows, scores
            stack += [(child, lower, upper) for child in self._children[anchor]]

    @cached_property
    def _edges(self) -> np.ndarray:
        """Upper bound on each anchor's distance from its parent."""
        points = self.anchors.doubles
        return IntegerVectors(points - points[self.parents]).lengths

    @cached_property
    def _children(self) -> list[list[int]]:
        """Each anchor's children, in descending order of subtree size.

        The largest subtree is traversed last, so few parents' bounds are in memory at once.
        """
        parents, bfs_order = self.parents.tolist(), [0]
        children = [[] for _ in parents]
        sizes = [1] * len(parents)
        for child in range(1, len(parents)):
            children[parents[child]].append(child)
        for anchor in bfs_order:
            bfs_order += children[anchor]
        for anchor in bfs_order[:0:-1]:
            sizes[parents[anchor]] += sizes[anchor]
        return [
            sorted(siblings, key=sizes.__getitem__, reverse=True)
            for siblings in children
        ]


def _merge_overlapping_windows(windows: Sequence[ScoreWindow]) -> list[list[float]]:
    """Clamp windows to the range where float64 scores are exact, and merge those that overlap."""
    merged = []
    for window in sorted(windows):
        low, high = (
            min(max(bound, -_EXACT_FLOAT_LIMIT), _EXACT_FLOAT_LIMIT) for bound in window
        )
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
