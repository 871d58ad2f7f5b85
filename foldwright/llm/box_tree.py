"""An R-tree over one shard of vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# Larger than any score, and exactly representable as both an integer and a double.
UNBOUNDED = 2**62
NO_ROW = -1
_PROBES_PER_QUEUE = 512

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BoundingBox(NamedTuple):
    """The minimum bounding box of a leaf's ``rows`` (sorted ascending) or an internal node's ``children``."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    children: Sequence[BoundingBox] = ()


def tile_points(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack nearby points into full tiles: sort by the highest-variance axis, split into slabs, recurse on the next."""
    axes = np.argsort(-points.var(axis=0), kind="stable")

    def partition(indices: np.ndarray, level: int) -> list[np.ndarray]:
        num_tiles = math.ceil(len(indices) / capacity)
        if num_tiles == 1:
            return [np.sort(indices)]
        slab_size = capacity * math.ceil(
            num_tiles / math.ceil(num_tiles ** (1 / (len(axes) - level)))
        )
        ordered = indices[np.argsort(points[indices, axes[level]], kind="stable")]
        return [
            tile
            for start in range(0, len(ordered), slab_size)
            for tile in partition(ordered[start:][:slab_size], level + 1)
        ]

    return partition(np.arange(len(points)), 0)


class BoxTree:
    """An index for maximum inner product search within score ranges. Points are integer-valued, so bounds are exact."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128, fan_out: int = 8):
        self.points = points
        boxes = [
            BoundingBox(points[rows].min(axis=0), points[rows].max(axis=0), rows)
            for rows in tile_points(points, leaf_size)
        ]
        while len(boxes) > 1:
            low, high = _stack_bounds(boxes)
            boxes = [
                BoundingBox(
                    low[tile].min(axis=0),
                    high[tile].max(axis=0),
                    children=[boxes[child] for child in tile],
                )
                for tile in tile_points(low + high, fan_out)
            ]
        self.root = boxes[0]

    def search(
        self,
        probes: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ) -> tuple[np.ndarray, ...]:
        """Return the scores and rows of each probe's top k points within its score range. The lower row wins ties.

        ``score_ranges`` holds each probe's minimum and maximum score. ``candidate_filter`` returns a mask of eligible
        (probe, row) pairs. Unfilled slots hold ``NO_ROW``. Similar probes are batched and share one priority queue.
        """
        search = _TopKSearch(self.points, probes, score_ranges, k, candidate_filter)
        for probe_batch in tile_points(probes, _PROBES_PER_QUEUE):
            search.descend(self.root, probe_batch)
        return search.scores, search.rows


class _TopKSearch:
    def __init__(
        self,
        points: np.ndarray,
        probes: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ):
        self.points = points
        self.probes = probes
        self.allowed = candidate_filter
        self.lowest, self.highest = score_ranges.T
        self.scores = np.full((len(probes), k), -UNBOUNDED, points.dtype)
        self.rows = np.full((len(probes), k), NO_ROW)
        self.queue, self.arrivals = [], count()

    def descend(self, root: BoundingBox, probe_ids: np.ndarray) -> None:
        """Traverse the tree best-first, pruning probes whose k-th score already exceeds a box's upper bound."""
        self._enqueue([root], probe_ids)
        while self.queue:
            *_, box, probe_ids, upper_bound = heapq.heappop(self.queue)
            probe_ids = probe_ids[upper_bound >= self._needed(probe_ids)]
            if len(probe_ids) and box.children:
                self._enqueue(box.children, probe_ids)
            elif len(probe_ids):
                self._score(box.rows, probe_ids)

    def _needed(self, probe_ids: np.ndarray) -> np.ndarray:
        """Return each probe's minimum qualifying score. A score equal to the k-th can still win the tie-break."""
        return np.maximum(self.lowest[probe_ids], self.scores[probe_ids, -1])

    def _enqueue(self, boxes: Sequence[BoundingBox], probe_ids: np.ndarray) -> None:
        """Enqueue boxes whose score bounds allow a match. On each axis, the product's extremes lie on the box's faces."""
        (low, high), probes = _stack_bounds(boxes), self.probes[probe_ids].T
        positive = np.maximum(probes, 0)
        negative = np.minimum(probes, 0)
        min_scores = low @ positive + high @ negative
        max_scores = high @ positive + low @ negative
        upper_bounds = np.minimum(max_scores, self.highest[probe_ids])
        is_candidate = (min_scores <= self.highest[probe_ids]) & (
            upper_bounds >= self._needed(probe_ids)
        )
        for box, bound, mask in zip(boxes, upper_bounds, is_candidate):
            if mask.any():
                heapq.heappush(
                    self.queue,
                    (
                        -bound[mask].max(),
                        next(self.arrivals),
                        box,
                        probe_ids[mask],
                        bound[mask],
                    ),
                )

    def _score(self, rows: np.ndarray, probe_ids: np.ndarray) -> None:
        scores = self.probes[probe_ids] @ self.points[rows].T
        is_candidate = (
            (scores >= self._needed(probe_ids)[:, None])
            & (scores <= self.highest[probe_ids, None])
            & self.allowed(probe_ids, rows)
        )
        has_candidate = is_candidate.any(axis=1)
        k = self.rows.shape[1]
        probe_ids = probe_ids[has_candidate]
        scores = np.where(
            is_candidate[has_candidate], scores[has_candidate], -UNBOUNDED
        )
        indices = np.arange(len(probe_ids))
        best_scores = [self.scores[probe_ids]]
        best_rows = [self.rows[probe_ids]]
        for _ in range(k):
            top = scores.argmax(axis=1)
            best_scores.append(scores[indices, top])
            best_rows.append(np.where(best_scores[-1] > -UNBOUNDED, rows[top], NO_ROW))
            scores[indices, top] = -UNBOUNDED
        best_scores = np.column_stack(best_scores)
        best_rows = np.column_stack(best_rows)
        order = np.lexsort((best_rows, -best_scores))[:, :k]
        self.scores[probe_ids], self.rows[probe_ids] = (
            best_scores[indices[:, None], order],
            best_rows[indices[:, None], order],
        )


def _stack_bounds(boxes: Sequence[BoundingBox]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([box.low for box in boxes]), np.array([box.high for box in boxes])
