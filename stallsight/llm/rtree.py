"""A task-local R-tree over integer vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger et al., 1997)."""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

from stallsight.functions.arrays import top_k_per_row

LEAF_ROWS = 256
FAN_OUT = 16
# Nearby queries traverse the tree in batches of this size so that scoring can use matrix multiplication.
QUERIES_PER_WALK = 128
# Sentinel for an empty result slot, lower than any real score.
EMPTY_SCORE = -np.iinfo(np.int64).max


class Node(NamedTuple):
    """An internal node with the minimum bounding box of each child. A child is a node or a leaf's slice of rows."""

    lows: np.ndarray
    highs: np.ndarray
    children: list[Node | slice]


class SearchResults(NamedTuple):
    """Running top-k ``scores`` and row ``ids``, indexed by query, window and rank. Empty slots hold ``EMPTY_SCORE``."""

    scores: np.ndarray
    ids: np.ndarray

    def offer(
        self,
        query_indices: np.ndarray,
        windows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge candidate rows into the top-k list of their query and window, breaking ties by smallest id."""
        _, windows_per_query, k = self.scores.shape
        top_scores = self.scores.reshape(-1, k)
        top_ids = self.ids.reshape(-1, k)
        list_indices = query_indices * windows_per_query + windows
        affected_lists = np.unique(list_indices)
        scores = np.append(top_scores[affected_lists], scores)
        ids = np.append(top_ids[affected_lists], ids)
        top_indices = top_k_per_row(
            np.append(affected_lists.repeat(k), list_indices), -scores, ids, k
        ).reshape(-1, k)
        top_scores[affected_lists], top_ids[affected_lists] = (
            scores[top_indices],
            ids[top_indices],
        )


class RTree:
    """An index over one or more vectors, each with an id and a ``kind``. ``scored`` counts the scores computed."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, kinds: np.ndarray):
        order = sort_tile_order(vectors, LEAF_ROWS)
        self._vectors = vectors[order]
        self._ids = ids[order]
        self._kinds = kinds[order]
        self.scored = 0

        points = self._vectors.astype(np.float64, copy=False)
        self._largest, level = np.abs(points).max(axis=0), _build_node(
            points, points, LEAF_ROWS
        )
        while len(level.children) > FAN_OUT:
            order = sort_tile_order(level.lows + level.highs, FAN_OUT)
            lows, highs, children = (
                level.lows[order],
                level.highs[order],
                [level.children[i] for i in order],
            )
            level = _build_node(lows, highs, FAN_OUT)
            level = level._replace(
                children=[
                    Node(lows[span], highs[span], children[span])
                    for span in level.children
                ]
            )
        self._root = level

    def search(
        self, queries: np.ndarray, windows: np.ndarray, k: int, barred_kinds: np.ndarray
    ) -> SearchResults:
        """Return the top ``k`` rows for each query and inclusive score window, excluding the query's barred kind.

        The search is best-first. A node is pruned for a query if, for every window, the node's score bounds lie
        outside the window or strictly below the current ``k``-th best score. Ties are kept, as a smaller id may win.
        """
        results = SearchResults(
            np.full((*windows.shape[:2], k), EMPTY_SCORE),
            np.zeros((*windows.shape[:2], k), np.int64),
        )
        order = sort_tile_order(queries, QUERIES_PER_WALK)
        for start in range(0, len(order), QUERIES_PER_WALK):
            self._walk(
                order[start : start + QUERIES_PER_WALK],
                queries,
                windows,
                barred_kinds,
                results,
            )
        return results

    def _walk(
        self,
        active: np.ndarray,
        queries: np.ndarray,
        windows: np.ndarray,
        barred: np.ndarray,
        results: SearchResults,
    ):
        tiebreaker = count()
        unbounded = np.full(len(active), np.inf)
        queue = [
            (-math.inf, next(tiebreaker), self._root, active, -unbounded, unbounded)
        ]
        while queue:
            _, _, node, active, lower_bounds, upper_bounds = heapq.heappop(queue)
            min_scores = np.maximum(
                windows[active, :, 0], results.scores[active, :, -1]
            )
            max_scores = windows[active, :, 1]
            overlaps = (
                (min_scores <= max_scores)
                & (min_scores <= upper_bounds[:, None])
                & (lower_bounds[:, None] <= max_scores)
            )
            should_visit = overlaps.any(axis=1)
            if not should_visit.any():
                continue
            active = active[should_visit]
            min_scores = np.where(overlaps, min_scores, -EMPTY_SCORE)[should_visit]
            max_scores = max_scores[should_visit]
            if isinstance(node, Node):
                for child, lower_bounds, upper_bounds in zip(
                    node.children, *self._intervals(node, queries[active])
                ):
                    heapq.heappush(
                        queue,
                        (
                            -upper_bounds.max(),
                            next(tiebreaker),
                            child,
                            active,
                            lower_bounds,
                            upper_bounds,
                        ),
                    )
                continue
            scores = (queries[active] @ self._vectors[node].T).astype(
                np.int64, copy=False
            )
            self.scored += scores.size
            is_allowed = self._kinds[node] != barred[active, None]
            rows, columns = np.nonzero(
                is_allowed & (scores >= min_scores.min(axis=1)[:, None])
            )
            scores = scores[rows, columns]
            matches, window_indices = np.nonzero(
                (min_scores[rows] <= scores[:, None])
                & (scores[:, None] <= max_scores[rows])
            )
            results.offer(
                active[rows[matches]],
                window_indices,
                scores[matches],
                self._ids[node][columns[matches]],
            )

    def _intervals(
        self, node: Node, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each child and query, widened to allow for rounding error.

        Each coordinate's contribution is extreme at the ends of the box; the query's sign decides which is the maximum.
        """
        positive = np.maximum(queries.T, 0.0)
        negative = np.minimum(queries.T, 0.0)
        tolerance = (
            (len(positive) + 4)
            * np.finfo(np.float64).eps
            * (self._largest @ (positive - negative))
        )
        return (
            node.lows @ positive + node.highs @ negative - tolerance,
            node.highs @ positive + node.lows @ negative + tolerance,
        )


def sort_tile_order(points: np.ndarray, capacity: int) -> np.ndarray:
    """Return the Sort-Tile-Recursive order of the points, in which each run of ``capacity`` points forms a tile.

    Points are split into slabs along one axis, then recursively along the next. Each axis at least halves a slab,
    so high-dimensional vectors are split only along their highest-variance axes.
    """
    points = points.astype(np.float64, copy=False)

    def split_into_tiles(indices: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        num_tiles = math.ceil(len(indices) / capacity)
        if num_tiles == 1 or not len(axes):
            return [indices]
        indices = indices[np.argsort(points[indices, axes[0]], kind="stable")]
        slab_size = capacity * math.ceil(
            num_tiles / math.ceil(num_tiles ** (1 / len(axes)))
        )
        return [
            tile
            for start in range(0, len(indices), slab_size)
            for tile in split_into_tiles(indices[start : start + slab_size], axes[1:])
        ]

    max_axes = math.ceil(math.log2(math.ceil(len(points) / capacity)))
    return np.concatenate(
        split_into_tiles(
            np.arange(len(points)),
            np.argsort(-points.var(axis=0), kind="stable")[:max_axes],
        )
    )


def _build_node(lows: np.ndarray, highs: np.ndarray, capacity: int) -> Node:
    starts = np.arange(0, len(lows), capacity)
    child_slices = [slice(start, start + capacity) for start in starts.tolist()]
    return Node(
        np.minimum.reduceat(lows, starts),
        np.maximum.reduceat(highs, starts),
        child_slices,
    )
