"""Distance and similarity measures between a tile of queries and a tile of items.

A measure computes a *cost* per pair (lower is better) in two steps. ``screen`` returns a cheap
matrix of guaranteed lower bounds on the costs, along with a function that computes exact costs
for selected pairs. The search calls that function only for the few pairs that survive pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa

from stallsight.functions.arrays import (
    group_indices_by_value,
    index_of,
    to_matrix,
    explode_lists,
)

# Maps query rows (relative to the screened slice) and item columns to the cost and the measure's outputs.
ExactCostFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Long vectors are first compared on up to this many principal components, if both sides have enough rows to benefit.
SKETCH_LENGTH = 96
MIN_SKETCHED_ROWS = 2000

_PAIR_BATCH_SIZE = 64
_SKETCH_BATCH_SIZE = 1024
# Components are dropped from a sketch as long as its bounds loosen by no more than this factor.
_BOUND_SLACK_FACTOR = 1.05
_FLOAT32_MAX_SAFE_NORM = 1e30
_UNDERFLOW_TOLERANCE = 1e-30


class Measure(Protocol):
    """Computes pairwise costs for the tile of queries and items it is constructed from."""

    outputs: tuple[str, ...]
    # Exclusive upper limit on the cost of a match.
    ceiling: float
    # Boolean mask of the items whose exact cost is expensive to compute.
    costly: np.ndarray

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        """Return lower bounds on the costs of a query slice against all items, and an exact cost function."""

    def glance(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        """Like ``screen``, for callers that request all pairs below each query's threshold in one call.

        The requested pairs must be sorted by query and item.
        """
        return self.screen(rows)

    def sharpen(self) -> bool:
        """Switch to tighter but slower bounds, returning whether any were available."""

    def meet(self, items: pa.Table) -> Self:
        """Replace the items, reusing the state precomputed for the queries."""


class _UnitVectors:
    """Vectors that are L2-normalised on access, to avoid materialising a full float64 copy."""

    def __init__(self, vectors: np.ndarray):
        norms = np.sqrt(_squared_norms(vectors))
        self._vectors = vectors
        self._lengths = np.where(norms > 0, norms, 1)
        self.shape = vectors.shape

    def __len__(self) -> int:
        return len(self._vectors)

    def __getitem__(self, rows: slice | np.ndarray) -> np.ndarray:
        return self._vectors[rows] / self._lengths[rows, None]


_VectorRows = np.ndarray | _UnitVectors


class _ApproximateVectors(NamedTuple):
    """Matrices whose dot products underestimate the exact ones by at most ``error`` times the two L2 norms."""

    queries: _VectorRows
    items: np.ndarray
    error: float


class _VectorMeasure(Measure):
    """Base class for measures over a ``vector`` column, which all screen with a single matrix product."""

    ceiling = np.inf

    def __init__(
        self,
        queries: pa.Table,
        items: pa.Table,
        query_indices: np.ndarray | None = None,
    ):
        self._queries = self._matrix(queries)
        self._all_norms = _squared_norms(self._queries)
        self._items_met = 0
        self._basis = self._query_sketches = None
        self.meet(items, query_indices)

    def meet(self, items: pa.Table, query_indices: np.ndarray | None = None) -> Self:
        """Replace the items. With ``query_indices``, only those queries are compared and rows index that subset."""
        self._items = self._current = None
        self._items, self._askers = self._matrix(items)[:], (
            np.arange(len(self._queries)) if query_indices is None else query_indices
        )
        if self._queries.shape[1] != self._items.shape[1]:
            raise ValueError(
                f"queries have {self._queries.shape[1]} values but items {self._items.shape[1]}"
            )
        self._query_norms, self._item_norms = self._all_norms[
            self._askers
        ], _squared_norms(self._items)
        self._original = _find_duplicate_rows(self._items)
        self.costly = self._original == np.arange(len(self._items))
        self._items_met += len(self._items)

        # Precision levels, from cheapest to most accurate: sketches, float32, float64.
        fits_float32 = (
            max(self._query_norms.max(), self._item_norms.max())
            <= _FLOAT32_MAX_SAFE_NORM
        )
        self._sharper = [np.float32, np.float64] if fits_float32 else [np.float64]
        if fits_float32 and self._can_sketch():
            self._current = self._sketches()
        else:
            self.sharpen()
        return self

    def sharpen(self) -> bool:
        if not self._sharper:
            return False
        dtype = self._sharper.pop(0)
        self._current = _ApproximateVectors(
            self._queries, self._items.astype(dtype, copy=False), self._error(dtype)
        )
        return True

    def _error(self, dtype: type) -> float:
        return (self._items.shape[1] + 8) * float(np.finfo(dtype).eps)

    def _can_sketch(self) -> bool:
        return (
            self._items.shape[1] >= 4 * SKETCH_LENGTH
            and min(len(self._queries), self._items_met, 8 * len(self._askers))
            >= MIN_SKETCHED_ROWS
            and self._all_norms.max() <= _FLOAT32_MAX_SAFE_NORM
        )

    def _sketches(self) -> _ApproximateVectors:
        error = 2 * SKETCH_LENGTH**0.5 * self._error(np.float32)
        if self._basis is None:
            self._basis = _compute_principal_basis(
                self._queries, self._items, error=error
            )
            self._query_sketches = _sketch_vectors(
                self._queries, self._all_norms, self._basis, error
            )
        return _ApproximateVectors(
            self._query_sketches,
            _sketch_vectors(self._items, self._item_norms, self._basis, error),
            error,
        )

    def _matrix(self, table: pa.Table) -> _VectorRows:
        return to_matrix(table["vector"])

    def _products(self, rows: slice, factor: float) -> np.ndarray:
        queries = self._current.queries[self._askers[rows]].astype(
            self._current.items.dtype, copy=False
        )
        queries *= factor
        return queries @ self._current.items.T

    def _per_pair(
        self, rows: np.ndarray, columns: np.ndarray, metric_fn: Callable
    ) -> np.ndarray:
        """Evaluate ``metric_fn`` on each pair in float64, computing it only once for duplicate items."""
        pair_keys, inverse = np.unique(
            self._askers[rows] * len(self._items) + self._original[columns],
            return_inverse=True,
        )
        rows, columns = np.divmod(pair_keys, len(self._items))
        values = np.empty(len(pair_keys))
        for start in range(0, len(pair_keys), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            values[batch] = metric_fn(
                self._queries[rows[batch]].astype(np.float64, copy=False),
                self._items[columns[batch]],
            )
        return values[inverse]


def _compute_principal_basis(*matrices: _VectorRows, error: float) -> np.ndarray:
    """Compute an orthonormal basis that captures most of the vectors' norm, using randomised SVD.

    A poor basis slows the search down but never causes a missed match.
    """
    sample = np.concatenate(
        [matrix[:: max(1, len(matrix) // (4 * SKETCH_LENGTH))] for matrix in matrices],
        dtype=np.float64,
    )
    random_projection = np.random.default_rng(0).standard_normal(
        (len(sample), SKETCH_LENGTH)
    )
    basis = np.linalg.qr(sample.T @ (sample @ (sample.T @ random_projection))).Q
    _, singular_values, vh = np.linalg.svd(sample @ basis, full_matrices=False)
    residuals = (1 + error) * np.square(sample).sum() - np.square(
        singular_values
    ).cumsum()
    num_components = 1 + np.argmax(residuals <= _BOUND_SLACK_FACTOR * residuals[-1])
    return (basis @ vh[:num_components].T).astype(np.float32)


def _sketch_vectors(
    vectors: _VectorRows, squared_norms: np.ndarray, basis: np.ndarray, error: float
) -> np.ndarray:
    """Project vectors onto the basis and append the norm of the residual.

    By Cauchy-Schwarz, dot products of the sketches are upper bounds on those of the original vectors.
    """
    batches = _iter_row_batches(vectors, _SKETCH_BATCH_SIZE)
    projected = np.concatenate(
        [batch.astype(np.float32, copy=False) @ basis for batch in batches]
    )
    residual_norms = np.sqrt(
        np.maximum((1 + error) * squared_norms - _squared_norms(projected), 0)
    )
    return np.column_stack([projected, residual_norms.astype(np.float32)])


class SquaredDistance(_VectorMeasure):
    """Squared Euclidean distance. It is symmetric, and exactly 0 for equal vectors."""

    outputs = ("distance",)

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            distances = self._per_pair(
                row_offsets + rows.start, columns, _squared_distances
            )
            return np.stack([distances, distances])

        if self._current.queries is self._query_sketches:
            return self._sketched_floor(rows), compute_exact_costs
        lower_bounds = self._products(rows, -2.0)
        safety_factor = 1 - self._current.error
        lower_bounds += (safety_factor * self._item_norms).astype(lower_bounds.dtype)
        lower_bounds += (
            safety_factor * self._query_norms[rows, None] - _UNDERFLOW_TOLERANCE
        ).astype(lower_bounds.dtype)
        return lower_bounds, compute_exact_costs

    def _sketches(self) -> _ApproximateVectors:
        """Append two columns so that the matrix product also adds the norms, saving two passes over all pairs."""
        queries, items, error = super()._sketches()
        error += self._error(np.float32)
        augmented_items = np.column_stack(
            [-2 * items, (1 - error) * self._item_norms, np.ones(len(items))]
        )
        return _ApproximateVectors(queries, augmented_items.astype(np.float32), error)

    def _sketched_floor(self, rows: slice) -> np.ndarray:
        queries, items, error = self._current
        squared_norms = (1 - error) * self._query_norms[rows] - _UNDERFLOW_TOLERANCE
        return (
            np.column_stack(
                [
                    queries[self._askers[rows]],
                    np.ones(len(squared_norms)),
                    squared_norms,
                ]
            ).astype(np.float32)
            @ items.T
        )


class InnerProduct(_VectorMeasure):
    """Dot product similarity (higher is better)."""

    outputs = ("score",)
    _limit = np.inf

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        lower_bounds = self._products(rows, -1.0)
        norm_products = np.sqrt(self._query_norms[rows, None] * self._item_norms.max())
        lower_bounds -= np.where(
            norm_products > 0,
            self._current.error * norm_products + _UNDERFLOW_TOLERANCE,
            0,
        ).astype(lower_bounds.dtype)

        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            scores = self._per_pair(
                row_offsets + rows.start, columns, _dot_products
            ).clip(-self._limit, self._limit)
            return np.stack([-scores, scores])

        return lower_bounds, compute_exact_costs


class Cosine(InnerProduct):
    """Cosine similarity, defined as 0 if either vector is all zeros."""

    _limit = 1.0

    def _matrix(self, table: pa.Table) -> _VectorRows:
        return _UnitVectors(to_matrix(table["vector"]))

    def cosines(self, rows: slice) -> np.ndarray:
        """Return the exact cosine similarities of a query slice against all items."""
        return (self._queries[self._askers[rows]] @ self._items.T).clip(-1, 1)


class SparseCosineSimilarity(Measure):
    """Cosine similarity of sparse ``terms`` lists, using the tile's inverted index. A match needs a shared token."""

    outputs = ("score",)
    ceiling = 0.0

    def __init__(self, queries: pa.Table, items: pa.Table):
        self._query_rows, query_tokens, self._query_weights = normalize_term_weights(
            queries
        )
        self._vocabulary = query_tokens.unique().sort()
        self._query_words = index_of(query_tokens, self._vocabulary)
        self.meet(items)

    def meet(self, items: pa.Table) -> Self:
        item_rows, item_tokens, item_weights = normalize_term_weights(items)
        self._postings = {
            token_id: (item_rows[indices], item_weights[indices])
            for token_id, indices in group_indices_by_value(
                index_of(item_tokens, self._vocabulary)
            ).items()
        }
        self.costly = np.zeros(items.num_rows, dtype=bool)
        return self

    def sharpen(self) -> bool:
        return False

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        scores = np.zeros((rows.stop - rows.start, len(self.costly)))
        term_slice = slice(*np.searchsorted(self._query_rows, (rows.start, rows.stop)))
        query_rows = self._query_rows[term_slice] - rows.start
        query_weights = self._query_weights[term_slice]
        for token_id, indices in group_indices_by_value(
            self._query_words[term_slice]
        ).items():
            if token_id in self._postings:
                item_rows, item_weights = self._postings[token_id]
                scores[query_rows[indices, None], item_rows] += (
                    query_weights[indices, None] * item_weights
                )

        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            pair_scores = np.minimum(scores[row_offsets, columns], 1)
            return np.stack([-pair_scores, pair_scores])

        safety_factor = 1 + 4 * float(np.finfo(np.float32).eps)
        return (
            np.multiply(scores, -safety_factor, dtype=np.float32, casting="same_kind"),
            compute_exact_costs,
        )


class PictureAndWords(Measure):
    """The mean of the image (``vector``) and text (``terms``) cosine similarities."""

    outputs = ("image_score", "text_score", "score")
    ceiling = np.inf

    def __init__(self, queries: pa.Table, items: pa.Table):
        self._picture = Cosine(queries, items)
        self._words = SparseCosineSimilarity(queries, items)
        self.costly = self._picture.costly

    def meet(self, items: pa.Table) -> Self:
        self.costly = self._picture.meet(items).costly
        self._words.meet(items)
        return self

    def sharpen(self) -> bool:
        return self._picture.sharpen()

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        lower_bounds, image_cost_fn = self._picture.screen(rows)
        text_bounds, text_cost_fn = self._words.screen(rows)
        lower_bounds += text_bounds
        lower_bounds *= 0.5

        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            image_scores = image_cost_fn(row_offsets, columns)[1]
            text_scores = text_cost_fn(row_offsets, columns)[1]
            scores = (image_scores + text_scores) / 2
            return np.stack([-scores, image_scores, text_scores, scores])

        return lower_bounds, compute_exact_costs


class BestPictureAndWords(Measure):
    """Like ``PictureAndWords``, but scores only each listing's closest image. Items must be sorted by ``product_id``."""

    outputs = PictureAndWords.outputs
    ceiling = np.inf
    # Images tie if their cosine similarities are equal when rounded to this many decimals.
    decimals = 6

    def __init__(self, queries: pa.Table, items: pa.Table):
        self._picture, self._words = Cosine(queries, items), SparseCosineSimilarity(
            queries, self._as_listings(items)
        )

    def meet(self, items: pa.Table) -> Self:
        self._picture.meet(items)
        self._words.meet(self._as_listings(items))
        return self

    def _as_listings(self, items: pa.Table) -> pa.Table:
        first_indices = index_of(items["product_id"], items["product_id"])
        self._starts, self._listings = np.unique(first_indices, return_inverse=True)
        self.costly = np.zeros(items.num_rows, dtype=bool)
        return items.select(["terms"]).take(self._starts)

    def sharpen(self) -> bool:
        return False

    def glance(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        """Compute per-image bounds. If any of a listing's images passes a threshold, its closest one does too."""
        lower_bounds, image_cost_fn = self._picture.screen(rows)
        text_bounds, text_cost_fn = self._words.screen(rows)
        lower_bounds += text_bounds.take(self._listings, axis=1)
        lower_bounds *= 0.5

        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            listings = self._listings[columns]
            cosines = image_cost_fn(row_offsets, columns)[1]
            _, group_starts, group_ids = np.unique(
                row_offsets * len(self._starts) + listings,
                return_index=True,
                return_inverse=True,
            )
            image_scores = np.maximum.reduceat(cosines, group_starts)[group_ids]
            text_scores = text_cost_fn(row_offsets, listings)[1]
            ties = np.flatnonzero(
                cosines.round(self.decimals) == image_scores.round(self.decimals)
            )
            closest = ties[np.unique(group_ids[ties], return_index=True)[1]]
            scores = (image_scores + text_scores) / 2
            costs = np.full(len(columns), np.inf)
            costs[closest] = -scores[closest]
            return np.stack([costs, image_scores, text_scores, scores])

        return lower_bounds, compute_exact_costs

    def screen(self, rows: slice) -> tuple[np.ndarray, ExactCostFn]:
        cosines = self._picture.cosines(rows)
        max_cosines = np.maximum.reduceat(cosines, self._starts, axis=1)
        num_images = len(self._listings)
        is_closest = (
            cosines.round(self.decimals)
            == max_cosines.round(self.decimals)[:, self._listings]
        )
        closest = np.minimum.reduceat(
            np.where(is_closest, np.arange(num_images), num_images),
            self._starts,
            axis=1,
        )
        text_bounds, text_cost_fn = self._words.screen(rows)
        lower_bounds = np.full_like(cosines, np.inf)
        np.put_along_axis(
            lower_bounds, closest, (text_bounds - max_cosines) / 2, axis=1
        )

        def compute_exact_costs(
            row_offsets: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            listings = self._listings[columns]
            image_scores = max_cosines[row_offsets, listings]
            text_scores = text_cost_fn(row_offsets, listings)[1]
            scores = (image_scores + text_scores) / 2
            return np.stack([-scores, image_scores, text_scores, scores])

        return lower_bounds, compute_exact_costs


def _iter_row_batches(matrix: _VectorRows, rows: int) -> Iterator[np.ndarray]:
    return (matrix[start : start + rows] for start in range(0, len(matrix), rows))


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right.astype(np.float64, copy=False))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left -= right
    return _dot_products(left, left)


def _squared_norms(matrix: _VectorRows) -> np.ndarray:
    batches = (
        batch.astype(np.float64, copy=False)
        for batch in _iter_row_batches(matrix, _PAIR_BATCH_SIZE)
    )
    return np.concatenate([_dot_products(batch, batch) for batch in batches])


def _find_duplicate_rows(matrix: np.ndarray) -> np.ndarray:
    """Map each row to the index of an earlier identical row, or to its own index if none is detected."""
    hash_weights = (
        np.cos(np.arange(matrix.shape[1])).astype(matrix.dtype) / matrix.shape[1]
    )
    _, first_indices, inverse = np.unique(
        np.einsum("ij,j->i", matrix, hash_weights),
        return_index=True,
        return_inverse=True,
    )
    canonical_indices = first_indices[inverse]
    candidates = np.flatnonzero(canonical_indices != np.arange(len(matrix)))
    collisions = candidates[
        (matrix[candidates] != matrix[canonical_indices[candidates]]).any(axis=1)
    ]
    canonical_indices[collisions] = collisions
    return canonical_indices


def normalize_term_weights(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, token and weight of every term, with weights L2-normalised per row."""
    rows, terms = explode_lists(table["terms"])
    weights = terms.field("weight").to_numpy()
    norms = np.sqrt(np.bincount(rows, weights * weights, table.num_rows))
    return rows, terms.field("token"), weights / np.where(norms > 0, norms, 1)[rows]
