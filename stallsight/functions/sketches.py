"""Compact vector encodings, and bounds on the squared distance between two encoded vectors.

A code holds a vector's projection onto the principal components (its *sketch*) and the residual, quantized to int8.
The bounds account for all truncation and rounding error, so a poor basis slows the search but never drops a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallsight.functions.arrays import ArrowColumn, to_contiguous_array

MAX_COMPONENTS = 256

# A component is kept if its variance exceeds this multiple of the median and a negligible fraction of the total.
_MIN_SIGNAL_TO_NOISE = 4
_NEGLIGIBLE_RATIO = 1e-9
_QUANTIZATION_LEVELS = 127
_FLOAT32_MAX_SAFE_NORM = 1e30
_UNBOUNDED_THRESHOLD = 1e32
_UNDERFLOW_TOLERANCE = 1e-30
_EPSILON = float(np.finfo(np.float32).eps)
_ROUNDING_TOLERANCE = 2 * (MAX_COMPONENTS + 8) * _EPSILON

# Queries are prefiltered in groups, against item batches small enough for the result to stay in the CPU cache.
_QUERY_GROUP_SIZE = 256
_ITEM_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 256
# Prefix sizes the prefilter can use, and the approximate cost of a pair that passes it, in equivalent dimensions.
_PREFIX_DIMS = (12, 20, 28, 36, 44, 60, 124, MAX_COMPONENTS)
_CANDIDATE_COST = 3000
# Scoring one pair individually takes about as long as scoring this many in a matrix multiplication.
_MATMUL_SPEEDUP = 16


class EncodedVectors(NamedTuple):
    """The sketch, squared norm and quantized residual (``levels`` times ``steps``) of each vector.

    ``rests`` and ``errors`` are the L2 norms of the residual and of its quantization error. ``usable`` is false for
    vectors too large for float32, whose codes are meaningless.
    """

    sketches: np.ndarray
    levels: np.ndarray
    norms: np.ndarray
    rests: np.ndarray
    steps: np.ndarray
    errors: np.ndarray
    usable: np.ndarray

    def take(self, rows: slice | np.ndarray) -> EncodedVectors:
        return EncodedVectors(*(field[rows] for field in self))


class DistanceBounds(NamedTuple):
    """Pairs of query ``rows`` and item ``columns``, with strict ``low`` and ``high`` bounds on their squared distance."""

    rows: np.ndarray
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, pairs: np.ndarray) -> DistanceBounds:
        return DistanceBounds(*(field[pairs] for field in self))


class VectorEncoder(NamedTuple):
    """Encodes vectors relative to a ``centre`` and an orthonormal ``basis``, with ``levels`` quantized residual values."""

    centre: np.ndarray
    basis: np.ndarray
    levels: int

    @classmethod
    def fit(cls, queries: np.ndarray, items: np.ndarray) -> VectorEncoder:
        """Fit the basis to sampled queries, since an item's other components add a constant to all its distances."""
        centre = items.mean(axis=0, dtype=np.float64)
        centred = queries - centre
        eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred)
        tolerance = _NEGLIGIBLE_RATIO * eigenvalues.sum()
        num_components = np.count_nonzero(
            eigenvalues > max(_MIN_SIGNAL_TO_NOISE * np.median(eigenvalues), tolerance)
        )
        num_components = min(max(num_components, 1), MAX_COMPONENTS)
        has_residual = eigenvalues[:-num_components].sum() > tolerance
        return cls(
            centre,
            eigenvectors[:, ::-1][:, :num_components].copy(),
            len(centre) if has_residual else 0,
        )

    @property
    def _record(self) -> np.dtype:
        field_types = [
            (np.float32, (self.basis.shape[1],)),
            (np.int8, (self.levels,)),
            *[np.float64] * 4,
            np.bool_,
        ]
        return np.dtype(list(zip(EncodedVectors._fields, field_types)))

    @property
    def code_bytes(self) -> int:
        """The size of each code in bytes."""
        return self._record.itemsize

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each vector as a binary code."""
        residuals = vectors - self.centre
        norms = np.einsum("ij,ij->i", residuals, residuals)
        usable = norms <= _FLOAT32_MAX_SAFE_NORM
        residuals[~usable], norms[~usable] = 0, 0
        sketches = residuals @ self.basis
        residuals -= sketches @ self.basis.T
        residual_norms = _lengths(residuals)
        residual_view = residuals[:, : self.levels]
        steps = (
            np.abs(residual_view).max(axis=1, initial=_UNDERFLOW_TOLERANCE)
            / _QUANTIZATION_LEVELS
        )
        levels = np.rint(residual_view / steps[:, None])
        residual_view -= levels * steps[:, None]
        errors = _lengths(residuals) + self.levels * _EPSILON * residual_norms
        records = np.empty(len(vectors), self._record)
        for name, values in zip(
            EncodedVectors._fields,
            (sketches, levels, norms, residual_norms, steps, errors, usable),
        ):
            records[name] = values
        packed = pa.Array.from_buffers(
            pa.binary(records.itemsize), len(records), [None, pa.py_buffer(records)]
        )
        return packed.cast(pa.binary())

    def decode(self, codes: ArrowColumn) -> EncodedVectors:
        """Unpack the binary codes produced by ``encode``."""
        packed = to_contiguous_array(codes).cast(pa.binary(self._record.itemsize))
        records = np.frombuffer(
            packed.buffers()[1],
            self._record,
            len(packed),
            packed.offset * self._record.itemsize,
        )
        return EncodedVectors(
            *(records[name].copy() for name in EncodedVectors._fields)
        )


def order_by_locality(sketches: np.ndarray) -> np.ndarray:
    """Return an ordering that groups nearby queries, by recursively bisecting along the highest-variance dimension."""

    def split(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= _QUERY_GROUP_SIZE:
            return [rows]
        prefix = sketches[rows, : _PREFIX_DIMS[0]]
        rows = rows[
            np.argsort(prefix[:, prefix.var(axis=0, dtype=np.float64).argmax()])
        ]
        midpoint = -(-len(rows) // (2 * _QUERY_GROUP_SIZE)) * _QUERY_GROUP_SIZE
        return split(rows[:midpoint]) + split(rows[midpoint:])

    return np.concatenate(split(np.arange(len(sketches))))


def find_candidate_pairs(
    queries: EncodedVectors, items: EncodedVectors, thresholds: np.ndarray
) -> Iterator[DistanceBounds]:
    """Yield the pairs whose lower bound is below their query's threshold, in batches of bounded size.

    Each filter is tighter and slower than the previous one: the bounding box of a query group, a pair's sketch
    prefixes, its full sketches, and its quantized residuals.
    """
    prefix_dim = _choose_prefix_dim(queries, items, thresholds)
    left = _augment_queries(queries, thresholds, prefix_dim)
    right = _augment_items(items, prefix_dim)
    starts = np.arange(0, len(left), _QUERY_GROUP_SIZE)
    bounding_boxes = np.hstack(
        [np.minimum.reduceat(left, starts), np.maximum.reduceat(left, starts)]
    )
    for start, in_range in zip(
        starts, bounding_boxes @ np.hstack([right.clip(min=0), right.clip(max=0)]).T < 0
    ):
        group = slice(start, start + _QUERY_GROUP_SIZE)
        candidate_items = np.flatnonzero(in_range)
        sparse_pairs = []
        for offset in range(0, len(candidate_items), _ITEM_BATCH_SIZE):
            columns = candidate_items[offset : offset + _ITEM_BATCH_SIZE]
            hits = _sparse_flatnonzero(left[group] @ right.take(columns, axis=0).T < 0)
            if _MATMUL_SPEEDUP * len(hits) > len(left[group]) * len(columns):
                yield _bound_cross_pairs(
                    queries,
                    items,
                    thresholds,
                    np.arange(start, start + len(left[group])),
                    columns,
                )
            elif len(hits):
                sparse_pairs.append(
                    (start + hits // len(columns), columns[hits % len(columns)])
                )
        if sparse_pairs:
            yield _bound_aligned_pairs(
                queries, items, thresholds, *map(np.concatenate, zip(*sparse_pairs))
            )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """A faster ``np.flatnonzero`` for sparse masks, which packs the bits to scan eight elements at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return 8 * byte_indices[bit_indices >> 3] + (bit_indices & 7)


def _augment_queries(
    queries: EncodedVectors, thresholds: np.ndarray, prefix_dim: int
) -> np.ndarray:
    """Build rows whose dot product with ``_augment_items`` rows is negative for every pair closer than its threshold."""
    bias = (
        (1 - _ROUNDING_TOLERANCE) * queries.norms
        - (1 + _ROUNDING_TOLERANCE)
        * thresholds.clip(-_UNBOUNDED_THRESHOLD, _UNBOUNDED_THRESHOLD)
        - _UNDERFLOW_TOLERANCE
    )
    return np.concatenate(
        [
            *_truncate_sketches(queries, prefix_dim),
            np.ones((len(bias), 1)),
            bias[:, None],
        ],
        axis=1,
        dtype=np.float32,
    )


def _augment_items(items: EncodedVectors, prefix_dim: int) -> np.ndarray:
    norms = (1 - _ROUNDING_TOLERANCE) * items.norms[:, None]
    scaled_parts = (-2 * part for part in _truncate_sketches(items, prefix_dim))
    return np.concatenate(
        [*scaled_parts, norms, np.ones_like(norms)], axis=1, dtype=np.float32
    )


def _truncate_sketches(codes: EncodedVectors, prefix_dim: int) -> list[np.ndarray]:
    """Return the sketch prefix and the L2 norms of the suffix and residual. This never decreases a dot product."""
    return [
        codes.sketches[:, :prefix_dim],
        _lengths(codes.sketches[:, prefix_dim:])[:, None],
        codes.rests[:, None],
    ]


def _choose_prefix_dim(
    queries: EncodedVectors, items: EncodedVectors, thresholds: np.ndarray
) -> int:
    """Choose the prefix size with the lowest estimated cost on a sample of pairs."""
    sample = slice(None, None, len(thresholds) // _QUERY_GROUP_SIZE + 1)
    queries, items, thresholds = (
        queries.take(sample),
        items.take(slice(_ITEM_BATCH_SIZE // 2)),
        thresholds[sample],
    )

    def estimate_cost(prefix_dim: int) -> float:
        is_candidate = (
            _augment_queries(queries, thresholds, prefix_dim)
            @ _augment_items(items, prefix_dim).T
            < 0
        )
        return (
            prefix_dim
            + _CANDIDATE_COST * np.count_nonzero(is_candidate) / is_candidate.size
        )

    return min(
        {min(prefix_dim, queries.sketches.shape[1]) for prefix_dim in _PREFIX_DIMS},
        key=estimate_cost,
    )


def _bound_cross_pairs(
    queries: EncodedVectors,
    items: EncodedVectors,
    thresholds: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> DistanceBounds:
    sketch_dots = queries.sketches[rows] @ items.sketches[columns].T
    residual_dots = (
        queries.levels[rows].astype(np.float32)
        @ items.levels[columns].astype(np.float32).T
    )
    low, high = _compute_distance_bounds(
        queries, items, rows[:, None], columns, sketch_dots, residual_dots
    )
    row_idx, col_idx = np.nonzero(low < thresholds[rows, None])
    return DistanceBounds(
        rows[row_idx], columns[col_idx], low[row_idx, col_idx], high[row_idx, col_idx]
    )


def _bound_aligned_pairs(
    queries: EncodedVectors,
    items: EncodedVectors,
    thresholds: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> DistanceBounds:
    sketch_dots = _products(queries.sketches, items.sketches, rows, columns)
    norms = (1 - _ROUNDING_TOLERANCE) * (
        queries.norms[rows] + items.norms[columns]
    ) - _UNDERFLOW_TOLERANCE
    is_candidate = (
        norms - 2 * (sketch_dots + queries.rests[rows] * items.rests[columns])
        < thresholds[rows]
    )
    rows = rows[is_candidate]
    columns = columns[is_candidate]
    sketch_dots = sketch_dots[is_candidate]
    low, high = _compute_distance_bounds(
        queries,
        items,
        rows,
        columns,
        sketch_dots,
        _products(queries.levels, items.levels, rows, columns),
    )
    return DistanceBounds(rows, columns, low, high).take(low < thresholds[rows])


def _compute_distance_bounds(
    queries: EncodedVectors,
    items: EncodedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
    sketch_dots: np.ndarray,
    residual_dots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the lower and upper bounds from the dot products of the sketches and of the quantized residuals."""
    norms = queries.norms[rows] + items.norms[columns]
    estimate = norms - 2 * (
        sketch_dots + queries.steps[rows] * items.steps[columns] * residual_dots
    )
    quantization_error = queries.errors[rows] * (
        items.rests[columns] + items.errors[columns]
    )
    quantization_error += queries.rests[rows] * items.errors[columns]
    margin = 2 * quantization_error + _ROUNDING_TOLERANCE * norms + _UNDERFLOW_TOLERANCE
    return estimate - margin, estimate + margin


def _products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(rows), np.float32)
    for start in range(0, len(rows) if left.size else 0, _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        operands = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        products[batch] = np.einsum(
            "ij,ij->i",
            *(operand.astype(np.float32, copy=False) for operand in operands),
        )
    return products


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
