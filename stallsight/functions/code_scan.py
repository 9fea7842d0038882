"""Nearest-neighbour search over product-quantised (PQ) codes in each query's probed cells, for use inside tasks."""

import numpy as np
import pyarrow as pa

from stallsight.functions.arrays import (
    ArrowColumn,
    to_contiguous_array,
    top_k_per_row,
    group_indices_by_value,
)
from stallsight.functions.selection import ScoredPairs, merge_top_k

_PAIR_BATCH_SIZE = 1 << 17
# Buffered hits are pruned to the top k whenever they exceed this multiple of the result size (k per query).
_HITS_PER_PLACE = 4


def to_code_matrix(codes: ArrowColumn, num_subspaces: int) -> np.ndarray:
    """Convert a column of PQ codes to a byte matrix with one row per code."""
    arr = to_contiguous_array(codes).cast(pa.binary(num_subspaces))
    return np.frombuffer(
        arr.buffers()[1], np.uint8, len(arr) * num_subspaces, arr.offset * num_subspaces
    ).reshape(-1, num_subspaces)


def decode_codes(codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Reconstruct vectors from ``to_code_matrix`` output. ``centroids`` is indexed by subspace, code and dimension."""
    m, ksub, dsub = centroids.shape
    return (
        centroids.reshape(-1, dsub)
        .take(codes + ksub * np.arange(m), axis=0)
        .reshape(-1, m * dsub)
    )


class CodeScanner:
    """Finds the ``k`` nearest PQ codes. ``measured`` counts the pairs that passed the candidate filter.

    Ties go to the earlier code, so only the first ``k`` duplicates of a code in each cell are scanned.
    """

    def __init__(
        self, codes: ArrowColumn, cells: np.ndarray, centroids: np.ndarray, k: int
    ):
        self._codes = to_code_matrix(codes, len(centroids))
        self._centroids = centroids
        self._k = k
        self.measured = 0
        row_ids = np.arange(len(cells))
        code_ids = to_contiguous_array(codes).dictionary_encode().indices.to_numpy()
        retained = top_k_per_row(
            cells.astype(np.int64) * len(cells) + code_ids, row_ids, row_ids, k
        )
        self._members = {
            cell: retained[indices]
            for cell, indices in group_indices_by_value(cells[retained]).items()
        }

    def nearest(self, queries: np.ndarray, probed_cells: np.ndarray) -> ScoredPairs:
        """Return each query's nearest codes within its row of ``probed_cells``, closest first.

        Each query's first cell is scanned first, giving a distance bound that prunes most codes in the other cells.
        """
        bounds, k = np.full(len(queries), np.inf), self._k
        hits = [
            ScoredPairs(np.empty(0, np.intp), np.empty(0, np.intp), np.empty((1, 0)))
        ]
        num_hits = 0
        for pass_cells in (probed_cells[:, :1], probed_cells[:, 1:]):
            for cell, probes in group_indices_by_value(pass_cells.ravel()).items():
                if cell not in self._members:
                    continue
                members = self._members[cell]
                vectors = decode_codes(self._codes[members], self._centroids)
                step = _PAIR_BATCH_SIZE // len(members) + 1
                for query_ids in np.split(
                    probes // pass_cells.shape[1], range(step, len(probes), step)
                ):
                    rows, cols, bounds[query_ids] = _filter_candidates(
                        queries[query_ids], vectors, bounds[query_ids], k
                    )
                    distances = np.square(queries[query_ids[rows]] - vectors[cols]).sum(
                        axis=1
                    )
                    hits.append(
                        ScoredPairs(query_ids[rows], members[cols], distances[None])
                    )
                    num_hits, self.measured = num_hits + len(rows), self.measured + len(
                        rows
                    )
                    if num_hits > _HITS_PER_PLACE * k * len(queries):
                        hits = [_merge_top_k(hits, bounds, k)]
                        num_hits = 0
        return merge_top_k(hits, k)


def _filter_candidates(
    queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of pairs that may be within their query's bound, and the updated bounds.

    A bound is tightened to the ``k``-th nearest vector when more than ``k`` pass. Matrix product rounding depends on
    a row's position in the batch, so the product is only used as a pre-filter, with a tolerance for that error.
    """
    query_sq_norms, vector_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, vectors)
    )
    tolerance = (
        2
        * (vectors.shape[1] + 8)
        * np.finfo(np.float64).eps
        * (query_sq_norms + vector_sq_norms.max())
    )
    costs = (-2 * queries) @ vectors.T
    costs += vector_sq_norms
    is_candidate = costs <= (bounds - query_sq_norms + tolerance)[:, None]
    over_k = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if len(over_k):
        cutoff = np.partition(costs[over_k], k - 1)[:, k - 1] + 2 * tolerance[over_k]
        is_candidate[over_k], bounds[over_k] = (
            costs[over_k] <= cutoff[:, None],
            cutoff + query_sq_norms[over_k],
        )
    return *np.divmod(np.flatnonzero(is_candidate), len(vectors)), bounds


def _merge_top_k(hits: list[ScoredPairs], bounds: np.ndarray, k: int) -> ScoredPairs:
    """Return the top ``k`` hits per query, updating ``bounds`` in place to the ``k``-th distance where there is one."""
    top_k = merge_top_k(hits, k)
    is_kth = np.arange(len(top_k.rows)) - top_k.rows.searchsorted(top_k.rows) == k - 1
    bounds[top_k.rows[is_kth]] = top_k.values[0, is_kth]
    return top_k
