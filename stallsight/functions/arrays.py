"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, copying only if it has multiple chunks."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """View a non-empty column of equal-length vectors as a matrix with one row per vector."""
    vectors = to_contiguous_array(vectors)
    lengths = pc.min_max(vectors.value_lengths()).as_py()
    if vectors.null_count or lengths["min"] != lengths["max"]:
        raise ValueError("vectors must be present and equally long")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one vector per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, np.ravel(matrix)
    )


def explode_lists(lists: ArrowColumn) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column, returning the source row indices and the elements."""
    lists = to_contiguous_array(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def index_of(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(to_contiguous_array(values), to_contiguous_array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs. Both keys and indices are in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def sum_by_group(
    group_ids: np.ndarray, columns: Iterable[np.ndarray], num_groups: int
) -> np.ndarray:
    """Sum each column by group id, returning one row per group. Values are added in input order."""
    return np.column_stack(
        [np.bincount(group_ids, col, num_groups) for col in columns]
    ).astype(np.float64, copy=False)


def top_k_per_row(
    rows: np.ndarray, costs: np.ndarray, columns: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` lowest-cost entries per sparse matrix row. Ties go to the smaller column."""
    order = np.lexsort((columns, costs, rows))
    sorted_rows = rows[order]
    in_top_k = np.ones(len(order), dtype=bool)
    in_top_k[k:] = sorted_rows[k:] != sorted_rows[:-k]
    return order[in_top_k]


def top_k_per_key(
    table: pa.Table, keys: Sequence[str], order_by: Sequence[tuple[str, str]], k: int
) -> pa.Table:
    """Return the first ``k`` rows per key, sorted by ``order_by`` (column, direction) pairs. Keys must not be null."""
    table = table.sort_by([*((key, "ascending") for key in keys), *order_by])
    in_top_k = np.ones(table.num_rows, dtype=bool)
    if table.num_rows > k:
        in_top_k[k:] = np.logical_or.reduce(
            [pc.not_equal(table[key][k:], table[key][:-k]).to_numpy() for key in keys]
        )
    return table.filter(in_top_k)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
