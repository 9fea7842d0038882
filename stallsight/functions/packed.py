"""Lossless binary compression of vectors, for joins that replicate each vector several times.

Spark recompresses an array for every copy it shuffles and serialises it to Python element by element.
A binary value is compressed once and only copied after that.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_PAIR_BATCH_SIZE = 128


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Encode each row as a one-byte item size followed by its compressed values, using float32 when lossless."""
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
        vectors_f64 = vectors.astype(np.float64, copy=False)
    rows = (
        row_f32 if is_lossless else row_f64
        for row_f32, row_f64, is_lossless in zip(
            vectors_f32, vectors_f64, (vectors_f32 == vectors_f64).all(axis=1)
        )
    )
    codec = pa.Codec(_CODEC)
    return pa.array(
        (
            bytes([row.itemsize]) + codec.compress(row.tobytes(), asbytes=True)
            for row in rows
        ),
        pa.binary(),
    )


def packed_squared_distances(left: pa.Array, right: pa.Array, dim: int) -> np.ndarray:
    """Return row-wise squared distances between packed vectors of dimension ``dim``.

    Consecutive identical vectors are decompressed only once.
    """
    codec = pa.Codec(_CODEC)
    distances = np.empty(len(left))

    @lru_cache(maxsize=2)
    def unpack(packed: bytes) -> np.ndarray:
        return np.frombuffer(
            codec.decompress(packed[1:], packed[0] * dim, asbytes=True), f"f{packed[0]}"
        )

    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        differences = np.empty((len(distances[batch]), dim))
        for difference, left_bytes, right_bytes in zip(
            differences, left[batch].to_pylist(), right[batch].to_pylist()
        ):
            np.subtract(
                unpack(left_bytes),
                unpack(right_bytes),
                out=difference,
                dtype=np.float64,
            )
        distances[batch] = np.einsum("ij,ij->i", differences, differences)
    return distances
