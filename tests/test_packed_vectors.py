"""Packing vectors into bytes preserves their distances."""

import numpy as np
import pyarrow as pa
import pytest

from stallsight.functions.packed import pack_vectors, packed_squared_distances


@pytest.mark.parametrize(
    ("kind", "scale"), [("f4", 1), ("f8", 1), ("f8", 1e-60), ("f8", 1e60), ("i4", 1e8)]
)
def test_packed_distances_match_unpacked_distances(kind, scale):
    left, right = (
        scale * np.random.default_rng(1).standard_normal((2, 300, 40))
    ).astype(kind)
    left[::3], right[5:9] = np.arange(40), left[4]
    differences = np.subtract(left, right, dtype=np.float64)
    actual = packed_squared_distances(pack_vectors(left), pack_vectors(right), 40)
    assert actual.tolist() == np.einsum("ij,ij->i", differences, differences).tolist()


def test_float64_is_packed_as_float32_when_lossless():
    float32_vectors = np.random.default_rng(2).standard_normal((3, 500)).astype("f4")
    assert pack_vectors(float32_vectors.astype("f8")) == pack_vectors(float32_vectors)


def test_empty_input_returns_no_distances():
    assert packed_squared_distances(*[pa.array([], pa.binary())] * 2, 40).size == 0
