"""Tests that PQ code scans return the same candidates as brute-force search, whether codes are broadcast or tiled."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallsight.functions.code_scan import CodeScanner
from stallsight.operators import approximate, joins
from stallsight.operators.approximate import IvfIndex
from stallsight.operators.quantization import ProductQuantizer
from stallsight.operators.search import as_queries
from tests.support import tuples
from tests.test_index_upkeep import sample_vectors_near, make_vectors_df


def to_sliced_arrow_array(codes: np.ndarray) -> pa.Array:
    """Return the codes as an Arrow array with a non-zero offset, since a task's batches may be slices."""
    return pa.array(
        [bytes(code) for code in codes[[-1, *range(len(codes))]].tolist()], pa.binary()
    )[1:]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    count=st.integers(1, 300),
    k=st.integers(1, 9),
    probes=st.integers(1, 12),
    shift=st.sampled_from([0, 10**9]),
)
def test_scan_matches_summed_distance_tables_and_breaks_ties_by_index(
    seed, count, k, probes, shift
):
    rng = np.random.default_rng(seed)
    centroids, queries = (
        shift + rng.integers(-3, 4, shape) * 1.0 for shape in ((3, 256, 2), (7, 6))
    )
    codes = rng.integers(0, 256, (count, 3))
    cells = rng.integers(0, 10, count)
    codes[::3], cells[::3] = codes[0], cells[0]
    probed_cells = np.array([rng.permutation(12)[:probes] for _ in queries])

    expected = []
    for query_index, query in enumerate(queries):
        distances = (
            np.square(centroids - query.reshape(3, 1, 2))
            .sum(axis=2)[np.arange(3), codes]
            .sum(axis=1)
        )
        ranked = sorted(
            (distances[code_index], code_index)
            for code_index in np.flatnonzero(np.isin(cells, probed_cells[query_index]))
        )
        expected += [(query_index, *hit) for hit in ranked[:k]]
    hits = CodeScanner(to_sliced_arrow_array(codes), cells, centroids, k).nearest(
        queries, probed_cells
    )
    assert list(zip(hits.rows, hits.values[0], hits.columns)) == expected


def test_duplicate_codes_are_scored_only_k_times_per_query():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(4, 256, 2))
    codes = rng.integers(0, 256, (30_000, 4))
    codes[::3] = 0
    scanner = CodeScanner(
        to_sliced_arrow_array(codes), np.zeros(len(codes), int), centroids, 5
    )
    hits = scanner.nearest(
        np.tile(centroids[:, 0].ravel(), (40, 1)), np.zeros((40, 1), int)
    )
    assert hits.columns.tolist() == [0, 3, 6, 9, 12] * 40 and scanner.measured == 5 * 40


def test_broadcast_and_tiled_search_return_same_results(spark, out, monkeypatch):
    monkeypatch.setattr(approximate, "SHARD_ROWS", 100)
    monkeypatch.setattr(approximate, "CODE_SHARDS_PER_TILE", 2)
    vectors_df = make_vectors_df(
        spark,
        sample_vectors_near(0, 500, "a")
        | {f"copy{i:02d}": (1.0,) * 8 for i in range(50)},
    )
    broadcast_index = IvfIndex.build(
        vectors_df, out, quantizer=ProductQuantizer.fit(vectors_df)
    )
    queries_df = as_queries(
        vectors_df.filter("image_id like '%7'"), "image_id", "embedding"
    )
    results = tuples(broadcast_index.search(queries_df, others_only=True))
    assert len(results) == 5 * 55
    assert (
        tuples(
            broadcast_index.search(
                queries_df.filter("query_id = 'a0007'"), others_only=True
            )
        )
        == results[:5]
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    tiled_index = IvfIndex.load(spark, out)
    assert tuples(tiled_index.search(queries_df, others_only=True)) == results
    assert (
        broadcast_index._shared_codes is not None and tiled_index._shared_codes is None
    )
