"""Tests for exact search against a brute-force baseline, index cell quality and ANN recall."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat, col

from stallsight.functions import measures
from stallsight.functions.arrays import from_matrix
from stallsight.functions.measures import Cosine, InnerProduct, SquaredDistance
from stallsight.functions.selection import find_nearest_pairs
from stallsight.operators import tiles
from stallsight.operators.search import as_items, as_queries, find_top_matches
from stallsight.plans import search
from stallsight.plans.search_sql import IMAGE_NEIGHBORS_SQL
from stallsight.plans.site_sql import VECTOR_INDEX_SQL, VECTOR_QUERIES_SQL
from stallsight.sources.sinks import read_output
from stallsight.workspace import create_local_df
from tests.support import (
    all_distances,
    index_by_key,
    to_matrix,
    records,
    run_sql,
    tuples,
    vector,
    write_tables,
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


BRUTE_FORCE_COSTS = {
    SquaredDistance: all_distances,
    InnerProduct: lambda queries, items: -(queries[:, None] * items).sum(axis=2),
    Cosine: lambda queries, items: -(
        l2_normalize(queries)[:, None] * l2_normalize(items)
    ).sum(axis=2),
}


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    measure=st.sampled_from(list(BRUTE_FORCE_COSTS)),
    seed=st.integers(0, 1000),
    count=st.integers(1, 400),
    k=st.integers(1, 8),
    offset=st.sampled_from([0.0, 1.0, 1000.0]),
    spread=st.sampled_from([1e-4, 1.0]),
    scale=st.sampled_from([1e-25, 1.0, 1e30]),
    decay=st.sampled_from([1.0, 0.5, 0.01]),
    sketched=st.booleans(),
)
def test_candidate_pruning_preserves_top_k(
    measure, seed, count, k, offset, spread, scale, decay, sketched
):
    rng = np.random.default_rng(seed)
    items = (
        scale
        * (offset + spread * rng.normal(size=(count, 24)) * decay ** np.arange(24))
    ).astype(np.float32)
    items[::3] = items[0]
    queries = np.concatenate([items[:6], np.zeros((1, 24), np.float32)])
    tables = (pa.table({"vector": from_matrix(matrix)}) for matrix in (queries, items))
    with mock.patch.multiple(
        measures, SKETCH_LENGTH=6, MIN_SKETCHED_ROWS=1 if sketched else 1000
    ):
        rows, columns, values = find_nearest_pairs(measure(*tables), len(queries), k)

    costs = BRUTE_FORCE_COSTS[measure](queries.astype(float), items.astype(float))
    np.testing.assert_allclose(
        values[0].reshape(len(queries), -1), np.sort(costs, axis=1)[:, :k], rtol=1e-11
    )
    np.testing.assert_allclose(values[0], costs[rows, columns], rtol=1e-11)
    for neighbors in columns.reshape(len(queries), -1):
        duplicates = neighbors[neighbors % 3 == 0].tolist()
        assert duplicates == list(range(0, 3 * len(duplicates), 3))


def test_ties_break_by_item_order_regardless_of_bounds():
    items = np.random.default_rng(0).integers(-3, 4, (300, 3)).astype(np.float32)
    table = pa.table({"vector": from_matrix(items)})
    actual = find_nearest_pairs(
        SquaredDistance(table, table), len(items), 5
    ).columns.reshape(-1, 5)
    np.testing.assert_array_equal(
        actual, np.argsort(all_distances(items, items), axis=1, kind="stable")[:, :5]
    )


def test_costs_equal_after_rounding_are_ties(spark):
    queries = create_local_df(spark, [(1, [0.0])], "query_id int, vector array<double>")
    items = create_local_df(
        spark,
        [("a", [1 + 1e-8]), ("b", [1.0]), ("c", [1.0])],
        "item_id string, vector array<double>",
    )
    assert tuples(find_top_matches(queries, items, 1), "item_id") == [("b",)]
    assert tuples(find_top_matches(queries, items, 1, decimals=6), "item_id") == [
        ("a",)
    ]


def test_single_query_against_index_smaller_than_k(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        image_embeddings=[
            (2, "a", vector(3.0)),
            (1, "('b',)", vector(1.0)),
            (3, "c", vector(0.0)),
            (4, "c", [1.0]),
        ],
    )
    assert tuples(search.knn_first_image(spark, data_dir)) == [
        ("b", 1, "b", 0.0),
        ("b", 2, "a", 4.0),
    ]
    assert tuples(search.knn_first_image(spark, data_dir, vector(2.5), k=1)) == [
        (None, 1, "a", 0.25)
    ]
    with pytest.raises(ValueError, match="has 2 values"):
        search.knn_first_image(spark, data_dir, [1.0, 2.0])
    assert tuples(search.ann_self_top5(spark, data_dir)) == [
        ("a", 1, "b", 4.0),
        ("b", 1, "a", 4.0),
    ]

    search.vector_index_build(spark, data_dir, out)
    assert tuples(
        read_output(spark, f"{out}/vector_index"), "image_id", "squared_norm"
    ) == [("a", 9.0), ("b", 1.0)]
    assert tuples(
        read_output(spark, f"{out}/unusable_vectors"), "image_id", "reason"
    ) == [("c", "wrong_length")]


def test_search_jobs_reuse_stored_vectors(spark, tiny_dir, out):
    with pytest.raises(FileNotFoundError):
        search.knn_self_top5(spark, tiny_dir, reuse=out)
    search.vector_index_build(spark, tiny_dir, out)
    search.product_embeddings(spark, tiny_dir, out, reuse=out)
    for job in (search.knn_self_top5, search.similar_products):
        assert tuples(job(spark, "nowhere", reuse=out)) == tuples(job(spark, tiny_dir))


@pytest.fixture(scope="module")
def index(small_dir) -> tuple[list[str], np.ndarray]:
    rows = run_sql(small_dir, VECTOR_INDEX_SQL)
    return [row["image_id"] for row in rows], to_matrix(rows, "embedding")


def test_index_cells_converge_to_compact_clusters(spark, small_dir, index, out):
    ids, vectors = index
    assignments = index_by_key(
        search.index_cells_train(spark, small_dir, out), "image_id"
    )
    cells = np.array([assignments[image_id]["cell"] for image_id in ids])
    num_cells = math.ceil(math.sqrt(len(ids)))
    used_cells, positions, sizes = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    centroids = np.stack([vectors[cells == cell].mean(axis=0) for cell in used_cells])
    distances = all_distances(vectors, centroids)
    assigned_distances = distances[np.arange(len(ids)), positions]

    assert (
        len(assignments) == len(ids)
        and num_cells / 2 <= len(used_cells)
        and 0 <= used_cells[0]
        and used_cells[-1] < num_cells
    )
    np.testing.assert_allclose(
        [assignments[image_id]["distance"] for image_id in ids],
        assigned_distances,
        atol=1e-9,
    )
    assert [assignments[image_id]["cell_size"] for image_id in ids] == sizes[
        positions
    ].tolist()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_distances.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert len({(row.tobytes(), cell) for row, cell in zip(vectors, cells)}) == len(
        np.unique(vectors, axis=0)
    )
    np.testing.assert_allclose(
        [
            centroid
            for _, centroid in tuples(
                read_output(spark, f"{out}/cell_centres"), "cell", "centre"
            )
        ],
        centroids,
    )


def validate_and_compute_recall(
    results: list[tuple], query_ids: list, image_ids: list[str], distances: np.ndarray
) -> float:
    """Assert that each query has five results with correct, sorted distances, and return recall@5."""
    assert [(query_id, rank) for query_id, rank, _, _ in results] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    assert [
        (query_id, distance, image_id) for query_id, _, image_id, distance in results
    ] == sorted(
        {(query_id, distance, image_id) for query_id, _, image_id, distance in results}
    )
    assert all(
        distance == distances[query_ids.index(query_id), image_ids.index(image_id)]
        for query_id, _, image_id, distance in results
    )
    top5_thresholds = dict(zip(query_ids, np.sort(distances, axis=1)[:, 4]))
    return np.mean(
        [distance <= top5_thresholds[query_id] for query_id, _, _, distance in results]
    )


def test_approximate_self_search(spark, small_dir, index):
    ids, vectors = index
    distances = all_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    assert (
        validate_and_compute_recall(
            tuples(search.ann_self_top5(spark, small_dir)), ids, ids, distances
        )
        >= 0.8
    )


def test_stored_ann_index_is_reusable_and_exact_when_probing_all_cells(
    spark, small_dir, index, out
):
    ids, vectors = index
    requests = run_sql(small_dir, VECTOR_QUERIES_SQL)
    query_ids = [row["request_id"] for row in requests]
    distances = all_distances(to_matrix(requests, "query_vector"), vectors)
    assert (
        validate_and_compute_recall(
            tuples(search.ann_requests_top5(spark, small_dir, out)),
            query_ids,
            ids,
            distances,
        )
        >= 0.8
    )
    rejected = records(read_output(spark, f"{out}/unusable_requests"))
    assert rejected and not {row["request_id"] for row in rejected} & set(query_ids)
    exhaustive_df = search.ann_requests_top5(
        spark, small_dir, probes=1000, cell_index=f"{out}/cell_index"
    )
    assert tuples(exhaustive_df) == tuples(search.knn_requests_top5(spark, small_dir))


def test_reported_recall(spark, small_dir):
    ann_pairs = set(
        tuples(
            search.ann_requests_top5(spark, small_dir, k=2, probes=3),
            "request_id",
            "image_id",
        )
    )
    exact = tuples(search.knn_requests_top5(spark, small_dir, k=2))
    hits = {
        rank: [
            (request_id, image_id) in ann_pairs
            for request_id, exact_rank, image_id, _ in exact
            if exact_rank == rank
        ]
        for rank in (1, 2)
    }
    expected = [
        (rank, len(flags), sum(flags), sum(flags) / len(flags))
        for rank, flags in hits.items()
    ]
    assert tuples(search.ann_recall(spark, small_dir, k=2, probes=3)) == expected


def test_large_query_batch_does_not_shuffle_stored_index(spark, out):
    vector_col = array_repeat(col("id").cast("float"), 1000)
    as_items(spark.range(0, 20_000, 5000), "id", vector_col).write.parquet(out)
    matches = find_top_matches(
        as_queries(spark.range(20_000), "id", vector_col),
        spark.read.parquet(out).coalesce(1),
        k=1,
    )
    assert (
        matches._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 1
    )
    assert tuples(matches.groupBy("item_id").count()) == [
        (0, 2501),
        (5000, 5000),
        (10_000, 5000),
        (15_000, 7499),
    ]
