"""Large distance-based searches scan compact codes instead of full vectors and still return exact results."""

import numpy as np
import pyarrow as pa
import pytest

from stallsight.functions.arrays import from_matrix
from stallsight.functions.sketches import (
    DistanceBounds,
    VectorEncoder,
    find_candidate_pairs,
)
from stallsight.operators import joins, shortlists, sweeps, tiles
from stallsight.operators.search import find_top_matches
from stallsight.operators.vector_index import find_similar_listings

VECTOR_DIM = 256


@pytest.fixture
def swept(monkeypatch) -> list[list[str]]:
    """Lower the size thresholds so small inputs use shortlists, and record the columns of each table stored for a scan."""
    stored_columns = []
    original_store = sweeps.StoredBlocks.store

    def recording_store(df, *args):
        stored_columns.append(df.columns)
        return original_store(df, *args)

    monkeypatch.setattr(sweeps.StoredBlocks, "store", recording_store)
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 200)
    monkeypatch.setattr(shortlists, "MIN_QUERIES", 200)
    monkeypatch.setattr(shortlists, "MIN_ITEMS", 200)
    return stored_columns


def vectors(seed: int, num_rows: int, latent_dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    low_rank = rng.standard_normal((num_rows, latent_dim)) @ rng.standard_normal(
        (latent_dim, VECTOR_DIM)
    )
    return low_rank + noise * rng.standard_normal((num_rows, VECTOR_DIM))


def pairwise_squared_distances(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return np.array(
        [np.square(items - query).sum(axis=1) for query in queries.astype(np.float64)]
    )


def assert_matches_brute_force(spark, queries: np.ndarray, items: np.ndarray) -> None:
    input_dfs = (
        spark.createDataFrame(
            pa.table({key_col: np.arange(len(matrix)), "vector": from_matrix(matrix)})
        )
        for key_col, matrix in (("query_id", queries), ("item_id", items))
    )
    actual = (
        find_top_matches(*input_dfs)
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    distances = pairwise_squared_distances(queries, items)
    nearest = distances.argsort(axis=1, kind="stable")[:, :5]
    assert actual["item_id"].to_pylist() == nearest.ravel().tolist()
    np.testing.assert_allclose(
        actual["distance"],
        np.take_along_axis(distances, nearest, 1).ravel(),
        rtol=1e-12,
    )


@pytest.mark.parametrize("scale", [1e-25, 1, 1e12])
@pytest.mark.parametrize(("directions", "noise"), [(3, 0), (20, 0.5), (1, 50)])
def test_bounds_contain_every_distance_below_threshold(scale, directions, noise):
    queries, items = (
        scale * (100 + vectors(seed, 600, directions, noise)) for seed in (1, 2)
    )
    items[:20] = queries[:20]
    encoder = VectorEncoder.fit(queries[::2], items[::2])
    distances = pairwise_squared_distances(queries, items)
    thresholds = np.nextafter(np.sort(distances, axis=1)[:, 4], np.inf)
    thresholds[:30] = np.inf
    batches = find_candidate_pairs(
        *(encoder.decode(encoder.encode(matrix)) for matrix in (queries, items)),
        thresholds,
    )
    bounds = DistanceBounds(*map(np.concatenate, zip(*batches)))
    exact_distances = distances[bounds.rows, bounds.columns]
    assert ((bounds.low < exact_distances) & (exact_distances < bounds.high)).all()
    assert set(zip(bounds.rows, bounds.columns)) >= set(
        zip(*np.nonzero(distances < thresholds[:, None]))
    )


def test_large_query_batch_scans_only_codes(spark, swept):
    assert_matches_brute_force(
        spark,
        vectors(1, 300, 12, 0).astype("f4"),
        vectors(2, 700, 30, 0.5).astype("f4"),
    )
    assert swept == [["item_id", "_code"]]


def shuffled_types(plan) -> set[str]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_types(plan.executedPlan())
    fields = plan.schema().fields() if "Exchange" in plan.nodeName() else []
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return {field.dataType().simpleString() for field in fields}.union(
        *map(shuffled_types, children)
    )


def test_candidate_scoring_does_not_shuffle_arrays_even_with_hot_key(
    spark, swept, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    exchange_types = set()
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        exchange_types.update(shuffled_types(df._jdf.queryExecution().executedPlan()))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    queries = vectors(6, 300, 20, 0.5)
    items = vectors(7, 400, 20, 0.5)
    items[::2], items[9] = items[::2].astype("f4"), 0
    assert (pairwise_squared_distances(queries, items).argmin(axis=1) == 9).all()
    assert_matches_brute_force(spark, queries, items)
    assert "binary" in exchange_types and "array<double>" not in exchange_types


def test_returns_no_matches_when_all_rows_share_an_owner(spark, swept):
    table = pa.table(
        {
            "query_id": np.arange(300),
            "owner": [1] * 300,
            "vector": from_matrix(vectors(8, 300, 20, 0.5)),
        }
    )
    queries = spark.createDataFrame(table)
    assert find_top_matches(
        queries, queries.withColumnRenamed("query_id", "item_id")
    ).isEmpty()


def test_results_are_exact_when_duplicates_exceed_shortlist_size(spark, swept):
    items = vectors(3, 500, 20, 0.5)
    items[100::3] = items[7]
    assert_matches_brute_force(spark, items[:300], items)


def test_vector_too_large_to_encode_is_still_found(spark, swept):
    items = vectors(4, 300, 20, 0.5)
    items[11] *= 1e20
    assert_matches_brute_force(spark, items, items)


def test_similar_listings_use_shortlists_exclude_self_matches_and_handle_rounded_ties(
    spark, swept
):
    embeddings = vectors(5, 400, 20, 0.5)
    embeddings[1:8] = (
        embeddings[0] + 1e-5 * np.eye(7, VECTOR_DIM) * np.arange(7, 0, -1)[:, None]
    )
    product_ids = np.array([f"listing{i:03}" for i in range(400)])
    labels = np.arange(400) % 3
    listings = pa.table(
        {
            "product_id": product_ids,
            "label": labels,
            "embedding": from_matrix(embeddings),
        }
    )
    actual = (
        find_similar_listings(spark.createDataFrame(listings))
        .orderBy("product_id", "rank")
        .toArrow()
    )
    distances = pairwise_squared_distances(embeddings, embeddings).round(6)
    np.fill_diagonal(distances, np.inf)
    nearest = distances.argsort(axis=1, kind="stable")[:, :5]
    assert actual["similar_id"].to_pylist() == product_ids[nearest].ravel().tolist()
    assert (
        actual["same_label"].to_pylist()
        == (labels[nearest] == labels[:, None]).ravel().tolist()
    )
    assert swept == [["item_id", "owner", "similar_label", "_code"]]
