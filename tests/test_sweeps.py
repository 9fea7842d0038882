"""Tests that searches between large tables shuffle each vector once, use small blocks and match single-task results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from stallsight.functions import measures
from stallsight.functions.arrays import from_matrix
from stallsight.functions.selection import find_nearest_pairs
from stallsight.operators import (
    approximate,
    cells,
    joins,
    listing_search,
    sweeps,
    tiles,
)
from stallsight.operators.approximate import IvfIndex
from stallsight.operators.search import (
    TileSearch,
    _build_exclusion_filter,
    as_items,
    as_queries,
    find_top_matches,
    search_all_blocks,
)
from stallsight.workspace import create_local_df, materialize_with_stats
from tests.support import assert_same_rows, tuples, track_vectors_per_task


def test_ivf_search_with_many_queries_shuffles_each_side_once(spark, monkeypatch):
    monkeypatch.setattr(approximate, "SHARD_ROWS", 50)
    vectors = np.random.default_rng(0).integers(-3, 4, (300, 4)).astype(float)
    df = create_local_df(
        spark,
        zip(map(str, range(300)), vectors.tolist()),
        "image_id string, embedding array<float>",
    )
    index = IvfIndex.build(df)
    queries = as_queries(df, "image_id", "embedding")
    expected = tuples(index.search(queries, others_only=True))
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 40)
    vectors_per_task = track_vectors_per_task(spark, monkeypatch)
    assert tuples(index.search(queries, others_only=True)) == expected and list(
        map(sum, vectors_per_task)
    ) == [300, 300]


def test_inputs_that_fit_one_tile_are_still_split_into_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(sweeps, "RESIDENT_BYTES", 25 * 440)
    monkeypatch.setattr(sweeps, "STORED_BLOCK_BYTES", 25 * 440)
    points = spark.range(200).selectExpr("id", "array_repeat(float(id), 100) v")
    vectors_per_task = track_vectors_per_task(spark, monkeypatch)
    matches = find_top_matches(
        as_queries(points, "id", "v"), as_items(points, "id", "v"), k=1
    )
    assert (
        tuples(matches, "query_id", "item_id") == [(n, n) for n in range(200)]
        and max(map(max, vectors_per_task)) <= 50
    )


def test_tightening_bounds_does_not_copy_queries():
    vectors = np.random.default_rng(0).standard_normal((8000, 300), np.float32)
    measure = measures.SquaredDistance(
        *(
            pa.table({"vector": from_matrix(matrix)})
            for matrix in (vectors, vectors[:50])
        )
    )
    tracemalloc.start()
    try:
        assert (
            measure.sharpen()
            and tracemalloc.get_traced_memory()[1] < vectors.nbytes / 10
        )
    finally:
        tracemalloc.stop()


def make_random_rows(key_col: str, num_rows: int, seed: int) -> pa.Table:
    """Generate rows with rounded vectors, a small vocabulary and 20% duplicates, so that many pairs tie."""
    rng = np.random.default_rng(seed)
    vectors = (8 * rng.normal(size=(num_rows, 24)) * 0.7 ** np.arange(24)).round()
    token_ids = rng.integers(0, 6, num_rows)
    vectors[::5], token_ids[::5] = 1, 0
    terms = [[{"token": f"w{token_id}", "weight": 1.0}] for token_id in token_ids]
    return pa.table(
        {
            key_col: np.arange(num_rows),
            "vector": from_matrix(vectors.astype(np.float32)),
            "terms": terms,
        }
    )


def assert_blocked_search_matches(
    spark, search_class, queries, items, measure, decimals
):
    search = search_class.between(
        *(spark.createDataFrame(table[:1]) for table in (queries, items)),
        4,
        measure,
        decimals,
    )
    blocks = (sweeps.LinkedBlock(items[start::13]) for start in reversed(range(13)))
    assert_same_rows(
        search.across(queries, blocks).to_pylist(), search(queries, items).to_pylist()
    )


@pytest.mark.parametrize("decimals", [None, 1])
@pytest.mark.parametrize(
    "measure", ["SquaredDistance", "InnerProduct", "Cosine", "PictureAndWords"]
)
def test_pruning_thresholds_from_earlier_blocks_preserve_top_k_and_ties(
    spark, monkeypatch, measure, decimals
):
    monkeypatch.setattr(measures, "SKETCH_LENGTH", 6)
    monkeypatch.setattr(measures, "MIN_SKETCHED_ROWS", 1)
    queries = make_random_rows("query_id", 60, 1)
    items = make_random_rows("item_id", 900, 2)
    assert_blocked_search_matches(
        spark, TileSearch, queries, items, getattr(measures, measure), decimals
    )


def test_listing_spanning_multiple_blocks_is_scored_by_nearest_image(spark):
    rows = make_random_rows("item_id", 900, 2)
    product_ids = np.maximum(np.arange(900) // 30, 9)
    images = rows.set_column(2, "terms", rows["terms"].take(product_ids)).append_column(
        "product_id", [product_ids]
    )
    queries = make_random_rows("query_id", 60, 1)
    measure = measures.BestPictureAndWords
    assert_blocked_search_matches(
        spark, listing_search._ListingSearch, queries, images, measure, measure.decimals
    )


def test_cosine_does_not_allocate_normalized_copy_of_queries():
    vectors = np.random.default_rng(0).standard_normal((8000, 300), np.float32)
    tables = [
        pa.table({"vector": from_matrix(matrix)}) for matrix in (vectors, vectors[:50])
    ]
    tracemalloc.start()
    try:
        measure = measures.Cosine(*tables)
        assert tracemalloc.get_traced_memory()[1] < vectors.nbytes / 4
    finally:
        tracemalloc.stop()
    assert measure.cosines(slice(0, 50)).diagonal() == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("scale", [1e-25, 1, 1e10])
def test_sketch_lower_bounds_never_exceed_exact_distances(monkeypatch, scale):
    monkeypatch.setattr(measures, "MIN_SKETCHED_ROWS", 1)
    rng = np.random.default_rng(0)
    vectors = (
        scale * (100 + rng.normal(size=(60, 5)) @ rng.normal(size=(5, 400)))
    ).astype(np.float32)
    table = pa.table({"vector": from_matrix(vectors)})
    lower_bounds, compute_exact = measures.SquaredDistance(table, table).screen(
        slice(0, 60)
    )
    assert (
        lower_bounds.ravel()
        <= compute_exact(*np.divmod(np.arange(lower_bounds.size), 60))[0]
    ).all()


def test_fully_pruned_block_skips_exact_distance_computation(monkeypatch):
    queries, items = (
        pa.table({"vector": from_matrix(np.full((20, 4), value))})
        for value in (0.0, 9.0)
    )
    measure = measures.SquaredDistance(queries, items)
    monkeypatch.setattr(
        measure, "_per_pair", lambda *_: pytest.fail("true costs were asked for")
    )
    assert not len(find_nearest_pairs(measure, 20, 3, ceilings=np.ones(20)).rows)


def test_low_rank_vectors_get_short_sketches_with_tight_bounds(monkeypatch):
    monkeypatch.setattr(measures, "MIN_SKETCHED_ROWS", 1)
    rng = np.random.default_rng(0)
    table = pa.table(
        {"vector": from_matrix(rng.normal(size=(300, 8)) @ rng.normal(size=(8, 400)))}
    )
    measure = measures.Cosine(table, table)
    slack = -measure.cosines(slice(0, 20)) - measure.screen(slice(0, 20))[0]
    assert measure._basis.shape == (400, 8) and 0 <= slack.min() and slack.max() < 0.01


def test_search_with_few_queries_merges_top_k_across_batches_within_task(spark):
    queries = spark.range(3).selectExpr(
        "id as query_id", "array(float(10000 * id)) as vector"
    )
    items = spark.range(30_000, numPartitions=1).selectExpr(
        "id as item_id", "array(float(id)) as vector"
    )
    excluded_pairs = create_local_df(
        spark, [(1, 10_000)], "query_id bigint, item_id bigint"
    )
    matches = search_all_blocks(
        queries,
        items,
        TileSearch.between(queries, items, 1, measures.SquaredDistance),
        excluded_pairs,
    )
    assert tuples(matches, "query_id", "item_id") == [(0, 0), (1, 9_999), (2, 20_000)]


def test_exclusion_filter_compares_only_queries_whose_owner_is_in_block():
    queries = pa.table({"owner": np.arange(1000)})
    items = pa.table({"owner": 998 + np.arange(2000) // 2})
    apply_exclusions = _build_exclusion_filter(queries, items, None)
    lower_bounds = np.zeros((900, 2000), np.float32)
    tracemalloc.start()
    try:
        apply_exclusions(lower_bounds, slice(100, 1000))
        assert tracemalloc.get_traced_memory()[1] < lower_bounds.size / 10
    finally:
        tracemalloc.stop()
    assert np.argwhere(lower_bounds).tolist() == [
        [898, 0],
        [898, 1],
        [899, 2],
        [899, 3],
    ]


def test_ivf_search_with_few_queries_reads_index_in_small_blocks(spark, monkeypatch):
    class SizeCheckedCellSearch(approximate._CellSearch):
        def across(self, queries, blocks):
            blocks = list(blocks)
            if any(items.num_rows > 10 for items, _ in blocks):
                raise MemoryError("too many vectors at once")
            return super().across(queries, blocks)

    df = spark.range(300).selectExpr(
        "string(id) as image_id", "array_repeat(float(id), 100) as embedding"
    )
    index = IvfIndex.build(df)
    queries = as_queries(df.filter("image_id in ('7', '250')"), "image_id", "embedding")
    monkeypatch.setattr(sweeps, "STORED_BLOCK_BYTES", 4000)
    monkeypatch.setattr(approximate, "_CellSearch", SizeCheckedCellSearch)
    assert tuples(index.search(queries, k=1), "query_id", "item_id") == [
        ("250", "250"),
        ("7", "7"),
    ]
    assert tuples(index.search(queries.limit(0))) == []


def test_coarse_cell_training_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []
    original_mean_vectors = cells.mean_vectors

    def mean_vectors_spy(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_mean_vectors(df, *args)

    monkeypatch.setattr(cells, "mean_vectors", mean_vectors_spy)
    df = spark.range(60).selectExpr(
        "string(id) as image_id", "array(float(id % 3)) as embedding"
    )
    assert sorted(
        row.centre for row in cells.train_coarse_cells(df, 3).centres.frame.collect()
    ) == [[0], [1], [2]]
    assert plans and not any("MapInArrow" in plan for plan in plans)


def test_block_nested_loop_join_releases_memory_in_every_task(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    materialized = materialize_with_stats(spark.range(50))
    monkeypatch.setattr(
        sweeps, "release_memory", lambda: release_count.add(1), raising=False
    )
    joined_df = sweeps.block_nested_loop_join(
        materialized,
        materialized,
        ("id", "id"),
        lambda left, _: left.select(["id"]),
        "id bigint",
        whole=True,
    )
    assert (
        len(joined_df.collect()) == 50
        and release_count.value == joined_df.rdd.getNumPartitions()
    )
