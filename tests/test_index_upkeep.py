"""Tests for vector index compression and upserts into the stored approximate nearest neighbour (ANN) index."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from stallsight.operators import approximate, cells
from stallsight.operators.approximate import IvfIndex
from stallsight.operators.index_updates import upsert_vectors
from stallsight.operators.quantization import ProductQuantizer
from stallsight.operators.search import as_queries
from stallsight.plans import imports, search
from stallsight.plans.site_sql import VECTOR_INDEX_SQL
from stallsight.sources.sinks import (
    PartitionSnapshot,
    current_version_path,
    read_output,
)
from stallsight.workspace import create_local_df
from tests.support import (
    all_distances,
    timestamp_at,
    index_by_key,
    to_matrix,
    run_sql,
    tuples,
    vector,
    write_tables,
)


def make_vectors_df(spark, vectors: dict):
    rows = (
        (image_id, list(map(float, values))) for image_id, values in vectors.items()
    )
    return create_local_df(spark, rows, "image_id string, embedding array<float>")


def sample_vectors_near(
    centre: float, count: int, prefix: str, seed: int = 0
) -> dict[str, tuple]:
    values = centre + np.random.default_rng(seed).integers(-40, 40, (count, 8)) / 4
    return {f"{prefix}{i:04d}": tuple(row) for i, row in enumerate(values.tolist())}


def read_index_vectors(index: IvfIndex) -> dict[str, tuple]:
    indexed_rows = index_by_key(index.vectors, "image_id")
    vectors_by_digest = {
        row["digest"]: tuple(row["embedding"]) for row in indexed_rows.values()
    }
    duplicates = {} if index.copies is None else index_by_key(index.copies, "image_id")
    assert not indexed_rows.keys() & duplicates.keys()
    slice_sizes = Counter((row["cell"], row["shard"]) for row in indexed_rows.values())
    assert slice_sizes == {
        (cell_slice.cell, cell_slice.shard): cell_slice.rows
        for cell_slice in index.slices
    }
    return {
        image_id: vectors_by_digest[row["digest"]]
        for image_id, row in (indexed_rows | duplicates).items()
    }


def compute_recall(
    spark, index: IvfIndex, vectors: dict, query_ids: list[str]
) -> float:
    queries = as_queries(
        make_vectors_df(spark, {image_id: vectors[image_id] for image_id in query_ids}),
        "image_id",
        "embedding",
    )
    results = tuples(index.search(queries), "query_id", "rank", "item_id", "distance")
    distances = all_distances(
        np.array([vectors[image_id] for image_id in query_ids]),
        np.array(list(vectors.values())),
    )
    top5_thresholds = dict(zip(query_ids, np.sort(distances)[:, 4]))
    assert (
        len(results)
        == len({(query_id, item_id) for query_id, _, item_id, _ in results})
        == 5 * len(query_ids)
    )
    assert all(
        distance == np.square(np.subtract(vectors[query_id], vectors[item_id])).sum()
        for query_id, _, item_id, distance in results
    )
    assert all(distance == 0 for _, rank, _, distance in results if rank == 1)
    return np.mean(
        [distance <= top5_thresholds[query_id] for query_id, _, _, distance in results]
    )


def test_pq_codes_are_compact_and_preserve_neighbours(
    spark, medium_dir, small_dir, out
):
    index = sorted(
        run_sql(medium_dir, VECTOR_INDEX_SQL), key=lambda row: row["image_id"]
    )
    compressed = index_by_key(
        search.vector_index_compress(spark, medium_dir, out), "image_id"
    )
    rows = [compressed[row["image_id"]] for row in index]
    vectors = to_matrix(index, "embedding")
    reconstructed = to_matrix(rows, "restored")
    codes = to_matrix(rows, "code")
    stored_codes = dict(tuples(read_output(spark, f"{out}/vector_codes")))
    assert len(compressed) == len(index) and codes.shape[1] <= 250
    assert stored_codes == {
        image_id: bytes(row["code"]) for image_id, row in compressed.items()
    }
    errors = np.square(vectors - reconstructed).sum(axis=1)
    np.testing.assert_allclose([row["squared_error"] for row in rows], errors)
    assert errors.sum() <= 0.1 * np.square(vectors - vectors.mean(axis=0)).sum()
    for inputs, outputs in ((vectors, codes), (codes, reconstructed)):
        assert len({a.tobytes() + b.tobytes() for a, b in zip(inputs, outputs)}) == len(
            set(map(bytes, inputs))
        )

    exact_order, approx_order = (
        np.argsort(np.square(items).sum(axis=1) - 2 * vectors[::9] @ items.T)
        for items in (vectors, reconstructed)
    )
    assert (
        np.mean(
            [
                np.isin(exact[:5], approx[:50])
                for exact, approx in zip(exact_order, approx_order)
            ]
        )
        >= 0.99
    )


def test_reloaded_quantizer_matches_refit_on_repartitioned_input(spark, out):
    vectors = sample_vectors_near(0, 600, "a")
    df = make_vectors_df(spark, vectors)
    ProductQuantizer.fit(df, sample_rows=400).save(spark, out)
    reloaded = ProductQuantizer.load(spark, out)
    refitted = ProductQuantizer.fit(df.repartition(7), sample_rows=400)
    codes = [
        tuples(df.select("image_id", quantizer.encode("embedding")))
        for quantizer in (reloaded, refitted)
    ]
    assert codes[0] == codes[1] and {len(code) for _, code in codes[0]} == {2}


def test_compressed_search_has_exact_distances_and_high_recall(spark, medium_dir, out):
    results = tuples(search.compressed_search_top5(spark, medium_dir, out))
    exact = tuples(search.knn_requests_top5(spark, medium_dir))
    assert [row[:2] for row in results] == [row[:2] for row in exact]
    assert len(
        {(row[0], *row[2:]) for row in results} & {(row[0], *row[2:]) for row in exact}
    ) >= 0.9 * len(exact)
    assert (
        tuples(
            search.ann_requests_top5(spark, medium_dir, cell_index=f"{out}/cell_index")
        )
        == results
    )


def test_index_build_partitions_large_sample_into_regions(spark, out, monkeypatch):
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 20)
    monkeypatch.setattr(cells, "SAMPLE_PER_TASK", 300)
    vectors = sample_vectors_near(0, 2000, "a")
    index = IvfIndex.build(make_vectors_df(spark, vectors), out)
    assert (
        read_index_vectors(index) == vectors
        and compute_recall(spark, index, vectors, list(vectors)[::20]) >= 0.9
    )


def test_upsert_is_atomic_idempotent_and_rewrites_only_affected_shards(
    spark, out, monkeypatch
):
    monkeypatch.setattr(approximate, "SHARD_ROWS", 100)
    vectors = sample_vectors_near(0, 1500, "a")
    changes = {"a0000": (9.0,) * 8, "new": (9.5,) * 8}
    before = IvfIndex.build(make_vectors_df(spark, vectors), out)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionSnapshot, "save", lambda *_: 1 / 0)
        upsert_vectors(before, make_vectors_df(spark, changes))
    assert read_index_vectors(IvfIndex.load(spark, out)) == vectors

    after = upsert_vectors(IvfIndex.load(spark, out), make_vectors_df(spark, changes))
    assert read_index_vectors(after) == vectors | changes
    assert (
        1
        <= len(before.shards.folders.items() - after.shards.folders.items())
        <= 3
        < len(before.shards.folders) / 4
    )
    version = current_version_path(spark, out)
    upsert_vectors(after, make_vectors_df(spark, changes))
    assert current_version_path(spark, out) == version


def test_cells_are_rebalanced_after_skewed_upserts(spark, out):
    vectors = sample_vectors_near(0, 400, "a")
    index = IvfIndex.build(make_vectors_df(spark, vectors), out)
    initial_cells = {cell_slice.cell for cell_slice in index.slices}
    for batch in (
        sample_vectors_near(100, 500, "b", 1),
        sample_vectors_near(100, 1000, "c", 2),
        sample_vectors_near(200, 390, "a", 3),
    ):
        index, vectors = (
            upsert_vectors(index, make_vectors_df(spark, batch)),
            vectors | batch,
        )
    cell_sizes = Counter(cell for (cell,) in tuples(index.vectors, "cell"))
    assert read_index_vectors(index) == vectors and {
        cell for (cell,) in tuples(index.centres.frame, "cell")
    } == set(cell_sizes)
    assert max(cell_sizes.values()) <= 3 * math.sqrt(
        len(vectors)
    ) and not initial_cells <= set(cell_sizes)
    assert compute_recall(spark, index, vectors, list(vectors)) >= 0.9


def test_duplicates_are_preserved_when_their_representative_is_updated(spark, out):
    vectors = sample_vectors_near(0, 200, "a") | {
        f"copy{i:03d}": (1.0,) * 8 for i in range(100)
    }
    df = make_vectors_df(spark, vectors)
    index = IvfIndex.build(df, out, quantizer=ProductQuantizer.fit(df))
    changes = {"copy000": (2.0,) * 8, "copy001": (3.0,) * 8, "a0001": (1.0,) * 8}
    changes |= {f"more{i:03d}": (4.0,) * 8 for i in range(100)}
    index = upsert_vectors(index, make_vectors_df(spark, changes))
    vectors = vectors | changes
    assert (
        read_index_vectors(index) == vectors
        and index.vectors.dropna(subset="code").count() == 204
    )
    assert compute_recall(spark, index, vectors, ["copy050", "a0001", "more099"]) == 1


def test_incoming_files_are_upserted_into_stored_index(spark, tmp_path, out):
    existing_rows = [(i, f"i{i}", vector(float(i))) for i in range(8)]
    incoming_files = [
        (f"d/{hour}.json", "embeddings_json", timestamp_at(hour), json.dumps(entries))
        for hour, entries in enumerate(
            [
                {"i0": vector(50.0), "new": vector(6.5)},
                {"i0": vector(7.25), "bad": [1.0]},
            ]
        )
    ]
    requests = [(1, timestamp_at(0), None, "vector_search", None, None, vector(0.0))]
    data_dir = write_tables(
        tmp_path / "data",
        image_embeddings=existing_rows,
        data_files=incoming_files,
        search_requests=requests,
    )
    expected = [
        ("i0", 1, "updated", "i0", 0.0),
        ("i0", 2, "updated", "i7", 0.0625),
        ("new", 1, "inserted", "new", 0.0),
        ("new", 2, "inserted", "i6", 0.25),
    ]
    for _ in range(2):
        assert tuples(search.ann_index_upsert(spark, data_dir, out, k=2)) == expected
    assert len(list(Path(out, "cell_index").glob("v*"))) == 2
    merged = tuples(
        imports.vector_index_upsert(spark, data_dir), "image_id", "embedding"
    )
    assert (
        tuples(read_output(spark, f"{out}/cell_index"), "image_id", "embedding")
        == merged
    )
    nearest_df = search.ann_requests_top5(
        spark, data_dir, k=1, cell_index=f"{out}/cell_index"
    )
    assert tuples(nearest_df) == [(1, 1, "i1", 1.0)]
