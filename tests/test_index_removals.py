"""Tests for removing images from the stored approximate nearest neighbour (ANN) index."""

from types import SimpleNamespace

import numpy as np

from stallsight.operators import approximate
from stallsight.operators.approximate import IvfIndex, CellSlice
from stallsight.operators.index_updates import _plan_cell_rebalance, remove_vectors
from stallsight.plans import search
from stallsight.plans.site_sql import (
    TRAINING_SET_SQL,
    VECTOR_INDEX_SQL,
    VECTOR_QUERIES_SQL,
)
from stallsight.sources.sinks import current_version_path, read_output
from stallsight.workspace import create_local_df
from tests.support import (
    all_distances,
    timestamp_at,
    to_matrix,
    run_sql,
    tuples,
    vector,
    write_tables,
)
from tests.test_index_upkeep import (
    sample_vectors_near,
    read_index_vectors,
    compute_recall,
    make_vectors_df,
)


def test_removal_preserves_duplicate_vectors_and_unaffected_shards(
    spark, out, monkeypatch
):
    def remove_images(index: IvfIndex, image_ids: list) -> IvfIndex:
        return remove_vectors(
            index, create_local_df(spark, zip(image_ids), "image_id string")
        )

    monkeypatch.setattr(approximate, "SHARD_ROWS", 50)
    vectors = sample_vectors_near(0, 400, "a") | {
        f"copy{i:02d}": (1.0,) * 8 for i in range(50)
    }
    ids_to_remove = ["a0000", "a0000", "copy00", "copy07", "unknown", None]
    remaining = {
        image_id: values
        for image_id, values in vectors.items()
        if image_id not in ids_to_remove
    }
    before = IvfIndex.build(make_vectors_df(spark, vectors), out)
    after = remove_images(before, ids_to_remove)
    assert (
        read_index_vectors(after) == remaining
        and compute_recall(spark, after, remaining, list(remaining)[::10]) >= 0.9
    )
    assert (
        1
        <= len(before.shards.folders.items() - after.shards.folders.items())
        <= 3
        < len(before.shards.folders) / 2
    )

    version = current_version_path(spark, out)
    assert (
        remove_images(after, ids_to_remove) is after
        and current_version_path(spark, out) == version
    )
    assert read_index_vectors(remove_images(after, list(vectors))) == {}


def test_undersized_cells_are_merged_only_if_target_cells_remain():
    index = SimpleNamespace(slices=[CellSlice(cell, 0, 100) for cell in range(100)])
    assert _plan_cell_rebalance(index, {}, [(3, 0, 99), (4, 0, 50)]) == {3: 0}
    assert _plan_cell_rebalance(index, {}, [(cell, 0, 99) for cell in range(100)]) == {}


def test_pruning_excludes_orphaned_images_from_search(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data",
        products=[
            (0, "sofa", "sofa", "Home", "soft", "1", "town"),
            (1, "lamp", "lamp", "Home", "sold", "POA", "town"),
        ],
        product_images=[
            (0, "i0", "lamp"),
            (1, "i2", "sofa"),
            (2, "i3", "unknown"),
            (3, "i4", "sofa"),
        ],
        image_embeddings=[(i, f"i{i}", vector(float(i))) for i in range(5)],
        search_requests=[
            (1, timestamp_at(0), None, "vector_search", None, None, vector(0.0))
        ],
    )
    assert tuples(search.ann_index_prune(spark, data_dir, out)) == [
        (1, 1, "i2", 4.0),
        (1, 2, "i4", 16.0),
    ]
    assert tuples(read_output(spark, f"{out}/withdrawn_images")) == [
        ("i0",),
        ("i1",),
        ("i3",),
    ]


def test_pruned_index_has_high_recall_on_listed_images(spark, small_dir, out):
    results = tuples(search.ann_index_prune(spark, small_dir, out))
    listed_ids = {row["image_id"] for row in run_sql(small_dir, TRAINING_SET_SQL)}
    items = [
        row
        for row in run_sql(small_dir, VECTOR_INDEX_SQL)
        if row["image_id"] in listed_ids
    ]
    requests = run_sql(small_dir, VECTOR_QUERIES_SQL)
    positions = {row["image_id"]: n for n, row in enumerate(items)}
    distances = all_distances(
        to_matrix(requests, "query_vector"), to_matrix(items, "embedding")
    )
    exact_distances = {
        row["request_id"]: query_distances
        for row, query_distances in zip(requests, distances)
    }

    assert [row[:2] for row in results] == [
        (request_id, rank)
        for request_id in sorted(exact_distances)
        for rank in range(1, 6)
    ]
    np.testing.assert_allclose(
        [row[3] for row in results],
        [exact_distances[row[0]][positions[row[2]]] for row in results],
    )
    assert (
        np.mean(
            [
                exact_distances[request_id][positions[image_id]]
                <= np.sort(exact_distances[request_id])[4]
                for request_id, _, image_id, _ in results
            ]
        )
        >= 0.9
    )
    assert not read_output(spark, f"{out}/withdrawn_images").isEmpty()
