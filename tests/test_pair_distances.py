"""The number of vectors per task stays bounded regardless of the number of query-item pairs."""

from stallsight.operators import tiles
from stallsight.operators.pair_distances import compute_pair_distances
from stallsight.workspace import create_local_df
from tests.support import tuples, track_vectors_per_task


def test_tasks_are_sized_by_pair_count_and_unmatched_queries_shuffle_no_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 100)
    queries = spark.range(101).selectExpr(
        "id as query_id", "array(float(id)) as vector"
    )
    items = spark.range(2000).selectExpr("id as item_id", "array(double(id)) as vector")
    valid_pairs = sorted(
        {(item // 6, item) for item in range(606)}
        | {(0, item) for item in range(600, 1100)}
    )
    pairs = create_local_df(
        spark,
        valid_pairs + [(999, item) for item in range(2000)],
        "query_id bigint, item_id bigint",
    )
    vectors_per_task = track_vectors_per_task(spark, monkeypatch)
    assert tuples(compute_pair_distances(pairs, queries, items)) == [
        (query, item, (query - item) ** 2) for query, item in valid_pairs
    ]
    assert max(vectors_per_task[0]) <= 250 and sum(vectors_per_task[0]) <= len(
        valid_pairs
    )
