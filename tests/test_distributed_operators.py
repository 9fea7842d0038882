"""Tests that ranking, joins and vector aggregates return correct results and mitigate hot-key skew."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, rand, spark_partition_id, when

from stallsight.operators import joins, tiles
from stallsight.operators.aggregates import mean_vectors
from stallsight.operators.ranking import keep_latest
from stallsight.workspace import SizedDataFrame, materialize_with_stats
from tests.support import timestamp_at, tuples


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 1000)
    return spark.range(4000, numPartitions=4).withColumn("key", key)


def test_keep_latest_applies_partial_group_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_executed_plan(
        keep_latest(skewed, ["key"], ["id"])
    )


def test_lookup_join_broadcasts_only_within_size_threshold(spark, skewed, monkeypatch):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), array_repeat(rand(1), 1000).alias("vector")
    )
    assert 800_000 < materialize_with_stats(lookup_df).size < 900_000
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup_join(skewed, lookup_df, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 800_000)
    assert "Broadcast" not in get_executed_plan(
        joins.lookup_join(skewed, lookup_df, ["key"])
    )


def test_semi_join_pushes_key_range_down_to_scan(spark, out):
    spark.range(100).write.parquet(out)
    matched_df = joins.semi_join(
        spark.read.parquet(out), spark.range(90, 120, 5), ["id"]
    )
    assert tuples(matched_df) == [(90,), (95,)]
    assert "GreaterThanOrEqual(id,90)" in get_executed_plan(matched_df)
    assert joins.semi_join(spark.read.parquet(out), spark.range(0), ["id"]).isEmpty()


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(0, 0), (1, 10**9), (5000, 5000), (10**9, 10**8)]
)
def test_tile_size_is_bounded_for_any_input_size(spark, left_rows, right_rows):
    left, right = (
        SizedDataFrame(spark.range(0), num_rows, 8000 * num_rows)
        for num_rows in (left_rows, right_rows)
    )
    grid = tiles.TileGrid.fit(left, right)
    for side, num_blocks in ((left, grid.left_blocks), (right, grid.right_blocks)):
        assert (
            side.size / num_blocks <= tiles.BLOCK_BYTES
            and side.rows / num_blocks <= tiles.BLOCK_ROWS
        )


def brute_force_related_listings(
    user_product_pairs: set[tuple[int, str]], decimals: int = 9
) -> list[dict]:
    users_by_product = {
        product: {user for user, item in user_product_pairs if item == product}
        for _, product in user_product_pairs
    }
    expected = []
    for product, users in users_by_product.items():
        scored = [
            (
                related_id,
                len(users & related_users),
                len(users & related_users) / (len(users) * len(related_users)) ** 0.5,
            )
            for related_id, related_users in users_by_product.items()
            if related_id != product and users & related_users
        ]
        for rank, (related_id, shared_users, similarity) in enumerate(
            sorted(scored, key=lambda row: (-np.round(row[2], decimals), row[0]))[:5], 1
        ):
            expected.append(
                {
                    "product_id": product,
                    "rank": rank,
                    "related_id": related_id,
                    "shared_users": shared_users,
                    "similarity": similarity,
                }
            )
    return expected
