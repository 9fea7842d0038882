"""Exact distances for given query-item pairs, without copying a vector for every pair.

Queries are partitioned into blocks, one per task. Each item vector is sent once to every block that references
it, so a hot item costs at most one copy per block and does not cause skew.
Blocks are sized by pair count, which bounds the vectors per task regardless of how many items each query has.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from stallsight.functions.arrays import index_of, to_matrix, explode_lists
from stallsight.operators import tiles
from stallsight.operators.joins import (
    find_hot_keys,
    lookup_join,
    replicate_hot_keys,
    salt_hot_keys,
    shuffle_join,
)
from stallsight.operators.tiles import broadcast_search, should_broadcast_side
from stallsight.workspace import SizedDataFrame, materialize_with_stats

_PAIRS_PER_BATCH = 128


def compute_pair_distances(
    pairs: DataFrame, queries: DataFrame | SizedDataFrame, items: DataFrame
) -> DataFrame:
    """Compute the squared ``distance`` of each distinct ``query_id, item_id`` pair where both have a ``vector``."""
    queries = materialize_with_stats(queries.select("query_id", "vector"))
    items = items.select("item_id", "vector")
    schema = _distance_schema(pairs)
    arrow_schema = to_arrow_schema(schema)
    query_ids_agg = collect_set("query_id").alias("askers")

    def score_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        item_idx, query_ids = explode_lists(item_block["askers"])
        return pa.table(
            _compute_distances(
                query_block,
                item_block,
                index_of(query_ids, query_block["query_id"]),
                item_idx,
            ),
            schema=arrow_schema,
        )

    if should_broadcast_side(queries, math.inf):
        matched_pairs = pairs.join(
            broadcast(queries.frame.select("query_id")), "query_id", "semi"
        )
        matched_items = lookup_join(
            items, matched_pairs.groupBy("item_id").agg(query_ids_agg), ["item_id"]
        )
        return broadcast_search(queries, matched_items, score_block, schema)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches, query_block = [], None
        for batch in batches:
            num_queries = batch["item_id"].null_count
            if num_queries:
                query_batches.append(
                    batch[:num_queries]
                    .select(["query_id", "own"])
                    .rename_columns(["query_id", "vector"])
                )
            if query_batches and num_queries < batch.num_rows:
                query_block = (
                    pa.Table.from_batches(query_batches).combine_chunks()
                    if query_block is None
                    else query_block
                )
                yield from score_block(
                    query_block, pa.table(batch[num_queries:])
                ).to_batches()

    distinct_pairs = pairs.select("query_id", "item_id").distinct()
    matched_pairs = materialize_with_stats(
        lookup_join(
            distinct_pairs, queries.frame.select("query_id"), ["query_id"], "semi"
        )
    )
    # Item vectors have the same dimension as query vectors, but may hold doubles.
    vectors_per_block = max(
        min(
            tiles.BLOCK_ROWS,
            tiles.BLOCK_BYTES * queries.rows // max(2 * queries.size, 1),
        ),
        1,
    )
    num_blocks = min(
        (matched_pairs.rows + queries.rows) // vectors_per_block + 1, tiles.MAX_TASKS
    )
    hot_keys = find_hot_keys(matched_pairs.frame, ["query_id"], vectors_per_block)
    tile = (
        ((tiles.block_id_for("query_id", num_blocks) + col("piece")) % num_blocks)
        .cast("int")
        .alias("tile")
    )
    item_tiles = (
        salt_hot_keys(matched_pairs.frame, ["query_id"], hot_keys, "piece")
        .groupBy("item_id", tile)
        .agg(query_ids_agg)
    )
    matched_items = shuffle_join(item_tiles, items, ["item_id"])
    salted_queries = replicate_hot_keys(queries.frame, ["query_id"], hot_keys, "piece")
    salted_queries = salted_queries.select("query_id", col("vector").alias("own"), tile)
    partitioned = salted_queries.unionByName(
        matched_items, allowMissingColumns=True
    ).repartitionById(num_blocks, "tile")
    return partitioned.sortWithinPartitions(col("item_id").isNotNull()).mapInArrow(
        score_partition, schema
    )


def compute_candidate_distances(queries: SizedDataFrame, items: DataFrame) -> DataFrame:
    """Like ``compute_pair_distances``, for queries that each have a list of distinct ``candidates``.

    A small enough query table is broadcast along with its candidate lists, which avoids any shuffle.
    """
    pairs = queries.frame.select("query_id", explode("candidates").alias("item_id"))
    if not should_broadcast_side(queries, math.inf):
        return compute_pair_distances(pairs, queries, items)
    schema = _distance_schema(pairs)
    arrow_schema = to_arrow_schema(schema)

    def score_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        query_idx, candidates = explode_lists(query_block["candidates"])
        return pa.table(
            _compute_distances(
                query_block,
                item_block,
                query_idx,
                index_of(candidates, item_block["item_id"]),
            ),
            schema=arrow_schema,
        )

    matched_items = items.select("item_id", "vector").join(
        broadcast(pairs.select("item_id")), "item_id", "semi"
    )
    return broadcast_search(
        queries.select("query_id", "vector", "candidates"),
        matched_items,
        score_block,
        schema,
    )


def _distance_schema(pairs: DataFrame) -> StructType:
    id_fields = (
        StructField(name, pairs.schema[name].dataType)
        for name in ("query_id", "item_id")
    )
    return StructType([*id_fields, StructField("distance", DoubleType())])


def _compute_distances(
    queries: pa.Table, items: pa.Table, query_idx: np.ndarray, item_idx: np.ndarray
) -> list:
    """Return the ids and squared distance for each pair of row indices, skipping pairs where either index is -1."""
    is_matched = (query_idx >= 0) & (item_idx >= 0)
    query_idx = query_idx[is_matched]
    item_idx = item_idx[is_matched]
    query_vectors = to_matrix(queries["vector"])
    item_vectors = to_matrix(items["vector"])
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        differences = np.subtract(
            query_vectors[query_idx[batch]],
            item_vectors[item_idx[batch]],
            dtype=np.float64,
        )
        distances[batch] = np.einsum("ij,ij->i", differences, differences)
    return [
        queries["query_id"].take(query_idx),
        items["item_id"].take(item_idx),
        distances,
    ]
