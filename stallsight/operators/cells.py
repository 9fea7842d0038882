"""Cluster vectors into cells using Lloyd's k-means.

MLlib's k-means tests convergence on centroid movement, and its initialisation depends on partitioning. Here
convergence must depend on how many *vectors* are reassigned, and results must not depend on input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from stallsight.functions.arrays import ArrowColumn, from_matrix, to_matrix
from stallsight.functions.clusters import fit_kmeans
from stallsight.functions.measures import SquaredDistance
from stallsight.functions.memory import release_memory
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.selection import find_nearest_pairs
from stallsight.operators import joins
from stallsight.operators.aggregates import mean_vectors
from stallsight.operators.ranking import top_k
from stallsight.operators.search import find_top_matches
from stallsight.workspace import (
    SizedDataFrame,
    create_local_df,
    materialize,
    materialize_with_stats,
)

COARSE_KMEANS_ITERATIONS = 2
# When fitting centroids on a sample: the sample size per cell, and the typical number of sampled rows per task.
SAMPLE_PER_CELL = 64
SAMPLE_PER_TASK = 16_384


class CellClustering(NamedTuple):
    """The index rows with their assigned ``cell``, and the ``centre`` of each cell."""

    members: DataFrame
    centres: SizedDataFrame


def with_nearest_cells(
    rows: DataFrame,
    key: str,
    vector: str,
    centres: Mapping[str, SizedDataFrame],
    count: int = 1,
) -> DataFrame:
    """For each named centroid table, add an array column of the ``count`` cells nearest to the row's vector.

    Small centroid tables are broadcast to avoid shuffling the rows. Larger ones fall back
    to the tiled search.
    """
    centroid_items = {
        name: centroids_as_items(table) for name, table in centres.items()
    }
    if sum(table.size for table in centroid_items.values()) > joins.BROADCAST_BYTES:
        queries = materialize_with_stats(
            rows.select(col(key).alias("query_id"), col(vector).alias("vector"))
        )
        for name, table in centroid_items.items():
            ranked_ids = sort_array(collect_list(struct("rank", "item_id")))["item_id"]
            nearest_cells = (
                find_top_matches(queries, table, count)
                .groupBy(col("query_id").alias(key))
                .agg(ranked_ids.alias(name))
            )
            rows = joins.shuffle_join(rows, nearest_cells, [key])
        return rows

    tables = {
        name: table.frame.toArrow().sort_by("item_id")
        for name, table in centroid_items.items()
    }
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(tables)

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for name, table in broadcast_tables.value.items():
                batch = batch.append_column(
                    name, from_matrix(find_nearest_cells(batch[vector], table, count))
                )
            yield batch
        release_memory()

    cell_fields = [StructField(name, ArrayType(IntegerType())) for name in centres]
    return rows.mapInArrow(add_nearest_cells, StructType([*rows.schema, *cell_fields]))


def centroids_as_items(centres: SizedDataFrame) -> SizedDataFrame:
    """Convert centroids to search items, using the cell as the item id."""
    return centres.select(
        col("cell").alias("item_id"), col("centre").cast("array<float>").alias("vector")
    )


def find_nearest_cells(
    vectors: ArrowColumn, centres: pa.Table, count: int
) -> np.ndarray:
    """Find each vector's ``count`` nearest cells locally, nearest first. ``centres`` are search items sorted by id."""
    _, nearest_indices, _ = find_nearest_pairs(
        SquaredDistance(pa.table({"vector": vectors}), centres), len(vectors), count
    )
    return centres["item_id"].to_numpy()[nearest_indices].reshape(len(vectors), -1)


def train_cells(
    index: DataFrame | SizedDataFrame,
    min_stable_fraction: float = 0.91,
    seed: int = DEFAULT_SEED,
) -> CellClustering:
    """Cluster ``n`` index vectors into at most ``ceil(sqrt(n))`` cells. Identical vectors share a cell.

    Each centroid is the exact mean of its ``cell_size`` members. Iteration stops once at least
    ``min_stable_fraction`` of the vectors are nearest to their own cell's centroid. Convergence is guaranteed
    because every iteration that reassigns a vector lowers the sum of squared distances.
    """
    index = materialize_with_stats(index)
    previous_centres = _init_centroids(index, seed)
    centres = _update_centroids(index, previous_centres)
    while True:
        next_centres = _update_centroids(index, centres, previous_centres)
        if (next_centres.frame.agg(F.sum("moved")).first()[0] or 0) <= (
            1 - min_stable_fraction
        ) * index.rows:
            break
        previous_centres, centres = centres, next_centres
    return CellClustering(
        _assign_cells(index, cell=previous_centres),
        centres.select("cell", "cell_size", "centre"),
    )


def train_coarse_cells(
    index: DataFrame | SizedDataFrame,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> CellClustering:
    """Fit up to ``count`` cells (default ``ceil(sqrt(n))``) in a fixed few iterations; assign vectors to the nearest."""
    index = materialize_with_stats(index)
    centres = _init_centroids(index, seed, count)
    for _ in range(COARSE_KMEANS_ITERATIONS):
        # Assigning and averaging in one stage would start a second Python worker per core, which then stays alive.
        assigned_df = materialize(_assign_cells(index, cell=centres))
        centres = _compute_centroids(assigned_df.withColumn("moved", lit(1)), centres)
    return CellClustering(
        _assign_cells(index, cell=centres), centres.select("cell", "centre")
    )


def with_cell(rows: DataFrame, centres: SizedDataFrame) -> DataFrame:
    """Add the ``cell`` whose centroid is nearest to the ``embedding`` of each ``image_id``."""
    return with_nearest_cells(
        rows, "image_id", "embedding", {"cell": centres}
    ).withColumn("cell", col("cell")[0])


def sample_distinct_vectors(
    index: DataFrame, rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``rows`` distinct embeddings, or all if there are fewer, each with its seeded hash as ``draw``."""
    hashed_df = index.select(
        xxhash64(lit(seed), "embedding").alias("draw"), "embedding"
    )
    fraction = rows / max(hashed_df.agg(approx_count_distinct("draw")).first()[0], 1)
    return top_k(
        hashed_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction), ["draw"], ["draw"], 1
    ).drop("rank")


def train_cells_on_sample(
    index: SizedDataFrame, seed: int = DEFAULT_SEED
) -> tuple[SizedDataFrame, dict[int, int]]:
    """Fit about ``sqrt(n)`` centroids on ``SAMPLE_PER_CELL`` vectors each, and return them with estimated cell sizes.

    A large sample is first clustered into regions that are then split in parallel, so nearby cells get nearby ids.
    """
    num_cells = math.ceil(math.sqrt(index.rows))
    sample = sample_distinct_vectors(index.frame, SAMPLE_PER_CELL * num_cells, seed)
    num_regions = math.ceil(
        min(SAMPLE_PER_CELL * num_cells, index.rows) / SAMPLE_PER_TASK
    )
    if num_regions > 1:
        points = materialize_with_stats(sample.withColumn("image_id", col("draw")))
        sample = materialize(
            with_cell(
                points.frame, train_coarse_cells(points, num_regions, seed).centres
            )
        )
        region_fractions = {
            region: size / points.rows
            for region, size in sorted(sample.groupBy("cell").count().collect())
        }
    else:
        sample, region_fractions = sample.withColumn("cell", lit(0)), {0: 1.0}
    centres = materialize_with_stats(
        split_cells(
            sample,
            {
                region: math.ceil(num_cells * fraction)
                for region, fraction in region_fractions.items()
            },
        )
    )
    cell_stats = sorted(centres.frame.select("cell", "parent", "share").collect())
    sizes = {
        cell: math.ceil(index.rows * region_fractions[parent] * fraction)
        for cell, parent, fraction in cell_stats
    }
    return centres.select("cell", "centre"), sizes


def split_cells(
    sample: DataFrame, split_counts: Mapping[int, int], first_cell: int = 0
) -> DataFrame:
    """Split each cell into up to ``split_counts[cell]`` cells, each with a ``centre`` and its ``share`` of the ``parent``.

    K-means runs in a single task per cell, on a bounded sample: the vectors with the smallest ``draw``.
    """
    first_child_ids = dict(
        zip(split_counts, accumulate(split_counts.values(), initial=first_cell))
    )

    def split_cell(points: pa.Table) -> pa.Table:
        cell = points["cell"][0].as_py()
        centres, sizes = fit_kmeans(
            _embeddings_in_sample_order(points), split_counts[cell]
        )
        return pa.table(
            {
                "cell": np.arange(len(centres), dtype=np.int32) + first_child_ids[cell],
                "centre": from_matrix(centres.astype(np.float32)),
                "parent": points["cell"][: len(centres)],
                "share": sizes / points.num_rows,
            }
        )

    filtered_sample = sample.filter(
        col("cell").isin([cell for cell, count in split_counts.items() if count])
    )
    capped_sample = top_k(
        filtered_sample.select("cell", "draw", "embedding"),
        ["cell"],
        ["draw"],
        2 * SAMPLE_PER_TASK,
    )
    return capped_sample.groupBy("cell").applyInArrow(
        split_cell, "cell int, centre array<float>, parent int, share double"
    )


def _embeddings_in_sample_order(points: pa.Table) -> np.ndarray:
    """Return the ``embedding`` matrix sorted by ``draw``. A table sort would make two copies that the worker retains."""
    matrices = [to_matrix(chunk) for chunk in filter(len, points["embedding"].chunks)]
    ranks = np.argsort(np.argsort(points["draw"].to_numpy(), kind="stable"))
    sorted_embeddings = np.empty((len(ranks), matrices[0].shape[1]), matrices[0].dtype)
    for matrix, end in zip(matrices, accumulate(map(len, matrices))):
        sorted_embeddings[ranks[end - len(matrix) : end]] = matrix
    return sorted_embeddings


def _assign_cells(index: SizedDataFrame, **centres: SizedDataFrame) -> DataFrame:
    assigned_df = with_nearest_cells(
        index.frame.select("image_id", "embedding"), "image_id", "embedding", centres
    )
    return assigned_df.withColumns({name: col(name)[0] for name in centres})


def _update_centroids(
    index: SizedDataFrame,
    centres: SizedDataFrame,
    previous_centres: SizedDataFrame | None = None,
) -> SizedDataFrame:
    """Average the vectors nearest to each centroid, counting those reassigned since ``previous_centres`` as ``moved``."""
    if previous_centres is None:
        assigned_df = _assign_cells(index, cell=centres).withColumn("moved", lit(1))
    else:
        is_reassigned = col("cell") != col("before")
        assigned_df = _assign_cells(
            index, cell=centres, before=previous_centres
        ).withColumn("moved", is_reassigned.cast("int"))
    return _compute_centroids(assigned_df, centres)


def _compute_centroids(
    assigned_df: DataFrame, centres: SizedDataFrame
) -> SizedDataFrame:
    means = mean_vectors(assigned_df, ["cell"], "embedding", ["moved"])
    # The number of cells never grows, so the size of the initial centroids remains a valid upper bound.
    return replace(
        centres,
        frame=materialize(
            means.withColumnsRenamed({"members": "cell_size", "mean": "centre"})
        ),
    )


def _init_centroids(
    index: SizedDataFrame, seed: int, count: int | None = None
) -> SizedDataFrame:
    """Select the distinct vectors with the smallest seeded hashes as the initial centroids."""
    vectors, count = index.frame, count or math.ceil(math.sqrt(index.rows))
    hashed_df = vectors.select(
        xxhash64(lit(seed), "embedding").alias("draw"), "embedding"
    )
    hashes = [
        row.draw
        for row in hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(count)
        .collect()
    ]
    cells = create_local_df(
        vectors.sparkSession, enumerate(hashes), "cell int, draw bigint"
    )
    initial_centres = joins.lookup_join(
        hashed_df, SizedDataFrame(cells, len(hashes), 12 * len(hashes)), ["draw"]
    ).dropDuplicates(["cell"])
    return materialize_with_stats(
        initial_centres.select(
            "cell", col("embedding").cast("array<double>").alias("centre")
        )
    )
