"""Incremental upserts and deletes for a stored ``IvfIndex``, rewriting only the affected shards.

Cells are rebalanced to stay near the size a full rebuild would produce, as in SPFresh (Xu et al., 2023):
oversized cells are split with k-means, and undersized cells are merged into their neighbours.
"""

import math
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, xxhash64

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.operators.approximate import (
    IvfIndex,
    find_duplicate_vectors,
    with_digest,
)
from stallsight.operators.cells import split_cells, with_cell
from stallsight.operators.joins import semi_join, lookup_join
from stallsight.operators.ranking import top_k
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

# Split and merge thresholds, as multiples of the target cell size.
CELL_SPLIT_RATIO = 3.0
CELL_MERGE_RATIO = 0.125

_ENTRY_COLUMNS = ["image_id", "digest"]
_ROW_COLUMNS = [*_ENTRY_COLUMNS, "code", "embedding", "cell"]


def upsert_vectors(
    index: IvfIndex, changes: DataFrame, seed: int = DEFAULT_SEED
) -> IvfIndex:
    """Atomically upsert the ``embedding`` of each ``image_id`` in ``changes`` and return the updated index.

    The operation is idempotent: vectors that are already stored are skipped. For unaffected shards,
    only the ids are read and the new version reuses the existing files.
    """
    changes = materialize(with_digest(changes.select("image_id", "embedding")))
    if not index.slices:
        return IvfIndex.build(changes, index.shards.path, seed, index.quantizer)
    return _replace_images(index, changes, changes, seed)


def remove_vectors(
    index: IvfIndex, images: DataFrame, seed: int = DEFAULT_SEED
) -> IvfIndex:
    """Atomically delete each ``image_id`` in ``images`` and return the updated index.

    The operation is idempotent: unknown, null and duplicate ids are ignored. Other images with the same vector
    are retained. Rows are hard-deleted from the new version so that searches still return full result sets.
    """
    empty_changes = index.shards.read([]).select(*_ENTRY_COLUMNS, "embedding")
    return (
        _replace_images(index, images, empty_changes, seed) if index.slices else index
    )


def list_index_entries(index: IvfIndex) -> DataFrame:
    """List each ``image_id`` with its ``digest``, ``cell`` and ``shard``. The last two are null for duplicates."""
    entries = index.vectors.select(*_ENTRY_COLUMNS, "cell", "shard")
    return (
        entries
        if index.copies is None
        else entries.unionByName(index.copies, allowMissingColumns=True)
    )


def _replace_images(
    index: IvfIndex, images: DataFrame, changes: DataFrame, seed: int
) -> IvfIndex:
    """Replace the vectors of ``images`` with those in ``changes``, deleting images that have no replacement."""
    existing = materialize_with_stats(
        semi_join(list_index_entries(index), images, ["image_id"])
    )
    inserts = lookup_join(
        changes, existing.select(*_ENTRY_COLUMNS), _ENTRY_COLUMNS, "anti"
    )
    deletes = materialize_with_stats(
        existing.frame.join(changes.select(*_ENTRY_COLUMNS), _ENTRY_COLUMNS, "anti")
    )
    if not deletes.rows and inserts.isEmpty():
        return index

    if index.copies is not None:
        index, promoted = _promote_duplicates(index, deletes)
        inserts = inserts.unionByName(promoted)
    inserts = materialize(
        with_cell(index.with_code(inserts), index.centres).select(*_ROW_COLUMNS)
    )
    delete_counts = (
        deletes.frame.dropna(subset="cell").groupBy("cell", "shard").count().collect()
    )
    insert_counts = dict(
        inserts.groupBy("cell").agg(count_distinct("digest")).collect()
    )
    plan = _plan_cell_rebalance(index, insert_counts, delete_counts)
    last_shard = {s.cell: s.shard for s in index.slices}
    affected_shards = {s.shard for s in index.slices if s.cell in plan} | {
        row.shard for row in delete_counts
    }
    affected_shards |= {last_shard[cell] for cell in insert_counts}

    retained = lookup_join(
        index.shards.read(affected_shards),
        deletes.select("image_id"),
        ["image_id"],
        "anti",
    )
    vectors = retained.select(*_ROW_COLUMNS).union(inserts)
    if plan:
        index = replace(index, centres=_rebalance_centroids(index, vectors, plan, seed))
        # A new centroid may also be nearest to vectors in other cells, so reassign every row being rewritten.
        vectors = materialize(with_cell(vectors.drop("cell"), index.centres))
    if (duplicates := find_duplicate_vectors(vectors)) is not None:
        vectors = lookup_join(
            vectors, duplicates.select("image_id"), ["image_id"], "anti"
        )
        index = replace(
            index,
            copies=(
                duplicates
                if index.copies is None
                else index.copies.unionByName(duplicates)
            ),
        )
    cell_sizes = sorted(vectors.groupBy("cell").count().collect())
    return index.rewrite(
        affected_shards,
        vectors,
        dict(sorted(cell_sizes, key=lambda row: last_shard.get(row.cell, math.inf))),
    )


def _promote_duplicates(
    index: IvfIndex, deletes: SizedDataFrame
) -> tuple[IvfIndex, DataFrame]:
    """Drop deleted images from ``index.copies`` and promote the next duplicate of each deleted canonical image."""
    duplicates = lookup_join(
        index.copies, deletes.select("image_id"), ["image_id"], "anti"
    )
    deleted_canonical = (
        deletes.frame.dropna(subset="cell")
        .groupBy("digest")
        .agg(F.min("image_id").alias("holder"))
    )
    promoted = materialize_with_stats(
        top_k(
            lookup_join(duplicates, deleted_canonical, ["digest"]),
            ["digest"],
            ["image_id"],
            1,
        )
    )
    vectors = index.vectors.select(col("image_id").alias("holder"), "embedding")
    promoted_vectors = lookup_join(
        vectors if promoted.rows else vectors.limit(0), promoted, ["holder"]
    ).select(*_ENTRY_COLUMNS, "embedding")
    return (
        replace(
            index,
            copies=lookup_join(
                duplicates, promoted.select("image_id"), ["image_id"], "anti"
            ),
        ),
        promoted_vectors,
    )


def _plan_cell_rebalance(
    index: IvfIndex, insert_counts: dict[int, int], delete_counts: list
) -> dict[int, int]:
    """Map each cell that needs rebalancing to its number of replacement cells, or 0 if it should be merged."""
    sizes = Counter()
    for cell, _, row_count in index.slices:
        sizes[cell] += row_count
    for cell, _, row_count in delete_counts:
        sizes[cell] -= row_count
    sizes.update(insert_counts)
    target_size = math.sqrt(sizes.total())
    oversized = {
        cell: math.ceil(sizes[cell] / target_size)
        for cell in sorted(insert_counts)
        if sizes[cell] > CELL_SPLIT_RATIO * target_size
    }
    undersized = {
        cell: 0
        for cell, _, _ in delete_counts
        if cell not in insert_counts and sizes[cell] < CELL_MERGE_RATIO * target_size
    }
    # Skip merging if undersized cells hold most of the vectors, as too few cells would remain to absorb them.
    return oversized | (
        undersized
        if 2 * sum(sizes[cell] for cell in undersized) <= sizes.total()
        else {}
    )


def _rebalance_centroids(
    index: IvfIndex, vectors: DataFrame, plan: dict[int, int], seed: int
) -> SizedDataFrame:
    affected_vectors = vectors.filter(col("cell").isin(list(plan)))
    hashed_vectors = affected_vectors.select(
        "cell", "embedding", xxhash64(lit(seed), "digest").alias("draw")
    )
    new_centroids = split_cells(
        hashed_vectors.dropDuplicates(["cell", "draw"]),
        plan,
        first_cell=index.slices[-1].cell + 1,
    )
    return materialize_with_stats(
        index.centres.frame.filter(~col("cell").isin(list(plan))).union(
            new_centroids.select("cell", "centre")
        )
    )
