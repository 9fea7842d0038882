"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

Anchors are compared with all rows in bounded-size blocks, in two passes: the first finds positives, and the second
finds negatives within each positive's score window. Each block is indexed with R-trees and searched best-first, and
a task emits only its top-k candidates. Scores are integer inner products, so results are exact and independent of
partitioning.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    floor,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.functions.arrays import (
    top_k_per_key,
    group_indices_by_value,
    index_of,
    explode_lists,
)
from stallsight.llm.rtree import EMPTY_SCORE, RTree
from stallsight.operators.joins import shuffle_join
from stallsight.operators.ranking import keep_latest, top_k
from stallsight.operators.search import search_all_blocks
from stallsight.workspace import materialize_with_stats

_POSITIVES_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of same-label ``positives`` per anchor and other-label ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score. Before scoring,
    each component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256

    def windows(self, positive_scores: np.ndarray) -> np.ndarray:
        """Return the min and max score allowed for a negative. The range is empty if the positive scores below 0."""
        scores = positive_scores.astype(object)
        bounds = np.column_stack(
            [-(-self.least_percent * scores // 100), self.most_percent * scores // 100]
        )
        return bounds.clip(EMPTY_SCORE, -EMPTY_SCORE).astype(np.int64)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the ``negative_id`` and both scores for each ``anchor_id``, ``positive_id`` and 1-based ``rank``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. ``is_anchor`` selects the
    anchor rows. Results are ranked by descending score, with ties broken by the smaller id. An anchor is never its own
    positive. Fewer rows are returned if too few candidates qualify, and none for empty input.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the vector's inner
    product with itself overflows 64 bits. Duplicate ids are resolved by the greatest vector, then the greatest label.
    Vectors of different lengths are compared as if the shorter were zero-padded.
    """
    prepared = materialize_with_stats(
        _prepare_embeddings(embeddings, is_anchor, mining.scale)
    )
    items = prepared.select("item_id", "label", "vector")
    anchors = materialize_with_stats(
        prepared.frame.where("is_anchor").select(
            col("item_id").alias("query_id"), "label", "vector"
        )
    )

    positive_search = _TopKSearch(
        _find_positives,
        mining,
        ["anchor_id"],
        mining.positives,
        StructType.fromDDL(_POSITIVES_SCHEMA),
    )
    positives_df = positive_search.best(
        search_all_blocks(anchors, items, positive_search)
    )
    positives_agg = collect_list(struct("positive_id", "positive_score")).alias(
        "positives"
    )
    anchor_positives_df = positives_df.groupBy(col("anchor_id").alias("query_id")).agg(
        positives_agg
    )
    queries_df = shuffle_join(anchors.frame, anchor_positives_df, ["query_id"])

    schema = StructType.fromDDL(
        f"{_POSITIVES_SCHEMA}, negative_id bigint, negative_score bigint"
    )
    negative_search = _TopKSearch(
        _find_negatives, mining, ["anchor_id", "positive_id"], mining.negatives, schema
    )
    triplets_df = negative_search.best(
        search_all_blocks(queries_df, items, negative_search)
    )
    return triplets_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class _VectorBlock(NamedTuple):
    """A block of anchors or items, with labels encoded as integers that are consistent across both sides."""

    table: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _TopKSearch:
    """Select the top ``k`` rows per ``keys`` from the output of ``find``, whose last two columns are id and score."""

    find: Callable[
        [_VectorBlock, _VectorBlock, MiningConfig], Iterator[list[np.ndarray]]
    ]
    mining: MiningConfig
    keys: list[str]
    k: int
    schema: StructType

    def __call__(self, anchors: pa.Table, items: pa.Table) -> pa.Table:
        sides = zip(
            (anchors, items), ("query_id", "item_id"), _exact_matrices(anchors, items)
        )
        blocks = (
            _VectorBlock(
                table,
                table[id_col].to_numpy(),
                index_of(table["label"], items["label"]),
                vectors,
            )
            for table, id_col, vectors in sides
        )
        schema = to_arrow_schema(self.schema)
        return pa.Table.from_batches(
            (
                pa.record_batch(columns, schema)
                for columns in self.find(*blocks, self.mining)
            ),
            schema,
        )

    def shrink(self, candidates: pa.Table) -> pa.Table:
        *_, id_col, score_col = self.schema.names
        return top_k_per_key(
            candidates,
            self.keys,
            [(score_col, "descending"), (id_col, "ascending")],
            self.k,
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        *_, id_col, score_col = self.schema.names
        return top_k(candidates, self.keys, [desc(score_col), id_col], self.k)


def _find_positives(
    anchors: _VectorBlock, items: _VectorBlock, mining: MiningConfig
) -> Iterator[list[np.ndarray]]:
    """Find each anchor's top same-label items, building one R-tree per anchor label."""
    indices_by_label = group_indices_by_value(items.labels)
    for label, anchor_indices in group_indices_by_value(anchors.labels).items():
        if label in indices_by_label:
            ids = items.ids[indices_by_label[label]]
            anchor_ids = anchors.ids[anchor_indices]
            tree = RTree(items.vectors[indices_by_label[label]], ids, kinds=ids)
            full_range = [EMPTY_SCORE, -EMPTY_SCORE]
            windows = np.broadcast_to(full_range, (len(anchor_indices), 1, 2))
            results = tree.search(
                anchors.vectors[anchor_indices], windows, mining.positives, anchor_ids
            )
            hits = np.nonzero(results.scores > EMPTY_SCORE)
            yield [anchor_ids[hits[0]], results.ids[hits], results.scores[hits]]


def _find_negatives(
    anchors: _VectorBlock, items: _VectorBlock, mining: MiningConfig
) -> Iterator[list[np.ndarray]]:
    """Find negatives for all of an anchor's positives in one tree traversal. Unused windows are empty ranges."""
    parent_indices, positives = explode_lists(anchors.table["positives"])
    ids, scores = (field.to_numpy() for field in positives.flatten())
    windows = np.tile([1, 0], (len(anchors.ids), mining.positives, 1))
    windows[
        parent_indices,
        np.arange(len(parent_indices)) - parent_indices.searchsorted(parent_indices),
    ] = mining.windows(scores)
    tree = RTree(items.vectors, items.ids, kinds=items.labels)
    results = tree.search(anchors.vectors, windows, mining.negatives, anchors.labels)
    hits = anchor_indices, window_indices, _ = np.nonzero(results.scores > EMPTY_SCORE)
    positive_indices = parent_indices.searchsorted(anchor_indices) + window_indices
    yield [
        anchors.ids[anchor_indices],
        ids[positive_indices],
        scores[positive_indices],
        results.ids[hits],
        results.scores[hits],
    ]


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This also rejects null and NaN components: a null makes the sum null, and Spark orders NaN above all numbers.
    fits_int64 = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2))
        < 2.0**63
    )
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & fits_int64
    ).select(
        col("vec_id").cast("bigint").alias("item_id"),
        "label",
        transform(scaled, lambda x: floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    has_unique_ids = (
        embeddings.groupBy("vec_id").count().where(col("count") > 1).isEmpty()
    )
    return (
        valid_df
        if has_unique_ids
        else keep_latest(valid_df, ["item_id"], ["vector", "label", "is_anchor"])
    )


def _exact_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad each table's vectors to a common dimension, using the fastest dtype that keeps inner products exact."""
    flattened = [
        (rows, values.to_numpy())
        for rows, values in (explode_lists(table["vector"]) for table in tables)
    ]
    dim = max(int(np.bincount(rows).max(initial=1)) for rows, _ in flattened)
    max_abs = max(int(np.abs(values).max(initial=0)) for _, values in flattened)
    matrices = [np.zeros((table.num_rows, dim), np.int64) for table in tables]
    for matrix, (rows, values) in zip(matrices, flattened):
        matrix[np.arange(dim) < np.bincount(rows, minlength=len(matrix))[:, None]] = (
            values
        )
    return [
        matrix.astype(np.float64 if dim * max_abs**2 < 2**53 else np.int64)
        for matrix in matrices
    ]
