"""Vector sums and means. All aggregations are computed locally within each task before any results are shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stallsight.functions.arrays import (
    to_contiguous_array,
    from_matrix,
    index_of,
    to_matrix,
)
from stallsight.operators.sweeps import LinkedBlock, block_nested_loop_join
from stallsight.workspace import SizedDataFrame

# Maximum number and total size of the partial results merged in one tree aggregation step.
FAN_IN = 64
FAN_IN_BYTES = 128 << 20
# Partial results are collected to the driver only up to this total size; larger ones are aggregated further first.
COLLECTED_BYTES = 4 << 20


def mean_vectors(
    rows: DataFrame,
    keys: Sequence[str],
    vector: str,
    tallies: Sequence[str] = (),
    factor: str | None = None,
) -> DataFrame:
    """Compute the row count (``members``), the sums of the ``tallies`` columns and the element-wise ``mean`` per key.

    If ``factor`` is given, each vector is first multiplied by that column. Each key contributes at most
    one row per Arrow batch to the shuffle, regardless of skew.
    """
    schema = _totals_schema(rows, keys, tallies)
    arrow_schema = to_arrow_schema(schema)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = to_matrix(batch["total"])
            vectors = vectors * batch[factor].to_numpy()[:, None] if factor else vectors
            yield from _sum_by_key(
                pa.table(batch), keys, vectors, arrow_schema
            ).to_batches()

    factor_cols = [factor] if factor else []
    input_df = rows.select(
        *keys,
        lit(1).alias("members"),
        *tallies,
        *factor_cols,
        col(vector).alias("total"),
    )
    return _finalize_means(input_df.mapInArrow(aggregate_batches, schema), keys)


def average_linked_vectors(
    links: DataFrame, num_queries: int, items: SizedDataFrame
) -> DataFrame:
    """Compute the count (``members``) and ``mean`` vector of the items linked to each ``query_id``.

    A regular join would copy a full vector for every link. Instead, links are shuffled as id pairs to the task that
    accumulates their query's sum, and that task streams the stored items, so sums are never shuffled.
    ``num_queries`` may be an estimate. Links to unknown items are ignored.
    """
    links, schema = links.select("query_id", "item_id"), _totals_schema(
        links, ["query_id"], ()
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_means(queries: pa.Table, blocks: Iterable[LinkedBlock]) -> pa.Table:
        return pa.table(
            compute_local_linked_means(queries, blocks).columns, schema=arrow_schema
        )

    query_ids = estimate_size_like(
        links.select("query_id").distinct(), num_queries, items
    )
    means = block_nested_loop_join(
        query_ids,
        items,
        ("query_id", "item_id"),
        compute_means,
        schema,
        links,
        "item_id",
        whole=True,
    )
    return means.withColumnRenamed("total", "mean")


def compute_local_linked_means(
    queries: pa.Table, blocks: Iterable[LinkedBlock]
) -> pa.Table:
    """Within a task, compute ``members`` and the mean ``vector`` for each ``query_id`` linked to items in ``blocks``."""
    counts = np.zeros(queries.num_rows, np.int64)
    totals = None
    for items, links in blocks:
        vectors = to_matrix(items["vector"])
        item_indices = index_of(links["item_id"], items["item_id"])
        totals = (
            np.zeros((queries.num_rows, vectors.shape[1])) if totals is None else totals
        )
        is_matched = item_indices >= 0
        query_indices = index_of(links["query_id"], queries["query_id"])[is_matched]
        item_indices = item_indices[is_matched]
        counts += np.bincount(query_indices, minlength=queries.num_rows)
        # One in-place addition per link keeps the cost independent of how many blocks a query's links span.
        order = np.lexsort((item_indices, query_indices))
        for query_idx, item_idx in zip(query_indices[order], item_indices[order]):
            totals[query_idx] += vectors[item_idx]
    totals /= np.maximum(counts, 1)[:, None]
    means = pa.table(
        {
            "query_id": queries["query_id"],
            "members": counts,
            "vector": from_matrix(totals),
        }
    )
    return means if counts.all() else means.filter(counts > 0)


def estimate_size_like(
    df: DataFrame, num_rows: int, reference: SizedDataFrame
) -> SizedDataFrame:
    """Estimate the size of ``df`` from ``num_rows`` and the average row size of ``reference``, without evaluating it."""
    return SizedDataFrame(
        df, num_rows, num_rows * reference.size // max(reference.rows, 1)
    )


def _totals_schema(
    rows: DataFrame, keys: Sequence[str], tallies: Sequence[str]
) -> StructType:
    fields = [StructField(name, rows.schema[name].dataType) for name in keys]
    fields += [StructField(name, LongType()) for name in ("members", *tallies)]
    return StructType([*fields, StructField("total", ArrayType(DoubleType()))])


def _sum_by_key(
    rows: pa.Table, keys: Sequence[str], vectors: np.ndarray, schema: pa.Schema
) -> pa.Table:
    """Sum counters and vectors per key.

    Keys are returned in order of their last occurrence, so sorted input stays sorted.
    """
    counter_cols = schema.names[len(keys) : -1]
    indexed = rows.select([*keys, *counter_cols]).append_column(
        "at", pa.array(np.arange(rows.num_rows))
    )
    aggregations = [
        ("at", "list"),
        ("at", "max"),
        *((name, "sum") for name in counter_cols),
    ]
    groups = (
        indexed.group_by(list(keys), use_threads=False)
        .aggregate(aggregations)
        .sort_by("at_max")
    )
    indices_by_group = to_contiguous_array(groups["at_list"])
    offsets = indices_by_group.offsets.to_numpy()
    row_indices = indices_by_group.values.to_numpy()
    totals = np.empty((groups.num_rows, vectors.shape[1]))
    for total, start, stop in zip(totals, offsets, offsets[1:]):
        np.add.reduce(
            vectors[row_indices[start:stop]], axis=0, dtype=np.float64, out=total
        )
    columns = [groups[name] for name in keys] + [
        groups[f"{name}_sum"] for name in counter_cols
    ]
    return pa.Table.from_arrays([*columns, from_matrix(totals)], schema=schema)


def merge_partial_sums(
    partials: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[pa.Table], np.ndarray] | None = None,
) -> DataFrame:
    """Sum the counters and the ``total`` vector per key, optionally transforming the totals with ``finalize``.

    Rows are sorted and merged batch by batch. Only the last key is buffered, as it may continue in the next batch.
    """
    arrow_schema = to_arrow_schema(partials.schema)

    def to_output_batches(totals: pa.Table) -> list[pa.RecordBatch]:
        if finalize and totals.num_rows:
            totals = pa.Table.from_arrays(
                [*totals.columns[:-1], from_matrix(finalize(totals))],
                schema=arrow_schema,
            )
        return totals.to_batches()

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = arrow_schema.empty_table()
        for batch in batches:
            if batch.num_rows:
                rows = pa.concat_tables([pending, pa.table(batch).cast(arrow_schema)])
                totals = _sum_by_key(rows, keys, to_matrix(rows["total"]), arrow_schema)
                pending = totals.slice(totals.num_rows - 1)
                yield from to_output_batches(totals.slice(0, totals.num_rows - 1))
        yield from to_output_batches(pending)

    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_batches, partials.schema)
    )


def _finalize_means(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    def divide_by_count(totals: pa.Table) -> np.ndarray:
        return to_matrix(totals["total"]) / totals["members"].to_numpy()[:, None]

    return merge_partial_sums(partials, keys, divide_by_count).withColumnRenamed(
        "total", "mean"
    )


def compute_gram_matrix(rows: DataFrame, vector: str, dim: int) -> np.ndarray:
    """Sum the outer product of each ``vector`` with itself. ``rows`` should already be materialised."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            to_matrix(batch[vector]).astype(np.float64)
            for batch in filter(len, batches)
        )
        return sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim))
        ).ravel()

    total = sum_over_partitions(
        rows.select(vector), rows.rdd.getNumPartitions(), dim**2, compute_partial_gram
    )
    return total.reshape(dim, dim)


def sum_over_partitions(
    rows: DataFrame,
    num_partitions: int,
    length: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Reduce each partition of ``rows`` to a vector of ``length`` elements with ``summarize``, and sum the results.

    Used to combine model-sized results such as gradients. Tree aggregation bounds the number of
    partial results that any process receives, and the summation order is deterministic.
    """
    schema = "part int, total binary"
    vector_bytes = 8 * max(length, 1)
    fan_in = max(2, min(FAN_IN, FAN_IN_BYTES // vector_bytes))

    def sum_partials(table: pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total.as_buffer())
                for total in table.sort_by("part")["total"]
            ),
            np.zeros(length),
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [summarize(batches).astype(np.float64).tobytes()]}
        )

    def sum_branch(table: pa.Table) -> pa.Table:
        return pa.table(
            {"part": table["branch"][:1], "total": [sum_partials(table).tobytes()]}
        )

    partials = rows.mapInArrow(summarize_partition, "total binary").withColumn(
        "part", spark_partition_id()
    )
    while num_partitions > max(1, min(fan_in, COLLECTED_BYTES // vector_bytes)):
        num_partitions = math.ceil(num_partitions / fan_in)
        branches = partials.withColumn(
            "branch", col("part") % num_partitions
        ).repartitionById(num_partitions, "branch")
        partials = branches.groupBy("branch").applyInArrow(sum_branch, schema)
    return sum_partials(partials.toArrow())
