"""Prune a nearest-neighbor search to a few candidate items per query before shuffling any full vectors.

In a block nested loop join, every query group scans all items. Here the scan reads only compact codes, computed once
per row. Their distance bounds prune nearly all but the nearest items, so the number of full-vector comparisons is
linear. Vectors are packed into bytes for those comparisons in the same pass that encodes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stallsight.functions.arrays import top_k_per_row, index_of, to_matrix
from stallsight.functions.memory import release_memory
from stallsight.functions.packed import pack_vectors, packed_squared_distances
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.sketches import (
    DistanceBounds,
    VectorEncoder,
    order_by_locality,
    find_candidate_pairs,
)
from stallsight.operators import tiles
from stallsight.operators.joins import lookup_join, shuffle_join
from stallsight.operators.sweeps import LinkedBlock, block_nested_loop_join
from stallsight.workspace import (
    SizedDataFrame,
    materialize,
    measured,
    materialize_with_stats,
)

# Encoding is only worth its cost above these query and item counts, and for dimensions in this range.
MIN_QUERIES = 32_768
MIN_ITEMS = 100_000
QUANTIZABLE_DIMENSIONS = range(256, 4097)
# Approximate number of rows sampled from each side to fit the encoder's projection directions.
SAMPLE_ROWS = 2048
# Shortlist capacity beyond the k nearest items. A query that needs more gets no shortlist.
EXTRA_CANDIDATES = 40

# Approximate limit on the total number of candidates across a task's shortlists.
_CANDIDATES_PER_TASK = 1 << 21
_ENCODE_BATCH_SIZE = 128
# A task scans its first items in chunks that grow by this factor, as each chunk tightens the thresholds for the next.
_GROWTH_FACTOR = 2
# Re-sort the shortlists once new candidates reach this fraction of their size.
_UPDATE_FRACTION = 0.2


class Shortlists(NamedTuple):
    """Candidate ``pairs`` with their exact ``distance``, and the ``crowded`` queries whose shortlists overflowed."""

    pairs: DataFrame
    crowded: DataFrame


def build_shortlists(
    queries: SizedDataFrame,
    items: SizedDataFrame,
    k: int,
    margin: float,
    schema: StructType,
) -> Shortlists | None:
    """Find a small candidate set per query that covers its ``k`` nearest items and any within ``margin`` of them.

    Returns:
        Pairs with the columns from both sides that appear in ``schema``. A query with too many near-tied items has
        no pairs and is reported in ``crowded`` instead. ``None`` if the vectors are unsuitable for encoding.
    """
    samples = [_sample_vectors(side) for side in (queries, items)]
    if (
        any(sample is None for sample in samples)
        or samples[0].shape[1] != samples[1].shape[1]
    ):
        return None
    encoder = VectorEncoder.fit(*samples)
    spark = queries.frame.sparkSession
    schema = StructType([*schema, StructField("crowded", BooleanType())])
    rows_per_task = min(
        queries.rows / spark.sparkContext.defaultParallelism,
        _CANDIDATES_PER_TASK / (k + EXTRA_CANDIDATES),
    )
    visitor = _ShortlistSearch(
        encoder, k, k + EXTRA_CANDIDATES, margin, to_arrow_schema(schema)
    )
    encoded, packed = zip(
        *(_encode_vectors(side, encoder, schema.names) for side in (queries, items))
    )
    task_rows = (math.ceil(rows_per_task), math.inf)
    candidates = materialize_with_stats(
        block_nested_loop_join(
            *encoded,
            ("query_id", "item_id"),
            visitor,
            schema,
            task_rows=task_rows,
            whole=True,
        )
    )
    pairs = _with_exact_distances(
        candidates.frame.where(~col("crowded")).drop("crowded"),
        candidates.rows,
        *packed,
        len(encoder.centre),
    )
    return Shortlists(pairs, candidates.frame.where("crowded").select("query_id"))


def _sample_vectors(side: SizedDataFrame) -> np.ndarray | None:
    sample_df = side.frame.select("vector").sample(
        min(SAMPLE_ROWS / side.rows, 1.0), DEFAULT_SEED
    )
    vectors = sample_df.where(
        size("vector").between(QUANTIZABLE_DIMENSIONS[0], QUANTIZABLE_DIMENSIONS[-1])
    ).toArrow()["vector"]
    matrix = to_matrix(vectors) if len(vectors) else None
    return (
        matrix
        if matrix is not None and (np.abs(matrix) <= np.finfo(np.float32).max).all()
        else None
    )


def _encode_vectors(
    side: SizedDataFrame, encoder: VectorEncoder, output_columns: list[str]
) -> tuple[SizedDataFrame, SizedDataFrame]:
    """Return two views of the rows: one with their ``_code`` and one with their ``_packed`` vector."""
    passthrough_columns = [
        name for name in side.frame.columns if name in (*output_columns, "owner")
    ]
    binary_fields = (StructField(name, BinaryType()) for name in ("_code", "_packed"))
    schema = StructType(
        [*(side.frame.schema[name] for name in passthrough_columns), *binary_fields]
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ENCODE_BATCH_SIZE):
                chunk = batch.slice(start, _ENCODE_BATCH_SIZE)
                vectors = to_matrix(chunk["vector"])
                encoded_chunk = chunk.select(passthrough_columns).append_column(
                    "_code", encoder.encode(vectors)
                )
                yield encoded_chunk.append_column("_packed", pack_vectors(vectors))
        release_memory()

    encoded = materialize_with_stats(
        side.frame.select(*passthrough_columns, "vector").mapInArrow(
            encode_batches, schema
        )
    )
    packed = SizedDataFrame(
        encoded.frame.drop("_code"),
        encoded.rows,
        encoded.size - encoded.rows * encoder.code_bytes,
    )
    return measured(encoded.frame.drop("_packed")), packed


def _with_exact_distances(
    pairs: DataFrame,
    count: int,
    queries: SizedDataFrame,
    items: SizedDataFrame,
    length: int,
) -> DataFrame:
    """Add ``distance`` to roughly ``count`` pairs. Shortlists are small, so partitioning by query causes no skew."""
    estimated_bytes = count * sum(side.size / side.rows for side in (queries, items))
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        cores * (int(estimated_bytes / tiles.BLOCK_BYTES) // cores + 1), tiles.MAX_TASKS
    )
    pairs_with_items = lookup_join(
        pairs, items.select("item_id", "_packed"), ["item_id"]
    )
    query_vectors = queries.frame.select("query_id", col("_packed").alias("_own"))
    joined = shuffle_join(
        *(
            side.repartition(num_tasks, "query_id")
            for side in (pairs_with_items, query_vectors)
        ),
        ["query_id"],
    )
    pair_columns = pairs.columns
    schema = StructType([*pairs.schema, StructField("distance", DoubleType())])

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = packed_squared_distances(
                batch["_own"], batch["_packed"], length
            )
            yield batch.select(pair_columns).append_column(
                "distance", pa.array(distances)
            )

    return materialize(joined.mapInArrow(compute_distances, schema))


@dataclass(frozen=True)
class _ShortlistSearch:
    """Scans item blocks, keeping up to ``places`` candidates per query with the smallest distance lower bounds."""

    coder: VectorEncoder
    k: int
    places: int
    margin: float
    schema: pa.Schema

    def __call__(
        self, queries: pa.Table, linked_blocks: Iterable[LinkedBlock]
    ) -> pa.Table:
        query_codes = self.coder.decode(queries["_code"])
        order = order_by_locality(query_codes.sketches)
        query_codes, queries = query_codes.take(order), queries.drop_columns(
            "_code"
        ).take(order)
        item_columns = [
            name for name in self.schema.names[:-1] if name not in queries.column_names
        ]
        # Items beyond a query's search radius cannot match. Its shortlist is complete up to its overflow distance.
        radius = np.full(queries.num_rows, np.inf)
        overflow_distance = np.where(query_codes.usable, np.inf, -np.inf)
        candidate_tables, num_scanned = [], 0
        for block, _ in linked_blocks:
            item_codes, start = self.coder.decode(block["_code"]), 0
            if not item_codes.usable.all():
                overflow_distance[:] = -np.inf
            has_owners = (
                "owner" in queries.column_names and "owner" in block.column_names
            )
            owners = (
                [index_of(side["owner"], block["owner"]) for side in (queries, block)]
                if has_owners
                else None
            )
            while start < block.num_rows:
                stop = min(
                    start + max(_GROWTH_FACTOR * num_scanned, 4 * self.k),
                    block.num_rows,
                )
                chunks = find_candidate_pairs(
                    query_codes,
                    item_codes.take(slice(start, stop)),
                    np.minimum(radius, overflow_distance),
                )
                pairs = self._gather(
                    (chunk._replace(columns=chunk.columns + start) for chunk in chunks),
                    owners,
                )
                bounds = {"_row": pairs.rows, "_low": pairs.low, "_high": pairs.high}
                candidate_tables.append(
                    pa.table(
                        bounds
                        | {
                            name: block[name].take(pairs.columns)
                            for name in item_columns
                        }
                    )
                )
                if len(candidate_tables) == 1 or sum(
                    map(len, candidate_tables[1:])
                ) >= _UPDATE_FRACTION * len(candidate_tables[0]):
                    candidate_tables = [
                        self._tighten(
                            pa.concat_tables(candidate_tables),
                            radius,
                            overflow_distance,
                        )
                    ]
                start, num_scanned = stop, num_scanned + stop - start

        candidates, has_overflowed = (
            self._tighten(
                pa.concat_tables(candidate_tables), radius, overflow_distance
            ),
            overflow_distance < radius,
        )
        candidates = candidates.filter(~has_overflowed[candidates["_row"].to_numpy()])
        overflowed_queries = pa.table({"_row": np.flatnonzero(has_overflowed)})
        candidates = pa.concat_tables(
            [candidates, overflowed_queries], promote_options="default"
        )
        queries = queries.append_column("crowded", pa.array(has_overflowed)).take(
            candidates["_row"]
        )
        return pa.table(
            {
                name: (candidates if name in item_columns else queries)[name]
                for name in self.schema.names
            }
        )

    def _gather(
        self, chunks: Iterable[DistanceBounds], owners: list[np.ndarray] | None
    ) -> DistanceBounds:
        """Collect pairs with different owners, pruning to the shortlist capacity whenever the buffer fills up."""
        buffer = [DistanceBounds(*np.empty((2, 0), np.intp), *np.empty((2, 0)))]
        count = 0
        max_buffered = _CANDIDATES_PER_TASK // 2
        for chunk in chunks:
            buffer.append(
                chunk.take(owners[0][chunk.rows] != owners[1][chunk.columns])
                if owners
                else chunk
            )
            count += len(buffer[-1].rows)
            if count > max_buffered:
                pairs = DistanceBounds(*map(np.concatenate, zip(*buffer)))
                buffer = [
                    pairs.take(
                        top_k_per_row(pairs.rows, pairs.low, pairs.columns, self.places)
                    )
                ]
                count = 0
        return DistanceBounds(*map(np.concatenate, zip(*buffer)))

    def _tighten(
        self, candidates: pa.Table, radius: np.ndarray, overflow_distance: np.ndarray
    ) -> pa.Table:
        """Tighten ``radius`` and ``overflow_distance`` in place and return the candidates within both."""
        rows, lower, upper = (
            candidates[name].to_numpy() for name in ("_row", "_low", "_high")
        )
        order = np.argsort(lower)
        order = order[
            np.argsort(
                rows[order].astype(np.min_scalar_type(len(radius))), kind="stable"
            )
        ]
        rows = rows[order]
        lower = lower[order]
        upper = upper[order]
        counts = np.bincount(rows, minlength=len(radius))
        ranks = np.arange(len(rows)) - (counts.cumsum() - counts)[rows]
        kth_upper_bound = np.where(counts >= self.k, -np.inf, np.inf)
        np.maximum.at(kth_upper_bound, rows[ranks < self.k], upper[ranks < self.k])
        np.minimum(radius, kth_upper_bound + self.margin, out=radius)
        np.minimum.at(
            overflow_distance,
            rows[ranks == self.places - 1],
            lower[ranks == self.places - 1],
        )
        return candidates.take(order[(ranks < self.places) & (lower < radius[rows])])
