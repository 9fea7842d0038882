"""Exact top-k search for many queries over a large table of items.

Queries and items are partitioned into tiles. Each tile prunes its pairs with one matrix product, computes exact
costs only for the remaining candidates, and emits at most ``k`` rows per query.
With every join strategy, shuffle size grows only linearly with the size of both inputs.
A distance search between two large inputs is first pruned to shortlists, using bounds that never drop a true match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol, TypeVar, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    posexplode,
    rint,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stallsight.functions.arrays import top_k_per_key, index_of
from stallsight.functions.measures import Measure, SquaredDistance
from stallsight.functions.memory import release_memory
from stallsight.functions.selection import (
    ScoredPairs,
    ExclusionFn,
    find_nearest_pairs,
    empty_pairs,
)
from stallsight.functions.vectors import (
    EMBEDDING_LENGTH,
    array_literal,
    squared_distance,
)
from stallsight.operators import shortlists, sweeps
from stallsight.operators.joins import semi_join
from stallsight.operators.ranking import top_k
from stallsight.operators.sweeps import LinkedBlock, block_nested_loop_join
from stallsight.operators.tiles import (
    TileGrid,
    block_id_for,
    num_blocks_for,
    group_by_tile,
    reduce_tiles,
    broadcast_search,
    should_broadcast_side,
)
from stallsight.workspace import (
    SizedDataFrame,
    materialize,
    materialize_with_stats,
    small_arrow_batches,
)

DEFAULT_NUM_NEIGHBORS = 5

# Recompute the running top-k once buffered candidates reach this fraction of its size.
_UPDATE_FRACTION = 0.1
_ROUNDING_TOLERANCE = 4 * np.finfo(np.float64).eps

Table = TypeVar("Table", DataFrame, SizedDataFrame)

# Columns that control the comparison. All other query and item columns are passed through to the matches.
_CONTROL_COLUMNS = frozenset(
    {"vector", "terms", "owner", "cell", "cells", "barred_id", "tile"}
)


class BlockSearch(Protocol):
    """Finds the top matches between a query block and an item block, returned as rows of ``schema``."""

    schema: StructType

    def __call__(self, queries: pa.Table, items: pa.Table) -> pa.Table: ...

    def shrink(self, candidates: pa.Table) -> pa.Table:
        """Prune candidates from several item blocks to those that can still be in the final result."""


@runtime_checkable
class IncrementalSearch(BlockSearch, Protocol):
    """A search that uses results from earlier item blocks to prune later ones."""

    def across(self, queries: pa.Table, meetings: Iterable[LinkedBlock]) -> pa.Table:
        """Return the top matches for one query block across all item blocks in ``meetings``."""


def as_queries(
    df: Table, id_col: str, vector: Column | str, *extra_cols: Column | str
) -> Table:
    """Select the id and vector columns as ``query_id`` and ``vector``, along with ``extra_cols``."""
    return df.select(col(id_col).alias("query_id"), _as_vector(vector), *extra_cols)


def as_items(
    df: Table, id_col: str, vector: Column | str, *extra_cols: Column | str
) -> Table:
    """Select the id and vector columns as ``item_id`` and ``vector``, along with ``extra_cols``."""
    return df.select(col(id_col).alias("item_id"), _as_vector(vector), *extra_cols)


def _as_vector(vector: Column | str) -> Column:
    return (col(vector) if isinstance(vector, str) else vector).alias("vector")


def rename_match_ids(
    matches: DataFrame, query_col: str, item_col: str, *extra_cols: str
) -> DataFrame:
    """Rename ``query_id`` and ``item_id`` in a search result, keeping ``rank`` and ``extra_cols``."""
    return matches.select(
        col("query_id").alias(query_col),
        "rank",
        col("item_id").alias(item_col),
        *extra_cols,
    )


def find_top_matches(
    queries: DataFrame | SizedDataFrame,
    items: DataFrame | SizedDataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    measure: type[Measure] = SquaredDistance,
    *,
    decimals: int | None = None,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Find the top ``k`` items for each query, breaking ties by ascending ``item_id``.

    Args:
        queries: one row per ``query_id``, with the columns that the measure compares.
        items: one row per ``item_id``, with the columns that the measure compares. If both sides
            have an ``owner`` column, pairs with the same owner are excluded.
        k: maximum number of matches per query.
        measure: the measure used to score pairs.
        decimals: if set, costs that are equal when rounded to this many decimals are ties.
        barred: ``query_id, item_id`` pairs to exclude before selecting the top ``k``.

    Returns:
        The ids and passthrough columns of both sides, the measure's outputs and a 1-based ``rank``.
    """
    query_df, item_df = (
        side.frame if isinstance(side, SizedDataFrame) else side
        for side in (queries, items)
    )
    search = TileSearch.between(query_df, item_df, k, measure, decimals)
    with small_arrow_batches(query_df.sparkSession):
        if (
            measure is SquaredDistance
            and barred is None
            and (queries := materialize_with_stats(queries)).rows
            > shortlists.MIN_QUERIES
        ):
            if (items := materialize_with_stats(items)).rows > shortlists.MIN_ITEMS:
                return search.merge(_search_shortlists(queries, items, search))
        return search.merge(search_all_blocks(queries, items, search, barred))


def _search_shortlists(
    queries: SizedDataFrame, items: SizedDataFrame, search: TileSearch
) -> DataFrame:
    """Score only shortlisted pairs, falling back to an exhaustive search for queries without a shortlist."""
    passthrough_cols = search.query_columns + search.item_columns
    schema = StructType([search.schema[name] for name in passthrough_cols])
    shortlist_result = shortlists.build_shortlists(
        queries, items, search.k, search.margin, schema
    )
    if shortlist_result is None:
        return search_all_blocks(queries, items, search)
    (pairs, fallback_ids), cost = shortlist_result, col("distance")
    if search.decimals is not None:
        cost = rint(cost * 10.0**search.decimals) / 10.0**search.decimals
    candidates = pairs.select(*passthrough_cols, cost.alias("_cost"), "distance")
    if fallback_ids.isEmpty():
        return candidates
    return candidates.unionByName(
        search_all_blocks(
            semi_join(queries.frame, fallback_ids, ["query_id"]), items, search
        )
    )


def search_all_blocks(
    queries: DataFrame | SizedDataFrame,
    items: DataFrame | SizedDataFrame,
    search: BlockSearch,
    barred: DataFrame | None = None,
    task_rows: tuple[float, float] = (math.inf, math.inf),
) -> DataFrame:
    """Compare every ``query_id`` with every ``item_id`` and return the top candidates from each task.

    A side known to be small is broadcast, and medium-sized inputs are joined in tiles. Larger inputs use a block
    nested loop join over stored items, with ``task_rows`` as the approximate limit on queries and items per task.
    The excluded pairs in ``barred`` are co-located with their queries.
    """
    queries = materialize_with_stats(queries)
    barred = (
        None if barred is None else _exclusions_as_query_rows(barred, queries.frame)
    )
    # Assume items without size statistics are large, so a small query set can skip materializing them.
    item_df, item_size = (
        (items.frame, items.size)
        if isinstance(items, SizedDataFrame)
        else (items, math.inf)
    )
    if should_broadcast_side(queries, item_size) and should_broadcast_side(
        query_side := _with_relevant_exclusions(queries, barred), item_size
    ):
        return search_broadcast_queries(query_side, item_df, search)
    items = materialize_with_stats(items)
    if should_broadcast_side(items, queries.size):
        return _search_broadcast_items(queries, items, search, barred)

    is_incremental = isinstance(search, IncrementalSearch)
    is_large = max(queries.size, items.size) > sweeps.RESIDENT_BYTES
    if min(num_blocks_for(queries), num_blocks_for(items)) > 1 or (
        is_incremental and is_large
    ):
        search_fn = (
            search.across
            if is_incremental
            else partial(_search_blocks_incrementally, search)
        )
        candidates = block_nested_loop_join(
            queries,
            items,
            ("query_id", "item_id"),
            search_fn,
            search.schema,
            barred,
            "barred_id",
            task_rows,
        )
        with small_arrow_batches(candidates.sparkSession):
            return materialize(candidates)
    grid = TileGrid.fit(queries, items)
    tiled_queries = grid.left(queries.frame, "query_id")
    if barred is not None:
        tiled_queries = tiled_queries.unionByName(
            grid.links(barred, "query_id", "barred_id"), allowMissingColumns=True
        )
    return reduce_tiles(
        tiled_queries,
        grid.right(items.frame, "item_id"),
        grid.tiles,
        search,
        search.schema,
    )


def _search_blocks_incrementally(
    search: BlockSearch, queries: pa.Table, meetings: Iterable[LinkedBlock]
) -> pa.Table:
    candidates = to_arrow_schema(search.schema).empty_table()
    for items, exclusions in meetings:
        query_side = pa.concat_tables([queries, exclusions]) if exclusions else queries
        candidates = search.shrink(
            pa.concat_tables([candidates, search(query_side, items)])
        )
    return candidates


def get_cost_thresholds(
    queries: pa.Table, candidates: pa.Table, cost_col: str, k: int
) -> np.ndarray:
    """Return the highest cost in each query's current top ``k``, or infinity if it has fewer candidates."""
    query_indices = index_of(candidates["query_id"], queries["query_id"])
    max_costs = np.full(queries.num_rows, -np.inf)
    np.maximum.at(max_costs, query_indices, candidates[cost_col].to_numpy())
    return np.where(
        np.bincount(query_indices, minlength=queries.num_rows) >= k, max_costs, np.inf
    )


def _exclusions_as_query_rows(barred: DataFrame, queries: DataFrame) -> DataFrame:
    """Encode excluded pairs as extra query rows. Spark transfers empty arrays to Python much faster than null ones."""
    array_fields = (
        field for field in queries.schema if isinstance(field.dataType, ArrayType)
    )
    empty_arrays = (
        array().cast(field.dataType.simpleString()).alias(field.name)
        for field in array_fields
    )
    return barred.select("query_id", col("item_id").alias("barred_id"), *empty_arrays)


def _with_relevant_exclusions(
    queries: SizedDataFrame, barred: DataFrame | None
) -> SizedDataFrame:
    """Union a small query set with its excluded pairs, which count toward its size but not its row count."""
    if barred is None:
        return queries
    exclusions = barred.join(
        broadcast(queries.frame.select("query_id")), "query_id", "semi"
    )
    return replace(
        materialize_with_stats(
            queries.frame.unionByName(exclusions, allowMissingColumns=True)
        ),
        rows=queries.rows,
    )


def _search_broadcast_items(
    queries: SizedDataFrame,
    items: SizedDataFrame,
    search: BlockSearch,
    barred: DataFrame | None,
) -> DataFrame:
    """Broadcast and search a small item set. Queries are shuffled only to co-locate them with excluded pairs."""
    if barred is None or not items.rows:
        return broadcast_search(
            items,
            queries.frame,
            lambda item_block, query_block: search(query_block, item_block),
            search.schema,
        )
    broadcast_items = items.frame.sparkSession.sparkContext.broadcast(
        items.frame.toArrow().combine_chunks()
    )
    num_blocks = TileGrid.fit(queries, items).tiles
    query_side = queries.frame.unionByName(barred, allowMissingColumns=True)
    grouped = group_by_tile(
        query_side.withColumn("tile", block_id_for("query_id", num_blocks)), num_blocks
    )
    return grouped.applyInArrow(
        lambda query_block: search(query_block, broadcast_items.value), search.schema
    )


def search_broadcast_queries(
    queries: SizedDataFrame, items: DataFrame, search: BlockSearch
) -> DataFrame:
    """Broadcast a small query set and search the items without shuffling them.

    A ``TileSearch`` reads each partition in chunks of bounded size, regardless of the session's Arrow batch size.
    Each task prepares the queries once and emits a single set of candidates.
    """
    if not isinstance(search, TileSearch):
        return broadcast_search(queries, items, search, search.schema)
    query_table = queries.frame.toArrow()
    exclusions = None
    chunk_bytes = sweeps.STORED_BLOCK_BYTES
    if "barred_id" in query_table.column_names:
        query_table, exclusions = (
            query_table.filter(query_table["barred_id"].is_null()),
            query_table.select(["query_id", "barred_id"]).drop_null(),
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        (query_table.combine_chunks(), exclusions)
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in filter(len, batches):
            step = math.ceil(batch.num_rows / (batch.nbytes // chunk_bytes + 1))
            yield from (
                pa.table(batch.slice(start, step)).sort_by("item_id")
                for start in range(0, len(batch), step)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block, excluded_pairs = broadcast_queries.value
        yield from search.across(
            query_block,
            (
                LinkedBlock(chunk, excluded_pairs)
                for chunk in iter_chunks(batches)
                if query_block
            ),
        ).to_batches()
        release_memory()

    return items.mapInArrow(search_partition, search.schema)


def find_nearest_to_vector(
    index: DataFrame,
    vector: Sequence[float],
    k: int = DEFAULT_NUM_NEIGHBORS,
    length: int = EMBEDDING_LENGTH,
) -> DataFrame:
    """Return the ``k`` images nearest to ``vector``, using a single scan of the index."""
    if len(vector) != length:
        raise ValueError(
            f"the query vector has {len(vector)} values but the index holds vectors of {length}"
        )
    if not all(value is not None and math.isfinite(value) for value in vector):
        raise ValueError("the query vector must hold finite numbers only")
    query_vector = array_literal(map(float, vector), "double")
    distances = index.select(
        squared_distance(col("embedding"), query_vector).alias("distance"), "image_id"
    )
    nearest = distances.orderBy("distance", "image_id").limit(k)
    ordered = nearest.agg(
        sort_array(collect_list(struct("distance", "image_id"))).alias("matches")
    )
    numbered = ordered.select(posexplode("matches").alias("place", "match"))
    return numbered.select(
        (col("place") + 1).alias("rank"), "match.image_id", "match.distance"
    )


@dataclass(frozen=True)
class TileSearch:
    """Runs a top-k search within each tile and merges the results across tiles."""

    k: int
    measure: type[Measure]
    decimals: int | None
    query_columns: list[str]
    item_columns: list[str]
    schema: StructType

    @classmethod
    def between(
        cls,
        queries: DataFrame,
        items: DataFrame,
        k: int,
        measure: type[Measure],
        decimals: int | None = None,
    ) -> TileSearch:
        """Create a search whose output schema includes the passthrough columns of both inputs."""
        if k < 1:
            raise ValueError("k must be at least 1")
        query_fields, item_fields = (
            [
                StructField(field.name, field.dataType)
                for field in side.schema
                if field.name not in _CONTROL_COLUMNS
            ]
            for side in (queries, items)
        )
        output_fields = [
            StructField(name, DoubleType()) for name in ("_cost", *measure.outputs)
        ]
        column_names = (
            [field.name for field in fields] for fields in (query_fields, item_fields)
        )
        return cls(
            k,
            measure,
            decimals,
            *column_names,
            StructType(query_fields + item_fields + output_fields),
        )

    @property
    def margin(self) -> float:
        """Tie tolerance: costs that differ by more than this cannot be equal after rounding."""
        return 0.0 if self.decimals is None else 2 * 10.0**-self.decimals

    def __call__(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item_id")
        return self._matches(queries, items, self._choose(queries, items))

    def across(self, queries: pa.Table, meetings: Iterable[LinkedBlock]) -> pa.Table:
        """Search all item blocks, preparing queries once and pruning items that cannot tie or beat the top ``k``."""
        candidates = [to_arrow_schema(self.schema).empty_table()]
        measure = None
        thresholds = None
        for items, exclusions in meetings:
            measure = measure.meet(items) if measure else self.measure(queries, items)
            exclusion_filter = _build_exclusion_filter(
                queries, items, exclusions or None
            )
            pairs = find_nearest_pairs(
                measure,
                queries.num_rows,
                self.k,
                self.decimals,
                exclusion_filter,
                thresholds,
            )
            candidates.append(self._matches(queries, items, pairs))
            if sum(map(len, candidates[1:])) >= _UPDATE_FRACTION * len(candidates[0]):
                candidates = [self.shrink(pa.concat_tables(candidates))]
                tie_bounds = (
                    get_cost_thresholds(queries, candidates[0], "_cost", self.k)
                    + self.margin
                )
                thresholds = np.minimum(
                    np.nextafter(
                        tie_bounds + _ROUNDING_TOLERANCE * np.abs(tie_bounds), np.inf
                    ),
                    self.measure.ceiling,
                )
        return self.shrink(pa.concat_tables(candidates))

    def _matches(
        self, queries: pa.Table, items: pa.Table, pairs: ScoredPairs
    ) -> pa.Table:
        query_indices, item_indices, values = pairs
        query_rows = queries.select(self.query_columns).take(query_indices)
        item_rows = items.select(self.item_columns).take(item_indices)
        return pa.Table.from_arrays(
            [*query_rows.columns, *item_rows.columns, *values],
            schema=to_arrow_schema(self.schema),
        )

    def _choose(self, queries: pa.Table, items: pa.Table) -> ScoredPairs:
        query_indices = np.arange(queries.num_rows)
        exclusions = None
        if "barred_id" in queries.column_names:
            is_query = queries["barred_id"].is_null()
            exclusions = queries.select(["query_id", "barred_id"]).drop_null()
            query_indices = query_indices[is_query.to_numpy()]
            queries = queries.filter(is_query)
        if not queries.num_rows:
            return empty_pairs(self.measure)
        exclusion_filter = _build_exclusion_filter(queries, items, exclusions)
        pairs = find_nearest_pairs(
            self.measure(queries, items),
            queries.num_rows,
            self.k,
            self.decimals,
            exclusion_filter,
        )
        return pairs._replace(rows=query_indices[pairs.rows])

    def shrink(self, candidates: pa.Table) -> pa.Table:
        return top_k_per_key(
            candidates,
            ["query_id"],
            [("_cost", "ascending"), ("item_id", "ascending")],
            self.k,
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        """Keep the top ``k`` candidates per query across all tiles."""
        return top_k(candidates, ["query_id"], ["_cost", "item_id"], self.k)

    def merge(self, candidates: DataFrame) -> DataFrame:
        """Return the final top ``k`` matches per query, without the internal ``_cost`` column."""
        return self.best(candidates).drop("_cost")


def _build_exclusion_filter(
    queries: pa.Table, items: pa.Table, barred: pa.Table | None
) -> ExclusionFn:
    """Build a function that masks a tile's excluded and same-owner pairs by setting their lower bounds to infinity."""
    excluded_rows = excluded_columns = np.empty(0, dtype=np.intp)
    if barred is not None:
        excluded_rows = index_of(barred["query_id"], queries["query_id"])
        excluded_columns = index_of(barred["barred_id"], items["item_id"])
        order = np.argsort(excluded_rows)
        order = order[excluded_columns[order] >= 0]
        excluded_rows, excluded_columns = excluded_rows[order], excluded_columns[order]
    has_owners = "owner" in queries.column_names and "owner" in items.column_names
    owners = (
        [index_of(side["owner"], items["owner"]) for side in (queries, items)]
        if has_owners
        else None
    )

    def mask_excluded_pairs(lower_bounds: np.ndarray, rows: slice) -> None:
        pair_slice = slice(*np.searchsorted(excluded_rows, (rows.start, rows.stop)))
        lower_bounds[
            excluded_rows[pair_slice] - rows.start, excluded_columns[pair_slice]
        ] = np.inf
        if owners:
            owner_rows = np.flatnonzero(owners[0][rows] >= 0)
            same_owner = np.flatnonzero(owners[0][rows][owner_rows, None] == owners[1])
            lower_bounds[
                owner_rows[same_owner // lower_bounds.shape[1]],
                same_owner % lower_bounds.shape[1],
            ] = np.inf

    return mask_excluded_pairs
