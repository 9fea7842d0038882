"""Approximate nearest neighbour search on a stored inverted file (IVF) index. Queries probe only their nearest cells."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stallsight.functions.arrays import (
    to_contiguous_array,
    lengths_to_offsets,
    group_indices_by_value,
    to_matrix,
    explode_lists,
)
from stallsight.functions.code_scan import CodeScanner
from stallsight.functions.measures import SquaredDistance
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.selection import (
    ScoredPairs,
    merge_top_k,
    find_nearest_pairs,
    empty_pairs,
)
from stallsight.functions.vectors import array_literal
from stallsight.operators import joins
from stallsight.operators.cells import (
    centroids_as_items,
    find_nearest_cells,
    with_nearest_cells,
    train_cells_on_sample,
    with_cell,
)
from stallsight.operators.joins import lookup_join
from stallsight.operators.pair_distances import (
    compute_candidate_distances,
    compute_pair_distances,
)
from stallsight.operators.quantization import ProductQuantizer
from stallsight.operators.ranking import count_by_index, top_k
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    TileSearch,
    as_items,
    search_broadcast_queries,
)
from stallsight.operators.sweeps import (
    StoredBlocks,
    LinkedBlock,
    num_resident_groups,
    num_stored_blocks,
)
from stallsight.operators.tiles import reduce_tiles, should_broadcast_side
from stallsight.sources import files
from stallsight.sources.sinks import (
    PartitionSnapshot,
    current_version_path,
    output_exists,
    new_version,
)
from stallsight.workspace import (
    SizedDataFrame,
    create_local_df,
    materialize,
    measured,
    resolve_output_folder,
    materialize_with_stats,
    small_arrow_batches,
)

# Number of vectors, and maximum number of queries, processed by one task.
SHARD_ROWS = 28_000
MIN_QUERIES_PER_TILE = 128
# Product quantization (PQ) codes are compact enough for one task to scan this many shards.
CODE_SHARDS_PER_TILE = 16
# A quantized search re-ranks this many candidates per result by exact distance.
CANDIDATES_PER_RESULT = 3

_PROBES_PER_SQRT_CELLS = 1.3
_FILES_PER_SHARD = 8
# With at least this many queries per shard, pruning shards that have no candidates is not worth the cost.
_MIN_QUERIES_PER_SHARD = 4
# A vector shared by more than this many images is deduplicated and stored only once.
_DUPLICATE_THRESHOLD = 32
_VECTOR_SCHEMA = "image_id string, digest bigint, code binary, embedding array<float>, cell int, shard int"
_DUPLICATE_SCHEMA = "image_id string, digest bigint"


class CellSlice(NamedTuple):
    """The number of ``rows`` of a ``cell`` stored in a ``shard``."""

    cell: int
    shard: int
    rows: int


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index of vectors ordered by cell in equal-sized ``shards``, with the cells' ``centres`` and ``slices``.

    Cells can span shards, so large cells do not cause task skew. A heavily duplicated vector is stored for
    one image only, and ``copies`` lists the other images under that vector's ``digest``.
    With a ``quantizer``, each vector also has a PQ ``code``, and searches scan the codes instead of the vectors.
    """

    shards: PartitionSnapshot
    centres: SizedDataFrame
    slices: list[CellSlice]
    copies: DataFrame | None = None
    quantizer: ProductQuantizer | None = None

    @property
    def vectors(self) -> DataFrame:
        """The rows of all shards."""
        return self.shards.read()

    @classmethod
    def build(
        cls,
        index: DataFrame | SizedDataFrame,
        path: str | None = None,
        seed: int = DEFAULT_SEED,
        quantizer: ProductQuantizer | None = None,
    ) -> IvfIndex:
        """Build a query-independent index from ``image_id`` and ``embedding`` rows and write it to ``path``.

        Centroids are fitted on a sample. A single pass then assigns each row to a cell, and computes its ``code``
        if a ``quantizer`` is given and the column is missing.
        """
        index = materialize_with_stats(index)
        spark = index.frame.sparkSession
        centres, sizes = train_cells_on_sample(index, seed)
        empty_index = cls(
            PartitionSnapshot(
                spark, resolve_output_folder(spark, path), _VECTOR_SCHEMA, "shard"
            ),
            centres,
            [],
            None,
            quantizer,
        )
        rows = with_digest(index.frame)
        duplicates = find_duplicate_vectors(rows)
        rows = (
            rows
            if duplicates is None
            else lookup_join(rows, duplicates.select("image_id"), ["image_id"], "anti")
        )
        return replace(empty_index, copies=duplicates).rewrite(
            (), with_cell(empty_index.with_code(rows), centres), sizes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IvfIndex:
        """Load the current version of a stored index."""
        version_dir = current_version_path(spark, path)
        layout = json.loads(files.read_bytes(spark, f"{version_dir}/layout.json"))
        centres = spark.read.schema("cell int, centre array<float>").parquet(
            f"{version_dir}/centres"
        )
        has_duplicates = files.exists(spark, f"{version_dir}/copies")
        has_quantizer = output_exists(spark, f"{version_dir}/quantizer")
        return cls(
            PartitionSnapshot.load(spark, version_dir),
            SizedDataFrame(centres, *layout["centres"]),
            [CellSlice(*fields) for fields in layout["slices"]],
            (
                spark.read.schema(_DUPLICATE_SCHEMA).parquet(f"{version_dir}/copies")
                if has_duplicates
                else None
            ),
            (
                ProductQuantizer.load(spark, f"{version_dir}/quantizer")
                if has_quantizer
                else None
            ),
        )

    def with_code(self, rows: DataFrame) -> DataFrame:
        """Add the PQ ``code`` of each ``embedding`` if the column is missing. It is null without a quantizer."""
        if "code" in rows.columns:
            return rows
        return rows.withColumn(
            "code", self.quantizer.encode("embedding") if self.quantizer else lit(None)
        )

    def rewrite(
        self, old_shards: Collection[int], rows: DataFrame, sizes: Mapping[int, int]
    ) -> IvfIndex:
        """Write and load a new index version that replaces ``old_shards`` with shards built from ``rows``.

        ``sizes`` gives the approximate row count of each cell, in the order the cells should be stored.
        """
        spark, path = self.shards.spark, self.shards.path
        retained_slices = [
            cell_slice
            for cell_slice in self.slices
            if cell_slice.shard not in old_shards
        ]
        used_ids = {cell_slice.shard for cell_slice in retained_slices}
        num_new_shards = math.ceil(sum(sizes.values()) / SHARD_ROWS)
        new_ids = sorted(set(range(len(used_ids) + num_new_shards)) - used_ids)[
            :num_new_shards
        ]
        sharded_df = rows.withColumn(
            "shard",
            _lookup_by_position(
                new_ids, (_place(sizes, "image_id") / SHARD_ROWS).cast("int")
            ),
        )
        with small_arrow_batches(spark):
            shards = self.shards.replaced(
                old_shards,
                sharded_df.repartition("shard", col("cell") % _FILES_PER_SHARD),
            )

        slices = sorted(
            [
                *retained_slices,
                *map(
                    CellSlice._make,
                    shards.read(new_ids).groupBy("cell", "shard").count().collect(),
                ),
            ]
        )
        nonempty_cells = {cell_slice.cell: cell_slice.rows for cell_slice in slices}
        with new_version(spark, path) as version_dir:
            self.centres.frame.where(_lookup_by_cell(nonempty_cells) > 0).write.parquet(
                f"{version_dir}/centres"
            )
            if self.copies is not None:
                self.copies.write.parquet(f"{version_dir}/copies")
            if self.quantizer:
                self.quantizer.save(spark, f"{version_dir}/quantizer")
            layout = {
                "centres": [len(nonempty_cells), self.centres.size],
                "slices": slices,
            }
            files.write_bytes(
                spark, f"{version_dir}/layout.json", json.dumps(layout).encode()
            )
            shards.save(version_dir)
        return IvfIndex.load(spark, path)

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_NUM_NEIGHBORS,
        probes: int | None = None,
        others_only: bool = False,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest images for each ``query_id`` and ``vector``, with their exact ``distance``.

        ``others_only`` excludes the image with the query's own id. More ``probes`` (cells per query)
        improve recall. At least ``k + 1`` cells are probed, which guarantees a full set of results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = queries.select("query_id", "vector")
        fetch_k = k + others_only
        if not self.slices:
            schema = f"{queries.select('query_id').schema.toDDL()}, item_id string, distance double, rank int"
            return create_local_df(queries.sparkSession, [], schema)

        probes = max(
            k + 1,
            probes or math.ceil(_PROBES_PER_SQRT_CELLS * math.sqrt(self.centres.rows)),
        )
        search_fn = (
            self._in_shards if self._shared_codes is None else self._in_shared_codes
        )
        with small_arrow_batches(queries.sparkSession):
            matches, shards_df = search_fn(queries, fetch_k, probes)
        if self.copies is not None:
            matches = _expand_duplicates(
                _top_k_by_distance(matches, fetch_k), shards_df, self.copies, fetch_k
            )
        return _top_k_by_distance(
            (
                matches.where(col("query_id") != col("item_id"))
                if others_only
                else matches
            ),
            k,
        )

    @cached_property
    def _shared_codes(self) -> Broadcast | None:
        """A broadcast of the centroids and all PQ codes, reused across searches. None if unquantized or too large."""
        num_rows = sum(cell_slice.rows for cell_slice in self.slices)
        available_bytes = joins.BROADCAST_BYTES - self.centres.size
        if (
            self.quantizer is None
            or num_rows * len(self.quantizer.centroids) > available_bytes
        ):
            return None
        codes = measured(self.vectors.select("image_id", "code", "cell", "shard"))
        if codes.size > available_bytes:
            return None
        centres = centroids_as_items(self.centres).frame.toArrow().sort_by("item_id")
        return self.shards.spark.sparkContext.broadcast(
            (centres, codes.frame.toArrow().sort_by("image_id"))
        )

    def _in_shared_codes(
        self, queries: DataFrame, k: int, probes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Search like ``_in_shards``, but select candidates map-side from the broadcast codes."""
        broadcast_codes = self._shared_codes
        quantizer = self.quantizer
        num_candidates = CANDIDATES_PER_RESULT * k

        def add_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres, codes = broadcast_codes.value
            scanner = CodeScanner(
                codes["code"],
                codes["cell"].to_numpy(),
                quantizer.centroids,
                num_candidates,
            )
            for batch in filter(len, batches):
                pairs = scanner.nearest(
                    quantizer.turned(batch["vector"]),
                    find_nearest_cells(batch["vector"], centres, probes),
                )
                offsets = lengths_to_offsets(
                    np.bincount(pairs.rows, minlength=batch.num_rows)
                )
                for output_col, source_col in (
                    ("candidates", "image_id"),
                    ("shards", "shard"),
                ):
                    list_array = pa.ListArray.from_arrays(
                        offsets,
                        to_contiguous_array(codes[source_col].take(pairs.columns)),
                    )
                    batch = batch.append_column(output_col, list_array)
                yield batch

        schema = (
            f"{queries.schema.toDDL()}, candidates array<string>, shards array<int>"
        )
        candidates = materialize_with_stats(queries.mapInArrow(add_candidates, schema))
        shards_df = self.vectors
        if candidates.rows < _MIN_QUERIES_PER_SHARD * len(self.shards.folders):
            shards_df = self._asked(
                count_by_index(
                    candidates.frame.select(explode("shards").alias("shard")), "shard"
                )
            )
        return (
            compute_candidate_distances(
                candidates, as_items(shards_df, "image_id", "embedding")
            ),
            shards_df,
        )

    def _in_shards(
        self, queries: DataFrame, k: int, probes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return pairs with exact distances that include each query's top ``k``, and the rows of the probed shards."""
        probing = materialize_with_stats(
            with_nearest_cells(
                queries, "query_id", "vector", {"cells": self.centres}, probes
            )
        )
        query_counts = count_by_index(self._route(probing.frame), "shard")
        shards_df = self._asked(query_counts)
        if self.quantizer is None:
            return self._by_vectors(probing, shards_df, query_counts, k), shards_df
        candidates = self._by_codes(
            probing, shards_df, query_counts, CANDIDATES_PER_RESULT * k
        )
        return (
            compute_pair_distances(
                candidates, probing, as_items(shards_df, "image_id", "embedding")
            ),
            shards_df,
        )

    def _asked(self, query_counts: list[int]) -> DataFrame:
        return self.shards.read(
            shard for shard, count in enumerate(query_counts) if count
        )

    def _by_vectors(
        self,
        probing: SizedDataFrame,
        shards_df: DataFrame,
        query_counts: list[int],
        k: int,
    ) -> DataFrame:
        """Search the full vectors. Small query sets are broadcast; large ones are partitioned across tasks."""
        items = as_items(shards_df, "image_id", "embedding", "cell", "shard")
        search = _CellSearch.between(
            probing.frame, items.drop("shard"), k, SquaredDistance
        )
        if should_broadcast_side(probing, math.inf):
            return search_broadcast_queries(probing, items, search)
        sizes = Counter()
        for cell, shard, num_rows in self.slices:
            if shard < len(query_counts) and query_counts[shard]:
                sizes[cell] += num_rows
        return materialize(
            _search_probed_cells(probing, items.drop("shard"), sizes, search)
        )

    def _by_codes(
        self,
        probing: SizedDataFrame,
        shards_df: DataFrame,
        query_counts: list[int],
        k: int,
    ) -> DataFrame:
        """Find each query's ``k`` nearest PQ codes. Only codes and projected queries are read and shuffled."""
        shards_per_tile = CODE_SHARDS_PER_TILE
        items = as_items(
            shards_df,
            "image_id",
            "code",
            "cell",
            (col("shard") / shards_per_tile).cast("int").alias("shard"),
        )
        projected = probing.frame.withColumn("vector", self.quantizer.project("vector"))
        search = _QuantizedSearch.between(
            projected, items.drop("shard"), k, SquaredDistance
        )
        query_counts = [
            min(sum(group_counts), probing.rows)
            for group_counts in batched(query_counts, shards_per_tile)
        ]
        matches = _search_shard_tiles(
            self._route(projected, shards_per_tile),
            items,
            query_counts,
            replace(search, quantizer=self.quantizer),
        )
        return _top_k_by_distance(matches, k)

    def _route(self, probing: DataFrame, shards_per_tile: int = 1) -> DataFrame:
        """Replicate each query to every ``shard``, or group of ``shards_per_tile``, containing any of its ``cells``."""
        slices_per_cell = Counter(cell_slice.cell for cell_slice in self.slices)
        counts = [slices_per_cell[cell] for cell in range(max(slices_per_cell) + 1)]
        starts = list(accumulate(counts, initial=1))
        shard_ids = array_literal(
            (cell_slice.shard // shards_per_tile for cell_slice in self.slices), "int"
        )
        shards = transform(
            "cells",
            lambda cell: F.slice(
                shard_ids,
                _lookup_by_position(starts, cell),
                _lookup_by_position(counts, cell),
            ),
        )
        return probing.withColumn("shard", explode(array_distinct(flatten(shards))))


def with_digest(rows: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of ``embedding`` used to detect duplicate vectors."""
    return rows.withColumn("digest", xxhash64(col("embedding").cast("array<float>")))


def find_duplicate_vectors(rows: DataFrame) -> DataFrame | None:
    """Return all but the smallest ``image_id`` of each heavily duplicated ``digest``, or None if there are none."""
    digests = rows.select("image_id", "digest")
    digest_stats = digests.groupBy("digest").agg(
        F.min("image_id").alias("first_id"), F.count("*").alias("images")
    )
    frequent_digests = materialize(
        digest_stats.where(col("images") > _DUPLICATE_THRESHOLD)
    )
    if frequent_digests.isEmpty():
        return None
    duplicates = lookup_join(digests, frequent_digests, ["digest"])
    return materialize(
        duplicates.where(col("image_id") != col("first_id")).select(
            "image_id", "digest"
        )
    )


@dataclass(frozen=True)
class _CellSearch(TileSearch):
    """Searches each cell of a tile with only the queries that probe it, pruning pairs that cannot reach the top k."""

    def __call__(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        return self.across(queries, [LinkedBlock(items.sort_by("item_id"))])

    def across(self, queries: pa.Table, blocks: Iterable[LinkedBlock]) -> pa.Table:
        probe_queries, probe_cells = explode_lists(queries["cells"])
        probes_by_cell = group_indices_by_value(probe_cells.to_numpy())
        best_costs = np.full((queries.num_rows, self.k), np.inf)
        matches = [to_arrow_schema(self.schema).empty_table()]
        measure = None
        for items, _ in blocks:
            candidates = [empty_pairs(self.measure)]
            for cell, item_indices in group_indices_by_value(
                items["cell"].to_numpy()
            ).items():
                if cell in probes_by_cell:
                    query_indices = probe_queries[probes_by_cell[cell]]
                    vectors = items.select(["vector"]).take(item_indices)
                    measure = (
                        measure.meet(vectors, query_indices)
                        if measure
                        else self.measure(queries, vectors, query_indices)
                    )
                    upper_bounds = np.nextafter(best_costs[query_indices, -1], np.inf)
                    rows, columns, values = find_nearest_pairs(
                        measure, len(query_indices), self.k, ceilings=upper_bounds
                    )
                    candidates.append(
                        ScoredPairs(query_indices[rows], item_indices[columns], values)
                    )
                    costs = np.full((len(query_indices), self.k), np.inf)
                    costs[rows, np.arange(len(rows)) - np.searchsorted(rows, rows)] = (
                        values[0]
                    )
                    best_costs[query_indices] = np.sort(
                        np.hstack([best_costs[query_indices], costs])
                    )[:, : self.k]
            rows, columns, values = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*candidates)
            )
            in_top_k = values[0] <= best_costs[rows, -1]
            pairs = merge_top_k(
                [ScoredPairs(rows[in_top_k], columns[in_top_k], values[:, in_top_k])],
                self.k,
            )
            matches.append(self._matches(queries, items, pairs))
            if sum(map(len, matches)) > 2 * best_costs.size:
                matches = [self.shrink(pa.concat_tables(matches))]
        return self.shrink(pa.concat_tables(matches))


@dataclass(frozen=True)
class _QuantizedSearch(TileSearch):
    """Searches a tile of PQ codes. Queries must already be projected by the same ``quantizer``."""

    quantizer: ProductQuantizer | None = None

    def _choose(self, queries: pa.Table, items: pa.Table) -> ScoredPairs:
        scanner = CodeScanner(
            items["vector"], items["cell"].to_numpy(), self.quantizer.centroids, self.k
        )
        pairs = scanner.nearest(
            to_matrix(queries["vector"]), to_matrix(queries["cells"])
        )
        return pairs._replace(values=pairs.values.repeat(2, axis=0))


def _top_k_by_distance(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs.select("query_id", "item_id", "distance"),
        ["query_id"],
        ["distance", "item_id"],
        k,
    )


def _expand_duplicates(
    matches: DataFrame, vectors: DataFrame, copies: DataFrame, k: int
) -> DataFrame:
    """Expand each match to include its duplicates. Ties go to the smaller id, so only the first ``k`` are needed."""
    top_duplicates = top_k(copies, ["digest"], ["image_id"], k)
    duplicates_by_digest = top_duplicates.groupBy("digest").agg(
        collect_list("image_id").alias("copies")
    )
    duplicates_by_item = lookup_join(
        vectors.select(col("image_id").alias("item_id"), "digest"),
        duplicates_by_digest,
        ["digest"],
    )
    item_ids = array_append(coalesce("copies", array()), col("item_id"))
    joined_df = lookup_join(matches, duplicates_by_item, ["item_id"], "left")
    return joined_df.select(
        "query_id", explode(item_ids).alias("item_id"), "distance"
    ).distinct()


def _search_probed_cells(
    probing: SizedDataFrame,
    items: DataFrame,
    sizes: Mapping[int, int],
    search: TileSearch,
) -> DataFrame:
    """Partition queries by nearest cell, so that each task reads only the stored blocks containing cells it probes.

    Every vector is shuffled once, regardless of the number of probes. ``sizes`` gives the item count of each cell.
    """
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_items = sum(sizes.values())
    num_blocks = num_stored_blocks(
        SizedDataFrame(
            items, num_items, num_items * probing.size // max(probing.rows, 1)
        )
    )
    num_tasks = max(
        num_resident_groups(probing),
        min(parallelism, probing.rows // MIN_QUERIES_PER_TILE),
    )

    def to_block_id(position: Column) -> Column:
        return floor(position / (num_items // num_blocks + 1))

    blocks = StoredBlocks.store(
        items, "item_id", to_block_id(_place(sizes, "item_id")), num_blocks
    )
    queries_with_cell = probing.frame.withColumn("cell", col("cells")[0])
    position = _place(
        dict(enumerate(count_by_index(queries_with_cell, "cell"))), "query_id"
    )
    queries_with_task = queries_with_cell.withColumn(
        "_task", floor(position / (probing.rows // num_tasks + 1))
    ).drop("cell")

    probed_cells = queries_with_task.select(
        "_task", posexplode("cells").alias("choice", "cell")
    )
    probed_cells = probed_cells.groupBy("_task", "cell").agg(
        F.min("choice").alias("choice")
    )
    block_ids = sequence(
        to_block_id(_start(sizes)),
        to_block_id(_start(sizes) + _lookup_by_cell(sizes) - 1),
    )
    task_blocks = probed_cells.withColumn("block", explode(block_ids)).groupBy(
        "_task", "block"
    )
    # Scan the blocks containing the queries' nearest cells first, as their tight distance bounds prune most other vectors.
    scan_order = task_blocks.agg(
        (col("block") + when(F.min("choice") > 0, num_blocks).otherwise(0)).alias(
            "turn"
        )
    )
    scan_order = scan_order.where(
        ~col("block").isin(list(set(range(num_blocks)) - set(blocks.filled)))
    )
    schedules = scan_order.groupBy("_task").agg(collect_list("turn").alias("_turns"))
    return blocks.pass_by(
        queries_with_task, schedules, num_tasks, search.across, search.schema
    )


def _search_shard_tiles(
    routed_queries: DataFrame,
    items: DataFrame,
    query_counts: list[int],
    search: TileSearch,
) -> DataFrame:
    """Search each ``shard`` using as many tiles as its query count requires."""
    queries_per_core = max(
        MIN_QUERIES_PER_TILE,
        sum(query_counts) / routed_queries.sparkSession.sparkContext.defaultParallelism,
    )
    tile_counts = [
        max(math.ceil(num_queries / SHARD_ROWS), round(num_queries / queries_per_core))
        for num_queries in query_counts
    ]
    first_tile = _lookup_by_position(accumulate(tile_counts, initial=0), "shard")
    num_tiles = _lookup_by_position(tile_counts, "shard")
    tiled_queries = routed_queries.withColumn(
        "tile", first_tile + pmod(xxhash64("query_id"), num_tiles)
    )
    tiled_items = items.withColumn(
        "tile", explode(sequence(first_tile, first_tile + num_tiles - 1))
    )
    return reduce_tiles(
        tiled_queries, tiled_items, max(sum(tile_counts), 1), search, search.schema
    )


def _start(sizes: Mapping[int, int]) -> Column:
    return _lookup_by_cell(dict(zip(sizes, accumulate(sizes.values(), initial=0))))


def _place(sizes: Mapping[int, int], key: str) -> Column:
    """Approximate a row's global position as its cell's start offset plus the hash of ``key`` modulo the cell size."""
    return _start(sizes) + pmod(xxhash64(key), _lookup_by_cell(sizes))


def _lookup_by_position(values: Iterable[int], position: Column | str) -> Column:
    return get(array_literal(values, "bigint"), position)


def _lookup_by_cell(values: Mapping[int, int]) -> Column:
    return _lookup_by_position(
        (values.get(cell, 0) for cell in range(max(values, default=0) + 1)), "cell"
    )
