"""Block-matrix partitioning for joining two large tables in tiles of bounded size.

Each side is hash-partitioned into blocks by its unique id, so skewed values in the data cannot
skew tile sizes. Each tile is reduced within its task and only the result is shuffled downstream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.operators import joins
from stallsight.workspace import SizedDataFrame

# Upper bounds on either side of a tile.
BLOCK_BYTES = 112 << 20
BLOCK_ROWS = 32_768
# Tiles with fewer pairs than this are not split further just to increase parallelism.
MIN_TILE_PAIRS = 100_000
# Above this many tiles, a task processes several tiles sequentially.
MAX_TASKS = 200_000

_BROADCAST_LIMIT_MULTIPLIER = 3


@dataclass(frozen=True)
class TileGrid:
    """The number of blocks that the left and right tables are partitioned into."""

    left_blocks: int
    right_blocks: int

    @classmethod
    def fit(cls, left: SizedDataFrame, right: SizedDataFrame) -> TileGrid:
        """Choose a grid whose tiles fit in memory and fill whole task waves, shaped to minimise tile size."""
        min_left = num_blocks_for(left)
        min_right = num_blocks_for(right)
        parallelism = left.frame.sparkSession.sparkContext.defaultParallelism
        full_wave_tiles = parallelism * math.ceil(min_left * min_right / parallelism)
        num_tiles = max(
            min_left * min_right,
            min(full_wave_tiles, left.rows * right.rows // MIN_TILE_PAIRS),
        )
        grids = (
            cls(num_tiles // blocks, blocks)
            for blocks in range(min_right, num_tiles // min_left + 1)
        )
        return min(
            grids,
            key=lambda grid: left.size / grid.left_blocks
            + right.size / grid.right_blocks,
        )

    @property
    def tiles(self) -> int:
        return self.left_blocks * self.right_blocks

    def left(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each left row to every tile of its block."""
        first_tile = block_id_for(key, self.left_blocks) * self.right_blocks
        return rows.withColumn(
            "tile", explode(sequence(first_tile, first_tile + (self.right_blocks - 1)))
        )

    def right(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each right row to every tile of its block."""
        tile_ids = sequence(
            block_id_for(key, self.right_blocks),
            lit(self.tiles - 1),
            lit(self.right_blocks),
        )
        return rows.withColumn("tile", explode(tile_ids))

    def links(self, rows: DataFrame, left_key: str, right_key: str) -> DataFrame:
        """Assign each key pair to the single tile that contains both its left and right rows."""
        tile = block_id_for(
            left_key, self.left_blocks
        ) * self.right_blocks + block_id_for(right_key, self.right_blocks)
        return rows.withColumn("tile", tile)


def num_blocks_for(side: SizedDataFrame) -> int:
    """Return the number of blocks needed to stay within the per-block byte and row limits."""
    return max(math.ceil(side.size / BLOCK_BYTES), math.ceil(side.rows / BLOCK_ROWS), 1)


def block_id_for(key: str, blocks: int) -> Column:
    """Hash the ``key`` column to a block id."""
    return pmod(xxhash64(key), lit(blocks))


def group_by_tile(rows: DataFrame, num_tiles: int) -> GroupedData:
    """Group rows by ``tile``. Tiles are CPU-bound, so each gets its own task, up to ``MAX_TASKS``."""
    if num_tiles > MAX_TASKS:
        return rows.repartition(MAX_TASKS, "tile").groupBy("tile")
    return (
        rows.withColumn("tile", col("tile").cast("int"))
        .repartitionById(num_tiles, "tile")
        .groupBy("tile")
    )


def reduce_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    outer: bool = False,
) -> DataFrame:
    """Apply ``reduce_fn`` to each tile with rows on both sides. With ``outer``, include left-only tiles too."""
    arrow_schema = to_arrow_schema(schema)

    def reduce_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not left_rows.num_rows or not (outer or right_rows.num_rows):
            return arrow_schema.empty_table()
        return reduce_fn(left_rows, right_rows)

    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left, right = (side.toDF(*side.columns) for side in (left, right))
    return (
        group_by_tile(left, num_tiles)
        .cogroup(group_by_tile(right, num_tiles))
        .applyInArrow(reduce_tile, schema)
    )


def should_broadcast_side(side: SizedDataFrame, other_size: float) -> bool:
    """Return whether ``side`` is small enough to broadcast.

    Tiling would replicate a single-block side to every task anyway, so it may exceed the broadcast join threshold.
    """
    max_bytes = min(_BROADCAST_LIMIT_MULTIPLIER * joins.BROADCAST_BYTES, other_size / 4)
    return side.rows <= BLOCK_ROWS and side.size <= max_bytes


def broadcast_search(
    small: SizedDataFrame,
    large: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Broadcast ``small`` and apply ``search_fn`` to each batch of ``large``, avoiding a shuffle."""
    broadcast_table = large.sparkSession.sparkContext.broadcast(
        small.frame.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and broadcast_table.value.num_rows:
                yield from search_fn(
                    broadcast_table.value, pa.table(batch)
                ).to_batches()

    return large.mapInArrow(search_partition, schema)
