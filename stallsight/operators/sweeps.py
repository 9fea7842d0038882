"""Block nested loop join that compares all row pairs of two large tables while shuffling each only once.

Tiling would replicate each row once per block of the other side. Instead, the streamed side is written to the shared
folder as numbered blocks. The resident side is partitioned across tasks, which scan the blocks and accumulate a result.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from stallsight.functions import jvm
from stallsight.functions.memory import release_memory
from stallsight.functions.vectors import array_literal
from stallsight.operators.tiles import block_id_for, num_blocks_for, group_by_tile
from stallsight.workspace import SizedDataFrame, create_scratch_folder

# Memory budget for a task's resident rows. Every executor core holds this much concurrently.
RESIDENT_BYTES = 48 << 20
# A stored block passes through the JVM as a single value, so it is kept smaller than the resident budget.
STORED_BLOCK_BYTES = 16 << 20

_RESULT_BATCH_ROWS = 1024


class LinkedBlock(NamedTuple):
    """One block of streamed rows (``passing``), sorted by id, and the task's ``links`` that reference them."""

    passing: pa.Table
    links: pa.Table | None = None


# Computes a task's result from its resident rows and all the blocks it scans.
BlockVisitor = Callable[[pa.Table, Iterable[LinkedBlock]], pa.Table]


@dataclass(frozen=True)
class StoredBlocks:
    """Rows stored in ``folder`` as ``count`` numbered Arrow blocks. Only non-empty blocks (``filled``) have a file."""

    folder: str
    count: int
    filled: list[int]

    @classmethod
    def store(
        cls, rows: DataFrame, key: str, block_id: Column, count: int
    ) -> StoredBlocks:
        """Write one Arrow file per ``block_id``, with its rows sorted by ``key``."""

        def serialize_block(block: pa.Table) -> pa.Table:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_table(block.sort_by(key))
            return pa.table(
                {"tile": block["tile"][:1], "content": [sink.getvalue().to_pybytes()]}
            )

        folder = create_scratch_folder(rows.sparkSession)
        grouped = group_by_tile(rows.withColumn("tile", block_id.cast("int")), count)
        serialized = grouped.applyInArrow(serialize_block, "tile int, content binary")
        bytes_written = jvm.write_file(
            rows.sparkSession, concat(lit(f"{folder}/"), "tile"), col("content"), folder
        )
        return cls(
            folder,
            count,
            [row.tile for row in serialized.select("tile", bytes_written).collect()],
        )

    def pass_by(
        self,
        rows: DataFrame,
        schedules: DataFrame,
        num_tasks: int,
        visitor: BlockVisitor,
        schema: StructType,
    ) -> DataFrame:
        """Partition ``rows`` by ``_task`` and run ``visitor`` over the blocks scheduled for each task.

        ``schedules`` has one row per ``_task`` with its scan steps in ``_turns``. Steps run in ascending order, and step
        ``n`` reads block ``n % count``. Rows with a null ``_turn`` are resident rows; the others are links.
        """
        scan_step = col("_turn")
        is_marker = col("_cue")
        # Shuffle a single marker row per task, and only then explode it into one row per scheduled block.
        partitioned = rows.unionByName(
            schedules.withColumns({"_cue": lit(True), "_turn": lit(0)}),
            allowMissingColumns=True,
        )
        partitioned = partitioned.repartitionById(num_tasks, col("_task").cast("int"))
        exploded = partitioned.withColumn(
            "_turn", explode(coalesce("_turns", array(scan_step)))
        ).drop("_task", "_turns")
        path = concat(lit(f"{self.folder}/"), scan_step % self.count)
        content = when(
            is_marker, jvm.read_range(rows.sparkSession, path, lit(0), lit(None))
        )

        def visit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            linked_blocks = _iter_linked_blocks(batches)
            for first_block, preceding_rows in islice(linked_blocks, 1):
                if num_resident := preceding_rows["_turn"].null_count:
                    # Arrow would otherwise retain memory freed by earlier tasks on this worker.
                    pa.default_memory_pool().release_unused()
                    result = visitor(
                        preceding_rows[:num_resident],
                        chain(
                            [LinkedBlock(first_block, preceding_rows[num_resident:])],
                            linked_blocks,
                        ),
                    )
                    yield from result.to_batches(_RESULT_BATCH_ROWS)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from visit_blocks(batches)
            deque(batches, maxlen=0)
            release_memory()

        task_input = (
            exploded.sortWithinPartitions(scan_step, is_marker)
            .withColumn("_content", content)
            .drop("_cue")
        )
        return task_input.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Passing(SizedDataFrame):
    """The streamed side of a join, with a unique ``key``. The first join writes its blocks and later joins reuse them."""

    key: str

    @classmethod
    def of(cls, rows: SizedDataFrame, key: str) -> Passing:
        """Return ``rows`` as a streamed side keyed by ``key``, without writing any blocks yet."""
        return (
            rows
            if isinstance(rows, cls) and rows.key == key
            else cls(rows.frame, rows.rows, rows.size, key)
        )

    @cached_property
    def blocks(self) -> StoredBlocks:
        """The stored blocks, hash-partitioned by key and written on first use."""
        count = num_stored_blocks(self)
        return StoredBlocks.store(
            self.frame, self.key, block_id_for(self.key, count), count
        )


def num_stored_blocks(streamed: SizedDataFrame) -> int:
    """Return the number of blocks needed to store the streamed side."""
    return max(num_blocks_for(streamed), math.ceil(streamed.size / STORED_BLOCK_BYTES))


def num_resident_groups(resident: SizedDataFrame) -> int:
    """Return the number of resident groups needed for each to fit in a task's memory."""
    return max(num_blocks_for(resident), math.ceil(resident.size / RESIDENT_BYTES))


def block_nested_loop_join(
    resident: SizedDataFrame,
    streamed: SizedDataFrame,
    keys: tuple[str, str],
    visitor: BlockVisitor,
    schema: StructType,
    links: DataFrame | None = None,
    link_key: str | None = None,
    task_rows: tuple[float, float] = (math.inf, math.inf),
    whole: bool = False,
    num_passes: int = 1,
) -> DataFrame:
    """Run ``visitor`` for each group of ``resident`` rows over all blocks of ``streamed`` rows.

    Args:
        keys: the unique id columns of the resident and streamed sides.
        links: extra resident-side rows that each reference one streamed row by the id in ``link_key``.
            Without a ``link_key``, ``_turn`` must hold that row's block id.
            Links are in memory only while their block is scanned, however many a resident id has.
        task_rows: approximate row limits per task for the two sides, for pairs that are expensive to evaluate.
        whole: whether each resident row must be compared with all blocks in a single task.
        num_passes: the number of scans over the blocks. Each includes the links, which are still shuffled only once.
    """
    spark = resident.frame.sparkSession
    blocks = Passing.of(streamed, keys[1]).blocks
    cores = spark.sparkContext.defaultParallelism
    # With fewer resident groups than cores, replicate each group to several tasks that each scan a shard of the blocks.
    num_groups = max(
        num_resident_groups(resident), math.ceil(resident.rows / task_rows[0])
    )
    num_shards = (
        1
        if whole
        else min(
            max(cores // num_groups, math.ceil(streamed.rows / task_rows[1]), 1),
            blocks.count,
        )
    )
    # Use somewhat smaller groups to fill the last wave of tasks.
    num_groups = min(
        cores * math.ceil(num_groups * num_shards / cores) // num_shards, 2 * num_groups
    )
    first_task = block_id_for(keys[0], num_groups) * num_shards
    scan_step = col("_turn")
    pass_offsets = range(0, num_passes * blocks.count, blocks.count)

    rows = resident.frame.withColumn(
        "_task", explode(sequence(first_task, first_task + (num_shards - 1)))
    )
    if links is not None:
        block_links = (
            links.withColumn("_turn", block_id_for(link_key, blocks.count))
            if link_key
            else links
        )
        if num_passes > 1:
            block_links = block_links.withColumn(
                "_turns", array(*(scan_step + offset for offset in pass_offsets))
            )
        rows = rows.unionByName(
            block_links.withColumn("_task", first_task + scan_step % num_shards),
            allowMissingColumns=True,
        )
    all_steps = array_literal(
        (offset + block_id for offset in pass_offsets for block_id in blocks.filled),
        "bigint",
    )
    task_steps = F.filter(
        all_steps,
        lambda step: step % blocks.count % num_shards == col("id") % num_shards,
    )
    schedules = spark.range(num_groups * num_shards, numPartitions=1).select(
        col("id").alias("_task"), task_steps.alias("_turns")
    )
    return blocks.pass_by(rows, schedules, num_groups * num_shards, visitor, schema)


def _iter_linked_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[LinkedBlock]:
    """Deserialize each stored block and yield it with the rows received since the previous block."""
    pending_batches = []
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        rows = batch.drop_columns("_content")
        contents = batch["_content"]
        start = 0
        for marker_index in np.flatnonzero(
            contents.is_valid().to_numpy(zero_copy_only=False)
        ):
            preceding_rows = pa.Table.from_batches(
                [*pending_batches, rows[start:marker_index]]
            ).combine_chunks()
            pending_batches, start = [], marker_index + 1
            yield LinkedBlock(
                pa.ipc.open_stream(
                    contents[marker_index].as_buffer(), options=options
                ).read_all(),
                preceding_rows,
            )
        if start < batch.num_rows:
            pending_batches.append(rows[start:])
