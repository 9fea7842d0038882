"""Write vector blocks for a block nested loop join from the tasks that already hold them, avoiding an extra shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode, spark_partition_id

from stallsight.functions import jvm
from stallsight.functions.arrays import to_contiguous_array
from stallsight.functions.memory import release_memory
from stallsight.operators import sweeps, tiles
from stallsight.operators.joins import lookup_join
from stallsight.operators.sweeps import StoredBlocks, LinkedBlock, Passing
from stallsight.workspace import materialize, create_scratch_folder, small_arrow_batches

# Blocks are filled in chunks of roughly this fraction of their capacity.
_STEP_FRACTION = 1 / 8


class StoredVectors(Passing):
    """Streamed rows whose block cannot be derived from their key, so links to them must be resolved with ``placed``."""

    @cached_property
    def blocks(self) -> StoredBlocks:
        """The stored blocks, written on first use."""
        folder, manifest = self._stored
        block_ids = sorted(row[0] for row in manifest.select("_turn").collect())
        return StoredBlocks(folder, max(block_ids, default=0) + 1, block_ids)

    def placed(self, links: DataFrame) -> DataFrame:
        """Replace each link's key with its block id (``_turn``) and row offset (``_place``), dropping unmatched links."""
        _, manifest = self._stored
        row_locations = manifest.select(
            "_turn", posexplode("keys").alias("_place", self.key)
        )
        # With join keys, "cross" is an inner join that Spark still accepts after constant folding removes a key.
        return lookup_join(links, row_locations, [self.key], "cross").drop(self.key)

    @cached_property
    def _stored(self) -> tuple[str, DataFrame]:
        """Write the blocks and return their folder and a manifest of the ``keys`` in each block."""
        spark = self.frame.sparkSession
        key = self.key
        limits = (sweeps.STORED_BLOCK_BYTES, tiles.BLOCK_ROWS)
        df = self.frame
        num_partitions = self.frame.rdd.getNumPartitions()
        num_blocks = sweeps.num_stored_blocks(self)
        if num_partitions > num_blocks:
            # Small partitions would produce many small blocks, each adding overhead for every resident group.
            df = df.repartitionById(
                num_blocks, tiles.block_id_for(key, num_blocks).cast("int")
            )
            num_partitions = num_blocks

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, block in enumerate(_rebatch_into_blocks(batches, *limits)):
                block = block.sort_by(key)
                keys = pa.ListArray.from_arrays(
                    [0, block.num_rows], to_contiguous_array(block[key])
                )
                yield pa.record_batch(
                    {
                        "piece": [block_index],
                        "keys": keys,
                        "content": [_serialize_block(block)],
                    }
                )
            release_memory()

        serialized = df.mapInArrow(
            serialize_partition,
            f"piece bigint, keys array<{dict(df.dtypes)[key]}>, content binary",
        )
        with_block_ids = serialized.withColumn(
            "_turn", col("piece") * num_partitions + spark_partition_id()
        )
        folder = create_scratch_folder(spark)
        bytes_written = jvm.write_file(
            spark, concat(lit(f"{folder}/"), "_turn"), col("content"), folder
        )
        with small_arrow_batches(spark):
            return folder, materialize(
                with_block_ids.select("_turn", "keys", bytes_written.alias("size"))
            )


def restore_link_keys(
    linked_blocks: Iterable[LinkedBlock], key: str
) -> Iterator[LinkedBlock]:
    """Restore the key column that ``placed`` dropped from the links. Runs inside a task."""
    for block, links in linked_blocks:
        yield LinkedBlock(
            block, links.append_column(key, block[key].take(links["_place"]))
        )


def _rebatch_into_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables within the byte and row limits."""
    buffer, fill_ratio = [], 0.0

    def capacity_fraction(rows: pa.RecordBatch) -> float:
        return max(rows.nbytes / max_bytes, rows.num_rows / max_rows)

    for batch in filter(len, batches):
        chunk_rows = math.ceil(
            batch.num_rows * _STEP_FRACTION / capacity_fraction(batch)
        )
        for chunk in (
            batch.slice(start, chunk_rows)
            for start in range(0, batch.num_rows, chunk_rows)
        ):
            if buffer and fill_ratio + capacity_fraction(chunk) > 1:
                yield pa.Table.from_batches(buffer)
                buffer, fill_ratio = [], 0.0
            buffer.append(chunk)
            fill_ratio += capacity_fraction(chunk)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_block(block: pa.Table) -> bytes:
    """Serialize a block to Arrow IPC, using LZ4 for fast decompression because every resident group reads every block."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()
