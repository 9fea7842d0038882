"""User profiles are aggregated locally to avoid shuffling a vector per user and listing block."""

from pathlib import Path

import pyarrow as pa
import pytest

from stallsight.operators import sweeps, tiles
from stallsight.operators.stored_vectors import StoredVectors
from stallsight.workspace import materialize_with_stats
from tests.support import run_sql, tuples


def test_large_partition_is_stored_in_size_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(sweeps, "STORED_BLOCK_BYTES", 20_000)
    df = spark.range(200, numPartitions=1).selectExpr(
        "-id as item_id", "array_repeat(double(id), 100) as vector"
    )
    blocks = StoredVectors.of(materialize_with_stats(df), "item_id").blocks
    paths = (
        Path(blocks.folder.removeprefix("file:"), str(block_id))
        for block_id in blocks.filled
    )
    block_tables = [pa.ipc.open_stream(path.read_bytes()).read_all() for path in paths]
    keys_per_block = [block["item_id"].to_pylist() for block in block_tables]
    assert max(block.nbytes for block in block_tables) <= 20_000 and all(
        keys == sorted(keys) for keys in keys_per_block
    )
    assert sorted(key for keys in keys_per_block for key in keys) == list(
        range(-199, 1)
    )
