"""Utilities for running streaming queries that write to tables.

Late and duplicate rows can arrive after any delay, so a job that must count every row cannot use a watermark to evict
state. Such jobs keep their state in their output tables instead of the state store. Every write is idempotent, which
also makes it safe to replay a micro-batch.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stallsight.operators.joins import semi_join
from stallsight.sources import files
from stallsight.sources.sinks import KeyedTable, create_append_writer
from stallsight.workspace import create_local_df, session_settings

# Fall back to a full table scan when a batch touches more partitions than this.
_MAX_PRUNED_PARTITIONS = 1000
_SWEEP_INTERVAL_SECONDS = 300
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: the maximum ``files_per_batch`` and an optional polling ``interval`` to keep a stream running."""

    files_per_batch: int | None = 1000
    interval: str | None = None


def prepare_checkpoint_dir(
    spark: SparkSession, output_root: str, stream_name: str, **params: float
) -> str:
    """Return a stream's checkpoint directory. Raise ``ValueError`` if ``params`` have changed since the first run."""
    params_path = f"{output_root}/progress/{stream_name}.json"
    if not files.exists(spark, params_path):
        files.write_bytes_atomically(spark, params_path, json.dumps(params).encode())
    if (saved_params := json.loads(files.read_bytes(spark, params_path))) != params:
        raise ValueError(
            f"{stream_name} in {output_root} was started with {saved_params}; other values need another out_dir"
        )
    return f"{output_root}/progress/{stream_name}"


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame], None],
    trigger_config: Pace,
    backfill: Callable[[StreamingQuery], None] = lambda query: None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` on every micro-batch, checkpointing progress in ``checkpoint_dir``.

    ``backfill`` handles input missed by the micro-batches. It runs periodically between batches and at the end.
    ``settings`` apply to this stream only.
    """
    batch_lock = threading.Lock()

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        with batch_lock:
            process_batch(batch_df)

    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query, terminated = writer.trigger(**trigger).start(), False
    try:
        while not terminated:
            terminated = query.awaitTermination(_SWEEP_INTERVAL_SECONDS)
            with batch_lock:
                backfill(query)
    finally:
        query.stop()


class DeduplicatingSink:
    """An append-only Parquet table with one row per key. Rows with the same key are treated as duplicates.

    Duplicates must share the same ``partition_col`` value, so a batch is checked only against the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_col: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._partition = partition_col
        self._schema = StructType.fromDDL(schema)

    def read(self, batch_df: DataFrame | None = None) -> DataFrame:
        """Read the stored rows. If ``batch_df`` is given, prune to the partitions it touches where possible."""
        paths = self._folders(batch_df)
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def _folders(self, batch_df: DataFrame | None) -> list[str]:
        """Return the directories to scan. With only a filter, Spark would list every file in the table for each batch."""
        if not files.exists(self._spark, self._path):
            return []
        if batch_df is None or self._partition is None:
            return [self._path]
        values_df = batch_df.select(
            coalesce(col(self._partition).cast("string"), lit(_NULL_PARTITION))
        ).distinct()
        batch_partitions = {
            f"{self._partition}={value}"
            for (value,) in values_df.limit(_MAX_PRUNED_PARTITIONS + 1).collect()
        }
        if len(batch_partitions) > _MAX_PRUNED_PARTITIONS:
            return [self._path]
        names = files.list_names(self._spark, self._path)
        return [
            f"{self._path}/{name}"
            for name in names
            if unquote(name) in batch_partitions
        ]

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop rows whose keys are already stored."""
        deduplicated_df = df.dropDuplicates(self._key)
        if not files.exists(self._spark, self._path):
            return deduplicated_df
        return deduplicated_df.join(
            semi_join(self.read(df).select(*self._key), df, self._key),
            self._key,
            "anti",
        )

    def append(self, new_df: DataFrame) -> None:
        """Append rows without deduplicating. The caller must ensure their keys are new."""
        output_df = new_df.select(*self._schema.names)
        if self._partition is None:
            create_append_writer(output_df).parquet(self._path)
        else:
            create_append_writer(
                output_df.hint("rebalance", self._partition), [self._partition]
            ).parquet(self._path)

    def add(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows whose keys are not stored yet."""
        self.append(self.unseen(df))

    def add_for(self, target_table: KeyedTable, df: DataFrame) -> DataFrame:
        """Add ``df`` to the sink and return the rows that the next upsert of ``target_table`` must apply exactly once.

        Each row's ``table_version`` records the target's version when the row was first stored. The row is therefore
        returned again if the batch fails before that upsert, but never after the upsert commits.
        """
        version = target_table.version()
        self.add(df.withColumn("table_version", lit(version)))
        return self.read(df).filter(col("table_version") == version)
