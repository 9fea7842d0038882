"""Idempotent, atomic output writes: a rerun replaces the result and a failure never exposes partial data.

An output is a directory of numbered versions. Each write adds the next version, which is committed
once it has a success marker, and readers use the latest committed version. Nothing is ever deleted:
retention of superseded versions is left to the directory's owner. Concurrent writes to the same
output are not supported.
"""

from __future__ import annotations

import json
import re
import secrets
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from stallsight.operators.joins import semi_join, lookup_join
from stallsight.operators.ranking import keep_latest
from stallsight.sources import files
from stallsight.workspace import create_local_df

# Number of consecutive change sets after which an upsert merges them into one.
CHANGE_SETS_PER_MERGE = 16
# Rewrite the full table only once the merged changes reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25

_VERSION_PATTERN = re.compile(r"v(\d{8})(-changes|-merged)?")
_SUCCESS_MARKER = "_SUCCESS"
_LAYOUT_FILE = "_layout.json"
_PARTITIONS_FILE = "_partitions.json"


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory for an output's next version. Version numbers of aborted writes are not reused."""
    version_numbers = [
        int(match[1])
        for name in files.list_names(spark, path)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
    return f"{path}/v{max(version_numbers, default=0) + 1:08d}"


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a version directory for a multi-step write, and commit it only if every step succeeds."""
    version_path = next_version_path(spark, path)
    yield version_path
    files.write_bytes(spark, f"{version_path}/{_SUCCESS_MARKER}", b"")


def list_live_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the latest committed full snapshot and the change sets that follow it."""
    live_versions: list[str] = []
    for name in reversed(files.list_names(spark, path)):
        match = _VERSION_PATTERN.fullmatch(name)
        is_superseded = (
            match
            and match[2]
            and live_versions
            and live_versions[0].endswith("-merged")
        )
        if (
            match
            and not is_superseded
            and files.exists(spark, f"{path}/{name}/{_SUCCESS_MARKER}")
        ):
            live_versions.insert(0, f"{path}/{name}")
            if not match[2]:
                break
    return live_versions


def output_exists(spark: SparkSession, path: str) -> bool:
    """Return whether an output has a committed version."""
    return bool(list_live_versions(spark, path))


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the current version directory of an output that is always written as a full snapshot."""
    live_versions = list_live_versions(spark, path)
    if not live_versions:
        raise FileNotFoundError(
            f"nothing is stored at {path}; run the job that writes it first"
        )
    return live_versions[0]


def create_writer(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Create a writer that emits a success marker regardless of the cluster default."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def create_append_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create an append-mode writer that ignores staging files left by a killed job.

    By default all jobs share one staging directory, and the next job to finish commits everything
    in it. A random attempt ID isolates each write's staging files, so a rerun does not duplicate rows.
    File names include the write timestamp so that they sort in append order.
    """
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbelow(1 << 30) + 1,
        "mapreduce.output.basename": f"part-{time.time_ns()}",
    }
    return create_writer(rows, partition_by).mode("append").options(**options)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``path`` and return a DataFrame backed by the written files."""
    version_path = next_version_path(rows.sparkSession, path)
    create_writer(rows, partition_by).parquet(version_path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(version_path)
        .select(*rows.columns)
    )


def read_output(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current rows of a stored table, including upserts. Pass ``schema`` to skip schema inference."""
    if files.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return KeyedTable(
            spark, path, **json.loads(files.read_bytes(spark, f"{path}/{_LAYOUT_FILE}"))
        ).read()
    version_path = current_version_path(spark, path)
    if files.exists(spark, f"{version_path}/{_PARTITIONS_FILE}"):
        return PartitionSnapshot.load(spark, version_path).read()
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        version_path
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the CSV export at ``path`` and return its directory. Each file has a header; whitespace is preserved."""
    version_path = next_version_path(rows.sparkSession, path)
    create_writer(rows, partition_by).csv(
        version_path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return version_path


@dataclass(frozen=True)
class PartitionSnapshot:
    """A snapshot of a table that is partitioned by ``column`` and updated by overwriting individual partitions.

    All data files live under ``parts``. A version stores only a manifest, whose ``folders`` maps each partition value
    (as a string) to its directory, so unchanged partitions are neither read nor copied.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str
    folders: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, version: str) -> PartitionSnapshot:
        """Load the snapshot saved in the ``version`` directory."""
        return cls(
            spark,
            version.rpartition("/")[0],
            **json.loads(files.read_bytes(spark, f"{version}/{_PARTITIONS_FILE}")),
        )

    def save(self, version: str) -> None:
        """Write the partition manifest to a new ``version`` directory."""
        manifest = {
            "schema": self.schema,
            "column": self.column,
            "folders": self.folders,
        }
        files.write_bytes(
            self.spark, f"{version}/{_PARTITIONS_FILE}", json.dumps(manifest).encode()
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read all partitions, or only those with the given partition ``values``."""
        selected_values = (
            self.folders.keys()
            if values is None
            else self.folders.keys() & set(map(str, values))
        )
        if not selected_values:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/parts"
        )
        return reader.parquet(
            *(f"{self.path}/{self.folders[value]}" for value in sorted(selected_values))
        ).drop("write")

    def replaced(self, values: Iterable, rows: DataFrame) -> PartitionSnapshot:
        """Write ``rows`` to replace the partitions in ``values``. Readers see the new snapshot only after ``save``."""
        write_dir = f"parts/write=w{secrets.token_hex(8)}"
        typed_df = rows.select(
            *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema))
        )
        create_writer(typed_df, [self.column]).parquet(f"{self.path}/{write_dir}")
        names = files.list_names(self.spark, f"{self.path}/{write_dir}")
        new_partitions = {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.column}=")
        }
        retained_values = self.folders.keys() - set(map(str, values))
        return replace(
            self,
            folders={value: self.folders[value] for value in sorted(retained_values)}
            | new_partitions,
        )


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the size of the changes rather than the table.

    An upsert writes only the new rows for the affected keys, and reads resolve each key to the latest
    version that contains it. With ``groups``, a key identifies multiple rows, which are replaced together.
    With multiple ``buckets``, rows are hash-partitioned by the first key column, and lookups read only matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        groups: bool = False,
        buckets: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._groups = groups
        self._buckets = buckets
        self._schema = StructType.fromDDL(schema)
        self._bucket = pmod(F.hash(key[0]), lit(buckets))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return output_exists(self._spark, self._path)

    def version(self) -> str:
        """Return the current version identifier, which changes with every committed write."""
        return (
            "".join(
                path.rpartition("/")[2]
                for path in list_live_versions(self._spark, self._path)[-1:]
            )
            or "empty"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``keys`` on whichever key columns it contains."""
        return self._read(list_live_versions(self._spark, self._path), keys)

    def _read(
        self, version_paths: list[str], keys: DataFrame | None = None
    ) -> DataFrame:
        if not version_paths:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(f"{self._schema.toDDL()}, bucket int")
        version_dfs = (
            reader.parquet(path).withColumn("_version", lit(i))
            for i, path in enumerate(version_paths)
        )
        df = reduce(lambda left, right: left.union(right), version_dfs)
        if keys is not None and self._buckets > 1:
            df = df.filter(
                col("bucket").isin(
                    [
                        bucket
                        for (bucket,) in keys.select(self._bucket).distinct().collect()
                    ]
                )
            )
        if keys is not None:
            df = semi_join(
                df, keys, [name for name in self._key if name in keys.columns]
            )
        if len(version_paths) > 1 and self._groups:
            latest_versions_df = df.groupBy(*self._key).agg(
                F.max("_version").alias("_version")
            )
            df = lookup_join(df, latest_versions_df, [*self._key, "_version"], "semi")
        elif len(version_paths) > 1:
            df = keep_latest(df, self._key, ["_version"])
        return df.select(*self._schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "")

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, replacing existing keys and inserting new ones."""
        num_versions = len(list_live_versions(self._spark, self._path))
        self._write(rows, "-changes" if num_versions else "")
        if num_versions >= CHANGE_SETS_PER_MERGE:
            snapshot, *change_sets = list_live_versions(self._spark, self._path)
            changes_df = self._read(change_sets)
            if (
                changes_df.count()
                < COMPACTION_THRESHOLD * self._read([snapshot]).count()
            ):
                self._write(changes_df, "-merged")
            else:
                self.replace(self.read())

    def _write(self, rows: DataFrame, suffix: str) -> None:
        if not files.exists(self._spark, f"{self._path}/{_LAYOUT_FILE}"):
            layout = dict(
                schema=self._schema.toDDL(),
                key=self._key,
                groups=self._groups,
                buckets=self._buckets,
            )
            files.write_bytes_atomically(
                self._spark, f"{self._path}/{_LAYOUT_FILE}", json.dumps(layout).encode()
            )
        typed_df = rows.select(*(col(f.name).cast(f.dataType) for f in self._schema))
        partition_cols = self._key if self._groups else []
        if self._buckets > 1:
            typed_df = typed_df.withColumn("bucket", self._bucket)
            partition_cols = ["bucket", *partition_cols]
        output_df = (
            typed_df.hint("rebalance", *partition_cols) if partition_cols else typed_df
        )
        create_writer(output_df, partition_cols).parquet(
            next_version_path(self._spark, self._path) + suffix
        )
