"""Storage for intermediate results, and helpers for safely creating, materializing and measuring DataFrames."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stallsight.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_BATCH_BYTES = 8 << 20

_OBSERVATION_NAME = "stallsight_size"
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The folder is configured by ``spark.checkpoint.dir``. If no checkpoint folder is set, an application-scoped
    temporary folder is created on the session's default file system, which must be shared storage on a cluster.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if files.is_default_fs_local(spark) and not re.fullmatch(
            r"local(\[.*])?", sc.master
        ):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = files.create_temp_folder(spark)
    if posixpath.normpath(urlparse(folder).path) not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/stallsight-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an application-scoped temporary folder under the shared folder."""
    return files.create_temp_folder(spark, get_shared_folder(spark))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size, since a Python worker holds several copies of each batch of vectors."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and preserve its partitioning, so grouping or joining on the same keys avoids a shuffle.

    Checkpointing an adaptive plan loses its output partitioning, so AQE is disabled for this step.
    """
    conf = df.sparkSession.conf
    previous_aqe_setting = conf.get(_AQE_ENABLED_SETTING, None)
    conf.set(_AQE_ENABLED_SETTING, "false")
    try:
        return materialize(df)
    finally:
        if previous_aqe_setting is None:
            conf.unset(_AQE_ENABLED_SETTING)
        else:
            conf.set(_AQE_ENABLED_SETTING, previous_aqe_setting)


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    def select(self, *columns: Column | str) -> SizedDataFrame:
        """Rename or drop columns without recomputing the statistics."""
        return replace(self, frame=self.frame.select(*columns))


def materialize_with_stats(df: DataFrame | SizedDataFrame) -> SizedDataFrame:
    """Materialize ``df`` and collect its row count and size in the same pass, so planning need not use estimates."""
    if isinstance(df, SizedDataFrame):
        return df
    observed_df = df.observe(_OBSERVATION_NAME, *_count_and_size_aggregates(df))
    materialized_df = materialize(observed_df)
    # Avoid ``Observation``: it waits for a listener event and blocks forever if a busy driver drops that event.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(_OBSERVATION_NAME)
    return (
        SizedDataFrame(
            materialized_df, metrics.get().getLong(0), metrics.get().getLong(1)
        )
        if metrics.isDefined()
        else measured(materialized_df)
    )


def measured(df: DataFrame) -> SizedDataFrame:
    """Compute the row count and size of a DataFrame that is already stored or materialized."""
    return SizedDataFrame(df, *df.select(*_count_and_size_aggregates(df)).collect()[0])


def _count_and_size_aggregates(df: DataFrame) -> list[Column]:
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return [
        F.expr("count(*) as rows"),
        F.expr(f"coalesce(sum({row_size_sql}), 0L) as size"),
    ]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        if isinstance(data_type.elementType, NumericType):
            return f"24L + {element_size_sql} * coalesce(array_size({expr}), 0)"
        return f"coalesce(aggregate({expr}, 24L, (total, element) -> total + {element_size_sql}), 8L)"
    return "4L" if isinstance(data_type, (FloatType, IntegerType)) else "8L"


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
