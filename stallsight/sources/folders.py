"""Read folders of raw files into the ``image_files`` and ``data_files`` table schemas, and write rows out as files.

Spark's file source skips empty files and names starting with ``.`` or ``_``, and cannot open names containing a colon.
These files are read separately through the same file system, excluding Spark's own marker and checksum files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    substring_index,
    timestamp_millis,
)

from stallsight.functions import jvm
from stallsight.sources import files
from stallsight.sources.sinks import new_version
from stallsight.sources.tables import create_file_stream_reader
from stallsight.workspace import materialize

MAX_NAME_BYTES = 255

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SKIPPED_PATH_PATTERN = r"(^|/)([.]|_[^=/]*(/|$))|:[^/]*$"
_SPARK_ARTIFACT_PATTERN = (
    r"(^|/)(_SUCCESS$|\.[^/]*\.crc$|_temporary/|_spark_metadata/|\.spark-staging-)"
)
_COPY_IN_PROGRESS_SUFFIX = "._COPYING_"
_PARTITIONS_PER_CORE = 2


def read_text_folder(
    spark: SparkSession, folder: str, pattern: str = "*", most_bytes: int | None = None
) -> DataFrame:
    """Read ``file_path``, ``modified_at`` and ``content`` for one file, or all under ``folder`` matching ``pattern``.

    Files larger than ``most_bytes`` are not opened. Their content is null and ``unread_bytes`` holds their size.
    """
    files_df = _load_visible_files(
        spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern), folder
    )
    files_df = files_df.unionByName(
        with_content(list_skipped_files(spark, folder, pattern, recursive=True))
    )
    metadata_cols = col("path").alias("file_path"), col("modificationTime").alias(
        "modified_at"
    )
    content = make_valid_utf8(col("content").cast("string")).alias("content")
    if most_bytes is None:
        return files_df.select(*metadata_cols, content)
    small_files = files_df.filter(col("length") <= most_bytes).select(
        *metadata_cols, content
    )
    large_files = files_df.filter(col("length") > most_bytes).select(
        *metadata_cols, col("length").alias("unread_bytes")
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name``, ``modified_at`` and ``content`` for the files directly in ``folder``.

    Spark's file source keeps the full listing on the driver and creates a task per few dozen small files, so it is
    used only for globs, single files and partitioned folders. Plain folders are listed and read on the executors.
    """
    if files.exists(spark, folder) and not files.is_file(spark, folder):
        entries = _list_files_distributed(spark, folder)
        name = col("below")
        if entries.filter(col("length").isNull() & name.contains("=")).isEmpty():
            is_data_file = (
                col("length").isNotNull()
                & ~name.rlike(_SPARK_ARTIFACT_PATTERN)
                & ~name.endswith(_COPY_IN_PROGRESS_SUFFIX)
            )
            return to_image_files(_read_listed_files(entries.filter(is_data_file)))
    return to_image_files(
        _load_visible_files(spark.read, folder).unionByName(
            with_content(list_skipped_files(spark, folder))
        )
    )


def _list_files_distributed(spark: SparkSession, folder: str) -> DataFrame:
    num_shards = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    shard_entries = jvm.list_directory_shard(
        spark, files.qualify_path(spark, folder), col("id"), num_shards
    )
    entries = materialize(
        spark.range(num_shards, numPartitions=num_shards).select(
            inline_outer(shard_entries)
        )
    )
    return entries.withColumn("modificationTime", timestamp_millis("millis"))


def stream_image_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``folder``, excluding those returned by ``list_skipped_files``."""
    return to_image_files(
        _load_visible_files(
            create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch),
            folder,
        )
    )


def to_image_files(files_df: DataFrame) -> DataFrame:
    """Project binary file rows onto the ``image_files`` table schema."""
    name = substring_index("path", "/", -1)
    return files_df.select(
        name.alias("file_name"), col("modificationTime").alias("modified_at"), "content"
    )


def list_skipped_files(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Return ``path``, ``modificationTime`` and ``length`` for the files that Spark's file source skips.

    A single task pages through the listing and keeps only these entries.
    """
    matches = jvm.find_files(
        spark,
        files.qualify_path(spark, folder),
        pattern,
        _SKIPPED_PATH_PATTERN,
        recursive,
    )
    entries = spark.range(1, numPartitions=1).select(inline_outer(matches))
    skipped_files = entries.filter(~col("below").rlike(_SPARK_ARTIFACT_PATTERN))
    return skipped_files.select(
        "path", timestamp_millis("millis").alias("modificationTime"), "length"
    )


def with_content(entries: DataFrame) -> DataFrame:
    """Add a ``content`` column to the output of ``list_skipped_files``, reading in parallel across all cores."""
    return _read_listed_files(
        entries.repartition(
            entries.sparkSession.sparkContext.defaultParallelism, "path"
        )
    )


def _read_listed_files(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "content",
        jvm.read_range(entries.sparkSession, col("path"), lit(0), col("length")),
    )


def is_valid_file_name(name: Column) -> Column:
    """Return a boolean column indicating whether ``name`` is a valid file name."""
    return ~name.rlike(r"[/\x00]|\A\.{0,2}\z") & (octet_length(name) <= MAX_NAME_BYTES)


def write_folder(df: DataFrame, path: str) -> str:
    """Write each row's ``content`` to its ``file_name``, which must be unique and valid, and return the output folder.

    Executors write the files without shuffling the rows. The folder, in a new version of ``path``, holds nothing else.
    """
    spark = df.sparkSession
    with new_version(spark, path) as version_dir:
        qualified_dir = files.qualify_path(spark, version_dir)
        files.make_folder(spark, f"{qualified_dir}/files")
        bytes_written = jvm.write_file(
            spark,
            concat(lit(f"{qualified_dir}/files/"), "file_name"),
            col("content"),
            f"{qualified_dir}/_drafts",
        )
        df.agg(F.sum(bytes_written)).collect()
    return f"{version_dir}/files"


def _load_visible_files(reader, folder: str) -> DataFrame:
    files_df = reader.format("binaryFile").load(folder)
    return files_df.filter(~col("_metadata.file_name").rlike(":|%3A")).select(
        *files_df.columns
    )
