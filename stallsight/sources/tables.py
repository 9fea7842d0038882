"""Schemas and readers for the input tables. Each table is a Parquet file or directory named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stallsight.sources import files

SCHEMAS = {
    "products": (
        "row_pos bigint, id string, product_name string, category string, product_description string, "
        "price string, location string"
    ),
    "product_images": "row_pos bigint, id string, product_id string",
    "image_files": "file_name string, modified_at timestamp, content binary",
    "image_embeddings": "row_pos bigint, image_key string, embedding array<float>",
    "model_weights": "unit_name string, layer string, unit int, bias float, weights array<float>",
    "backbone_weights": "unit_name string, layer string, unit int, bias float, weights array<float>",
    "data_files": "file_path string, kind string, modified_at timestamp, content string",
    "training_scores": (
        "record_id bigint, run_id string, epoch int, split string, batch_no int, image_id string, label int, "
        "scores array<float>, logged_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, requested_at timestamp, user_id bigint, endpoint string, query_text string, "
        "image binary, query_vector array<float>"
    ),
    "search_impressions": "request_id bigint, slot int, product_id string, clicked boolean",
    "interactions": (
        "event_id bigint, event_time timestamp, received_at timestamp, user_id bigint, product_id string, "
        "event_type string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the table at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, overriding Spark's default ``maxFileAge`` of one week."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to it."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path[:-1])
        path = f"{escaped_prefix}[{path[-1]}]"
    return create_file_stream_reader(
        spark, SCHEMAS[table_name], files_per_batch
    ).parquet(path)


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use all cores. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
