"""Corpus table schemas, and helpers for reading documents and adding result columns to them."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, max_by, struct, to_json

from stallsight.sources import files
from stallsight.sources.tables import table_path
from stallsight.workspace import materialize, session_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Words are delimited by ASCII whitespace unless an operator specifies otherwise.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Cap the Arrow batches sent to Python workers to keep off-heap memory usage low on the executors.
SESSION_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_SMALL_FILE_BYTES = 32 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Apply any ``SESSION_SETTINGS`` not already set on the session, then call ``repartition_if_small``.

    The settings stay in place because results are evaluated lazily. Jobs using ``with_session_settings`` restore them.
    """
    for name, value in SESSION_SETTINGS.items():
        documents.sparkSession.conf.set(
            name, documents.sparkSession.conf.get(name, value)
        )
    return repartition_if_small(documents)


def with_session_settings(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result under ``SESSION_SETTINGS`` and then restore the session config."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with session_settings(spark, SESSION_SETTINGS):
            return materialize(job(spark, *args, **kwargs))

    return wrapper


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Repartition a corpus of a few small files across all cores. Return any other corpus unchanged."""
    spark = documents.sparkSession
    paths = documents.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 0 < len(paths) < parallelism and all(
        files.size(spark, path) <= _SMALL_FILE_BYTES for path in paths
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept,
    with ties broken by the other columns. Only the ids are shuffled unless there are duplicates.
    """
    df = documents.filter(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return df
    row = struct(*(col(_quote_identifier(name)) for name in df.columns))
    sort_key = struct(*(["text"] if "text" in df.columns else []), to_json(row))
    return df.groupBy("doc_id").agg(max_by(row, sort_key).alias("row")).select("row.*")


def with_struct_fields(documents: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` as columns, evaluating it once per row."""
    temp_col = temp_column_name(documents)
    # The generator blocks predicate pushdown, so a later filter on a field does not evaluate the struct again.
    df = documents.withColumn(temp_col, explode(array(result)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``doc_id``. Unmatched documents get nulls."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return documents.drop(*result_columns).join(results, "doc_id", "left")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that avoids collisions by being longer than any existing one."""
    return "_" * (1 + max(map(len, df.columns)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
