"""TF-IDF weights over the full vocabulary, and sparse term vectors for keyword search."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    log,
    sha2,
    sort_array,
    struct,
)

from stallsight.functions.text import tokens
from stallsight.operators.joins import lookup_join
from stallsight.workspace import (
    SizedDataFrame,
    materialize,
    materialize_partitioned,
    materialize_with_stats,
)


def count_terms(df: DataFrame, key: str, token_array: Column) -> DataFrame:
    """Return one row per ``key`` and distinct ``token`` in ``token_array``, with its ``term_count``."""
    occurrences = df.select(key, explode(token_array).alias("token"))
    return occurrences.groupBy(key, "token").agg(count("*").alias("term_count"))


class Corpus(NamedTuple):
    """Per-document term ``counts``, and a ``vocabulary`` with each token's ``doc_count`` and ``idf``."""

    counts: DataFrame
    vocabulary: SizedDataFrame


def with_tf_idf(term_counts: DataFrame, vocabulary: SizedDataFrame) -> DataFrame:
    """Add ``doc_count`` and ``tf_idf`` to term counts. Out-of-vocabulary tokens are dropped."""
    return lookup_join(term_counts, vocabulary, ["token"]).withColumn(
        "tf_idf", col("term_count") * col("idf")
    )


def build_term_vectors(
    term_counts: DataFrame, vocabulary: SizedDataFrame, key: str
) -> DataFrame:
    """Return one row per ``key`` with its weighted ``terms``, omitting documents with no positive TF-IDF weight.

    The size of each collected list is bounded by the length of its source document.
    """
    weighted = with_tf_idf(term_counts, vocabulary).filter(col("tf_idf") > 0)
    term = struct("token", col("tf_idf").alias("weight"))
    return weighted.groupBy(key).agg(sort_array(collect_list(term)).alias("terms"))


def index_corpus(
    documents: DataFrame, key: str, text: Column, partitioned: bool = False
) -> Corpus:
    """Build the term counts and vocabulary. A token's ``idf`` is ``ln((documents + 1) / (doc_count + 1))``.

    With ``partitioned``, the counts keep the documents' partitioning by ``key``, which ``build_term_vectors`` can reuse.
    """
    term_counts = count_terms(documents, key, tokens(text))
    term_counts = (
        materialize_partitioned(term_counts)
        if partitioned
        else materialize(term_counts)
    )
    vocabulary = term_counts.groupBy("token").agg(count("*").alias("doc_count"))
    idf = log((documents.count() + 1) / (col("doc_count") + 1))
    return Corpus(
        term_counts, materialize_with_stats(vocabulary.withColumn("idf", idf))
    )


def search_distinct_queries(
    requests: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate requests by their bag of words and search each distinct query once.

    ``search`` maps rows of ``query_id`` and ``tokens`` to matches, which are returned with ``request_id`` as ``query_id``.
    """
    tokenized = requests.withColumn("tokens", sort_array(tokens(col("query_text"))))
    tokenized = tokenized.withColumn("query_id", sha2(array_join("tokens", " "), 256))
    matches = search(tokenized.select("query_id", "tokens").distinct())
    request_matches = lookup_join(
        tokenized.select("request_id", "query_id"), matches, ["query_id"]
    )
    return request_matches.drop("query_id").withColumnRenamed("request_id", "query_id")
