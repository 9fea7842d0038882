"""Persistent inverted index for keyword search, ranked by TF-IDF cosine similarity.

The index is sharded by listing, so even a token found in every listing is spread across all shards. A shard is one row
of bounded size. Queries are evaluated where the shards reside, and only each shard's top ``k`` listings are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallsight.functions.arrays import top_k_per_key, index_of
from stallsight.functions.measures import normalize_term_weights
from stallsight.functions.postings import (
    POSTING_LIST_SCHEMA,
    PostingListScorer,
    build_posting_lists,
)
from stallsight.operators import joins
from stallsight.operators.ranking import top_k
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    get_cost_thresholds,
    search_all_blocks,
)
from stallsight.operators.sweeps import LinkedBlock
from stallsight.operators.text_features import (
    count_terms,
    index_corpus,
    build_term_vectors,
    with_tf_idf,
)
from stallsight.operators.tiles import block_id_for, group_by_tile, broadcast_search
from stallsight.sources.sinks import current_version_path, new_version
from stallsight.workspace import SizedDataFrame, measured

SHARD_POSTINGS = 1_000_000
# When both sides are large, a task holds this many queries and streams all shards to avoid shuffling queries per shard.
QUERIES_PER_TASK = 2048
# Scores that are equal when rounded to this many decimals are treated as ties.
SCORE_DECIMALS = 9

_SHARD_SCHEMA = f"item_id int, product_ids array<string>, lists array<{POSTING_LIST_SCHEMA}>, bytes bigint"
_VOCABULARY_SCHEMA = "token string, doc_count bigint, idf double"
_MATCH_SCHEMA = "item_id string, score double, cost double"


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted index with each token's ``idf`` in ``vocabulary`` and the posting lists in ``shards``."""

    vocabulary: SizedDataFrame
    shards: SizedDataFrame

    @classmethod
    def build(cls, listings: DataFrame, text: Column, path: str) -> InvertedIndex:
        """Index the ``text`` of every ``product_id`` and write the index to ``path``."""
        spark = listings.sparkSession
        corpus = index_corpus(listings, "product_id", text)
        num_shards = max(math.ceil(corpus.counts.count() / SHARD_POSTINGS), 1)
        postings = with_tf_idf(*corpus).where(col("tf_idf") > 0)
        tiled = postings.select(
            block_id_for("product_id", num_shards).alias("tile"),
            "token",
            "product_id",
            "tf_idf",
        )
        with new_version(spark, path) as folder:
            corpus.vocabulary.frame.write.parquet(f"{folder}/vocabulary")
            group_by_tile(tiled, num_shards).applyInArrow(
                _pack_shard, _SHARD_SCHEMA
            ).write.parquet(f"{folder}/shards")
        return cls(corpus.vocabulary, _load_shards(spark, folder))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load an index written by ``build``."""
        folder = current_version_path(spark, path)
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        return cls(measured(vocabulary), _load_shards(spark, folder))

    def search(self, query_df: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS) -> DataFrame:
        """Return the top ``k`` listings (``item_id``, ``score``, ``rank``) for each ``query_id`` and its ``tokens``.

        Results are exact. Only listings that share a token of positive TF-IDF weight with the query can match.
        Ties are broken by ascending id.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = build_term_vectors(
            count_terms(query_df, "query_id", col("tokens")),
            self.vocabulary,
            "query_id",
        )
        search = _ShardSearch(
            k,
            StructType(
                [queries.schema["query_id"], *StructType.fromDDL(_MATCH_SCHEMA)]
            ),
        )
        if self.shards.size <= joins.BROADCAST_BYTES:
            balanced = queries.repartition(
                query_df.sparkSession.sparkContext.defaultParallelism, "query_id"
            )
            hits = broadcast_search(
                self.shards,
                balanced,
                lambda shards, batch: search(batch, shards),
                search.schema,
            )
        else:
            hits = search_all_blocks(
                queries, self.shards, search, task_rows=(QUERIES_PER_TASK, math.inf)
            )
        return top_k(hits, ["query_id"], ["cost", "item_id"], k).drop("cost")


def _load_shards(spark: SparkSession, folder: str) -> SizedDataFrame:
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    num_shards, total_bytes = shards.agg(count("*"), F.sum("bytes")).first()
    return SizedDataFrame(shards, num_shards, total_bytes or 0)


def _pack_shard(postings: pa.Table) -> pa.Table:
    """Pack postings into one shard row, numbering listings in id order so ties can be broken by that number."""
    postings = postings.sort_by([("token", "ascending"), ("product_id", "ascending")])
    ids = postings["product_id"].unique().sort()
    lists = build_posting_lists(
        postings["token"],
        index_of(postings["product_id"], ids),
        postings["tf_idf"].to_numpy(),
    )
    return pa.table(
        {
            "item_id": postings["tile"][:1],
            "product_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lists": pa.ListArray.from_arrays([0, len(lists)], lists),
            "bytes": [ids.nbytes + lists.nbytes],
        }
    )


@dataclass(frozen=True)
class _ShardSearch:
    k: int
    schema: StructType

    def __call__(self, queries: pa.Table, shards: pa.Table) -> pa.Table:
        return self.across(queries, [LinkedBlock(shards)])

    def across(self, queries: pa.Table, blocks: Iterable[LinkedBlock]) -> pa.Table:
        rows, tokens, weights = normalize_term_weights(queries)
        # Sum a query's terms in the same order (descending weight) in every shard, so scores do not depend on sharding.
        term_order = np.lexsort((-weights, rows))
        top_matches = to_arrow_schema(self.schema).empty_table()
        for ids, lists in (
            shard
            for shards, _ in blocks
            for shard in zip(shards["product_ids"], shards["lists"])
        ):
            scorer = PostingListScorer(lists.values, len(ids))
            term_ids = index_of(tokens, lists.values.field("token"))
            known = term_order[term_ids[term_order] >= 0]
            min_scores = -get_cost_thresholds(queries, top_matches, "cost", self.k)
            hits = scorer.best_of_all(
                rows[known],
                term_ids[known],
                weights[known],
                self.k,
                SCORE_DECIMALS,
                min_scores,
            )
            shard_matches = [
                queries["query_id"].take(hits.rows),
                ids.values.take(hits.listings),
                hits.scores,
            ]
            shard_matches = pa.table(
                [*shard_matches, -hits.scores.round(SCORE_DECIMALS)],
                schema=top_matches.schema,
            )
            top_matches = self.shrink(pa.concat_tables([top_matches, shard_matches]))
        return top_matches

    def shrink(self, matches: pa.Table) -> pa.Table:
        return top_k_per_key(
            matches,
            ["query_id"],
            [("cost", "ascending"), ("item_id", "ascending")],
            self.k,
        )
