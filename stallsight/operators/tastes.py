"""Collaborative filtering: latent factors learned from implicit feedback (Hu, Koren and Volinsky, 2008)."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log1p, xxhash64

from stallsight.functions.arrays import from_matrix, sum_by_group, to_matrix
from stallsight.functions.measures import InnerProduct
from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.operators import joins
from stallsight.operators.aggregates import compute_gram_matrix, merge_partial_sums
from stallsight.operators.joins import find_hot_keys, lookup_join, salt_hot_keys
from stallsight.operators.ranking import number_rows
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
    rename_match_ids,
)
from stallsight.sources import files
from stallsight.sources.sinks import current_version_path, new_version
from stallsight.workspace import (
    SizedDataFrame,
    create_local_df,
    materialize,
    materialize_with_stats,
)

# Weight of a save, inquiry or bid on a listing, relative to one view.
INTENT_WEIGHT = 3
RATINGS_PER_BLOCK = 5_000_000
MIN_RATINGS_PER_BLOCK = 25_000

_CONFIDENCE_ALPHA = 2.0
_FINAL_ALS_ITERATIONS = 2
_USER_SCHEMA = "user_id bigint, factors array<float>"
_LISTING_SCHEMA = "product_id string, factors array<float>"


@dataclass(frozen=True)
class LatentFactorModel:
    """Latent ``factors`` of length ``rank`` for ``users`` and ``listings``, whose dot product is the preference score."""

    users: DataFrame
    listings: DataFrame
    rank: int
    penalty: float

    @classmethod
    def fit(
        cls,
        interactions: SizedDataFrame,
        rank: int = 12,
        iterations: int = 8,
        penalty: float = 0.1,
        seed: int = DEFAULT_SEED,
    ) -> LatentFactorModel:
        """Factorize implicit feedback with alternating least squares (ALS), using log-scaled event counts.

        MLlib solves each id in a single task, so ids with more than ``RATINGS_PER_BLOCK`` ratings are included only in
        the final iterations, which use all ratings and spread each id across as many tasks as it needs.
        """
        ratings = _to_implicit_ratings(interactions.frame)
        keys = (
            ("user_id", "product_id") if interactions.rows > RATINGS_PER_BLOCK else ()
        )
        hot_key_hashes = {
            key: list(find_hot_keys(ratings, [key], RATINGS_PER_BLOCK)) for key in keys
        }
        if not any(hot_key_hashes.values()):
            return cls(
                *_fit_als(
                    replace(interactions, frame=ratings),
                    rank,
                    iterations,
                    penalty,
                    seed,
                ),
                rank,
                penalty,
            )

        is_hot = xxhash64("user_id").isin(hot_key_hashes["user_id"]) | xxhash64(
            "product_id"
        ).isin(hot_key_hashes["product_id"])
        users, _ = _fit_als(
            materialize_with_stats(ratings.filter(~is_hot)),
            rank,
            iterations,
            penalty,
            seed,
        )
        random_factors = array(
            *(
                F.hash(lit(seed), "user_id", lit(factor_index)) / 2**31 / rank
                for factor_index in range(rank)
            )
        )
        users = ratings.select("user_id").distinct().join(users, "user_id", "left")
        users = users.withColumn(
            "factors", coalesce("factors", random_factors.cast("array<float>"))
        )
        for _ in range(_FINAL_ALS_ITERATIONS):
            listings = materialize_with_stats(
                solve_factors(ratings, "product_id", users, rank, penalty)
            )
            users = solve_factors(ratings, "user_id", listings, rank, penalty)
        return cls(users, listings.frame, rank, penalty)

    def fold_in(self, interactions: DataFrame) -> LatentFactorModel:
        """Return a model for only the users in ``interactions``, known or new, with factors solved from those rows alone.

        Listing factors stay fixed. Users who interacted with no listing known to the model are dropped.
        """
        users = solve_factors(
            _to_implicit_ratings(interactions),
            "user_id",
            self.listings,
            self.rank,
            self.penalty,
        )
        return replace(self, users=materialize(users))

    def save(self, path: str) -> None:
        """Write the model settings and both factor tables, keyed by their original ids."""
        spark = self.users.sparkSession
        settings = {"rank": self.rank, "penalty": self.penalty}
        with new_version(spark, path) as folder:
            self.users.write.parquet(f"{folder}/users")
            self.listings.write.parquet(f"{folder}/listings")
            files.write_bytes(
                spark, f"{folder}/settings.json", json.dumps(settings).encode()
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatentFactorModel:
        """Load a model written by ``save``."""
        folder = current_version_path(spark, path)
        return cls(
            spark.read.schema(_USER_SCHEMA).parquet(f"{folder}/users"),
            spark.read.schema(_LISTING_SCHEMA).parquet(f"{folder}/listings"),
            **json.loads(files.read_bytes(spark, f"{folder}/settings.json")),
        )

    def recommend(self, seen: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS) -> DataFrame:
        """Return each user's top ``k`` listings. Seen listings are excluded before ranking, however many there are."""
        queries = as_queries(self.users, "user_id", "factors")
        items = as_items(self.listings, "product_id", "factors")
        excluded_pairs = seen.select(
            col("user_id").alias("query_id"), col("product_id").alias("item_id")
        )
        matches = find_top_matches(
            queries, items, k, InnerProduct, barred=excluded_pairs
        )
        return rename_match_ids(matches, "user_id", "product_id", "score")


def solve_factors(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame | SizedDataFrame,
    rank: int,
    penalty: float,
) -> DataFrame:
    """Solve for the least-squares ``factors`` of each ``key`` from its ratings, holding the other side's factors fixed.

    The normal equations are partially aggregated within tasks, with hot keys salted, then solved once per id.
    """
    fixed_factors = materialize_with_stats(fixed_factors)
    gram_matrix = compute_gram_matrix(fixed_factors.frame, "factors", rank)
    upper_indices = np.triu_indices(rank)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, factors = batch[key].dictionary_encode(), to_matrix(
                batch["factors"]
            ).T.astype(np.float64, order="C")
            group_indices, extra_confidence = (
                ids.indices.to_numpy(),
                _CONFIDENCE_ALPHA * batch["rating"].to_numpy(),
            )
            terms = [
                *((1 + extra_confidence) * factors),
                *(
                    extra_confidence * factors[i] * factors[j]
                    for i, j in zip(*upper_indices)
                ),
            ]
            totals = from_matrix(
                sum_by_group(group_indices, terms, len(ids.dictionary))
            )
            yield pa.record_batch(
                {
                    key: ids.dictionary,
                    "members": np.bincount(group_indices),
                    "total": totals,
                }
            )

    def solve_normal_equations(sums: pa.Table) -> np.ndarray:
        rhs, upper_triangles = np.hsplit(to_matrix(sums["total"]), [rank])
        lhs = np.zeros((sums.num_rows, rank, rank))
        lhs[:, *upper_indices] = lhs[:, *upper_indices[::-1]] = upper_triangles
        lhs += gram_matrix + penalty * sums["members"].to_numpy()[
            :, None, None
        ] * np.eye(rank)
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

    ratings_with_factors = lookup_join(
        ratings, fixed_factors, fixed_factors.frame.drop("factors").columns
    )
    salted = salt_hot_keys(
        ratings_with_factors,
        [key],
        find_hot_keys(ratings, [key], joins.HOT_KEY_ROWS),
        "piece",
    )
    partitioned = (
        salted.select(key, "piece", "rating", "factors")
        .repartition(key, "piece")
        .sortWithinPartitions(key)
    )
    partial_sums = partitioned.mapInArrow(
        compute_partial_sums,
        f"{ratings.select(key).schema.toDDL()}, members bigint, total array<double>",
    )
    return merge_partial_sums(partial_sums, [key], solve_normal_equations).select(
        key, col("total").cast("array<float>").alias("factors")
    )


def _to_implicit_ratings(interactions: DataFrame) -> DataFrame:
    rating = log1p(col("events") + (INTENT_WEIGHT - 1) * col("wants"))
    return interactions.select("user_id", "product_id", rating.alias("rating"))


def _fit_als(
    ratings: SizedDataFrame, rank: int, iterations: int, penalty: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    spark = ratings.frame.sparkSession
    if not ratings.rows:
        return create_local_df(spark, [], _USER_SCHEMA), create_local_df(
            spark, [], _LISTING_SCHEMA
        )
    user_indexer = _IdIndexer(ratings, "user_id", "user")
    item_indexer = _IdIndexer(ratings, "product_id", "item")
    indexed_ratings = materialize(
        item_indexer.attach(user_indexer.attach(ratings.frame)).select(
            "user", "item", "rating"
        )
    )

    parallelism = min(
        spark.sparkContext.defaultParallelism, ratings.rows // MIN_RATINGS_PER_BLOCK
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=penalty,
        implicitPrefs=True,
        alpha=_CONFIDENCE_ALPHA,
        seed=seed,
    )
    model = als.setNumBlocks(
        max(1, parallelism, ratings.rows // RATINGS_PER_BLOCK)
    ).fit(indexed_ratings)
    return user_indexer.restore(model.userFactors), item_indexer.restore(
        model.itemFactors
    )


class _IdIndexer:
    """Maps the ids in ``key`` to and from the unique 32-bit indices that ALS requires."""

    def __init__(self, ratings: SizedDataFrame, key: str, number: str):
        self._key, self._number = key, number
        indexed_ids = number_rows(ratings.frame.select(key).distinct(), [key], number)
        self._table = materialize_with_stats(
            indexed_ids.withColumn(number, col(number).cast("int"))
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self._table, [self._key])

    def restore(self, factors: DataFrame) -> DataFrame:
        return (
            factors.toDF(self._number, "factors")
            .join(self._table.frame, self._number)
            .select(self._key, "factors")
        )
