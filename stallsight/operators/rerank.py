"""Rerank search results by user affinity or a click model, and evaluate ranking quality."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.text import tokens
from stallsight.functions.vectors import array_literal
from stallsight.operators.joins import count_prior_events, lookup_join
from stallsight.operators.pair_distances import compute_pair_distances
from stallsight.operators.ranking import number_rows_within_groups, top_k
from stallsight.operators.search import DEFAULT_NUM_NEIGHBORS, as_items, as_queries
from stallsight.sources.files import exists
from stallsight.sources.sinks import current_version_path, new_version
from stallsight.workspace import SizedDataFrame, materialize, materialize_with_stats

FEATURES = ("text_overlap", "distance", "popularity", "affinity")
# SQL expressions over FEATURES. A null distance is informative, so it gets an indicator and the row is kept.
MODEL_INPUTS = {
    "text_overlap": "text_overlap",
    "has_distance": "double(distance is not null)",
    "root_distance": "coalesce(sqrt(distance), 0D)",
    "log_popularity": "log1p(popularity)",
    "affinity": "affinity",
}
# Task completion order adds floating-point noise to a fitted model. Round scores so it does not affect ranks.
SCORE_DECIMALS = 9
NDCG_DEPTH = 5

_RESULT_KEYS = ["request_id", "slot"]


def personalize(
    candidates: DataFrame, affinity: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Discount each candidate's ``distance`` by the user's label affinity and return the top ``k`` per request."""
    user_affinity = affinity.select("user_id", "label", "affinity")
    joined = lookup_join(
        candidates, user_affinity, ["user_id", "label"], "left"
    ).fillna(0.0, "affinity")
    adjusted = joined.withColumn(
        "adjusted_distance", col("distance") / (1 + col("affinity"))
    )
    return top_k(
        adjusted, ["request_id"], [F.round("adjusted_distance", 6), "product_id"], k
    )


class ListingActivity(NamedTuple):
    """The ``listings`` and their deduplicated ``events``, used to compute point-in-time features."""

    listings: SizedDataFrame
    events: DataFrame

    @classmethod
    def of(cls, listings: DataFrame, interactions: DataFrame) -> ListingActivity:
        """Key events by listing row position, a compact surrogate key, as they are shuffled and sorted repeatedly."""
        lookup = materialize_with_stats(
            listings.select(
                "product_id", col("row_pos").alias("listing"), "label", "product_name"
            )
        )
        events = interactions.select(
            "event_id", "user_id", "product_id", col("received_at").alias("at")
        )
        events = lookup_join(
            events, lookup.select("product_id", "listing", "label"), ["product_id"]
        )
        return cls(
            lookup, materialize(events.drop("product_id").distinct().drop("event_id"))
        )

    def describe(
        self,
        results: DataFrame,
        requests: DataFrame,
        distances: DataFrame | None = None,
        few: bool = False,
    ) -> DataFrame:
        """Return each result with its ``requested_at`` and the ``FEATURES`` as of that time.

        Only events received strictly before the request count, which prevents label leakage. ``distances`` is keyed
        by request and product. Set ``few`` for a small batch of requests to filter and pre-aggregate events first.
        """
        impressions = materialize(_with_text_overlap(results, requests, self.listings))
        key_sets = (["listing"], ["user_id", "label"])
        listing_events, user_events = (
            self._around(impressions, keys) if few else self.events for keys in key_sets
        )
        features = count_prior_events(
            impressions, listing_events, "listing", "at", {"popularity": []}
        )
        features = features.join(
            _compute_affinities(impressions, user_events), _RESULT_KEYS, "left"
        ).fillna(0.0, "affinity")
        if distances is None:
            features = features.withColumn("distance", lit(None).cast("double"))
        else:
            features = features.join(distances, ["request_id", "product_id"], "left")
        return features.select(
            *results.columns, col("at").alias("requested_at"), *FEATURES
        )

    def _around(self, impressions: DataFrame, keys: list[str]) -> DataFrame:
        time = unix_micros("at")
        min_time, max_time = impressions.agg(F.min(time), F.max(time)).first()
        relevant = lookup_join(
            self.events.filter(time < max_time),
            impressions.select(keys[0]).distinct(),
            keys[:1],
            "semi",
        )
        clamped_time = timestamp_micros(greatest(time, lit((min_time or 0) - 1))).alias(
            "at"
        )
        return materialize(
            relevant.groupBy(*keys, clamped_time).agg(count("*").alias("events"))
        )


def compute_result_distances(
    results: DataFrame, query_vectors: DataFrame, listing_vectors: DataFrame
) -> DataFrame:
    """Compute ``distance`` for each distinct request-product pair in ``results`` where both have a vector."""
    pairs = results.select(
        col("request_id").alias("query_id"), col("product_id").alias("item_id")
    )
    queries = as_queries(query_vectors, "request_id", "query_vector")
    distances = compute_pair_distances(
        pairs, queries, as_items(listing_vectors, "product_id", "embedding")
    )
    return distances.toDF("request_id", "product_id", "distance")


def _with_text_overlap(
    impressions: DataFrame, requests: DataFrame, listings: SizedDataFrame
) -> DataFrame:
    """Join distinct impressions to requests and listings, adding the fraction of query tokens in the product name."""
    query_tokens = array_distinct(tokens(col("query_text"))).alias("words")
    queries = requests.select(
        "request_id", col("requested_at").alias("at"), "user_id", query_tokens
    ).distinct()
    joined = lookup_join(
        lookup_join(impressions.distinct(), queries, ["request_id"]),
        listings,
        ["product_id"],
    )
    overlap = try_divide(
        size(array_intersect("words", tokens(col("product_name")))), size("words")
    )
    return joined.withColumn("text_overlap", coalesce(overlap, lit(0.0))).drop(
        "words", "product_name"
    )


def _compute_affinities(impressions: DataFrame, events: DataFrame) -> DataFrame:
    user_impressions = impressions.dropna(subset="user_id").select(
        *_RESULT_KEYS, "user_id", "label", "at"
    )
    count_keys = {"anywhere": [], "on_label": ["label"]}
    event_counts = count_prior_events(
        user_impressions, events.dropna(subset="user_id"), "user_id", "at", count_keys
    )
    return event_counts.select(
        *_RESULT_KEYS, try_divide("on_label", "anywhere").alias("affinity")
    )


@dataclass(frozen=True)
class ClickModel:
    """Predicts click probability from ``FEATURES`` using ``logistic`` regression or gradient-boosted ``trees``."""

    learner: str
    fitted: LogisticRegressionModel | GBTClassificationModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, learner: str = "logistic", seed: int = DEFAULT_SEED
    ) -> ClickModel:
        """Train on rows where ``clicked`` is not null. If there are none, the model scores every result as 0."""
        if learner == "logistic":
            estimator = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4)
        elif learner == "trees":
            estimator = GBTClassifier(
                maxIter=20, maxDepth=3, minInstancesPerNode=20, seed=seed
            )
        else:
            raise ValueError("learner must be 'logistic' or 'trees'")
        examples = examples.dropna(subset="clicked")
        if examples.isEmpty():
            return cls(learner, None)
        # Mark the label as binary so that training works even with no positive examples.
        label = (
            col("clicked")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}})
        )
        return cls(
            learner,
            estimator.fit(
                examples.select(_assemble_model_inputs().alias("features"), label)
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted click probability as ``score``."""
        if self.fitted is None:
            return df.withColumn("score", lit(0.0))
        predictions = self.fitted.transform(
            df.withColumn("features", _assemble_model_inputs())
        )
        score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
        return predictions.select(*df.columns, score.alias("score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version, in a subdirectory named after its learner."""
        with new_version(spark, path) as version_dir:
            if self.fitted is not None:
                self.fitted.save(f"{version_dir}/{self.learner}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        """Load the current version of a model written by ``save``."""
        version_dir = current_version_path(spark, path)
        for learner, model_cls in (
            ("logistic", LogisticRegressionModel),
            ("trees", GBTClassificationModel),
        ):
            if exists(spark, f"{version_dir}/{learner}"):
                return cls(learner, model_cls.load(f"{version_dir}/{learner}"))
        return cls("logistic", None)


def _assemble_model_inputs() -> Column:
    return array_to_vector(array(*map(expr, MODEL_INPUTS.values())))


def rank_results(scored: DataFrame) -> DataFrame:
    """Add a 1-based ``new_rank`` within each request by descending ``score``, breaking ties by original slot."""
    numbered = number_rows_within_groups(
        scored, ["request_id"], [desc("score"), "slot"], "place", "results"
    )
    return numbered.select(
        *scored.columns, (col("place") + 1).cast("int").alias("new_rank")
    )


def discounted_gain(rank: Column, clicked: Column, depth: int = NDCG_DEPTH) -> Column:
    """Return the DCG contribution of a result at the given 1-based ``rank``."""
    return when(clicked & (rank <= depth), 1 / log2(rank + 1.0)).otherwise(0.0)


def ideal_dcg(clicks_col: str, depth: int = NDCG_DEPTH) -> Column:
    """Return the DCG of a page with all clicked results ranked first, or null if it has no clicks."""
    cumulative_gains = array_literal(
        accumulate(1 / math.log2(i + 2) for i in range(depth)), "double"
    )
    return get(cumulative_gains, (least(clicks_col, lit(depth)) - 1).cast("int"))


def evaluate_rankings(
    impressions: DataFrame, requests: DataFrame, depth: int = NDCG_DEPTH
) -> DataFrame:
    """Compute mean reciprocal rank and NDCG at ``depth`` per endpoint. A null ``clicked`` counts as no click."""
    clicked, slot = col("clicked"), col("slot")
    per_request = (
        impressions.select("request_id", "slot", "clicked")
        .distinct()
        .groupBy("request_id")
        .agg(
            count("*").alias("impressions"),
            count_if(clicked).alias("clicks"),
            F.max(when(clicked, 1 / slot).otherwise(0.0)).alias("reciprocal_rank"),
            F.sum(discounted_gain(slot, clicked, depth)).alias("gain"),
        )
    )
    return (
        per_request.join(
            requests.select("request_id", "endpoint").distinct(), "request_id"
        )
        .groupBy("endpoint")
        .agg(
            count("*").alias("requests"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            avg("reciprocal_rank").alias("mrr"),
            avg(col("gain") / ideal_dcg("clicks", depth)).alias(f"ndcg_at_{depth}"),
        )
    )
