"""Jobs that rerank search results and evaluate the rankings shown to users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.operators import rerank
from stallsight.operators.checks import usable
from stallsight.operators.debiasing import (
    PROPENSITY_ITERATIONS,
    PairwiseRanker,
    compare_rankings,
    estimate_slot_propensities,
)
from stallsight.operators.joins import lookup_join
from stallsight.operators.ranking import top_k
from stallsight.operators.recommend import category_affinity, count_interest
from stallsight.operators.rerank import ListingActivity, ClickModel
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
    rename_match_ids,
)
from stallsight.operators.splits import is_within_latest_days
from stallsight.plans.site import Site
from stallsight.plans.text import SemanticSearch
from stallsight.sources.sinks import read_output, write_table
from stallsight.workspace import (
    materialize,
    resolve_output_folder,
    materialize_with_stats,
)

DEFAULT_NUM_CANDIDATES = 20
HELD_OUT_DAYS = 14

_IMPRESSION_COLUMNS = ("request_id", "slot", "product_id", "clicked")


def personalized_rank(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    candidates: int = DEFAULT_NUM_CANDIDATES,
    affinities: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Rerank the listings nearest to each query vector by the user's category affinities.

    Affinities are computed from the user's full interaction history, or read from ``affinities``, the ``out_dir``
    of ``live_affinity_stream``.
    """
    site = Site(spark, data_dir, reuse)
    queries = materialize_with_stats(
        as_queries(
            usable(site.vector_requests), "request_id", "query_vector", "user_id"
        )
    )
    items = as_items(site.listing_vectors, "product_id", "embedding", "label")
    matches = find_top_matches(queries, items, candidates, decimals=6)
    neighbors = rename_match_ids(
        matches, "request_id", "product_id", "user_id", "label", "distance"
    )
    query_users = queries.frame.select("user_id").distinct()
    if affinities is None:
        interactions = site.table("interactions").drop("event_time", "received_at")
        interactions = lookup_join(interactions, query_users, ["user_id"], "semi")
        affinity = category_affinity(count_interest(interactions, site.listing_labels))
    else:
        affinity = lookup_join(
            read_output(spark, f"{affinities}/live_affinity"),
            query_users,
            ["user_id"],
            "semi",
        )
    ranked = rerank.personalize(neighbors, affinity, k)
    return ranked.select(
        "request_id", "rank", "product_id", "distance", "affinity", "adjusted_distance"
    )


def load_site_activity(site: Site) -> ListingActivity:
    """Load the listing and interaction data used to compute ranking features."""
    return ListingActivity.of(site.labelled_listings, site.table("interactions"))


def _build_impression_features(site: Site, activity: ListingActivity) -> DataFrame:
    impressions = site.table("search_impressions")
    distances = rerank.compute_result_distances(
        impressions, usable(site.vector_requests), site.listing_vectors
    )
    return activity.describe(impressions, site.table("search_requests"), distances)


def _is_held_out(site: Site, days: int) -> Column:
    return is_within_latest_days(site.table("search_requests"), "requested_at", days)


def rerank_features(
    spark: SparkSession, data_dir: str, reuse: str | None = None
) -> DataFrame:
    """Compute relevance, popularity and user affinity features for each impression, as of the request time."""
    site = Site(spark, data_dir, reuse)
    return _build_impression_features(site, load_site_activity(site)).select(
        *_IMPRESSION_COLUMNS, *rerank.FEATURES
    )


def rerank_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: str = "logistic",
    held_out_days: int = HELD_OUT_DAYS,
    seed: int = DEFAULT_SEED,
    trained: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Train a ``click_model`` on earlier clicks and rerank the search results from the last ``held_out_days``.

    With no earlier click feedback, the original order is preserved. If ``trained`` is set to the ``out_dir`` of a
    previous run, that run's model is used instead.
    """
    site = Site(spark, data_dir, reuse)
    model_path = f"{trained or resolve_output_folder(spark, out_dir)}/click_model"
    features = materialize(_build_impression_features(site, load_site_activity(site)))
    is_held_out = _is_held_out(site, held_out_days)
    if trained is None:
        ClickModel.fit(features.filter(~is_held_out), learner, seed).save(
            spark, model_path
        )
    scored = ClickModel.load(spark, model_path).score(features.filter(is_held_out))
    return rerank.rank_results(scored).select(*_IMPRESSION_COLUMNS, "score", "new_rank")


def train_and_save_search_models(
    site: Site,
    activity: ListingActivity,
    out: str,
    learner: str = "logistic",
    held_out_days: int = HELD_OUT_DAYS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train and save all text search models. ``click_model`` is written last, so it serves as a completion marker."""
    SemanticSearch.store(site, out, seed)
    train_features = materialize(
        _build_impression_features(site, activity).filter(
            ~_is_held_out(site, held_out_days)
        )
    )
    ClickModel.fit(train_features, learner, seed).save(site.spark, f"{out}/click_model")


class RankedSearch:
    """Serves text search requests using the models that ``train_and_save_search_models`` saved in ``trained``."""

    def __init__(self, spark: SparkSession, trained: str, activity: ListingActivity):
        self._retrieval = SemanticSearch(spark, trained)
        self._activity = activity
        self._clicks = ClickModel.load(spark, f"{trained}/click_model")

    def answer(
        self,
        requests: DataFrame,
        retrieved: int = DEFAULT_NUM_CANDIDATES,
        few: bool = False,
    ) -> DataFrame:
        """Return the ``retrieved`` nearest listings for each distinct request, ranked by click probability."""
        candidates = self._retrieval.nearest(requests, retrieved).toDF(
            "request_id", "slot", "product_id", "similarity"
        )
        scored = self._clicks.score(
            self._activity.describe(materialize(candidates), requests, few=few)
        )
        feature_cols = ["similarity", "text_overlap", "popularity", "affinity"]
        return top_k(scored, ["request_id"], [desc("score"), "slot"], retrieved).select(
            "request_id",
            "rank",
            "product_id",
            col("slot").alias("retrieval_rank"),
            *feature_cols,
            "score",
        )


def search_rerank_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrieved: int = DEFAULT_NUM_CANDIDATES,
    learner: str = "logistic",
    held_out_days: int = HELD_OUT_DAYS,
    seed: int = DEFAULT_SEED,
    trained: str | None = None,
) -> DataFrame:
    """Find the ``retrieved`` nearest listings for each text query and rerank them by click probability.

    Saves the same artifacts as ``text_search_learned`` and ``rerank_model``, then loads them for inference.
    Training is skipped if ``trained`` is set to the ``out_dir`` of a previous run.
    """
    site = Site(spark, data_dir)
    model_dir = trained or resolve_output_folder(spark, out_dir)
    activity = load_site_activity(site)
    if trained is None:
        train_and_save_search_models(
            site, activity, model_dir, learner, held_out_days, seed
        )
    return RankedSearch(spark, model_dir, activity).answer(
        site.text_requests, retrieved
    )


def _join_impressions_to_requests(site: Site) -> DataFrame:
    requests = (
        site.table("search_requests")
        .select("request_id", "endpoint", "requested_at")
        .distinct()
    )
    return lookup_join(
        site.table("search_impressions"), requests, ["request_id"]
    ).distinct()


def click_position_bias(
    spark: SparkSession, data_dir: str, rounds: int = PROPENSITY_ITERATIONS
) -> DataFrame:
    """Estimate position bias: the effect of a result's slot on click probability, controlling for the listing."""
    return estimate_slot_propensities(
        _join_impressions_to_requests(Site(spark, data_dir)), rounds
    )


def rerank_debiased_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_days: int = HELD_OUT_DAYS,
    trained: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Train a pairwise ranker on clicks corrected for position bias and evaluate it on the latest held-out searches.

    Writes ``pairwise_ranker`` with its propensities, and the mean NDCG per endpoint before and after reranking to
    ``ranking_report``. If ``trained`` is set to the ``out_dir`` of a previous run, that run's ranker is used instead.
    """
    site = Site(spark, data_dir, reuse)
    out = resolve_output_folder(spark, out_dir)
    features = materialize(_build_impression_features(site, load_site_activity(site)))
    impressions = _join_impressions_to_requests(site)
    is_held_out = _is_held_out(site, held_out_days)
    model_path = f"{trained or out}/pairwise_ranker"
    if trained is None:
        PairwiseRanker.fit(
            features.filter(~is_held_out),
            estimate_slot_propensities(impressions.filter(~is_held_out)),
        ).save(model_path)
    scores = (
        PairwiseRanker.load(spark, model_path)
        .score(features.filter(is_held_out))
        .select("request_id", "slot", "score")
    )
    request_metrics = materialize(
        compare_rankings(
            impressions.filter(is_held_out).join(scores, ["request_id", "slot"], "left")
        )
    )
    ndcg_means = (avg(name).alias(name) for name in ("shown_ndcg", "new_ndcg"))
    write_table(
        request_metrics.groupBy("endpoint").agg(
            count("*").alias("requests"), *ndcg_means
        ),
        f"{out}/ranking_report",
    )
    return request_metrics


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for the rankings shown to users, per search endpoint."""
    site = Site(spark, data_dir)
    return rerank.evaluate_rankings(
        site.table("search_impressions"), site.table("search_requests")
    )
