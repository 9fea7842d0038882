"""Listing text jobs: TF-IDF features, text embeddings, image-text fusion and search."""

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from stallsight.functions.measures import Cosine, PictureAndWords
from stallsight.functions.seeded import DEFAULT_SEED, uniform
from stallsight.functions.text import listing_text, tokens
from stallsight.functions.vectors import EMBEDDING_LENGTH
from stallsight.operators import joins
from stallsight.operators.checks import usable
from stallsight.operators.classifiers import fit_network, predict_with_network
from stallsight.operators.embedding import ImageModel, embed_images
from stallsight.operators.joins import lookup_join, shuffle_join
from stallsight.operators.listing_search import find_top_listings
from stallsight.operators.pictures import filter_readable, select_unreadable
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
    rename_match_ids,
)
from stallsight.operators.text_features import (
    Corpus,
    count_terms,
    index_corpus,
    search_distinct_queries,
    build_term_vectors,
    with_tf_idf,
)
from stallsight.operators.text_model import TEXT_VECTOR_LENGTH, TextModel
from stallsight.operators.vector_index import fuse_vectors
from stallsight.operators.word_index import InvertedIndex
from stallsight.plans.pictures import embed_samples, write_skipped_samples
from stallsight.plans.site import Site
from stallsight.sources.sinks import (
    current_version_path,
    new_version,
    read_output,
    write_table,
)
from stallsight.sources.weights import validate_unit_count
from stallsight.workspace import (
    create_local_df,
    materialize,
    materialize_partitioned,
    measured,
    resolve_output_folder,
    materialize_with_stats,
)


def description_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each token in each listing's description."""
    corpus = index_corpus(
        Site(spark, data_dir).listings, "product_id", col("product_description")
    )
    return with_tf_idf(*corpus).select(
        "product_id", "token", "term_count", "doc_count", "tf_idf"
    )


def _train_text_embeddings(
    listings: DataFrame, out: str, seed: int, *kept: str
) -> tuple[DataFrame, TextModel]:
    """Train and save ``text_model``. Return the listings with ``tokens`` and ``vector``, and the reloaded model."""
    documents = materialize(
        listings.select("product_id", *kept, tokens(listing_text()).alias("tokens"))
    )
    TextModel.fit(documents, "product_id", seed).save(f"{out}/text_model")
    model = TextModel.load(listings.sparkSession, f"{out}/text_model")
    return model.embed(documents, "product_id"), model


def text_embeddings_learn(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train unsupervised text embeddings that place similar listings close together. Writes ``text_model``."""
    embedded, _ = _train_text_embeddings(
        Site(spark, data_dir).listings, resolve_output_folder(spark, out_dir), seed
    )
    token_count = size("tokens").cast("bigint").alias("token_count")
    return embedded.select("product_id", token_count, col("vector").alias("embedding"))


def _build_fused_vectors(site: Site, out: str, seed: int) -> DataFrame:
    embedded, _ = _train_text_embeddings(site.labelled_listings, out, seed, "label")
    text_vectors = embedded.select(
        "product_id", "label", col("vector").alias("text_vector")
    )
    return fuse_vectors(text_vectors, site.listing_vectors)


def fused_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Concatenate each listing's image and text embeddings. Writes ``fused_vectors`` and ``text_model``."""
    out = resolve_output_folder(spark, out_dir)
    fused_vectors = write_table(
        _build_fused_vectors(Site(spark, data_dir), out, seed), f"{out}/fused_vectors"
    )
    return fused_vectors.select(
        "product_id",
        "label",
        "has_image",
        F.slice("fused", 1, EMBEDDING_LENGTH).alias("image_vector"),
        F.slice("fused", EMBEDDING_LENGTH + 1, TEXT_VECTOR_LENGTH).alias("text_vector"),
        "fused",
    )


def fusion_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hidden_units: int = 32,
    iterations: int = 20,
    held_out: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an MLP with one hidden layer on fused vectors, and predict categories for the ``held_out`` fraction.

    Writes ``fusion_model`` (the network and its label decoder) and ``text_model``.
    """
    site = Site(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    validate_unit_count(spark, site.encoder.classes, "the output layer")
    listings = materialize(_build_fused_vectors(site, out, seed).filter("has_image"))
    is_held_out = uniform(seed, "product_id") < held_out
    model_path = f"{out}/fusion_model"
    if listings.filter(~is_held_out).isEmpty():
        return create_local_df(
            spark,
            [],
            "product_id string, label int, predicted_label int, confidence double",
        )
    with new_version(spark, model_path) as version_dir:
        layers = [
            EMBEDDING_LENGTH + TEXT_VECTOR_LENGTH,
            hidden_units,
            site.encoder.classes,
        ]
        fit_network(
            listings.filter(~is_held_out), "fused", layers, iterations, seed
        ).save(f"{version_dir}/model")
        site.encoder.save(f"{version_dir}/decoder")

    model = MultilayerPerceptronClassificationModel.load(
        f"{current_version_path(spark, model_path)}/model"
    )
    predictions = predict_with_network(listings.filter(is_held_out), "fused", model)
    return predictions.select("product_id", "label", "predicted_label", "confidence")


def text_search_top5(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    trained: str | None = None,
) -> DataFrame:
    """Return the top ``k`` listings for each text query, ranked by TF-IDF cosine similarity.

    Builds and writes ``word_index``. If ``trained`` is the ``out_dir`` of an earlier run, reuses that index instead.
    """
    site = Site(spark, data_dir)
    index_path = f"{trained or resolve_output_folder(spark, out_dir)}/word_index"
    index = (
        InvertedIndex.load(spark, index_path)
        if trained
        else InvertedIndex.build(site.listings, listing_text(), index_path)
    )
    matches = search_distinct_queries(
        site.text_requests, lambda queries: index.search(queries, k)
    )
    return rename_match_ids(matches, "request_id", "product_id", "score")


class SemanticSearch:
    """Embedding-based listing search using the ``text_model`` and ``listing_text_vectors`` saved in ``trained``."""

    def __init__(self, spark: SparkSession, trained: str):
        vectors = read_output(
            spark,
            f"{trained}/listing_text_vectors",
            "product_id string, vector array<float>",
        )
        self._model = TextModel.load(spark, f"{trained}/text_model")
        self._listings = measured(as_items(vectors, "product_id", "vector"))

    @staticmethod
    def store(site: Site, out: str, seed: int) -> None:
        """Train the text model and save it with the embeddings of all listings."""
        embedded, _ = _train_text_embeddings(site.listings, out, seed)
        write_table(
            embedded.select("product_id", "vector"), f"{out}/listing_text_vectors"
        )

    def nearest(self, requests: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest listings for each distinct request with at least one in-vocabulary token."""

        def search(queries: DataFrame) -> DataFrame:
            return find_top_matches(
                self._model.embed_known(queries, "query_id"), self._listings, k, Cosine
            )

        return rename_match_ids(
            search_distinct_queries(requests, search),
            "request_id",
            "product_id",
            "score",
        )


def text_search_learned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = DEFAULT_SEED,
    trained: str | None = None,
) -> DataFrame:
    """Return the nearest listings for each text query, using the saved ``text_model`` and ``listing_text_vectors``.

    Set ``trained`` to the ``out_dir`` of an earlier run to skip training.
    """
    site = Site(spark, data_dir)
    model_dir = trained or resolve_output_folder(spark, out_dir)
    if trained is None:
        SemanticSearch.store(site, model_dir, seed)
    return SemanticSearch(spark, model_dir).nearest(site.text_requests, k)


def _with_term_vectors(requests: DataFrame, corpus: Corpus) -> DataFrame:
    term_counts = count_terms(requests, "request_id", tokens(col("query_text")))
    return shuffle_join(
        requests,
        build_term_vectors(term_counts, corpus.vocabulary, "request_id"),
        ["request_id"],
        "left",
    )


def multimodal_search(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Return the top ``k`` listings for each vector-and-text query, ranked by combined image and text score."""
    site = Site(spark, data_dir, reuse)
    corpus = index_corpus(site.listings, "product_id", listing_text())
    queries = _with_term_vectors(materialize(usable(site.vector_requests)), corpus)
    items = shuffle_join(
        site.listing_vectors,
        build_term_vectors(*corpus, "product_id"),
        ["product_id"],
        "left",
    )
    matches = find_top_matches(
        as_queries(queries, "request_id", "query_vector", "terms"),
        as_items(items, "product_id", "embedding", "terms"),
        k,
        PictureAndWords,
        decimals=9,
    )
    return rename_match_ids(
        matches, "request_id", "product_id", *PictureAndWords.outputs
    )


def upload_words_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    model: ImageModel | None = None,
    weights: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Return the top ``k`` listings per uploaded image and query text, each with its best-matching image.

    Uploads and catalogue images are embedded with the same model. Unreadable ones are reported in
    ``unreadable_uploads`` and ``skipped_samples`` respectively.
    """
    site = Site(spark, data_dir, reuse, weights=weights)
    out = resolve_output_folder(spark, out_dir)
    model, corpus = site.image_model(model), index_corpus(
        site.listings, "product_id", listing_text(), partitioned=True
    )
    uploads = site.map_uploads(
        lambda files: embed_images(files, model, crop=True),
        "similar_images",
        "query_text",
    )
    uploads = materialize_partitioned(uploads)
    samples = materialize_with_stats(site.samples.select("image_id", "product_id"))
    term_vectors = materialize_with_stats(build_term_vectors(*corpus, "product_id"))
    # If neither side can be broadcast, join samples to term vectors first so image embeddings are shuffled only once.
    join_terms_first = min(samples.size, term_vectors.size) > joins.BROADCAST_BYTES
    samples_to_embed = (
        lookup_join(samples.frame, term_vectors, ["product_id"], "left")
        if join_terms_first
        else samples
    )
    embedded = materialize(
        embed_samples(samples_to_embed, site.picture_files(folder), model)
    )
    write_table(select_unreadable(uploads, "request_id"), f"{out}/unreadable_uploads")
    write_skipped_samples(samples, embedded, out)

    queries = as_queries(
        _with_term_vectors(filter_readable(uploads), corpus),
        "request_id",
        "embedding",
        "terms",
    )
    images = (
        filter_readable(embedded)
        if join_terms_first
        else lookup_join(
            filter_readable(embedded), term_vectors, ["product_id"], "left"
        )
    )
    matches = find_top_listings(
        queries, images.withColumnRenamed("embedding", "vector"), k
    )
    request_id = col("query_id").alias("request_id")
    return matches.select(
        request_id, "rank", "product_id", "image_id", *PictureAndWords.outputs
    )
