"""Image vector indexing and nearest-neighbour search jobs. Distances are squared Euclidean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    conv,
    count,
    count_if,
    lit,
    regexp_extract_all,
    transform,
    try_divide,
)

from stallsight.functions.seeded import DEFAULT_SEED
from stallsight.functions.vectors import (
    EMBEDDING_LENGTH,
    squared_distance,
    squared_norm,
)
from stallsight.operators.approximate import IvfIndex
from stallsight.operators.cells import train_cells
from stallsight.operators.checks import select_rejected_rows, usable
from stallsight.operators.embedding import ImageModel, embed_images
from stallsight.operators.index_updates import (
    list_index_entries,
    remove_vectors,
    upsert_vectors,
)
from stallsight.operators.joins import lookup_join, shuffle_join
from stallsight.operators.pictures import letterbox, filter_readable, select_unreadable
from stallsight.operators.quantization import (
    RETAINED_VARIANCE,
    SAMPLE_ROWS,
    ProductQuantizer,
)
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
    rename_match_ids,
    find_nearest_to_vector,
)
from stallsight.operators.vector_index import (
    attach_vectors,
    get_latest_vectors,
    find_similar_listings,
)
from stallsight.plans.imports import vector_index_upsert
from stallsight.plans.pictures import image_folder_clean, write_embeddings
from stallsight.plans.site import Site
from stallsight.sources.sinks import output_exists, read_output, write_table
from stallsight.workspace import (
    materialize,
    resolve_output_folder,
    materialize_with_stats,
)


def vector_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each image's latest vector to ``vector_index``, or to ``unusable_vectors`` if it is malformed."""
    out = resolve_output_folder(spark, out_dir)
    validated = materialize(
        get_latest_vectors(Site(spark, data_dir).table("image_embeddings"))
    )
    write_table(
        select_rejected_rows(validated, "image_id", "row_pos", "embedding"),
        f"{out}/unusable_vectors",
    )
    return write_table(
        usable(validated).withColumn("squared_norm", squared_norm(col("embedding"))),
        f"{out}/vector_index",
    )


def vector_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the images whose latest vector is malformed so they can be re-embedded."""
    validated = get_latest_vectors(Site(spark, data_dir).table("image_embeddings"))
    return select_rejected_rows(
        validated.withColumn("length", array_size("embedding")),
        "image_id",
        "row_pos",
        "length",
    )


def knn_first_image(
    spark: SparkSession,
    data_dir: str,
    vector: Sequence[float] | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Find the images nearest to ``vector``, which defaults to the first indexed vector as a sanity check."""
    index = Site(spark, data_dir, reuse).index
    query_id = None
    if vector is None:
        index = materialize(index)
        first_row = (
            index.orderBy("row_pos", "image_id").select("image_id", "embedding").first()
        )
        query_id, vector = first_row or (None, [0.0] * EMBEDDING_LENGTH)
    return find_nearest_to_vector(index, vector, k).select(
        lit(query_id).cast("string").alias("query_id"), "*"
    )


def knn_self_top5(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Find the exact nearest neighbours of every indexed image, including self-matches."""
    index = materialize_with_stats(Site(spark, data_dir, reuse).index)
    matches = find_top_matches(
        as_queries(index, "image_id", "embedding"),
        as_items(index, "image_id", "embedding"),
        k,
    )
    return rename_match_ids(matches, "image_id", "neighbor_id", "distance")


def _find_exact_neighbors(
    site: Site, requests: DataFrame, k: int, vector: str = "query_vector"
) -> DataFrame:
    matches = find_top_matches(
        as_queries(requests, "request_id", vector),
        as_items(site.index, "image_id", "embedding"),
        k,
    )
    return rename_match_ids(matches, "request_id", "image_id", "distance")


def _filter_valid_requests(site: Site, out: str) -> DataFrame:
    requests = materialize(
        site.vector_requests.select("request_id", "query_vector", "reason")
    )
    write_table(
        select_rejected_rows(requests, "request_id"), f"{out}/unusable_requests"
    )
    return usable(requests)


def knn_requests_top5(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Run an exact k-NN search for each vector request. Malformed queries are written to ``unusable_requests``."""
    site = Site(spark, data_dir, reuse)
    return _find_exact_neighbors(
        site, _filter_valid_requests(site, resolve_output_folder(spark, out_dir)), k
    )


def knn_decoded(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Enrich vector search results with each matched image's product, price and category."""
    site = Site(spark, data_dir, reuse)
    neighbors = _find_exact_neighbors(site, usable(site.vector_requests), k)
    listings = site.listings.select(
        "product_id", "product_name", "price", "root_category"
    )
    image_listings = lookup_join(
        site.samples.select("image_id", "product_id", "label"), listings, ["product_id"]
    )
    return lookup_join(neighbors, image_listings, ["image_id"], "left").select(
        *neighbors.columns,
        "product_id",
        "product_name",
        "price",
        "label",
        "root_category",
    )


def knn_category_precision(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Compute precision@k per class: the fraction of neighbours from other listings that share the query's label."""
    site = Site(spark, data_dir, reuse)
    samples = materialize_with_stats(
        attach_vectors(
            site.samples.select("image_id", col("product_id").alias("owner"), "label"),
            site.index,
        )
    )
    queries = as_queries(samples, "image_id", "embedding", "owner", "label")
    items = as_items(
        samples, "image_id", "embedding", "owner", col("label").alias("neighbor_label")
    )
    neighbors = find_top_matches(queries, items, k).select("label", "neighbor_label")
    counts = (
        neighbors.unionByName(samples.frame.select("label"), allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count_if(col("neighbor_label").isNull()).alias("samples"),
            count("neighbor_label").alias("neighbors"),
            count_if(col("neighbor_label") == col("label")).alias("same_label"),
        )
    )
    precision = try_divide("same_label", "neighbors").alias(f"precision_at_{k}")
    return site.encoder.decode(counts).select(
        "label", "root_category", "samples", "neighbors", "same_label", precision
    )


def similar_images_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    model: ImageModel | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Embed a centre crop of each uploaded image and find its nearest neighbours.

    Uploads that cannot be decoded as images are written to ``unreadable_uploads``.
    """
    site = Site(spark, data_dir, reuse)
    model = site.image_model(model, for_search=True)
    uploads = materialize(
        site.map_uploads(
            lambda files: embed_images(files, model, crop=True), "similar_images"
        )
    )
    write_table(
        select_unreadable(uploads, "request_id"),
        f"{resolve_output_folder(spark, out_dir)}/unreadable_uploads",
    )
    return _find_exact_neighbors(site, filter_readable(uploads), k, "embedding")


def catalogue_to_search_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    model: ImageModel | None = None,
    weights: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Clean, embed and index the catalogue images, then run image search requests against the new index.

    Uploads get the same preprocessing as catalogue images. Writes the outputs of ``image_folder_clean``, plus
    ``vector_index`` (which other searches can ``reuse``), ``embeddings_json``, ``skipped_samples``
    and ``unreadable_uploads``.
    """
    site = Site(spark, data_dir, reuse, weights=weights)
    out = resolve_output_folder(spark, out_dir)
    model = site.image_model(model)
    image_folder_clean(spark, data_dir, out, folder)
    samples = site.samples.select("image_id", "product_id", "label")
    index = write_embeddings(
        samples, site.picture_files(cleaned=out), model, out, "vector_index"
    )

    def clean_and_embed(files: DataFrame) -> DataFrame:
        return embed_images(
            letterbox(files).select("request_id", "status", "content"), model
        )

    uploads = materialize(site.map_uploads(clean_and_embed, "similar_images"))
    write_table(
        select_unreadable(uploads, "request_id", "status").drop("error"),
        f"{out}/unreadable_uploads",
    )
    queries = as_queries(filter_readable(uploads), "request_id", "embedding")
    matches = find_top_matches(
        queries, as_items(index, "image_id", "embedding", "product_id", "label"), k
    )
    return rename_match_ids(
        matches, "request_id", "image_id", "product_id", "label", "distance"
    )


def folder_images_search(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    model: ImageModel | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Find the nearest neighbours of every readable image in the ``image_files`` table, or in ``folder`` if given."""
    site = Site(spark, data_dir, reuse)
    model = site.image_model(model, for_search=True)
    embeddings = filter_readable(
        embed_images(
            site.picture_files(folder).select("file_name", "content"), model, crop=True
        )
    )
    matches = find_top_matches(
        as_queries(embeddings, "file_name", "embedding"),
        as_items(site.index, "image_id", "embedding"),
        k,
    )
    return rename_match_ids(matches, "file_name", "image_id", "distance")


def index_cells_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    reuse: str | None = None,
) -> DataFrame:
    """Cluster the indexed vectors into IVF cells and write the centroids to ``cell_centres``."""
    assignments, centroids = train_cells(Site(spark, data_dir, reuse).index, seed=seed)
    write_table(
        centroids.frame, f"{resolve_output_folder(spark, out_dir)}/cell_centres"
    )
    distance = squared_distance(col("embedding"), col("centre")).alias("distance")
    return lookup_join(assignments, centroids, ["cell"]).select(
        "image_id", "cell", "cell_size", distance
    )


def ann_self_top5(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
    seed: int = DEFAULT_SEED,
    reuse: str | None = None,
) -> DataFrame:
    """Find each image's approximate nearest neighbours in the ``probes`` nearest cells, excluding self-matches."""
    index = materialize_with_stats(Site(spark, data_dir, reuse).index)
    queries = as_queries(index.frame, "image_id", "embedding")
    matches = IvfIndex.build(index, seed=seed).search(
        queries, k, probes, others_only=True
    )
    return rename_match_ids(matches, "image_id", "neighbor_id", "distance")


def ann_requests_top5(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
    cell_index: str | None = None,
    compressed: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Run vector requests against a persisted IVF index. Malformed queries are written to ``unusable_requests``.

    ``cell_index`` is the path of an index from a previous run. If omitted, a new index is built and written to
    ``cell_index``. If ``compressed`` is set to the ``out_dir`` of ``vector_index_compress``, the new index includes
    that run's product quantization (PQ) codes and uses them to select candidates. Returned distances are always exact.
    """
    site = Site(spark, data_dir, reuse)
    out = resolve_output_folder(spark, out_dir)
    index = (
        IvfIndex.load(spark, cell_index)
        if cell_index
        else _build_cell_index(site.index, out, compressed)
    )
    queries = as_queries(
        _filter_valid_requests(site, out), "request_id", "query_vector"
    )
    return rename_match_ids(
        index.search(queries, k, probes), "request_id", "image_id", "distance"
    )


def _build_cell_index(vectors: DataFrame, out: str, compressed: str | None) -> IvfIndex:
    if compressed is None:
        return IvfIndex.build(vectors, f"{out}/cell_index")
    spark = vectors.sparkSession
    quantizer = ProductQuantizer.load(spark, f"{compressed}/vector_decoder")
    codes = read_output(
        spark, f"{compressed}/vector_codes", "image_id string, code binary"
    )
    with_codes = shuffle_join(vectors, codes, ["image_id"], "left")
    newly_encoded = with_codes.filter(col("code").isNull()).withColumn(
        "code", quantizer.encode("embedding")
    )
    return IvfIndex.build(
        with_codes.dropna(subset="code").union(newly_encoded),
        f"{out}/cell_index",
        quantizer=quantizer,
    )


def ann_index_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
) -> DataFrame:
    """Upsert incoming embedding files into ``cell_index`` and find the neighbours of every changed image.

    The index is built from the flat index if it does not exist in ``out_dir``. Conflicts are resolved and the result
    is persisted by ``vector_index_upsert``. Only affected shards are rewritten.
    """
    site = Site(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    index_path = f"{out}/cell_index"
    index = (
        IvfIndex.load(spark, index_path)
        if output_exists(spark, index_path)
        else IvfIndex.build(site.index, index_path)
    )
    changes = materialize(
        vector_index_upsert(spark, data_dir, out, folder).filter(
            col("action") != "kept"
        )
    )
    matches = upsert_vectors(index, changes).search(
        as_queries(changes, "image_id", "embedding"), k, probes
    )
    neighbors = rename_match_ids(matches, "image_id", "neighbor_id", "distance")
    neighbors_with_action = neighbors.join(
        changes.select("image_id", "action"), "image_id"
    )
    return neighbors_with_action.select(
        "image_id", "rank", "action", "neighbor_id", "distance"
    )


def ann_index_prune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
) -> DataFrame:
    """Delete images with no current listing from ``cell_index``, then run vector requests against the pruned index.

    The index is built from the flat index if it does not exist in ``out_dir``. Images deleted by this run are written
    to ``withdrawn_images``, and only affected shards are rewritten. Returns the results of ``ann_requests_top5``.
    """
    site = Site(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    index_path = f"{out}/cell_index"
    index = (
        IvfIndex.load(spark, index_path)
        if output_exists(spark, index_path)
        else IvfIndex.build(site.index, index_path)
    )
    orphaned_images = (
        list_index_entries(index)
        .select("image_id")
        .join(site.samples.select("image_id"), "image_id", "anti")
    )
    remove_vectors(index, write_table(orphaned_images, f"{out}/withdrawn_images"))
    return ann_requests_top5(spark, data_dir, out, k, probes, cell_index=index_path)


def vector_index_compress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kept_variance: float = RETAINED_VARIANCE,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
    trained: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Compress each indexed vector by at least 16x and return its PQ code, reconstruction and squared error.

    Writes ``vector_codes`` and ``vector_decoder``, the quantizer fitted on about ``sample_rows`` vectors. If
    ``trained`` is set to the ``out_dir`` of a previous run, that run's quantizer is reused and fitting is skipped.
    """
    index = materialize(Site(spark, data_dir, reuse).index)
    out = resolve_output_folder(spark, out_dir)
    if trained is None:
        quantizer = ProductQuantizer.fit(index, kept_variance, sample_rows, seed)
    else:
        quantizer = ProductQuantizer.load(spark, f"{trained}/vector_decoder")
    quantizer.save(spark, f"{out}/vector_decoder")
    codes = write_table(
        index.select("image_id", quantizer.encode("embedding").alias("code")),
        f"{out}/vector_codes",
    )

    reconstruction = ProductQuantizer.load(spark, f"{out}/vector_decoder").restore(
        "code"
    )
    with_reconstruction = lookup_join(index, codes, ["image_id"]).withColumn(
        "restored", reconstruction
    )
    code_values = transform(
        regexp_extract_all(F.hex("code"), lit(".."), 0), lambda byte: conv(byte, 16, 10)
    )
    squared_error = squared_distance(col("embedding"), col("restored")).alias(
        "squared_error"
    )
    return with_reconstruction.select(
        "image_id",
        code_values.cast("array<int>").alias("code"),
        "restored",
        squared_error,
    )


def compressed_search_top5(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Compress the index and run vector requests against the PQ codes, re-ranking top candidates by exact distance.

    Writes the outputs of ``vector_index_compress`` and ``ann_requests_top5``; the latter can reuse the ``cell_index``.
    """
    out = resolve_output_folder(spark, out_dir)
    vector_index_compress(spark, data_dir, out, reuse=reuse)
    return ann_requests_top5(
        spark, data_dir, out, k, probes, compressed=out, reuse=reuse
    )


def ann_recall(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    probes: int | None = None,
    cell_index: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Compute per-rank recall of the approximate index on vector requests, using exact search as ground truth.

    Use this metric to tune ``probes`` and to monitor a persisted ``cell_index`` after upserts.
    """
    site = Site(spark, data_dir, reuse)
    index = materialize_with_stats(site.index)
    queries = materialize_with_stats(
        as_queries(usable(site.vector_requests), "request_id", "query_vector")
    )
    exact_matches = find_top_matches(
        queries, as_items(index, "image_id", "embedding"), k
    )
    ann_index = (
        IvfIndex.load(spark, cell_index) if cell_index else IvfIndex.build(index)
    )
    ann_matches = ann_index.search(queries.frame, k, probes).select(
        "query_id", "item_id", lit(1).alias("hit")
    )
    comparison = exact_matches.join(ann_matches, ["query_id", "item_id"], "left")
    counts = comparison.groupBy("rank").agg(
        count("*").alias("answers"), count("hit").alias("found")
    )
    return counts.withColumn("recall", col("found") / col("answers"))


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse: str | None = None,
) -> DataFrame:
    """Average the image vectors of each listing and write the result to ``listing_vectors``."""
    return write_table(
        Site(spark, data_dir, reuse).listing_vectors,
        f"{resolve_output_folder(spark, out_dir)}/listing_vectors",
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    reuse: str | None = None,
) -> DataFrame:
    """Find the most visually similar listings for each listing, excluding self-matches."""
    return find_similar_listings(Site(spark, data_dir, reuse).listing_vectors, k)
