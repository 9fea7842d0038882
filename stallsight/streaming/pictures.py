"""Streaming jobs for the search service's two image endpoints and for ingesting uploaded images."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from stallsight.functions.text import file_stem
from stallsight.operators.embedding import ImageModel, embed_images
from stallsight.operators.merging import get_effective_changes
from stallsight.operators.pictures import (
    is_cleanable,
    filter_readable,
    select_unreadable,
)
from stallsight.operators.search import (
    DEFAULT_NUM_NEIGHBORS,
    as_items,
    as_queries,
    find_top_matches,
)
from stallsight.operators.sweeps import Passing
from stallsight.plans.site import Site
from stallsight.sources.folders import (
    to_image_files,
    list_skipped_files,
    stream_image_folder,
    with_content,
)
from stallsight.sources.sinks import KeyedTable
from stallsight.sources.tables import ensure_parallelism
from stallsight.streaming.runner import DeduplicatingSink, Pace, run_stream
from stallsight.workspace import (
    materialize,
    resolve_output_folder,
    materialize_with_stats,
)


def _stream_uploads(site: Site, endpoint: str, pace: Pace) -> DataFrame:
    requests_df = site.stream("search_requests", pace.files_per_batch).filter(
        col("endpoint") == endpoint
    )
    return requests_df.select("request_id", col("image").alias("content"))


def _status_column() -> Column:
    return when(col("error").isNull(), "ok").otherwise("unreadable").alias("status")


def feature_embedding_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: ImageModel | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Embed each request's uploaded image and write one response per request to ``feature_answers``."""
    site = Site(spark, data_dir)
    output_root = resolve_output_folder(spark, out_dir)
    model = site.image_model(model)
    response_sink = DeduplicatingSink(
        spark,
        f"{output_root}/feature_answers",
        "request_id bigint, status string, features array<float>",
        ["request_id"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        embedded_df = embed_images(
            response_sink.unseen(ensure_parallelism(batch_df, "request_id")), model
        )
        response_sink.append(
            embedded_df.select(
                "request_id", _status_column(), col("embedding").alias("features")
            )
        )

    run_stream(
        _stream_uploads(site, "feature_embedding", pace),
        f"{output_root}/progress/feature_answers",
        process_batch,
        pace,
    )
    return response_sink.read()


def similar_images_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    model: ImageModel | None = None,
    pace: Pace = Pace(),
    reuse: str | None = None,
) -> DataFrame:
    """Find each query image's nearest indexed images and write one response per request to ``similar_answers``."""
    site = Site(spark, data_dir, reuse)
    output_root = resolve_output_folder(spark, out_dir)
    model = site.image_model(model, for_search=True)
    index = Passing.of(
        materialize_with_stats(as_items(site.index, "image_id", "embedding")), "item_id"
    )
    schema = "request_id bigint, status string, similar_ids array<string>, distances array<double>"
    response_sink = DeduplicatingSink(
        spark, f"{output_root}/similar_answers", schema, ["request_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        embedded_df = materialize(
            embed_images(
                response_sink.unseen(ensure_parallelism(batch_df, "request_id")),
                model,
                crop=True,
            )
        )
        matches_df = find_top_matches(
            as_queries(filter_readable(embedded_df), "request_id", "embedding"),
            index,
            k,
        )
        sorted_matches = sort_array(collect_list(struct("rank", "item_id", "distance")))
        matches_by_request_df = matches_df.groupBy(
            col("query_id").alias("request_id")
        ).agg(sorted_matches.alias("matches"))
        responses_df = embedded_df.select("request_id", _status_column()).join(
            matches_by_request_df, "request_id", "left"
        )
        columns = {"similar_ids": "matches.item_id", "distances": "matches.distance"}
        response_sink.append(
            responses_df.withColumns(
                {name: coalesce(source, array()) for name, source in columns.items()}
            )
        )

    run_stream(
        _stream_uploads(site, "similar_images", pace),
        f"{output_root}/progress/similar_answers",
        process_batch,
        pace,
    )
    return response_sink.read()


def image_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    model: ImageModel | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Embed images as they arrive and upsert each image's latest vector into ``current_vectors``.

    Images are read from the ``image_files`` table, or from the ``folder`` directory if one is given.
    Corrupt files and late-arriving older files never overwrite a vector. Corrupt files go to ``unreadable_files``.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_folder(spark, out_dir)
    model = site.image_model(model)
    schema = "image_id string, file_name string, modified_at timestamp, embedding array<float>"
    vectors_table = KeyedTable(
        spark, f"{output_root}/current_vectors", schema, ["image_id"]
    )
    unreadable_sink = DeduplicatingSink(
        spark,
        f"{output_root}/unreadable_files",
        "file_name string, modified_at timestamp, error string",
        ["file_name", "modified_at"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        embedded_df = materialize(
            embed_images(ensure_parallelism(batch_df, "file_name"), model)
        )
        unreadable_sink.add(select_unreadable(embedded_df, "file_name", "modified_at"))
        incoming_df = filter_readable(embedded_df).withColumn(
            "image_id", file_stem(col("file_name"))
        )
        vectors_table.upsert(
            get_effective_changes(
                vectors_table.read(incoming_df),
                incoming_df,
                "image_id",
                ["modified_at", "file_name"],
            )
        )

    backfilled_sink = DeduplicatingSink(
        spark,
        f"{output_root}/swept_files",
        "path string, modificationTime timestamp",
        ["path", "modificationTime"],
    )
    file_filter = is_cleanable(col("file_name"))

    def ingest_skipped_files(_) -> None:
        if (
            folder is not None
            and not (
                skipped_df := materialize(
                    backfilled_sink.unseen(list_skipped_files(spark, folder))
                )
            ).isEmpty()
        ):
            process_batch(to_image_files(with_content(skipped_df)).filter(file_filter))
            backfilled_sink.append(skipped_df)

    if folder is None:
        stream_df = site.stream("image_files", pace.files_per_batch)
    else:
        stream_df = stream_image_folder(spark, folder, pace.files_per_batch)
    run_stream(
        stream_df.filter(file_filter),
        f"{output_root}/progress/current_vectors",
        process_batch,
        pace,
        ingest_skipped_files,
    )
    return vectors_table.read()
