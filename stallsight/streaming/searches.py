"""Streaming job for text search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from stallsight.plans.ranking import (
    DEFAULT_NUM_CANDIDATES,
    RankedSearch,
    load_site_activity,
    train_and_save_search_models,
)
from stallsight.plans.site import Site, filter_text_requests
from stallsight.sources.sinks import output_exists
from stallsight.streaming.runner import DeduplicatingSink, Pace, run_stream
from stallsight.workspace import materialize, resolve_output_folder


def ranked_search_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrieved: int = DEFAULT_NUM_CANDIDATES,
    trained: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Write one response per text search request to ``ranked_answers``, with ranked and personalised listings.

    Models are loaded from ``trained``, the ``out_dir`` of ``search_rerank_run``. If it is omitted, they are trained
    before the first batch and saved in ``out_dir`` for reuse on restart. No training happens while serving.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_folder(spark, out_dir)
    activity = load_site_activity(site)
    if trained is None and not output_exists(spark, f"{output_root}/click_model"):
        train_and_save_search_models(site, activity, output_root)
    search = RankedSearch(spark, trained or output_root, activity)
    schema = "request_id bigint, status string, results int, product_ids array<string>, scores array<double>"
    response_sink = DeduplicatingSink(
        spark, f"{output_root}/ranked_answers", schema, ["request_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        requests_df = materialize(response_sink.unseen(batch_df))
        sorted_results = sort_array(
            collect_list(struct("rank", "product_id", "score"))
        ).alias("page")
        result_pages_df = (
            search.answer(requests_df, retrieved, few=True)
            .groupBy("request_id")
            .agg(sorted_results)
        )
        result_page = coalesce("page", array())
        columns = {
            "status": when(col("page").isNull(), "no_match").otherwise("ok"),
            "results": array_size(result_page),
            "product_ids": result_page["product_id"],
            "scores": result_page["score"],
        }
        response_sink.append(
            requests_df.join(result_pages_df, "request_id", "left").withColumns(columns)
        )

    stream_df = filter_text_requests(
        site.stream("search_requests", pace.files_per_batch)
    )
    run_stream(stream_df, f"{output_root}/progress/ranked_answers", process_batch, pace)
    return response_sink.read()
