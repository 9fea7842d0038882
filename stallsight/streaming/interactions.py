"""Streaming jobs for user interactions: history, daily counts, affinities, recent visits and live recommendations.

Tables keyed by user are hash-partitioned into ``buckets`` buckets, so a batch reads only those containing its users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, posexplode

from stallsight.operators.checks import select_rejected_rows, usable
from stallsight.operators.history import (
    EVENT_SCHEMA,
    EVENT_ORDER,
    VISIT_SCHEMA,
    validate_events,
    update_daily_counts,
    compute_decayed_affinity,
    get_recent_visits,
    with_event_date,
)
from stallsight.operators.joins import lookup_join
from stallsight.operators.ranking import keep_latest
from stallsight.operators.recommend import attach_offers, suggest_lookalikes
from stallsight.operators.search import DEFAULT_NUM_NEIGHBORS
from stallsight.operators.vector_index import find_similar_listings
from stallsight.plans.site import Site
from stallsight.sources.sinks import KeyedTable
from stallsight.streaming.runner import (
    DeduplicatingSink,
    Pace,
    prepare_checkpoint_dir,
    run_stream,
)
from stallsight.workspace import (
    materialize,
    resolve_output_folder,
    materialize_with_stats,
)

NUM_BUCKETS = 16


def interaction_history_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append deduplicated events to ``interaction_history``, which is partitioned by day.

    Events missing a user, product or timestamp are written to ``incomplete_events``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    history_sink = DeduplicatingSink(
        spark,
        f"{output_root}/interaction_history",
        f"{EVENT_SCHEMA}, event_date date",
        ["event_id"],
        "event_date",
    )
    rejected_sink = DeduplicatingSink(
        spark,
        f"{output_root}/incomplete_events",
        f"{EVENT_SCHEMA}, reason string",
        ["event_id"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = validate_events(batch_df)
        rejected_sink.add(select_rejected_rows(validated_df, *batch_df.columns))
        history_sink.add(with_event_date(usable(validated_df)))

    stream_df = Site(spark, data_dir).stream("interactions", pace.files_per_batch)
    run_stream(
        stream_df, f"{output_root}/progress/interaction_history", process_batch, pace
    )
    return history_sink.read()


def interaction_counts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_hours: int = 24,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain event counts per day, user and listing in ``daily_counts``.

    Incomplete events, and events received more than ``late_hours`` after their event time,
    are written to ``uncounted_events``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    key_cols = ["event_date", "user_id", "product_id"]
    schema = "event_date date, user_id bigint, product_id string, events bigint, last_event_time timestamp"
    counts_table = KeyedTable(spark, f"{output_root}/daily_counts", schema, key_cols)
    schema = f"user_id bigint, {VISIT_SCHEMA}, table_version string, event_date date"
    processed_sink = DeduplicatingSink(
        spark, f"{output_root}/counted_events", schema, ["event_id"], "event_date"
    )
    rejected_sink = DeduplicatingSink(
        spark,
        f"{output_root}/uncounted_events",
        f"{EVENT_SCHEMA}, reason string",
        ["event_id"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = validate_events(batch_df, late_hours)
        rejected_sink.add(select_rejected_rows(validated_df, *batch_df.columns))
        events_df = processed_sink.add_for(
            counts_table, with_event_date(usable(validated_df))
        )
        counts_table.upsert(
            update_daily_counts(events_df, counts_table.read(events_df))
        )

    stream_df = Site(spark, data_dir).stream("interactions", pace.files_per_batch)
    run_stream(stream_df, f"{output_root}/progress/daily_counts", process_batch, pace)
    return counts_table.read()


def live_affinity_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    half_life_days: float = 7,
    pace: Pace = Pace(),
    reuse: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each user's time-decayed category affinities in ``live_affinity``.

    Each batch decays and increments the weights of its users without rereading their earlier events. The table can
    be passed to ``personalized_rank`` as ``affinities``.
    """
    site = Site(spark, data_dir, reuse)
    output_root = resolve_output_folder(spark, out_dir)
    labels_df = site.listing_labels.select("product_id", "label")
    schema = (
        "user_id bigint, label int, as_of timestamp, weight double, affinity double"
    )
    affinity_table = KeyedTable(
        spark,
        f"{output_root}/live_affinity",
        schema,
        ["user_id", "label"],
        buckets=buckets,
    )
    schema = "event_id bigint, user_id bigint, label int, event_time timestamp, table_version string, event_date date"
    processed_sink = DeduplicatingSink(
        spark, f"{output_root}/affinity_events", schema, ["event_id"], "event_date"
    )

    def process_batch(batch_df: DataFrame) -> None:
        events_df = processed_sink.add_for(
            affinity_table,
            with_event_date(lookup_join(batch_df, labels_df, ["product_id"])),
        )
        new_weights_df = events_df.select(
            "user_id",
            "label",
            col("event_time").alias("as_of"),
            lit(1.0).alias("weight"),
        )
        existing_weights_df = affinity_table.read(events_df.select("user_id")).drop(
            "affinity"
        )
        affinity_table.upsert(
            compute_decayed_affinity(
                new_weights_df.unionByName(existing_weights_df), half_life_days
            )
        )

    stream_df = usable(
        validate_events(site.stream("interactions", pace.files_per_batch))
    )
    checkpoint_dir = prepare_checkpoint_dir(
        spark,
        output_root,
        "live_affinity",
        half_life_days=half_life_days,
        buckets=buckets,
    )
    run_stream(stream_df, checkpoint_dir, process_batch, pace)
    return affinity_table.read()


def user_recent_products_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    pace: Pace = Pace(),
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each user's ``k`` most recently visited listings in ``recent_products``."""
    output_root = resolve_output_folder(spark, out_dir)
    schema = f"user_id bigint, visits array<struct<{VISIT_SCHEMA}>>"
    recent_table = KeyedTable(
        spark, f"{output_root}/recent_products", schema, ["user_id"], buckets=buckets
    )

    def process_batch(batch_df: DataFrame) -> None:
        existing_visits_df = recent_table.read(batch_df).select(
            "user_id", inline("visits")
        )
        recent_table.upsert(
            get_recent_visits(batch_df.unionByName(existing_visits_df), k)
        )

    stream_df = Site(spark, data_dir).stream("interactions", pace.files_per_batch)
    checkpoint_dir = prepare_checkpoint_dir(
        spark, output_root, "recent_products", k=k, buckets=buckets
    )
    run_stream(
        stream_df.select("user_id", *EVENT_ORDER, "product_id").dropna(),
        checkpoint_dir,
        process_batch,
        pace,
    )
    visits = col("visits")
    return recent_table.read().select(
        "user_id",
        visits["product_id"].alias("recent_products"),
        visits[0]["event_time"].alias("last_event_time"),
    )


def live_recommend_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_NUM_NEIGHBORS,
    pace: Pace = Pace(),
    reuse: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain ``live_recommendations`` with unseen listings similar to each user's last visited listing.

    Each batch replaces recommendations only for the users with events in that batch.
    """
    site = Site(spark, data_dir, reuse)
    output_root = resolve_output_folder(spark, out_dir)
    vectors = materialize_with_stats(site.listing_vectors)
    indexed_products = materialize_with_stats(vectors.frame.select("product_id"))
    similar_listings = materialize_with_stats(find_similar_listings(vectors, k))
    key_cols = ["user_id", "product_id"]
    bucket_col = pmod(F.hash("user_id"), lit(buckets)).alias("bucket")
    seen_sink = DeduplicatingSink(
        spark,
        f"{output_root}/seen_listings",
        "user_id bigint, product_id string, bucket int",
        key_cols,
        "bucket",
    )
    schema = f"user_id bigint, {VISIT_SCHEMA}, offers array<struct<product_id string, distance double>>"
    recommendations_table = KeyedTable(
        spark,
        f"{output_root}/live_recommendations",
        schema,
        ["user_id"],
        buckets=buckets,
    )

    def process_batch(batch_df: DataFrame) -> None:
        events_df = lookup_join(batch_df, indexed_products, ["product_id"], "semi")
        seen_sink.add(events_df.select(*key_cols, bucket_col))
        visits_df = events_df.dropna(subset="event_time").unionByName(
            recommendations_table.read(events_df).drop("offers")
        )
        anchors_df = materialize(keep_latest(visits_df, ["user_id"], EVENT_ORDER))
        recommendations_table.upsert(
            attach_offers(
                anchors_df,
                seen_sink.unseen(
                    suggest_lookalikes(anchors_df, similar_listings).select(
                        "*", bucket_col
                    )
                ),
            )
        )

    stream_df = site.stream("interactions", pace.files_per_batch).dropna(
        subset=["user_id", "product_id"]
    )
    checkpoint_dir = prepare_checkpoint_dir(
        spark, output_root, "live_recommendations", buckets=buckets
    )
    run_stream(
        stream_df.select("user_id", *EVENT_ORDER, "product_id"),
        checkpoint_dir,
        process_batch,
        pace,
    )
    recommendations_df = recommendations_table.read().select(
        "user_id",
        col("product_id").alias("anchor_id"),
        posexplode("offers").alias("place", "offer"),
    )
    return recommendations_df.select(
        "user_id", (col("place") + 1).alias("rank"), "anchor_id", "offer.*"
    )
