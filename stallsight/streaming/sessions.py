"""Streaming sessionization jobs: one continuously updates sessions, and the other appends finalized sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from stallsight.operators.checks import select_rejected_rows, usable
from stallsight.operators.history import (
    EVENT_SCHEMA,
    VISIT_SCHEMA,
    validate_events,
    utc_date,
    with_event_date,
)
from stallsight.operators.joins import lookup_join
from stallsight.operators.sessions import (
    SESSION_SCHEMA,
    Sessionizer,
    session_aggregates,
)
from stallsight.plans.site import Site
from stallsight.sources.sinks import (
    PartitionSnapshot,
    current_version_path,
    output_exists,
    new_version,
)
from stallsight.streaming.runner import (
    DeduplicatingSink,
    Pace,
    prepare_checkpoint_dir,
    run_stream,
)
from stallsight.workspace import create_local_df, materialize, resolve_output_folder

# Merge sessions within each partition before the shuffle, so a hot key such as a crawler does not cause skew.
_STATE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def browsing_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: float = 30,
    late_hours: int = 24,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update ``browsing_sessions``, including open sessions, regardless of how late an event is read.

    A late event may extend a session or merge two. The table is partitioned by session end date, and each
    micro-batch rewrites only the affected partitions. Events that are incomplete, or that reached the server more
    than ``late_hours`` after their event time, are written to ``sessionless_events``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    sessionizer = Sessionizer(gap_minutes)
    sessions_path = f"{output_dir}/browsing_sessions"
    event_schema = f"user_id bigint, {VISIT_SCHEMA}, event_date date"
    event_sink = DeduplicatingSink(
        spark, f"{output_dir}/session_events", event_schema, ["event_id"], "event_date"
    )
    rejected_sink = DeduplicatingSink(
        spark,
        f"{output_dir}/sessionless_events",
        f"{EVENT_SCHEMA}, reason string",
        ["event_id"],
    )

    def load_snapshot() -> PartitionSnapshot:
        if output_exists(spark, sessions_path):
            return PartitionSnapshot.load(
                spark, current_version_path(spark, sessions_path)
            )
        return PartitionSnapshot(
            spark, sessions_path, f"{SESSION_SCHEMA}, end_date date", "end_date"
        )

    def update_sessions(batch_df: DataFrame) -> None:
        validated_df = validate_events(batch_df, late_hours)
        rejected_sink.add(select_rejected_rows(validated_df, *batch_df.columns))
        events_df = with_event_date(usable(validated_df))
        snapshot = load_snapshot()
        event_sink.add(events_df)

        min_date = events_df.agg(
            F.min(utc_date(sessionizer.earliest_reach("event_time"))).cast("string")
        ).first()[0]
        existing_df = snapshot.read(
            date for date in snapshot.folders if min_date and date >= min_date
        )
        if snapshot.folders:
            existing_df = lookup_join(
                existing_df, events_df.select("user_id").distinct(), ["user_id"], "semi"
            )
        slots = sessionizer.changed_slots(events_df, existing_df)
        # Recompute aggregates from the stored events instead of incrementing them, so batch replays are idempotent.
        event_date_col = explode(
            sequence(utc_date("session_start"), utc_date("session_end"))
        ).alias("event_date")
        bounds_df = slots.frame.select(
            "user_id", "session_start", "session_end"
        ).distinct()
        recomputed_df = sessionizer.summarize(
            event_sink.read(bounds_df.select(event_date_col)), slots
        )

        superseded_df = (
            sessionizer.flag_superseded(existing_df, slots)
            .filter("is_superseded")
            .select("end_date")
        )
        affected_dates = [
            date
            for (date,) in superseded_df.union(
                slots.frame.select(utc_date("session_end"))
            )
            .distinct()
            .collect()
        ]
        unchanged_df = (
            sessionizer.flag_superseded(snapshot.read(affected_dates), slots)
            .filter(~col("is_superseded"))
            .drop("is_superseded")
        )
        merged_df = unchanged_df.unionByName(
            recomputed_df.withColumn("end_date", utc_date("session_end"))
        )
        with new_version(spark, sessions_path) as version:
            snapshot.replaced(
                affected_dates, merged_df.hint("rebalance", "end_date")
            ).save(version)

    stream_df = Site(spark, data_dir).stream("interactions", pace.files_per_batch)
    run_stream(
        stream_df,
        prepare_checkpoint_dir(
            spark, output_dir, "browsing_sessions", gap_minutes=gap_minutes
        ),
        update_sessions,
        pace,
    )
    return load_snapshot().read().drop("end_date")


def finished_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: float = 30,
    late_hours: int = 24,
    early_hours: int = 1,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append finalized sessions to ``finished_sessions``, for consumers that process each session only once.

    Open sessions and recent event IDs are held in Spark's state store and evicted by an event-time watermark. Events
    are accepted if they reached the server between ``early_hours`` before and ``late_hours`` after their event time.
    The watermark delay is the sum of the two, so no accepted event is dropped if files are read in arrival order.
    Events dropped by the watermark, including late duplicates, are counted per micro-batch in ``missed_events``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    sessionizer = Sessionizer(gap_minutes)
    session_schema = f"{SESSION_SCHEMA.replace('products bigint, ', '')}, end_date date"
    session_sink = DeduplicatingSink(
        spark,
        f"{output_dir}/finished_sessions",
        session_schema,
        ["user_id", "session_start"],
        "end_date",
    )
    metrics_schema = "batch_id bigint, watermark string, events bigint"
    metrics_sink = DeduplicatingSink(
        spark, f"{output_dir}/missed_events", metrics_schema, ["batch_id"]
    )

    def append_sessions(batch_df: DataFrame) -> None:
        # Materialize first, because every action on the micro-batch would update the state store again.
        session_sink.add(
            materialize(batch_df.withColumn("end_date", utc_date("session_end")))
        )

    def record_dropped_counts(query: StreamingQuery) -> None:
        nonempty_batches = (
            batch for batch in query.recentProgress if batch.numInputRows
        )
        dropped_counts = (
            (
                batch.batchId,
                batch.eventTime.get("watermark"),
                sum(op.numRowsDroppedByWatermark for op in batch.stateOperators),
            )
            for batch in nonempty_batches
        )
        metrics_sink.add(create_local_df(spark, dropped_counts, metrics_schema))

    stream_df = Site(spark, data_dir).stream("interactions", pace.files_per_batch)
    sessions_df = (
        usable(validate_events(stream_df, late_hours, early_hours))
        .withWatermark("event_time", f"{3600 * (late_hours + early_hours) + 1} seconds")
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy("user_id", sessionizer.window("event_time"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *session_aggregates(),
        )
        .drop("session_window")
    )
    checkpoint_dir = prepare_checkpoint_dir(
        spark, output_dir, "finished_sessions", gap_minutes=gap_minutes
    )
    run_stream(
        sessions_df,
        checkpoint_dir,
        append_sessions,
        pace,
        record_dropped_counts,
        _STATE_SETTINGS,
    )
    return session_sink.read().drop("end_date")
