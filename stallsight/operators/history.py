"""Validation and aggregation of user events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from stallsight.operators.ranking import keep_latest, top_k

EVENT_ORDER = ("event_time", "event_id")
EVENT_SCHEMA = "event_id bigint, user_id bigint, product_id string, event_type string, event_time timestamp, received_at timestamp"
VISIT_SCHEMA = "event_time timestamp, event_id bigint, product_id string"

_HOUR_MICROSECONDS = 3600 * 10**6
_DAY_SECONDS = 24 * 3600
_HALF_LIVES_PER_ERA = 16


def validate_events(
    events: DataFrame,
    max_late_hours: int | None = None,
    max_early_hours: int | None = None,
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid events.

    Lateness is ``received_at`` minus ``event_time``, so it is independent of processing time.
    """
    reason = (
        when(col("user_id").isNull(), "no_user")
        .when(col("product_id").isNull(), "no_product")
        .when(col("event_time").isNull(), "no_time")
    )
    delay = unix_micros("received_at") - unix_micros("event_time")
    if max_late_hours is not None:
        reason = reason.when(delay > max_late_hours * _HOUR_MICROSECONDS, "too_late")
    if max_early_hours is not None:
        reason = reason.when(-delay > max_early_hours * _HOUR_MICROSECONDS, "too_early")
    return events.withColumn("reason", reason)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date of each event."""
    return events.withColumn("event_date", utc_date("event_time"))


def update_daily_counts(events: DataFrame, existing_counts: DataFrame) -> DataFrame:
    """Merge deduplicated events into ``existing_counts`` per date, user and product, tracking the latest event time."""
    increments = events.withColumns(
        {"events": lit(1), "last_event_time": col("event_time")}
    ).select(*existing_counts.columns)
    return (
        increments.union(existing_counts)
        .groupBy("event_date", "user_id", "product_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("last_event_time").alias("last_event_time"),
        )
    )


def compute_decayed_affinity(activity: DataFrame, half_life_days: float) -> DataFrame:
    """Compute the exponentially decayed ``weight`` per ``user_id`` and ``label``, ``as_of`` the user's latest activity.

    ``affinity`` is the label's share of the user's total weight. ``activity`` has the other four output columns:
    each row is either an event with weight 1 at its event time, or a previous result that aggregates many events.
    Weights are pre-aggregated per time bucket (``era``), relative to its start, reducing active users to a few rows.
    """
    half_life = round(half_life_days * _DAY_SECONDS * 10**6)
    if half_life < 1:
        raise ValueError("the half-life must be longer than 0")
    as_of_micros = unix_micros("as_of")
    user_window = Window.partitionBy("user_id")
    bucket_offset = pmod(as_of_micros, lit(_HALF_LIVES_PER_ERA * half_life))
    buckets = activity.groupBy(
        "user_id", "label", (as_of_micros - bucket_offset).alias("era")
    ).agg(
        F.max("as_of").alias("as_of"),
        F.sum(col("weight") * F.pow(2.0, bucket_offset / half_life)).alias("weight"),
    )
    decayed_weight = F.sum(
        col("weight") * F.pow(0.5, (as_of_micros - col("era")) / half_life)
    ).alias("weight")
    label_weights = (
        buckets.withColumn("as_of", F.max("as_of").over(user_window))
        .groupBy("user_id", "label", "as_of")
        .agg(decayed_weight)
    )
    return label_weights.withColumn(
        "affinity", col("weight") / F.sum("weight").over(user_window)
    )


def get_recent_visits(events: DataFrame, k: int) -> DataFrame:
    """Return each user's latest ``visits`` to their ``k`` most recent distinct products, newest first.

    Visits are themselves events, so this function can also merge previous results with new events.
    """
    latest_visits = keep_latest(events, ["user_id", "product_id"], EVENT_ORDER)
    recent_visits = top_k(
        latest_visits, ["user_id"], [desc(name) for name in EVENT_ORDER], k
    )
    return recent_visits.groupBy("user_id").agg(
        sort_array(collect_list(struct(*EVENT_ORDER, "product_id")), asc=False).alias(
            "visits"
        )
    )
