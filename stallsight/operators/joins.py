"""Join utilities that handle data skew caused by hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from stallsight.workspace import (
    SizedDataFrame,
    create_local_df,
    materialize,
    materialize_with_stats,
)

# Maximum size of a broadcast table.
BROADCAST_BYTES = 32 << 20
# Keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = 20_000
# Only the most frequent keys need splitting: any other key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096
# Maximum Bloom filter size, in 64-bit words.
BLOOM_WORDS = 2_000_000


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> dict[int, int]:
    """Map the ``xxhash64`` of each key with more than ``rows_per_bucket`` rows to its number of salt buckets."""
    counts = (
        rows.groupBy(xxhash64(*keys).alias("key"))
        .count()
        .filter(col("count") > rows_per_bucket)
    )
    top_keys = counts.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect()
    return {
        key: min(math.ceil(count / rows_per_bucket), MAX_SALT_BUCKETS)
        for key, count in top_keys
    }


def salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: Mapping[int, int], piece: str
) -> DataFrame:
    """Add the salt column ``piece``, bucketing rows of ``hot`` keys by a hash of their values. Other rows get salt 0."""
    row_hash = xxhash64(
        *(field.name for field in rows.schema if isinstance(field.dataType, AtomicType))
    )
    return _with_salt_count(rows, keys, hot, piece).withColumn(
        piece, pmod(row_hash, col(piece)).cast("int")
    )


def replicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot: Mapping[int, int], piece: str
) -> DataFrame:
    """Replicate the rows of each ``hot`` key once per salt bucket, to join with the output of ``salt_hot_keys``."""
    with_counts = _with_salt_count(rows, keys, hot, piece)
    return with_counts.withColumn(piece, explode(sequence(lit(0), col(piece) - 1)))


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot: Mapping[int, int], count_col: str
) -> DataFrame:
    if not hot:
        return rows.withColumn(count_col, lit(1))
    counts = broadcast(
        create_local_df(rows.sparkSession, hot.items(), f"_key bigint, {count_col} int")
    )
    return (
        rows.withColumn("_key", xxhash64(*keys))
        .join(counts, "_key", "left")
        .fillna(1, count_col)
        .drop("_key")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a ``lookup`` table with few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise, the join keys of ``rows``
    are scanned for hot keys. Rows with hot keys are salted, and only their matching lookup rows are
    replicated across salt buckets. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup = materialize_with_stats(lookup)
    if lookup.size <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup.frame), list(keys), how)
    hot = find_hot_keys(rows, keys, HOT_KEY_ROWS)
    if not hot:
        return shuffle_join(rows, lookup.frame, keys, how)
    # Cast the join keys: equal values only hash identically when their types match.
    cast_lookup = lookup.frame.withColumns(
        {name: col(name).cast(rows.schema[name].dataType) for name in keys}
    )
    replicated = replicate_hot_keys(cast_lookup, keys, hot, "_piece")
    return shuffle_join(
        salt_hot_keys(rows, keys, hot, "_piece"), replicated, [*keys, "_piece"], how
    ).drop("_piece")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join on evenly distributed keys, preventing a broadcast.

    Spark's size estimates count an array as a single element, so without the hint it would
    broadcast vector tables that are hundreds of times larger than estimated.
    """
    return left.join(right.hint("merge"), list(keys), how)


def semi_join(rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key appears in ``filter_df``. Assumes ``rows`` is not skewed.

    If the distinct filter keys are small enough to broadcast, the large table is scanned without a shuffle.
    A range predicate on the first key is pushed down, which skips old files when keys increase over time.
    """
    distinct_keys = materialize_with_stats(filter_df.select(*keys).distinct())
    min_key, max_key = distinct_keys.frame.agg(F.min(keys[0]), F.max(keys[0])).first()
    rows = rows.filter(col(keys[0]).between(min_key, max_key))
    if distinct_keys.size <= BROADCAST_BYTES:
        return rows.join(broadcast(distinct_keys.frame), list(keys), "semi")
    return shuffle_join(rows, distinct_keys.frame, keys, "semi")


def bloom_prefilter(rows: DataFrame, filter_df: SizedDataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``filter_df`` using a blocked Bloom filter.

    This avoids shuffling ``rows``, but the result may include false positives.
    """
    key_hash = xxhash64(key)
    num_words = min(filter_df.rows // 4 + 1, BLOOM_WORDS)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = broadcast(
        filter_df.frame.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
    )
    return rows.join(
        bloom,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def skewed_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames when either side may be skewed.

    Adaptive query execution can split skewed partitions on both sides of an inner join, but only on the
    left side of a left outer join. This therefore runs an inner join and unions the unmatched rows.
    """
    left = materialize(left)
    unmatched = lookup_join(left, right.select(key).distinct(), [key], "anti")
    return left.join(right, key).unionByName(unmatched, allowMissingColumns=True)


def count_prior_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    count_specs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add point-in-time counts to each probe row: events with the same key and a strictly earlier ``time_col``.

    ``count_specs`` maps each output column to additional columns that must match. Event keys must be
    non-null; probes with a null key get a count of 0. Probes and events are unioned into one timeline
    and counted with a running sum, which avoids a range join. Hot-key timelines are range-partitioned
    into evenly sized slices, each offset by the total of the preceding slices.
    Both inputs are read more than once, so they should be materialised. Pre-aggregated event rows
    can supply their count in an ``events`` column.
    """
    match_cols = sorted(
        {name for extra_keys in count_specs.values() for name in extra_keys}
    )
    event_count = col("events") if "events" in events.columns else lit(1)
    timeline = probes.withColumn("_event", lit(0)).unionByName(
        events.select(key, time_col, *match_cols, event_count.alias("_event")),
        allowMissingColumns=True,
    )
    hot = find_hot_keys(timeline, [key], HOT_KEY_ROWS)
    is_hot = xxhash64(key).isin(list(hot))

    def compute_running_counts(rows: DataFrame, *partition_cols: str) -> DataFrame:
        for name, extra_keys in count_specs.items():
            window = Window.partitionBy(key, *partition_cols, *extra_keys).orderBy(
                time_col, "_event"
            )
            rows = rows.withColumn(
                name,
                F.sum("_event").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
        return rows.filter(col("_event") == 0)

    non_hot_counts = compute_running_counts(timeline.filter(~is_hot)).select(
        *probes.columns, *count_specs
    )
    if not hot:
        return non_hot_counts

    partitioned = timeline.filter(is_hot).repartitionByRange(
        key, time_col, "_event", xxhash64(*timeline.columns)
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    # Count the slices separately: Spark cannot plan a union directly on them if a probe column is non-nullable.
    hot_counts = compute_running_counts(sliced, "_slice")
    for name, extra_keys in count_specs.items():
        group_cols = [key, "_slice", *extra_keys]
        prior_window = (
            Window.partitionBy(key, *extra_keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = sliced.groupBy(*group_cols).agg(F.sum("_event").alias("_events"))
        offsets = slice_totals.select(
            *group_cols, F.sum("_events").over(prior_window).alias("_carried")
        )
        hot_counts = hot_counts.join(offsets, group_cols, "left")
        hot_counts = hot_counts.withColumn(
            name, col(name) + coalesce("_carried", lit(0))
        ).drop("_carried")
    return non_hot_counts.unionByName(hot_counts.select(*non_hot_counts.columns))
