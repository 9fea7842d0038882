"""Exact, reproducible train/validation/test splits and batch assignments.

``randomSplit`` and ``sampleBy`` only match the requested fractions in expectation. These operators rank the
samples by a seeded hash in a distributed sort and split the ranking at exact positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from stallsight.functions.seeded import DEFAULT_SEED, shuffle_key
from stallsight.operators import labels
from stallsight.operators.joins import lookup_join
from stallsight.operators.ranking import number_rows, number_rows_within_groups
from stallsight.operators.samples import SAMPLE_ORDER
from stallsight.workspace import SizedDataFrame, create_local_df, materialize

BATCH_SIZE = 32

_DAY_MICROSECONDS = 24 * 3600 * 10**6


def apportion(total_quota: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total_quota`` in proportion to ``sizes`` by the largest remainder method, breaking ties by index."""
    total_size = max(sum(sizes), 1)
    quotas = [divmod(total_quota * size, total_size) for size in sizes]
    num_unallocated = total_quota - sum(base_quota for base_quota, _ in quotas)
    round_up_indices = set(
        sorted(range(len(sizes)), key=lambda index: -quotas[index][1])[:num_unallocated]
    )
    return [
        base_quota + (index in round_up_indices)
        for index, (base_quota, _) in enumerate(quotas)
    ]


def _apportion_rows(
    classes: DataFrame, size: Column, fraction: tuple[int, int], output_column: str
) -> DataFrame:
    """Distributed ``apportion``: add each class's quota of a ``fraction`` of the total ``size`` as ``output_column``."""
    total_size = classes.agg(F.sum(size)).first()[0]
    total_quota = fraction[0] * total_size // fraction[1]
    numerators = classes.withColumn(
        "claim", size.cast("decimal(19)") * lit(total_quota).cast("decimal(18)")
    )
    base_quotas = numerators.withColumn(output_column, expr(f"claim div {total_size}"))
    num_unallocated = total_quota - base_quotas.agg(F.sum(output_column)).first()[0]
    ranked = number_rows(
        base_quotas, [desc(col("claim") % total_size), "label"], "luck"
    )
    return ranked.select(
        *classes.columns,
        (col(output_column) + (col("luck") < num_unallocated).cast("int")).alias(
            output_column
        ),
    )


def _number_randomly(
    samples: DataFrame,
    seed: int,
    leading_columns: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    with_shuffle_key = samples.withColumn(
        "_draw", shuffle_key(seed, coalesce("image_id", lit("")))
    )
    return number_rows(
        with_shuffle_key, [*leading_columns, "_draw", *ties, "image_id"], "_place"
    )


def _split_by_position(val_start: Column | int, test_start: Column | int) -> Column:
    position = col("_place")
    return (
        when(position < val_start, "train")
        .when(position < test_start, "val")
        .otherwise("test")
        .alias("split")
    )


def stratified_split(
    samples: DataFrame, seed: int = DEFAULT_SEED, ties: Sequence[str] = ()
) -> DataFrame:
    """Add a ``split`` column with exact 60/20/20 proportions, stratified by label.

    If image ids can be duplicated or null, the tie-breaker columns in ``ties`` must distinguish those samples.
    """
    ranked = _number_randomly(samples, seed, ["label"], ties)
    classes = ranked.groupBy("label").agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )
    val_start = col("_first") + col("_train")
    with_quotas = lookup_join(ranked, _allocate_class_quotas(classes), ["label"])
    return with_quotas.select(
        *samples.columns, _split_by_position(val_start, val_start + col("_val"))
    )


def _allocate_class_quotas(classes: DataFrame) -> DataFrame | SizedDataFrame:
    """Add per-class ``_train`` and ``_val`` quotas. With few classes, compute them locally to avoid a distributed sort."""
    local_classes = sorted(classes.limit(labels.MAX_LOCAL_CLASSES + 1).collect())
    if len(local_classes) > labels.MAX_LOCAL_CLASSES:
        with_train = _apportion_rows(
            materialize(classes), col("_size"), (3, 5), "_train"
        )
        return _apportion_rows(with_train, col("_size") - col("_train"), (1, 2), "_val")
    sizes = [size for _, _, size in local_classes]
    train = apportion(3 * sum(sizes) // 5, sizes)
    held_out = [size - train_size for size, train_size in zip(sizes, train)]
    quota_rows = [
        (*row, *counts)
        for row, counts in zip(
            local_classes, zip(train, apportion(sum(held_out) // 2, held_out))
        )
    ]
    schema = "label int, _first bigint, _size bigint, _train bigint, _val bigint"
    return SizedDataFrame(
        create_local_df(classes.sparkSession, quota_rows, schema),
        len(local_classes),
        36 * len(local_classes),
    )


def uniform_split(
    samples: DataFrame, seed: int = DEFAULT_SEED, train: float = 0.7, val: float = 0.15
) -> DataFrame:
    """Add an unstratified ``split`` column. Train and validation sizes are rounded down; the rest is the test set."""
    ranked = _number_randomly(samples, seed)
    num_samples = ranked.count()
    return ranked.select(
        *samples.columns,
        _split_by_position(
            int(train * num_samples), int(train * num_samples) + int(val * num_samples)
        ),
    )


def is_within_latest_days(df: DataFrame, time_column: str, days: int) -> Column:
    """Return a time-based split predicate: whether ``time_column`` is after its maximum in ``df`` minus ``days`` days."""
    latest_micros = df.agg(F.max(unix_micros(time_column))).first()[0] or 0
    return unix_micros(time_column) > latest_micros - days * _DAY_MICROSECONDS


def profile_split(split_samples: DataFrame) -> DataFrame:
    """Count samples per split and label, and add each count's share of its label and of its split."""
    counts = split_samples.groupBy("split", "label").agg(count("*").alias("samples"))
    return counts.withColumns(
        {
            f"share_of_{group_column}": col("samples")
            / F.sum("samples").over(Window.partitionBy(group_column))
            for group_column in ("label", "split")
        }
    )


def assign_batches(
    split_samples: DataFrame,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign samples to batches for each epoch. Only training samples are reshuffled; a partial last batch is kept."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be at least 1")
    epoch_samples = split_samples.select(
        "image_id",
        "split",
        *SAMPLE_ORDER,
        explode(sequence(lit(1), lit(epochs))).alias("epoch"),
    )
    sort_key = when(
        col("split") == "train",
        concat(shuffle_key(seed, "epoch", "image_id"), "image_id"),
    )
    ranked = number_rows_within_groups(
        epoch_samples.withColumn("draw", sort_key),
        ["epoch", "split"],
        ["draw", *SAMPLE_ORDER],
        "place",
        "samples",
    )
    index_in_batch = col("place") % batch_size
    return ranked.select(
        "epoch",
        "image_id",
        "split",
        expr(f"place div {batch_size:d}").alias("batch_no"),
        index_in_batch.cast("int").alias("slot"),
        least(lit(batch_size), col("samples") - col("place") + index_in_batch)
        .cast("int")
        .alias("batch_size"),
    )
