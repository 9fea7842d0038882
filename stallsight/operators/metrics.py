"""Loss and accuracy metrics computed from the per-sample class scores logged by training runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    max_by,
    rank,
    size,
    struct,
    when,
)

from stallsight.functions.vectors import all_finite, arg_max, cross_entropy
from stallsight.operators.checks import usable
from stallsight.operators.joins import lookup_join
from stallsight.operators.ranking import number_rows_within_groups
from stallsight.sources.metrics_logs import FULL_LOG
from stallsight.workspace import materialize

BATCHES_PER_INTERVAL = 10

# Per-epoch dashboard series, as (tag, split, metric, step of the first epoch).
EPOCH_SERIES = (
    ("avg training loss", "train", "avg_batch_loss", 0),
    ("train accuracy", "train", "accuracy", 0),
    ("validation loss", "val", "avg_batch_loss", 0),
    ("validation accuracy", "val", "accuracy", 0),
    ("Loss/Validation", "val", "avg_batch_loss", 1),
)
# The series with one point per training batch.
BATCH_SERIES = "Loss/Train"


def _is_correct() -> Column:
    return col("predicted_label") == col("label")


def validate_scores(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a record cannot be scored, or null for valid records."""
    scores, label = col("scores"), col("label")
    reason = (
        when(scores.isNull() | (size(scores) == 0), "no_scores")
        .when(~all_finite(scores), "not_finite")
        .when(label.isNull(), "no_label")
        .when((label < 0) | (label >= size(scores)), "label_out_of_range")
    )
    return records.withColumn("reason", reason)


def score_records(records: DataFrame) -> DataFrame:
    """Compute each valid record's prediction and cross-entropy loss. Supports streaming and does not deduplicate."""
    return usable(validate_scores(records)).select(
        "record_id",
        "run_id",
        "epoch",
        "split",
        "batch_no",
        "label",
        arg_max(col("scores")).alias("predicted_label"),
        cross_entropy(col("scores"), col("label")).alias("loss"),
    )


def score_samples(records: DataFrame) -> DataFrame:
    """Apply ``score_records`` and deduplicate. Duplicates are exact copies, so only the results need a shuffle."""
    return score_records(records).distinct()


def summarize_batches(samples: DataFrame) -> DataFrame:
    """Compute each batch's number of ``samples``, number of correct predictions (``right``) and mean ``loss``."""
    return samples.groupBy("run_id", "epoch", "split", "batch_no").agg(
        count("*").alias("samples"),
        count_if(_is_correct()).alias("right"),
        avg("loss").alias("loss"),
    )


def summarize_epochs(batches: DataFrame) -> DataFrame:
    """Compute accuracy, mean batch loss and mean sample loss per run, epoch and split.

    The two means differ when the last batch is partial, because the batch mean weights all batches equally.
    """
    return batches.groupBy("run_id", "epoch", "split").agg(
        F.sum("samples").alias("samples"),
        count("*").alias("batches"),
        avg("loss").alias("avg_batch_loss"),
        (F.sum(col("loss") * col("samples")) / F.sum("samples")).alias(
            "avg_sample_loss"
        ),
        (F.sum("right") / F.sum("samples")).alias("accuracy"),
    )


def summarize_progress(samples: DataFrame) -> DataFrame:
    """Compute the latest batch, sample count, and running loss and accuracy per run, split and epoch."""
    return samples.groupBy("run_id", "split", "epoch").agg(
        F.max("batch_no").alias("last_batch"),
        count("*").alias("samples"),
        avg("loss").alias("loss"),
        avg(_is_correct().cast("double")).alias("accuracy"),
    )


def compute_interval_losses(
    batches: DataFrame, interval_size: int = BATCHES_PER_INTERVAL
) -> DataFrame:
    """Compute the mean training loss and global step for each complete interval of ``interval_size`` batches."""
    intervals = materialize(
        batches.filter(col("split") == "train")
        .groupBy(
            "run_id", "epoch", expr(f"batch_no div {interval_size:d}").alias("stretch")
        )
        .agg(
            count("*").alias("batches"),
            F.max("batch_no").alias("last_batch"),
            avg("loss").alias("loss"),
        )
    )
    epoch_lengths = intervals.groupBy("run_id").agg(
        (F.max("last_batch").cast("bigint") + 1).alias("epoch_length")
    )
    complete = lookup_join(
        intervals.filter(col("batches") == interval_size), epoch_lengths, ["run_id"]
    )
    step = (col("epoch") - 1) * col("epoch_length") + col("last_batch")
    return complete.select("run_id", "epoch", "last_batch", step.alias("step"), "loss")


def report_epochs(epochs: DataFrame) -> DataFrame:
    """Pivot training and validation metrics into columns and add a log ``line``, for epochs that have both."""
    metric_columns = (
        F.max(when(col("split") == split, col(source))).alias(f"{split}_{name}")
        for split in ("train", "val")
        for name, source in (("loss", "avg_batch_loss"), ("accuracy", "accuracy"))
    )
    return (
        epochs.groupBy("run_id", "epoch")
        .agg(*metric_columns)
        .dropna()
        .withColumn("line", FULL_LOG.line())
    )


def build_dashboard_series(batches: DataFrame) -> DataFrame:
    """Build each run's dashboard series as rows of ``tag``, ``step`` and ``value``."""
    batches = materialize(batches)
    train_df = batches.filter(col("split") == "train").select(
        "run_id", "epoch", "batch_no", "loss"
    )
    per_batch = number_rows_within_groups(
        train_df, ["run_id"], ["epoch", "batch_no"], "place", "batches"
    ).select(
        "run_id",
        lit(BATCH_SERIES).alias("tag"),
        (col("place") + 1).alias("step"),
        col("loss").alias("value"),
    )
    points = (
        when(
            col("split") == split,
            struct(
                lit(tag).alias("tag"),
                (col("epoch") - 1 + offset).alias("step"),
                col(metric).alias("value"),
            ),
        )
        for tag, split, metric, offset in EPOCH_SERIES
    )
    per_epoch = summarize_epochs(batches).select(
        "run_id", inline(array_compact(array(*points)))
    )
    return per_batch.unionByName(per_epoch)


def compute_last_validation_confusion(samples: DataFrame) -> DataFrame:
    """Compute the confusion matrix of each run's last validation epoch, with row and column proportions."""
    val_df = samples.filter(col("split") == "val")
    cells = val_df.groupBy("run_id", "label", "predicted_label", "epoch").agg(
        count("*").alias("samples")
    )
    # The windows run over aggregated matrix cells, so their size does not depend on the sample count.
    recency = rank().over(Window.partitionBy("run_id").orderBy(desc("epoch")))
    latest_cells = (
        cells.withColumn("recency", recency).filter(col("recency") == 1).drop("recency")
    )
    share_keys = {"share_of_label": "label", "share_of_predicted": "predicted_label"}
    return latest_cells.withColumns(
        {
            name: col("samples")
            / F.sum("samples").over(Window.partitionBy("run_id", partition_key))
            for name, partition_key in share_keys.items()
        }
    )


def find_best_epochs(logged_epochs: DataFrame) -> DataFrame:
    """Find each log's epoch with the lowest validation loss, earliest on ties. Skip logs with no validation loss."""
    best = F.min(when(col("val_loss").isNotNull(), struct("val_loss", "epoch")))
    runs = logged_epochs.groupBy("file_path", "run_id").agg(
        count("*").alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        best["epoch"].alias("best_epoch"),
        best["val_loss"].alias("best_val_loss"),
        max_by("val_loss", "epoch").alias("last_val_loss"),
    )
    return runs.dropna(subset="best_epoch")
