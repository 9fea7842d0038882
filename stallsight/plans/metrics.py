"""Jobs that report on training runs using their logged scores and metrics logs."""

from pyspark.sql import DataFrame, SparkSession

from stallsight.operators import metrics
from stallsight.operators.checks import select_rejected_rows
from stallsight.plans.site import Site
from stallsight.sources.metrics_logs import append_to_logs, read_metrics_logs
from stallsight.sources.sinks import KeyedTable, write_table
from stallsight.sources.tables import ensure_parallelism
from stallsight.workspace import materialize, resolve_output_folder


def _load_sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_samples(
        ensure_parallelism(Site(spark, data_dir).table("training_scores"), "record_id")
    )


def _load_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summarize_batches(_load_sample_metrics(spark, data_dir))


def sample_losses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each logged sample's prediction and cross-entropy loss. Writes invalid records to ``invalid_scores``."""
    records = Site(spark, data_dir).table("training_scores")
    invalid = select_rejected_rows(
        metrics.validate_scores(records), "record_id", "run_id"
    ).distinct()
    write_table(invalid, f"{resolve_output_folder(spark, out_dir)}/invalid_scores")
    return _load_sample_metrics(spark, data_dir)


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run, epoch and split."""
    return metrics.summarize_epochs(_load_batch_metrics(spark, data_dir))


def running_loss(
    spark: SparkSession, data_dir: str, batches: int = metrics.BATCHES_PER_INTERVAL
) -> DataFrame:
    """Compute the mean training loss over each complete interval of ``batches`` batches within an epoch."""
    return metrics.compute_interval_losses(
        _load_batch_metrics(spark, data_dir), batches
    )


def epoch_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one log line per validated epoch and append new lines to each run's log in ``epoch_logs``."""
    report = materialize(metrics.report_epochs(epoch_metrics(spark, data_dir)))
    append_to_logs(report, f"{resolve_output_folder(spark, out_dir)}/epoch_logs")
    return report


def metric_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training dashboard series and upsert them into ``metric_series``, replacing only the input runs."""
    series = metrics.build_dashboard_series(_load_batch_metrics(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir)}/metric_series"
    schema = "run_id string, tag string, step bigint, value double"
    KeyedTable(spark, path, schema, ["run_id"], groups=True).upsert(series)
    return series


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run's last validation epoch."""
    return metrics.compute_last_validation_confusion(
        _load_sample_metrics(spark, data_dir)
    )


def metrics_log_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse per-epoch metrics from all logs in ``data_files``, or in the run directories under ``folder``."""
    return read_metrics_logs(
        Site(spark, data_dir).text_files("metrics_log", folder, "*.txt")
    )


def best_checkpoint(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Select the epoch with the lowest validation loss for each logged run."""
    return metrics.find_best_epochs(metrics_log_read(spark, data_dir, folder))
