"""Monitor active training runs from a stream of their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stallsight.operators.joins import lookup_join
from stallsight.operators.metrics import score_records, summarize_progress
from stallsight.plans.site import Site
from stallsight.sources.sinks import KeyedTable
from stallsight.streaming.runner import DeduplicatingSink, Pace, run_stream
from stallsight.workspace import resolve_output_folder, materialize_with_stats

# Stored records are hash-partitioned by run ID, so a micro-batch reads only the buckets that contain its runs.
NUM_RUN_BUCKETS = 256

_PROGRESS_SCHEMA = "run_id string, split string, epoch int, last_batch int, samples bigint, loss double, accuracy double"
_RECORD_SCHEMA = (
    "record_id bigint, run_id string, split string, epoch int, batch_no int, label int, predicted_label int, "
    "loss double, run_bucket int"
)


def training_monitor_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the running loss and accuracy for the latest epoch of each run and split into ``training_progress``."""
    output_dir = resolve_output_folder(spark, out_dir)
    progress_table = KeyedTable(
        spark, f"{output_dir}/training_progress", _PROGRESS_SCHEMA, ["run_id", "split"]
    )
    record_sink = DeduplicatingSink(
        spark,
        f"{output_dir}/monitored_records",
        _RECORD_SCHEMA,
        ["record_id"],
        "run_bucket",
    )
    join_keys = ["run_id", "split", "epoch"]

    def update_progress(batch_df: DataFrame) -> None:
        epochs_df = batch_df.select(*join_keys).union(
            progress_table.read(batch_df).select(*join_keys)
        )
        latest_epochs = materialize_with_stats(
            epochs_df.groupBy("run_id", "split").agg(F.max("epoch").alias("epoch"))
        )
        records_df = lookup_join(batch_df, latest_epochs, join_keys, "semi").withColumn(
            "run_bucket", pmod(F.hash("run_id"), lit(NUM_RUN_BUCKETS))
        )
        record_sink.add(records_df)
        progress_table.upsert(
            summarize_progress(
                lookup_join(
                    record_sink.read(records_df), latest_epochs, join_keys, "semi"
                )
            )
        )

    stream_df = score_records(
        Site(spark, data_dir).stream("training_scores", pace.files_per_batch)
    )
    run_stream(
        stream_df, f"{output_dir}/progress/training_progress", update_progress, pace
    )
    return progress_table.read()
