"""Tests for output storage, the shared checkpoint directory, and training logs and metric series."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, expr, raise_error, when

from stallsight.plans import metrics, search
from stallsight.sources import sinks
from stallsight.sources.sinks import (
    KeyedTable,
    list_live_versions,
    read_output,
    write_table,
)
from stallsight.streaming.runner import DeduplicatingSink
from stallsight.workspace import (
    create_local_df,
    materialize,
    measured,
    resolve_output_folder,
    get_shared_folder,
    materialize_with_stats,
)
from tests.support import (
    timestamp_at,
    index_by_key,
    load,
    read_part_files,
    tuples,
    write_tables,
)


def make_fake_session(
    spark, master: str, checkpoint_dir: str | None
) -> SimpleNamespace:
    dir_history = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1] if dir_history else None,
        setCheckpointDir=dir_history.append,
    )
    context._jvm, context._jsc = spark.sparkContext._jvm, spark.sparkContext._jsc
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {},
    )


def test_cluster_requires_configured_checkpoint_dir(spark):
    cluster_session = make_fake_session(spark, "yarn", "hdfs://name/shared/")
    cluster_session.sparkContext.setCheckpointDir("file:/somewhere/local")
    assert resolve_output_folder(cluster_session, None).startswith(
        "hdfs://name/shared/stallsight-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs://name/shared/"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(spark, "yarn", None))
    local_session = make_fake_session(spark, "local[2]", None)
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_materialize_computes_rows_once(spark):
    df = materialize(
        spark.range(3).select(expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert tuples(df) == tuples(df)


@pytest.mark.parametrize("condition", ["false", "id < 0", "id % 3 = 0"])
def test_materialize_with_stats_returns_exact_stats(spark, condition):
    df = (
        spark.range(500)
        .filter(condition)
        .selectExpr("id", "array(string(id)) as words")
        .orderBy(desc("id"))
    )
    result = materialize_with_stats(df)
    assert result == measured(result.frame) and result.rows == df.count()


def test_failed_write_preserves_existing_output_and_unrelated_files(spark, out):
    write_table(spark.range(2), out)
    Path(out, "notes.txt").write_text("not ours")
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(9, numPartitions=1).select(
                when(col("id") < 8, col("id"))
                .otherwise(raise_error("broken"))
                .alias("id")
            ),
            out,
        )
    assert tuples(read_output(spark, out)) == [(0,), (1,)]
    write_table(spark.range(5, 6), out)
    assert tuples(read_output(spark, out)) == [(5,)]
    assert Path(out, "notes.txt").exists()


def test_upserts_are_periodically_compacted_into_snapshot(spark, out, monkeypatch):
    monkeypatch.setattr(sinks, "CHANGE_SETS_PER_MERGE", 3)
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, out, schema, ["key"])
    assert not table.exists() and table.read().isEmpty()
    for step in range(7):
        changes = {0: step, step % 4 + 1: -step}
        table.upsert(create_local_df(spark, changes.items(), schema))
        expected |= changes
        assert (
            tuples(table.read())
            == tuples(read_output(spark, out))
            == sorted(expected.items())
        )
        assert len(list_live_versions(spark, out)) <= 3
    assert tuples(
        table.read(create_local_df(spark, [(0,), (0,), (9,)], "key int"))
    ) == [(0, 6)]


def test_small_upserts_do_not_rewrite_large_snapshot(spark, out, monkeypatch):
    monkeypatch.setattr(sinks, "CHANGE_SETS_PER_MERGE", 2)
    table = KeyedTable(spark, out, "key int, value int", ["key"])
    table.replace(spark.range(100).selectExpr("id as key", "0 as value"))
    (snapshot,) = list_live_versions(spark, out)
    for step in range(1, 5):
        table.upsert(
            create_local_df(spark, [(0, step), (step, step)], "key int, value int")
        )
    assert (
        list_live_versions(spark, out)[:-1] == [snapshot]
        and table.read().count() == 100
    )
    assert tuples(table.read().filter("value > 0")) == [
        (0, 4),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_reads_only_buckets_in_batch(spark, out):
    sink = DeduplicatingSink(spark, out, "id bigint, bucket int", ["id"], "bucket")
    df = spark.range(40).withColumn("bucket", (col("id") % 4).cast("int"))
    sink.add(df.filter("id < 30"))
    for part_file in Path(out).glob("bucket=[023]/part-*"):
        part_file.write_text("deliberately damaged, so that any read of it fails")
    assert tuples(sink.unseen(df.filter("bucket = 1")), "id") == [(33,), (37,)]


def test_append_does_not_commit_rows_staged_by_killed_append(spark, out):
    spark.range(3).write.parquet(f"{out}/_temporary/0/task_202503010000_0001_m_000000")
    sink = DeduplicatingSink(spark, out, "id bigint", ["id"])
    sink.add(spark.range(4))
    sink.add(spark.range(5))
    assert tuples(sink.read()) == tuples(spark.range(5))


def write_training_scores(folder: Path, epochs_by_run: dict[str, int]) -> str:
    score_keys = [
        (run_id, epoch, split)
        for run_id, num_epochs in epochs_by_run.items()
        for epoch in range(1, num_epochs + 1)
        for split in ("train", "val")
    ]
    return write_tables(
        folder,
        training_scores=[
            (record_id, *key, 0, None, 0, [1.0, 0.0], timestamp_at(0))
            for record_id, key in enumerate(score_keys)
        ],
    )


def test_rerun_logs_only_new_epochs(spark, tmp_path, out):
    metrics.epoch_report(
        spark, write_training_scores(tmp_path / "early", {"007": 11, "a/b": 1}), out
    )
    for epochs in (12, 12, 13, 14, 15):
        metrics.epoch_report(
            spark,
            write_training_scores(tmp_path / "late", {"007": epochs, "a/b": 1}),
            out,
        )
    line_template = (
        "Epoch {}, Avg Train Loss: 0.3133, Train Accuracy: 1.0000, "
        "Validation Loss: 0.3133, Validation Accuracy: 1.0000\n"
    )
    assert "".join(read_part_files(f"{out}/epoch_logs/run_id=007")) == "".join(
        map(line_template.format, range(1, 16))
    )
    assert read_part_files(f"{out}/epoch_logs/run_id=a%2Fb") == [
        line_template.format(1)
    ]


def test_rerun_overwrites_metric_series_only_for_input_runs(spark, tmp_path, out):
    first_df = metrics.metric_series(
        spark, write_training_scores(tmp_path / "first", {"kept": 2, "redone": 3}), out
    )
    second_df = metrics.metric_series(
        spark, write_training_scores(tmp_path / "second", {"redone": 1}), out
    )
    assert tuples(read_output(spark, f"{out}/metric_series")) == tuples(
        first_df.filter("run_id = 'kept'").union(second_df)
    )


def test_invalid_rows_are_quarantined_once_with_reason(spark, awkward_dir, out):
    requests = [
        row
        for row in load(awkward_dir, "search_requests").to_pylist()
        if row["endpoint"] == "vector_search"
    ]
    for job, quarantine_table, key, rows in (
        (
            metrics.sample_losses,
            "invalid_scores",
            "record_id",
            load(awkward_dir, "training_scores").to_pylist(),
        ),
        (search.knn_requests_top5, "unusable_requests", "request_id", requests),
    ):
        valid_ids = {value for (value,) in tuples(job(spark, awkward_dir, out), key)}
        quarantined = index_by_key(
            read_output(spark, f"{out}/{quarantine_table}").dropna(subset="reason"), key
        )
        assert (
            quarantined and set(quarantined) == {row[key] for row in rows} - valid_ids
        )
