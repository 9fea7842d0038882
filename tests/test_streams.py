"""Tests that streaming results are unaffected by batching, arrival order, duplicates or a crash between writes."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallsight.plans import ranking, search
from stallsight.sources.sinks import KeyedTable
from stallsight.sources.tables import SCHEMAS, table_path
from stallsight.streaming import (
    interactions,
    pictures,
    results_sql,
    searches,
    sessions,
    training,
)
from stallsight.streaming.runner import DeduplicatingSink, Pace
from tests.picture_files import (
    compute_grid_features,
    make_noise_image,
    png,
    decode_readable_images,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    load,
    run_sql,
    load_saved_layer,
    tuples,
    write_tables,
)


@pytest.fixture
def eventful_run(spark, awkward_dir, tmp_path, out, monkeypatch):
    """Return a runner that streams a table as three shuffled, overlapping files.

    The job crashes after a write while processing the second file and is then restarted.
    """

    def run(job, table_name: str):
        data_dir = tmp_path / "data"
        source_dir = Path(table_path(data_dir, table_name))
        source_dir.mkdir(parents=True)
        for name in set(SCHEMAS) - {table_name}:
            pq.write_table(load(awkward_dir, name), table_path(data_dir, name))
        rows = load(awkward_dir, table_name)
        order = random.Random(5).sample(range(rows.num_rows), rows.num_rows)

        def write_input_file(part: int) -> None:
            pq.write_table(
                rows.take(order[part::3] + order[: len(order) // 4]),
                source_dir / f"{part}.parquet",
            )

        write_input_file(0)
        job(spark, str(data_dir), out)
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost after writing"
        ):
            for sink_class, name in (
                (DeduplicatingSink, "append"),
                (KeyedTable, "upsert"),
            ):
                patch.setattr(
                    sink_class, name, crash_after_write(getattr(sink_class, name))
                )
            job(spark, str(data_dir), out)
        write_input_file(2)
        # A newly copied file must be processed even if its modification time is old.
        os.utime(source_dir / "2.parquet", (10**9, 10**9))
        return job(spark, str(data_dir), out, pace=Pace(files_per_batch=1))

    return run


def crash_after_write(write_fn):
    def write_and_crash(sink, df):
        write_fn(sink, df)
        if not {"reason", "error"} & set(sink.read().columns):
            raise InterruptedError("lost after writing")

    return write_and_crash


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            interactions.user_recent_products_stream,
            "interactions",
            results_sql.RECENT_PRODUCTS_SQL,
        ),
        (
            interactions.live_recommend_stream,
            "interactions",
            results_sql.LIVE_RECOMMENDATIONS_SQL,
        ),
        (
            interactions.live_affinity_stream,
            "interactions",
            results_sql.DECAYED_AFFINITY_SQL,
        ),
        (
            sessions.browsing_sessions_stream,
            "interactions",
            results_sql.BROWSING_SESSIONS_SQL,
        ),
        (
            training.training_monitor_stream,
            "training_scores",
            results_sql.TRAINING_PROGRESS_SQL,
        ),
    ],
    ids=[
        "recent_products",
        "live_recommendations",
        "live_affinity",
        "browsing_sessions",
        "training_progress",
    ],
)
def test_stream_output_matches_reference_sql(
    eventful_run, awkward_dir, job, table, sql
):
    assert_same_rows(eventful_run(job, table), run_sql(awkward_dir, sql))


def test_each_event_is_written_to_history_or_quarantined_exactly_once(
    spark, eventful_run, awkward_dir, out
):
    history_df = eventful_run(interactions.interaction_history_stream, "interactions")
    assert_same_rows(
        history_df, run_sql(awkward_dir, results_sql.INTERACTION_HISTORY_SQL)
    )
    processed = tuples(history_df, "event_id") + tuples(
        spark.read.parquet(f"{out}/incomplete_events"), "event_id"
    )
    assert sorted(event_id for (event_id,) in processed) == sorted(
        set(load(awkward_dir, "interactions")["event_id"].to_pylist())
    )


def test_daily_counts_exclude_late_events(spark, eventful_run, awkward_dir, out):
    assert_same_rows(
        eventful_run(interactions.interaction_counts_stream, "interactions"),
        run_sql(awkward_dir, results_sql.DAILY_COUNTS_SQL),
    )
    is_late = "received_at > event_time + INTERVAL 24 HOURS"
    late_events = run_sql(
        awkward_dir,
        f"SELECT event_id FROM ({results_sql.INTERACTION_HISTORY_SQL}) WHERE {is_late}",
    )
    assert late_events
    assert_same_rows(
        spark.read.parquet(f"{out}/uncounted_events")
        .filter("reason = 'too_late'")
        .select("event_id"),
        late_events,
    )


def get_endpoint_requests(data_dir: str, endpoint: str) -> list[dict]:
    requests_by_id = {
        row["request_id"]: row for row in load(data_dir, "search_requests").to_pylist()
    }
    return [row for row in requests_by_id.values() if row["endpoint"] == endpoint]


def compute_expected_embeddings(
    data_dir: str, rows: list[dict], key_col: str, content_col: str
) -> dict:
    weights, bias = load_saved_layer(data_dir, "features")
    return {
        key: (weights @ compute_grid_features(pixels) + bias).tolist()
        for key, pixels in decode_readable_images(rows, key_col, content_col).items()
    }


def test_embedding_requests(eventful_run, awkward_dir):
    requests = get_endpoint_requests(awkward_dir, "feature_embedding")
    embeddings = compute_expected_embeddings(
        awkward_dir, requests, "request_id", "image"
    )
    assert 0 < len(embeddings) < len(requests)
    expected = [
        {
            "request_id": request_id,
            "status": "ok" if request_id in embeddings else "unreadable",
            "features": embeddings.get(request_id),
        }
        for request_id in index_by_key(requests, "request_id")
    ]
    assert_same_rows(
        eventful_run(pictures.feature_embedding_stream, "search_requests"),
        expected,
        1e-5,
    )


def test_similar_images_stream_matches_batch(spark, eventful_run, awkward_dir):
    batch_rows = tuples(search.similar_images_search(spark, awkward_dir))
    expected = []
    for request_id in index_by_key(
        get_endpoint_requests(awkward_dir, "similar_images"), "request_id"
    ):
        matches = [row for row in batch_rows if row[0] == request_id]
        array_fields = {
            "similar_ids": [row[2] for row in matches],
            "distances": [row[3] for row in matches],
        }
        expected.append(
            {
                "request_id": request_id,
                "status": "ok" if matches else "unreadable",
                **array_fields,
            }
        )
    assert {row["status"] for row in expected} == {"ok", "unreadable"}
    assert_same_rows(
        eventful_run(pictures.similar_images_stream, "search_requests"), expected
    )


def test_ranked_search_stream_matches_batch_and_trains_models_once(
    spark, eventful_run, awkward_dir, out
):
    actual_df = eventful_run(searches.ranked_search_stream, "search_requests")
    assert all(
        os.listdir(f"{out}/{model}") == ["v00000001"]
        for model in ("text_model", "click_model")
    )
    batch_df = ranking.search_rerank_run(spark, awkward_dir, trained=out)
    batch_rows = tuples(batch_df, "request_id", "rank", "product_id", "score")
    expected = []
    for request_id in index_by_key(
        get_endpoint_requests(awkward_dir, "text_search"), "request_id"
    ):
        matches = [row for row in batch_rows if row[0] == request_id]
        array_fields = {
            "product_ids": [row[2] for row in matches],
            "scores": [row[3] for row in matches],
        }
        expected.append(
            {
                "request_id": request_id,
                "status": "ok" if matches else "no_match",
                "results": len(matches),
                **array_fields,
            }
        )
    assert {row["results"] for row in expected} == {0, 20}
    assert_same_rows(actual_df, expected)


def test_image_ingest_keeps_embedding_of_latest_readable_file(
    spark, eventful_run, awkward_dir, out
):
    files = [
        row
        for row in sorted(
            load(awkward_dir, "image_files").to_pylist(),
            key=lambda row: (row["modified_at"], row["file_name"]),
        )
        if row["file_name"].lower().endswith((".jpg", ".png", ".gif"))
        and not row["file_name"].startswith(".")
    ]
    embeddings = compute_expected_embeddings(awkward_dir, files, "file_name", "content")
    expected = {}
    for row in files:
        name = row["file_name"]
        image_id = row["file_name"].rsplit(".", 1)[0]
        if name in embeddings:
            expected[image_id] = {
                "image_id": image_id,
                "file_name": name,
                "modified_at": row["modified_at"],
                "embedding": embeddings[name],
            }
    assert len(expected) < len(embeddings)
    assert_same_rows(
        eventful_run(pictures.image_ingest_stream, "image_files"),
        list(expected.values()),
        1e-5,
    )
    assert set(
        index_by_key(spark.read.parquet(f"{out}/unreadable_files"), "file_name")
    ) == set(index_by_key(files, "file_name")) - set(embeddings)


def test_image_ingest_from_upload_directory(spark, tiny_dir, tmp_path, out):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def upload_and_ingest(name: str, content: bytes, mtime: int) -> list[tuple]:
        (upload_dir / name).write_bytes(content)
        os.utime(upload_dir / name, (mtime, mtime))
        return tuples(
            pictures.image_ingest_stream(spark, tiny_dir, out, str(upload_dir)),
            "image_id",
            "file_name",
        )

    assert upload_and_ingest("a.jpg", png(make_noise_image(2, 2)), 2000) == [
        ("a", "a.jpg")
    ]
    assert upload_and_ingest("a.gif", png(make_noise_image(3, 3)), 1000) == [
        ("a", "a.jpg")
    ]
    assert upload_and_ingest("a.png", png(make_noise_image(4, 4)), 3000) == [
        ("a", "a.png")
    ]
    (upload_dir / "empty.png").touch()
    assert upload_and_ingest("_b.png", png(make_noise_image(2, 2)), 1000) == [
        ("_b", "_b.png"),
        ("a", "a.png"),
    ]
    assert tuples(spark.read.parquet(f"{out}/unreadable_files"), "file_name") == [
        ("empty.png",)
    ]


def test_streams_single_file_table_from_path_with_glob_characters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "site [1] {a}",
        interactions=[(1, timestamp_at(0), timestamp_at(0), 7, "p", "view")],
    )
    assert tuples(
        interactions.user_recent_products_stream(spark, data_dir), "user_id"
    ) == [(7,)]
