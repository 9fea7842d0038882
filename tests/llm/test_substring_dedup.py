import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallsight.llm import queries, substring_dedup
from stallsight.llm.queries_sql import SUBSTRING_DEDUP_SQL
from stallsight.llm.substring_dedup import remove_repeated_passages
from stallsight.llm.words import hash_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, index_by_key


@given(st.lists(st.integers(0, 2), min_size=4, max_size=40))
def test_window_hashes_match_iff_windows_are_equal(values):
    starts = np.arange(len(values) - 3)
    hashes = hash_spans(np.array(values, np.uint64), starts, starts + 4).tolist()
    windows = [tuple(values[start : start + 4]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.substring_dedup(spark, small_dir),
        run_sql(small_dir, SUBSTRING_DEDUP_SQL),
    )


def test_query_matches_reference_sql_on_edge_case_texts(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        queries.substring_dedup(spark, data_dir), run_sql(data_dir, SUBSTRING_DEDUP_SQL)
    )


def test_merges_overlapping_windows_and_preserves_whitespace(spark):
    texts = {
        5: "a b c d e",
        9: " x\n\na b\tc d  y c d e",
        -1: "p q r p q r",
        12: "b c d y c",
    }
    deduped = index_by_key(
        remove_repeated_passages(make_documents(spark, texts), window=3), "doc_id"
    )
    assert [deduped[doc_id]["text"] for doc_id in (-1, 5, 9, 12)] == [
        "p q r p q r",
        "a b c d e",
        " x\n\ny ",
        "",
    ]
    assert deduped[9]["removed"] == [{"start": 1, "stop": 5}, {"start": 6, "stop": 9}]
    assert (deduped[9]["n_words"], deduped[9]["n_removed"]) == (9, 7)


def test_boilerplate_windows_do_not_skew_shuffle_keys(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARES", 1)
    docs_df = make_documents(
        spark,
        [
            f"{generate_text(n, 40)} {generate_text(1, 45)} {generate_text(n + 999, 40)}"
            for n in range(2, 602)
        ],
    )

    def max_runs_per_key(hot_anchors: np.ndarray) -> int:
        (runs,) = substring_dedup._emit_window_runs(
            docs_df.toArrow().combine_chunks().to_batches(), 50, hot_anchors
        )
        return np.unique(runs["anchor"], return_counts=True)[1].max()

    assert max_runs_per_key(np.empty(0, np.int64)) > 400
    assert (
        max_runs_per_key(substring_dedup._find_hot_anchors(docs_df, 50))
        < substring_dedup.HOT_ANCHOR_RUNS
    )


def test_keeps_passage_one_word_shorter_than_window(spark):
    short_passage = generate_text(1, 49)
    full_passage = generate_text(2, 50)
    deduped = index_by_key(
        remove_repeated_passages(
            make_documents(
                spark,
                [
                    f"{short_passage} a {full_passage}",
                    f"{short_passage} b {full_passage}",
                ],
            )
        ),
        "doc_id",
    )
    assert deduped[1]["text"] == f"{short_passage} b "


def test_handles_edge_case_and_empty_inputs(spark):
    deduped = index_by_key(
        remove_repeated_passages(make_edge_case_documents(spark)), "doc_id"
    )
    assert [deduped[doc_id]["text"] for doc_id in range(6)] == EDGE_CASE_TEXTS
    assert [deduped[doc_id]["n_words"] for doc_id in sorted(deduped)] == [
        0,
        0,
        0,
        1,
        1,
        6,
        60_000,
        1,
    ]
    assert (
        deduped[7]["text"],
        deduped[7]["starts"],
        deduped[7]["a.b"],
        deduped[7]["removed"],
    ) == ("again", "mine", "mine", [])
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
