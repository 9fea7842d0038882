import os

import pytest

import corpus_pipeline
from stallsight.llm import queries
from stallsight.llm.corpus import SESSION_SETTINGS, read
from stallsight.sources.sinks import read_output
from tests.llm.samples import (
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.support import index_by_key, tuples


def test_pipeline_applies_every_stage(spark, tmp_path, out):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    # Synthetic texts, deliberately corrupted for this test.
    texts |= {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "!!! ")
        for doc_id in range(40, 80)
    }
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in texts]
    passage = " ".join(texts[2].split()[:60])
    unique_text = generate_text(100, 150)
    benchmark_text = generate_text(101, 30)
    texts |= {
        80: texts[0],
        81: replace_random_words(texts[1], 1, 2),
        82: f"{passage} {unique_text}",
        83: f"{generate_text(102, 170)} {benchmark_text}",
    }
    texts |= {84: " ".join(texts[3].split()[:140]), 85: texts[41]}
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    packed_df = corpus_pipeline.run(spark, data_dir, out)
    stage_dfs = [
        read_output(spark, f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    stage_docs = [index_by_key(df, "doc_id") for df in stage_dfs]
    assert [sorted(rows)[40:] for rows in stage_docs] == [
        [80, 81, 82, 83, 84],
        [82, 83, 84],
        [82, 83],
        [82],
    ]
    assert all(stage_docs[-1][doc_id]["text"] == texts[doc_id] for doc_id in range(40))
    assert (stage_docs[-1][82]["text"], stage_docs[-1][82]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert {row[0] for row in tuples(packed_df, "doc_id")} == set(stage_docs[-1])


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    data_dir = write_corpus(tmp_path)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.columns == docs_df.columns, name
        expected_ids = (
            [None, *range(8), 7, 7] if name == "quality_classifier" else range(8)
        )
        assert tuples(result_df, "doc_id", "score", "removed") == [
            (doc_id, "mine", "mine") for doc_id in expected_ids
        ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .select("doc_id")
        .distinct()
        .count()
        == 8
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, out, monkeypatch
):
    def failing_stage(spark, docs, data_dir):
        raise InterruptedError

    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    first_stage = ("first", lambda _, docs, __: docs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("second", failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, out)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", lambda _, docs, __: docs.filter("doc_id = 2"))],
    )
    assert tuples(corpus_pipeline.run(spark, data_dir, out), "text") == [("two",)]
    assert os.listdir(f"{out}/first") == ["v00000001"]


def test_jobs_restore_session_config(spark, tiny_dir):
    (config_key,) = SESSION_SETTINGS
    spark.conf.unset(config_key)
    queries.quality_rules(spark, tiny_dir)
    assert spark.conf.get(config_key, None) is None
