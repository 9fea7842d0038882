"""Tests that splitting a file across tasks yields the same records as reading it whole. The files are synthetic."""

import json
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stallsight.plans import imports, search
from stallsight.sources import ranges
from stallsight.sources.csv_exports import read_training_exports
from stallsight.sources.folders import read_text_folder
from tests.support import tuples, vector

EDGE_CASE_KEYS = ['a"b', "c\\", '\\",{', "[d], e}", "É 🙂", ':"[', "", "NaN"]


def compute_split_offsets(
    content: bytes, range_size: int, syntax: ranges.FileSyntax
) -> list[int]:
    chunks = (
        (start, content[start : start + range_size])
        for start in range(0, len(content), range_size)
    )
    scans = (
        (start, [syntax.scan(chunk, state) for state in range(syntax.states)])
        for start, chunk in chunks
    )
    return ranges.find_split_offsets(scans, syntax)


def first_offset_per_later_range(offsets: list[int], range_size: int) -> list[int]:
    return sorted(
        {
            offset // range_size: offset
            for offset in reversed(offsets)
            if offset >= range_size
        }.values()
    )


@settings(max_examples=500, deadline=None)
@given(st.text('a,"\n', max_size=30), st.integers(1, 8))
def test_csv_splits_match_sequential_record_boundaries(text, range_size):
    state, newline_offsets = "start", []
    for offset, char in enumerate(text):
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "start" if char in ",\n" else "plain"
            newline_offsets += [offset] * (char == "\n")
    assert compute_split_offsets(text.encode(), range_size, ranges.CSV) == [
        0,
        *(pos + 1 for pos in first_offset_per_later_range(newline_offsets, range_size)),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text('a,"\\[}'), st.lists(st.lists(st.text('1,"\\]')))), max_size=6
    ),
    st.integers(1, 30),
)
def test_json_splits_at_top_level_commas(entries, range_size):
    serialized_entries = [json.dumps({key: value})[1:-1] for key, value in entries]
    comma_offsets = np.cumsum(
        [len(text) + 1 for text in serialized_entries[:-1]]
    ).tolist()
    assert compute_split_offsets(
        f"{{{','.join(serialized_entries)}}}".encode(), range_size, ranges.JSON
    ) == [0, *first_offset_per_later_range(comma_offsets, range_size)]


def assert_whole_and_ranged_reads_match(
    spark, folder: Path, reader, monkeypatch
) -> list:
    monkeypatch.setattr(ranges, "MAX_TASKS", 4)
    results = []
    for range_size in 10_000, 5, 32:
        monkeypatch.setattr(ranges, "RANGE_BYTES", range_size)
        results.append(
            tuple(
                map(
                    tuples,
                    reader(read_text_folder(spark, str(folder), most_bytes=range_size)),
                )
            )
        )
    assert results[1:] == [results[0]] * 2
    return results[0]


def test_csv_records_are_independent_of_range_size(spark, tmp_path, monkeypatch):
    rows = "".join(f'"one\n""{i}"",\ntwo",{i}\r\n\n5" é{i},7\n' for i in range(9))
    contents = [
        '\ufeff"Image",labels\r\n' + rows,
        "\n" * 40 + "labels,Image\n1,a",
        "Image,labels\n",
    ]
    contents += [
        f"Image,labels\n{rows}{malformed_row}"
        for malformed_row in ('"open,1\n', "a,1,extra\n", "a,b\n")
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    records, rejected = assert_whole_and_ranged_reads_match(
        spark, tmp_path, read_training_exports, monkeypatch
    )
    assert len(records) == 19
    assert [reason for _, reason in rejected] == [
        "unclosed_quote",
        "record_longer_than_header",
        "bad_label",
    ]


def test_builds_index_from_external_embeddings_file(spark, tmp_path, out):
    path = tmp_path / "theirs.json"
    path.write_text(
        json.dumps({"('b',)": vector(1.0), "short": [1.0], "a": vector(3.0)}, indent=1)
    )
    loaded_df = imports.embeddings_file_roundtrip(spark, "-", out, str(path))
    assert tuples(loaded_df, "entry_no", "image_id") == [
        (0, "('b',)"),
        (1, "short"),
        (2, "a"),
    ]
    assert tuples(search.knn_first_image(spark, "-", reuse=out)) == [
        ("b", 1, "b", 0.0),
        ("b", 2, "a", 4.0),
    ]
