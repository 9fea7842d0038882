import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallsight.llm import queries
from stallsight.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from stallsight.llm.tokenization import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    tokenize_into_pieces,
)
from stallsight.workspace import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_text,
)
from tests.support import index_by_key, load, records

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,!'×é字🙂a7",
    "  ",
    "word",
    "'ll",
    "'s",
    "<|endoftext|>",
    "\nx",
    "ab" * 150,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return ChunkEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunk_encoder_matches_reference_tokenizer(encoders, texts):
    chunk_encoder, reference_tokenizer = encoders
    _, (ids, offsets) = chunk_encoder.encode(
        [pa.array([""]), pa.array(["before", *texts])[1:]]
    )
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_merges_match_reference_tokenizer_for_entire_vocabulary(tokenizer):
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    texts = tokens + [left + right for left, right in zip(tokens, reversed(tokens))]
    ((ids, _),) = ChunkEncoder(tokenizer.to_str()).encode([pa.array(texts)])
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in sums if total <= capacity
    )


def test_bin_plan_outperforms_best_fit_decreasing():
    assert list(plan_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


def test_bin_plan_stays_small_for_a_trillion_pieces():
    histogram = dict(
        enumerate(np.random.default_rng(0).integers(2 * 10**9, size=1024).tolist(), 1)
    )
    plan = list(plan_bins(histogram, 1024))
    packed_counts = Counter()
    for lengths, repeats in plan:
        for length in lengths:
            packed_counts[length] += repeats
    assert (
        packed_counts == histogram
        and len(plan) < 4 * 1024
        and all(sum(lengths) <= 1024 for lengths, _ in plan)
    )


def test_query_packs_each_token_once_with_little_padding(spark, small_dir, tokenizer):
    packed = index_by_key(queries.best_fit_packing(spark, small_dir), "doc_id", "piece")
    expected = {}
    for row in load(small_dir, "documents").to_pylist():
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece, stop in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(stop - 1024, 0)
            expected[row["doc_id"], piece] = (
                start,
                stop - start,
                zlib.crc32(ids[start:stop]),
            )
    assert {
        key: (row["start"], row["length"], row["ids_crc32"])
        for key, row in packed.items()
    } == expected

    seq_lengths = defaultdict(int)
    for row in sorted(packed.values(), key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert max(seq_lengths.values()) == 1024 and len(seq_lengths) <= 1.01 * math.ceil(
        sum(seq_lengths.values()) / 1024
    )


def test_edge_case_texts_round_trip_through_packed_sequences(spark, tokenizer):
    packed_df = pack_pieces(
        tokenize_into_pieces(make_edge_case_documents(spark), capacity=64, end_id=2), 64
    )
    sequences = index_by_key(assemble_sequences(packed_df), "sequence_id")
    ids_by_doc = defaultdict(list)
    for row in records(packed_df.orderBy("doc_id", "piece")):
        ids = np.frombuffer(sequences[row["sequence_id"]]["token_ids"], TOKEN_ID_DTYPE)
        ids_by_doc[row["doc_id"]] += ids[
            row["offset"] : row["offset"] + row["length"]
        ].tolist()
    assert {ids[-1] for ids in ids_by_doc.values()} == {2}
    assert [tokenizer.decode(ids[:-1]) for ids in ids_by_doc.values()] == [
        "",
        *EDGE_CASE_TEXTS[1:],
        generate_text(6, 60_000),
        "again",
    ]


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(make_documents(spark, []), 8, 2), 8).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_df(
                spark,
                [(1, 0, 9), (2, 0, None)],
                "doc_id bigint, piece int, length bigint",
            ),
            8,
        )
