import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallsight.llm import queries
from stallsight.llm.supervision import sample_labelled_documents
from stallsight.llm.toxicity import (
    PRIORS,
    SCORE_SHIFT,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from stallsight.workspace import create_local_df
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents,
    generate_text,
    write_corpus,
)
from tests.support import index_by_key, load, records, tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults used as test data.
TOXIC_WORDS = ["grawk", "Grawkish!", "snerx", "snerxes"]


def find_max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[stop:], offset + stop),
    ]


@given(st.lists(st.integers(-4, 4), max_size=24))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores
    )


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(seed * 7 + i, 20)} {random.Random(seed + i).choice(TOXIC_WORDS)}"
        for i in range(3)
    )


LABELLED_TEXTS = [
    generate_toxic_text(doc_id) if doc_id % 10 == 0 else generate_text(-doc_id, 60)
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    return fit_toxicity(make_documents(spark, LABELLED_TEXTS), labels_df)


def test_passages_match_reference_implementation(spark, model):
    def extract_features(word: str) -> list[tuple]:
        token = word.strip(string.punctuation).lower()
        return [(token[:length], length) for length in (None, 3, 4, 6)]

    clean_counts, toxic_counts = Counter(), Counter()
    for doc_id, text in enumerate(LABELLED_TEXTS):
        (clean_counts if doc_id % 10 else toxic_counts).update(
            feature for word in set(text.split()) for feature in extract_features(word)
        )
    base_rate = (toxic_counts.total() + 4) / (
        toxic_counts.total() + clean_counts.total() + 8
    )

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_odds(feature: tuple) -> float:
        priors = [
            (weight, strength * base_rate, strength * (1 - base_rate))
            for weight, strength in PRIORS
        ]
        posterior_weights = [
            w
            * math.exp(
                log_beta(a + toxic_counts[feature], b + clean_counts[feature])
                - log_beta(a, b)
            )
            for w, a, b in priors
        ]
        log_odds_ratios = [
            math.log((a + toxic_counts[feature]) / (b + clean_counts[feature]) * b / a)
            for _, a, b in priors
        ]
        return (
            np.average(log_odds_ratios, weights=posterior_weights)
            if toxic_counts[feature] + clean_counts[feature] > 1
            else 0.0
        )

    for row in records(
        score_toxicity(
            make_documents(
                spark, [generate_toxic_text(1000), f"{generate_toxic_text(1001)} snerx"]
            ),
            model,
        )
    ):
        scores = [
            max(map(log_odds, extract_features(word)), key=abs) - SCORE_SHIFT
            for word in row["text"].split()
        ]
        segments_with_p_values = [
            (
                *segment,
                -math.expm1(
                    -model.law.rate
                    * len(scores)
                    * math.exp(-model.law.decay * segment[2])
                ),
            )
            for segment in find_max_scoring_segments(scores)
        ]
        expected = [
            pytest.approx(segment, rel=1e-3)
            for segment in segments_with_p_values
            if segment[3] <= 0.05
        ]
        assert (
            expected
            and [tuple(passage.values()) for passage in row["passages"]] == expected
        )


def test_locates_all_passages_including_unseen_word_forms(spark, model):
    text = f"{generate_text(1, 30)} GRAWK, you snerx {generate_text(2, 400)} grawking snerxed snerx {generate_text(3, 10)}"
    scored = index_by_key(
        score_toxicity(make_documents(spark, [text, generate_text(4, 500)]), model),
        "doc_id",
    )
    assert [
        (passage["start"], passage["stop"]) for passage in scored[0]["passages"]
    ] == [(30, 33), (433, 436)]
    assert (
        scored[0]["score"] > 0.5 > 0.3 > scored[1]["score"]
        and not scored[1]["passages"]
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    scored = index_by_key(queries.toxicity(spark, medium_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    labels = [
        row
        for row in load(medium_dir, "labels").to_pylist()
        if scored[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(400) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    texts = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in held_out_ids
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=texts,
        labels=[(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in held_out_ids],
    )
    assert [
        row["score"] for row in records(queries.toxicity(spark, data_dir))
    ] == pytest.approx([0.1] * len(texts))


def test_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    docs_df = make_documents(
        spark,
        [
            *(generate_text(doc_id, 30) for doc_id in range(40)),
            *[generate_text(0, 30)] * 20,
        ],
    )
    labels_df = create_local_df(
        spark,
        [*((doc_id, 0) for doc_id in range(60)), (1, 1), (2, 7), (3, None), (None, 1)],
        LABELS_SCHEMA,
    )
    full_sample_df = sample_labelled_documents(
        docs_df, labels_df, "toxic", max_rows=100, seed=1
    )
    assert tuples(full_sample_df, "doc_id", "label") == [
        (doc_id, int(doc_id == 1)) for doc_id in range(40)
    ]
    assert (
        0
        < sample_labelled_documents(
            docs_df, labels_df, "toxic", max_rows=10, seed=1
        ).count()
        <= 10
    )


def test_handles_edge_case_and_empty_inputs(spark, model):
    docs_df = make_edge_case_documents(spark)
    edge_case_model = fit_toxicity(
        docs_df,
        create_local_df(
            spark, [(doc_id, doc_id % 2) for doc_id in range(9)], LABELS_SCHEMA
        ),
    )
    for scored in (
        records(score_toxicity(docs_df, fitted_model))
        for fitted_model in (edge_case_model, model)
    ):
        assert len(scored) == docs_df.count()
        assert all(
            0 <= row["score"] <= 1 and row["passages"] == [] and row["words"] == "mine"
            for row in scored
        )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
